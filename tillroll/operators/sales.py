"""Sales reports over (clean) invoice lines.

Every report is a grouped aggregate: Spark computes a partial aggregate in
each task before the shuffle, so a country or hour holding most of the rows
costs one small partial row per task, not a hot shuffle partition.  Money
stays exact decimal: line revenue is decimal(19,2), its sum decimal(29,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, list_position, month_name, weekday_name
from tillroll.functions.money import line_revenue, round_money


def with_revenue(df: DataFrame, name: str = "revenue", quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Every row plus exact line revenue (never rounded, never filtered)."""
    return df.withColumn(name, line_revenue(quantity, price))


def is_cancellation(invoice_col: str = "InvoiceNo", prefix: str = "C") -> Column:
    """Invoice number starts with the prefix, in either letter case."""
    return F.col(invoice_col).ilike(f"{prefix}%")


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def customer_count(df: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Distinct non-NULL customer ids, compared exactly as text."""
    return df.agg(F.count_distinct(F.col(id_col)).alias("NumCustomers"))


def invoice_count(df: DataFrame, invoice_col: str = "InvoiceNo") -> DataFrame:
    """Distinct non-NULL invoice numbers, cancellations included."""
    return df.agg(F.count_distinct(F.col(invoice_col)).alias("NumTransactions"))


def items_sold(df: DataFrame) -> DataFrame:
    """Net units: the sum of quantities, negative ones included."""
    return df.agg(F.sum(F.col("Quantity").cast("bigint")).alias("NumItemsSold"))


def sales_by_country(df: DataFrame, geo: str = "Country") -> DataFrame:
    """Net revenue per country (NULL one group), largest first."""
    return (
        df.groupBy(geo)
        .agg(F.sum(line_revenue()).alias("TotalSales"))
        .orderBy(F.col("TotalSales").desc_nulls_last(), F.col(geo).asc_nulls_first())
    )


def sales_by_hour(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Net revenue per hour of day over all dates; NULL times one row."""
    return (
        df.groupBy(F.hour(ts).cast("int").alias("HourOfDay"))
        .agg(F.sum(line_revenue()).alias("TotalSales"))
        .orderBy(F.col("HourOfDay").asc_nulls_first())
    )


def sales_by_weekday(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Net revenue per full weekday name, Monday first; NULL row first."""
    return (
        df.groupBy(weekday_name(ts).alias("DayOfWeek"))
        .agg(F.sum(line_revenue()).alias("TotalSales"))
        .orderBy(list_position("DayOfWeek", WEEKDAY_NAMES))
    )


def sales_by_month(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Net revenue per month name, pooling years; January first, NULL first."""
    return (
        df.groupBy(month_name(ts).alias("month"))
        .agg(F.sum(line_revenue()).alias("TotalSales"))
        .orderBy(list_position("month", MONTH_NAMES))
    )


def weekday_hour_sales(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Net revenue per (weekday, hour) pooled over all weeks."""
    return (
        df.groupBy(weekday_name(ts).alias("DayOfWeek"), F.hour(ts).cast("int").alias("HourOfDay"))
        .agg(F.sum(line_revenue()).alias("TotalSales"))
        .orderBy(list_position("DayOfWeek", WEEKDAY_NAMES), F.col("HourOfDay").asc_nulls_first())
    )


def country_monthly_sales(df: DataFrame, geo: str = "Country", ts: str = "InvoiceDate") -> DataFrame:
    """Net revenue and distinct invoices per country, year and month."""
    return (
        df.groupBy(geo, F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(
            F.sum(line_revenue()).alias("TotalSales"),
            F.count_distinct(F.col("InvoiceNo")).alias("invoices"),
        )
        .orderBy(F.col(geo).asc_nulls_first(), F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def _rate(cancelled: Column, invoices: Column) -> Column:
    """cancelled x 100 / invoices, rounded half up to 4 places; NULL for 0."""
    pct = F.try_divide(cancelled.cast("decimal(20,0)") * F.lit(100), invoices.cast("decimal(20,0)"))
    return F.round(pct, 4).cast("double")


def cancellation_rate(df: DataFrame, prefix: str = "C", basis: str = "lines") -> DataFrame:
    """Cancellations related to distinct invoices.

    With ``basis='lines'`` (the original definition) the count is of
    cancelled *lines*, divided by distinct invoices: the units differ and
    the percentage can exceed 100.  ``basis='invoices'`` counts distinct
    cancelled invoices instead, a true share of invoices.
    """
    cancelled_line = is_cancellation("InvoiceNo", prefix)
    if basis == "lines":
        cancelled = F.count_if(cancelled_line)
    elif basis == "invoices":
        cancelled = F.count_distinct(F.when(cancelled_line, F.col("InvoiceNo")))
    else:
        raise ValueError(f"basis must be 'lines' or 'invoices', not {basis!r}")
    invoices = F.count_distinct(F.col("InvoiceNo"))
    return df.agg(
        cancelled.alias("Total_cancellation"),
        _rate(cancelled, invoices).alias("Cancellation_percentage"),
    )


def country_cancellation_rates(df: DataFrame, geo: str = "Country", prefix: str = "C") -> DataFrame:
    """Per country: lines, cancelled lines, invoices, cancelled invoices, rate."""
    cancelled_line = is_cancellation("InvoiceNo", prefix)
    return (
        df.groupBy(geo)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(cancelled_line).alias("cancelled_lines"),
            F.count_distinct(F.col("InvoiceNo")).alias("invoices"),
            F.count_distinct(F.when(cancelled_line, F.col("InvoiceNo"))).alias("cancelled_invoices"),
        )
        .withColumn("Cancellation_percentage", _rate(F.col("cancelled_lines"), F.col("invoices")))
    )


def product_totals(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units and revenue (rounded to 2 places) per (code, description)."""
    return df.groupBy(*by, "StockCode", "Description").agg(
        F.sum(F.col("Quantity").cast("bigint")).alias("Total_Quantity"),
        round_money(F.sum(line_revenue())).alias("Total_Sales"),
    )


def product_order() -> list[Column]:
    """Best sellers first: units, then revenue, then code and description."""
    return [
        F.col("Total_Quantity").desc_nulls_last(),
        F.col("Total_Sales").desc_nulls_last(),
        F.col("StockCode").asc_nulls_last(),
        F.col("Description").asc_nulls_last(),
    ]


def top_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling (code, description) groups with their rank.

    ``orderBy().limit()`` runs as a per-task top-n followed by a merge of
    ``n`` rows per task; the rank is then numbered over at most ``n`` rows.
    """
    top = product_totals(df).orderBy(*product_order()).limit(n)
    w = Window.orderBy(*product_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "StockCode", "Description", "Total_Quantity", "Total_Sales",
    )


def top_products_by_country(df: DataFrame, n: int = 3, geo: str = "Country") -> DataFrame:
    """The ``n`` best sellers within each country.

    The rank filter becomes a per-task group limit before the shuffle, so a
    country holding most lines sends at most ``n`` rows per task.
    """
    totals = product_totals(df, by=(geo,))
    w = Window.partitionBy(geo).orderBy(*product_order())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(geo, "rank", "StockCode", "Description", "Total_Quantity", "Total_Sales")
    )
