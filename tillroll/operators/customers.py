"""Customer and geography reports, and the spend/frequency segmentation.

Customer ids are grouped as exact text, with NULL ids forming one group of
their own.  Several labels inherited from the original analysis name other
units than they count; each docstring states the unit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, round_money
from tillroll.operators.cleaning import filter_period

PERIOD_START = "2010-12-01"
PERIOD_END = "2011-12-09"


def lines_by_country(df: DataFrame, geo: str = "Country") -> DataFrame:
    """Lines per country.  The column is called ``Num_Customers`` but counts
    invoice *lines*, repeats and every line of an invoice included."""
    return df.groupBy(geo).agg(F.count(F.lit(1)).alias("Num_Customers"))


def spend_by_country(df: DataFrame, geo: str = "Country") -> DataFrame:
    """Revenue per country rounded half away from zero to 2 places."""
    return df.groupBy(geo).agg(round_money(F.sum(line_revenue())).alias("TotalSpending"))


def country_profile(df: DataFrame, geo: str = "Country") -> DataFrame:
    """Per country: distinct customers, distinct invoices, mean revenue per
    *line* (``AvgOrderValue``, not per invoice) and total revenue.

    The two exact distinct counts are planned as one expand-and-aggregate,
    which groups by (country, value) first, so a dominant country is spread
    over its many customers and invoices.
    """
    rev = line_revenue()
    return df.groupBy(geo).agg(
        F.count_distinct(F.col("CustomerID")).alias("TotalCustomers"),
        F.count_distinct(F.col("InvoiceNo")).alias("TotalOrders"),
        F.avg(rev).alias("AvgOrderValue"),
        F.sum(rev).alias("TotalSpending"),
    )


def customer_lines(df: DataFrame) -> DataFrame:
    """Lines per customer (``total_purchases`` counts lines, not invoices)."""
    return df.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("total_purchases"))


def customer_spend(df: DataFrame) -> DataFrame:
    """Net revenue per customer; negative when cancellations outweigh buys."""
    return df.groupBy("CustomerID").agg(F.sum(line_revenue()).alias("total_spent"))


def customer_avg_purchase(df: DataFrame) -> DataFrame:
    """Mean revenue per line for each customer, rounded half up to 6 places."""
    return df.groupBy("CustomerID").agg(F.avg(line_revenue()).alias("avg_purchase_value"))


def customer_frequency(df: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Distinct invoices per customer within the period (cancellations too)."""
    return (
        filter_period(df, "InvoiceDate", start, end)
        .groupBy("CustomerID")
        .agg(F.count_distinct(F.col("InvoiceNo")).alias("num_purchases"))
    )


def customer_recency(df: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Whole days from each customer's last invoice to the last invoice in
    the data, within the period: the recency part of segmenting customers by
    recency, frequency and spend.

    The reference day is the date of the latest invoice among the same rows
    (a scalar subquery), so recency is measured against the data rather than
    the clock.  Columns: CustomerID, last_invoice_at, recency_days.
    """
    period = filter_period(df, "InvoiceDate", start, end)
    as_of = period.agg(F.max("InvoiceDate").alias("as_of")).scalar()
    return (
        period.groupBy("CustomerID")
        .agg(F.max("InvoiceDate").alias("last_invoice_at"))
        .select(
            "CustomerID",
            "last_invoice_at",
            F.datediff(F.to_date(as_of), F.to_date(F.col("last_invoice_at"))).alias("recency_days"),
        )
    )


def customer_retention(df: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again later.

    A cohort is the customers whose earliest invoice falls in one calendar
    month; any line counts as a purchase, cancellations included.  Lines
    without a customer id or time are left out.  Columns: cohort_month,
    months_later, cohort_size, active_customers, retention.
    """
    dated = df.where("CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL")
    months = dated.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    first = months.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.join(first, "CustomerID").groupBy("cohort_month", later.cast("int").alias("months_later"))
    # Every customer is active in its first month, so that row has the cohort's size.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return active.agg(F.count("*").alias("active_customers")).select(
        "cohort_month", "months_later", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention")
    )


def top_customer_by_country(df: DataFrame, min_spend: float = 1000, n: int = 1, geo: str = "Country") -> DataFrame:
    """The biggest spender(s) per country among those above ``min_spend``.

    Spend is rounded to 2 places before the comparison; ties go to the
    smaller id in text order.  The rank filter is applied per task before
    the shuffle on country, so the dominant country costs ``n`` rows per task.
    """
    spend = (
        df.groupBy(geo, "CustomerID")
        .agg(round_money(F.sum(line_revenue())).alias("TotalSpending"))
        .where(F.col("TotalSpending") > F.lit(min_spend))
    )
    w = Window.partitionBy(geo).orderBy(F.col("TotalSpending").desc(), F.col("CustomerID").asc_nulls_last())
    return (
        spend.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(geo, "CustomerID", "TotalSpending")
    )


@dataclass(frozen=True)
class SegmentRules:
    """Segmentation rules; the first rule that holds wins.

    ``high_spend``: spend strictly above it makes a High Spender.
    ``frequent_above``: more invoices than this makes a Frequent Shopper.
    ``bands``: inclusive invoice-count ranges and their labels.
    ``fallback``: label when nothing holds (every invoice number NULL).
    """

    high_spend: float = 1000
    high_label: str = "High Spenders"
    frequent_above: int = 10
    frequent_label: str = "Frequent Shoppers"
    bands: tuple[tuple[int, int, str], ...] = field(
        default=(
            (1, 2, "Occasional Buyers"),
            (3, 5, "Regular Buyers"),
            (6, 10, "Loyal Buyers"),
        )
    )
    fallback: str = "Other"

    def label(self, spent: Column, invoices: Column) -> Column:
        """The segment for a customer's spend and invoice count.

        A NULL spend fails the spend rule and falls through to the counts.
        """
        expr = F.when(spent > F.lit(self.high_spend), F.lit(self.high_label))
        expr = expr.when(invoices > F.lit(self.frequent_above), F.lit(self.frequent_label))
        for lo, hi, name in self.bands:
            expr = expr.when(invoices.between(lo, hi), F.lit(name))
        return expr.otherwise(F.lit(self.fallback))


DEFAULT_RULES = SegmentRules()


def customer_period_totals(df: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per customer with a line in the period: spend and distinct invoices."""
    return (
        filter_period(df, "InvoiceDate", start, end)
        .groupBy("CustomerID")
        .agg(
            F.count_distinct(F.col("InvoiceNo")).alias("total_purchases"),
            F.sum(line_revenue()).alias("total_spent"),
        )
    )


def segment_customers(
    df: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Label each customer with a line in the period by spend and invoices."""
    totals = customer_period_totals(df, start, end)
    return totals.select(
        "CustomerID",
        rules.label(F.col("total_spent"), F.col("total_purchases")).alias("segment"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers per segment (the NULL-id group counts as one customer)."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_behaviour_profile(
    df: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per customer: lines, spend, mean line value, period invoices
    and segment (NULL without a period line), in a single aggregation."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    in_period = F.coalesce(F.col("InvoiceDate").between(lo, hi), F.lit(False))
    rev = line_revenue()
    agg = df.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(rev).alias("total_spent"),
        F.avg(rev).alias("avg_purchase_value"),
        F.count_distinct(F.when(in_period, F.col("InvoiceNo"))).alias("num_purchases"),
        F.sum(F.when(in_period, rev)).alias("_period_spent"),
        F.count_if(in_period).alias("_period_lines"),
    )
    segment = F.when(
        F.col("_period_lines") > 0,
        rules.label(F.col("_period_spent"), F.col("num_purchases")),
    )
    return agg.select(
        "CustomerID", "lines", "total_spent", "avg_purchase_value", "num_purchases",
        segment.alias("segment"),
    )


def segment_mix_by_country(
    df: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    rules: SegmentRules = DEFAULT_RULES,
    geo: str = "Country",
) -> DataFrame:
    """Customers of each segment per country in the period.

    A customer's segment comes from all of its period lines; it counts in
    every country it bought in.  The (country, customer) pairs are joined to
    the one-row-per-customer segments with null-safe equality.
    """
    period = filter_period(df, "InvoiceDate", start, end)
    segments = segment_customers(df, start, end, rules).alias("s")
    pairs = period.select(geo, "CustomerID").distinct().alias("p")
    joined = pairs.join(segments, F.col("p.CustomerID").eqNullSafe(F.col("s.CustomerID")), "inner")
    return joined.groupBy(F.col(f"p.{geo}").alias(geo), F.col("s.segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose segment differs between two segment tables; NULL where
    a table does not have the customer."""
    old, new = before.alias("old"), after.alias("new")
    both = old.join(new, F.col("old.CustomerID").eqNullSafe(F.col("new.CustomerID")), "full")
    return both.select(
        F.coalesce("old.CustomerID", "new.CustomerID").alias("CustomerID"),
        F.col("old.segment").alias("old_segment"),
        F.col("new.segment").alias("new_segment"),
    ).where(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
