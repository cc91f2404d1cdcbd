"""Invoice jobs: each takes a session and the folder holding the tables.

The folder holds ``invoice_lines.parquet`` (one row per loaded invoice line).
Reports that the analysis runs on clean lines read the clean table written
by :func:`tillroll.plans.cleaning.cleaned`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as B
from tillroll.operators import cleaning as C
from tillroll.operators import clusters as K
from tillroll.operators import customers as U
from tillroll.operators import profiling as P
from tillroll.operators import returns as R
from tillroll.operators import sales as S
from tillroll.plans import cleaning as pipeline
from tillroll.session import new_work_path
from tillroll.sources.tables import save_by_month, scan_table


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded invoice lines, as stored."""
    return scan_table(spark, table_path(data_dir, "invoice_lines"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean invoice lines (written once per session and input)."""
    return pipeline.cleaned(spark, table_path(data_dir, "invoice_lines")).clean


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified lines with every repeated duplicate key removed."""
    return pipeline.cleaned(spark, table_path(data_dir, "invoice_lines")).deduplicated


# Loading, persisting and profiling ------------------------------------------------


def save_invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to a new month-partitioned table; return it read back."""
    return save_by_month(invoice_lines(spark, data_dir), new_work_path(spark, "invoice_lines_by_month"))


def invoice_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.row_count(invoice_lines(spark, data_dir))


def invoice_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_counts(invoice_lines(spark, data_dir))


def invoice_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.schema_profile(invoice_lines(spark, data_dir))


def with_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_revenue(invoice_lines(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_period(invoice_lines(spark, data_dir))


# Cleaning stages -----------------------------------------------------------------


def drop_unidentified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.identified_lines(invoice_lines(spark, data_dir))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_key_count(pipeline.identified_lines(invoice_lines(spark, data_dir)))


def number_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.number_duplicates(pipeline.identified_lines(invoice_lines(spark, data_dir)))


def duplicate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_rows(pipeline.identified_lines(invoice_lines(spark, data_dir)))


def purge_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(spark, data_dir)


def quantity_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_zscore(deduplicated(spark, data_dir), "Quantity")


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.find_outliers(deduplicated(spark, data_dir), "Quantity")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.find_outliers(deduplicated(spark, data_dir), "UnitPrice")


def outlier_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    scored = C.with_zscores(deduplicated(spark, data_dir), {"Quantity": "z_quantity", "UnitPrice": "z_price"})
    return scored.where((F.abs("z_quantity") > 3) | (F.abs("z_price") > 3))


def remove_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.quantity_checked_lines(deduplicated(spark, data_dir))


def remove_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.cleaned(spark, table_path(data_dir, "invoice_lines")).stage_counts


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(clean_lines(spark, data_dir), "Country")


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.name_variants(clean_lines(spark, data_dir), "Country")


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of one product code that differ only in case or outer blanks."""
    return P.name_variants(clean_lines(spark, data_dir), "Description", by=("StockCode",))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, loaded lines that arrived more than a day after their invoice time."""
    return P.late_arrivals(invoice_lines(spark, data_dir))


# Sales ----------------------------------------------------------------------------


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.customer_count(clean_lines(spark, data_dir))


def invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.invoice_count(clean_lines(spark, data_dir))


def items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.items_sold(clean_lines(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_country(clean_lines(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_hour(clean_lines(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_weekday(clean_lines(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_month(clean_lines(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_hour_sales(clean_lines(spark, data_dir))


def country_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.country_monthly_sales(clean_lines(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cancellation_rate(clean_lines(spark, data_dir))


def country_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.country_cancellation_rates(clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_products(clean_lines(spark, data_dir), 10)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_products_by_country(clean_lines(spark, data_dir), 3)


# Customers and geography ------------------------------------------------------------


def lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.lines_by_country(clean_lines(spark, data_dir))


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.spend_by_country(clean_lines(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.country_profile(clean_lines(spark, data_dir))


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_lines(clean_lines(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_spend(clean_lines(spark, data_dir))


def customer_avg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_avg_purchase(clean_lines(spark, data_dir))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_frequency(clean_lines(spark, data_dir))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_recency(clean_lines(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_retention(clean_lines(spark, data_dir))


def top_customer_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.top_customer_by_country(clean_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.segment_customers(clean_lines(spark, data_dir))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw lines -> clean table -> segment table -> segment sizes.

    Writes the clean table (via the cleaning run) and the per-customer
    segment table, then counts customers per segment from the latter.
    """
    from tillroll.sources.tables import materialize

    segments = materialize(U.segment_customers(clean_lines(spark, data_dir)), new_work_path(spark, "customer_segments"))
    return U.segment_summary(segments)


def customer_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.customer_behaviour_profile(clean_lines(spark, data_dir))


def segment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.segment_mix_by_country(clean_lines(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five groups of like behaviour, by descending mean spend."""
    return K.customer_clusters(clean_lines(spark, data_dir))


# Products and returns ----------------------------------------------------------------


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on at least 1% of the clean invoices."""
    return B.bought_together(clean_lines(spark, data_dir))


def cancellation_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean cancelled line with the purchase it most likely undoes."""
    return R.cancellation_origins(clean_lines(spark, data_dir).drop("received_at"))


# Approximate reports (bounded memory per group) --------------------------------------


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import approx as A

    return A.approx_count_distinct(clean_lines(spark, data_dir), "CustomerID", "NumCustomers")


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import approx as A

    return A.approx_count_distinct(clean_lines(spark, data_dir), "CustomerID", "customers", by=("Country",))


def approx_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import approx as A

    return A.approx_count_distinct(clean_lines(spark, data_dir), "StockCode", "products", by=("Country",))


def approx_customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import approx as A

    spend = U.customer_spend(clean_lines(spark, data_dir)).where("total_spent IS NOT NULL")
    return A.approx_quantiles(spend, "total_spent", [i / 10 for i in range(1, 10)])


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import approx as A

    return A.approx_top(clean_lines(spark, data_dir), ("StockCode", "Description"), "Quantity", n=10, k=1000)
