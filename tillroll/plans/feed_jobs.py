"""Feed jobs: parse raw CSV text lines into typed tables with a quarantine.

The folder holds ``invoice_feed.parquet`` and ``movie_feed.parquet``: one
row per text line of the delivered files (file_name, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.invoice_jobs import table_path
from tillroll.session import new_work_path
from tillroll.sources.csv_lines import parse_invoice_lines, parse_movie_lines, reject_counts
from tillroll.sources.incremental import loaded_and_quarantined
from tillroll.sources.tables import scan_table


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "invoice_feed"))


def movie_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "movie_feed"))


def load_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice rows of every parsable data line; the quarantine is
    written beside them (``status=rejected``)."""
    rows, _ = loaded_and_quarantined(invoice_feed(spark, data_dir), new_work_path(spark, "invoice_feed_load"), parse_invoice_lines)
    return rows


def load_movie_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed film rows of every parsable data line; quarantine beside them."""
    rows, _ = loaded_and_quarantined(movie_feed(spark, data_dir), new_work_path(spark, "movie_feed_load"), parse_movie_lines)
    return rows


def invoice_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = invoice_feed(spark, data_dir)
    return reject_counts(lines, parse_invoice_lines(lines))


def movie_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = movie_feed(spark, data_dir)
    return reject_counts(lines, parse_movie_lines(lines))
