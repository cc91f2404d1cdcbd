"""Whole jobs that start from a folder of CSV files, or from newly delivered
lines: load, set broken lines aside, clean and report.

Each job writes its tables to a new folder under the checkpoint folder: the
loaded rows beside the quarantine (``status=loaded`` and ``status=rejected``),
the clean or encoded table, and its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import correlation as R
from tillroll.operators import encoding as E
from tillroll.operators import profiling as P
from tillroll.operators.customers import DEFAULT_RULES, customer_period_totals, segment_changes, segment_customers
from tillroll.plans.cleaning import run_cleaning
from tillroll.plans.feed_jobs import invoice_feed
from tillroll.plans.invoice_jobs import clean_lines, invoice_lines
from tillroll.plans.movie_jobs import MONEY, prepare_films, write_encoded
from tillroll.session import new_work_path
from tillroll.sources.csv_files import named_lines
from tillroll.sources.csv_lines import INVOICE_COLUMNS, MOVIE_COLUMNS, parse_invoice_lines, parse_movie_lines
from tillroll.sources.incremental import loaded_and_quarantined
from tillroll.sources.tables import materialize, write_table


def segments_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice files to customers: purchases, spend and segment of everyone
    with a clean line in the analysis period."""
    work = new_work_path(spark, "invoice_files")
    rows, _ = loaded_and_quarantined(named_lines(spark, folder, INVOICE_COLUMNS), f"{work}/loaded", parse_invoice_lines)
    clean = run_cleaning(rows.select(*INVOICE_COLUMNS), f"{work}/cleaned").clean
    totals = customer_period_totals(clean)
    return totals.withColumn("segment", DEFAULT_RULES.label(F.col("total_spent"), F.col("total_purchases")))


def correlations_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Film files to the correlation of every ordered pair of columns, with
    ``strong`` marking a high but imperfect one."""
    work = new_work_path(spark, "film_files")
    rows, _ = loaded_and_quarantined(named_lines(spark, folder, MOVIE_COLUMNS), f"{work}/loaded", parse_movie_lines)
    films = rows.select(*MOVIE_COLUMNS)
    write_table(P.missing_percent(films).coalesce(1), f"{work}/missing_before")
    write_table(P.missing_percent(E.impute_mean(films, MONEY)).coalesce(1), f"{work}/missing_after")
    write_encoded(prepare_films(films), f"{work}/encoded")
    encoded = spark.read.parquet(f"{work}/encoded/films")
    pairs = materialize(R.corr_pairs(encoded, MOVIE_COLUMNS), f"{work}/pairs")
    return pairs.withColumn("strong", F.coalesce(R.is_strong("r"), F.lit(False)))


def refresh_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changes when the delivered feed lines join the
    invoice table.  The old table stays as it is; the extended one and the new
    segments are written beside the load."""
    work = new_work_path(spark, "refreshed_segments")
    rows, _ = loaded_and_quarantined(invoice_feed(spark, data_dir), f"{work}/loaded", parse_invoice_lines)
    old = invoice_lines(spark, data_dir).select(*INVOICE_COLUMNS)
    extended = materialize(old.unionByName(rows.select(*INVOICE_COLUMNS)), f"{work}/invoice_lines")
    clean = run_cleaning(extended, f"{work}/cleaned").clean
    after = materialize(segment_customers(clean), f"{work}/segments")
    return segment_changes(segment_customers(clean_lines(spark, data_dir)), after)
