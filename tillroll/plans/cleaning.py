"""The four-stage cleaning of invoice lines, materialised once per input.

Stages, each on the previous output:

1. ``identified``: drop lines whose customer id reads as 0 (NULL ids stay).
2. ``deduplicated``: drop every row of a duplicate key that repeats.
3. ``quantity_checked``: drop rows whose quantity z-score exceeds 3.
4. ``price_checked``: the same for unit price, statistics recomputed.

Stages 3 and 4 each read their input twice (statistics, then rows), so
without a cut the final plan would rerun the scan and duplicate shuffle
several times.  The job therefore writes stage 2 and the clean result as
tables under the session's checkpoint folder and reads them back; every
report then scans the clean table.  A table already produced in this
session for the same input files is reused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import reads_as_zero
from tillroll.operators.cleaning import DUPLICATE_KEY, drop_unidentified, purge_duplicates, remove_outliers
from tillroll.plans.snapshots import derived_path
from tillroll.sources.tables import materialize, write_table

STAGES = ("loaded", "identified", "deduplicated", "quantity_checked", "price_checked")


def identified_lines(lines: DataFrame) -> DataFrame:
    """Stage 1."""
    return drop_unidentified(lines, "CustomerID")


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Stages 1 and 2 (lazy)."""
    return purge_duplicates(identified_lines(lines), DUPLICATE_KEY, keep="none")


def quantity_checked_lines(deduplicated: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Stage 3 over the output of stage 2."""
    return remove_outliers(deduplicated, "Quantity", threshold)


def price_checked_lines(quantity_checked: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Stage 4 over the output of stage 3."""
    return remove_outliers(quantity_checked, "UnitPrice", threshold)


@dataclass(frozen=True)
class CleanResult:
    """Handles on a finished cleaning run."""

    path: str
    deduplicated: DataFrame
    clean: DataFrame
    stage_counts: DataFrame


def stage_count_frame(lines: DataFrame, deduplicated: DataFrame, clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows left after each stage, as (stage, rows)."""
    first = lines.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~reads_as_zero("CustomerID")).alias("identified"),
    ).selectExpr("stack(2, 'loaded', loaded, 'identified', identified) as (stage, rows)")
    later = {
        "deduplicated": deduplicated,
        "quantity_checked": quantity_checked_lines(deduplicated, threshold),
        "price_checked": clean,
    }
    out = first
    for stage, frame in later.items():
        out = out.unionByName(frame.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows")))
    return out


def run_cleaning(lines: DataFrame, out_path: str, threshold: float = 3.0) -> CleanResult:
    """Clean ``lines`` and write ``deduplicated``, ``clean`` and
    ``stage_counts`` tables under ``out_path`` (a new folder)."""
    spark = lines.sparkSession
    deduplicated = materialize(deduplicated_lines(lines), f"{out_path}/deduplicated", "zstd")
    clean_plan = price_checked_lines(quantity_checked_lines(deduplicated, threshold), threshold)
    clean = materialize(clean_plan, f"{out_path}/clean", "zstd")
    counts = stage_count_frame(lines, deduplicated, clean, threshold)
    write_table(counts.coalesce(1), f"{out_path}/stage_counts")
    return _open(spark, out_path)


def _open(spark: SparkSession, out_path: str) -> CleanResult:
    return CleanResult(
        path=out_path,
        deduplicated=spark.read.parquet(f"{out_path}/deduplicated"),
        clean=spark.read.parquet(f"{out_path}/clean"),
        stage_counts=spark.read.parquet(f"{out_path}/stage_counts"),
    )


def cleaned(spark: SparkSession, source_path: str, threshold: float = 3.0) -> CleanResult:
    """Clean the invoice table at ``source_path`` once per session.

    The result tables live under ``<checkpoint folder>/clean_invoices-<id>``;
    a later call in this process for the same input files reuses them.
    """

    def clean(path: str) -> None:
        run_cleaning(spark.read.parquet(source_path), path, threshold)

    path = derived_path(spark, "clean_invoices", source_path, clean, str(threshold))
    return _open(spark, path)
