"""Reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a stored Parquet table (lazy; filters and
    column selections made later are pushed into the scan)."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None) -> None:
    """Write ``df`` to a new location; fails if the location already exists."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Cuts the lineage: later plans scan the written files instead of
    recomputing ``df``, and a lost executor costs a re-read, not a re-run of
    the whole chain.  ``path`` must be on shared storage.
    """
    write_table(df, path, compression=compression)
    return df.sparkSession.read.parquet(path)


def save_by_month(df: DataFrame, path: str, ts_col: str = "InvoiceDate") -> DataFrame:
    """Persist rows partitioned by the year and month of ``ts_col``.

    Rows with a NULL time land in one partition of their own.  Returns the
    table read back with exactly the input columns and types; a filter on
    ``year``/``month`` of the stored table prunes to one month's files.
    """
    cols = df.columns
    staged = df.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))
    # Range-partition on (year, month, time): each task holds one or two
    # months, so it writes few files, and a busy month is spread over several
    # tasks instead of landing in one.  The hash does the same for rows that
    # share a time or have none.
    staged = staged.repartitionByRange("year", "month", ts_col, F.xxhash64(*cols))
    write_table(staged, path, partition_by=("year", "month"))
    return read_by_month(df.sparkSession, path).select(*cols)


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned table, with its ``year`` and ``month`` columns."""
    return spark.read.parquet(path)
