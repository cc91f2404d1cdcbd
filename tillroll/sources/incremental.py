"""Incremental loading of feed files with exactly-once file accounting.

A feed table lives in one folder::

    <path>/batches/batch=<id>/status=loaded|rejected/   parsed rows and quarantine
    <path>/staging/batch=<id>/                           file names offered in the batch
    <path>/ledger/batch=<id>/                            the same, once committed

A batch is written in two steps: the parsed rows (one pass, both outputs
through a partitioned write), then its ledger entry.  Writing the ledger
entry is the commit: readers only see batches with a ledger entry, so a
batch is visible all at once or not at all.  A stop between the two steps
leaves an orphan batch folder that no reader sees; the files of that batch
are not in the ledger, so the next offer loads them again under a new id.
Files already in the ledger are skipped, so offering a file twice adds
nothing.  One loader writes a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_lines import loaded_rows, parse_invoice_lines, quarantined_lines


class FeedTable:
    """A table loaded file by file from raw CSV lines."""

    def __init__(self, spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame] = parse_invoice_lines):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parse = parse

    # Reading ---------------------------------------------------------------------

    def _exists(self, sub: str) -> bool:
        """Whether ``sub`` holds data.  Any other failure to read it stops the
        load: taken for an empty ledger, it would load every file again."""
        try:
            self.spark.read.parquet(f"{self.path}/{sub}").schema
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def ledger(self) -> DataFrame:
        """(file_name, batch) for every committed file."""
        if not self._exists("ledger"):
            return self.spark.createDataFrame([], "file_name string, batch string")
        return self.spark.read.option("basePath", f"{self.path}/ledger").parquet(f"{self.path}/ledger").select(
            "file_name", F.col("batch").cast("string")
        )

    def _committed(self, status: str) -> DataFrame | None:
        if not self._exists("batches"):
            return None
        rows = self.spark.read.parquet(f"{self.path}/batches").withColumn("batch", F.col("batch").cast("string"))
        batches = self.ledger().select("batch").distinct()
        # The semi-join on the small ledger prunes uncommitted batch folders.
        return rows.where(F.col("status") == status).join(batches, "batch", "left_semi").drop("batch", "status")

    def table(self) -> DataFrame:
        """Typed rows of every committed batch."""
        rows = self._committed("loaded")
        if rows is None:
            return self.spark.createDataFrame([], self._row_schema())
        return rows.select(*self._row_schema().fieldNames())

    def quarantine(self) -> DataFrame:
        """(file_name, line_no, line) of the failed lines of committed batches."""
        rows = self._committed("rejected")
        if rows is None:
            return self.spark.createDataFrame([], "file_name string, line_no bigint, line string")
        return rows.select("file_name", "line_no", "line")

    def _row_schema(self):
        empty = self.spark.createDataFrame([], "line_id bigint, file_name string, line_no bigint, line string")
        return loaded_rows(self.parse(empty)).schema

    # Writing ---------------------------------------------------------------------

    def write_batch(self, lines: DataFrame) -> tuple[str, DataFrame]:
        """Parse the not yet loaded files of ``lines`` into a new batch folder.

        Returns the batch id and the (file_name) rows the batch covers.  The
        batch is not visible until :meth:`commit` records it.
        """
        known = self.ledger().select("file_name")
        fresh = lines.join(known, "file_name", "left_anti").dropDuplicates(["file_name", "line_no"])
        batch = "b" + uuid.uuid4().hex[:16]  # a letter first keeps partition discovery from reading it as a number
        parsed = self.parse(fresh)
        out = parsed.select(
            *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in parsed.columns if c not in ("file_name", "line_no", "line", "_ok")],
            "file_name", "line_no",
            F.when(~F.col("_ok"), F.col("line")).alias("line"),
            F.when(F.col("_ok"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        )
        # The batch's file list is fixed first, so the commit does not
        # re-derive it from a ledger that is about to change.
        fresh.select("file_name").distinct().write.mode("errorifexists").parquet(f"{self.path}/staging/batch={batch}")
        out.write.mode("errorifexists").partitionBy("status").parquet(f"{self.path}/batches/batch={batch}")
        files = self.spark.read.parquet(f"{self.path}/staging/batch={batch}")
        return batch, files

    def commit(self, batch: str, files: DataFrame) -> None:
        """Record the batch's files in the ledger; the batch becomes visible."""
        files.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/ledger/batch={batch}")

    def load(self, lines: DataFrame) -> str:
        """Load the files of ``lines`` not loaded before, as one batch."""
        batch, files = self.write_batch(lines)
        self.commit(batch, files)
        return batch

    def load_stream_batch(self, lines: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: load each micro-batch of feed lines.

        A micro-batch replayed after a restart finds its files in the ledger
        (if it had committed) and adds nothing.
        """
        self.load(lines)


def loaded_and_quarantined(lines: DataFrame, path: str, parse: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once, writing typed rows and quarantine under ``path``
    in one partitioned write; return both read back."""
    parsed = parse(lines)
    spark = lines.sparkSession
    out = parsed.select(
        *[c for c in parsed.columns if c not in ("line", "_ok")],
        F.when(~F.col("_ok"), F.col("line")).alias("line"),
        F.when(F.col("_ok"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    keep = [c for c in parsed.columns if c not in ("line", "_ok")]
    rows = stored.where(F.col("status") == "loaded").select(*keep)
    rejected = stored.where(F.col("status") == "rejected").select("file_name", "line_no", "line")
    return rows, rejected


__all__ = ["FeedTable", "loaded_and_quarantined", "quarantined_lines"]
