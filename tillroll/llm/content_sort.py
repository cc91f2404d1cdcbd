"""Exact duplicates found by sorting texts.

Texts are dealt to tasks by range, with splitters that Spark samples, and
sorted there, so equal texts end up next to each other and each one is compared
in full with its neighbour.  Ranges go by the beginning of a text and then by a
hash of all of it: splitters stay small however long texts are, and texts that
begin alike are still spread.

A text with a large share of all rows is cut into ``SHARES`` runs, each sorted
on its own; the few totals of such runs are added up afterwards.

A null text counts as empty, and all empty texts are equal.  Rows without an id
stay only where no row of the group has one.  Of rows that repeat both text and
id, one stays.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

FREQUENT = 1000  # a text in more than one of so many rows is cut into runs
SHARES = 64
BEGINNING = 32  # characters by which ranges are cut first


def exact_duplicates(docs: DataFrame, normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of
    ``docs`` (doc_id, text).

    Texts are equal when ``normalised`` (default: the text itself) is.  The row
    with the ``keep`` ("smallest" or "largest") id stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("hash", F.xxhash64("text"))

    # At most FREQUENT hashes can pass this, whatever the size of the table.
    often = rows.groupBy("hash").count().where(F.col("count") * FREQUENT > F.lit(rows.count()))
    frequent = F.col("hash").isin([r.hash for r in often.collect()])
    run = F.when(frequent, F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))).otherwise(F.lit(-1))

    by_content = ["beginning", "hash", "run"]
    dealt = rows.select("*", F.substring("text", 1, BEGINNING).alias("beginning"), run.alias("run")).repartitionByRange(*by_content)
    equal = Window.partitionBy(*by_content, "text")
    first = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    best = F.min if keep == "smallest" else F.max
    found = dealt.select(
        "doc_id",
        F.row_number().over(equal.orderBy(first)).alias("place"),
        best("doc_id").over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        F.sha2("text", 256).alias("text_sha256"),
        "run",
    )
    found = materialize(found, new_work_path(docs.sparkSession, "sorted_texts"))

    # One row for each frequent text.
    totals = found.where("run >= 0 AND place = 1").groupBy("text_sha256").agg(
        best("keep_id").alias("best_id"),
        F.sum("group_size").alias("size"),
    )
    whole = found.join(F.broadcast(totals), "text_sha256", "left")
    keep_id = F.coalesce("best_id", "keep_id")
    # Rows with one id, or with none, are all in one run.
    stays = (F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)
    return whole.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("size", "group_size").alias("group_size"), stays.alias("kept"), "text_sha256"
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents; the largest id stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
