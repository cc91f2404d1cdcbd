"""Ordering: global positions without funnelling rows through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into
a single partition.  :func:`with_position` numbers rows in a total order by
range-partitioning on the order, numbering rows inside each partition, and
adding the sizes of the partitions before it (a table with one row per
partition, broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row under ``order``.

    ``order`` should be total (end with a unique column); rows tied under it
    receive consecutive positions in unspecified order.  The partitioned rows
    are written once, since a second range shuffle draws its own sample and
    may cut the data elsewhere; sizes and rows are both read from that table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(), "_local": index_in_partition})
    tagged = materialize(tagged, new_work_path(spark, "positions"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, safe to number in one task.
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    position = (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    return out.withColumn(name, position).drop("_pid", "_local", "_offset")


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 5, name: str | None = "position") -> DataFrame:
    """The first ``n`` rows under ``order``, optionally numbered 1..n.

    Runs as a per-task top-n and a merge of ``n`` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    if name is None:
        return top
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows of a small, bounded table (such as k x k matrix cells)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
