"""Connected components of a graph whose edges are rows of a table.

Every round hangs each node's larger neighbours under its smallest one, then
does the same for its smaller neighbours.  Stars grow together this way in a
number of rounds that follows the logarithm of the longest path, and no task
holds a component: a node with many edges is summarised by a partial minimum,
and the join that uses it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_work_path
from tillroll.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, long).

    The component is its smallest node.  Links with a null end and links of a
    node to itself are ignored; an empty table gives an empty result.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct()
    before = None
    while True:
        edges = materialize(edges, new_work_path(spark, "components"))
        state = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(20, 0)))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = _small_star(_large_star(edges)).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest)
