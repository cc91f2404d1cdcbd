"""The k highest inner products for each query vector, exactly.

Components become integers, floor(256 * x), so scores are exact.  Candidates
and queries are dealt into blocks of bounded size and every pair of blocks is
one task's group.  In a block each dimension is a sorted list, read from the
end that a query's weight favours.  What has been read so far gives a lower
and an upper bound of every candidate's score; reading stops for a query when
few candidates can still reach its k best, and only theirs are worked out.
The best of all blocks are merged at the end.

Vectors that are null, empty or hold null or non-finite components take no
part; vectors of different lengths are never compared.  Ties go to the smaller
id.  A row is no candidate for queries with its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 16384
QUERIES = 2048
TOGETHER = 128  # queries whose bounds are held at once
FEW = 64  # candidates left for which reading on does not pay
_RESULT = "query_id long, vec_id long, score long"


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of up to ``k`` candidates for each query."""
    n = len(ids)
    lists = -np.sort(-vectors, axis=0)  # each dimension from high to low
    place = np.empty(vectors.shape, dtype=np.int64)
    np.put_along_axis(place, np.argsort(-vectors, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    out: list[tuple] = []

    def finish(query: int, left: np.ndarray) -> None:
        left = left[ids[left] != query_ids[query]]
        scores = vectors[left] @ queries[query]
        for at in np.lexsort((ids[left], -scores))[:k]:
            out.append((int(query_ids[query]), int(ids[left[at]]), int(scores[at])))

    open_ = np.arange(len(queries))
    for depth in sorted({max(1, n // 4), max(1, n // 2), max(1, 3 * n // 4)}):
        # Of a list read from the top, unread values lie between its last one
        # and the one read last; likewise from the bottom.
        high, low = place < depth, place >= n - depth
        most = np.hstack([np.where(high, vectors, lists[depth - 1]), np.where(low, vectors, lists[n - depth])]).astype(float)
        least = np.hstack([np.where(high, vectors, lists[-1]), np.where(low, vectors, lists[0])]).astype(float)
        still = []
        for part in np.split(open_, range(TOGETHER, len(open_), TOGETHER)):
            weights = np.hstack([np.maximum(queries[part], 0), np.minimum(queries[part], 0)]).astype(float).T
            floor = least @ weights
            # One more than k, since a query's own row may be among them.
            reach = np.partition(floor, n - k - 1, axis=0)[n - k - 1] if n > k else np.full(len(part), -np.inf)
            able = most @ weights >= reach
            few = able.sum(axis=0) <= max(FEW, 2 * k)
            for column in np.flatnonzero(few):
                finish(part[column], np.flatnonzero(able[:, column]))
            still.append(part[~few])
        open_ = np.concatenate(still)
        if not len(open_):
            return out
    for query in open_:
        finish(query, np.arange(n))
    return out


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id, embedding)."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(whole)
    usable = usable.select(F.col("vec_id").cast("long"), numbers.alias("v"), is_query.alias("asks"), F.size("embedding").alias("d"))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // QUERIES) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = usable.select("vec_id", "v", "d", dealt(blocks).alias("c"), every(query_blocks).alias("q"))
    queries = usable.where("asks").select("vec_id", "v", "d", dealt(query_blocks).alias("q"), every(blocks).alias("c"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = best_in_block(
                left["vec_id"].to_numpy(), np.stack(left["v"]), right["vec_id"].to_numpy(), np.stack(right["v"]), k
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["d", "c", "q"]
    best = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, against all others."""
    return top_scores(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
