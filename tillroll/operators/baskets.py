"""Products that are often bought on one invoice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import is_cancellation
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

TOGETHER = 2048  # baskets counted by one matrix product


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct product codes of every invoice that is no cancellation;
    NULL and empty codes are left out, and so are invoices without others."""
    sold = lines.where(~is_cancellation("InvoiceNo") & (F.col("StockCode") != ""))
    return sold.groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("products"))


def bought_together(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of products that are together in at least ``percent`` of all
    baskets, with the share of each product's baskets and the lift.

    Only products that reach the limit alone can reach it in a pair, and there
    are at most 100 / percent times as many of them as products in a mean
    basket, whatever the size of the table.  A task therefore counts all pairs
    in one square table and passes on its non-zero cells; no basket, however
    large, is unrolled into rows of pairs.
    """
    spark = lines.sparkSession
    stored = materialize(baskets(lines).select("products"), new_work_path(spark, "baskets"))
    total = stored.count()
    alone = stored.select(F.explode("products").alias("product")).groupBy("product").count()
    frequent = sorted(tuple(r) for r in alone.where(F.col("count") * 100 >= percent * total).collect())
    place = {product: i for i, (product, _) in enumerate(frequent)}

    def count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(place), len(place)), dtype=np.int64)
        for frame in frames:
            for start in range(0, len(frame), TOGETHER):
                some = frame["products"].iloc[start : start + TOGETHER]
                cells = [(row, place[p]) for row, products in enumerate(some) for p in products if p in place]
                held = np.zeros((len(some), len(place)), dtype=np.float32)
                held[tuple(np.array(cells, dtype=np.int64).reshape(-1, 2).T)] = 1
                counts += (held.T @ held).astype(np.int64)
        a, b = np.nonzero(np.triu(counts, 1))
        yield pd.DataFrame({"a": a, "b": b, "n": counts[a, b]})

    pairs = stored.mapInPandas(count_pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("invoices"))
    of_a = spark.createDataFrame([(i, *row) for i, row in enumerate(frequent)], "a int, product_a string, n_a long")
    of_b = of_a.toDF("b", "product_b", "n_b")
    often = pairs.where(F.col("invoices") * 100 >= percent * total)
    return often.join(F.broadcast(of_a), "a").join(F.broadcast(of_b), "b").select(
        "product_a",
        "product_b",
        "invoices",
        (F.col("invoices") / F.col("n_a")).alias("share_of_a"),
        (F.col("invoices") / F.col("n_b")).alias("share_of_b"),
        (F.col("invoices").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
