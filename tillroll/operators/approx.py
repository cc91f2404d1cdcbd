"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a few
  kilobytes per group whatever the group's size; small groups stay in the
  sketch's exact list mode.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use Misra-Gries summaries built per task and merged: each
  task keeps at most ``k`` counters, and the merged estimate of any group's
  total is within W / (k + 1) of the truth, W being the sum of absolute
  weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 buckets: relative standard error about 0.8%


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (an aggregate).

    Sketches skip empty strings, so every value gets a character before it.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k))


def approx_count_distinct(df: DataFrame, col: str, name: str, by: Sequence[str] = (), lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group (or overall), the estimated distinct count of ``col``."""
    est = approx_distinct(col, lg_k).cast("bigint").alias(name)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """(quantile, value) rows; each value is a data value whose rank is
    within n / accuracy of quantile x n."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = df.agg(F.percentile_approx(F.col(col).cast("double"), qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("quantile"), F.col("value").cast("double").alias("value")
    )


def _misra_gries(keys: list[str], weight: str, k: int):
    """Per-task summary: at most k positive and k negative counters.

    NULL keys are grouped through an explicit flag column, since pandas
    index alignment does not treat missing labels as equal.
    """
    flags = [f"_{c}_null" for c in keys]
    group = [x for pair in zip(flags, keys) for x in pair]

    def reduce(state):
        import numpy as np

        for col in ("pos", "neg"):
            vals = state[col].to_numpy()
            if int((vals > 0).sum()) > k:
                threshold = np.partition(vals, -(k + 1))[-(k + 1)]
                state[col] = np.clip(vals - threshold, 0, None)
        return state[(state["pos"] > 0) | (state["neg"] > 0)]

    def run(batches):
        import pandas as pd

        state = None
        for pdf in batches:
            pdf = pdf[pdf[weight].notna()]
            if pdf.empty:
                continue
            q = pdf[weight].astype("int64")
            part = pd.DataFrame({"pos": q.clip(lower=0), "neg": (-q).clip(lower=0)})
            for c, f in zip(keys, flags):
                part[f] = pdf[c].isna()
                part[c] = pdf[c].fillna("")
            grouped = part.groupby(group, sort=False)[["pos", "neg"]].sum().reset_index()
            state = grouped if state is None else (
                pd.concat([state, grouped]).groupby(group, sort=False)[["pos", "neg"]].sum().reset_index()
            )
            state = reduce(state)
        if state is None or state.empty:
            return
        out = pd.DataFrame({c: state[c].where(~state[f], None) for c, f in zip(keys, flags)})
        out["pos"] = state["pos"].astype("int64").to_numpy()
        out["neg"] = state["neg"].astype("int64").to_numpy()
        yield out

    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], weight: str, k: int = 1000) -> DataFrame:
    """Estimated weight totals of the heaviest groups, as (keys..., estimate).

    Signed weights are split into a positive and a negative summary.  Any
    group's estimate is within (sum of |weight|) / (k + 1) of its true total;
    groups absent from every summary are within that bound of 0.
    """
    keys = list(keys)
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys] + ["pos bigint", "neg bigint"])
    parts = df.select(*keys, weight).mapInPandas(_misra_gries(keys, weight, k), schema)
    return parts.groupBy(*keys).agg((F.sum("pos") - F.sum("neg")).alias("estimate"))


def approx_top(df: DataFrame, keys: Sequence[str], weight: str, n: int = 10, k: int = 1000, name: str = "Total_Quantity") -> DataFrame:
    """The ``n`` groups with the largest estimated totals, ranked 1..n."""
    est = heavy_hitters(df, keys, weight, k).withColumnRenamed("estimate", name)
    order = [F.col(name).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    top = est.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, name)
