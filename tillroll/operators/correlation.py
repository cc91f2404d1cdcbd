"""Pearson correlation matrices, pairs and heat-map cells.

Each coefficient uses only the rows where both of its columns are present,
so the moments are computed per pair.  All pairs of the upper triangle come
from one pass over the data (see :func:`pair_moments`); the matrix is then
mirrored.  Everything after that pass has at most k x k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import significant_label
from tillroll.operators.encoding import numeric_columns
from tillroll.operators.ordering import rank_small


def pearson(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """r from co-moments; NULL for fewer than 2 rows or a constant column."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


_MOMENT_SCHEMA = (
    "i int, j int, n bigint, ma double, mb double, saa double, sbb double, sab double, "
    "amin double, amax double, bmin double, bmax double"
)


def _partition_moments(k: int):
    """Per-partition co-moments of every column pair over rows where both are
    present, as one row per pair (i <= j).

    Values are shifted by the partition's first-batch means before the
    masked matrix products, and reported as pair means plus centred sums so
    partitions can be merged without loss of precision.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        shift = None
        n = sa = saa = sab = lo = hi = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            if x.shape[0] == 0:
                continue
            present = ~np.isnan(x)
            if shift is None:
                with np.errstate(invalid="ignore"):
                    shift = np.where(present.any(axis=0), np.nanmean(np.where(present, x, np.nan), axis=0), 0.0)
                shift = np.nan_to_num(shift)
                n = np.zeros((k, k))
                sa = np.zeros((k, k))
                saa = np.zeros((k, k))
                sab = np.zeros((k, k))
                lo = np.full((k, k), np.inf)
                hi = np.full((k, k), -np.inf)
            m = present.astype("float64")
            a = np.where(present, x - shift, 0.0)
            n += m.T @ m
            sa += a.T @ m
            saa += (a * a).T @ m
            sab += a.T @ a
            for j in range(k):
                rows_j = present[:, j]
                if rows_j.any():
                    sub = np.where(present[rows_j], x[rows_j], np.nan)
                    with np.errstate(invalid="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        if shift is None:
            return
        rows = []
        for i in range(k):
            for j in range(i, k):
                cnt = n[i, j]
                if cnt <= 0:
                    continue
                si, sj = sa[i, j], sa[j, i]
                rows.append((
                    i, j, int(cnt),
                    shift[i] + si / cnt, shift[j] + sj / cnt,
                    saa[i, j] - si * si / cnt, saa[j, i] - sj * sj / cnt, sab[i, j] - si * sj / cnt,
                    lo[i, j], hi[i, j], lo[j, i], hi[j, i],
                ))
        cols = ["i", "j", "n", "ma", "mb", "saa", "sbb", "sab", "amin", "amax", "bmin", "bmax"]
        yield pd.DataFrame(rows, columns=cols)

    return run


def pair_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(i, j, n, sxx, syy, sxy) for every pair i <= j of ``features``, over
    the rows where both values are present (NULL and NaN are missing).

    One pass over the data: each task reduces its rows to k x k moment
    matrices with vectorised products (the JVM aggregate path degrades with
    hundreds of aggregate buffers), then partitions are merged with the
    parallel-variance formula on at most (tasks x k^2) rows.
    """
    k = len(features)
    data = df.select(*[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)])
    parts = data.mapInPandas(_partition_moments(k), _MOMENT_SCHEMA)
    # Pair-wide means by a window over the same keys as the final grouping,
    # so the partials are shuffled once and computed once.
    w = Window.partitionBy("i", "j")
    with_means = parts.select(
        "*",
        (F.sum(F.col("n") * F.col("ma")).over(w) / F.sum("n").over(w)).alias("_ma"),
        (F.sum(F.col("n") * F.col("mb")).over(w) / F.sum("n").over(w)).alias("_mb"),
    )
    da = F.col("ma") - F.col("_ma")
    db = F.col("mb") - F.col("_mb")
    merged = with_means.groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("saa") + F.col("n") * da * da).alias("sxx"),
        F.sum(F.col("sbb") + F.col("n") * db * db).alias("syy"),
        F.sum(F.col("sab") + F.col("n") * da * db).alias("sxy"),
        (F.min("amin") == F.max("amax")).alias("a_constant"),
        (F.min("bmin") == F.max("bmax")).alias("b_constant"),
    )
    # A column that is constant over the pair's rows has exactly zero spread,
    # whatever rounding the merge of partition means left behind.
    return merged.select(
        "i", "j", "n",
        F.when(F.col("a_constant"), F.lit(0.0)).otherwise(F.col("sxx")).alias("sxx"),
        F.when(F.col("b_constant"), F.lit(0.0)).otherwise(F.col("syy")).alias("syy"),
        F.when(F.col("a_constant") | F.col("b_constant"), F.lit(0.0)).otherwise(F.col("sxy")).alias("sxy"),
    )


def _pair_r_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, r) for all k x k ordered pairs."""
    names = F.array(*[F.lit(f) for f in features])
    mom = pair_moments(df, features)
    r = F.when(
        F.col("i") == F.col("j"),
        F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.lit(1.0)),
    ).otherwise(pearson(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")))
    upper = mom.select("i", "j", r.alias("r"))
    both = upper.unionByName(upper.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    k = len(features)
    grid = df.sparkSession.range(k * k).select(
        (F.col("id") / k).cast("int").alias("i"), (F.col("id") % k).cast("int").alias("j")
    )
    cells = grid.join(F.broadcast(both), ["i", "j"], "left")
    return cells.select(
        "i", "j",
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        "r",
    )


def corr_matrix(df: DataFrame, features: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """k rows (``feature`` plus one double column per feature), in feature
    order.  Default features: every numeric column not in ``exclude``."""
    feats = list(features) if features is not None else numeric_columns(df, exclude)
    cells = _pair_r_table(df, feats)
    wide = cells.groupBy("i", "feature_a").pivot("feature_b", feats).agg(F.first("r"))
    return wide.orderBy("i").select(F.col("feature_a").alias("feature"), *[F.col(f) for f in feats])


def corr_pairs(df: DataFrame, features: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """k x k rows (feature_a, feature_b, r): diagonal, both directions and
    undefined cells included."""
    feats = list(features) if features is not None else numeric_columns(df, exclude)
    return _pair_r_table(df, feats).select("feature_a", "feature_b", "r")


def matrix_to_pairs(matrix: DataFrame) -> DataFrame:
    """Unpivot a matrix (feature + one column per feature) into pairs."""
    feats = [c for c in matrix.columns if c != "feature"]
    return matrix.unpivot(["feature"], feats, "feature_b", "r").withColumnRenamed("feature", "feature_a")


def corr_pairs_sorted(pairs: DataFrame) -> DataFrame:
    """Pairs with ``position``: r ascending, undefined last, ties by names."""
    order = [F.col("r").asc_nulls_last(), F.col("feature_a").asc(), F.col("feature_b").asc()]
    return rank_small(pairs, order, "position")


def strong_correlations(pairs: DataFrame, low: float = 0.5, high: float = 1.0, digits: int = 12) -> DataFrame:
    """Pairs with low < r < high after rounding r to ``digits`` places.

    The rounding keeps a diagonal computed as 0.9999999999999999 out.
    """
    return pairs.where(is_strong("r", low, high, digits))


def is_strong(r: str, low: float = 0.5, high: float = 1.0, digits: int = 12) -> Column:
    """low < r < high after rounding; NULL for an undefined r."""
    rounded = F.round(F.col(r), digits)
    return (rounded > low) & (rounded < high)


def heatmap_cells(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Positioned cells with a two-significant-digit label for annotation."""
    arr = F.array(*[F.lit(f) for f in features])
    return pairs.select(
        (F.array_position(arr, F.col("feature_a")) - 1).cast("int").alias("row_pos"),
        (F.array_position(arr, F.col("feature_b")) - 1).cast("int").alias("col_pos"),
        "feature_a",
        "feature_b",
        "r",
        significant_label("r", 2).alias("label"),
    )


def corr_by_group(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group: rows with both values, and Pearson r of x and y."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(yd, xd)
    return df.groupBy(group).agg(
        n.alias("n"),
        pearson(n, F.regr_sxx(yd, xd), F.regr_syy(yd, xd), F.regr_sxy(yd, xd)).alias("r"),
    )
