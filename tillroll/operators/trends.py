"""Bounded summaries behind scatter and trend plots.

A plot of a large table needs a fixed amount of data, not every row: binned
counts for the scatter, a fitted line with a confidence band for the trend.
All of them are one or two distributed aggregations whose outputs do not
grow with the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import scalars
from tillroll.operators.correlation import pearson

Z_95 = 1.959963984540054  # two-sided 95% normal quantile


def _both(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), *[c for c in df.columns if c not in (x, y)]
    )


def _bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1..bins equal-width bin; the maximum goes to the last bin and a
    constant axis puts everything in bin 1."""
    b = F.width_bucket(v, lo, hi, F.lit(bins))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(b, F.lit(bins))).cast("int")


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Counts per (x_bin, y_bin) cell over rows with both values; empty cells
    are absent.  At most bins x bins rows."""
    data = _both(df, x, y).select("_x", "_y")
    b = scalars(data.agg(F.min("_x").alias("_x0"), F.max("_x").alias("_x1"), F.min("_y").alias("_y0"), F.max("_y").alias("_y1")))
    binned = data.select(
        _bin(F.col("_x"), b["_x0"], b["_x1"], bins).alias("x_bin"),
        _bin(F.col("_y"), b["_y0"], b["_y1"], bins).alias("y_bin"),
    )
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept and r2 of the least-squares line y ~ x.

    NULL slope, intercept and r2 for a constant x or fewer than two rows;
    r2 is the square of Pearson's r (NULL too when y is constant).
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(yd, xd)
    sxx, syy, sxy = F.regr_sxx(yd, xd), F.regr_syy(yd, xd), F.regr_sxy(yd, xd)
    defined = (n >= 2) & (sxx > 0)
    r = pearson(n, sxx, syy, sxy)
    return df.agg(
        n.alias("n"),
        F.when(defined, F.regr_slope(yd, xd)).alias("slope"),
        F.when(defined, F.regr_intercept(yd, xd)).alias("intercept"),
        (r * r).alias("r2"),
    )


def _moments(df: DataFrame, x: str, y: str) -> DataFrame:
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.regr_count(yd, xd).alias("n"),
        F.regr_avgx(yd, xd).alias("mx"),
        F.regr_avgy(yd, xd).alias("my"),
        F.regr_sxx(yd, xd).alias("sxx"),
        F.regr_sxy(yd, xd).alias("sxy"),
        F.regr_syy(yd, xd).alias("syy"),
        F.min(F.when(yd.isNotNull(), xd)).alias("x0"),
        F.max(F.when(yd.isNotNull(), xd)).alias("x1"),
    )


def _grid(moments: DataFrame, points: int) -> DataFrame:
    """``points`` evenly spaced x values from the minimum to the maximum."""
    step = F.when(F.lit(points) > 1, (F.col("x1") - F.col("x0")) / F.lit(max(points - 1, 1))).otherwise(F.lit(0.0))
    return moments.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn(
        "x", F.col("x0") + F.col("point") * step
    )


def trend_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = Z_95) -> DataFrame:
    """The fitted line and its closed-form confidence band at ``points`` x.

    fit = mean_y + slope (x - mean_x); the band is fit -/+ z s
    sqrt(1/n + (x - mean_x)^2 / Sxx) with s^2 = (Syy - slope Sxy) / (n - 2).
    No rows when n < 3 or x is constant.
    """
    m = _moments(df, x, y).where((F.col("n") >= 3) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    s = F.sqrt(F.greatest((F.col("syy") - slope * F.col("sxy")) / (F.col("n") - 2), F.lit(0.0)))
    g = _grid(m, points)
    fit = F.col("my") + slope * (F.col("x") - F.col("mx"))
    half = F.lit(z) * s * F.sqrt(F.lit(1.0) / F.col("n") + (F.col("x") - F.col("mx")) ** 2 / F.col("sxx"))
    return g.select(
        F.col("point").cast("int").alias("point"),
        F.col("x"),
        fit.alias("fit"),
        (fit - half).alias("lower"),
        (fit + half).alias("upper"),
    )


def poisson_weight(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the distribution
    function; the thresholds are e^-1 * sum(1/i!) for i <= k, as far as
    double precision tells them apart."""
    thresholds, cumulative = [], math.exp(-1.0)
    while not thresholds or cumulative > thresholds[-1]:
        thresholds.append(cumulative)
        cumulative += math.exp(-1.0) / math.factorial(len(thresholds))
    expr = F.when(u < F.lit(thresholds[0]), F.lit(0))
    for k, threshold in enumerate(thresholds[1:], 1):
        expr = expr.when(u < F.lit(threshold), F.lit(k))
    return expr.otherwise(F.lit(len(thresholds)))


def bootstrap_uniform(row_id: Column, replicate: Column, seed: int) -> Column:
    """A uniform in [0, 1) from a hash of (row id, replicate, seed).

    Deterministic: a recomputed task (after a lost executor) draws the same
    weights, whatever the partitioning.
    """
    h = F.xxhash64(row_id, replicate, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    id_col: str,
    replicates: int = 1000,
    points: int = 100,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Confidence band of the least-squares line by resampling rows.

    Poisson bootstrap: in replicate b every row is counted w ~ Poisson(1)
    times, which approximates resampling with replacement without shuffling
    rows.  Each replicate's line comes from weighted moments (a partial
    aggregate per task, then ``replicates`` rows); the band at each of
    ``points`` x values is the percentile interval of the replicate lines.
    Columns: point, x, fit (full-data line), lower, upper.
    """
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    m = _moments(data, "_x", "_y")
    c = scalars(m.select("mx", "my"))
    centred = data.select("_id", (F.col("_x") - c["mx"]).alias("_cx"), (F.col("_y") - c["my"]).alias("_cy"))
    rep = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    weighted = centred.select("*", rep).withColumn(
        "w", poisson_weight(bootstrap_uniform(F.col("_id"), F.col("b"), seed)).cast("double")
    ).where(F.col("w") > 0)
    per_rep = weighted.groupBy("b").agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("_cx")).alias("sx"),
        F.sum(F.col("w") * F.col("_cy")).alias("sy"),
        F.sum(F.col("w") * F.col("_cx") * F.col("_cx")).alias("sxx_b"),
        F.sum(F.col("w") * F.col("_cx") * F.col("_cy")).alias("sxy_b"),
    )
    bx = F.col("sx") / F.col("sw")
    by = F.col("sy") / F.col("sw")
    den = F.col("sxx_b") - F.col("sx") * bx
    lines = per_rep.select(
        "b",
        F.when(den > 0, (F.col("sxy_b") - F.col("sx") * by) / den).alias("slope_b"),
        bx.alias("cx_b"),
        by.alias("cy_b"),
    ).where(F.col("slope_b").isNotNull())
    good = m.where((F.col("n") >= 3) & (F.col("sxx") > 0))
    grid = _grid(good, points).select("point", "x", "mx", "my", (F.col("my") + F.col("sxy") / F.col("sxx") * (F.col("x") - F.col("mx"))).alias("fit"))
    # Every replicate line is evaluated at every grid point: replicates x
    # points rows, bounded by the parameters, not by the data.  The grid has
    # at most ``points`` rows, so it is broadcast.
    per_point = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    preds = per_point.join(F.broadcast(grid), "point").select(
        "point", "x", "fit",
        (F.col("my") + F.col("cy_b") + F.col("slope_b") * (F.col("x") - F.col("mx") - F.col("cx_b"))).alias("pred"),
    )
    alpha = (1.0 - level) / 2.0
    return preds.groupBy("point", "x", "fit").agg(
        F.percentile(F.col("pred"), F.lit(alpha)).alias("lower"),
        F.percentile(F.col("pred"), F.lit(1.0 - alpha)).alias("upper"),
    ).select(F.col("point").cast("int").alias("point"), "x", "fit", "lower", "upper")


def linear_model_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Least squares y = intercept + b1 x1 + b2 x2 over rows with all three.

    Solved in closed form from population (co)variances, which Spark
    aggregates stably.  Coefficients and r2 are NULL when the minimiser is not
    unique (fewer than 3 rows, a constant regressor, or collinear ones); r2 is
    NULL when y is constant.
    """
    a, b, t = F.col(x1).cast("double"), F.col(x2).cast("double"), F.col(y).cast("double")
    data = df.where(a.isNotNull() & b.isNotNull() & t.isNotNull())
    m = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("m1"), F.avg(b).alias("m2"), F.avg(t).alias("my"),
        F.var_pop(a).alias("c11"), F.var_pop(b).alias("c22"), F.covar_pop(a, b).alias("c12"),
        F.covar_pop(a, t).alias("c1y"), F.covar_pop(b, t).alias("c2y"), F.var_pop(t).alias("cyy"),
    )
    c11, c22, c12, c1y, c2y, cyy = (F.col(c) for c in ("c11", "c22", "c12", "c1y", "c2y", "cyy"))
    det = c11 * c22 - c12 * c12
    unique = (F.col("n") >= 3) & (c11 > 0) & (c22 > 0) & (det > F.lit(1e-12) * c11 * c22)
    b1 = (c22 * c1y - c12 * c2y) / det
    b2 = (c11 * c2y - c12 * c1y) / det
    return m.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(unique, F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        F.when(unique, b1).alias(f"{x1}_coef"),
        F.when(unique, b2).alias(f"{x2}_coef"),
        F.when(unique & (cyy > 0), (b1 * c1y + b2 * c2y) / cyy).alias("r2"),
    )
