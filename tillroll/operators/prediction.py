"""Predicting an amount of every row from its other columns, unseen.

Rows are dealt to folds, and a row's prediction comes from a model that was
fitted on the other folds.  Copies of a row, which differ in nothing but their
id and the amount, are always in one fold, so no model has seen the answer in
a copy either.

The model is a ridge regression of the amount's logarithm.  All that fitting
needs are the sums of products of two columns by fold, which one aggregation
yields, whatever the number of rows.  They are exact decimals: the order in
which tasks finish changes nothing, and neither does a row's own amount change
its prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.encoding import nans_to_nulls

FOLDS = 10
RIDGE = 1.0
LARGEST = 1e4  # in size; larger measures count as this
SUMMED = "decimal(20,8)"


def _known_amount(name: str) -> Column:
    return F.when((F.col(name) > 0) & (F.col(name) < float("inf")), F.log(F.col(name).cast("double")))


def _limited(name: str) -> Column:
    # greatest and least pass over NULL
    return F.when(F.col(name).isNotNull(), F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col(name).cast("double"))))


def _inputs(amounts: Sequence[str], measures: Sequence[str]) -> list[Column]:
    """Each column's value, 0 where it is missing, then 1 for each missing one."""
    values = [*map(_known_amount, amounts), *map(_limited, measures)]
    return [F.coalesce(v, F.lit(0.0)) for v in values] + [v.isNull().cast("double") for v in values]


def _fit(products: np.ndarray) -> np.ndarray:
    """Intercept and weights from the products of (1, inputs, answer).

    Missing values are filled with the mean of the known ones, which is a
    linear change of the inputs and so can be made in the products.
    """
    n, size = products[0, 0], len(products) - 2
    if n == 0:
        return np.zeros(size + 1)
    half = size // 2
    change = np.eye(size + 2)
    for k in range(1, half + 1):
        change[k + half, k] = products[0, k] / max(n - products[0, k + half], 1)
    filled = change.T @ products @ change
    mean = filled[0] / n
    spread = filled / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))[1:-1]
    used = scale > 1e-6
    scaled = spread[1:-1, 1:-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
    weights = np.zeros(size)
    weights[used] = np.linalg.solve(scaled + RIDGE / n * np.eye(used.sum()), spread[1:-1, -1][used] / scale[used]) / scale[used]
    return np.concatenate([[mean[-1] - mean[1:-1] @ weights], change[1:-1, 1:-1] @ weights])


def predict_unseen(df: DataFrame, target: str, amounts: Sequence[str], measures: Sequence[str], id_col: str) -> DataFrame:
    """(id, target, predicted_<target>) for every row of ``df``.

    ``amounts`` are columns that matter by their logarithm, ``measures`` by
    their value.  NaN reads as NULL.  Missing values drop no row; a target that
    is missing, infinite or not above 0 teaches nothing.  Where no other fold
    has a known target, the prediction is 1.
    """
    rows = nans_to_nulls(df)
    traits = [c for c in rows.columns if c not in (id_col, target)]
    inputs = _inputs(amounts, measures)
    names = [f"_x{i}" for i in range(len(inputs))]
    fold = F.pmod(F.xxhash64(*traits), F.lit(FOLDS)).cast("int")
    rows = rows.select(id_col, target, fold.alias("_fold"), *[x.alias(n) for x, n in zip(inputs, names)])

    terms = [F.lit(1.0), *map(F.col, names), F.col("_answer")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    known = rows.withColumn("_answer", _known_amount(target)).where("_answer IS NOT NULL")
    sums = known.groupBy("_fold").agg(*[F.sum((terms[i] * terms[j]).cast(SUMMED)).alias(f"_{i}_{j}") for i, j in pairs])
    products = np.zeros((FOLDS, len(terms), len(terms)))
    for found, *values in sums.collect():  # one row for each fold
        for (i, j), value in zip(pairs, values):
            products[found, i, j] = products[found, j, i] = float(value)
    models = [_fit(sum(products[k] for k in range(FOLDS) if k != own)) for own in range(FOLDS)]

    weights = F.get(F.array(*[F.array(*map(F.lit, m.tolist())) for m in models]), F.col("_fold"))
    answer = sum((F.get(weights, F.lit(i + 1)) * F.col(n) for i, n in enumerate(names)), F.get(weights, F.lit(0)))
    bounded = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), answer))
    return rows.select(id_col, target, F.exp(bounded).alias(f"predicted_{target}"))


def prediction_error(predictions: DataFrame, target: str) -> DataFrame:
    """One row over the rows with a known target: their number, the share of
    the logarithm's variance that the predictions leave unexplained, and the
    median factor by which they are off."""
    known = predictions.select(_known_amount(target).alias("y"), F.log(f"predicted_{target}").alias("p")).where("y IS NOT NULL")
    off = F.col("p") - F.col("y")
    spread = F.var_pop("y") * F.count("*")
    return known.agg(
        F.count("*").alias("n_known"),
        F.when(spread > 0, F.sum(off * off) / spread).alias("unexplained_share"),
        F.exp(F.percentile_approx(F.abs(off), 0.5, 10000)).alias("median_factor"),
    )
