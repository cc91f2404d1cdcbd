"""Grouping customers by buying behaviour, without preset limits.

A distributed k-means with many starts.  Every pass over the customers serves
all starts at once, and a task passes on only a few sums for each, so the
number of passes does not depend on the number of starts.  Starting centres are
drawn one by one, each with a chance in proportion to the squared distance from
those drawn before; the draws follow a hash of the customer id, so a run can be
repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.session import new_work_path
from tillroll.sources.tables import materialize

MEASURES = ["lines", "spent", "mean_value", "invoices"]
STARTS = 32
MOST_ROUNDS = 50
SETTLED = 1e-4  # gain of the best start, as a share, below which rounds end


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per known customer with a priced line: number of lines, sum and mean of
    their values, and distinct invoices."""
    value = line_revenue()
    per_customer = lines.where("CustomerID IS NOT NULL").groupBy("CustomerID").agg(
        F.count("*").cast("double").alias("lines"),
        F.sum(value).cast("double").alias("spent"),
        F.count(value).alias("priced"),
        F.count_distinct("InvoiceNo").cast("double").alias("invoices"),
    )
    return per_customer.where("priced > 0").select(
        "CustomerID", "lines", "spent", (F.col("spent") / F.col("priced")).alias("mean_value"), "invoices"
    )


def standardised(rows: DataFrame, measures: list[str]) -> DataFrame:
    """``rows`` with ``x``, the measures by mean and population standard
    deviation; a constant measure becomes 0."""
    found = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in measures for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    x = [
        (F.col(c) - found[f"avg_{c}"]) / found[f"stddev_pop_{c}"] if found[f"min_{c}"] != found[f"max_{c}"] else F.lit(0.0)
        for c in measures
    ]
    return rows.withColumn("x", F.array(*x))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances [start, row, centre]."""
    return ((x[None, :, None, :] - centres[:, None, :, :]) ** 2).sum(axis=3)


def _chances(ids: np.ndarray, start: int, step: int) -> np.ndarray:
    """A number between 0 and 1 for each hashed id."""
    mixed = (ids ^ np.uint64(start << 8 | step)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(11)).astype(float) / 2**53 + 2**-54


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), 4096):
            yield frame.iloc[at : at + 4096]


def fit_centres(points: DataFrame, k: int, starts: int = STARTS) -> np.ndarray:
    """Centres [k, measure] of the best start over ``points`` (id, x)."""
    width = points.select(F.size("x")).first()
    if width is None:
        return np.empty((0, 0))
    dims = [f"x{i}" for i in range(width[0])]
    coordinates = ", ".join(f"{d} double" for d in dims)
    hashed = points.select(F.xxhash64("id").alias("h"), "x")

    centres = np.empty((starts, 0, len(dims)))
    for step in range(k):

        def draw(frames: Iterator[pd.DataFrame], centres: np.ndarray = centres, step: int = step) -> Iterator[pd.DataFrame]:
            for frame in _batches(frames):
                x, ids = np.stack(frame["x"]), frame["h"].to_numpy().view(np.uint64)
                far = _squares(x, centres).min(axis=2) if step else np.ones((starts, len(x)))
                chance = np.stack([_chances(ids, start, step) for start in range(starts)])
                wait = np.divide(-np.log(chance), far, out=np.full(far.shape, np.inf), where=far > 0)
                first = wait.argmin(axis=1)
                rows = pd.DataFrame(x[first], columns=dims)
                yield rows.assign(start=range(starts), wait=wait[np.arange(starts), first])

        drawn = hashed.mapInPandas(draw, f"{coordinates}, start int, wait double")
        chosen = drawn.groupBy("start").agg(F.min(F.struct("wait", *dims)).alias("c")).orderBy("start").select("c.*").toPandas()
        centres = np.concatenate([centres, chosen[dims].to_numpy()[:, None]], axis=1)

    best = np.inf
    for _ in range(MOST_ROUNDS):

        def add_up(frames: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            totals = np.zeros((starts, k, 2 + len(dims)))
            for frame in _batches(frames):
                x = np.stack(frame["x"])
                far = _squares(x, centres)
                nearest = far.argmin(axis=2)
                for total, at, cost in zip(totals, nearest, far.min(axis=2)):
                    for column, weight in enumerate([np.ones(len(x)), cost, *x.T]):
                        total[:, column] += np.bincount(at, weight, minlength=k)
            start, centre = np.indices((starts, k)).reshape(2, -1)
            rows = pd.DataFrame(totals.reshape(starts * k, -1), columns=["n", "cost", *dims])
            yield rows.assign(start=start, centre=centre)

        sums = hashed.mapInPandas(add_up, f"n double, cost double, {coordinates}, start int, centre int")
        rows = sums.groupBy("start", "centre").agg(*[F.sum(c).alias(c) for c in ("n", "cost", *dims)])
        rows = rows.orderBy("start", "centre").toPandas()
        n = rows["n"].to_numpy().reshape(starts, k, 1)
        costs = rows["cost"].to_numpy().reshape(starts, k).sum(axis=1)
        winner = centres[costs.argmin()]
        if costs.min() >= best * (1 - SETTLED):
            break
        best = costs.min()
        centres = np.where(n > 0, rows[dims].to_numpy().reshape(starts, k, -1) / np.maximum(n, 1), centres)
    return winner


def customer_clusters(lines: DataFrame, k: int = 5) -> DataFrame:
    """(CustomerID, cluster): 1 has the highest mean spend, up to ``k`` the
    lowest.  With fewer than ``k`` different customers, each is a cluster."""
    measured = materialize(customer_measures(lines), new_work_path(lines.sparkSession, "customer_measures"))
    points = materialize(
        standardised(measured, MEASURES).select(F.col("CustomerID").alias("id"), "spent", "x"),
        new_work_path(lines.sparkSession, "customer_points"),
    )
    centres = fit_centres(points, k)
    if not len(centres):
        return points.select(F.col("id").alias("CustomerID"), F.lit(0).alias("cluster"))

    def far(centre: np.ndarray):
        return sum((F.col("x")[i] - float(c)) * (F.col("x")[i] - float(c)) for i, c in enumerate(centre))

    nearest = F.array_min(F.array(*[F.struct(far(c).alias("far"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]))
    placed = points.select("id", "spent", nearest["centre"].alias("centre"))
    by_spend = placed.groupBy("centre").agg(F.avg("spent").alias("mean")).orderBy(F.desc("mean"), "centre").collect()
    number = F.create_map(*[F.lit(v) for i, row in enumerate(by_spend, 1) for v in (row.centre, i)])
    return placed.select(F.col("id").alias("CustomerID"), number[F.col("centre")].alias("cluster"))
