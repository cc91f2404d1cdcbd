"""Customer groups against the best of all splits, on small made-up rows."""

from collections import defaultdict

import numpy as np
import pytest

from tillroll.operators.clusters import MEASURES, customer_clusters, customer_measures, fit_centres, standardised


def splits(n, k):
    """Every way to put n rows into at most k groups."""
    stack = [[0]]
    while stack:
        labels = stack.pop()
        if len(labels) == n:
            yield labels
        else:
            stack += [[*labels, g] for g in range(min(max(labels) + 2, k))]


def cost(x, labels):
    return sum(((x[np.array(labels) == g] - x[np.array(labels) == g].mean(axis=0)) ** 2).sum() for g in set(labels))


@pytest.mark.parametrize("seed", range(3))
def test_close_to_the_best_split(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.lognormal(sigma=1.5, size=(9, 3)), 3)
    points = spark.createDataFrame([(str(i), row.tolist()) for i, row in enumerate(x)], "id string, x array<double>").repartition(3)
    centres = fit_centres(points, 4)
    labels = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert cost(x, labels) <= 1.1 * min(cost(x, s) for s in splits(9, 4))


def test_customers_by_descending_spend(spark):
    schema = "CustomerID string, InvoiceNo string, Quantity int, UnitPrice decimal(8,2)"
    rows = [(str(c), f"{c}-{i}", 1, 10 * (c // 3) + 1) for c in range(12) for i in range(3)]
    rows += [(None, "x", 1, 5), ("unpriced", "y", None, 5)]
    table = spark.createDataFrame(rows, schema.replace("decimal(8,2)", "int")).selectExpr("* EXCEPT (UnitPrice)", "CAST(UnitPrice AS decimal(8,2)) AS UnitPrice")
    found = defaultdict(set)
    for r in customer_clusters(table).collect():
        found[r.cluster].add(r.CustomerID)
    assert dict(found) == {4 - g: {str(c) for c in range(3 * g, 3 * g + 3)} for g in range(4)}
    assert customer_clusters(table.limit(0)).isEmpty()
    x = np.array([r.x for r in standardised(customer_measures(table), MEASURES).collect()])
    assert x.shape == (12, 4) and (x[:, 0] == 0).all() and np.allclose(x[:, 1].std(), 1)
