"""Predictions of films' gross, on made-up films and on the given table."""

import math
import random

import numpy as np
import pytest

from tillroll.operators.prediction import RIDGE, _fit, predict_unseen, prediction_error
from tillroll.plans.movie_jobs import movie_gross_prediction_error, predict_movie_gross

SCHEMA = "film_id long, name string, budget double, votes double, score double, gross double"


def predicted(spark, rows):
    found = predict_unseen(spark.createDataFrame(rows, SCHEMA), "gross", ["budget", "votes"], ["score"], "film_id")
    return {r.film_id: r.predicted_gross for r in found.collect()}


@pytest.fixture(scope="module")
def films():
    rng = random.Random(1)
    rows = []
    for i in range(120):
        budget, votes = math.exp(rng.gauss(16, 1)), math.exp(rng.gauss(10, 2))
        rows.append((i, f"film {i}", budget, votes, rng.uniform(2, 9), 3 * budget**0.8 * votes**0.5))
    return rows


def test_a_film_and_its_copy_never_teach_their_own_model(spark, films):
    odd = [
        (200, *films[0][1:5], None),
        (201, "no facts", None, float("nan"), None, float("inf")),
        (202, "extreme", 1e308, float("inf"), -1e300, -5.0),
    ]
    before = predicted(spark, films + odd)
    assert len(before) == 123 and all(0 < p < math.inf for p in before.values())
    assert before[200] == before[0]
    changed = [(*films[0][:5], 1.0), *films[1:], (200, *films[0][1:5], 1e15), *odd[1:]]
    after = predicted(spark, changed)
    assert after[0] == before[0] == after[200]
    assert sum(after[i] != before[i] for i in range(1, 120)) > 80


def test_follows_a_known_rule(spark, films):
    found = predicted(spark, films)
    assert all(abs(math.log(found[r[0]] / r[5])) < 0.2 for r in films)


def test_without_known_gross(spark, films):
    assert set(predicted(spark, [(*r[:5], None) for r in films[:3]]).values()) == {1.0}
    assert predicted(spark, []) == {}


def test_weights_equal_a_regression_on_filled_rows():
    rng = np.random.default_rng(2)
    x, missing = rng.normal(5, 2, (50, 2)), rng.random((50, 2)) < 0.3
    y = x @ [1.0, -2.0] + rng.normal(size=50)
    raw = np.hstack([np.ones((50, 1)), np.where(missing, 0, x), missing, y[:, None]])
    weights = _fit(raw.T @ raw)
    filled = np.hstack([np.where(missing, np.nanmean(np.where(missing, np.nan, x), axis=0), x), missing])
    z = (filled - filled.mean(axis=0)) / filled.std(axis=0)
    ridge = np.linalg.solve(z.T @ z + RIDGE * np.eye(4), z.T @ (y - y.mean()))
    assert np.allclose(raw[:, :-1] @ weights, z @ ridge + y.mean())


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_error_on_the_film_table(spark, data_root, size):
    rows = predict_movie_gross(spark, f"{data_root}/{size}").toPandas()
    known = rows[rows.gross > 0]
    y, p = np.log(known.gross), np.log(known.predicted_gross)
    share = ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    report = movie_gross_prediction_error(spark, f"{data_root}/{size}").first()
    assert share < 0.4 and math.isclose(report.unexplained_share, share) and report.n_known == len(known)
    assert prediction_error(spark.createDataFrame([], "gross double, predicted_gross double"), "gross").first().n_known == 0
