import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import correlation as R
from tillroll.operators import encoding as E
from tillroll.operators import ordering as O
from tillroll.operators import profiling as P
from tillroll.operators import trends as T
from tillroll.plans.movie_jobs import write_encoded


def test_impute_then_truncate(spark):
    df = spark.createDataFrame([(1.0,), (4.4,), (None,), (float("nan"),)], "budget double")
    filled = [r.budget for r in E.impute_mean(df, ["budget"]).collect()]
    assert filled[:2] == [1.0, 4.4] and all(abs(v - 2.7) < 1e-12 for v in filled[2:])
    ints = [r.budget for r in E.truncate_to_long(E.impute_mean(df, ["budget"]), ["budget"]).collect()]
    assert ints == [1, 4, 2, 2]
    neg = spark.createDataFrame([(-2.7,)], "x double")
    assert E.truncate_to_long(neg, ["x"]).collect()[0].x == -2


def test_each_column_reads_its_own_part_of_the_dictionary(spark, tmp_path):
    films = spark.createDataFrame([(1, "b", "x"), (2, "a", None), (3, "b", "y")], "film_id long, genre string, star string")
    write_encoded(films, str(tmp_path / "encoded"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "encoded/films")).collect())) == [(1, 1, 0), (2, 0, -1), (3, 1, 1)]
    dictionary = spark.read.parquet(str(tmp_path / "encoded/categories"))
    read = dictionary.where("column = 'genre'").select("value", "code")
    assert "PartitionFilters: [isnotnull(column" in read._jdf.queryExecution().toString()
    assert {tuple(r) for r in read.collect()} == {("a", 0), ("b", 1)}


def test_all_missing_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "gross double")
    assert [r.gross for r in E.impute_mean(df, ["gross"]).collect()] == [None, None]


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None if i == 0 else 1.0, "") for i in range(8)], "a double, b string")
    got = dict(P.missing_percent(df).collect())
    assert got == {"a": 12, "b": 0}


def test_category_codes_sort_by_code_point_and_nulls_get_minus_one(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "B"), (5, "b")], "id long, t string")
    got = dict(E.encode_categories(df, ["t"]).select("id", "t").collect())
    assert got == {1: 2, 2: 1, 3: -1, 4: 0, 5: 2}


def test_global_position_matches_a_sort(spark):
    rows = [(i, float((i * 37) % 11) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g double").repartition(7)
    got = O.with_position(df, [F.col("g").desc_nulls_last(), F.col("id").asc()], "position", partitions=5)
    pos = {r.id: r.position for r in got.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [pos[r[0]] for r in expected] == list(range(1, 201))


def test_pairwise_correlation_skips_missing_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (9.0, None)], "x double, y double")
    pairs = {(r.feature_a, r.feature_b): r.r for r in R.corr_pairs(df, ["x", "y"]).collect()}
    assert abs(pairs[("x", "y")] - 0.981981) < 1e-6 and pairs[("x", "x")] == 1.0
    fit = T.linear_fit(df, "x", "y").collect()[0]
    assert fit.n == 3 and abs(fit.slope - 1.5) < 1e-12 and abs(fit.intercept - 0.666667) < 1e-6


def test_constant_column_gives_null_without_error(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, c double").repartition(3)
    pairs = {(r.feature_a, r.feature_b): r.r for r in R.corr_pairs(df, ["x", "c"]).collect()}
    assert pairs[("x", "c")] is None and pairs[("c", "c")] is None and pairs[("x", "x")] == 1.0


def test_strong_correlations_exclude_diagonal_and_negatives(spark):
    pairs = spark.createDataFrame(
        [("a", "b", -0.9), ("a", "c", 0.5), ("b", "c", 0.7), ("a", "a", 1.0), ("c", "a", None), ("d", "d", 0.9999999999999999)],
        "feature_a string, feature_b string, r double",
    )
    assert [r.feature_b for r in R.strong_correlations(pairs).collect()] == ["c"]


def test_heatmap_labels_use_two_significant_digits(spark):
    pairs = spark.createDataFrame(
        [("a", "a", 1.0), ("a", "b", 0.7112), ("b", "a", -0.0532), ("b", "b", None), ("a", "c", 0.5), ("c", "a", 1.234e-5)],
        "feature_a string, feature_b string, r double",
    )
    got = {(r.feature_a, r.feature_b): r.label for r in R.heatmap_cells(pairs, ["a", "b", "c"]).collect()}
    want = {k: (None if v is None else f"{v:.2g}") for k, v in
            {("a", "a"): 1.0, ("a", "b"): 0.7112, ("b", "a"): -0.0532, ("b", "b"): None, ("a", "c"): 0.5, ("c", "a"): 1.234e-5}.items()}
    assert got == want


def test_density_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 1.0)], "x double, y double")
    got = sorted((r.x_bin, r.y_bin, r.n) for r in T.scatter_density(df, "x", "y", 5).collect())
    assert got == [(1, 1, 1), (5, 1, 1)]


def test_trend_band_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, 60)
    y = 2 * x + 1 + rng.normal(0, 1, 60)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    band = T.trend_band(df, "x", "y", points=5).orderBy("point").toPandas()
    n, mx = len(x), x.mean()
    sxx = ((x - mx) ** 2).sum()
    slope = ((x - mx) * (y - y.mean())).sum() / sxx
    resid = y - (y.mean() + slope * (x - mx))
    s = math.sqrt((resid ** 2).sum() / (n - 2))
    gx = np.linspace(x.min(), x.max(), 5)
    half = 1.959963984540054 * s * np.sqrt(1 / n + (gx - mx) ** 2 / sxx)
    assert np.allclose(band["upper"] - band["fit"], half) and np.allclose(band["x"], gx)


def test_two_variable_model_recovers_coefficients(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=200), rng.normal(size=200)
    y = 3 + 2 * a - 1.5 * b
    df = spark.createDataFrame(pd.DataFrame({"gross": y, "budget": a, "votes": b}))
    r = T.linear_model_two(df, "gross", "budget", "votes").collect()[0]
    assert abs(r.intercept - 3) < 1e-9 and abs(r.budget_coef - 2) < 1e-9 and abs(r.votes_coef + 1.5) < 1e-9
    assert abs(r.r2 - 1) < 1e-9
    collinear = spark.createDataFrame(pd.DataFrame({"gross": y, "budget": a, "votes": 2 * a}))
    r = T.linear_model_two(collinear, "gross", "budget", "votes").collect()[0]
    assert r.intercept is None and r.r2 is None


def test_bootstrap_band_matches_weighted_refits(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 10, 40)
    y = 1.5 * x + rng.normal(0, 2, 40)
    pdf = pd.DataFrame({"id": np.arange(40), "x": x, "y": y})
    df = spark.createDataFrame(pdf)
    reps = 50
    band = T.bootstrap_band(df, "x", "y", "id", replicates=reps, points=4).orderBy("point").toPandas()
    # Brute force: the same Poisson weights, one weighted least-squares fit per replicate.
    w = (
        df.select("id", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("b"))
        .withColumn("w", T.poisson_weight(T.bootstrap_uniform(F.col("id"), F.col("b"), 42)))
        .toPandas()
    )
    grid = np.linspace(x.min(), x.max(), 4)
    preds = []
    for b in range(reps):
        wb = w[w.b == b].set_index("id").loc[pdf.id, "w"].to_numpy().astype(float)
        if wb.sum() == 0:
            continue
        mx, my = (wb * x).sum() / wb.sum(), (wb * y).sum() / wb.sum()
        slope = (wb * (x - mx) * (y - my)).sum() / (wb * (x - mx) ** 2).sum()
        preds.append(my + slope * (grid - mx))
    preds = np.array(preds)
    assert np.allclose(band["lower"], np.percentile(preds, 2.5, axis=0), rtol=1e-9)
    assert np.allclose(band["upper"], np.percentile(preds, 97.5, axis=0), rtol=1e-9)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-50, 50)), st.one_of(st.none(), st.floats(-50, 50))), min_size=0, max_size=30))
def test_correlation_agrees_with_pandas(spark, rows):
    pdf = pd.DataFrame(rows, columns=["a", "b"], dtype="float64")
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    got = {(r.feature_a, r.feature_b): r.r for r in R.corr_pairs(df, ["a", "b"]).collect()}
    want = pdf.corr() if len(pdf) else None
    for fa in ("a", "b"):
        for fb in ("a", "b"):
            w = None if want is None else want.loc[fa, fb]
            g = got[(fa, fb)]
            # the diagonal names one column twice; select it once
            cols = list(dict.fromkeys([fa, fb]))
            if w is None or (isinstance(w, float) and math.isnan(w)):
                both = pdf[cols].dropna()
                if len(both) >= 2 and both[fa].std() > 1e-9 and both[fb].std() > 1e-9:
                    raise AssertionError((fa, fb, g, w))
                continue
            if g is None:
                # pandas reports rounding noise on (near-)constant columns as a coefficient
                both = pdf[cols].dropna()
                assert both[fa].nunique() <= 1 or both[fb].nunique() <= 1
                continue
            assert abs(g - w) < 1e-6, (fa, fb, g, w)
