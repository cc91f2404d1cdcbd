"""Correlation reports and column profiles against pandas."""

import numpy as np
import pytest

from tillroll.plans import invoice_jobs, movie_jobs

NUMBERS = ["year", "score", "votes", "budget", "gross", "runtime"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_matrices_equal_pandas(spark, folder):
    films = movie_jobs.prepared_films(spark, folder).select(*NUMBERS).toPandas().astype(float)
    got = movie_jobs.movie_corr_matrix(spark, folder).toPandas().set_index("feature")
    assert np.allclose(got.loc[NUMBERS, NUMBERS].to_numpy(dtype=float), films.corr().to_numpy(), atol=1e-9)

    encoded = movie_jobs.encoded_films(spark, folder).drop("film_id").toPandas().astype(float)
    want = encoded.corr()
    got = movie_jobs.movie_corr_matrix_encoded(spark, folder).toPandas().set_index("feature")
    assert list(got.index) == list(got.columns) == list(want.columns)
    assert np.allclose(got.to_numpy(dtype=float), want.to_numpy(), atol=1e-9, equal_nan=True)

    ranked = movie_jobs.movie_corr_pairs_sorted(spark, folder).orderBy("position").toPandas()
    assert ranked["position"].tolist() == list(range(1, 226)) and ranked["r"].dropna().is_monotonic_increasing
    assert np.allclose([want.loc[a, b] for a, b in zip(ranked["feature_a"], ranked["feature_b"])], ranked["r"].astype(float), atol=1e-9, equal_nan=True)
    strong = {(a, b) for a in want for b in want if 0.5 < round(want.loc[a, b], 12) < 1}
    report = movie_jobs.movie_correlation_report(spark, folder).collect()
    assert {(r.feature_a, r.feature_b) for r in report} == strong and len(report) == len(strong)


def test_profiles_count_present_values(spark, folder):
    for job, table in ((movie_jobs.movie_schema_profile, movie_jobs.movie_titles), (invoice_jobs.invoice_schema_profile, invoice_jobs.invoice_lines)):
        rows = table(spark, folder)
        frame = rows.toPandas()
        got = [tuple(r)[:2] + (r[-1],) for r in job(spark, folder).collect()]
        assert sorted(x[1] for x in got) == sorted(rows.columns)
        assert {x[1]: x[2] for x in got} == frame.notna().sum().to_dict()
