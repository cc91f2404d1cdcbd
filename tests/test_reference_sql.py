"""Every job with reference SQL returns what the SQL returns, on the
regular tables and on the small copy with nulls and repeated keys."""

import pytest

from tests.compare import duckdb_rows, same_rows
from tillroll.plans import invoice_jobs, movie_jobs
from tillroll.plans.reference_sql import oracle_queries

JOBS = {**{n: getattr(invoice_jobs, n) for n in dir(invoice_jobs)}, **{n: getattr(movie_jobs, n) for n in dir(movie_jobs)}}
NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = JOBS[name]
    got = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, oracle_queries()[name])
    assert got.columns == cols
    ok, why = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, why
