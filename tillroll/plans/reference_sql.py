"""All reference SQL texts by job name (DuckDB dialect, tables as views)."""

from __future__ import annotations

from tillroll.plans.invoice_sql import INVOICE_QUERIES
from tillroll.plans.movie_sql import MOVIE_QUERIES


def oracle_queries() -> dict[str, str]:
    return {**INVOICE_QUERIES, **MOVIE_QUERIES}
