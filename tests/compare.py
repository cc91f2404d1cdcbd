"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("invoice_lines", "invoice_feed", "movie_titles", "movie_feed")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, round(v, 6) if math.isfinite(v) else str(v)))
        elif kind == "d":
            out.append((kind, str(v)))
        else:
            out.append((kind, str(v)))
    return tuple(out)


def same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """True when both hold the same multiset of rows (floats within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for (kx, vx), (ky, vy) in zip(x, y):
            if kx == "f" or ky == "f":
                if vx is None or vy is None:
                    if vx is not vy:
                        return False, f"{x} != {y}"
                    continue
                if not math.isclose(float(vx), float(vy), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif vx != vy:
                return False, f"{x} != {y}"
    return True, ""
