"""Row comparison for tests: order-free, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ("patients", "admissions", "admission_deliveries", "icustays", "diagnoses", "audit_notes")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def duck_columns(tables_dir: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return list(con.sql(sql).columns)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in row)


def assert_same_rows(actual, expected, rel_tol=1e-9, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def numpy_fit(x, y, fixed=None, iters=100, start=None):
    """Newton fit; ``fixed`` = (index, value) holds one coefficient constant."""
    k = x.shape[1]
    beta = np.zeros(k) if start is None else np.array(start, dtype=float)
    free = [j for j in range(k) if fixed is None or j != fixed[0]]
    if fixed is not None:
        beta[fixed[0]] = fixed[1]
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        g = x.T @ (y - p)
        hess = -(x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess[np.ix_(free, free)], -g[free])
        beta[free] += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    loglik = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, loglik
