"""Shared test helpers: job lookup by name and order-free comparison of results."""

from __future__ import annotations

import math
import os

import duckdb

from fleetlens.plans import enrichment_jobs, history_jobs, model_jobs, request_jobs, routing_jobs

JOB_MODULES = [enrichment_jobs, routing_jobs, request_jobs, model_jobs, history_jobs]


def job(name: str):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canonical(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    exact = tuple(None if isinstance(x, float) else _norm(x, 3) for x in row)
    floats = tuple(x if isinstance(x, float) and not math.isnan(x) else 0.0 for x in row)
    return repr(exact), floats


def same_rows(got, expected) -> bool:
    """Equal as multisets of rows, floats compared with a relative tolerance of 1e-9."""
    if len(got) != len(expected):
        return False
    ka = sorted((tuple(r) for r in got), key=_sort_key)
    kb = sorted((tuple(r) for r in expected), key=_sort_key)
    return all(_close(x, y) for x, y in zip(ka, kb))
