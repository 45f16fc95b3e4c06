"""Helpers shared by the tests: data folders, a DuckDB connection over them, and row
comparison with a floating-point tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["movie_ratings", "rating_lines", "rating_events", "upload_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(directory, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalise(v) for v in value))
    return ("v", value)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((k[0] if k[0] != "f" else "f", round(k[1], 6) if k[0] == "f" else repr(k)) for k in row)


def assert_rows_match(got_rows, expected_rows) -> None:
    got = sorted((tuple(normalise(v) for v in r) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(normalise(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
