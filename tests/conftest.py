"""Shared fixtures: one local Spark session, dataset folders and a DuckDB runner.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` datasets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
import pytest

from tidemark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidemark-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_col: bool = False):
    if value is None:
        return None
    if json_col and isinstance(value, str):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def rows_of_spark(df, columns, json_cols=()):
    return sorted((tuple(_norm(r[c], c in json_cols) for c in columns) for r in df.collect()),
                  key=repr)


def rows_of_duck(con, sql, columns, json_cols=()):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v, c in json_cols) for v, c in zip(r, columns))
                   for r in cur.fetchall()), key=repr)


def assert_same_rows(df, con, sql, json_cols=()):
    """The DataFrame and the SQL return the same multiset of rows."""
    columns = df.columns
    got = rows_of_spark(df, columns, json_cols)
    want = rows_of_duck(con, sql, columns, json_cols)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    # Rows that differ only in float rounding (summation order) still match.
    for r in list(missing):
        twin = next((e for e in extra if _close(r, e)), None)
        if twin is not None:
            missing.remove(r)
            extra.remove(twin)
    assert len(got) == len(want) and not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {missing[:3]}; unexpected {extra[:3]}")
