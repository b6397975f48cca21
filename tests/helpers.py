"""Shared helpers: DuckDB views over a tables folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

TABLES = ("log_files", "support_logs", "support_tickets", "ticket_rows",
          "object_events", "load_routes", "ingest_cursor")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


def tables_dir(name: str) -> str:
    """A tables folder under TEST_DATA_DIR; tests that need a missing folder are skipped."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no tables folder {path}")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact = tuple("<float>" if isinstance(v, float) and not math.isnan(v) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float) and not math.isnan(v))
    return exact, floats


def assert_same_multiset(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    """Equal as multisets: non-float values exactly, floats within ``rel_tol`` (or 1e-9 absolute)."""
    def grouped(rows):
        out: dict[tuple, list[tuple]] = {}
        for r in rows:
            exact, floats = _split(r)
            out.setdefault(exact, []).append(floats)
        return {k: sorted(v) for k, v in out.items()}

    ga, ge = grouped(actual), grouped(expected)
    problems = []
    for key in set(ga) | set(ge):
        a, e = ga.get(key, []), ge.get(key, [])
        if len(a) != len(e):
            problems.append((key, len(a), len(e)))
            continue
        for fa, fe in zip(a, e):
            if not all(math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9) for x, y in zip(fa, fe)):
                problems.append((key, fa, fe))
    if problems:
        missing = list((Counter(expected) - Counter(actual)).elements())[:5]
        extra = list((Counter(actual) - Counter(expected)).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(actual)} actual vs {len(expected)} expected; first problems {problems[:5]}; "
            f"missing {missing}; unexpected {extra}")
