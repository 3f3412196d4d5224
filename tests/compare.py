"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables.

The Spark result is handed to DuckDB as Arrow and the two are compared there
as multisets of rows (EXCEPT ALL both ways), with floating-point and
decimal columns rounded to six places.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["markets", "listing_snapshots", "calendar_days", "index_pages", "manifest_docs",
          "archive_links", "local_files", "fetch_attempts", "listing_details"]

_NUMERIC = ("DOUBLE", "FLOAT", "DECIMAL", "REAL")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    return con


def _types(con, table: str) -> dict[str, str]:
    return {r[0]: r[1] for r in con.sql(f"DESCRIBE {table}").fetchall()}


def _expr(col: str, a: str, b: str) -> str:
    q = f'"{col}"'
    if any(a.startswith(n) for n in _NUMERIC) or any(b.startswith(n) for n in _NUMERIC):
        return f"round(CAST({q} AS DOUBLE), 6) AS {q}"
    if "TIMESTAMP" in a or "TIMESTAMP" in b:
        return f"CAST(CAST({q} AS TIMESTAMPTZ) AS VARCHAR) AS {q}"
    return f"CAST({q} AS VARCHAR) AS {q}"


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=2e-6)
    return False


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark result equals the DuckDB query as a multiset of rows; return the row count."""
    con = duck(tables_dir)
    got = spark_df.toArrow()
    con.register("got_raw", got)
    con.sql(f"CREATE TEMP TABLE want_raw AS {sql}")
    ga, wa = _types(con, "got_raw"), _types(con, "want_raw")
    assert set(ga) == set(wa), f"columns differ: {list(ga)} vs {list(wa)}"
    cols = list(ga)
    sel = ", ".join(_expr(c, ga[c], wa[c]) for c in cols)
    con.sql(f"CREATE TEMP TABLE g AS SELECT {sel} FROM got_raw")
    con.sql(f"CREATE TEMP TABLE w AS SELECT {sel} FROM want_raw")
    n_g = con.sql("SELECT count(*) FROM g").fetchall()[0][0]
    n_w = con.sql("SELECT count(*) FROM w").fetchall()[0][0]
    assert n_g == n_w, f"row counts differ: spark {n_g} vs duckdb {n_w}"
    only_g = con.sql("SELECT * FROM g EXCEPT ALL SELECT * FROM w").fetchall()
    only_w = con.sql("SELECT * FROM w EXCEPT ALL SELECT * FROM g").fetchall()
    # Rounding can put two nearly equal values on either side of a sixth decimal.
    only_g, only_w = sorted(only_g, key=repr), sorted(only_w, key=repr)
    assert len(only_g) == len(only_w) and all(
        all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(only_g, only_w)), (
        f"{len(only_g)} rows differ, first: spark {only_g[:1]} vs duckdb {only_w[:1]}")
    return n_g
