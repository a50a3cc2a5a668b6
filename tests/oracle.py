"""Run DuckDB SQL in DuckDB over the same Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("count_lines", "clean_count_lines", "export_lines", "text_lines", "render_requests", "scanline_results")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = normalized(df.collect())
    want = normalized(expected)
    if got != want:
        only_spark = [r for r in got if r not in want][:3]
        only_sql = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark {only_spark}; only in SQL {only_sql}")
