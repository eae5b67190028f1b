"""Row-set comparison between a Spark result and a DuckDB cross-check result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["quote_responses", "raw_quotes", "processed_quotes", "coin_history"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return "%.12g" % v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else "%.12g" % v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    return str(v)


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, name: str = "") -> None:
    """Compare a Spark result with a DuckDB query as multisets of rows.

    Rows are compared as plain Python values, so NULL and NaN stay distinct,
    and doubles to 12 significant digits (summation order may move the last
    bits of a sum).
    """
    rel = con.sql(sql)
    columns = list(rel.columns)
    assert spark_df.columns == columns, (name, spark_df.columns, columns)
    a, b = canonical(spark_df.collect()), canonical(rel.fetchall())
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{name}: {len(a)} spark rows vs {len(b)} cross-check rows\n"
            f"only in spark: {sorted(sa - sb)[:5]}\nonly in cross-check: {sorted(sb - sa)[:5]}"
        )
