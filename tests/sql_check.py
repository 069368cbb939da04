"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

TABLES = ("enrollment_export", "export_archive", "consumer_domains", "title_rules", "dept_rules")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert scols == dcols
    a, b = collections.Counter(srows), collections.Counter(drows)
    assert a == b, f"only in Spark: {list((a - b).elements())[:5]}; only in SQL: {list((b - a).elements())[:5]}"
