"""Compare a Spark DataFrame with a DuckDB reference statement over the same
source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ("log_events", "log_lines", "song_files", "song_catalog")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def _sort(rows):
    return sorted(rows, key=lambda r: tuple((x is None, repr(x) if not isinstance(x, (int, float)) else "", x if isinstance(x, (int, float)) and x is not None else 0) for x in r))


def assert_same(df, sql: str, source_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    spark_names = df.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    names, rows = duck_rows(sql, source_dir)
    rows = [tuple(_norm(v) for v in r) for r in rows]
    assert [n.lower() for n in spark_names] == [n.lower() for n in names], (spark_names, names)
    assert len(spark_rows) == len(rows), f"row count {len(spark_rows)} != {len(rows)}"
    if not ordered:
        spark_rows, rows = _sort(spark_rows), _sort(rows)
    for a, b in zip(spark_rows, rows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
