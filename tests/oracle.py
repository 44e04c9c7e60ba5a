"""Compare a Spark result with the same question asked in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from propel.sources.tables import INPUT_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 9))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def canon(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, source_dir: str, sql: str, rel_tol: float = 1e-9):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a, b = canon(s_rows), canon(d_rows)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va[0] == 2 and vb[0] == 2:
                assert math.isclose(va[1], vb[1], rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)
