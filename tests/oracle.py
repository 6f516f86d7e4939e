"""Compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from payspan.sources.tables import RUN_SCHEMAS, TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *RUN_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def canonical(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, Decimal)):
        return ("num", Decimal(value))
    if isinstance(value, float):
        return ("float", round(value, 9))
    if isinstance(value, (dt.datetime, dt.date)):
        return ("time", value.isoformat())
    return ("text", str(value))


def multiset(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str) -> None:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = multiset(result.fetchall())
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = multiset(tuple(r) for r in spark_df.collect())
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )
