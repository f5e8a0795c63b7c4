"""Compare a Spark result with the expected-result SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["customers", "product_events", "campaign_interactions", "consent_registry", "consent_purpose_code",
          "customer_status_history", "consent_revocations"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, check_columns: bool = True) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    cols, expected = rows_of_sql(con, sql)
    if check_columns:
        assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = rows_of_spark(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = sorted(ce - cg, key=_key)[:5]
        extra = sorted(cg - ce, key=_key)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\n"
            f" only in sql: {missing}\n only in spark: {extra}"
        )
    return len(got)
