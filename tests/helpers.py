"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from parley.sources.parquet_io import utc_micros_timestamps


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _connect(scratch: str | None = None):
    """DuckDB connection with bounded memory, spilling to ``scratch`` when given."""
    con = duckdb.connect()
    # A zone far from UTC, so SQL that silently depends on the session zone fails.
    con.execute("SET TimeZone='Pacific/Kiritimati'")
    con.execute("SET memory_limit='3GB'")
    con.execute("SET threads=4")
    if scratch:
        con.execute(f"SET temp_directory='{scratch}/duckdb_tmp'")
    return con


def duck_rows(sql, tables: dict[str, str]):
    con = _connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_multiset(a, b):
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"only left: {only_a}\nonly right: {only_b}"


def chat_tables(root: str) -> dict[str, str]:
    return {
        t: f"{root}/{t}.parquet"
        for t in ("chat_messages", "chat_orders", "chat_feed", "chat_archive_lines")
    }


def differing_rows_via_parquet(df, sql, tables: dict[str, str], scratch: str) -> int:
    """Rows in one result but not the other (multiset), compared inside DuckDB.

    For large exact results (no floating point columns): the Spark result is
    written to Parquet and DuckDB runs EXCEPT ALL both ways, so millions of
    rows need not pass through Python.
    """
    out = f"{scratch}/spark_result"
    with utc_micros_timestamps(df.sparkSession):
        df.write.parquet(out)
    con = _connect(scratch)
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW spark_result AS SELECT * FROM read_parquet('{out}/*.parquet')")
    q = f"""
        SELECT count(*) FROM (
            (SELECT * FROM spark_result EXCEPT ALL SELECT * FROM ({sql}))
            UNION ALL
            (SELECT * FROM ({sql}) EXCEPT ALL SELECT * FROM spark_result)
        )
    """
    return con.execute(q).fetchall()[0][0]
