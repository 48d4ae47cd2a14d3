"""Running reference SQL in DuckDB over a table folder, and comparing rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["deposit_requests", "wallet_owners", "wallet_ledger", "limit_approvals", "limit_topups",
          "bank_mis_rows", "bank_statement_lines", "bank_settlement_items", "bank_mis_resends"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def sql_rows(con, sql: str) -> Counter:
    return norm_rows(con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return norm_rows([tuple(r) for r in df.collect()])


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
