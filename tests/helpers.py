"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

LEDGER_TABLES = (
    "postings", "balance_snapshots", "accounts", "currencies", "exchange_rates",
    "ledger_accounts", "extract_lines",
)


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    """Rows as tuples with decimals compared by value, sorted with nulls first."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(v) if v is not None else "") for v in r))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` over the ledger tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in LEDGER_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
