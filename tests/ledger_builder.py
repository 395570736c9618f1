"""Writes small made-up ledgers as Parquet folders shaped like the stored detail tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from saldo.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, POSTINGS, RATES

POSTINGS_STORED = T.StructType(POSTINGS.schema.fields + [T.StructField("loaded_at", T.TimestampType())])
EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

SCHEMAS = {
    "postings": POSTINGS_STORED,
    "balance_snapshots": BALANCES.schema,
    "accounts": ACCOUNTS.schema,
    "currencies": CURRENCIES.schema,
    "exchange_rates": RATES.schema,
    "ledger_accounts": CHART.schema,
    "extract_lines": EXTRACT_LINES,
}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def chart_row(ledger_account: int, chapter: str = "А", characteristic: str = "А",
              start: str = "2010-01-01", end: str | None = None) -> tuple:
    return (chapter, "Balance accounts", 1, "SECTION", "SUBSECTION", ledger_account // 100,
            "Group", ledger_account, f"Account {ledger_account}", characteristic, d(start),
            d(end) if end else None)


def write_ledger(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write each given table (rows in column order) and empty files for the rest."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def posting(day: str, credit: int, debit: int, credit_amount, debit_amount,
            loaded: str | None = None) -> tuple:
    arrival = dt.datetime.fromisoformat(loaded) if loaded else dt.datetime.fromisoformat(day) + dt.timedelta(hours=20)
    return (d(day), credit, debit, m(credit_amount), m(debit_amount), arrival)


def account(rk: int, number: str, side: str, currency_rk: int, code: str,
            start: str = "2017-01-01", end: str = "2050-12-31") -> tuple:
    return (d(start), d(end), rk, number, side, currency_rk, code)


def snapshot(rk: int, currency_rk: int | None, balance, on: str = "2017-12-31") -> tuple:
    return (d(on), rk, currency_rk, m(balance))


def rate(currency_rk: int, value, start: str, end: str | None, code: str = "840") -> tuple:
    return (d(start), d(end) if end else None, currency_rk, m(value), code)
