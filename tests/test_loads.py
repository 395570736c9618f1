"""Loads against a plain-Python model: parse every line, then merge stored rows and lines in order."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saldo.plans import loading
from saldo.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, POSTINGS, RATES
from test_extracts import _date, _records

FORMAT = {"d.M.yyyy": "dmy.", "d-M-yyyy": "dmy-", "yyyy-M-d": "ymd"}


def _value(spec, name: str, text: str | None):
    if text is None:
        return None
    type_name = spec.schema[name].dataType.simpleString()
    if type_name == "date":
        return _date(text, FORMAT[spec.date_format])
    if type_name in ("bigint", "int"):
        return int(text)
    if type_name.startswith("decimal"):
        scale = spec.schema[name].dataType.scale
        return Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if name in spec.cut_to:
        return text[: spec.cut_to[name]]
    return text


def _expected(folder: str, spec) -> list[tuple]:
    lines = [r for r in _records(folder) if r[0].startswith(spec.extract + "__")]
    lines.sort(key=lambda r: (r[0], r[1]))
    parsed = [tuple(_value(spec, c, v.get(c.upper())) for c in spec.columns) for _, _, _, v in lines]
    if not spec.key:
        return parsed
    stored = pq.read_table(Path(folder) / f"{spec.name}.parquet").to_pylist()
    merged: dict[tuple, dict] = {}
    cols = spec.columns
    for row in [tuple(r[c] for c in cols) for r in stored] + parsed:
        rec = dict(zip(cols, row))
        key = tuple(rec[k] for k in spec.key)
        if key not in merged:
            merged[key] = rec
        else:
            merged[key].update({c: rec[c] for c in spec.updated})
    return [tuple(r[c] for c in cols) for r in merged.values()]


LOADS = {
    "balances": (loading.load_balances, BALANCES),
    "postings": (loading.load_postings, POSTINGS),
    "accounts": (loading.load_accounts, ACCOUNTS),
    "currencies": (loading.load_currencies, CURRENCIES),
    "rates": (loading.load_exchange_rates, RATES),
    "chart": (loading.load_ledger_accounts, CHART),
}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(LOADS))
def test_load_matches_model(spark, sf001, name):
    job, spec = LOADS[name]
    actual = [tuple(r) for r in job(spark, sf001).collect()]
    expected = _expected(sf001, spec)
    assert sorted(actual, key=_key) == sorted(expected, key=_key)


def test_detail_layer_reports_each_load(spark, sf001):
    rows = [tuple(r) for r in loading.load_detail_layer(spark, sf001).orderBy("run_order").collect()]
    counts = {}
    for name, *_ in _records(sf001):
        counts[name.split("__")[0]] = counts.get(name.split("__")[0], 0) + 1
    assert rows == [
        (1, "ds.ft_balance_f", "success", counts["ft_balance_f"]),
        (2, "ds.ft_posting_f", "success", counts["ft_posting_f"]),
        (3, "ds.md_account_d", "success", counts["md_account_d"]),
        (4, "ds.md_currency_d", "success", counts["md_currency_d"]),
        (5, "ds.md_exchange_rate_d", "success", counts["md_exchange_rate_d"]),
        (6, "ds.md_ledger_account_s", "success", counts["md_ledger_account_s"]),
    ]


def test_dates_are_dates():
    assert isinstance(_date("1.2.2018", "dmy."), dt.date)
