"""What writes replace and leave alone: slices of marts and of detail tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from helpers import normalized
from ledger_builder import EXTRACT_LINES, account, chart_row, posting, rate, snapshot, write_ledger
from saldo.plans import controls, marts
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import  LedgerRun
from saldo.plans.loading import Loader, detail_path
from saldo.schemas import ACCOUNTS
from saldo.session import new_workdir
from saldo.sources.detail import Ledger
from saldo.sources.warehouse import Warehouse

A1, A2 = "20573810000000000001", "20573840000000000002"


def files(folder: str) -> dict[str, set[str]]:
    """Names of the data files per slice."""
    found: dict[str, set[str]] = {}
    for path in Path(folder).rglob("part-*"):
        found.setdefault(path.parent.name, set()).add(path.name)
    return found


def account_lines(rows: list[tuple]) -> list[tuple]:
    header = "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
    lines = [header, *[f"2017-01-01;2050-12-31;{rk};{A1};{side};1;643" for rk, side in rows]]
    return [("md_account_d__1.csv", i, bytearray(line.encode())) for i, line in enumerate(lines, 1)]


def test_a_delivery_rewrites_only_the_slices_of_its_keys(spark, tmp_path):
    folder = write_ledger(spark, tmp_path / "ledger", accounts=[account(rk, A1, "А", 1, "643") for rk in range(400)])
    loader = Loader(spark, Ledger(spark, folder), Warehouse(spark, new_workdir(spark, "slices")))
    table = loader.warehouse.path(detail_path(ACCOUNTS))
    loader.load(ACCOUNTS, spark.createDataFrame(account_lines([(1000, "П")]), EXTRACT_LINES))
    before = files(table)
    assert len(before) == ACCOUNTS.slices
    loader.load(ACCOUNTS, spark.createDataFrame(account_lines([(7, "П"), (7, "А"), (7, "П"), (2000, "П")]), EXTRACT_LINES))
    after = files(table)
    assert 1 <= len([name for name in before if before[name] != after[name]]) <= 2
    sides = {row["account_rk"]: row["char_type"] for row in loader.table(ACCOUNTS).collect()}
    assert sides == {**dict.fromkeys(range(400), "А"), 7: "П", 1000: "П", 2000: "П"}
    loader.load(ACCOUNTS, spark.createDataFrame(account_lines([]), EXTRACT_LINES))
    assert files(table) == after


def test_overlapping_rates_fail_whatever_the_amounts_are(spark, tmp_path):
    folder = write_ledger(
        spark, tmp_path / "overlap", accounts=[account(1, A2, "A", 7, "840")], balance_snapshots=[snapshot(1, 7, 100)], ledger_accounts=[chart_row(20573)],
        exchange_rates=[rate(7, 60, "2018-01-01", "2018-01-05"), rate(7, 61, "2018-01-05", "2018-01-31")], postings=[posting("2018-01-05", 1, 1, None, None)])
    for job in (marts.account_balance_range, controls.account_turnover_interval_rates):
        with pytest.raises(Exception, match="(?i)rate"):
            job(spark, folder).collect()
    run = LedgerRun.fresh(spark, folder, "overlap")
    run.write_balance_history(CAL.month_first, dt.date(2018, 1, 4))
    before = normalized(run.balance_mart().collect())
    with pytest.raises(Exception, match="overlapping rates"):
        run.write_balances_from_mart(dt.date(2018, 1, 5), dt.date(2018, 1, 9))
    assert normalized(run.balance_mart().collect()) == before
