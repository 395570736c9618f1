"""The worked example: four accounts, two currencies, four postings in January 2018.

All accounts, amounts and rates here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import normalized
from ledger_builder import account, chart_row, d, posting, rate, snapshot, write_ledger
from saldo.plans import marts


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        spark, tmp_path_factory.mktemp("worked"),
        balance_snapshots=[snapshot(1, 34, 1000), snapshot(2, 34, 500), snapshot(3, 35, 10),
                           snapshot(4, 34, 70), snapshot(9, 34, 5)],
        accounts=[
            account(1, "30102810000000000001", "А", 34, "643"),
            account(2, "30111810000000000002", "П", 34, "810"),
            account(3, "30111840000000000003", "П", 35, "840"),
            account(4, "30102810000000000004", "А", 34, "643", end="2018-01-15"),
        ],
        exchange_rates=[rate(35, 50, "2017-12-31", "2018-01-08"), rate(35, 60, "2018-01-09", "2018-01-31")],
        postings=[
            posting("2018-01-09", 2, 1, 100, 100),
            posting("2018-01-09", 3, 1, 2, 120),
            posting("2018-01-10", 1, 3, 60, 1),
            posting("2018-01-10", 99, 4, 30, 30),
        ],
        ledger_accounts=[chart_row(30102), chart_row(30111, characteristic="П")],
    )


def test_turnover(spark, ledger):
    rows = marts.account_turnover_range(spark, ledger).collect()
    D = Decimal
    assert normalized(rows) == normalized([
        (d("2018-01-09"), 1, None, None, D(220), D(220)),
        (d("2018-01-09"), 2, D(100), D(100), None, None),
        (d("2018-01-09"), 3, D(2), D(120), None, None),
        (d("2018-01-10"), 1, D(60), D(60), None, None),
        (d("2018-01-10"), 3, None, None, D(1), D(1)),
        (d("2018-01-10"), 4, None, None, D(30), D(30)),
    ])


def test_balances(spark, ledger):
    rows = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub)
            for r in marts.account_balance_range(spark, ledger).collect()}
    assert len(rows) == 113
    assert rows[(d("2018-01-08"), 1)] == (Decimal(1000), Decimal(1000))
    assert rows[(d("2018-01-09"), 1)] == (Decimal(1220), Decimal(1220))
    assert rows[(d("2018-01-31"), 1)] == (Decimal(1160), Decimal(1160))
    assert rows[(d("2018-01-31"), 2)] == (Decimal(600), Decimal(600))
    assert rows[(d("2017-12-31"), 3)] == (Decimal(10), Decimal(500))
    assert rows[(d("2018-01-09"), 3)] == (Decimal(12), Decimal(720))
    assert rows[(d("2018-01-31"), 3)] == (Decimal(11), Decimal(660))
    assert rows[(d("2018-01-15"), 4)] == (Decimal(100), Decimal(100))
    assert (d("2018-01-16"), 4) not in rows
    assert max(day for day, rk in rows if rk == 9) == d("2017-12-31")


def test_balance_loop_equals_single_plan(spark, ledger):
    """Rolling day by day from the mart gives the same rows as the one-plan range."""
    from saldo.plans.calendar import DEFAULT_CALENDAR as CAL, days_between
    from saldo.plans.jobs import LedgerRun

    last = d("2018-01-12")
    run = LedgerRun.fresh(spark, ledger, "loop")
    run.write_opening()
    for day in days_between(CAL.month_first, last):
        run.write_balances_from_mart(day, day)
    looped = run.balance_mart().collect()
    whole = [r for r in marts.account_balance_range(spark, ledger).collect() if r.on_date <= last]
    assert normalized(looped) == normalized(whole)
