"""What the form leaves out, what moved its balances, how it is corrected, and turnover per account version."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from helpers import normalized
from ledger_builder import account, chart_row, d, posting, rate, snapshot, write_ledger
from saldo.operators.version_turnover import turnover_by_version
from saldo.plans.jobs import LedgerRun
from saldo.schemas import ACCOUNTS, TURNOVER_MART

TOTALS = {"balance_in_rub": "balance_in_total", "balance_out_rub": "balance_out_total", "turn_deb_rub": "turn_deb_total", "turn_cre_rub": "turn_cre_total"}
LINE = ("chapter", "ledger_account", "characteristic")


@pytest.fixture(scope="module")
def small_ledger(spark, tmp_path_factory):
    """Made-up accounts: 1 and 2 in the form, 3 ends early, 4 outside the chart, 5 without a version, 6 of unknown side."""
    return write_ledger(
        spark, tmp_path_factory.mktemp("review"),
        balance_snapshots=[snapshot(1, 7, 10), snapshot(2, 1, 100), snapshot(3, 1, 30), snapshot(4, 1, 40), snapshot(5, 1, 50), snapshot(6, 1, 60)],
        accounts=[account(1, "30102840000000000001", "А", 7, "840"), account(2, "30111810000000000002", "П", 1, "810"),
                  account(3, "30102810000000000003", "А", 1, "810", end="2018-01-15"), account(4, "30199810000000000004", "А", 1, "810"),
                  account(6, "30102810000000000006", "A", 1, "810")],
        exchange_rates=[rate(7, 50, "2017-12-31", "2018-01-08"), rate(7, 60, "2018-01-09", "2018-01-31")],
        postings=[posting("2018-01-05", 2, 1, 100, 2), posting("2018-01-10", 5, 3, 7, 7), posting("2018-01-11", 4, 2, 3, 3),
                  posting("2018-01-20", 2, 1, 60, 1, loaded="2018-02-03T00:00:00"), posting("2018-02-01", 2, 1, 60, 1, loaded="2018-02-05T00:00:00")],
        ledger_accounts=[chart_row(30102), chart_row(30111, characteristic="П")])


def plain_bridge(run: LedgerRun) -> dict:
    """The three explained parts per account, by a walk over its days."""
    balance = {(r["account_rk"], r["on_date"]): r for r in run.balance_mart().collect()}
    turnover = {(r["account_rk"], r["on_date"]): r for r in run.turnover_mart().collect()}
    versions, rates = defaultdict(list), defaultdict(list)
    for r in run.ledger.accounts().collect():
        versions[r["account_rk"]].append(r)
    for r in run.ledger.rates().collect():
        rates[r["currency_rk"]].append(r)
    parts = {}
    for rk in {key[0] for key in balance if key[1] == d("2018-01-31")}:
        own = [Decimal(0)] * 3
        for i in range(31):
            on = d("2018-01-01") + dt.timedelta(days=i)
            version = next(v for v in versions[rk] if v["data_actual_date"] <= on <= v["data_actual_end_date"])
            price = next((r["reduced_cource"] for r in rates[version["currency_rk"]] if r["data_actual_end_date"] and r["data_actual_date"] <= on <= r["data_actual_end_date"]), None)
            price = Decimal(1) if price is None else price
            prev, moved = balance[rk, on - dt.timedelta(days=1)], turnover.get((rk, on))
            sign = {"А": 1, "П": -1}.get(version["char_type"], 0) if moved else 0
            amount, roubles = (sign * ((moved[f"debet_amount{e}"] or 0) - (moved[f"credit_amount{e}"] or 0)) if sign else Decimal(0) for e in ("", "_rub"))
            own[0] += roubles
            own[1] += amount * price - roubles
            own[2] += (prev["balance_out"] or 0) * price - (prev["balance_out_rub"] or 0)
        parts[rk] = own
    return parts


def test_version_turnover_equals_a_walk_over_versions(spark):
    rng = random.Random(3)
    moves, versions = [], []
    for rk in range(40):
        for on in rng.sample(range(1, 29), rng.randint(0, 12)):
            amounts = [rng.choice([None, Decimal(rng.randint(-5, 5))]) for _ in range(4)]
            moves.append((dt.date(2018, 1, on), rk, *amounts))
        for start in rng.sample(range(1, 29), rng.randint(0, 3)):
            # Some intervals overlap, and some end before they start.
            versions.append((dt.date(2018, 1, start), dt.date(2018, 1, rng.randint(1, 28)), rk, "30102", rng.choice("АП"), 1, "643"))
    names = TURNOVER_MART.fieldNames()

    def total(rows: list[tuple]) -> list:
        sums = []
        for name in ("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub"):
            values = [row[names.index(name)] for row in rows if row[names.index(name)] is not None]
            sums.append(sum(values) if values else None)
        return [len(rows), *sums]

    expected = [(v[2], v[0], v[1], v[4], *total([m for m in moves if m[1] == v[2] and v[0] <= m[0] <= v[1]])) for v in versions]
    for rk in range(40):
        outside = [m for m in moves if m[1] == rk and not any(v[2] == rk and v[0] <= m[0] <= v[1] for v in versions)]
        if outside:
            expected.append((rk, None, None, None, *total(outside)))
    found = turnover_by_version(spark.createDataFrame(moves, TURNOVER_MART), spark.createDataFrame(versions, ACCOUNTS.schema))
    assert normalized(found.collect()) == normalized(expected)
