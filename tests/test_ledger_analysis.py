"""Corrections, running totals, chart groups, reversals, loops, differences and column rules against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, permutations

import pytest

from helpers import normalized
from ledger_builder import account, chart_row, d, posting, rate, snapshot, write_ledger
from saldo.operators.differences import differing_rows
from saldo.operators.reversals import reversed_postings
from saldo.plans import controls
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun
from saldo.schemas import POSTINGS
from saldo.sources.detail import Ledger

SCHEMA = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8), loaded_at timestamp"


def test_running_totals_give_any_period(spark, sf0001):
    run = LedgerRun.fresh(spark, sf0001, "totals")
    run.write_turnover_all()
    run.write_running_totals(CAL.span_last)
    mart = run.turnover_mart().collect()
    rng = random.Random(1)
    for _ in range(6):
        first, last = sorted(CAL.opening_day + dt.timedelta(days=rng.randint(1, 90)) for _ in range(2))
        expected = defaultdict(lambda: [None] * 4)
        for row in mart:
            if first <= row["on_date"] <= last:
                for i, name in enumerate(("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub")):
                    if row[name] is not None:
                        own = expected[row["account_rk"]]
                        own[i] = (own[i] or Decimal(0)) + row[name]
        assert normalized(run.turnover_between(first, last).collect()) == normalized([(key, *own) for key, own in expected.items()])


def test_accounts_fall_back_to_their_chart_group(spark, sf0001, tmp_path):
    ledger = Ledger(spark, sf0001)
    chart = {str(row["ledger_account"]) for row in ledger.chart().collect()} | {str(row["ledger1_account"]) for row in ledger.chart().collect()}
    found = controls.account_chart_groups(spark, sf0001).collect()
    assert len(found) == ledger.accounts().select("account_rk").distinct().count()
    for row in found:
        fitting = [number for number in chart if row["account_number"].startswith(number)]
        assert row["chart_number"] == (int(max(fitting, key=len)) if fitting else None)
    # A group stands in for a missing account of the chart, and nothing for a missing group.
    numbers = ["20573810000000000001", "20599810000000000002", "30101810000000000003"]
    folder = write_ledger(spark, tmp_path / "ledger", accounts=[account(rk, number, "А", 1, "643") for rk, number in enumerate(numbers)], ledger_accounts=[chart_row(20573)])
    assert {row["account_rk"]: row["chart_number"] for row in controls.account_chart_groups(spark, folder).collect()} == {0: 20573, 1: 205, 2: None}


def test_reversals_equal_a_walk_over_the_postings(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        a, b = rng.randint(1, 4), rng.randint(1, 4)
        amounts = [rng.choice([None, Decimal(1), Decimal(2)]) for _ in range(2)] if i % 9 == 0 else [Decimal(a), Decimal(b)]
        at = dt.datetime(2018, 1, rng.randint(1, 28), rng.randint(0, 23))
        rows.append((at.date() - dt.timedelta(days=rng.randint(0, 2)), a, b, *amounts, at))
    rows += rows[:200]
    open_rows, expected = defaultdict(list), []
    for row in sorted((row for row in rows if row[1] != row[2] and None not in row), key=lambda row: (row[0], row[5], row[1])):
        waiting = open_rows[row[2], row[1], row[4], row[3]]
        if waiting:
            expected.append((*waiting.pop(0)[:5], row[0]))
        else:
            open_rows[row[1:5]].append(row)
    assert normalized(reversed_postings(spark.createDataFrame(rows, SCHEMA)).collect()) == normalized(expected)


def test_loops_equal_all_ways_round(spark, tmp_path):
    rng = random.Random(5)
    postings = [posting(f"2018-01-0{rng.randint(1, 3)}", 1 if rng.random() < 0.3 else rng.randint(1, 9), rng.randint(1, 9), 1, rng.choice([None, "1.5", 2, "0.11111111"])) for _ in range(90)]
    folder = write_ledger(spark, tmp_path / "loops", postings=postings, balance_snapshots=[snapshot(rk, 7 if rk % 2 else 1, 1) for rk in range(1, 9)], exchange_rates=[rate(7, "3.33333333", "2018-01-02", None)])
    steps = defaultdict(lambda: [0, Decimal(0)])
    for day, source, target, _, amount, _ in postings:
        steps[day, source, target][0] += 1
        steps[day, source, target][1] += (amount or 0) * (target < 9) * (Decimal("3.33333333") if target % 2 and day == d("2018-01-02") else 1)
    expected = []
    for day in {key[0] for key in steps}:
        for size in (2, 3):
            for way in permutations(range(1, 10), size):
                parts = [steps.get((day, a, b)) for a, b in zip(way, way[1:] + way[:1], strict=True)]
                if way[0] == min(way) and all(parts):
                    expected.append((day, *way, *[None] * (3 - size), sum(part[0] for part in parts), round(min(part[1] for part in parts), 8)))
    assert any(row[3] for row in expected)
    assert normalized(controls.same_day_money_loops(spark, folder).collect()) == normalized(expected)


def test_differences_count_copies(spark, sf0001):
    stored = Ledger(spark, sf0001).postings().select(*POSTINGS.columns)
    assert differing_rows(stored, stored.repartition(5), POSTINGS.columns, "oper_date").isEmpty()
    rows = list(map(tuple, stored.limit(300).collect()))
    other = rows[10:] + rows[10:13] + [(None, *rows[0][1:])]
    found = differing_rows(spark.createDataFrame(rows, POSTINGS.schema), spark.createDataFrame(other, POSTINGS.schema), POSTINGS.columns, "oper_date")
    one, two = Counter(rows), Counter(other)
    assert normalized(found.collect()) == normalized([(*row, one[row], two[row]) for row in one.keys() | two.keys() if one[row] != two[row]])


def plain_rules(rows: set[tuple], columns: list[str]) -> set[tuple]:
    found = set()
    for size in (1, 2):
        for left in combinations(range(len(columns)), size):
            for right in set(range(len(columns))) - set(left):
                if max(Counter(row[right] for row in rows).values()) >= 0.95 * len(rows) or any((columns[i], columns[right]) in {rule[:2] for rule in found} for i in left if size == 2):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in left)][row[right]] += 1
                large = [group for group in groups.values() if group.total() > 1]
                shared, broken = sum(group.total() for group in large), sum(group.total() - max(group.values()) for group in large)
                if shared and broken <= 0.05 * shared:
                    found.add((",".join(columns[i] for i in left), columns[right], shared, broken))
    return found
