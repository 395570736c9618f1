"""Physical plans of the main computations: JVM-only, no all-pairs joins, pushed-down filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from saldo.operators import controls
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun

SLOW_OR_QUADRATIC = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sf001):
    return LedgerRun.fresh(spark, sf001, "plans")


def _plans(run):
    ledger = run.ledger
    turnover = run.turnover(CAL.month_first, CAL.month_last)
    balances = run.balance_history(CAL.month_first, CAL.month_last)
    return {
        "turnover": turnover,
        "balances": balances,
        "form": run.form([CAL.report_day], balances, turnover),
        "correspondence": controls.ledger_correspondence(ledger.postings(), ledger.accounts(),
                                                         CAL.span_first, CAL.span_last),
        "heavy": controls.distinct_counterparties(ledger.postings()),
        "overlaps": controls.account_version_overlaps(ledger.accounts()),
    }


@pytest.mark.parametrize("name", ["turnover", "balances", "form", "correspondence", "heavy", "overlaps"])
def test_no_python_or_all_pairs_operators(run, name):
    text = plan_text(_plans(run)[name])
    for op in SLOW_OR_QUADRATIC:
        assert op not in text, f"{name} plan uses {op}"


def test_posting_date_filter_reaches_the_scan(run):
    text = plan_text(run.turnover(CAL.month_first, CAL.month_last))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "oper_date" in line]
    assert scans, text
    pushed = [s for s in scans if "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in s]
    assert pushed, scans
    assert all("loaded_at" not in s.split("ReadSchema")[0] for s in pushed)


def test_legs_are_summed_before_the_currency_join(run):
    text = plan_text(run.turnover(CAL.month_first, CAL.month_last))
    lines = text.splitlines()
    join_at = min(i for i, line in enumerate(lines) if "Join" in line)
    partial = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_sum" in line]
    generate = [i for i, line in enumerate(lines) if "Generate inline" in line]
    assert partial and generate
    assert min(partial) > join_at and min(generate) > min(partial)


def _operator_count(df) -> int:
    return len(re.findall(r"^\s*[:+\- ]*\w", plan_text(df), flags=re.MULTILINE))


def test_balance_plan_does_not_grow_with_the_range(run):
    month = run.balances(run.opening(), CAL.month_first, CAL.month_last)
    quarter = run.balances(run.opening(), CAL.span_first, CAL.span_last)
    assert _operator_count(month) == _operator_count(quarter)
