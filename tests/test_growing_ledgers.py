"""Plans that must not send or gather more as a ledger grows."""

from __future__ import annotations

import datetime as dt

from helpers import normalized
from ledger_builder import account, posting, snapshot, write_ledger
from saldo.operators import balances, corrections
from saldo.plans import controls
from saldo.plans.jobs import LedgerRun


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _ledger(spark, tmp_path) -> str:
    return write_ledger(
        spark, tmp_path / "ledger", postings=[posting("2018-01-02", 1, 2, 5, 6), posting("2018-01-04", 2, 3, 3, 4)],
        balance_snapshots=[snapshot(1, 1, 10), snapshot(2, 1, 20)],
        accounts=[account(1, "40702810000000000001", "П", 1, "643"), account(2, "40702810000000000002", "А", 1, "643")])


def test_versions_of_every_day_are_not_broadcast(spark, tmp_path):
    found = controls.turnover_by_ledger_day(spark, _ledger(spark, tmp_path))
    assert "SortMergeJoin" in _plan(found)
    assert [(row["on_date"].day, row["accounts"]) for row in sorted(found.collect())] == [(2, 2), (4, 1)]


def test_legs_are_counted_before_they_are_matched(spark, tmp_path):
    found = controls.orphan_posting_legs(spark, _ledger(spark, tmp_path))
    assert "Join" not in _plan(found)
    assert [tuple(row) for row in found.collect()] == [(3, 0, 1, dt.date(2018, 1, 4), dt.date(2018, 1, 4))]


def test_account_days_are_dealt_to_more_tasks_as_they_grow(spark, tmp_path, monkeypatch):
    run, span = LedgerRun.fresh(spark, _ledger(spark, tmp_path), "growing"), (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    usual = normalized(run.balance_history(*span).collect())
    monkeypatch.setattr(balances, "TASK_DAYS", 1)
    dealt = run.balance_history(*span)
    # Two versions of 31 days each.
    assert "hashpartitioning(account_rk" in _plan(dealt) and ", 62), REPARTITION_BY_NUM" in _plan(dealt)
    assert normalized(dealt.collect()) == usual


def test_account_days_are_bounded_as_soon_as_cores_get_too_many(spark, tmp_path, monkeypatch):
    run = LedgerRun.fresh(spark, _ledger(spark, tmp_path), "growing")
    monkeypatch.setattr(balances, "TASK_DAYS", 10)
    dealt = run.balance_history(dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    # More tasks than cores, but fewer than the session's shuffle partitions, which may be merged.
    assert spark.sparkContext.defaultParallelism < 7 < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ", 7), REPARTITION_BY_NUM" in _plan(dealt)


def test_account_days_of_corrections_are_bounded_too(spark, tmp_path, monkeypatch):
    run, seen = LedgerRun.fresh(spark, _ledger(spark, tmp_path), "growing"), []
    monkeypatch.setattr(balances, "TASK_DAYS", 10)
    rolled = corrections.rolled_balances
    monkeypatch.setattr(corrections, "rolled_balances", lambda *args: seen.append(rolled(*args)) or seen[-1])
    run.write_opening()
    run.correct_balances(run.ledger.postings(), 0, dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    assert ", 7), REPARTITION_BY_NUM" in _plan(seen[0])
