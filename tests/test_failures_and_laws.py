"""What must fail, what a failure must leave in place, and laws between reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledger_builder import account, chart_row, posting, rate, snapshot, write_ledger
from saldo.functions.text import split_fields
from saldo.plans import controls
from saldo.plans.audit import SCRIPT_METHOD, audited
from saldo.session import new_workdir
from saldo.sources.warehouse import Warehouse

A1, A2 = "20573810000000000001", "20573840000000000002"


@pytest.mark.parametrize(("line", "fields"), [
    (";a;b", [None, "a", "b"]), (";;a", [None, None, "a"]), ("", [None]), (";", [None, None]), ('"x;y";;"a""b"', ["x;y", None, 'a"b']), ("a;", ["a", None]),
])
def test_empty_fields_keep_their_place(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


@pytest.mark.parametrize("columns", [[], ["k"]])
def test_a_failed_write_leaves_the_old_rows(spark, columns):
    warehouse = Warehouse(spark, new_workdir(spark, "failed-write"))
    warehouse.replace("t.t", spark.range(10).select((F.col("id") % 2).alias("k"), "id"), columns)
    broken = spark.range(100).select((F.col("id") % 2).alias("k"), F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("t.t", broken, columns)
    schema = broken.schema
    assert warehouse.read("t.t", schema).count() == 10
    warehouse.replace("t.t", warehouse.read("t.t", schema).where("id < 4 and k = 0"), columns)
    assert sorted(row["id"] for row in warehouse.read("t.t", schema).collect()) == [0, 2]
    warehouse.replace("t.t", warehouse.read("t.t", schema).where("id < 0"), columns)
    assert warehouse.read("t.t", schema).count() == 0


def test_a_log_that_cannot_be_written_fails_no_step(spark, monkeypatch):
    warehouse = Warehouse(spark, new_workdir(spark, "log"))
    monkeypatch.setattr(warehouse, "append_audit", lambda rows: 1 / 0)
    with audited(warehouse, "t", SCRIPT_METHOD, [None]) as step:
        step.counts = [(None, 1)]
    with pytest.raises(ValueError, match="own"), audited(warehouse, "t", SCRIPT_METHOD, [None]):
        raise ValueError("own")


def test_balance_reports_fail_where_balances_do(spark, tmp_path):
    folder = write_ledger(
        spark, tmp_path / "overlap", accounts=[account(1, A2, "А", 7, "840")], balance_snapshots=[snapshot(1, 7, 100)], ledger_accounts=[chart_row(20573)],
        exchange_rates=[rate(7, 60, "2018-01-01", "2018-01-05"), rate(7, 61, "2018-01-05", "2018-01-31")], postings=[posting("2018-01-03", 1, 1, 5, 5)])
    for job in (controls.account_statement, controls.period_open_close, controls.balance_gaps, controls.snapshot_vs_mart, controls.balance_turnover_consistency,
                controls.approx_balance_quantiles):
        with pytest.raises(Exception, match="(?i)rate|interval"):
            job(spark, folder).collect()
