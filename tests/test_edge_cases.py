"""Edge cases of the ledger rules, each on a tiny ledger made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_builder import account, chart_row, d, posting, rate, snapshot, write_ledger
from saldo.functions.text import split_fields
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun
from saldo.plans.loading import Loader
from saldo.schemas import BALANCES, CURRENCIES, POSTINGS
from saldo.sources.detail import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.session import new_workdir

D = Decimal
ACC1 = account(1, "30102840000000000001", "А", 35, "840")


def _run(spark, tmp_path, **tables) -> LedgerRun:
    return LedgerRun.fresh(spark, write_ledger(spark, tmp_path, **tables), "edge")


def test_open_ended_rate_converts_turnover_but_not_balances(spark, tmp_path):
    run = _run(spark, tmp_path,
               balance_snapshots=[snapshot(1, 35, 10)], accounts=[ACC1],
               exchange_rates=[rate(35, 50, "2018-01-09", None)],
               postings=[posting("2018-01-09", 7, 1, 2, 2)])
    turn = run.turnover(d("2018-01-09"), d("2018-01-09")).collect()
    assert [(r.account_rk, r.debet_amount_rub) for r in turn] == [(1, D(100))]
    bal = {r.on_date: r for r in run.balance_history(CAL.month_first, d("2018-01-09")).collect()}
    assert bal[d("2018-01-09")].balance_out == D(12)
    assert bal[d("2018-01-09")].balance_out_rub == D(12)


def test_two_snapshots_count_turnover_once_in_latest_currency(spark, tmp_path):
    run = _run(spark, tmp_path,
               balance_snapshots=[snapshot(1, 34, 10), snapshot(1, 35, 11, on="2018-01-31")],
               accounts=[ACC1], exchange_rates=[rate(35, 2, "2018-01-09", "2018-01-09")],
               postings=[posting("2018-01-09", 1, 7, 5, 5)])
    turn = run.turnover(None, None).collect()
    assert [(r.credit_amount, r.credit_amount_rub) for r in turn] == [(D(5), D(10))]
    opening = run.opening().collect()
    assert [(r.on_date, r.balance_out) for r in opening] == [(d("2017-12-31"), D(10))]


def test_unknown_side_nulls_then_restarts_from_zero(spark, tmp_path):
    versions = [
        account(1, "30102840000000000001", "А", 35, "840", "2017-01-01", "2018-01-05"),
        account(1, "30102840000000000001", "A", 35, "840", "2018-01-06", "2018-01-07"),
        account(1, "30102840000000000001", "А", 35, "840", "2018-01-08", "2050-12-31"),
    ]
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 35, 100)], accounts=versions,
               postings=[posting("2018-01-03", 7, 1, 5, 5), posting("2018-01-08", 7, 1, 4, 4)])
    bal = {r.on_date: r.balance_out for r in run.balance_history(CAL.month_first, d("2018-01-10")).collect()}
    assert bal[d("2018-01-05")] == D(105)
    assert bal[d("2018-01-06")] is None and bal[d("2018-01-07")] is None
    assert bal[d("2018-01-08")] == D(4)
    assert bal[d("2018-01-10")] == D(4)


def test_one_day_gap_ends_balances(spark, tmp_path):
    versions = [
        account(1, "30102840000000000001", "А", 35, "840", "2017-01-01", "2018-01-04"),
        account(1, "30102840000000000001", "А", 35, "840", "2018-01-06", "2050-12-31"),
    ]
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 35, 100), snapshot(2, 35, 1)],
               accounts=versions)
    days = sorted(r.on_date for r in run.balance_history(CAL.month_first, CAL.month_last).collect()
                  if r.account_rk == 1)
    assert days[-1] == d("2018-01-04")
    assert not [r for r in run.balance_history(CAL.month_first, CAL.month_last).collect() if r.account_rk == 2][1:]


def test_overlapping_rates_fail_and_leave_the_mart(spark, tmp_path):
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 35, 10)], accounts=[ACC1],
               exchange_rates=[rate(35, 50, "2018-01-01", "2018-01-05"), rate(35, 51, "2018-01-05", "2018-01-09")])
    run.write_opening()
    with pytest.raises(Exception, match="overlapping rates"):
        run.write_balances_from_mart(CAL.month_first, CAL.month_last)
    assert [r.on_date for r in run.balance_mart().collect()] == [d("2017-12-31")]
    log = run.warehouse.audit_log().where(F.col("status") == "error").count()
    assert log == 31


def test_identical_postings_and_self_posting_all_count(spark, tmp_path):
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 35, 0), snapshot(2, 35, 0)],
               accounts=[ACC1],
               postings=[posting("2018-01-02", 2, 1, 3, 3), posting("2018-01-02", 2, 1, 3, 3),
                         posting("2018-01-02", 1, 1, 7, 8)])
    turn = {r.account_rk: r for r in run.turnover(None, None).collect()}
    assert (turn[1].debet_amount, turn[1].credit_amount) == (D(14), D(7))
    assert (turn[2].credit_amount, turn[2].debet_amount) == (D(6), None)


def test_conversion_rounds_half_away_from_zero(spark, tmp_path):
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 35, 0)], accounts=[ACC1],
               exchange_rates=[rate(35, "1.12345678", "2018-01-02", "2018-01-02")],
               postings=[posting("2018-01-02", 1, 7, "1.12345678", "-1.12345678")])
    row = run.turnover(None, None).collect()[0]
    assert row.credit_amount_rub == D("1.26215514")


def _lines(spark, files: dict[str, list[bytes]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def _loader(spark, tmp_path, **tables) -> Loader:
    folder = write_ledger(spark, tmp_path, **tables)
    return Loader(spark, Ledger(spark, folder), Warehouse(spark, new_workdir(spark, "load-test")))


def test_currency_extract_decodes_cp1252_and_cuts_codes(spark, tmp_path):
    loader = _loader(spark, tmp_path)
    lines = _lines(spark, {"md_currency_d__a.csv": [
        b"CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r",
        b"104;1995-01-01;;036;AUD\r",
        b"102;1995-01-01;;8400;U\x81SD\r",
        b"112;2018-01-01;;933;BY\xe9\r",
    ]})
    assert loader.load(CURRENCIES, lines) == 3
    rows = {r.currency_rk: (r.currency_code, r.code_iso_char) for r in loader.table(CURRENCIES).collect()}
    assert rows == {104: ("036", "AUD"), 102: ("840", "USD"), 112: ("933", "BYé")}


def test_repeated_key_keeps_first_currency_and_last_balance(spark, tmp_path):
    loader = _loader(spark, tmp_path)
    lines = _lines(spark, {"ft_balance_f__a.csv": [
        b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
        b"31.12.2017;5;101;10.5",
        b"31.12.2017;5;102;11.25",
        b"1.1.2018;6;;",
    ]})
    assert loader.load(BALANCES, lines) == 3
    rows = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in loader.table(BALANCES).collect()}
    assert rows == {(d("2017-12-31"), 5): (101, D("11.25")), (d("2018-01-01"), 6): (None, None)}
    assert loader.load(BALANCES, lines) == 3
    assert loader.table(BALANCES).count() == 2


def test_bad_posting_file_fails_and_keeps_the_table(spark, tmp_path):
    loader = _loader(spark, tmp_path)
    good = _lines(spark, {"ft_posting_f__a.csv": [
        b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT;DOC_REF\r",
        b"12-01-2018;1;2;3.5;3.5;X\r", b"12-01-2018;1;2;3.5;3.5;X\r", b"12-01-2018;1;1;;4;Y\r"]})
    assert loader.load(POSTINGS, good) == 3
    assert loader.table(POSTINGS).count() == 3
    bad = _lines(spark, {"ft_posting_f__b.csv": [
        b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
        b"12-01-2018;1;2;1;1", b"32-01-2018;1;2;1;1"]})
    with pytest.raises(Exception, match="unparsable"):
        loader.load(POSTINGS, bad)
    assert loader.table(POSTINGS).count() == 3
    errors = loader.warehouse.audit_log().where(F.col("status") == "error").collect()
    assert [(r.table_name, r.records_count) for r in errors] == [("ds.ft_posting_f", None)]


def test_split_fields_handles_quotes(spark):
    df = spark.createDataFrame([('a;"b;c";"say ""hi""";;e',), ("x;",)], "line string")
    out = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert out == [["a", "b;c", 'say "hi"', None, "e"], ["x", None]]


def test_form_counts_each_account_once_with_two_versions(spark, tmp_path):
    versions = [
        account(1, "30102810000000000001", "А", 34, "643", "2017-01-01", "2018-01-10"),
        account(1, "30102810000000000001", "А", 34, "643", "2018-01-11", "2050-12-31"),
    ]
    run = _run(spark, tmp_path, balance_snapshots=[snapshot(1, 34, 10)], accounts=versions,
               ledger_accounts=[chart_row(30102), chart_row(30102, start="2018-01-20")],
               postings=[posting("2018-01-12", 7, 1, 5, 5)])
    run.write_turnover(CAL.month_first, CAL.month_last)
    run.write_balance_history(CAL.month_first, CAL.month_last, run.mart_amounts())
    rows = run.form([CAL.report_day]).collect()
    assert len(rows) == 1
    assert (rows[0].balance_in_total, rows[0].turn_deb_total, rows[0].balance_out_total) == (D(10), D(5), D(15))
