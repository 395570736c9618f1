"""Mart jobs over a ledger folder: turnover, opening balances, daily balances.

Each function takes a session and the folder holding the ledger's detail
tables, runs the job into a fresh warehouse and returns the rows it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.temporal import day
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun

TURNOVER_DAY = dt.date(2018, 1, 31)
BALANCE_DAY = dt.date(2018, 1, 1)


def account_turnover_day(spark: SparkSession, folder: str, on: dt.date = TURNOVER_DAY) -> DataFrame:
    """One day's debit and credit totals per account, converted at the rate starting that day."""
    run = LedgerRun.fresh(spark, folder, "turnover-day")
    run.write_turnover(on, on)
    return run.turnover_mart().where(F.col("on_date") == day(on))


def account_turnover_range(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart for every day of the reporting month, empty days cleared and audited."""
    run = LedgerRun.fresh(spark, folder, "turnover-range")
    run.write_turnover(CAL.month_first, CAL.month_last)
    return run.turnover_mart()


def account_turnover_full_span(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart for every operation day present in the postings."""
    run = LedgerRun.fresh(spark, folder, "turnover-all")
    run.write_turnover_all()
    return run.turnover_mart()


def opening_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart started from the opening-day snapshot."""
    run = LedgerRun.fresh(spark, folder, "opening")
    run.write_opening()
    return run.balance_mart()


def account_balance_day(spark: SparkSession, folder: str, on: dt.date = BALANCE_DAY) -> DataFrame:
    """One day's balances rolled from the mart's rows of the day before (the opening rows)."""
    run = LedgerRun.fresh(spark, folder, "balance-day")
    run.write_opening()
    run.write_turnover(on, on)
    run.write_balances_from_mart(on, on, run.mart_amounts())
    return run.balance_mart().where(F.col("on_date") == day(on))


def account_balance_range(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart for the reporting month, opening rows included, one plan for all days."""
    run = LedgerRun.fresh(spark, folder, "balance-range")
    run.write_balance_history(CAL.month_first, CAL.month_last)
    return run.balance_mart()


def account_balance_full_span(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart rolled over the whole posting span, opening rows included."""
    run = LedgerRun.fresh(spark, folder, "balance-span")
    run.write_balance_history(CAL.span_first, CAL.span_last)
    return run.balance_mart()
