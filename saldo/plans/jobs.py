"""Ledger jobs: compute a mart slice, write it, audit it.

A :class:`LedgerRun` ties a ledger's detail tables to a warehouse.  Each step
builds one DataFrame plan for its whole date range, writes the
affected date slices, which replace the old ones at commit, and appends audit rows.
Checks that must fail a step (overlapping versions or rates) are part of the
plan, so a failing step never swaps anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo import schemas
from saldo.operators.balances import opening_balance, roll_forward
from saldo.operators.corrections import balance_corrections, corrected_balances
from saldo.operators.form101 import form101, period_of
from saldo.operators.running_totals import period_turnover, running_totals
from saldo.operators.temporal import day
from saldo.operators.turnover import account_turnover, turnover_amounts
from saldo.plans.audit import SCRIPT_METHOD, SQL_METHOD, audited
from saldo.plans.calendar import DEFAULT_CALENDAR, ReportingCalendar, days_between
from saldo.session import new_workdir
from saldo.sources.detail import Ledger
from saldo.sources.formfile import parse_form_csv, read_form_csv_text, write_form_csv
from saldo.sources.warehouse import Warehouse

ONE_DAY = dt.timedelta(days=1)

TURNOVER = "dm.dm_account_turnover_f"
BALANCE = "dm.dm_account_balance_f"
FORM = "dm.dm_f101_round_f"
FORM_COPY = "dm.dm_f101_round_f_v2"
CORRECTIONS = "dm.account_balance_corrections"
TOTALS = "dm.account_running_totals"


class LedgerRun:
    """Jobs over one ledger writing into one warehouse."""

    def __init__(self, spark: SparkSession, ledger: Ledger, warehouse: Warehouse,
                 calendar: ReportingCalendar = DEFAULT_CALENDAR):
        self.spark = spark
        self.ledger = ledger
        self.warehouse = warehouse
        self.calendar = calendar

    @classmethod
    def fresh(cls, spark: SparkSession, folder: str, label: str = "ledger",
              calendar: ReportingCalendar = DEFAULT_CALENDAR) -> "LedgerRun":
        """A run over the detail tables in ``folder`` with a new, empty warehouse."""
        return cls(spark, Ledger(spark, folder), Warehouse(spark, new_workdir(spark, label)), calendar)

    def with_ledger(self, ledger: Ledger) -> "LedgerRun":
        return LedgerRun(self.spark, ledger, self.warehouse, self.calendar)

    # -- marts as stored -------------------------------------------------
    def turnover_mart(self) -> DataFrame:
        return self.warehouse.read(TURNOVER, schemas.TURNOVER_MART)

    def balance_mart(self) -> DataFrame:
        return self.warehouse.read(BALANCE, schemas.BALANCE_MART)

    def corrections(self) -> DataFrame:
        """What late postings have added to the balance mart, one row per batch, account and day."""
        return self.warehouse.read(CORRECTIONS, schemas.BALANCE_MART)

    def current_balances(self) -> DataFrame:
        """The balance mart with all corrections added."""
        return corrected_balances(self.balance_mart(), self.corrections())

    def form_table(self) -> DataFrame:
        return self.warehouse.read(FORM, schemas.FORM101)

    def form_copy(self) -> DataFrame:
        return self.warehouse.read(FORM_COPY, schemas.FORM101)

    # -- plans -------------------------------------------------------------
    def turnover(self, first: dt.date | None, last: dt.date | None) -> DataFrame:
        """Turnover rows for operation days in [first, last] computed from the postings."""
        return account_turnover(self.ledger.postings(), self.ledger.snapshots(), self.ledger.rates(),
                                first, last)

    def opening(self) -> DataFrame:
        return opening_balance(self.ledger.snapshots(), self.ledger.rates(), self.calendar.opening_day)

    def balances(self, seed: DataFrame, first: dt.date, last: dt.date,
                 amounts: DataFrame | None = None) -> DataFrame:
        """Balance rows for [first, last] rolled forward from ``seed`` (rows of first - 1)."""
        if amounts is None:
            amounts = turnover_amounts(self.ledger.postings(), first, last)
        return roll_forward(seed, amounts, self.ledger.accounts(), self.ledger.rates(), first, last, self.ledger.account_rows().count())

    def balance_history(self, first: dt.date, last: dt.date) -> DataFrame:
        """Opening rows plus every day of [first, last], as one plan."""
        opening = self.opening()
        return opening.unionByName(self.balances(opening, first, last))

    def form(self, report_days: list[dt.date], balances: DataFrame | None = None,
             turnover: DataFrame | None = None) -> DataFrame:
        balances = self.balance_mart() if balances is None else balances
        turnover = self.turnover_mart() if turnover is None else turnover
        return form101(balances, turnover, self.ledger.accounts(), self.ledger.chart(), report_days)

    # -- writing steps -----------------------------------------------------
    def write_turnover(self, first: dt.date, last: dt.date) -> dict[dt.date, int]:
        """Replace the turnover mart's days [first, last], empty days cleared; one audit row per day."""
        days = days_between(first, last)
        with audited(self.warehouse, TURNOVER, SQL_METHOD, days, "turnover for") as step:
            counts = self.warehouse.replace_slices(
                TURNOVER, self.turnover(first, last), ["on_date"], [(d,) for d in days])
            step.counts = [(d, counts[(d,)]) for d in days]
        return {d: n for d, n in step.counts}

    def write_turnover_all(self) -> None:
        """Replace the whole turnover mart with every operation day of the postings."""
        self.warehouse.replace(TURNOVER, self.turnover(None, None), ["on_date"])

    def write_opening(self) -> None:
        """Clear the balance mart and write the opening rows."""
        self.warehouse.replace(BALANCE, self.opening(), ["on_date"])

    def write_balance_history(self, first: dt.date, last: dt.date,
                              amounts: DataFrame | None = None) -> dict[dt.date, int]:
        """Replace the balance mart by opening rows plus [first, last]; one audit row per day."""
        days = days_between(first, last)
        opening = self.opening()
        rows = opening.unionByName(self.balances(opening, first, last, amounts))
        with audited(self.warehouse, BALANCE, SQL_METHOD, days, "balances for") as step:
            counts = self.warehouse.replace(BALANCE, rows, ["on_date"])
            step.counts = [(d, self.warehouse.count_for(counts, (d,))) for d in days]
        return {d: n for d, n in step.counts}

    def write_balances_from_mart(self, first: dt.date, last: dt.date,
                                 amounts: DataFrame | None = None) -> dict[dt.date, int]:
        """Replace the balance mart's days [first, last], rolled from its rows of first - 1."""
        days = days_between(first, last)
        seed = self.balance_mart().where(F.col("on_date") == day(first - ONE_DAY))
        with audited(self.warehouse, BALANCE, SQL_METHOD, days, "balances for") as step:
            counts = self.warehouse.replace_slices(
                BALANCE, self.balances(seed, first, last, amounts), ["on_date"], [(d,) for d in days])
            step.counts = [(d, counts[(d,)]) for d in days]
        return {d: n for d, n in step.counts}

    def correct_balances(self, late: DataFrame, batch: int, first: dt.date, last: dt.date) -> dict[dt.date, int]:
        """Add late postings' effect on the balances of [first, last]; one audit row per day that changed.

        The mart itself stays as it is.  Batches are numbered from 0 up, each counts once, and one that is run again
        replaces what it wrote before.
        """
        stored = self.warehouse.read(CORRECTIONS, T.StructType([*schemas.BALANCE_MART.fields, T.StructField("batch", T.IntegerType())]))
        before = corrected_balances(self.balance_mart(), stored.where(F.col("batch") < batch).drop("batch"))
        rows = balance_corrections(before, late, self.ledger.accounts(), self.ledger.rates(), first, last, self.ledger.account_rows().count())
        with audited(self.warehouse, BALANCE, SQL_METHOD, days_between(first, last), "balance corrections for") as step:
            self.warehouse.replace_slices(CORRECTIONS, rows.withColumn("batch", F.lit(batch)), ["batch"], [(batch,)])
            written = self.warehouse.read(CORRECTIONS, stored.schema).where(F.col("batch") == batch)
            step.counts = sorted((row["on_date"], row["count"]) for row in written.groupBy("on_date").count().collect())
        return dict(step.counts)

    def write_running_totals(self, last: dt.date) -> None:
        """Replace the table of running totals by those of the turnover mart up to the month of ``last``."""
        self.warehouse.replace(TOTALS, running_totals(self.turnover_mart(), last), ["month"])

    def turnover_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Turnover per account in [first, last] from the running totals, which must reach ``last``."""
        return period_turnover(self.spark.read.parquet(self.warehouse.path(TOTALS)), first, last)

    def mart_amounts(self) -> DataFrame:
        """Turnover in account currency as the turnover mart holds it."""
        return self.turnover_mart().select("on_date", "account_rk", "debet_amount", "credit_amount")

    def write_form(self, report_day: dt.date) -> int:
        """Replace the form rows of the report day's period; one audit row."""
        first, last = period_of(report_day)
        with audited(self.warehouse, FORM, SQL_METHOD, [report_day], "form 101 for") as step:
            counts = self.warehouse.replace_slices(
                FORM, self.form([report_day]), ["from_date", "to_date"], [(first, last)])
            step.counts = [(report_day, counts[(first, last)])]
        return step.counts[0][1]

    def export_form(self) -> str:
        """Write every form row to ``f101_data.csv`` in the warehouse's export folder."""
        folder = self.warehouse.path("export")
        with audited(self.warehouse, FORM, SCRIPT_METHOD, [None], "form export") as step:
            path = write_form_csv(self.spark, self.form_table(), folder, self.warehouse.move_file)
            written = read_form_csv_text(self.spark, path).count()
            step.counts = [(None, written)]
        return path

    def import_form(self, path: str) -> int:
        """Replace the form copy table with the file's rows; a bad file leaves it unchanged."""
        with audited(self.warehouse, FORM_COPY, SCRIPT_METHOD, [None], "form import") as step:
            self.warehouse.replace(FORM_COPY, parse_form_csv(self.spark, path))
            step.counts = [(None, self.form_copy().count())]
        return step.counts[0][1]
