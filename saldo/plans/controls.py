"""Lookup, control and analysis jobs over a ledger folder.

These read the detail tables (and, where named, the marts computed from them)
and return their findings without writing the marts back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import controls, lookups
from saldo.operators.column_rules import breaking_rows
from saldo.operators.column_rules import column_rules as rules_of
from saldo.operators.money_loops import money_steps, same_day_loops
from saldo.operators.temporal import as_of, day, exact_rates, interval_rates
from saldo.operators.turnover import account_turnover, turnover_currency
from saldo.operators.version_turnover import turnover_by_version
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.plans.jobs import LedgerRun
from saldo.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, POSTINGS, RATES
from saldo.session import new_workdir
from saldo.sources.detail import Ledger
from saldo.sources.warehouse import Warehouse

AS_OF_DAY = dt.date(2018, 2, 15)
TOTALS_PERIOD = (dt.date(2018, 1, 10), dt.date(2018, 3, 20))


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, folder)


def _month_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Ledger]:
    """Balance and turnover marts of the reporting month, written first so that their checks hold for every reader."""
    run = LedgerRun.fresh(spark, folder, "month-history")
    run.write_turnover(CAL.month_first, CAL.month_last)
    run.write_balance_history(CAL.month_first, CAL.month_last, run.mart_amounts())
    return run.balance_mart(), run.turnover_mart(), run.ledger


def _month_turnover(ledger: Ledger) -> DataFrame:
    return account_turnover(ledger.postings(), ledger.snapshots(), ledger.rates(), CAL.month_first, CAL.month_last)


def _span_turnover(ledger: Ledger) -> DataFrame:
    return account_turnover(ledger.postings(), ledger.snapshots(), ledger.rates(), CAL.span_first, CAL.span_last)


# -- lookups -------------------------------------------------------------------
def accounts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions valid on the given day."""
    return as_of(_ledger(spark, folder).accounts(), AS_OF_DAY).select(*ACCOUNTS.columns)


def rate_lookup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot converted at the rate starting on its own date."""
    ledger = _ledger(spark, folder)
    return lookups.snapshot_in_roubles(ledger.snapshots(), ledger.rates())


def rate_lookup_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate calendar per currency over the opening day and the posting span."""
    return lookups.rate_calendar(_ledger(spark, folder).rates(), CAL.opening_day, CAL.span_last)


def period_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing rouble balances of the month, for accounts with both."""
    balances, _, _ = _month_history(spark, folder)
    return lookups.period_open_close(balances, CAL.opening_day, CAL.month_last)


def period_turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The month's rouble turnover per account, split by the account's currency class."""
    ledger = _ledger(spark, folder)
    return lookups.turnover_by_currency_class(_month_turnover(ledger), ledger.accounts(), CAL.month_last)


def ledger_account_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each account mapped to its ledger account and chart chapter."""
    ledger = _ledger(spark, folder)
    return lookups.ledger_account_mapping(ledger.accounts(), ledger.chart(), CAL.month_last)


def chart_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """One chart version per ledger account for the reporting month."""
    return lookups.chart_version_as_of(_ledger(spark, folder).chart(), CAL.month_last)


# -- ledger analyses -------------------------------------------------------------
def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statement of the month in account currency."""
    balances, turnover, _ = _month_history(spark, folder)
    return controls.account_statement(balances, turnover, CAL.month_first, CAL.month_last)


def orphan_posting_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts on posting legs with no balance snapshot at all."""
    ledger = _ledger(spark, folder)
    return controls.orphan_posting_legs(ledger.postings(), ledger.snapshot_rows())


def accounts_without_version(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot accounts with no account version."""
    ledger = _ledger(spark, folder)
    return controls.accounts_without_version(ledger.snapshot_rows(), ledger.account_rows())


def balance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balances stop before month end, and why."""
    balances, _, ledger = _month_history(spark, folder)
    return controls.balance_gaps(balances, ledger.accounts(), CAL.opening_day, CAL.month_last)


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings repeated with identical ledger values."""
    return controls.duplicate_postings(_ledger(spark, folder).postings())


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per operation day."""
    return controls.late_postings(_ledger(spark, folder).postings())


def turnover_by_ledger_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble turnover of the month per second-order ledger account."""
    ledger = _ledger(spark, folder)
    return controls.turnover_by_ledger_day(_month_turnover(ledger), ledger.accounts(), CAL.month_first, CAL.month_last)


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts with the largest rouble turnover per month of the span."""
    return controls.top_accounts_by_turnover(_span_turnover(_ledger(spark, folder)))


def monthly_turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly turnover per account currency over the span."""
    ledger = _ledger(spark, folder)
    turnover = _span_turnover(ledger).join(turnover_currency(ledger.snapshots()), "account_rk")
    return controls.monthly_turnover_by_currency(turnover)


def rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days a used currency has no interval rate."""
    ledger = _ledger(spark, folder)
    return controls.rate_coverage_gaps(ledger.rates(), ledger.accounts(), CAL.span_first, CAL.span_last)


def ledger_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly matrix of postings between debit and credit ledger accounts."""
    ledger = _ledger(spark, folder)
    return controls.ledger_correspondence(ledger.postings(), ledger.accounts(), CAL.span_first, CAL.span_last)


def rate_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rate intervals of one currency sharing a day."""
    return controls.rate_overlaps(_ledger(spark, folder).rates())


def account_version_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions of one account sharing a day."""
    return controls.account_version_overlaps(_ledger(spark, folder).accounts())


def unknown_side_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with an unknown side marker and the span days they null out."""
    return controls.unknown_side_versions(_ledger(spark, folder).accounts(), CAL.span_first, CAL.span_last)


def balance_turnover_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days where the balance is not previous balance plus signed turnover."""
    balances, turnover, ledger = _month_history(spark, folder)
    return controls.balance_turnover_consistency(balances, turnover, ledger.accounts(),
                                                 CAL.month_first, CAL.month_last)


def currency_source_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose snapshot currency differs from their version's currency."""
    ledger = _ledger(spark, folder)
    return controls.currency_source_mismatch(ledger.snapshots(), ledger.accounts(), CAL.month_last)


def snapshot_vs_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Later snapshots against the computed balance mart of the span."""
    run = LedgerRun.fresh(spark, folder, "snapshot-check")
    run.write_balance_history(CAL.span_first, CAL.span_last)
    return controls.snapshot_vs_mart(run.ledger.snapshots(), run.balance_mart(), CAL.span_first, CAL.span_last)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored detail rows breaking not-null, length and key rules."""
    ledger = _ledger(spark, folder)
    tables = [
        (POSTINGS, ledger.raw(POSTINGS.name), POSTINGS.required),
        (BALANCES, ledger.raw(BALANCES.name), BALANCES.required),
        (ACCOUNTS, ledger.raw(ACCOUNTS.name), ACCOUNTS.required),
        (CURRENCIES, ledger.raw(CURRENCIES.name), CURRENCIES.required),
        (RATES, ledger.raw(RATES.name), RATES.required),
        (CHART, ledger.raw(CHART.name), CHART.required),
    ]
    return controls.constraint_violations(tables)


def turnover_by_counterparty_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rouble turnover per pair of debit and credit ledger accounts."""
    ledger = _ledger(spark, folder)
    conversion = turnover_currency(ledger.snapshots()), exact_rates(ledger.rates())
    found = controls.ledger_correspondence(ledger.postings(), ledger.accounts(), CAL.span_first, CAL.span_last, conversion)
    return found.withColumnsRenamed({"debet_amount": "debet_amount_rub", "credit_amount": "credit_amount_rub"})


def account_turnover_interval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily account turnover of the span with roubles at the rate valid on the day."""
    ledger = _ledger(spark, folder)
    return account_turnover(ledger.postings(), ledger.snapshots(), ledger.rates(), CAL.span_first, CAL.span_last, interval=True)


def _span_balances(spark: SparkSession, folder: str) -> tuple[DataFrame, Ledger]:
    run = LedgerRun.fresh(spark, folder, "span-balances")
    run.write_balance_history(CAL.span_first, CAL.span_last)
    return run.balance_mart(), run.ledger


def balance_by_ledger_day(spark: SparkSession, folder: str) -> DataFrame:
    """The daily trial balance behind Form 101, opening day included."""
    balances, ledger = _span_balances(spark, folder)
    return controls.balance_by_ledger_day(balances, ledger.accounts(), ledger.chart())


def currency_position_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open position per currency and its revaluation."""
    balances, ledger = _span_balances(spark, folder)
    rates = interval_rates(ledger.rates(), CAL.span_first, CAL.span_last)
    return controls.currency_position(balances.where(F.col("on_date") >= day(CAL.span_first)), ledger.accounts(), rates)


def turnover_by_account_version(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover of each account version while it was valid, and turnover on days without a valid version."""
    ledger = _ledger(spark, folder)
    return turnover_by_version(account_turnover(ledger.postings(), ledger.snapshots(), ledger.rates()), ledger.accounts())


# -- estimates -------------------------------------------------------------------
def approx_active_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts touched per operation day."""
    return controls.active_accounts_per_day(_ledger(spark, folder).postings())


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of month-end rouble balances per ledger account."""
    balances, _, ledger = _month_history(spark, folder)
    return controls.balance_quantiles(balances, ledger.accounts(), CAL.month_last)


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts carrying more than one percent of all posting legs."""
    return controls.heavy_accounts(_ledger(spark, folder).postings())


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counterparties per account over the whole history."""
    return controls.distinct_counterparties(_ledger(spark, folder).postings())


def turnover_from_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover per account for a period that begins and ends inside months, as the difference of two running totals."""
    run = LedgerRun.fresh(spark, folder, "running-totals")
    run.write_turnover_all()
    run.write_running_totals(CAL.span_last)
    return run.turnover_between(*TOTALS_PERIOD)


def account_chart_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each account with its second-order account of the chart or, where that is missing, its first-order group."""
    ledger = _ledger(spark, folder)
    return lookups.most_specific_group(ledger.accounts(), ledger.chart(), CAL.month_last)


def same_day_money_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Money that left an account and came back the same day through one or two others."""
    ledger = _ledger(spark, folder)
    return same_day_loops(money_steps(ledger.postings(), ledger.snapshots(), ledger.rates()))


def column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the detail tables that determine others; rows that break a rule go to ``ds.rule_breaks``."""
    ledger, warehouse = _ledger(spark, folder), Warehouse(spark, new_workdir(spark, "column-rules"))
    found, broken = [], []
    for spec in (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART):
        distinct = ledger.raw(spec.name).distinct()
        warehouse.replace(f"stage.{spec.name}", distinct)
        rows = warehouse.read(f"stage.{spec.name}", distinct.schema)
        for rule in rules_of(rows):
            found.append((spec.name, ",".join(rule.determinant), rule.dependent, rule.shared_rows, rule.broken_rows))
            if rule.broken_rows:
                broken.append(breaking_rows(rows, rule).select(F.lit(spec.name).alias("table_name"), "*"))
    if broken:
        warehouse.replace("ds.rule_breaks", reduce(DataFrame.unionByName, broken))
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string, shared_rows bigint, broken_rows bigint")
