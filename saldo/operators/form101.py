"""Form 101: the monthly trial balance per ledger account, side and currency class.

For a report day r the period runs from r minus one month to r minus one day.
Each account takes one version (the latest starting by the period's last day,
else its earliest) and is mapped through the first five characters of its
number to the chart version chosen the same way.  Per account, the opening
balance is the rouble balance of the day before the period and the closing
balance that of its last day -- both null unless both rows exist -- and
turnover is the rouble turnover summed over the period.  Accounts are then
summed per chapter, ledger account and side into rouble accounts (codes 643
and 810), foreign-currency accounts and all accounts.

Several periods are computed in one plan: balance and turnover rows are
tagged with the period they serve, so each mart is scanned once however many
months are reported.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.ledger import is_rouble, ledger_prefix_int
from saldo.operators.temporal import day, pick_version_per_period
from saldo.schemas import FORM101, FORM_MEASURES, MONEY

ONE_DAY = dt.timedelta(days=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamped to the last day of the target month."""
    month0 = d.month - 1 + months
    year, month = d.year + month0 // 12, month0 % 12 + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def period_of(report_day: dt.date) -> tuple[dt.date, dt.date]:
    """(from_date, to_date) of the form called with ``report_day``."""
    return add_months(report_day, -1), report_day - ONE_DAY


def _tag(on: Column, periods: list[tuple[dt.date, dt.date]], role: str) -> Column:
    """Array of the period ``to_date`` values a row dated ``on`` serves in ``role``."""
    hits = []
    for first, last in periods:
        if role == "in":
            cond = on == day(first - ONE_DAY)
        elif role == "out":
            cond = on == day(last)
        else:
            cond = (on >= day(first)) & (on <= day(last))
        hits.append(F.when(cond, day(last)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def mapped_accounts(accounts: DataFrame, chart: DataFrame, to_dates: list[dt.date]) -> DataFrame:
    """Per account and period: its chosen version joined to the chosen chart version.

    Accounts whose prefix matches no chart key drop out; a prefix that is not
    five digits fails the job.
    """
    versions = pick_version_per_period(accounts, "account_rk", "data_actual_date", "to_date", to_dates)
    charts = pick_version_per_period(chart, "ledger_account", "start_date", "to_date", to_dates)
    keyed = versions.select(
        "to_date", "account_rk", "account_number", "char_type", "currency_code",
        ledger_prefix_int(F.col("account_number")).alias("ledger_account"))
    return keyed.join(
        charts.select("to_date", "ledger_account", "chapter",
                                        F.col("characteristic").alias("chart_characteristic")),
        ["to_date", "ledger_account"])


def account_figures(balances: DataFrame, turnover: DataFrame,
                    periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per account and period: balance_in, balance_out, turn_deb, turn_cre in roubles."""
    days_needed = sorted({d for f, t in periods for d in (f - ONE_DAY, t)})
    bal = balances.where(F.col("on_date").isin([day(d) for d in days_needed]))
    opened = bal.select("account_rk", F.explode(_tag(F.col("on_date"), periods, "in")).alias("to_date"),
                        F.col("balance_out_rub").alias("_in"))
    closed = bal.select("account_rk", F.explode(_tag(F.col("on_date"), periods, "out")).alias("to_date"),
                        F.col("balance_out_rub").alias("_out"))
    both = opened.join(closed, ["account_rk", "to_date"])

    first, last = min(f for f, _ in periods), max(t for _, t in periods)
    turns = (turnover
             .where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last)))
             .select("account_rk", F.explode(_tag(F.col("on_date"), periods, "turn")).alias("to_date"),
                     "debet_amount_rub", "credit_amount_rub")
             .groupBy("account_rk", "to_date")
             .agg(F.sum("debet_amount_rub").alias("_deb"), F.sum("credit_amount_rub").alias("_cre")))
    return both.join(turns, ["account_rk", "to_date"], "full")


def form101(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, chart: DataFrame,
            report_days: list[dt.date]) -> DataFrame:
    """Form rows for each report day; ``balances`` and ``turnover`` are the mart rows."""
    periods = [period_of(r) for r in report_days]
    to_dates = [t for _, t in periods]
    mapped = mapped_accounts(accounts, chart, to_dates)
    figures = account_figures(balances, turnover, periods)
    rows = mapped.join(figures, ["account_rk", "to_date"], "left")

    rub = is_rouble(F.col("currency_code"))
    source = {"balance_in": "_in", "turn_deb": "_deb", "turn_cre": "_cre", "balance_out": "_out"}
    aggs = []
    for measure in FORM_MEASURES:
        base, cls = measure.rsplit("_", 1)
        value = F.col(source[base])
        if cls == "rub":
            value = F.when(rub, value)
        elif cls == "val":
            value = F.when(~rub, value)
        aggs.append(F.sum(value).cast(MONEY).alias(measure))
    grouped = rows.groupBy(
        "to_date", "chapter",
        F.format_string("%05d", F.col("ledger_account")).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
    ).agg(*aggs)

    from_of = F.add_months(F.date_add("to_date", 1), -1)
    out = grouped.withColumn("from_date", from_of)
    cols = []
    for field in FORM101.fields:
        if field.name.startswith("r_"):
            cols.append(F.lit(None).cast(MONEY).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return out.select(*cols)
