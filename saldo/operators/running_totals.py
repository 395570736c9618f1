"""Turnover of any period as the difference of two running totals.

The table holds, per account and day with turnover, all that the account has turned over until then, and for every
month the totals that all accounts bring into it.  The total up to any day is therefore found in one month's slice,
however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.operators.temporal import day
from saldo.schemas import MONEY

# Wide enough for sums over all time, and narrow enough for differences to keep eight decimals.
TOTAL = T.DecimalType(33, 8)
AMOUNTS = ("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub")


def running_totals(turnover: DataFrame, last: dt.date) -> DataFrame:
    """Running totals up to the month of ``last`` from turnover mart rows: month, account_rk, on_date, and a sum and a count per amount.

    What an account brings into a month is dated the day before it.  The counts tell sums of no value from sums of zero.
    """
    sums = [F.sum(name).cast(TOTAL).alias(name) for name in AMOUNTS] + [F.count(name).alias(f"{name}_count") for name in AMOUNTS]
    columns = [*AMOUNTS, *[f"{name}_count" for name in AMOUNTS]]
    month = F.trunc("on_date", "month")
    turnover = turnover.where(month <= day(last))
    monthly = turnover.groupBy("account_rk", month.alias("month")).agg(*sums)
    account = Window.partitionBy("account_rk").orderBy("month")
    until = account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = monthly.select("account_rk", "month", *[F.sum(name).over(until).cast(TOTAL if name in AMOUNTS else "long").alias(name) for name in columns], F.lead("month").over(account).alias("following"))
    # An account's total stands for every month until its next turnover.
    from_month, to_month = F.add_months("month", 1), F.coalesce("following", day(last.replace(day=1)))
    carried = closed.where(from_month <= to_month).select(
        F.explode(F.sequence(from_month, to_month, F.expr("interval 1 month"))).alias("month"), "account_rk", *columns)
    brought = carried.select("month", "account_rk", F.date_sub("month", 1).alias("on_date"), *columns)
    own = turnover.select(month.alias("month"), "account_rk", "on_date", *[F.col(name).cast(TOTAL).alias(name) for name in AMOUNTS],
                          *[F.col(name).isNotNull().cast("long").alias(f"{name}_count") for name in AMOUNTS])
    inside = Window.partitionBy("month", "account_rk").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return brought.unionByName(own).select("month", "account_rk", "on_date", *[
        F.sum(name).over(inside).cast(TOTAL if name in AMOUNTS else "long").alias(name) for name in columns])


def totals_until(totals: DataFrame, last: dt.date) -> DataFrame:
    """Each account's totals up to and with a day; only that month's slice is read."""
    columns = [name for name in totals.columns if name not in ("month", "account_rk", "on_date")]
    known = totals.where((F.col("month") == day(last.replace(day=1))) & (F.col("on_date") <= day(last)))
    return known.groupBy("account_rk").agg(F.max_by(F.struct(*columns), "on_date").alias("until"))


def period_turnover(totals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Turnover per account in [first, last], for accounts with turnover rows that have an amount in it.

    ``totals`` must cover the period.  An amount without values is null.
    """
    before = totals_until(totals, first - dt.timedelta(days=1)).withColumnRenamed("until", "before")
    both = totals_until(totals, last).join(before, "account_rk", "left")

    def within(name: str) -> F.Column:
        return F.col(f"until.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0).cast(totals.schema[name].dataType))

    valued = [within(f"{name}_count") > 0 for name in AMOUNTS]
    found = both.where(valued[0] | valued[2])
    return found.select("account_rk", *[F.when(has, within(name)).cast(MONEY).alias(name) for name, has in zip(AMOUNTS, valued, strict=True)])
