"""Why Form 101 shows what it does: money it leaves out, what moved its balances, and figures that a correction changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.ledger import ledger_prefix_int, side_sign
from saldo.operators.form101 import mapped_accounts
from saldo.operators.lookups import chart_version_as_of
from saldo.operators.reports import LINE_KEY
from saldo.operators.temporal import day, explode_days, interval_rates, pick_version
from saldo.schemas import FORM_MEASURES, MONEY, RATE, WIDE_MONEY

ONE_DAY = dt.timedelta(days=1)

# Holds an amount times a rate; the difference of two such values still keeps all 16 decimals.
PRODUCT = DecimalType(37, 16)
# Room for the difference of two such sums without losing a decimal.
PART = DecimalType(36, 8)


def left_out(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, chart: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Accounts of the marts whose money the form of [first, last] does not show, or not all of it, with the reason.

    The form needs a version of the account, an entry of the chart for its number, and balances on both the day before
    the period and its last day.  Without the last it still shows the account's turnover, which is null here.
    """
    opens, closes = F.col("on_date") == day(first - ONE_DAY), F.col("on_date") == day(last)
    # Every balance history starts on the opening day, so these two days name all accounts that have one.
    held = balances.where(opens | closes).select(
        "account_rk", opens.alias("opens"), closes.alias("closes"),
        F.when(opens, F.col("balance_out_rub")).alias("balance_in_rub"), F.when(closes, F.col("balance_out_rub")).alias("balance_out_rub"))
    moved = turnover.where(F.col("on_date").between(day(first), day(last))).select("account_rk", "debet_amount_rub", "credit_amount_rub")
    figures = held.unionByName(moved, allowMissingColumns=True).groupBy("account_rk").agg(
        F.coalesce(F.bool_or("opens"), F.lit(False)).alias("opens"), F.coalesce(F.bool_or("closes"), F.lit(False)).alias("closes"),
        F.max("balance_in_rub").alias("balance_in_rub"), F.max("balance_out_rub").alias("balance_out_rub"),
        F.sum("debet_amount_rub").cast(MONEY).alias("deb"), F.sum("credit_amount_rub").cast(MONEY).alias("cre"))

    charts = chart_version_as_of(chart, last)
    entries = charts.select("ledger_account", F.lit(True).alias("charted"))
    groups = charts.select(F.col("ledger1_account").alias("group_number"), F.col("ledger1_account").alias("group_found")).distinct()
    versions = pick_version(accounts, "account_rk", "data_actual_date", day(last)).select(
        "account_rk", ledger_prefix_int(F.col("account_number")).alias("ledger_account"))
    placed = (versions.withColumn("group_number", F.floor(F.col("ledger_account") / 100).cast("int"))
              .join(entries, "ledger_account", "left").join(groups, "group_number", "left"))

    reason = (F.when(F.col("ledger_account").isNull(), "no version").when(F.col("charted").isNull(), "not in chart")
              .when(F.col("opens") & ~F.col("closes"), "no closing balance"))
    found = figures.join(placed, "account_rk", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    shown = F.col("reason") == "no closing balance"
    return found.select(
        "account_rk", "reason", F.when(F.col("reason") == "not in chart", F.col("group_found")).alias("ledger1_account"),
        "balance_in_rub", "balance_out_rub", F.when(~shown, F.col("deb")).alias("turn_deb_rub"), F.when(~shown, F.col("cre")).alias("turn_cre_rub"))


def balance_bridge(form: DataFrame, balances: DataFrame, turnover: DataFrame, accounts: DataFrame, chart: DataFrame, rates: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """How each form line's opening balance became its closing balance over the days of [first, last].

    An account's day has one row each of turnover, of the balance before and of the valid version.  They are brought
    together by one grouping on account and day.  Sums are exact and rounded once per line; what they do not explain
    (unknown sides, rounding of each day's balance) is ``other_rub``.
    """
    def zero_if_null(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(MONEY)

    before = balances.where(F.col("on_date").between(day(first - ONE_DAY), day(last - ONE_DAY))).select(
        "account_rk", F.date_add("on_date", 1).alias("on_date"), F.col("balance_out").alias("prev"), F.col("balance_out_rub").alias("prev_rub"))
    moved = turnover.where(F.col("on_date").between(day(first), day(last))).select(
        "account_rk", "on_date", (zero_if_null("debet_amount") - zero_if_null("credit_amount")).cast(MONEY).alias("moved"),
        (zero_if_null("debet_amount_rub") - zero_if_null("credit_amount_rub")).cast(MONEY).alias("moved_rub"))
    valid = explode_days(accounts, "data_actual_date", "data_actual_end_date", first, last).select("account_rk", "on_date", "char_type", "currency_rk")
    pieces = before.unionByName(moved, allowMissingColumns=True).unionByName(valid, allowMissingColumns=True)
    days = pieces.groupBy("account_rk", "on_date").agg(*[F.max(c).alias(c) for c in ("prev", "prev_rub", "moved", "moved_rub", "char_type", "currency_rk")])

    # Balances run without a gap, so an account with both ends has a valid version on every day between.
    ends = balances.where(F.col("on_date").isin(first - ONE_DAY, last)).groupBy("account_rk").count().where(F.col("count") == 2)
    lines = mapped_accounts(accounts, chart, [last]).select(
        "account_rk", "chapter", F.format_string("%05d", F.col("ledger_account")).alias("ledger_account"), F.col("char_type").alias("characteristic"))
    priced = (days.join(ends.select("account_rk"), "account_rk").join(lines, "account_rk")
              .join(interval_rates(rates, first, last), ["currency_rk", "on_date"], "left"))

    rate, side = F.coalesce(F.col("rate"), F.lit(1)).cast(RATE), side_sign(F.col("char_type"))

    def signed(column: str) -> Column:
        return F.when(side == 1, zero_if_null(column)).when(side == -1, -zero_if_null(column)).otherwise(F.lit(0).cast(MONEY))

    def repriced(amount: Column, roubles: Column) -> Column:
        return (amount * rate).cast(PRODUCT) - roubles.cast(PRODUCT)

    parts = {"turnover_rub": signed("moved_rub"), "conversion_rub": repriced(signed("moved"), signed("moved_rub")),
             "revaluation_rub": repriced(zero_if_null("prev"), zero_if_null("prev_rub"))}
    sums = priced.groupBy(*LINE_KEY).agg(*[F.round(F.sum(value), 8).cast(WIDE_MONEY).alias(name) for name, value in parts.items()])

    f, s = form.alias("f"), sums.alias("s")
    same_line = F.lit(True)
    for name in LINE_KEY:
        same_line = same_line & F.col(f"f.{name}").eqNullSafe(F.col(f"s.{name}"))
    explained = f.join(s, same_line, "left").select(
        *[f"f.{name}" for name in LINE_KEY], "balance_in_total", "balance_out_total",
        *[F.coalesce(F.col(name), F.lit(0)).cast(WIDE_MONEY).alias(name) for name in parts])
    rest = zero_if_null("balance_out_total") - zero_if_null("balance_in_total")
    for name in parts:
        rest = (rest - F.col(name).cast(PART)).cast(PART)
    return explained.select(*LINE_KEY, "balance_in_total", *parts, rest.cast(WIDE_MONEY).alias("other_rub"), "balance_out_total")


def changed_figures(filed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Every figure of a form line that differs between two forms of one period, a missing value included."""
    def figures(form: DataFrame, column: str) -> DataFrame:
        return form.unpivot(list(LINE_KEY), list(FORM_MEASURES), "measure", column)

    both = figures(filed, "filed").unionByName(figures(corrected, "corrected"), allowMissingColumns=True)
    compared = both.groupBy(*LINE_KEY, "measure").agg(F.max("filed").alias("filed"), F.max("corrected").alias("corrected"))
    return compared.where(~F.col("filed").eqNullSafe(F.col("corrected")))
