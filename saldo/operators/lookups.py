"""Point-in-time lookups: versions, chart mapping and rate calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.ledger import is_rouble, ledger_prefix_int
from saldo.functions.money import convert
from saldo.operators.temporal import day, exact_rates, explode_days, pick_version
from saldo.schemas import CHART, LEDGER_GROUP_LEN, LEDGER_PREFIX_LEN, MONEY


def chart_version_as_of(chart: DataFrame, as_of: dt.date) -> DataFrame:
    """One chart version per ledger account: the latest starting by ``as_of``, else the earliest."""
    return pick_version(chart, "ledger_account", "start_date", day(as_of)).select(*CHART.columns)


def ledger_account_mapping(accounts: DataFrame, chart: DataFrame, as_of: dt.date) -> DataFrame:
    """Each account's chosen version mapped to its chart version through the number's prefix."""
    versions = pick_version(accounts, "account_rk", "data_actual_date", day(as_of))
    keyed = versions.select("account_rk", "account_number", "char_type",
                            ledger_prefix_int(F.col("account_number")).alias("ledger_account"))
    charts = chart_version_as_of(chart, as_of).select(
        "ledger_account", "chapter", F.col("characteristic").alias("chart_characteristic"))
    return keyed.join(charts, "ledger_account").select(
        "account_rk", "account_number", "ledger_account", "chapter", "chart_characteristic", "char_type")


def most_specific_group(accounts: DataFrame, chart: DataFrame, as_of: dt.date) -> DataFrame:
    """Each account's chosen version with the longest chart number that its own number begins with.

    The chart has second-order accounts of five digits within first-order groups of three.  An account whose five
    digits it lacks falls back to its group; the columns are null where that is missing too.  Every length is one join
    on equal prefixes.
    """
    versions = pick_version(accounts, "account_rk", "data_actual_date", day(as_of)).select("account_rk", "account_number")
    chosen = chart_version_as_of(chart, as_of)
    names = (("ledger_account", "ledger_account_name"), ("ledger1_account", "ledger1_account_name"))
    entries = [
        chosen.where(F.col(number).isNotNull()).groupBy(F.col(number).cast("string").alias("prefix")).agg(
            F.min(F.struct("ledger_account", "chapter", F.col(name).alias("name"))).alias("entry"))
        for number, name in names
    ]
    known = entries[0].unionByName(entries[1])
    # One prefix per length that the chart has; a number shorter than that has none.
    lengths = F.array(*[F.struct(F.lit(size).alias("length"), F.substring("account_number", 1, size).alias("prefix")) for size in (LEDGER_PREFIX_LEN, LEDGER_GROUP_LEN)])
    tried = versions.select("account_rk", F.inline(lengths)).where(F.length("prefix") == F.col("length"))
    longest = tried.join(known, "prefix").groupBy("account_rk").agg(F.max_by(F.struct("prefix", "entry"), "length").alias("best"))
    return versions.join(longest, "account_rk", "left").select(
        "account_rk", "account_number", F.col("best.prefix").cast("int").alias("chart_number"),
        F.col("best.entry.name").alias("chart_name"), F.col("best.entry.chapter").alias("chapter"))


def snapshot_in_roubles(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Every snapshot converted at the rate starting on its own date."""
    priced = snapshots.join(exact_rates(rates), ["currency_rk", "on_date"], "left")
    return priced.select(
        "on_date", "account_rk", "currency_rk", "balance_out", "rate",
        convert(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"))


def rate_calendar(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per currency with rates and day of [first, last]: exact rate, interval rate, interval count."""
    currencies = rates.select("currency_rk").distinct()
    days = currencies.select("currency_rk", F.explode(F.sequence(day(first), day(last))).alias("on_date"))
    covering = explode_days(rates, "data_actual_date", "data_actual_end_date", first, last) \
        .groupBy("currency_rk", "on_date") \
        .agg(F.count(F.lit(1)).alias("intervals"), F.max("reduced_cource").alias("_rate"))
    return (days
            .join(exact_rates(rates).withColumnRenamed("rate", "exact_rate"), ["currency_rk", "on_date"], "left")
            .join(covering, ["currency_rk", "on_date"], "left")
            .select("currency_rk", "on_date", "exact_rate",
                    F.when(F.col("intervals") == 1, F.col("_rate")).alias("interval_rate"),
                    F.coalesce("intervals", F.lit(0)).cast("bigint").alias("intervals")))


def versions_by_day(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per account and day of [first, last] with a valid version: the version count and one version."""
    days = explode_days(accounts, "data_actual_date", "data_actual_end_date", first, last)
    return days.groupBy("account_rk", "on_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("account_number", "char_type", "currency_rk", "currency_code"),
                 "data_actual_date").alias("v"))


def single_version_by_day(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per account and day: the valid version's columns and the count of valid versions.

    Callers join this to the rows that use a version and then apply
    :func:`require_single_version`, so only rows that actually depend on an
    ambiguous version fail the job.  The rows are many times those of the table
    that they come from, so joins are told to sort them rather than to send them
    whole to every task.
    """
    per_day = versions_by_day(accounts, first, last).hint("merge")
    return per_day.select(
        "account_rk", "on_date", "versions",
        *[F.col(f"v.{c}").alias(c) for c in ("account_number", "char_type", "currency_rk", "currency_code")])


def require_single_version(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on any row whose account has two versions valid that day.

    The check is folded into each of ``columns``, so whichever of them a
    caller keeps, the check stays in the plan.
    """
    fail = F.raise_error(F.concat(F.lit("account "), F.col("account_rk").cast("string"),
                                  F.lit(" has two versions valid on "), F.col("on_date").cast("string")))
    checked = rows
    for name in columns:
        type_ = rows.schema[name].dataType
        checked = checked.withColumn(name, F.when(F.col("versions") > 1, fail.cast(type_)).otherwise(F.col(name)))
    return checked.drop("versions")


def turnover_by_currency_class(turnover: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account: rouble turnover split into rouble accounts, foreign-currency accounts and all."""
    versions = pick_version(accounts, "account_rk", "data_actual_date", day(as_of)) \
        .select("account_rk", "currency_code")
    rows = turnover.join(versions, "account_rk")
    rub = is_rouble(F.col("currency_code"))
    aggs = []
    for side, col in (("deb", "debet_amount_rub"), ("cre", "credit_amount_rub")):
        aggs += [
            F.sum(F.when(rub, F.col(col))).cast(MONEY).alias(f"turn_{side}_rub"),
            F.sum(F.when(~rub, F.col(col))).cast(MONEY).alias(f"turn_{side}_val"),
            F.sum(col).cast(MONEY).alias(f"turn_{side}_total"),
        ]
    out = rows.groupBy("account_rk").agg(*aggs)
    return out.select("account_rk", "turn_deb_rub", "turn_deb_val", "turn_deb_total",
                      "turn_cre_rub", "turn_cre_val", "turn_cre_total")


def period_open_close(balances: DataFrame, opening_day: dt.date, closing_day: dt.date) -> DataFrame:
    """Accounts with both a row on ``opening_day`` and on ``closing_day``, with both rouble balances."""
    opened = balances.where(F.col("on_date") == day(opening_day)) \
        .select("account_rk", F.col("balance_out_rub").alias("balance_in_rub"))
    closed = balances.where(F.col("on_date") == day(closing_day)) \
        .select("account_rk", F.col("balance_out_rub").alias("balance_out_rub"))
    return opened.join(closed, "account_rk")
