"""Daily account turnover.

Each posting has a credit leg and a debit leg.  The legs are unpivoted in one
scan and summed per (day, account) *before* any join: partial aggregation on
the map side absorbs the bank-wide accounts that carry a large share of all
legs, so no join or shuffle downstream ever sees a hot key.  The per-account
currency then comes from the account's latest balance snapshot, and the rate
is the one starting on the day itself (a small table that Spark broadcasts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import convert
from saldo.operators.temporal import day, exact_rates, interval_rates
from saldo.schemas import MONEY


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per leg: (oper_date, account_rk, credit_amount, debet_amount), the other side null."""
    none = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").alias("credit_amount"), none.alias("debet_amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 none.alias("credit_amount"), F.col("debet_amount").alias("debet_amount")),
    )
    return postings.select("oper_date", F.inline(legs))


def in_range(postings: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Postings whose operation day lies in [first, last]; open bounds keep everything."""
    if first is not None:
        postings = postings.where(F.col("oper_date") >= day(first))
    if last is not None:
        postings = postings.where(F.col("oper_date") <= day(last))
    return postings


def leg_totals(postings: DataFrame) -> DataFrame:
    """Per (on_date, account_rk): summed credit and debit amounts; a side without amounts is null."""
    return (posting_legs(postings)
            .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
            .agg(F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
                 F.sum("debet_amount").cast(MONEY).alias("debet_amount")))


def turnover_currency(snapshots: DataFrame) -> DataFrame:
    """Per account with a snapshot: the currency of its latest snapshot (may be null)."""
    return snapshots.groupBy("account_rk").agg(F.max_by("currency_rk", "on_date").alias("currency_rk"))


def account_turnover(postings: DataFrame, snapshots: DataFrame, rates: DataFrame,
                     first: dt.date | None = None, last: dt.date | None = None,
                     interval: bool = False) -> DataFrame:
    """The turnover mart rows for operation days in [first, last].

    ``snapshots`` and ``rates`` are the merged detail tables.  Legs of accounts
    without any snapshot are dropped; the other leg of the posting still counts.
    Amounts convert at the rate starting that day or, with ``interval``, at the one
    whose interval contains it, of which two fail the job; this needs both bounds.
    """
    return priced_turnover(leg_totals(in_range(postings, first, last)), snapshots, rates, first, last, interval)


def priced_turnover(totals: DataFrame, snapshots: DataFrame, rates: DataFrame, first: dt.date | None = None,
                    last: dt.date | None = None, interval: bool = False) -> DataFrame:
    """The turnover mart rows for totals per day and account, as :func:`account_turnover` has them."""
    counted = totals.join(turnover_currency(snapshots), "account_rk")
    daily = interval_rates(rates, first, last) if interval else exact_rates(rates)
    priced = counted.join(daily, ["currency_rk", "on_date"], "left")

    def roubles(amount: str) -> Column:
        value = convert(F.col(amount), F.col("rate"))
        if interval:
            # Around the conversion, so that it is seen for missing amounts too.
            several = F.raise_error(F.lit("two rate intervals of a currency contain one day")).cast(MONEY)
            value = F.when(F.col("intervals") > 1, several).otherwise(value)
        return value.alias(f"{amount}_rub")

    return priced.select("on_date", "account_rk", "credit_amount", roubles("credit_amount"), "debet_amount", roubles("debet_amount"))


def turnover_amounts(postings: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Turnover in account currency only, for rolling balances forward (no rate needed).

    Legs of accounts without a snapshot need no filtering here: only accounts
    with a seed balance are rolled, and every seed comes from a snapshot.
    """
    return leg_totals(in_range(postings, first, last))
