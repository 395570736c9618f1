"""Correct balances after late postings without rolling the mart forward again.

A balance is a sum: the seed plus signed turnover, started anew after a day of unknown side.  Late postings therefore
shift an account's later balances by what they alone would have made of an empty account.  Only their accounts are
rolled, over an empty seed, and the shifts go to a table that readers add to the mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.balances import ONE_DAY, in_roubles, rolled_balances
from saldo.operators.temporal import day
from saldo.operators.turnover import turnover_amounts
from saldo.schemas import MONEY


def balance_corrections(current: DataFrame, late: DataFrame, accounts: DataFrame, rates: DataFrame,
                        first: dt.date, last: dt.date, versions: int = 0) -> DataFrame:
    """What late postings add to the balances of [first, last]; one row per account and day that changes.

    ``current`` holds the balances that count so far, those of ``first - 1`` included, and ``late`` the postings that
    they lack.  Postings outside the range change nothing.  There are up to ``versions`` account versions.
    """
    amounts = turnover_amounts(late, first, last)
    touched = amounts.select("account_rk").distinct()
    seeds = current.where(F.col("on_date") == day(first - ONE_DAY)).join(touched, "account_rk", "left_semi")
    empty = seeds.select("account_rk", F.lit(0).cast(MONEY).alias("balance_out"))
    shifts = rolled_balances(empty, amounts, accounts.join(touched, "account_rk", "left_semi"), first, last, versions)
    moved = shifts.where("balance_out <> 0").withColumnRenamed("balance_out", "shift")
    old = current.where(F.col("on_date").between(day(first), day(last))).withColumnRenamed("balance_out_rub", "old_rub")
    both = moved.join(old, ["on_date", "account_rk"])
    corrected = both.select("on_date", "account_rk", "currency_rk", (F.col("balance_out") + F.col("shift")).cast(MONEY).alias("balance_out"))
    # Roubles are rounded from whole balances, so their difference is not the shift in roubles.
    priced = in_roubles(corrected, rates, first, last).select("on_date", "account_rk", F.col("balance_out_rub").alias("new_rub"))
    return both.join(priced, ["on_date", "account_rk"]).select(
        "on_date", "account_rk", F.col("shift").alias("balance_out"), (F.col("new_rub") - F.col("old_rub")).cast(MONEY).alias("balance_out_rub"))


def corrected_balances(balances: DataFrame, corrections: DataFrame) -> DataFrame:
    """Balance rows with all their corrections added."""
    added = corrections.groupBy("on_date", "account_rk").agg(F.sum("balance_out").alias("more"), F.sum("balance_out_rub").alias("more_rub"))
    zero = F.lit(0).cast(MONEY)
    return balances.join(added, ["on_date", "account_rk"], "left").select(
        "on_date", "account_rk", (F.col("balance_out") + F.coalesce("more", zero)).cast(MONEY).alias("balance_out"),
        (F.col("balance_out_rub") + F.coalesce("more_rub", zero)).cast(MONEY).alias("balance_out_rub"))
