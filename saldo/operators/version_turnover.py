"""Turnover of each account version over the days that it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.schemas import WIDE_MONEY

AMOUNTS = ("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub")

STARTS, TURNOVER, ENDS = 0, 1, 2


def turnover_by_version(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per version, and one without dates per account with turnover on days outside all its versions.

    No interval is joined to days.  Starts, turnover rows and ends of an account are put in order of time, and running
    totals are taken along them: a version's turnover is the total at its end less that at its start, and a turnover
    row lies outside all versions when as many have ended as have started.  An interval that contains no day ends
    where it starts.
    """
    version = F.struct("data_actual_date", "data_actual_end_date", "char_type")
    some_day = F.coalesce(F.col("data_actual_date") <= F.col("data_actual_end_date"), F.lit(False))
    opened = some_day.cast("int")
    events = accounts.select("account_rk", F.inline(F.array(
        F.struct(F.col("data_actual_date").alias("at"), F.lit(STARTS).alias("kind"), opened.alias("opened"), F.lit(-1).alias("sign"), version.alias("version")),
        F.struct(F.when(some_day, F.col("data_actual_end_date")).otherwise(F.col("data_actual_date")).alias("at"),
                 F.when(some_day, ENDS).otherwise(STARTS).alias("kind"), (-opened).alias("opened"), F.lit(1).alias("sign"), version.alias("version")))))
    moves = turnover.select("account_rk", F.col("on_date").alias("at"), F.lit(TURNOVER).alias("kind"), F.lit(0).alias("opened"), *AMOUNTS)
    rows = events.unionByName(moves, allowMissingColumns=True)

    so_far = Window.partitionBy("account_rk").orderBy("at", "kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moves_here = F.col("kind") == TURNOVER
    totals = rows.select(
        "account_rk", "version", "sign", moves_here.alias("moves"), F.sum("opened").over(so_far).alias("valid"),
        F.when(moves_here, 1).otherwise(F.count_if(moves_here).over(so_far)).alias("days"),
        # A total and the number of values in it, which tells no value from a sum of zero.
        *[F.when(moves_here, F.coalesce(F.col(name), F.lit(0))).otherwise(F.coalesce(F.sum(name).over(so_far), F.lit(0))).cast(WIDE_MONEY).alias(name) for name in AMOUNTS],
        *[F.when(moves_here, F.col(name).isNotNull().cast("long")).otherwise(F.count(name).over(so_far)).alias(f"{name}_values") for name in AMOUNTS])
    sign = F.coalesce(F.col("sign"), F.lit(1))
    sums = totals.where(~F.col("moves") | (F.col("valid") == 0)).groupBy("account_rk", "version").agg(
        F.sum(sign * F.col("days")).alias("turnover_days"),
        *[F.when(F.sum(sign * F.col(f"{name}_values")) > 0, F.sum(F.when(sign == 1, F.col(name)).otherwise(-F.col(name)))).cast(WIDE_MONEY).alias(name) for name in AMOUNTS])
    return sums.select("account_rk", "version.*", "turnover_days", *AMOUNTS)
