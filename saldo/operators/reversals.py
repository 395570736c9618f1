"""Pair postings with the later postings that reversed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reversed_postings(postings: DataFrame) -> DataFrame:
    """Each posting that a later one reversed, with the day of the reversal.

    A posting reverses an earlier one that has the same two legs the other way round.  Postings are taken by operation
    day, then arrival, then credit account; each closes the first such posting still open, and both are done with.
    Postings from an account to itself or without an amount take no part.

    Postings with the same two legs wait in one queue, whichever way they go, and all that are open at a time go the same
    way.  A running count of one way against the other therefore tells which postings open and which close, and the
    n-th to close belongs to the n-th that opened: one shuffle, no join.
    """
    onward = F.col("credit_account_rk") < F.col("debet_account_rk")
    one, two = [F.struct(F.col(f"{side}_account_rk").alias("rk"), F.col(f"{side}_amount").alias("amount")) for side in ("credit", "debet")]
    legs = postings.where("credit_account_rk <> debet_account_rk and credit_amount is not null and debet_amount is not null").select(
        F.when(onward, one).otherwise(two).alias("low"), F.when(onward, two).otherwise(one).alias("high"),
        F.when(onward, 1).otherwise(-1).alias("way"), "oper_date", "loaded_at", "credit_account_rk")
    same_legs = Window.partitionBy("low", "high")
    taken = same_legs.orderBy("oper_date", "loaded_at", "credit_account_rk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = legs.withColumn("open", F.sum("way").over(taken))
    closes = (F.col("open") - F.col("way")) * F.col("way") < 0
    roles = counted.withColumn("closes", closes).withColumn("opened_way", F.when(F.col("closes"), -F.col("way")).otherwise(F.col("way")))
    turn = Window.partitionBy("low", "high", "opened_way", "closes").orderBy("oper_date", "loaded_at")
    pairs = roles.withColumn("turn", F.row_number().over(turn)).groupBy("low", "high", "opened_way", "turn").agg(
        F.max(F.when(~F.col("closes"), F.col("oper_date"))).alias("oper_date"),
        F.max(F.when(F.col("closes"), F.col("oper_date"))).alias("reversal_date"))
    onward = F.col("opened_way") == 1
    credit, debit = F.when(onward, F.col("low")).otherwise(F.col("high")), F.when(onward, F.col("high")).otherwise(F.col("low"))
    return pairs.where("reversal_date is not null").select(
        "oper_date", credit["rk"].alias("credit_account_rk"), debit["rk"].alias("debet_account_rk"),
        credit["amount"].alias("credit_amount"), debit["amount"].alias("debet_amount"), "reversal_date")
