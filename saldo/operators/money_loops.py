"""Find money that returns to an account on the day it left, through one or two others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import convert
from saldo.operators.temporal import exact_rates
from saldo.operators.turnover import turnover_currency
from saldo.schemas import MONEY, WIDE_MONEY


def money_steps(postings: DataFrame, snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day and pair of accounts that money went between: postings and roubles each way, ``low`` being the smaller account.

    Each posting moves money from its credit to its debit account.  Roubles are the debit amounts at the rate that
    starts on the day; amounts that are null and debit accounts without a snapshot add 0.
    """
    moved = postings.where("credit_account_rk <> debet_account_rk").groupBy(
        F.col("oper_date").alias("on_date"), "credit_account_rk", F.col("debet_account_rk").alias("account_rk")).agg(
        F.count("*").alias("postings"), F.sum("debet_amount").cast(MONEY).alias("amount"))
    known = turnover_currency(snapshots).withColumn("known", F.lit(True))
    priced = moved.join(known, "account_rk", "left").join(exact_rates(rates), ["currency_rk", "on_date"], "left")
    roubles = F.when(F.col("known"), F.coalesce(convert(F.col("amount"), F.col("rate")), F.lit(0))).otherwise(0).cast(WIDE_MONEY)
    onward = F.col("credit_account_rk") < F.col("account_rk")
    step = F.struct("postings", roubles.alias("roubles"))
    return priced.groupBy("on_date", F.least("credit_account_rk", "account_rk").alias("low"), F.greatest("credit_account_rk", "account_rk").alias("high")).agg(
        F.max(F.when(onward, step)).alias("up"), F.max(F.when(~onward, step)).alias("down"))


def _loop(first: Column, second: Column, third: Column, steps: list[Column]) -> Column:
    """A loop as a struct, or null unless money went all its steps."""
    complete = steps[0].isNotNull()
    for step in steps[1:]:
        complete = complete & step.isNotNull()
    total = sum((step["postings"] for step in steps[1:]), steps[0]["postings"])
    found = F.struct(first.alias("first_account_rk"), second.alias("second_account_rk"), third.cast("long").alias("third_account_rk"),
                     total.alias("postings"), F.least(*[step["roubles"] for step in steps]).alias("looped_rub"))
    return F.when(complete, found)


def same_day_loops(steps: DataFrame) -> DataFrame:
    """Loops of two and three accounts in the steps of :func:`money_steps`, each from its smallest account on.

    Triangles are listed from their least connected account: every pair of accounts hangs on the one that has fewer
    partners that day.  Accounts that deal with the whole bank then hold few pairs, and no account more than the square
    root of twice the day's pairs, so that two pairs of one account are joined without growing out of bounds.
    """
    two = steps.select("on_date", _loop(F.col("low"), F.col("high"), F.lit(None), [F.col("up"), F.col("down")]).alias("loop"))
    partners = steps.select("on_date", F.explode(F.array("low", "high")).alias("account")).groupBy("on_date", "account").count()
    sized = steps
    for end in ("low", "high"):
        sized = sized.join(partners.select("on_date", F.col("account").alias(end), F.col("count").alias(f"{end}_partners")), ["on_date", end])
    hangs_low = F.struct("low_partners", "low") < F.struct("high_partners", "high")
    fewer, more = F.struct(F.col("low_partners").alias("n"), F.col("low").alias("rk")), F.struct(F.col("high_partners").alias("n"), F.col("high").alias("rk"))
    hung = sized.select("on_date", F.when(hangs_low, F.col("low")).otherwise(F.col("high")).alias("account"),
                        F.when(hangs_low, more).otherwise(fewer).alias("other"), F.struct("low", "high", "up", "down").alias("pair"))
    a = hung.select("on_date", "account", F.col("other").alias("b"), F.col("pair").alias("ab"))
    b = hung.select("on_date", "account", F.col("other").alias("c"), F.col("pair").alias("ac"))
    wedges = a.join(b, ["on_date", "account"]).where("b < c").withColumns({"low": F.least("b.rk", "c.rk"), "high": F.greatest("b.rk", "c.rk")})
    closed = wedges.join(steps.select("on_date", "low", "high", F.struct("low", "high", "up", "down").alias("bc")), ["on_date", "low", "high"])
    # Ordered by their accounts, the three pairs are those of the smallest with the middle and largest, and of these two.
    pairs = F.sort_array(F.array("ab", "ac", "bc"))
    near, far, rest = pairs[0], pairs[1], pairs[2]
    x, y, z = near["low"], near["high"], far["high"]
    ways = F.array(_loop(x, y, z, [near["up"], rest["up"], far["down"]]), _loop(x, z, y, [far["up"], rest["down"], near["down"]]))
    three = closed.select("on_date", F.explode(ways).alias("loop"))
    return two.unionByName(three).where("loop is not null").select(F.col("on_date").alias("oper_date"), "loop.*")
