"""Daily balances: the opening seed and the day-by-day roll-forward as one plan.

The balance on day d is the previous day's balance plus the day's signed
turnover.  Rather than a loop of one job per day, a whole range is computed
in one pass over each account's days, so the plan does not grow with the
range.  Every input is keyed by account, so instead of joining them the
roll-forward unions three kinds of rows -- the seed (the balance of the day
before the range), the day's turnover, and one row per valid version and day
-- shuffles them once by account and works inside each account's sorted
rows with window functions:

1. An account is rolled only if it has a seed row; the seed value is read
   from that row.
2. A version-day row takes the turnover of the row just before it when that
   row is the same day's turnover (turnover sorts before versions on a day).
3. A day belongs to the account's run only if every day since the seed has a
   valid version: its dense rank among the account's days equals its distance
   from the seed.  The first day without a version ends the run for good.
4. The signed daily delta is +(debit - credit) for an active account and
   -(debit - credit) for a passive one; any other side marker gives a null
   balance that the next day counts as 0.  With S the running sum of deltas
   and B the value of S on the latest unknown-side day, the balance is
   ``seed + S`` before any unknown day and ``S - B`` after one.
5. The day's rate is the one whose interval contains it, a broadcast hash
   join on (currency, day) against a small per-day rate calendar.

Two versions of one account valid on a run day, or two rate intervals of a
used currency containing it, raise an error, so a write fails before it swaps.
A window partition holds one account's rows: at most the range's days twice
plus one, however skewed the postings are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.ledger import side_sign
from saldo.functions.money import convert
from saldo.operators.temporal import day, exact_rates, explode_days, interval_rates
from saldo.schemas import MONEY

DELTA = DecimalType(24, 8)
# Account days that one task sorts for the roll-forward, so that its memory does not grow with the ledger.
TASK_DAYS = 500_000

ONE_DAY = dt.timedelta(days=1)


def opening_balance(snapshots: DataFrame, rates: DataFrame, opening_day: dt.date) -> DataFrame:
    """Balance mart rows of the opening day, converted at the rate starting that day."""
    seed = snapshots.where(F.col("on_date") == day(opening_day))
    priced = seed.join(exact_rates(rates), ["currency_rk", "on_date"], "left")
    return priced.select(
        "on_date",
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        convert(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


SEED_ROW, TURNOVER_ROW, VERSION_ROW = 0, 1, 2


def roll_forward(seed: DataFrame, amounts: DataFrame, accounts: DataFrame, rates: DataFrame,
                 first: dt.date, last: dt.date, versions: int = 0) -> DataFrame:
    """Balance mart rows for every day of [first, last], as :func:`rolled_balances` has them, with their roubles."""
    return in_roubles(rolled_balances(seed, amounts, accounts, first, last, versions), rates, first, last)


def rolled_balances(seed: DataFrame, amounts: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date,
                    versions: int = 0) -> DataFrame:
    """Balance and currency of every account and day of [first, last].

    ``seed`` holds the balance rows of ``first - 1`` (one per account),
    ``amounts`` the turnover in account currency per (on_date, account_rk),
    ``accounts`` the merged account versions, of which there are about ``versions``:
    accounts go to a fixed number of tasks once the session's cores would each get too many days.
    """
    no_money, no_text, no_key = F.lit(None).cast(MONEY), F.lit(None).cast("string"), F.lit(None).cast("bigint")
    seeds = seed.select(
        "account_rk", day(first - ONE_DAY).alias("on_date"), F.lit(SEED_ROW).alias("_kind"),
        no_text.alias("char_type"), no_key.alias("currency_rk"), no_money.alias("debet_amount"),
        no_money.alias("credit_amount"), F.col("balance_out").cast(MONEY).alias("_seed"))
    moves = amounts.where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last))).select(
        "account_rk", "on_date", F.lit(TURNOVER_ROW).alias("_kind"), no_text.alias("char_type"),
        no_key.alias("currency_rk"), F.col("debet_amount").cast(MONEY).alias("debet_amount"),
        F.col("credit_amount").cast(MONEY).alias("credit_amount"), no_money.alias("_seed"))
    days = explode_days(
        accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "char_type", "currency_rk"),
        "data_actual_date", "data_actual_end_date", first, last,
    ).select("account_rk", "on_date", F.lit(VERSION_ROW).alias("_kind"), "char_type", "currency_rk",
             no_money.alias("debet_amount"), no_money.alias("credit_amount"), no_money.alias("_seed"))
    rows = seeds.unionByName(moves).unionByName(days)
    tasks = -(-versions * ((last - first).days + 1) // TASK_DAYS)
    # Left to the session, small partitions would be merged to about one per core, by their compressed size.
    large = tasks > rows.sparkSession.sparkContext.defaultParallelism
    # One sort that every window below can use; left to themselves, they would sort the rows again and again.
    rows = rows.repartition(*([tasks] if large else []), "account_rk").sortWithinPartitions("account_rk", "on_date", "_kind")

    account = Window.partitionBy("account_rk")
    in_order = account.orderBy("on_date", "_kind")
    kind = F.col("_kind")
    carried = rows.select(
        "account_rk", "on_date", "_kind", "char_type", "currency_rk",
        F.max((kind == SEED_ROW).cast("int")).over(account).alias("_seeded"),
        F.first("_seed", ignorenulls=True).over(account).alias("_seed"),
        F.sum((kind == VERSION_ROW).cast("int")).over(Window.partitionBy("account_rk", "on_date"))
        .alias("_versions"),
        F.when((F.lag("_kind").over(in_order) == TURNOVER_ROW)
               & (F.lag("on_date").over(in_order) == F.col("on_date")),
               F.struct(F.lag("debet_amount").over(in_order).alias("d"),
                        F.lag("credit_amount").over(in_order).alias("c"))).alias("_moved"),
    )

    by_day = account.orderBy("on_date")
    gap_free = F.dense_rank().over(by_day) == F.datediff("on_date", day(first)) + 1
    run = (carried.where((kind == VERSION_ROW) & (F.col("_seeded") == 1))
           .withColumn("_in_run", gap_free).where(F.col("_in_run")).drop("_in_run"))
    checked = run.withColumn("_sign", F.when(
        F.col("_versions") > 1,
        F.raise_error(F.concat(F.lit("account "), F.col("account_rk").cast("string"),
                               F.lit(" has two versions valid on "), F.col("on_date").cast("string"))),
    ).otherwise(side_sign(F.col("char_type"))))

    # A day's signed delta fits decimal(24,8), so the running sum is decimal(34,8) and adding the
    # seed stays at scale 8; a wider sum would make Spark drop decimal places to fit 38 digits.
    delta = (F.col("_sign") * (F.coalesce(F.col("_moved.d"), F.lit(0)) - F.coalesce(F.col("_moved.c"), F.lit(0)))
             ).cast(DELTA)
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = (checked
              .withColumn("_s", F.sum(F.coalesce(delta, F.lit(0).cast(DELTA))).over(running))
              .withColumn("_b", F.last(F.when(F.col("_sign").isNull(), F.col("_s")), ignorenulls=True)
                          .over(running)))
    balance = (F.when(F.col("_sign").isNull(), F.lit(None))
               .when(F.col("_b").isNull(), F.coalesce(F.col("_seed"), F.lit(0)) + F.col("_s"))
               .otherwise(F.col("_s") - F.col("_b"))).cast(MONEY)

    return rolled.select("on_date", "account_rk", "currency_rk", balance.alias("balance_out"))


def in_roubles(balances: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Balance mart rows: balances times the rate whose interval contains their day, of which two fail the job."""
    priced = balances.join(interval_rates(rates, first, last), ["currency_rk", "on_date"], "left")
    # Around the conversion, so that it is seen whatever the balance is.
    roubles = F.when(
        F.col("intervals") > 1,
        F.raise_error(F.concat(F.lit("currency "), F.col("currency_rk").cast("string"),
                               F.lit(" has overlapping rates on "), F.col("on_date").cast("string"))).cast(MONEY),
    ).otherwise(convert(F.col("balance_out"), F.col("rate")))
    return priced.select("on_date", "account_rk", "balance_out", roubles.alias("balance_out_rub"))
