"""Data controls and ledger analyses over the detail tables and the marts.

Aggregations run before joins wherever a hot account could meet a join, so
the bank-wide accounts that carry a large share of all legs are reduced to a
few rows by map-side partial aggregation first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.ledger import is_rouble, ledger_prefix, ledger_prefix_int, side_sign
from saldo.operators.lookups import require_single_version, single_version_by_day
from saldo.operators.temporal import day, explode_days, overlapping_pairs, single_version_segments
from saldo.operators.turnover import in_range, posting_legs
from saldo.schemas import ACTIVE, MONEY, PASSIVE, RATE, WIDE_MONEY, TableSpec

# Join keys over which the rows of one large group are spread.
JOIN_PARTS = 32


def account_statement(balances: DataFrame, turnover: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per balance row of [first, last]: balance of the day before, the day's debit and credit, balance."""
    prev = balances.select("account_rk", F.date_add("on_date", 1).alias("on_date"),
                           F.col("balance_out").alias("balance_in"))
    rows = balances.where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last)))
    return (rows.join(prev, ["account_rk", "on_date"], "left")
            .join(turnover.select("on_date", "account_rk", "debet_amount", "credit_amount"),
                  ["on_date", "account_rk"], "left")
            .select("on_date", "account_rk", "balance_in", "debet_amount", "credit_amount", "balance_out"))


def orphan_posting_legs(postings: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Accounts on posting legs that have no snapshot on any date.

    Legs and snapshots are counted together, each task's own first, so that an account with a large share of all legs
    is one row per task; a join would bring all its legs to one.
    """
    one = F.lit(1).cast(MONEY)
    legs = posting_legs(postings.withColumn("credit_amount", one).withColumn("debet_amount", one)).withColumn("_snapshot", F.lit(None).cast("int"))
    known = snapshot_rows.where(F.col("account_rk").isNotNull()).select("account_rk", F.lit(1).alias("_snapshot"))
    per_account = legs.unionByName(known, allowMissingColumns=True).groupBy("account_rk").agg(
        F.count("credit_amount").alias("credit_legs"),
        F.count("debet_amount").alias("debit_legs"),
        F.min("oper_date").alias("first_date"),
        F.max("oper_date").alias("last_date"),
        F.max("_snapshot").alias("_snapshot"))
    return per_account.where(F.col("_snapshot").isNull()).drop("_snapshot")


def accounts_without_version(snapshot_rows: DataFrame, account_rows: DataFrame) -> DataFrame:
    """Snapshot accounts absent from the account versions, with snapshot count and last date."""
    per_account = snapshot_rows.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("on_date").alias("last_on_date"))
    return per_account.join(account_rows.select("account_rk").distinct(), "account_rk", "left_anti")


def balance_gaps(balances: DataFrame, accounts: DataFrame, opening_day: dt.date, last: dt.date) -> DataFrame:
    """Accounts with an opening row whose balances stop before ``last``, and why."""
    spans = balances.groupBy("account_rk").agg(
        F.max(F.when(F.col("on_date") == day(opening_day), 1)).alias("_opened"),
        F.max("on_date").alias("last_date"))
    stopped = spans.where((F.col("_opened") == 1) & (F.col("last_date") < day(last)))
    later = stopped.join(accounts.select("account_rk", "data_actual_date"), "account_rk", "left") \
        .groupBy("account_rk", "last_date") \
        .agg(F.max(F.when(F.col("data_actual_date") > F.date_add("last_date", 1), 1)).alias("_later"))
    return later.select("account_rk", "last_date",
                        F.when(F.col("_later") == 1, "gap").otherwise("closed").alias("reason"))


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of postings equal in all ledger values, with copies and distinct arrivals."""
    key = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return (postings.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("loaded_at").alias("arrivals"))
            .where(F.col("copies") >= 2))


def lateness_days(loaded_at: str = "loaded_at", oper_date: str = "oper_date"):
    """Days between the operation day and the UTC arrival day, minus one (next-day arrival is 0)."""
    return F.datediff(F.to_date(F.col(loaded_at)), F.col(oper_date)) - 1


def late_postings(postings: DataFrame) -> DataFrame:
    """Per operation day: postings, late postings, the largest lateness and the late debit sum."""
    late = lateness_days() > 0
    return postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(late, 1)).alias("late_postings"),
        F.max(lateness_days()).cast("int").alias("max_lateness_days"),
        F.sum(F.when(late, F.col("debet_amount"))).cast(WIDE_MONEY).alias("late_debet_amount"))


def turnover_by_ledger_day(turnover: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Daily rouble turnover summed per second-order ledger account of the version valid that day."""
    versions = single_version_by_day(accounts, first, last).select(
        "account_rk", "on_date", "versions", ledger_prefix(F.col("account_number")).alias("ledger_account"))
    rows = turnover.where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last)))
    mapped = require_single_version(rows.join(versions, ["account_rk", "on_date"]), ["ledger_account"])
    return (mapped
            .groupBy("on_date", "ledger_account")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("debet_amount_rub").cast(WIDE_MONEY).alias("debet_amount_rub"),
                 F.sum("credit_amount_rub").cast(WIDE_MONEY).alias("credit_amount_rub")))


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with the largest rouble turnover, ties to the smaller key.

    The rank filter lets Spark keep only the top rows per month inside each
    task before the shuffle, so a month's accounts never meet in one task.
    """
    monthly = turnover.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        F.sum(F.coalesce("debet_amount_rub", F.lit(0)) + F.coalesce("credit_amount_rub", F.lit(0)))
        .cast(WIDE_MONEY).alias("turnover_rub"))
    w = Window.partitionBy("month_start").orderBy(F.desc("turnover_rub"), F.asc("account_rk"))
    ranked = monthly.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select("month_start", F.col("rank_no").cast("int"), "account_rk", "turnover_rub")


def monthly_turnover_by_currency(turnover_with_currency: DataFrame) -> DataFrame:
    """Per month and account currency: accounts with turnover and the summed amounts."""
    return turnover_with_currency.groupBy(F.trunc("on_date", "month").alias("month_start"), "currency_rk").agg(
        F.countDistinct("account_rk").alias("accounts"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c)
          for c in ("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub")])


def rate_coverage_gaps(rates: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of days in [first, last] on which a used currency has no interval rate."""
    valid_in_span = F.col("data_actual_end_date").isNotNull() & (
        F.greatest("data_actual_date", day(first)) <= F.least("data_actual_end_date", day(last)))
    used = (accounts.where(valid_in_span)
            .select("currency_rk").distinct()
            .join(rates.select("currency_rk").distinct(), "currency_rk"))
    days = used.select("currency_rk", F.explode(F.sequence(day(first), day(last))).alias("on_date"))
    covered = explode_days(rates, "data_actual_date", "data_actual_end_date", first, last) \
        .select("currency_rk", "on_date").distinct()
    bare = days.join(covered, ["currency_rk", "on_date"], "left_anti")
    w = Window.partitionBy("currency_rk").orderBy("on_date")
    islands = bare.withColumn("_grp", F.date_sub("on_date", F.row_number().over(w)))
    return islands.groupBy("currency_rk", "_grp").agg(
        F.min("on_date").alias("gap_from"), F.max("on_date").alias("gap_to"),
        F.count(F.lit(1)).alias("days")).drop("_grp")


def _pair_sums(postings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Postings summed per day, debit account and credit account."""
    return in_range(postings, first, last).groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("debet_amount").alias("debet_amount"),
        F.sum("credit_amount").alias("credit_amount"))


def _ledger_segments(accounts: DataFrame) -> DataFrame:
    """Per account, the runs of days with one valid version and that version's ledger account."""
    return single_version_segments(
        accounts.withColumn("_ledger", ledger_prefix(F.col("account_number"))),
        "account_rk", "data_actual_date", "data_actual_end_date", ["_ledger"])


def _hot_accounts(postings: DataFrame, account_col: str) -> DataFrame:
    """Accounts with over a thousandth of all postings on one side, so fewer than a thousand accounts."""
    counted = postings.groupBy(F.col(account_col).alias("account_rk")).agg(F.count(F.lit(1)).alias("_count"))
    total = postings.agg(F.count(F.lit(1))).scalar()
    return counted.where(F.col("_count") * 1000 > total).select("account_rk", F.lit(True).alias("_hot"))


def _in_parts(lookup: DataFrame, hot: DataFrame) -> DataFrame:
    """Repeat what is known of hot accounts for JOIN_PARTS parts of their rows."""
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return lookup.join(F.broadcast(hot), "account_rk", "left").withColumn("_part", F.explode(parts)).drop("_hot")


def _with_ledger(legs: DataFrame, segments: DataFrame, account_col: str, out: str) -> DataFrame:
    """Add the ledger account of ``account_col`` on the day; null on days with no or several valid versions."""
    seg = segments.select(F.col("account_rk").alias("_acc"), F.col("_part").alias("_p"), F.col("seg_start").alias("_s"),
                          F.col("seg_end").alias("_e"), F.col("_ledger").alias(out))
    cond = ((F.col(account_col) == F.col("_acc")) & (F.col("_part") == F.col("_p"))
            & (F.col("oper_date") >= F.col("_s")) & (F.col("oper_date") <= F.col("_e")))
    return legs.join(seg, cond, "left").drop("_acc", "_p", "_s", "_e")


def _in_roubles(legs: DataFrame, currencies: DataFrame, rates: DataFrame, side: str) -> DataFrame:
    """Convert one side's amounts, unrounded; null where the account has no currency row."""
    account = currencies.select(F.col("account_rk").alias(f"{side}_account_rk"), "_part",
                                F.col("currency_rk").alias("_currency"), F.lit(True).alias("_known"))
    rate = rates.select(F.col("currency_rk").alias("_currency"), F.col("on_date").alias("oper_date"), F.col("rate").alias("_rate"))
    amount = F.col(f"{side}_amount").cast(MONEY) * F.coalesce("_rate", F.lit(1).cast(RATE))
    return (legs.join(account, [f"{side}_account_rk", "_part"], "left").join(rate, ["_currency", "oper_date"], "left")
            .withColumn(f"{side}_amount", F.when(F.col("_known"), amount)).drop("_currency", "_known", "_rate"))


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date,
                          conversion: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Monthly postings between debit and credit ledger accounts.

    With ``conversion`` (currencies of accounts, rates of days) amounts are in roubles.  Each leg converts as turnover does:
    in its account's snapshot currency at the rate starting that day, else at one.  Legs of accounts without a
    snapshot then add no amount.  Sums are rounded once.

    A hot debit account's rows are looked up in JOIN_PARTS parts.  Debit accounts give way to their few ledger
    accounts before the credit side is looked up, so a credit account that every debit account posts to has a few
    rows a day in the second lookup.
    """
    segments = _ledger_segments(accounts)
    hot = _hot_accounts(in_range(postings, first, last), "debet_account_rk")

    def known(legs: DataFrame, side: str, ledger: str, dealt: Callable[[DataFrame], DataFrame]) -> DataFrame:
        named = _with_ledger(legs, dealt(segments), f"{side}_account_rk", ledger)
        return _in_roubles(named, dealt(conversion[0]), conversion[1], side) if conversion else named

    part = F.when(F.col("_hot"), F.pmod(F.xxhash64("credit_account_rk"), F.lit(JOIN_PARTS)).cast("int")).otherwise(F.lit(0))
    pairs = _pair_sums(postings, first, last).join(
        F.broadcast(hot.withColumnRenamed("account_rk", "debet_account_rk")), "debet_account_rk", "left").withColumn("_part", part)
    debit = known(pairs, "debet", "debit_ledger", lambda lookup: _in_parts(lookup, hot))
    summed = debit.groupBy("oper_date", "debit_ledger", "credit_account_rk").agg(
        *[F.sum(c).alias(c) for c in ("postings", "debet_amount", "credit_amount")])
    whole = F.lit(0).alias("_part")
    both = known(summed.select("*", whole), "credit", "credit_ledger", lambda lookup: lookup.select("*", whole))
    return both.groupBy(F.trunc("oper_date", "month").alias("month_start"), "debit_ledger", "credit_ledger").agg(
        F.sum("postings").alias("postings"),
        F.round(F.sum("debet_amount"), 8).cast(WIDE_MONEY).alias("debet_amount"),
        F.round(F.sum("credit_amount"), 8).cast(WIDE_MONEY).alias("credit_amount"))


def rate_overlaps(rates: DataFrame) -> DataFrame:
    """Pairs of rate intervals of one currency sharing a day (open-ended rates never contain one)."""
    return overlapping_pairs(rates, "currency_rk", "data_actual_date", "data_actual_end_date")


def account_version_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose validity intervals share a day."""
    return overlapping_pairs(accounts, "account_rk", "data_actual_date", "data_actual_end_date")


def unknown_side_versions(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Versions with a side marker other than Cyrillic active or passive, and their days in the span."""
    lo = F.greatest(F.col("data_actual_date"), day(first))
    hi = F.least(F.col("data_actual_end_date"), day(last))
    days = F.greatest(F.datediff(hi, lo) + 1, F.lit(0)).cast("bigint")
    unknown = ~F.coalesce(F.col("char_type").isin(ACTIVE, PASSIVE), F.lit(False))
    return accounts.where(unknown).select(
        "account_rk", "data_actual_date", "data_actual_end_date", "char_type", days.alias("days_in_span"))


def balance_turnover_consistency(balances: DataFrame, turnover: DataFrame, accounts: DataFrame,
                                 first: dt.date, last: dt.date) -> DataFrame:
    """Balance rows of [first, last] that differ from previous balance plus signed turnover."""
    sides = explode_days(accounts, "data_actual_date", "data_actual_end_date", first, last) \
        .groupBy("account_rk", "on_date").agg(F.max_by("char_type", "data_actual_date").alias("char_type"))
    prev = balances.select("account_rk", F.date_add("on_date", 1).alias("on_date"),
                           F.col("balance_out").alias("_prev"))
    rows = (balances.where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last))
                           & F.col("balance_out").isNotNull())
            .join(prev.where(F.col("_prev").isNotNull()), ["account_rk", "on_date"])
            .join(turnover.select("on_date", "account_rk", "debet_amount", "credit_amount"),
                  ["on_date", "account_rk"], "left")
            .join(sides, ["account_rk", "on_date"], "left"))
    delta = F.coalesce("debet_amount", F.lit(0)) - F.coalesce("credit_amount", F.lit(0))
    expected = (F.col("_prev") + side_sign(F.col("char_type")) * delta).cast(MONEY)
    checked = rows.withColumn("expected", expected)
    return checked.where(~F.col("expected").eqNullSafe(F.col("balance_out"))).select(
        "on_date", "account_rk", "expected", "balance_out")


def currency_source_mismatch(snapshots: DataFrame, accounts: DataFrame, on: dt.date) -> DataFrame:
    """Accounts whose latest snapshot currency differs from the currency of their version valid on ``on``."""
    snap = snapshots.groupBy("account_rk").agg(F.max_by("currency_rk", "on_date").alias("snapshot_currency_rk"))
    version = single_version_by_day(accounts, on, on).select(
        "account_rk", "on_date", "versions", F.col("currency_rk").alias("version_currency_rk"))
    both = require_single_version(snap.join(version, "account_rk"), ["version_currency_rk"])
    return both.where(~F.col("snapshot_currency_rk").eqNullSafe(F.col("version_currency_rk"))).select(
        "account_rk", "snapshot_currency_rk", "version_currency_rk")


def snapshot_vs_mart(snapshots: DataFrame, balances: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshots dated in [first, last] against the computed balance for the same account and day."""
    snap = snapshots.where((F.col("on_date") >= day(first)) & (F.col("on_date") <= day(last))) \
        .select("on_date", "account_rk", F.col("balance_out").alias("snapshot_balance"))
    mart = balances.select("on_date", "account_rk", F.col("balance_out").alias("mart_balance"))
    return snap.join(mart, ["on_date", "account_rk"], "left").select(
        "on_date", "account_rk", "snapshot_balance", "mart_balance",
        (F.col("snapshot_balance") - F.col("mart_balance")).cast(T.DecimalType(24, 8)).alias("difference"))


def constraint_violations(tables: list[tuple[TableSpec, DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Rows breaking not-null, text-length and primary-key rules, counted per rule and column.

    ``tables`` lists (spec, stored rows, not-null columns).  Each table is
    scanned once for its not-null and length counts and grouped once on its key.
    """
    parts = []
    for spec, rows, not_null in tables:
        checks = [(F.lit("not_null"), F.lit(c), F.count(F.when(F.col(c).isNull(), 1))) for c in not_null]
        checks += [(F.lit("max_length"), F.lit(c), F.count(F.when(F.length(c) > n, 1)))
                   for c, n in spec.max_length.items()]
        if checks:
            counted = rows.agg(*[cnt.alias(f"_c{i}") for i, (_, _, cnt) in enumerate(checks)])
            parts.append(counted.select(F.inline(F.array(*[
                F.struct(rule.alias("rule"), col.alias("column_name"), F.col(f"_c{i}").alias("violations"))
                for i, (rule, col, _) in enumerate(checks)]))).withColumn("table_name", F.lit(spec.name)))
        if spec.key:
            dup = (rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
            parts.append(dup.select(F.lit("unique_key").alias("rule"), F.lit(",".join(spec.key)).alias("column_name"),
                                    "violations", F.lit(spec.name).alias("table_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0).select(
        "table_name", "rule", "column_name", F.col("violations").cast("bigint"))


def heavy_accounts(postings: DataFrame, share_floor: float = 0.01) -> DataFrame:
    """Accounts carrying more than ``share_floor`` of all posting legs, with exact leg counts.

    Legs are counted per account with map-side partial aggregation, so the
    hot accounts themselves never gather in one task; the total is a scalar
    count of the postings.
    """
    total_legs = 2 * postings.count()
    legs = posting_legs(postings.select("oper_date", "credit_account_rk", "debet_account_rk",
                                        F.lit(None).cast(MONEY).alias("credit_amount"),
                                        F.lit(None).cast(MONEY).alias("debet_amount")))
    counts = legs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("legs_estimate"))
    return counts.where(F.col("legs_estimate") > F.lit(share_floor * total_legs))


def _distinct_estimate(column: str) -> Column:
    """Estimated distinct values: 2**14 registers keep the standard error under 1%, and small groups stay near exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))).cast("double")


def active_accounts_per_day(postings: DataFrame) -> DataFrame:
    """Per operation day: estimated distinct accounts on either leg, from mergeable sketches.

    Tasks send one sketch per day instead of the day's accounts.
    """
    accounts = postings.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a"))
    return accounts.groupBy("oper_date").agg(_distinct_estimate("a").alias("active_accounts_estimate"))


def distinct_counterparties(postings: DataFrame) -> DataFrame:
    """Per account: estimated distinct accounts on the other leg of its postings, from mergeable sketches.

    A bank-wide account with counterparties everywhere leaves each task as one sketch of bounded size.
    """
    pairs = postings.select(F.inline(F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")))))
    return pairs.groupBy("account_rk").agg(_distinct_estimate("other").alias("counterparties_estimate"))


def balance_quantiles(balances: DataFrame, accounts: DataFrame, on: dt.date, accuracy: int = 10_000) -> DataFrame:
    """Per ledger account: approximate median and 90th percentile of the day's rouble balances.

    ``percentile_approx`` finds each quantile within ``1 / accuracy`` of its
    rank from mergeable sketches (partial aggregation, so a large ledger
    account never gathers in one task), but it works in doubles, which can
    miss the last decimal of a 16-digit balance.  A second aggregation snaps
    each estimate to the nearest balance present in the group.  Estimates are
    repeated for JOIN_PARTS parts of their group, so that the balances of a
    large ledger account meet them in as many tasks.
    """
    versions = single_version_by_day(accounts, on, on).select(
        "account_rk", "on_date", "versions", ledger_prefix(F.col("account_number")).alias("ledger_account"))
    rows = require_single_version(
        balances.where((F.col("on_date") == day(on)) & F.col("balance_out_rub").isNotNull())
        .join(versions, ["account_rk", "on_date"]), ["ledger_account"]) \
        .select("ledger_account", "balance_out_rub", F.pmod(F.xxhash64("account_rk"), F.lit(JOIN_PARTS)).alias("_part"))
    approx = rows.groupBy("ledger_account").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx(F.col("balance_out_rub").cast("double"), [0.5, 0.9], accuracy).alias("_q"))
    value = F.col("balance_out_rub")
    parts = approx.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    snapped = rows.join(parts, ["ledger_account", "_part"]).groupBy("ledger_account", "accounts").agg(
        F.min_by(value, F.abs(value.cast("double") - F.col("_q")[0])).alias("p50"),
        F.min_by(value, F.abs(value.cast("double") - F.col("_q")[1])).alias("p90"))
    return snapped.select("ledger_account", "accounts", F.col("p50").cast(MONEY), F.col("p90").cast(MONEY))


def balance_by_ledger_day(balances: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Rouble balances per day, second-order ledger account and side.

    An account's version on a day is the latest that has started, else its earliest; ledger accounts that
    the chart does not hold are left out.
    """
    by_start = Window.partitionBy("account_rk").orderBy("data_actual_date")
    known = accounts.select(
        "account_rk", "char_type", "currency_code", F.col("account_number"),
        F.when(F.row_number().over(by_start) > 1, F.col("data_actual_date")).alias("_from"),
        F.lead("data_actual_date").over(by_start).alias("_before"))
    valid = (F.col("_from").isNull() | (F.col("on_date") >= F.col("_from"))) & (F.col("_before").isNull() | (F.col("on_date") < F.col("_before")))
    rows = balances.join(known, "account_rk").where(valid).withColumn("_key", ledger_prefix_int(F.col("account_number")))
    charted = rows.join(chart.select(F.col("ledger_account").alias("_key")).distinct(), "_key")
    rouble, amount = is_rouble(F.col("currency_code")), F.col("balance_out_rub")
    return charted.groupBy("on_date", ledger_prefix(F.col("account_number")).alias("ledger_account"), F.col("char_type").alias("characteristic")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.when(rouble, amount)).cast(WIDE_MONEY).alias("balance_rub"),
        F.sum(F.when(rouble, F.lit(None)).otherwise(amount)).cast(WIDE_MONEY).alias("balance_val"),
        F.sum(amount).cast(WIDE_MONEY).alias("balance_total"))


def currency_position(balances: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Open position per day and currency, and what the change of its rate since the day before makes of it.

    ``rates`` are interval rates per day.  A day without a rate counts as one, as balances value it.
    """
    versions = accounts.select("account_rk", "char_type", "currency_rk", "data_actual_date", "data_actual_end_date")
    valid = F.col("on_date").between(F.col("data_actual_date"), F.col("data_actual_end_date"))
    sign = side_sign(F.col("char_type"))
    zero = F.lit(0).cast(WIDE_MONEY)
    side = lambda wanted: F.coalesce(F.sum(F.when(sign == wanted, F.col("balance_out"))).cast(WIDE_MONEY), zero)
    daily = balances.join(versions, "account_rk").where(valid).groupBy("on_date", "currency_rk").agg(
        side(1).alias("active_balance"), side(-1).alias("passive_balance"))
    priced = daily.join(rates.select("currency_rk", "on_date", F.col("rate").cast(RATE).alias("rate")), ["currency_rk", "on_date"], "left") \
        .withColumn("position", (F.col("active_balance") - F.col("passive_balance")).cast(WIDE_MONEY))
    counted = F.coalesce("rate", F.lit(1).cast(RATE))
    day_before = priced.select("currency_rk", F.date_add("on_date", 1).alias("on_date"), F.col("position").cast(MONEY).alias("_position"), counted.alias("_rate"))
    change = F.col("_position") * (counted - F.col("_rate")).cast(RATE)
    return priced.join(day_before, ["currency_rk", "on_date"], "left").select(
        "on_date", "currency_rk", "rate", "active_balance", "passive_balance", "position",
        F.round(change, 8).cast(WIDE_MONEY).alias("revaluation_rub"))
