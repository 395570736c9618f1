"""Validity intervals: point-in-time views, version choice, overlap checks, rate calendars.

All intervals are closed at both ends.  Day-level lookups explode an interval
into its days inside a bounded range and equi-join on the day, so an interval
lookup is a hash join rather than a range join, and its size is bounded by the
range length times the number of intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def day(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def valid_on(start: Column, end: Column, on: Column) -> Column:
    """Whether the closed interval [start, end] contains ``on``; a null end contains nothing."""
    return (start <= on) & (on <= end)


def as_of(versions: DataFrame, on: dt.date, start: str = "data_actual_date",
          end: str = "data_actual_end_date") -> DataFrame:
    """Versions whose closed validity interval contains ``on``."""
    return versions.where(valid_on(F.col(start), F.col(end), day(on)))


def pick_version(versions: DataFrame, key: str, start: str, as_of_day: Column) -> DataFrame:
    """One version per key: the latest starting on or before ``as_of_day``, else the earliest.

    ``as_of_day`` may be a column, so each row can carry its own reporting day.
    """
    payload = F.struct(*versions.columns)
    started = F.when(F.col(start) <= as_of_day, F.col(start))
    picked = versions.groupBy(key).agg(
        F.coalesce(F.max_by(payload, started), F.min_by(payload, F.col(start))).alias("_v"))
    return picked.select("_v.*")


def pick_version_per_period(versions: DataFrame, key: str, start: str, period_col: str,
                            periods: list[dt.date]) -> DataFrame:
    """:func:`pick_version` for several reporting days at once, tagged with ``period_col``."""
    payload = F.struct(*versions.columns)
    tagged = versions.select("*", F.explode(F.array(*[day(p) for p in periods])).alias(period_col))
    started = F.when(F.col(start) <= F.col(period_col), F.col(start))
    picked = tagged.groupBy(key, period_col).agg(
        F.coalesce(F.max_by(payload, started), F.min_by(payload, F.col(start))).alias("_v"))
    return picked.select(period_col, "_v.*")


def explode_days(df: DataFrame, start: str, end: str, first: dt.date, last: dt.date,
                 day_col: str = "on_date") -> DataFrame:
    """One row per day of each interval inside [first, last].

    Null ends, intervals outside the range and inverted intervals (start after
    end) contain no day and drop out; ``sequence`` would count them backwards.
    """
    lo, hi = day(first), day(last)
    from_day, to_day = F.greatest(F.col(start), lo), F.least(F.col(end), hi)
    inside = df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (from_day <= to_day))
    days = F.sequence(from_day, to_day)
    return inside.select("*", F.explode(days).alias(day_col))


def overlapping_pairs(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Pairs of intervals of one key that share at least one day.

    A window sorted by start flags the intervals that overlap any other: one
    overlaps an earlier interval when the largest earlier end reaches its
    start, and a later one when the next start is within its end.
    Only flagged intervals enter the self-join that lists the pairs, so
    non-overlapping histories, however long, never meet in a join.
    """
    v = versions.where(F.col(start) <= F.col(end)).select(key, F.col(start).alias("s"), F.col(end).alias("e"))
    w = Window.partitionBy(key).orderBy("s", "e")
    flagged = v.withColumn("_overlaps", (
        (F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("s"))
        | (F.lead("s").over(w) <= F.col("e"))
    )).where(F.col("_overlaps")).drop("_overlaps")
    a = flagged.select(key, F.col("s").alias("first_start"), F.col("e").alias("first_end"))
    b = flagged.select(key, F.col("s").alias("second_start"), F.col("e").alias("second_end"))
    pairs = a.join(b, key).where(
        (F.col("first_start") < F.col("second_start")) & (F.col("second_start") <= F.col("first_end")))
    return pairs.select(
        key,
        "first_start",
        "second_start",
        F.col("second_start").alias("overlap_from"),
        F.least("first_end", "second_end").alias("overlap_to"),
    )


def exact_rates(rates: DataFrame) -> DataFrame:
    """Rates keyed by the day they start on, whatever their end: (currency_rk, on_date, rate)."""
    return rates.select(
        "currency_rk", F.col("data_actual_date").alias("on_date"), F.col("reduced_cource").alias("rate"))


def interval_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per currency and day in [first, last]: the rate whose interval contains the day.

    ``intervals`` counts the containing intervals; ``rate`` is set only when
    exactly one contains the day.
    """
    days = explode_days(rates, "data_actual_date", "data_actual_end_date", first, last)
    cal = days.groupBy("currency_rk", "on_date").agg(
        F.count(F.lit(1)).alias("intervals"), F.max("reduced_cource").alias("_rate"))
    return cal.select(
        "currency_rk", "on_date", "intervals",
        F.when(F.col("intervals") == 1, F.col("_rate")).alias("rate"))


def single_version_segments(versions: DataFrame, key: str, start: str, end: str,
                            payload: list[str]) -> DataFrame:
    """Maximal runs of days on which exactly one version of a key is valid.

    A sweep over interval boundaries: each version adds +1 to a running count
    on its first day and -1 the day after its last, and likewise adds and
    removes its id (its start day number, unique per key).  Where the count is
    1 the running id sum is the id of the one valid version, so its columns
    come from an equi-join; no versions of a key are paired or gathered.
    Returns (key, seg_start, seg_end, *payload) with non-overlapping segments.
    """
    vid = F.datediff(F.col(start), F.lit("1970-01-01").cast("date")).cast("long")
    valid = versions.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    events = valid.select(key, F.col(start).alias("day"), F.lit(1).alias("dc"), vid.alias("did")).unionByName(
        valid.select(key, F.date_add(F.col(end), 1).alias("day"), F.lit(-1).alias("dc"), (-vid).alias("did")))
    per_day = events.groupBy(key, "day").agg(F.sum("dc").alias("dc"), F.sum("did").alias("did"))
    w = Window.partitionBy(key).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = per_day.select(
        key, "day",
        F.sum("dc").over(running).alias("active"),
        F.sum("did").over(running).alias("_vid"),
        F.lead("day").over(w).alias("_next"))
    single = swept.where(F.col("active") == 1).select(
        key, F.col("day").alias("seg_start"), F.date_sub("_next", 1).alias("seg_end"), "_vid")
    keyed = valid.select(key, vid.alias("_vid"), *payload)
    return single.join(keyed, [key, "_vid"]).drop("_vid")
