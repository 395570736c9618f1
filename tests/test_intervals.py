"""Interval operators against brute force over made-up versions, including odd intervals."""

from __future__ import annotations

import datetime as dt
import itertools

from saldo.operators.temporal import explode_days, overlapping_pairs, single_version_segments

FIRST, LAST = dt.date(2018, 1, 1), dt.date(2018, 1, 20)

# Made-up versions: (key, start, end, label); overlapping, adjacent, gapped, inverted and open ones.
VERSIONS = [
    (1, dt.date(2017, 12, 1), dt.date(2018, 1, 5), "a"),
    (1, dt.date(2018, 1, 4), dt.date(2018, 1, 8), "b"),
    (1, dt.date(2018, 1, 9), dt.date(2018, 1, 9), "c"),
    (1, dt.date(2018, 1, 12), dt.date(2050, 12, 31), "d"),
    (2, dt.date(2018, 1, 10), dt.date(2018, 1, 3), "inverted"),
    (2, dt.date(2018, 1, 2), None, "open"),
    (3, dt.date(2018, 1, 1), dt.date(2018, 1, 20), "x"),
    (3, dt.date(2018, 1, 1) + dt.timedelta(days=5), dt.date(2018, 1, 6), "y"),
    (4, dt.date(2018, 1, 15), dt.date(2018, 1, 15), "z"),
]
SCHEMA = "key long, s date, e date, label string"


def _valid(s, e, day):
    return e is not None and s <= day <= e


def test_segments_cover_exactly_the_days_with_one_version(spark):
    df = spark.createDataFrame(VERSIONS, SCHEMA)
    segments = single_version_segments(df, "key", "s", "e", ["label"]).collect()
    got = {}
    for r in segments:
        d = r.seg_start
        while d <= r.seg_end and d <= LAST:
            if d >= FIRST:
                assert (r.key, d) not in got
                got[(r.key, d)] = r.label
            d += dt.timedelta(days=1)
    expected = {}
    for key in {v[0] for v in VERSIONS}:
        d = FIRST
        while d <= LAST:
            valid = [v[3] for v in VERSIONS if v[0] == key and _valid(v[1], v[2], d)]
            if len(valid) == 1:
                expected[(key, d)] = valid[0]
            d += dt.timedelta(days=1)
    assert got == expected


def test_overlapping_pairs_match_brute_force(spark):
    df = spark.createDataFrame(VERSIONS, SCHEMA)
    got = {tuple(r) for r in overlapping_pairs(df, "key", "s", "e").collect()}
    expected = set()
    for a, b in itertools.combinations(VERSIONS, 2):
        if a[0] != b[0] or a[2] is None or b[2] is None or a[1] > a[2] or b[1] > b[2]:
            continue
        first, second = sorted((a, b), key=lambda v: v[1])
        lo, hi = max(a[1], b[1]), min(a[2], b[2])
        if lo <= hi:
            expected.add((a[0], first[1], second[1], lo, hi))
    assert got == expected


def test_explode_days_skips_open_and_inverted_intervals(spark):
    df = spark.createDataFrame(VERSIONS, SCHEMA)
    days = explode_days(df, "s", "e", FIRST, LAST).collect()
    assert not [r for r in days if r.label in ("inverted", "open")]
    assert sorted(r.on_date.day for r in days if r.label == "a") == [1, 2, 3, 4, 5]
    assert all(FIRST <= r.on_date <= LAST for r in days)
