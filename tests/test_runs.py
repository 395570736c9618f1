"""Operational runs and estimates, checked against clean recomputation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from saldo.operators.lookups import versions_by_day
from saldo.plans import controls, marts
from saldo.plans.calendar import DEFAULT_CALENDAR as CAL
from saldo.sources.detail import Ledger


def _legs(folder):
    t = pq.read_table(f"{folder}/postings.parquet").to_pylist()
    return t


def test_estimates_within_bounds(spark, sf001):
    postings = _legs(sf001)
    per_day, counterparties, legs = {}, {}, Counter()
    for p in postings:
        per_day.setdefault(p["oper_date"], set()).update((p["credit_account_rk"], p["debet_account_rk"]))
        counterparties.setdefault(p["debet_account_rk"], set()).add(p["credit_account_rk"])
        counterparties.setdefault(p["credit_account_rk"], set()).add(p["debet_account_rk"])
        legs[p["credit_account_rk"]] += 1
        legs[p["debet_account_rk"]] += 1
    for r in controls.approx_active_accounts_per_day(spark, sf001).collect():
        assert math.isclose(r.active_accounts_estimate, len(per_day[r.oper_date]), rel_tol=0.05)
    for r in controls.approx_distinct_counterparties(spark, sf001).collect():
        assert math.isclose(r.counterparties_estimate, len(counterparties[r.account_rk]), rel_tol=0.05)
    total = sum(legs.values())
    heavy = {r.account_rk: r.legs_estimate for r in controls.approx_heavy_accounts(spark, sf001).collect()}
    assert {a for a, n in legs.items() if n > 0.01 * total} <= set(heavy)
    assert all(legs[a] > 0.005 * total and abs(n - legs[a]) <= 0.001 * total for a, n in heavy.items())


def test_quantiles_are_present_values_near_their_rank(spark, sf001):
    balances = marts.account_balance_range(spark, sf001).where(F.col("on_date") == F.lit(CAL.month_last))
    rows = controls.approx_balance_quantiles(spark, sf001).collect()
    values = {}
    acc = {r.account_rk: r.v.account_number[:5] for r in versions_by_day(
        Ledger(spark, sf001).accounts(), CAL.month_last, CAL.month_last).collect()}
    for b in balances.collect():
        if b.balance_out_rub is not None and b.account_rk in acc:
            values.setdefault(acc[b.account_rk], []).append(b.balance_out_rub)
    assert {r.ledger_account for r in rows} == set(values)
    for r in rows:
        group = sorted(values[r.ledger_account])
        n = len(group)
        assert r.accounts == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
