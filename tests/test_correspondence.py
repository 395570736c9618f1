"""Postings between ledger accounts, against a walk over every posting of a small made-up ledger."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from ledger_builder import account, posting, rate, snapshot, write_ledger

from saldo.plans import controls

# One account of the bank stands on the debit or credit side of most postings.
BANK = 1
NUMBERS = {1: "30102810000000000001", 2: "40702810000000000002", 3: "40702840000000000003", 4: "20202810000000000004", 5: "47407810000000000005"}
CURRENCY = {1: 10, 2: 10, 3: 20, 4: None}
RATES = {(20, "2018-01-10"): Decimal("57.12345678"), (20, "2018-02-05"): Decimal("56.5")}


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        sides = [BANK, rng.randint(1, 6)]
        rng.shuffle(sides)
        amounts = [rng.choice([None, Decimal(rng.randint(1, 10**6)) / 1000, Decimal("0.00000001")]) for _ in range(2)]
        rows.append((rng.choice(["2018-01-10", "2018-01-11", "2018-02-05"]), *sides, *amounts))
    rows += rows[:20]
    folder = write_ledger(
        spark, tmp_path_factory.mktemp("correspondence") / "ledger",
        postings=[posting(*row) for row in rows],
        # Account 5 has a version in January only, and account 6 has none.
        accounts=[account(rk, number, "А", 20 if rk == 3 else 10, "810", end="2018-01-31" if rk == 5 else "2050-12-31") for rk, number in NUMBERS.items()],
        balance_snapshots=[snapshot(rk, currency, 1) for rk, currency in CURRENCY.items()],
        exchange_rates=[rate(currency, value, start, start) for (currency, start), value in RATES.items()])
    return rows, folder


def walked(rows: list[tuple], roubles: bool) -> dict:
    """Postings and unrounded sums per month and pair of ledger accounts."""
    found: dict = defaultdict(lambda: [0, None, None])
    for day, credit, debit, credit_amount, debit_amount in rows:
        ledger = lambda rk: NUMBERS[rk][:5] if rk in NUMBERS and not (rk == 5 and day > "2018-01-31") else None
        sums = found[day[:7] + "-01", ledger(debit), ledger(credit)]
        sums[0] += 1
        for place, rk, amount in ((1, debit, debit_amount), (2, credit, credit_amount)):
            if amount is not None and (not roubles or rk in CURRENCY):
                worth = amount * (RATES.get((CURRENCY[rk], day), 1) if roubles else 1)
                sums[place] = worth + (sums[place] or 0)
    return found


@pytest.mark.parametrize("job, roubles", [(controls.ledger_correspondence, False), (controls.turnover_by_counterparty_ledger, True)])
def test_sums_equal_a_walk_over_the_postings(spark, made_up, job, roubles):
    rows, folder = made_up
    found = {(str(month), debit, credit): list(rest) for month, debit, credit, *rest in job(spark, folder).collect()}
    eight = lambda value: None if value is None else value.quantize(Decimal("1e-8"), rounding="ROUND_HALF_UP")
    assert found == {key: [count, eight(a), eight(b)] for key, (count, a, b) in walked(rows, roubles).items()}
    assert any(None in key for key in found)
