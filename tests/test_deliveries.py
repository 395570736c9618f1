"""What a delivery would change, and posting files carried through to the marts, on made-up extract lines."""

from __future__ import annotations

import datetime as dt

from ledger_builder import  posting, rate, write_ledger
from saldo.plans import loading
from saldo.plans.jobs import LedgerRun

POSTING_HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"


def extract_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [(name, i, bytearray(line.encode())) for name, lines in files.items() for i, line in enumerate(lines, 1)]


def test_preview_counts_keys_by_what_the_load_does(spark, tmp_path):
    rates = [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM",
        "2018-01-01;2018-01-05;7;60;840",  # as stored
        "2018-01-06;2018-01-10;7;62;840",  # another rate
        "2018-01-11;2018-01-31;7;63;840",  # as stored but for an end date that the load ignores
        "2018-02-01;2018-02-05;7;64;840",  # new
        "2018-02-01;2018-02-28;7;65;840",  # and again with another end date
    ]
    balances = ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "31.12.2017;1;7;not a number"]
    folder = write_ledger(
        spark, tmp_path / "preview",
        extract_lines=extract_rows({"md_exchange_rate_d__1.csv": rates, "ft_balance_f__1.csv": balances, "ft_posting_f__1.csv": [POSTING_HEADER, "09-01-2018;1;2;3;3"]}),
        exchange_rates=[rate(7, 60, "2018-01-01", "2018-01-05"), rate(7, 61, "2018-01-06", "2018-01-10"), rate(7, 62, "2018-01-11", "2018-01-20"),
                        rate(7, 63, "2018-01-11", "2018-01-25"), rate(8, 1, "2018-01-01", None)])
    assert {row[0]: tuple(row)[1:] for row in loading.delivery_preview(spark, folder).collect()} == {
        "ds.ft_balance_f": (1, None, None, None, None),
        "ds.ft_posting_f": (1, None, None, None, None),
        "ds.md_account_d": (0, 0, 0, 0, 0),
        "ds.md_currency_d": (0, 0, 0, 0, 0),
        "ds.md_exchange_rate_d": (5, 1, 1, 2, 2),
        "ds.md_ledger_account_s": (0, 0, 0, 0, 0),
    }


def balances_of(run: LedgerRun, account_rk: int) -> list:
    return [row["balance_out"] for row in run.balance_mart().where(f"account_rk = {account_rk}").orderBy("on_date").collect()]
