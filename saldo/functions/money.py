"""Exact decimal money arithmetic.

Amounts are ``decimal(23,8)`` and rates ``decimal(14,8)``, so a product is an
exact ``decimal(38,16)``; it is rounded half away from zero to 8 decimals once.
Sums are cast back to ``decimal(23,8)`` before multiplying, so no scale is lost
to Spark's precision cap.  ANSI mode makes an overflow raise instead of null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.schemas import MONEY, RATE


def to_money(value: Column) -> Column:
    """Round half away from zero to 8 decimals and type as ``decimal(23,8)``."""
    return F.round(value, 8).cast(MONEY)


def convert(amount: Column, rate: Column) -> Column:
    """Amount in roubles: ``amount * rate``, or the amount itself when rate is null."""
    return to_money(amount.cast(MONEY) * F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE)))
