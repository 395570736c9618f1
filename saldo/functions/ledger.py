"""Ledger-specific column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.schemas import ACTIVE, LEDGER_PREFIX_LEN, PASSIVE, ROUBLE_CODES


def ledger_prefix(account_number: Column) -> Column:
    """The second-order ledger account: the first five characters of the number."""
    return F.substring(account_number, 1, LEDGER_PREFIX_LEN)


def ledger_prefix_int(account_number: Column) -> Column:
    """The ledger prefix as an integer; a prefix that is not five digits fails the job."""
    prefix = ledger_prefix(account_number)
    return F.when(
        prefix.rlike(f"^[0-9]{{{LEDGER_PREFIX_LEN}}}$"), prefix.cast("int")
    ).otherwise(
        F.raise_error(F.concat(F.lit("ledger prefix is not numeric: '"), prefix, F.lit("'"))).cast("int")
    )


def side_sign(char_type: Column) -> Column:
    """+1 for an active account, -1 for a passive one, null for any other marker."""
    return F.when(char_type == ACTIVE, F.lit(1)).when(char_type == PASSIVE, F.lit(-1))


def is_rouble(currency_code: Column) -> Column:
    """Whether the ISO numeric code denotes the rouble."""
    return currency_code.isin(*ROUBLE_CODES)
