"""Column expressions: built-in Spark functions composed, evaluated in the JVM."""

from saldo.functions.dates import DATE_PATTERNS, parse_date, strict_date
from saldo.functions.ledger import ledger_prefix, ledger_prefix_int, side_sign
from saldo.functions.money import convert, to_money
from saldo.functions.text import decode_line, decode_windows_1252, split_fields

__all__ = [
    "DATE_PATTERNS",
    "convert",
    "decode_line",
    "decode_windows_1252",
    "ledger_prefix",
    "ledger_prefix_int",
    "parse_date",
    "side_sign",
    "split_fields",
    "strict_date",
    "to_money",
]
