"""Strict parsing of numeric extract fields: plain digits, an optional sign and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def parse_number(text: Column, data_type: T.DataType) -> Column:
    """The value of plain numeric text as ``data_type``, or null when it is not plain or overflows.

    Decimals are rounded half away from zero to the type's scale.
    """
    if isinstance(data_type, T.DecimalType):
        exact = text.try_cast(T.DecimalType(38, 18))
        value = F.when(text.rlike(PLAIN_DECIMAL), F.round(exact, data_type.scale).try_cast(data_type))
    else:
        value = F.when(text.rlike(PLAIN_INTEGER), text.try_cast(data_type))
    return value


def strict_number(text: Column, data_type: T.DataType, what: str) -> Column:
    """Like :func:`parse_number`, but non-empty text that fails raises, failing the job."""
    parsed = parse_number(text, data_type)
    return F.when(text.isNull(), F.lit(None).cast(data_type)).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))).cast(data_type),
    ).otherwise(parsed)
