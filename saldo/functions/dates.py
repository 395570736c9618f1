"""Strict parsing of extract date fields.

Day and month may lack their leading zero, the year has four digits, nothing
may surround the text and the date must exist.  A shape test guards the
calendar test, so text like ``2018-01-05x`` or ``12018-01-05`` never parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern -> regular expression for the whole field.
DATE_PATTERNS = {
    "d.M.yyyy": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
}


def parse_date(text: Column, pattern: str) -> Column:
    """The date the text denotes under ``pattern``, or null when it does not parse."""
    shape = DATE_PATTERNS[pattern]
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def strict_date(text: Column, pattern: str, what: str) -> Column:
    """Like :func:`parse_date`, but non-empty text that fails raises, failing the job."""
    parsed = parse_date(text, pattern)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))).cast("date"),
    ).otherwise(parsed)
