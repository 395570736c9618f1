"""Loading extract deliveries into the detail tables.

Each data line is parsed strictly by its table's spec: a bad date or number,
a missing required value or text over its limit raises inside the plan, so
the load's staging write fails and the stored table is left as it was.
Accepted lines are merged with the stored rows on the table's key -- stored
rows first in table order, then the lines in file order -- kept columns from
the key's first row and updated columns from its last.  Postings have no key
and are replaced whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import parse_date, strict_date
from saldo.functions.numbers import parse_number, strict_number
from saldo.sources.detail import ORDER_COL, merge_by_rule
from saldo.sources.extracts import LEGACY_PREFIX, header_names, records
from saldo.schemas import TableSpec


def _fail(message: str, value: Column, data_type: T.DataType) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("")))).cast(data_type)


def typed_column(spec: TableSpec, name: str) -> Column:
    """Extract text of column ``name`` parsed, cut and checked as ``spec`` says."""
    data_type = spec.schema[name].dataType
    text = F.col(name.upper())
    what = f"{spec.extract}.{name.upper()}"
    if isinstance(data_type, T.DateType):
        if name in spec.lenient_dates:
            value = parse_date(text, spec.date_format)
        else:
            value = strict_date(text, spec.date_format, what)
    elif isinstance(data_type, (T.LongType, T.IntegerType, T.DecimalType)):
        value = strict_number(text, data_type, what)
    else:
        value = text
        if name in spec.cut_to:
            value = F.substring(value, 1, spec.cut_to[name])
        if name in spec.max_length:
            limit = spec.max_length[name]
            value = F.when(F.length(value) > limit,
                           _fail(f"{what} longer than {limit} characters: ", value, data_type)).otherwise(value)
    if name in spec.required:
        value = F.when(value.isNull(), _fail(f"{what} is empty on line ", F.col("line_no"), data_type)) \
            .otherwise(value)
    return value.alias(name)


def missing_columns(lines: DataFrame, spec: TableSpec) -> list[str]:
    """Spec columns absent from the header of some file of the extract."""
    wanted = [c.upper() for c in spec.columns]
    missing: set[str] = set()
    for header in header_names(lines, spec.extract):
        missing.update(c for c in wanted if c not in header)
    return sorted(missing)


def parse_extract(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The extract's data lines typed as the table, with their file position in ``_ord``.

    A bad line fails the job when the result is evaluated.
    """
    missing = missing_columns(lines, spec)
    if missing:
        raise ValueError(f"{spec.extract} files lack columns: {', '.join(missing)}")
    return typed_records(records(lines, spec.extract, [c.upper() for c in spec.columns]), spec)


def typed_records(raw: DataFrame, spec: TableSpec) -> DataFrame:
    pos = F.struct(F.lit(1).alias("src"), F.col("_pos.file").alias("file"), F.col("_pos.row").alias("row"))
    return raw.select(*[typed_column(spec, c) for c in spec.columns], pos.alias(ORDER_COL))


def column_fault(spec: TableSpec, name: str) -> Column:
    """What :func:`typed_column` would fail on in column ``name`` of a line, as text; null if nothing."""
    data_type, text, what = spec.schema[name].dataType, F.col(name.upper()), name.upper()
    fault = F.when(text.isNull(), f"{what} is empty") if name in spec.required else F.when(text.isNull(), None)
    if isinstance(data_type, T.StringType):
        if name in spec.max_length and name not in spec.cut_to:
            limit = spec.max_length[name]
            fault = fault.when(F.length(text) > limit, f"{what} is longer than {limit} characters")
    elif isinstance(data_type, T.DateType):
        if name not in spec.lenient_dates:
            fault = fault.when(parse_date(text, spec.date_format).isNull(), f"{what} is not a date")
    else:
        fault = fault.when(parse_number(text, data_type).isNull(), f"{what} is not a number of its type")
    return fault


def judged_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The extract's data lines, as :func:`records` has them, with ``fault``: why the line would fail its load, else null.

    All lines of a file whose header is missing or lacks a column have that fault.
    """
    own = lines.where(F.col("file_name").startswith(f"{spec.extract}__"))
    text = F.col("raw").cast("string")
    readable = F.lit(True) if spec.extract == LEGACY_PREFIX else F.coalesce(F.is_valid_utf8(text), F.lit(True))
    columns = [c.upper() for c in spec.columns]
    raw = records(own.where(readable), spec.extract, columns, "left")
    lacking = F.array_except(F.array(*map(F.lit, columns)), F.coalesce("header", F.array().cast("array<string>")))
    faults = F.concat_ws("; ", *[column_fault(spec, c) for c in spec.columns])
    judged = raw.withColumn("fault", F.when(F.size(lacking) > 0, F.concat(F.lit("header lacks "), F.array_join(lacking, ", ")))
                            .when(faults != "", faults))
    garbled = own.where(~readable & (F.col("line_no") > 1)).select(
        "file_name", "line_no", F.make_valid_utf8(text).alias("text"), F.lit("not UTF-8").alias("fault"))
    return judged.unionByName(garbled, allowMissingColumns=True)


def stored_first(stored: DataFrame) -> DataFrame:
    """Stored rows ordered before any extract line."""
    pos = F.struct(F.lit(0).alias("src"), F.col(f"{ORDER_COL}.file").alias("file"),
                   F.col(f"{ORDER_COL}.row").alias("row"))
    return stored.withColumn(ORDER_COL, pos)


def merged_load(stored: DataFrame, parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after the load: parsed lines alone for postings, else merged with the stored rows."""
    if not spec.key:
        return parsed.drop(ORDER_COL)
    both = stored_first(stored.select(*spec.columns, ORDER_COL)).unionByName(parsed)
    return merge_by_rule(both, spec).drop(ORDER_COL)


def key_changes(stored: DataFrame, parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """What loading ``parsed`` would do to the keys of a merged table, as one row of counts.

    Delivered keys are added, changed (any column differs after the load) or unchanged.  A delivered key counts as
    ignored as well when one of its lines has another value for a kept column than the row has after the load.
    Every column of every line is evaluated, so a bad line fails this as it would fail the load.
    """
    both = stored_first(stored.select(*spec.columns, ORDER_COL)).unionByName(parsed)
    delivered = F.col(f"{ORDER_COL}.src") == 1
    updated, kept = F.struct(*spec.updated), F.struct(*spec.kept, F.lit(0).alias("none"))
    keys = both.groupBy(*spec.key).agg(
        F.bool_or(delivered).alias("delivered"),
        F.bool_or(~delivered).alias("stored"),
        F.max_by(updated, ORDER_COL).alias("after"),
        F.max_by(F.when(~delivered, updated), F.when(~delivered, F.col(ORDER_COL))).alias("before"),
        F.min_by(kept, ORDER_COL).alias("kept"),
        # All delivered values equal the kept one if the smallest and the largest do.
        F.min(F.when(delivered, kept)).alias("least"),
        F.max(F.when(delivered, kept)).alias("most"),
    ).where("delivered")
    same = F.col("before").eqNullSafe(F.col("after"))
    return keys.agg(
        F.count_if(~F.col("stored")).alias("keys_added"),
        F.count_if(F.col("stored") & ~same).alias("keys_changed"),
        F.count_if(F.col("stored") & same).alias("keys_unchanged"),
        F.count_if(~F.col("kept").eqNullSafe(F.col("least")) | ~F.col("kept").eqNullSafe(F.col("most"))).alias("keys_ignored"),
    )


def lines_read(lines: DataFrame, spec: TableSpec) -> int:
    """Number of data lines in the extract's files, repeats included."""
    return lines.where(F.col("file_name").startswith(f"{spec.extract}__") & (F.col("line_no") > 1)).count()
