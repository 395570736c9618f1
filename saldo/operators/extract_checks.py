"""Findings on extract lines: date parsing and the irregularities loads absorb silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import parse_date
from saldo.operators.controls import JOIN_PARTS
from saldo.schemas import ACTIVE, DETAIL_TABLES, PASSIVE
from saldo.sources.extracts import csv_cells, data_lines, decoded_lines, field

# Date columns of each extract; all are strict except the chart's end date.
DATE_COLUMNS = {
    "ft_balance_f": ("ON_DATE",),
    "ft_posting_f": ("OPER_DATE",),
    "md_account_d": ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE"),
    "md_currency_d": ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE"),
    "md_exchange_rate_d": ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE"),
    "md_ledger_account_s": ("START_DATE", "END_DATE"),
}
LENIENT_DATES = {("md_ledger_account_s", "END_DATE")}

# Key columns, compared as text, of the extracts that are merged on a key.
KEY_COLUMNS = {
    "ft_balance_f": ("ON_DATE", "ACCOUNT_RK"),
    "md_account_d": ("ACCOUNT_RK", "DATA_ACTUAL_DATE"),
    "md_currency_d": ("CURRENCY_RK", "DATA_ACTUAL_DATE"),
    "md_exchange_rate_d": ("CURRENCY_RK", "DATA_ACTUAL_DATE"),
    "md_ledger_account_s": ("LEDGER_ACCOUNT", "START_DATE"),
}

FORMAT_OF = {spec.extract: spec.date_format for spec in DETAIL_TABLES}


def parsed_dates(lines: DataFrame) -> DataFrame:
    """Every non-empty date field with its parsed value (null on failure) and strictness."""
    cells = csv_cells(lines).withColumn("extract", F.substring_index("file_name", "__", 1))
    wanted = F.lit(False)
    for extract, cols in DATE_COLUMNS.items():
        wanted = wanted | ((F.col("extract") == extract) & F.col("column_name").isin(*cols))
    dates = cells.where(wanted & F.col("value").isNotNull())
    parsed = F.lit(None).cast("date")
    for extract, pattern in FORMAT_OF.items():
        parsed = F.when(F.col("extract") == extract, parse_date(F.col("value"), pattern)).otherwise(parsed)
    lenient = F.lit(False)
    for extract, col in LENIENT_DATES:
        lenient = lenient | ((F.col("extract") == extract) & (F.col("column_name") == col))
    return dates.select("file_name", "line_no", "column_name", F.col("value").alias("text"),
                        parsed.alias("parsed"), (~lenient).alias("strict"))


def _earlier_repeats(rows: DataFrame, group: list[str]) -> DataFrame:
    """Lines whose ``group`` value equals that of an earlier line (file name, then line number).

    Those are all lines but the first of each group.  First lines are found by
    aggregation and taken out by position, so a value shared by a large share
    of lines never gathers them in one task.
    """
    first = rows.groupBy(*group).agg(F.min("_pos").alias("_pos"))
    return rows.join(first, ["_pos", *group], "left_anti").select("file_name", "line_no")


def _conflicting_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Lines with an earlier line of the same key but other text.

    These are the lines from the one on that first brings a second text for the
    key.  Its position is repeated for JOIN_PARTS parts of the key's lines, so
    that the lines of a frequent key meet it in as many tasks.
    """
    texts = rows.groupBy(*key, "text").agg(F.min("_pos").alias("_second"))
    by_position = Window.partitionBy(*key).orderBy("_second")
    second = texts.withColumn("_nth", F.row_number().over(by_position)).where(F.col("_nth") == 2).select(*key, "_second")
    parts = second.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64("_pos"), F.lit(JOIN_PARTS)))
    return spread.join(parts, [*key, "_part"]).where(F.col("_pos") >= F.col("_second")).select("file_name", "line_no")


def _key_text():
    """The line's key fields as one text value, per extract; null for extracts without a key."""
    key = F.lit(None).cast("string")
    for extract, cols in KEY_COLUMNS.items():
        text = F.to_json(F.array(*[F.coalesce(field(c), F.lit("")) for c in cols]))
        key = F.when(F.col("extract") == extract, text).otherwise(key)
    return key


def _line_findings():
    """Findings that depend on one line alone, as an array of finding names."""
    amounts = {"ft_posting_f": ("CREDIT_AMOUNT", "DEBET_AMOUNT"), "ft_balance_f": ("BALANCE_OUT",)}
    empty = F.lit(False)
    for extract, cols in amounts.items():
        any_empty = F.lit(False)
        for c in cols:
            any_empty = any_empty | field(c).isNull()
        empty = empty | ((F.col("extract") == extract) & any_empty)
    cut = (F.col("extract") == "md_currency_d") & (
        (F.length(field("CURRENCY_CODE")) > 3) | (F.length(field("CODE_ISO_CHAR")) > 3))
    accounts = F.col("extract") == "md_account_d"
    unknown_side = accounts & ~F.coalesce(field("CHAR_TYPE").isin(ACTIVE, PASSIVE), F.lit(False))
    prefix = F.substring(F.coalesce(field("ACCOUNT_NUMBER"), F.lit("")), 1, 5)
    odd_prefix = accounts & ~prefix.rlike("^[0-9]{5}$")
    end = field("END_DATE")
    dropped = (F.col("extract") == "md_ledger_account_s") & end.isNotNull() & \
        parse_date(end, FORMAT_OF["md_ledger_account_s"]).isNull()
    checks = {"empty_amount": empty, "code_cut": cut, "unknown_side": unknown_side,
              "prefix_not_digits": odd_prefix, "end_date_dropped": dropped}
    found = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def quality_findings(lines: DataFrame) -> DataFrame:
    """One row per extract line and finding.

    Lines are decoded once; per-line findings come from one projection, and
    repeated lines and conflicting keys from one grouping each.
    """
    rows = data_lines(decoded_lines(lines)).select(
        "file_name", "line_no", "extract", "text",
        F.struct(F.col("file_name").alias("file"), F.col("line_no").alias("row")).alias("_pos"),
        _key_text().alias("_key"), _line_findings().alias("_found"))
    single = rows.select("file_name", "line_no", F.explode("_found").alias("finding"))
    repeated_line = _earlier_repeats(rows.select("file_name", "line_no", "extract", "text", "_pos"),
                                     ["extract", "text"]).withColumn("finding", F.lit("repeated_line"))
    keyed = rows.where(F.col("_key").isNotNull()).select("file_name", "line_no", "extract", "text", "_pos", "_key")
    repeated_key = _conflicting_keys(keyed, ["extract", "_key"]).withColumn("finding", F.lit("repeated_key"))
    return single.unionByName(repeated_line).unionByName(repeated_key).distinct()
