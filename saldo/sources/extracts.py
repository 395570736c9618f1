"""Extract deliveries: raw CSV lines read as typed, named fields.

Extract files arrive as rows of (file_name, line_no, raw bytes).  Decoding,
splitting on ``;`` with quoted fields, and matching fields to the header's
column names are all column expressions, so a delivery of any size is parsed
in parallel.  A file's header is joined to its data lines by file name; there
is one header row per file, which Spark broadcasts while they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.text import decode_line, split_fields

LEGACY_PREFIX = "md_currency_d"


def extract_of(file_name: str = "file_name"):
    """The extract a file belongs to: its name up to the first ``__``."""
    return F.substring_index(F.col(file_name), "__", 1)


def legacy_lines(lines: DataFrame) -> DataFrame:
    """The currency extract's lines decoded from Windows-1252: (file_name, line_no, text)."""
    legacy = lines.where(F.col("file_name").startswith(LEGACY_PREFIX))
    return legacy.select("file_name", "line_no", decode_line(F.col("raw"), F.lit(True)).alias("text"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Every line decoded (UTF-8, or Windows-1252 for the currency extract) and split into fields."""
    legacy = F.col("file_name").startswith(LEGACY_PREFIX)
    text = decode_line(F.col("raw"), legacy)
    return lines.select("file_name", "line_no", extract_of().alias("extract"), text.alias("text")) \
        .withColumn("fields", split_fields(F.col("text")))


def headers(decoded: DataFrame) -> DataFrame:
    """One row per file: its header's column names."""
    return decoded.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))


def data_lines(decoded: DataFrame, how: str = "inner") -> DataFrame:
    """Data lines joined to their file's header; with ``how="left"`` also those of files without one."""
    return decoded.where(F.col("line_no") > 1).join(headers(decoded), "file_name", how)


def csv_cells(lines: DataFrame) -> DataFrame:
    """One row per data line and header column: (file_name, line_no, column_name, value)."""
    rows = data_lines(decoded_lines(lines))
    cells = rows.select("file_name", "line_no", "fields", F.posexplode("header").alias("pos", "column_name"))
    return cells.select(
        "file_name", "line_no", "column_name",
        F.try_element_at("fields", (F.col("pos") + 1).cast("int")).alias("value"))


def field(name: str):
    """The value of header column ``name`` on a data line, null when absent or empty."""
    pos = F.array_position("header", F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at("fields", pos))


def records(lines: DataFrame, extract: str, columns: list[str], how: str = "inner") -> DataFrame:
    """One row per data line of ``extract``'s files with the named columns as text.

    Adds ``_pos`` (file name, line number) for file order, ``text`` the line and ``header`` its file's column names.
    """
    decoded = decoded_lines(lines.where(F.col("file_name").startswith(f"{extract}__")))
    rows = data_lines(decoded, how)
    return rows.select(
        "file_name", "line_no", "text", "header",
        F.struct(F.col("file_name").alias("file"), F.col("line_no").alias("row")).alias("_pos"),
        *[field(c).alias(c) for c in columns])


def header_names(lines: DataFrame, extract: str) -> list[list[str]]:
    """The distinct headers of ``extract``'s files (one small row per distinct header)."""
    decoded = decoded_lines(lines.where(
        F.col("file_name").startswith(f"{extract}__") & (F.col("line_no") == 1)))
    return [list(r["fields"] or []) for r in decoded.select("fields").distinct().collect()]
