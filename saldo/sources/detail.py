"""The stored detail tables, read in table order and merged by their load rule.

"Table order" is the order of rows in a table's files.  Parquet exposes it as
``_metadata.file_path`` and ``_metadata.row_index``, captured at the scan as a
struct that orders rows across files and within them.  Merging a repeated key
keeps the first row's value of each kept column and the last row's value of
each updated column, which is one shuffle on the key with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, POSTINGS, RATES, TableSpec
from saldo.session import apply_defaults

ORDER_COL = "_ord"


def table_order() -> Column:
    """Position of a row in its table: file path, then row index inside the file."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_in_order(spark: SparkSession, path: str, columns: list[str], schema: StructType | None = None,
                  where: Column | None = None) -> DataFrame:
    """The Parquet table at ``path`` with its columns and an ``_ord`` position.

    A table that may hold no rows, and so no files, needs its ``schema``.  ``where`` may name partition columns too.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return (rows if where is None else rows.where(where)).select(*columns, table_order().alias(ORDER_COL))


def merge_by_rule(rows: DataFrame, spec: TableSpec, order_col: str = ORDER_COL) -> DataFrame:
    """One row per key of ``spec``: kept columns from the key's first row, updated from its last.

    ``rows`` must carry an orderable ``order_col``.  The merged rows keep the
    position of their key's first row in ``order_col``.
    """
    aggs = [F.min(order_col).alias(order_col)]
    if spec.kept:
        aggs.append(F.min_by(F.struct(*spec.kept), order_col).alias("_kept"))
    if spec.updated:
        aggs.append(F.max_by(F.struct(*spec.updated), order_col).alias("_updated"))
    merged = rows.groupBy(*spec.key).agg(*aggs)
    source = {c: F.col(c) for c in spec.key}
    source.update({c: F.col(f"_kept.{c}") for c in spec.kept})
    source.update({c: F.col(f"_updated.{c}") for c in spec.updated})
    return merged.select(*[source[c].alias(c) for c in spec.columns], order_col)


class Ledger:
    """Read access to a ledger's detail tables.

    Tables are Parquet files named after the table inside one folder; any of
    them can be replaced by a DataFrame, which is how jobs run on a modified
    input (a withdrawn day, postings loaded before a cut-off).
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: Mapping[str, DataFrame] | None = None):
        # Dates of arrival times are UTC calendar dates and casts must fail loudly, whatever the
        # session was configured with.
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._overrides = dict(overrides or {})

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def with_table(self, table: str, df: DataFrame) -> "Ledger":
        """A ledger reading ``df`` in place of the stored ``table``."""
        return Ledger(self.spark, self.folder, {**self._overrides, table: df})

    def raw(self, table: str) -> DataFrame:
        """The table as stored, every column."""
        if table in self._overrides:
            return self._overrides[table]
        return self.spark.read.parquet(self.path(table))

    def ordered(self, spec: TableSpec) -> DataFrame:
        """The table's spec columns plus its table-order position, repeated keys not merged."""
        if spec.name in self._overrides:
            df = self._overrides[spec.name]
            if ORDER_COL in df.columns:
                return df.select(*spec.columns, ORDER_COL)
            return df.select(*spec.columns, F.struct(
                F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")).alias(ORDER_COL))
        return read_in_order(self.spark, self.path(spec.name), spec.columns)

    def merged(self, spec: TableSpec) -> DataFrame:
        """The table with repeated keys merged by its load rule, stored rows only."""
        return merge_by_rule(self.ordered(spec), spec).drop(ORDER_COL)

    def postings(self) -> DataFrame:
        """Every posting row, repeats included, with its arrival time where known."""
        df = self.raw(POSTINGS.name)
        extra = ["loaded_at"] if "loaded_at" in df.columns else []
        return df.select(*POSTINGS.columns, *extra)

    def snapshots(self) -> DataFrame:
        return self.merged(BALANCES)

    def snapshot_rows(self) -> DataFrame:
        return self.raw(BALANCES.name).select(*BALANCES.columns)

    def accounts(self) -> DataFrame:
        return self.merged(ACCOUNTS)

    def account_rows(self) -> DataFrame:
        return self.raw(ACCOUNTS.name).select(*ACCOUNTS.columns)

    def rates(self) -> DataFrame:
        return self.merged(RATES)

    def currencies(self) -> DataFrame:
        return self.merged(CURRENCIES)

    def chart(self) -> DataFrame:
        return self.merged(CHART)

    def extract_lines(self) -> DataFrame:
        return self.raw("extract_lines").select("file_name", "line_no", "raw")
