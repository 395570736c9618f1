"""The warehouse: Parquet tables under one root, replaced whole or by slices.

Each table is a folder.  Marts are partitioned by their date columns so that a
day or a period is one folder: reads of a date prune to it.  Other tables have
one constant slice.  Spark's dynamic partition overwrite writes a job's rows
once and swaps their slices in only when the job commits, so a job that fails
leaves the table as it was, and a table can be rewritten from its own rows.
The write itself observes how many rows each slice gets, so nothing is read
back; slices that it was to replace and left out are then overwritten with an
empty frame.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo import schemas


# Column that only the stored files have: the slice of tables without date columns.
SLICE = "_slice"
WHOLE = "all"
# Slices that one write may have and still be counted exactly: 27 years of days.
MOST_SLICES = 10_000


def _fmt(value: object) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


class Warehouse:
    """Named tables under ``root``, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- paths -----------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def move_file(self, src: str, dst: str) -> None:
        """Move a file, replacing a file already at ``dst`` (an overwriting rename)."""
        jvm = self.spark._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.spark._jsc.hadoopConfiguration())
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        dst_path = self._Path(dst)
        self._fs.mkdirs(dst_path.getParent())
        context.rename(self._Path(src), dst_path, options)

    # -- reads -----------------------------------------------------------
    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's rows with ``schema``'s columns; an unwritten table is empty."""
        path = self.path(table)
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    # -- writes ----------------------------------------------------------
    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> dict[str, int | None]:
        """Write ``df`` over the slices that it has rows for.

        Returns the rows written per value of the first partition column, which tells slices apart; the numbers are
        null where that column is text.
        """
        first, seen = F.col(partition_by[0]), Observation()
        if isinstance(df.schema[partition_by[0]].dataType, T.StringType):
            slices = F.transform(F.collect_set(first), lambda name: F.struct(name.alias("x")))
        else:
            # With a bin for every distinct value, the histogram holds exact counts.
            slices = F.histogram_numeric(first, F.lit(MOST_SLICES))
        (df.hint("rebalance", *partition_by).observe(seen, F.to_json(slices).alias("slices")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.path(table)))
        found = json.loads(seen.get.get("slices") or "[]")
        return {str(item["x"]): int(item["y"]) if "y" in item else None for item in found}

    def _stored_slices(self, table: str, partition_by: Sequence[str]) -> list[str]:
        """Folders of the table's slices, relative to the table."""
        pattern = "/".join([self.path(table), *[f"{name}=*" for name in partition_by]])
        found = self._fs.globStatus(self._Path(pattern)) or []
        return ["/".join(status.getPath().toString().split("/")[-len(partition_by):]) for status in found]

    def _clear(self, table: str, schema: T.StructType, partition_by: Sequence[str], slices: Iterable[str]) -> None:
        """Leave the slices in the given folders without rows."""
        empty = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_by]))
        for folder in slices:
            if self.exists(f"{self.path(table)}/{folder}"):
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/{folder}")

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> dict[str, int | None]:
        """Replace the whole table by ``df``; on failure the old table stays.

        Returns what :meth:`count_for` needs to tell the number of rows of a slice.
        """
        if not partition_by:
            df, partition_by = df.withColumn(SLICE, F.lit(WHOLE)), [SLICE]
        counts = self._write(table, df, partition_by)
        left = [folder for folder in self._stored_slices(table, partition_by)
                if unquote(folder.split("/")[0].split("=", 1)[1]) not in counts]
        self._clear(table, df.schema, partition_by, left)
        return counts

    def replace_part(self, table: str, df: DataFrame, part: str) -> None:
        """Write ``df`` as the named part of a table without partitions, next to its other parts."""
        self.replace_slices(table, df.withColumn(SLICE, F.lit(part)), [SLICE], [(part,)])

    def count_for(self, counts: dict[str, int | None], key: tuple) -> int | None:
        """The count of slice ``key`` in a result of :meth:`replace`."""
        return counts.get(_fmt(key[0]), 0)

    def replace_slices(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        slices: Iterable[tuple],
    ) -> dict[tuple, int | None]:
        """Replace the given partition slices of the table by ``df``'s rows.

        Every slice listed is emptied, even when ``df`` has no rows for it.  Other slices are not looked at.
        Returns the number of rows written per slice (0 for an empty one).
        """
        slices = [tuple(s) for s in slices]
        counts = self._write(table, df, partition_by)
        left = [key for key in slices if _fmt(key[0]) not in counts]
        self._clear(table, df.schema, partition_by,
                    ["/".join(f"{c}={_fmt(v)}" for c, v in zip(partition_by, key)) for key in left])
        return {key: self.count_for(counts, key) for key in slices}

    # -- audit log ---------------------------------------------------------
    def append_audit(self, rows: list[dict]) -> None:
        """Append audit rows; each gets a ``log_id`` that grows with time."""
        base = time.time_ns() // 1000 * 1000
        records = []
        for i, row in enumerate(rows):
            records.append((
                base + i,
                row["start_time"],
                row.get("end_time"),
                row.get("records_count"),
                row.get("status"),
                row.get("message"),
                row.get("table_name"),
                row.get("method"),
                row.get("on_date"),
            ))
        self.spark.createDataFrame(records, schemas.AUDIT_LOG).coalesce(1) \
            .write.mode("append").parquet(self.path("logs.logs"))

    def audit_log(self) -> DataFrame:
        """The audit log, newest first."""
        return self.read("logs.logs", schemas.AUDIT_LOG).orderBy(F.desc("log_id"))
