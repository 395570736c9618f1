"""Form 101 as a CSV file: export and strict re-import.

The file is ``;``-separated UTF-8 with a header of the 28 column names in table
order.  Null is an empty field, dates are ``yyyy-MM-dd``, measures are plain
digits with exactly 8 decimals, and text is written untrimmed, quoted only
when it holds ``;``, a quote or a line break.  The form holds one row per
ledger account and side, so it is written as one file by one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import strict_date
from saldo.functions.numbers import strict_number
from saldo.schemas import FORM101

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_NAME = "f101_data.csv"


def as_text(form: DataFrame) -> DataFrame:
    """Every form column as the text the file holds; null stays null."""
    cols = []
    for field in FORM101.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, T.DecimalType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return form.select(*cols)


def write_form_csv(spark: SparkSession, form: DataFrame, folder: str, move_file) -> str:
    """Write ``form`` to ``folder/f101_data.csv``; returns the file's path.

    ``move_file(src, dst)`` moves a file, replacing one already at ``dst``.
    """
    staging = f"{folder}/.export-{uuid.uuid4().hex[:12]}"
    (as_text(form).coalesce(1).write.mode("overwrite")
     .options(**CSV_OPTIONS, nullValue="", emptyValue="", quoteAll="false").csv(staging))
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    target = f"{folder}/{EXPORT_NAME}"
    move_file(parts[0], target)
    fs.delete(path, True)
    return target


def read_form_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The file's data lines, every field as text, null when empty."""
    return (spark.read.options(**CSV_OPTIONS, multiLine="true")
            .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in FORM101.fields]))
            .option("enforceSchema", "false")
            .csv(path))


def parse_form_csv(spark: SparkSession, path: str) -> DataFrame:
    """The file's rows typed as the form table; a bad field fails the job when evaluated.

    Columns are matched by header name; a missing column raises at once.
    """
    header = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    missing = [f.name for f in FORM101.fields if f.name not in header.columns]
    if missing:
        raise ValueError(f"form file lacks columns: {', '.join(missing)}")
    cols = []
    for field in FORM101.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            cols.append(strict_date(text, "yyyy-M-d", field.name).alias(field.name))
        elif isinstance(field.dataType, T.DecimalType):
            cols.append(strict_number(text, field.dataType, field.name).alias(field.name))
        else:
            cols.append(text.alias(field.name))
    return header.select(*cols)
