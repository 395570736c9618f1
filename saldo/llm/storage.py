"""Intermediate tables in the shared folder, and a fixed-size filter for keys worth a closer look."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.session import new_workdir

# Bits of a key filter: 8 MB, however many keys it holds.  A fuller filter only lets more keys through.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 32_768


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps do not compute it again."""
    path = new_workdir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run made with `new_workdir`, once nothing reads it any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def id_column(docs: DataFrame) -> Column:
    """The `doc_id` of documents: whole numbers as long, anything else as it is."""
    whole = isinstance(docs.schema["doc_id"].dataType, T.IntegralType)
    return (F.col("doc_id").cast("long") if whole else F.col("doc_id")).alias("doc_id")


def key_filter(keys: DataFrame) -> Broadcast:
    """Mark the long values of the single column of `keys` in a bitmap of fixed size and share it."""
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    maps = (
        keys.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), dtype=np.uint8)
    for row in maps.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def slot_of(key: Column | str) -> Column:
    """The place of a key column in a filter; tasks hand it to `passes`."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def passes(slots: np.ndarray, shared: Broadcast) -> np.ndarray:
    """Whether keys may be in the filter: always true of keys that are, and rarely of others."""
    return (shared.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
