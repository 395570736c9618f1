"""Find documents with equal texts by keys of growing cost."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.storage import id_column, key_filter, passes, slot_of, written
from saldo.llm.words import per_slice

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of a text that its second key covers.
HEAD = 64


def exact_duplicates(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """Group documents whose texts are the same but for the case of A to Z, and keep one of each group.

    Texts are grouped by length, then by a hash of their first characters, and only those that still share
    both are hashed whole and meet in the last grouping.  Between the steps goes a bitmap of fixed size, never the texts.

    Takes `doc_id`, of any type with an order, and `text`; other columns are ignored.  Returns one row per input row:
    doc_id, keep_id (doc_id of the row that stays, the largest), group_size, kept and text_sha256 (of the lower-cased
    text; null where no full hash was needed, unless `every_digest` asks for all; those more have no part in the
    grouping).  A null text counts as empty.  Of repeated rows one is kept; a null doc_id is smaller than any other.
    """
    texts = docs.select(id_column(docs), F.coalesce("text", F.lit("")).alias("text"))
    length = F.octet_length("text").cast("long")
    head = F.xxhash64(length, F.translate(F.substring("text", 1, HEAD), UPPER, LOWER))
    by_length = _shared(texts.select(length.alias("key")))

    def same_length(batch: pa.RecordBatch) -> pa.RecordBatch:
        close = passes(batch.column("slot").to_numpy(), by_length)
        return pa.RecordBatch.from_pydict({"key": batch.column("head").filter(pa.array(close))})

    lengths = texts.select(slot_of(length).alias("slot"), head.alias("head"))
    by_head = _shared(lengths.mapInArrow(lambda batches: map(same_length, batches), "key long"))

    def full_hash(batch: pa.RecordBatch) -> pa.RecordBatch:
        close = passes(batch.column("slot").to_numpy(), by_head)
        digests = [
            hashlib.sha256(text.as_buffer().to_pybytes().lower()).hexdigest() if wanted else None
            for text, wanted in zip(batch.column("text"), close | every_digest, strict=True)
        ]
        return pa.RecordBatch.from_pydict(
            {"doc_id": batch.column("doc_id"), "close": pa.array(close), "text_sha256": pa.array(digests, pa.string())}
        )

    heads = texts.select("doc_id", "text", slot_of(head).alias("slot"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    hashed = heads.mapInArrow(per_slice(full_hash), f"doc_id {id_type}, close boolean, text_sha256 string")
    rows = written(hashed.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    groups = (
        rows.filter("close")
        .groupBy(F.col("text_sha256").alias("digest"))
        .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("best"))
        .filter("group_size > 1")
    )
    # Written, the groups have a known size, and Spark can broadcast them or split the copies of one text over tasks.
    groups = written(groups, "text-groups")
    # Rows that no other is close to look for their own number, which no group has, so that they do not meet in one task.
    sought = F.when(rows.close, rows.text_sha256).otherwise(rows.row.cast("string"))
    return rows.join(groups, sought == groups.digest, "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _shared(keys: DataFrame):
    """A filter of the keys that more than one row has."""
    return key_filter(keys.groupBy("key").count().filter("count > 1").select("key"))
