"""Token files of directly addressable codes: any token can be read without decoding those around it.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every id, and each further level
the next chunk of those ids that need one.  A bitmap per level marks the ids that go on, and a directory
of running counts tells where an id's next chunk lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.tokenizing import encode_texts, share_tokenizer
from saldo.llm.words import bounded_slices

# Bitmap bytes between two entries of a rank directory.
RANK_BYTES = 64
LEVEL = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
SEGMENT_FIELDS = (
    "part int, before long, doc_ids array<bigint>, doc_starts array<bigint>, "
    "levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Write ids as levels of chunks with continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        ones = np.cumsum(np.bitwise_count(bitmap), dtype=np.uint32)
        ranks = np.concatenate((np.zeros(1, np.uint32), ones[RANK_BYTES - 1 :: RANK_BYTES]))
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "goes_on": bitmap.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def _rank(level: dict[str, bytes], position: int) -> int:
    """How many ids before `position` go on to the next level."""
    byte, bit = divmod(position, 8)
    near = byte // RANK_BYTES
    bitmap = np.frombuffer(level["goes_on"], dtype=np.uint8)
    count = int(np.frombuffer(level["ranks"], dtype=np.uint32)[near]) + int(np.bitwise_count(bitmap[near * RANK_BYTES : byte]).sum())
    return count + (int(bitmap[byte] & ((1 << bit) - 1)).bit_count() if bit else 0)


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """Read the id at one position."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        if not level["goes_on"][position // 8] >> (position % 8) & 1:
            break
        position = _rank(level, position)
    return value


def tokens_between(levels: list[dict[str, bytes]], start: int, end: int) -> np.ndarray:
    """Read the ids of a range; on each level their chunks lie side by side."""
    values = np.zeros(end - start, dtype=np.uint32)
    here = np.arange(end - start)
    for depth, level in enumerate(levels):
        values[here] |= np.frombuffer(level["chunks"], np.uint8)[start:end].astype(np.uint32) << np.uint32(8 * depth)
        first = start // 8
        flags = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8)[first : (end + 7) // 8], bitorder="little")
        here = here[flags[start - 8 * first : end - 8 * first].astype(bool)]
        if not len(here):
            break
        start = _rank(level, start)
        end = start + len(here)
    return values


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids, with `end_id` after each text, in ascending doc_id order.

    Takes `doc_id` and `text`; other columns are ignored.  Each task writes one range of doc_id as segments
    of the columns in SEGMENT_FIELDS: the task's place in the order (`part`), the tokens before the segment in
    that part, its documents with their first positions, and its levels.  A null text counts as empty, null
    doc_ids come first, and rows that share a doc_id follow each other in the order of their texts.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in bounded_slices(batches):
            ids, bounds = encode_texts(batch.column("text"), shared, end_id)
            row = {
                "part": pa.array([part], pa.int32()),
                "before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "doc_starts": pa.array([bounds], pa.list_(pa.int64())),
                "levels": pa.array([encode_levels(ids)], pa.list_(LEVEL)),
            }
            before += len(ids)
            yield pa.RecordBatch.from_pydict(row)

    columns = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # Compressed pages would have to be decoded as blocks, which these codes avoid.
    ordered.mapInArrow(segments, SEGMENT_FIELDS).write.option("compression", "none").parquet(path)


def _part_starts(files: DataFrame) -> dict[int, int]:
    """The tokens before each part.  One number per file comes to the driver."""
    ends = files.selectExpr("part", "before + element_at(doc_starts, -1) as tokens").groupBy("part").max("tokens")
    starts, total = {}, 0
    for part, tokens in sorted(ends.collect()):
        starts[part] = total
        total += tokens
    return starts


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """Read the token at one position of all token files, counted from 0.

    Only the codes of the segment that holds it are read, and of those only its own chunks are put together.
    Raises IndexError where there is no such position.
    """
    files = spark.read.schema(SEGMENT_FIELDS).parquet(path).filter("size(doc_ids) > 0")
    starts = _part_starts(files)
    part = max((part for part, start in starts.items() if start <= position), default=None)
    if part is None:
        raise IndexError(position)
    inside = position - starts[part]
    own = files.filter((F.col("part") == part) & (F.col("before") <= inside))
    before = own.agg(F.max("before")).first()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for levels in batch.column("levels").to_pylist():
                found = [token_at(levels, inside - before)] if inside - before < len(levels[0]["chunks"]) else []
                yield pa.RecordBatch.from_pydict({"token": pa.array(found, pa.int64())})

    found = own.filter(F.col("before") == before).select("levels").mapInArrow(read, "token long").first()
    if found is None:
        raise IndexError(position)
    return found["token"]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back from token files: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian 32-bit), each with its end token.  No documents give no rows."""
    files = spark.read.schema(SEGMENT_FIELDS).parquet(path)
    offsets = _part_starts(files)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                starts = np.array(segment["doc_starts"], dtype=np.int64)
                ids = [tokens_between(segment["levels"], a, b).tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "start": pa.array(starts[:-1] + offsets[segment["part"]] + segment["before"]),
                        "n_tokens": pa.array(np.diff(starts)),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
