"""Pack documents into training sequences of power-of-two lengths that never mix documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.tokenizing import encode_texts, share_tokenizer
from saldo.llm.words import per_slice


def binary_lengths(total: int, longest: int) -> list[int]:
    """Split a number of tokens into lengths of `longest` and then the powers of two of the rest, descending."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_by_length(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """Cut every document's tokens into pieces of binary length, each a sequence of its own.

    As each piece fills a sequence of its length, no sequence needs padding or holds two documents, and
    sequences of equal length form the buckets that training draws batches from.  The ids of a bucket's
    sequences lie together.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per piece: doc_id, start (its
    document's tokens before it), length, ids (little-endian 32-bit), doc_tokens (with the end token),
    sequence_id and offset (in the sequence, always 0).  A null or empty text is its end token alone;
    repeated rows are packed each; a text of any length is packed whole.  `longest` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encode_texts(batch.column("text"), shared, end_id)
        totals = np.diff(bounds)
        pieces = [binary_lengths(int(total), longest) for total in totals]
        counts = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.array(piece, np.int64) for piece in pieces)])
        ends = np.cumsum(lengths)
        # Pieces cover all tokens in order, so the offsets of their ids follow from their lengths.
        offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32).tobytes())
        data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.tobytes())])
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(totals)), counts))),
                "start": pa.array(ends - lengths - np.repeat(bounds[:-1], counts)),
                "length": pa.array(lengths),
                "ids": data,
                "doc_tokens": pa.array(np.repeat(totals, counts)),
            }
        )

    columns = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    pieces = columns.mapInArrow(per_slice(cut), "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.log2("length").cast("long")
    return pieces.withColumns(
        {
            "sequence_id": bucket * F.lit(1 << 58) + F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
        }
    )
