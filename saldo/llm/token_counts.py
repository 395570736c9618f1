"""Token counts of texts without their token ids."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from saldo.llm.tokenizing import count_tokens, share_tokenizer
from saldo.llm.words import per_slice


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text, as the tokenizer file's library does.

    Within each slice of texts, a distinct pre-token is counted once and its count is joined to the
    pre-tokens of the documents; only sums leave the task, so nothing is shuffled.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per input row: doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (more than `limit` tokens).  A null text counts as empty, with no
    tokens; repeated rows are counted each; a null doc_id stays null.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        tokens = count_tokens(texts, shared)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array(tokens > limit),
            }
        )

    columns = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return columns.mapInArrow(per_slice(count), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
