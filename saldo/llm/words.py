"""Helpers that walk Arrow batches of texts in bounded slices and split them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task; a longer text is handled alone, and whole.
SLICE_BYTES = 4 << 20


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(start, end - start)


def per_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Turn a function of one bounded batch with a `text` column into one that mapInArrow accepts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            yield function(batch)

    return run


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space (space, tab, line feed, vertical tab, form feed, return).

    Returns the distinct words, the position of every running word among them, and the offsets at which
    each text's words begin, with one more for the end.  Null texts have no words.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves an empty piece, which is no word.
    real = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(zero_copy_only=False)
    keep = real[codes] if len(real) else np.zeros(0, dtype=bool)
    before = np.concatenate(([0], np.cumsum(keep)))
    return encoded.dictionary, codes[keep], before[offsets - offsets[0]]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text's words; a text without words sums to zero."""
    running = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)))
    return running[offsets[1:]] - running[offsets[:-1]]
