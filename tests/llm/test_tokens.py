"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from saldo.llm.binary_packing import binary_lengths, pack_by_length
from saldo.llm.token_codes import encode_levels, read_token, read_token_files, token_at, tokens_between, write_token_files
from saldo.llm.token_counts import token_counts
from saldo.llm.tokenizing import count_tokens, encode_texts, load_tokenizer, share_tokenizer, tokenizer_file

LETTERS = [*" \n\t ab'sÉ1.\x01<|>é,àÀíßÖ÷ ", "<|endoftext|>", "<|STARTOFTEXT|>", "hello", "\u00a0", "\u3000", "\x1d", "  ", "don't", "İ", "\u0301"]


def library_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_and_counts_equal_the_library_on_random_characters(spark):
    rng = random.Random(2)
    texts = [None, "", *("".join(rng.choices(LETTERS, k=rng.randint(1, 25))) for _ in range(3000))]
    words = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids, bounds = encode_texts(pa.array(texts), share_tokenizer(spark, tokenizer_file("word_bpe_49k.json")), 1)
    wanted = [words.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == wanted
    pieces = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = count_tokens(pa.array(texts), share_tokenizer(spark, tokenizer_file("byte_bpe_50k.json")))
    assert counts.tolist() == [len(pieces.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_token_counts_keep_every_row(odd_documents, no_documents):
    rows, docs = odd_documents
    found = Counter(tuple(row) for row in token_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect())
    sizes = [(doc_id, len((text or "").encode()), len(library_ids("byte_bpe_50k.json", text))) for doc_id, text, *_ in rows]
    assert found == Counter((*size, size[2] > 512) for size in sizes)
    assert token_counts(no_documents, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
def test_codes_give_random_access(count):
    ids = np.random.default_rng(count).choice([0, 5, 255, 256, 49_407, 65_536, 20_000_000], count).astype(np.uint32)
    levels = encode_levels(ids)
    for position in range(0, count, 7):
        assert token_at(levels, position) == ids[position]
    for start, end in ((0, count), (count // 3, count // 2), (count, count)):
        assert tokens_between(levels, start, end).tolist() == ids[start:end].tolist()


def test_token_files_hold_documents_in_order(spark, odd_documents, no_documents, tmp_path):
    rows, docs = odd_documents
    write_token_files(docs, f"{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json"))
    found = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda row: row["start"])
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library_ids("word_bpe_49k.json", text), 1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert row["ids"] == np.array(ids, dtype="<u4").tobytes()
        start += len(ids)
    write_token_files(no_documents, f"{tmp_path}/none", tokenizer_file("word_bpe_49k.json"))
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
    every = np.concatenate([np.frombuffer(row["ids"], dtype="<u4") for row in found])
    bounds = [found[len(found) // 2]["start"] + step for step in (-1, 0)]
    for position in (0, *bounds, *random.Random(8).sample(range(start), 6), start - 1):
        assert read_token(spark, f"{tmp_path}/tokens", position) == every[position]
    for folder, position in (("tokens", start), ("tokens", -1), ("none", 0)):
        with pytest.raises(IndexError):
            read_token(spark, f"{tmp_path}/{folder}", position)


def test_binary_lengths():
    assert binary_lengths(9_000, 4096) == [4096, 4096, 512, 256, 32, 8]
    assert binary_lengths(1, 4096) == [1]
    with pytest.raises(ValueError):
        pack_by_length(None, "", longest=100)


def test_packed_pieces_cover_each_document_once(odd_documents, no_documents):
    rows, docs = odd_documents
    pieces = pack_by_length(docs, tokenizer_file("word_bpe_49k.json"), longest=64).collect()
    assert len({piece["sequence_id"] for piece in pieces}) == len(pieces)
    assert all(p["offset"] == 0 and p["length"] <= 64 and p["length"].bit_count() == 1 and len(p["ids"]) == 4 * p["length"] for p in pieces)
    found = Counter((p["doc_id"], p["start"], p["doc_tokens"], zlib.crc32(p["ids"])) for p in pieces)
    wanted: Counter = Counter()
    for doc_id, text, *_ in rows:
        ids, start = np.array([*library_ids("word_bpe_49k.json", text), 2], dtype="<u4"), 0
        for length in binary_lengths(len(ids), 64):
            wanted[doc_id, start, len(ids), zlib.crc32(ids[start : start + length].tobytes())] += 1
            start += length
    assert found == wanted
    assert pack_by_length(no_documents, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_words_that_a_worker_remembers_are_bounded(spark):
    shared = share_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    for start in range(0, 240_000, 60_000):
        encode_texts(pa.array([" ".join(f"q{i}" for i in range(start, start + 60_000))]), shared, 2)
    # The last words that are taken in come with the others of their slice.
    assert len(load_tokenizer(shared)[1]) < 100_000 + 60_000
