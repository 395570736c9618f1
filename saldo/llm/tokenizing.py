"""Encode texts by looking up each distinct word once, with the ids a tokenizer gives whole texts.

A tokenizer spends its time on merging letters, and running text repeats its words.  Tasks therefore
encode the distinct words of a slice of text and gather the ids of running words from that table.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from saldo.llm.words import split_words

# Words a Python worker remembers between slices; beyond that, rarer words are encoded again.
REMEMBERED_WORDS = 100_000
# Distinct words that the tokenizer gets as one text.
WORDS_PER_CALL = 4_000
# A control character that ends each word where many are encoded as one text.
MARK = "\x01"
# Latin letters, of which byte-level tokenizers make one unit, and how vocabularies write those of their
# UTF-8 bytes, and the space, that stand for themselves nowhere.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
BYTE_NAMES = {0x20: 0x120, 0xAD: 0x143} | {byte: byte + 0xA2 for byte in range(0x80, 0xA1)}

_LOADED: dict[int, object] = {}
_REMEMBERED: dict[int, dict] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, of a fixed few megabytes, to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(shared: Broadcast):
    """The tokenizer of a shared vocabulary file, built once per Python worker."""
    from tokenizers import Tokenizer

    key = zlib.crc32(shared.value.encode())
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[key] = Tokenizer.from_str(shared.value)
    return _LOADED[key], _REMEMBERED.setdefault(key, {})


def encode_texts(texts: pa.Array, shared: Broadcast, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text with `end_id` after each, as one array, and the offsets of the texts in it.

    For tokenizers that lower-case texts, drop white space and part letters from punctuation, so that a
    text's ids are those of its words in turn.  Null texts count as empty.
    """
    words, codes, offsets = split_words(_plainer(pc.fill_null(texts, ""), shared))
    ids, starts = _word_ids(words.to_pylist(), shared)
    lengths = np.diff(starts)[codes]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    source = np.arange(ends[-1]) + np.repeat(starts[:-1][codes] - ends[:-1], lengths)
    bounds = ends[offsets] + np.arange(len(offsets))
    out = np.full(bounds[-1], end_id, dtype=np.uint32)
    body = np.ones(len(out), dtype=bool)
    body[bounds[1:] - 1] = False
    out[body] = ids[source]
    return out, bounds


def _plainer(texts: pa.Array, shared: Broadcast) -> pa.Array:
    """Texts with the same ids but fewer distinct words: lower case, and commas and full stops set apart."""
    plain = pc.ascii_lower(texts)
    for special in _specials(load_tokenizer(shared)[0]):
        # In other than its own letter case a special token is ordinary text, and has to stay so.
        plain = pc.if_else(pc.match_substring(plain, special), texts, plain)
    return pc.replace_substring_regex(plain, r"([a-z])([.,])", r"\1 \2")


def _named(word: str) -> str:
    """A word as byte-level vocabularies write it, with a character for each UTF-8 byte."""
    return word if word.isascii() and word[:1] != " " else word.encode().decode("latin-1").translate(BYTE_NAMES)


def _specials(tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _word_ids(words: list[str], shared: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, joined, and where each word's ids start."""
    tokenizer, known = load_tokenizer(shared)
    found = [known.get(word) for word in words]
    missing = [i for i, ids in enumerate(found) if ids is None]
    merge = tokenizer.model.tokenize
    rest = []
    for i in missing:
        word = words[i]
        if LETTERS.fullmatch(word) and word.islower():
            # Such a word is one unit to the tokenizer, so that only its merges are left to apply.
            found[i] = array("I", [token.id for token in merge(_named(word))]).tobytes()
        else:
            rest.append(i)
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    specials = _specials(tokenizer)
    alone = {i for i in rest if MARK in words[i] or any(text in words[i] for text in specials)} if len(mark) == 1 else set(rest)
    joint = [i for i in rest if i not in alone]
    for start in range(0, len(joint), WORDS_PER_CALL):
        part = joint[start : start + WORDS_PER_CALL]
        joined = f" {MARK} ".join([*(words[i] for i in part), ""])
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        for i, begin, end in zip(part, np.concatenate(([0], ends[:-1] + 1)), ends, strict=True):
            found[i] = ids[begin:end].tobytes()
    for i in alone:
        found[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, dtype=np.uint32).tobytes()
    if len(known) < REMEMBERED_WORDS:
        known.update((words[i], found[i]) for i in missing)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    return np.frombuffer(b"".join(found), dtype=np.uint32), np.concatenate(([0], np.cumsum(sizes)))


def count_tokens(texts: pa.Array, shared: Broadcast) -> np.ndarray:
    """Tokens of every text, for byte-level tokenizers that attach one space to the word after it.

    A text is cut before each space between two other characters, where such tokenizers always cut too.
    Each distinct piece is counted once and joined to the pieces of the texts.  A text with other
    white space around a space, white space beyond ASCII or a special token is encoded as a whole.
    """
    tokenizer, known = load_tokenizer(shared)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, r"^\s|\s$|\s | \s|[\x00-\x08\x0B-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
    for special in _specials(tokenizer):
        whole = pc.or_(whole, pc.match_substring(texts, special))
    whole = whole.to_numpy(zero_copy_only=False)
    pieces = pc.split_pattern(texts, " ")
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    # The first piece of a text has no space before it, so it is counted apart from the others.
    first = np.zeros(offsets[-1], dtype=bool)
    first[offsets[:-1]] = True
    flat = pieces.flatten()
    wanted = np.repeat(~whole, np.diff(offsets))
    counts = np.zeros(len(flat), dtype=np.int64)
    for chosen, before in ((wanted & first, ""), (wanted & ~first, " ")):
        encoded = flat.filter(pa.array(chosen)).dictionary_encode()
        distinct = [before + piece for piece in encoded.dictionary.to_pylist()]
        counts[chosen] = _piece_counts(distinct, tokenizer, known)[encoded.indices.to_numpy(zero_copy_only=False)]
    totals = np.add.reduceat(counts, offsets[:-1]) if len(texts) else np.zeros(0, dtype=np.int64)
    for i in np.flatnonzero(whole):
        totals[i] = len(tokenizer.encode_batch_fast([texts[int(i)].as_py()], add_special_tokens=False)[0].ids)
    return totals


def _piece_counts(pieces: list[str], tokenizer, known: dict) -> np.ndarray:
    """The number of tokens of each distinct piece."""
    found = [known.get(piece) for piece in pieces]
    missing = [i for i, count in enumerate(found) if count is None]
    merge = tokenizer.model.tokenize
    single = {end: len(tokenizer.encode(end, add_special_tokens=False).ids) for end in ",."}
    for i in missing:
        word, end = (pieces[i][:-1], single[pieces[i][-1]]) if pieces[i][-1:] in single else (pieces[i], 0)
        letters = word[1:] if word[:1] == " " else word
        if LETTERS.fullmatch(letters):
            # Letters with at most a space before them are one unit to the tokenizer.
            found[i] = len(merge(_named(word))) + end
    rest = [i for i in missing if found[i] is None]
    for i, encoding in zip(rest, tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
        found[i] = len(encoding.ids)
    if len(known) < REMEMBERED_WORDS:
        known.update((pieces[i], found[i]) for i in missing)
    return np.array(found, dtype=np.int64)
