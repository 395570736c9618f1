"""Label the language of words in code-switched text with a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import per_slice, split_words, sums_per_text

# Labelled documents per language, about, that a model is fitted on, and the stretches taken from each.
TRAINING_DOCS = 400
STRETCHES = 6
# Words of a training sequence, which joins stretches of several languages.
SEQUENCE_WORDS = 32
TRAINING_ROUNDS = 40
FEATURE_BITS = 17
# Words after which the messages of a long text are joined.
CHUNK_WORDS = 64
# Words between two scalings of the messages.
SCALED_WORDS = 4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Learned weights: a row per hashed feature and a column per language, and a factor per change of language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def spellings(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct runs of lower-case letters that words consist of, and which of them each word has."""
    encoded = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "").dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def word_features(letters: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed features of distinct spellings as (feature, word) arrays, and whether each has letters at all.

    Runs of two to four bytes of the letters between two spaces are n-grams, and affixes where they hold a
    space; the whole word is the lexicon's feature.
    """
    sizes = pc.binary_length(letters).to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = letters.to_pylist()
    text = np.frombuffer(" ".join(["", *spelled, ""]).encode(), dtype=np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
    end = np.repeat((np.cumsum(sizes + 1) + 1).astype(np.int32), sizes + 1)
    here = np.arange(len(owner), dtype=np.int32)
    inside = sizes[owner] > 0
    kinds, hashed = [], np.zeros(len(owner), dtype=np.uint32)
    for length in range(1, 5):
        inside = inside & (here + length <= end)
        here, owner, end, hashed, inside = here[inside], owner[inside], end[inside], hashed[inside], inside[inside]
        hashed = (hashed + text[here + length - 1] + np.uint32(length)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if length > 1:
            kinds.append((hashed >> np.uint32(32 - FEATURE_BITS), owner))
    whole = np.flatnonzero(sizes > 0)
    if len(whole):
        lexicon = pd.util.hash_array(np.array(spelled, dtype=object)[whole], categorize=False)
        kinds.append(((lexicon >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), whole))
    return kinds, sizes > 0


def word_scores(kinds: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, words: int) -> np.ndarray:
    """The sum of each word's feature weights per language."""
    scores = np.zeros((words, weights.shape[1]))
    for feature, owner in kinds:
        for language in range(weights.shape[1]):
            scores[:, language] += np.bincount(owner, weights[:, language][feature], minlength=words)
    return scores


def _factors(scores: np.ndarray) -> np.ndarray:
    """Likelihoods of words per language; the bound keeps a few steps between two scalings within floats."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -12.0)).astype(np.float32)


def _scaled(messages: np.ndarray) -> np.ndarray:
    return messages / messages.reshape(len(messages), -1).max(axis=1).reshape(-1, *[1] * (messages.ndim - 1))


def _now_and_then(step: int, messages: np.ndarray) -> np.ndarray:
    return messages if step % SCALED_WORDS else _scaled(messages)


def marginals(factors: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probability per language, by forward-backward over whole texts.

    Texts are cut into chunks that run side by side.  The product of a chunk's steps carries messages over it, so
    that the result is that of one pass over the text.
    """
    labels, transitions = factors.shape[1], transitions.astype(np.float32)
    factors = factors.astype(np.float32)
    lengths = np.diff(offsets)
    per_text = -(-lengths // CHUNK_WORDS)
    if not per_text.sum():
        return np.zeros((0, labels))
    rank = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = np.repeat(offsets[:-1], per_text) + rank * CHUNK_WORDS
    size = np.minimum(np.repeat(offsets[1:], per_text) - begin, CHUNK_WORDS)
    first, last = rank == 0, np.append(rank[1:] == 0, True)
    inside = np.arange(CHUNK_WORDS) < size[:, None]
    grid = np.ones((len(size), CHUNK_WORDS, labels), np.float32)
    grid[inside] = factors
    grid = np.ascontiguousarray(grid.transpose(1, 0, 2))
    inside = np.ascontiguousarray(inside.T)

    carry = np.broadcast_to(np.eye(labels, dtype=np.float32), (len(size), labels, labels)).copy()
    several = np.flatnonzero(~(first & last))
    part = carry[several]
    for step in range(CHUNK_WORDS if len(several) else 0):
        moved = (part.reshape(-1, labels) @ transitions).reshape(part.shape)
        if step == 0:
            moved[first[several]] = part[first[several]]
        part = _now_and_then(step, np.where(inside[step][several][:, None, None], moved * grid[step][several][:, None, :], part))
    carry[several] = part
    into, out_of = np.ones((2, len(size), labels), np.float32)
    by_rank = np.split(np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1])
    for chunks in by_rank[1:]:
        into[chunks] = _scaled(np.einsum("ni,nij->nj", into[chunks - 1], carry[chunks - 1]))
    for chunks in reversed(by_rank[1:]):
        out_of[chunks - 1] = _scaled(np.einsum("nij,nj->ni", carry[chunks], out_of[chunks]))

    forward = np.empty_like(grid)
    state = into
    for step in range(CHUNK_WORDS):
        moved = state @ transitions
        if step == 0:
            moved[first] = 1.0
        state = _now_and_then(step, np.where(inside[step][:, None], moved * grid[step], state))
        forward[step] = state
    state = out_of
    for step in reversed(range(CHUNK_WORDS)):
        forward[step] *= state
        state = _now_and_then(step, np.where(inside[step][:, None], (state * grid[step]) @ transitions.T, state))
    found = forward.transpose(1, 0, 2)[inside.T]
    return found / found.sum(axis=1, keepdims=True)


def fit(words: list[str], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit weights and transitions to labelled running words by gradient ascent on the sequences' likelihood."""
    count = len(words) // SEQUENCE_WORDS * SEQUENCE_WORDS
    if not count:
        words, labels = words * SEQUENCE_WORDS, np.tile(labels, SEQUENCE_WORDS)
        count = len(words) // SEQUENCE_WORDS * SEQUENCE_WORDS
    letters, codes = spellings(pa.array(words[:count], pa.string()))
    distinct = len(letters)
    kinds, _ = word_features(letters)
    n = len(languages)
    gold = np.eye(n)[labels[:count]]
    pairs = gold.reshape(-1, SEQUENCE_WORDS, n)
    changes = np.einsum("sti,stj->ij", pairs[:, :-1], pairs[:, 1:])
    values = [np.zeros((1 << FEATURE_BITS, n)), np.zeros((n, n))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, TRAINING_ROUNDS + 1):
        factors = _factors(word_scores(kinds, values[0], distinct))[codes].reshape(-1, SEQUENCE_WORDS, n)
        move = np.exp(values[1])
        ahead, behind = np.ones_like(factors), np.ones_like(factors)
        ahead[:, 0] = factors[:, 0]
        for step in range(1, SEQUENCE_WORDS):
            ahead[:, step] = _scaled(ahead[:, step - 1] @ move * factors[:, step])
            behind[:, -step - 1] = _scaled((behind[:, -step] * factors[:, -step]) @ move.T)
        expected = ahead * behind
        expected /= expected.sum(axis=2, keepdims=True)
        joint = ahead[:, :-1, :, None] * move * (factors * behind)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        error = gold - expected.reshape(-1, n)
        by_word = np.stack([np.bincount(codes, error[:, i], minlength=distinct) for i in range(n)], axis=1)
        slope = np.zeros_like(values[0])
        for feature, owner in kinds:
            for i in range(n):
                slope[:, i] += np.bincount(feature, by_word[owner, i], minlength=1 << FEATURE_BITS)
        for i, gradient in enumerate((slope - 0.1 * values[0], changes - joint.sum(axis=(0, 1)) - 0.1 * values[1])):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            values[i] += 0.1 * (means[i] / (1 - 0.9**turn)) / (np.sqrt(squares[i] / (1 - 0.99**turn)) + 1e-8)
    return LanguageModel(languages, values[0].astype(np.float32), np.exp(values[1]))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model to a bounded sample of documents with `doc_id`, `text` and `lang`.

    About TRAINING_DOCS documents per language, chosen by a hash, give STRETCHES stretches of 4 to 16 words each.
    Stretches of all languages are shuffled into sequences, from which the model learns how often language
    changes within one.  Rows without text or language teach nothing; without any, the model knows no language.
    """
    known = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, int(min(1, TRAINING_DOCS / sizes[name]) * (1 << 30)))])
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < shares[F.col("lang")])

    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, codes, offsets = split_words(batch.column("text"))
        found, languages_of = [], []
        for i, language in enumerate(batch.column("lang").to_pylist()):
            count = offsets[i + 1] - offsets[i]
            for turn in range(STRETCHES):
                size = 4 + 5 * turn % 13
                start = offsets[i] + int(max(0, count - size) * (turn + 0.5) / STRETCHES)
                found.append(words.take(pa.array(codes[start : min(start + size, offsets[i + 1])])).to_pylist())
                languages_of.append(language)
        return pa.RecordBatch.from_pydict({"lang": pa.array(languages_of, pa.string()), "words": pa.array(found, pa.list_(pa.string()))})

    rows = sorted((row["lang"], row["words"]) for row in chosen.mapInArrow(per_slice(stretches), "lang string, words array<string>").collect() if row["words"])
    order = np.random.default_rng(5).permutation(len(rows))
    words = [word for i in order for word in rows[i][1]]
    number = {name: i for i, name in enumerate(languages)}
    labels = np.array([number[rows[i][0]] for i in order for _ in rows[i][1]], dtype=np.int64)
    return fit(words, labels, languages) if words else LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((0, 0)))


def label_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities per running word and language, whether the words have letters, and the texts' offsets."""
    words, codes, offsets = split_words(texts)
    letters, of_word = spellings(words)
    codes = of_word[codes]
    kinds, spelled = word_features(letters)
    if not len(codes) or not model.languages:
        return np.zeros((len(codes), len(model.languages))), spelled[codes], offsets
    factors = _factors(word_scores(kinds, model.weights, len(letters)))[codes]
    return marginals(factors, offsets, model.transitions), spelled[codes], offsets


def text_languages(texts: pa.Array, model: LanguageModel) -> dict[str, pa.Array]:
    """Per text: its language, that language's share of words, all its languages, and how certain its words' are."""
    names = model.languages
    chances, spelled, offsets = label_words(texts, model)
    shares = sums_per_text(chances * spelled[:, None], offsets)
    held = np.zeros(chances.shape)
    if names:
        held[np.arange(len(chances)), chances.argmax(axis=1)] = spelled
    held = sums_per_text(held, offsets) > 0.5
    totals = sums_per_text(spelled.astype(np.int64), offsets)
    known = (totals > 0) & bool(names)
    best = shares.argmax(axis=1) if names else np.zeros(len(totals), np.int64)
    score = np.where(known, shares.max(axis=1, initial=0) / np.maximum(totals, 1), 0.0)
    sure = sums_per_text(chances.max(axis=1, initial=0) * spelled, offsets) / np.maximum(totals, 1)
    return {
        "lang_pred": pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string()),
        "score": pa.array(np.clip(score, 0, 1)),
        "languages": pa.array([[names[i] for i in np.flatnonzero(row)] for row in held], pa.list_(pa.string())),
        "certainty": pa.array(np.clip(sure, 0, 1)),
    }


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text from its words' languages.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per input row: doc_id, lang_pred (the
    language with the largest share of words), score (that share), languages (all that hold a word, in order of
    name) and certainty (the mean of each word's highest probability, which is high for mixed languages too).
    A null text, or one without letters, is `und` with score and certainty 0, as is any text if the model
    knows no language.  Repeated rows are judged each.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **text_languages(batch.column("text"), shared.value)})

    columns = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return columns.mapInArrow(per_slice(judge), "doc_id long, lang_pred string, score double, languages array<string>, certainty double")


def in_known_languages(docs: DataFrame, model: LanguageModel, least: float) -> DataFrame:
    """The rows of `docs`, all columns, whose words' languages have a certainty of `least` or more.

    Rows are judged and passed on in one go.  Null texts and texts without letters are dropped.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_languages(batch.column("text"), shared.value)
        known = pc.and_(pc.not_equal(found["lang_pred"], UNDETERMINED), pc.greater_equal(found["certainty"], least))
        return batch.filter(known)

    return docs.mapInArrow(per_slice(sift), docs.schema)
