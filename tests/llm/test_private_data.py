"""Personal data: patterns against plain regular expressions, and the model on invented lines that it has not seen."""

from __future__ import annotations

import hashlib
import random
import re
import time
from functools import cache

import numpy as np
import pytest

from saldo.llm import queries
from saldo.llm.private_data import KINDS, Tokens, likeliest_spans, made_up_lines, not_overlapping, pattern_spans, personal_data, train_span_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text: str) -> list[tuple[int, int, int]]:
    return [(n, *m.span()) for n, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text) if holds(kind, m[0])]


@pytest.fixture(scope="module")
def weights():
    return train_span_model(made_up_lines(800, 1))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for letters in ("a.@-1 +2()54_é", "0123456789 -", "12.3", "+1 (2)-.") for _ in range(10_000)]
    texts += ["4111 1111 1111 1111", "a@b.c@d.e", "x%y@a.b.c.", "1.2.3.4.5.6.7.8", "0001.2.3.4", "+1 (974) 555-3436."]
    assert [text for text in texts if pattern_spans(text) != plain(text)] == []


def test_model_finds_spellings_that_it_has_not_seen(weights):
    lines = made_up_lines(1000, 2)
    found = likeliest_spans([text for text, _ in lines], weights)
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, lines, strict=True))
    assert right >= 0.95 * sum(map(len, found))
    assert right >= 0.95 * sum(len(spans) for _, spans in lines)


def test_likeliest_spans_beat_every_other_way_to_cut_a_text():
    rng = np.random.default_rng(3)
    for text in ("ab 12.3 (4", "+1 22 x@y", "1 2 3 4 5 6 7"):
        tokens = Tokens([text])
        weights = rng.normal(size=(tokens.features(*tokens.stretches()).shape[1], len(KINDS)))
        first, last = tokens.stretches()
        scores = dict(zip(zip(first.tolist(), last.tolist(), strict=True), (tokens.features(first, last) @ weights).max(axis=1), strict=True))

        @cache
        def best(place: int) -> float:
            ways = [best(place + 1)] if place < len(tokens.part) else [0.0]
            return max(ways + [scores[place, end] + best(end + 1) for end in range(place, len(tokens.part))])

        starts, ends = tokens.start.tolist(), tokens.end.tolist()
        found = sum(scores[starts.index(start), ends.index(end)] for _, start, end in likeliest_spans([text], weights)[0])
        assert found == pytest.approx(best(0))


def test_odd_rows_and_long_texts(spark, odd_documents, no_documents, weights):
    rows, docs = odd_documents
    found = personal_data(docs, weights)
    assert sorted(map(str, (row["doc_id"] for row in found.collect()))) == sorted(str(row[0]) for row in rows)
    assert personal_data(no_documents, weights).isEmpty()
    began = time.monotonic()
    for text in ("1" * 200_000, "1 " * 50_000, "a" * 200_000 + "@", "+1" + " " * 100_000, "a@b." * 30_000, "1." * 50_000):
        assert not_overlapping(likeliest_spans([text], weights)[0], pattern_spans(text)) is not None
    assert time.monotonic() - began < 60


def test_what_the_patterns_find_stays(spark, tmp_path):
    # Invented personal data.
    texts = ["é jan.novak@mail.example.com, 10.0.0.1 and +1 (974) 555-3436.", "call (974) 555-3436", None, "", "4111-1111-1111-1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in queries.documents_personal_data(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(texts):
        spans = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in plain(text or "")]
        row = found[doc_id]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(","))
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(span.startswith(kind) for span in spans) for kind in KINDS]
    assert found[1]["spans"] == "phone:5:19"
