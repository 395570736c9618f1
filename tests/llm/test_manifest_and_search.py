"""Hash manifests and ranked search against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from corpus_rows import documents, odd_rows

from saldo.llm import queries, shared_search
from saldo.llm.hash_manifest import folded, hash_manifest
from saldo.llm.shared_search import plan_queries, search_documents

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root above the leaves, and each leaf's siblings before and after it, level by level."""
    paths, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
        for leaf, at in enumerate(place):
            run = runs[at // 8]
            paths[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
            place[leaf] = at // 8
        leaves = [digest(*run) for run in runs]
    return leaves[0] if leaves else None, paths


def manifest(rows: list[tuple]) -> list[tuple]:
    """Per row of doc_id, text, lang and source: doc_id, leaf, subroot, root and siblings."""
    trees = {}
    for doc_id, text, lang, source in rows:
        leaf = row_digest(doc_id, source, lang, len(text or ""), text)
        trees.setdefault(lang, []).append((doc_id is not None, doc_id, leaf))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        trees[lang].sort(key=lambda row: (row[0], row[1] or 0, row[2]))
    tops = [grown([leaf for *_, leaf in trees[lang]]) for lang in order]
    root, upper = grown([top for top, _ in tops])
    return [
        (doc_id, leaf, top, root, tuple(path + above))
        for lang, (top, paths), above in zip(order, tops, upper, strict=True)
        for (_, doc_id, leaf), path in zip(trees[lang], paths, strict=True)
    ]


@pytest.mark.parametrize("count", [0, 1, 9, 700])
def test_manifest_equals_one_built_in_plain_python(spark, count):
    rng = random.Random(count)
    rows = [(i, f"Text {i}", rng.choice(["en", "en", "en", "de", "ß", None]), None) for i in range(count)]
    if count > 9:
        rows += [row for row in odd_rows() if row not in rows]
    found = hash_manifest(documents(spark, rows), COLUMNS)
    # Rows that share an id and a text may take each other's places.
    actual = Counter((*row[:4], tuple(tuple(level) for level in row[4])) for row in found.collect())
    assert actual == Counter(manifest(rows))
    assert found.filter(folded(found.path, found.leaf) != found.root).isEmpty()


def test_tampered_documents_do_not_lead_to_the_root(spark, tmp_path):
    rows = [(i, f"Text {i}" if i % 7 else None, "en", "a") for i in range(100)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in queries.proved_documents(spark, str(tmp_path)).collect()}
    for doc_id, leaf, subroot, root, path in manifest(rows):
        row = found[doc_id]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, subroot, root)
        assert row["proof_sha256"] == digest(*[before + after for before, after in path])
        assert row["verified"] == (zlib.crc32(str(doc_id).encode()) % 3 != 0 or doc_id % 7 == 0)
        assert row["verified"] == (row["folded_root"] == root)


def ranked(rows: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    """The best documents of each item by a walk over all."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows]
    n, length = sum(bool(own) for _, own in held), sum(sum(own.values()) for _, own in held)
    frequency = Counter(term for _, own in held for term in own)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            m = 100 - 50 + 50 * sum(own.values()) * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[term] + 1))) * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * m))
                for term in set(terms(text))
                if term in own
            )
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(score for score in scores if score[0] < 0)[:most]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("block", [10_000, 150])
def test_search_equals_a_walk_over_all_documents(spark, odd_documents, monkeypatch, block):
    monkeypatch.setattr(shared_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(shared_search, "HELD_SUMS", 400)
    rows, docs = odd_documents
    rng = random.Random(5)
    words = [word for _, text, *_ in rows[:40] for word in (text or "").split()]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(20)] + [(50, None), (51, ""), (52, "É word1/WORD2"), (53, "absent-term")]
    table = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, doc_id string")
    found = search_documents(docs, table, most=7)
    assert Counter(map(tuple, found.collect())) == Counter(ranked(rows, items, 7))


def test_search_of_empty_tables_finds_nothing(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert search_documents(no_documents, items).isEmpty()
    assert search_documents(odd_documents[1], items.limit(0)).isEmpty()


def test_queries_share_sums():
    plan = plan_queries({"a": [1, 2, 3], "b": [1, 2, 3], "c": [1, 2], "d": [3], "e": [1, 2, 3, 4]})
    groups = [{term for term, own in zip(plan.terms, plan.sum_of, strict=True) if own == i} for i in range(plan.sum_of.max() + 1)]
    assert {"a", "b"} in groups
    for a, b in plan.joins:
        assert not groups[a] & groups[b]
        groups.append(groups[a] | groups[b])
    held = [set().union(*[groups[part] for part in own]) for own in plan.parts]
    assert held == [{"a", "b", "c", "e"}, {"a", "b", "c", "e"}, {"a", "b", "d", "e"}, {"e"}]
    assert sum(map(len, plan.parts)) + len(plan.joins) < 3 + 3 + 3 + 1
