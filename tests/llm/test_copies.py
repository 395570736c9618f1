"""Exact copies and near copies against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents

from saldo.llm.components import connected_components
from saldo.llm.exact_dedup import exact_duplicates
from saldo.llm.jaccard_join import join_region, similar_documents

UPPER = {ord(letter): letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(text: str | None) -> str:
    return (text or "").translate(UPPER)


@pytest.mark.parametrize("every_digest", [True, False])
def test_one_row_of_equal_texts_stays(odd_documents, no_documents, every_digest):
    rows, docs = odd_documents
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append(doc_id)
    found = exact_duplicates(docs, every_digest).collect()
    best = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == Counter((i, best[t], len(ids)) for t, ids in groups.items() for i in ids)
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    digests = {hashlib.sha256(text.encode()).hexdigest() for text in groups}
    assert {r["text_sha256"] for r in found} - {None} <= digests
    assert not every_digest or {r["text_sha256"] for r in found} == digests
    assert exact_duplicates(no_documents).count() == 0


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", plain(text))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_all_pairs(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingles(text, width) for _, text, *_ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    ids = defaultdict(list)
    for row, group in zip(rows, label, strict=True):
        ids[group] += [row[0]] if row[0] is not None else []
    return [(row[0], len(own), min(ids[group], default=None)) for row, own, group in zip(rows, sets, label, strict=True)]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_copies_equal_all_pairs(odd_documents, no_documents, width, percent):
    rows, docs = odd_documents
    assert Counter(map(tuple, similar_documents(docs, width, percent).collect())) == Counter(groups_by_all_pairs(rows, width, percent))
    assert similar_documents(no_documents, width, percent).count() == 0


def test_near_copies_of_one_text_and_a_common_passage(spark):
    rng = random.Random(7)
    base, passage, rows = [f"w{rng.randrange(500)}" for _ in range(60)], [f"p{i}" for i in range(30)], []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(words), "en", "a"))
        rows.append((1000 + i, " ".join(passage + [f"y{rng.randrange(9000)}" for _ in range(rng.randrange(1, 30))]), "en", "a"))
    found = similar_documents(documents(spark, rows), 4, 85).collect()
    assert Counter(map(tuple, found)) == Counter(groups_by_all_pairs(rows, 4, 85))


def test_regions_lose_no_link_when_split():
    rng = np.random.default_rng(3)
    sets = []
    for cluster in range(12):
        base = rng.choice(100_000, 80, replace=False).astype(np.uint64) + np.uint64(cluster * 100_000)
        for _ in range(40):
            own = base.copy()
            own[rng.choice(80, rng.integers(0, 12), replace=False)] = rng.integers(10**7, 10**8)
            sets.append(np.unique(own))
    wanted = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(s := np.intersect1d(sets[i], sets[j])) >= 85 * (len(sets[i]) + len(sets[j]) - len(s))}
    assert {(min(a, b), max(a, b)) for link in join_region(sets, 85) for a, b in link.tolist()} == wanted


def test_components_of_a_long_chain_and_none(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(i, 90) for i in (90, 95, 100)}
    assert connected_components(links.limit(0)).count() == 0


def test_components_of_links_that_differ_when_computed_again(spark, tmp_path):
    def star(batches):
        # The nodes stay joined, but around another one each time.
        centre = len(list(tmp_path.iterdir()))
        (tmp_path / str(centre)).touch()
        for _ in batches:
            others = [node for node in range(6) if node != centre]
            yield pa.RecordBatch.from_pydict({"a": others, "b": [centre] * 5})

    links = spark.range(1, numPartitions=1).mapInArrow(star, "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(i, 0) for i in range(6)}
