"""Languages, nearest vectors, URLs, source mixtures and licences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from corpus_rows import documents, sentence

from saldo.llm import source_mix
from saldo.llm.language_crf import detect_languages, label_words, marginals, train_language_model
from saldo.llm.license_scan import TEMPLATES, license_notices
from saldo.llm.source_mix import mix_sources, points_below, schedule_points, share_targets
from saldo.llm.url_filter import judge_urls, labelled_urls, train_url_model
from saldo.llm.vector_search import nearest_vectors


def test_marginals_equal_one_pass_over_the_text():
    rng = np.random.default_rng(0)
    factors, moves, offsets = rng.random((400, 3)), rng.random((3, 3)), np.array([0, 0, 1, 320, 400])
    found = marginals(factors, offsets, moves)
    for start, end in zip(offsets[1:-1], offsets[2:], strict=True):
        ahead, behind = [factors[start]], [np.ones(3)]
        for i in range(start + 1, end):
            ahead.append(ahead[-1] @ moves * factors[i] * 2)
            behind.append(moves @ (factors[end - i + start] * behind[-1]) * 2)
        wanted = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose(found[start:end], wanted / wanted.sum(axis=1, keepdims=True), atol=1e-5)


def test_languages_of_documents_and_switched_words(spark, odd_documents, no_documents):
    rng = random.Random(4)
    known = [(i, sentence(rng, lang, 40), lang, "a") for i in range(90) for lang in ("en", "de", "es")]
    model = train_language_model(documents(spark, known))
    fresh = [(i, sentence(rng, lang, 25), lang, "a") for i, lang in enumerate(["en", "de", "es"] * 30)]
    found = {row["doc_id"]: row["lang_pred"] for row in detect_languages(documents(spark, fresh), model).collect()}
    assert np.mean([found[row[0]] == row[2] for row in fresh]) > 0.97
    chances, _, _ = label_words(pa.array([sentence(rng, "en", 20) + " " + sentence(rng, "de", 20)]), model)
    names = [model.languages[i] for i in chances.argmax(axis=1)]
    assert names[:18].count("en") >= 17 and names[-18:].count("de") >= 17
    rows, docs = odd_documents
    odd = {row["doc_id"]: row for row in detect_languages(docs, model).collect()}
    assert {i for i, row in odd.items() if row["lang_pred"] == "und"} == {202, 203, 204, 205}
    assert all(0 <= row["score"] <= 1 for row in odd.values())
    assert detect_languages(docs, model).count() == len(rows)
    nothing = train_language_model(no_documents)
    assert {row["lang_pred"] for row in detect_languages(docs, nothing).collect()} == {"und"}
    assert detect_languages(no_documents, model).count() == 0


def exact_neighbours(rows: list[tuple], query: int, k: int) -> list[tuple]:
    vectors = {i: np.array(v, dtype=np.float64) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and np.any(v)}
    if query not in vectors:
        return []
    q = vectors[query]
    scored = [(-float((v * q).sum() / (np.sqrt((v * v).sum()) * np.sqrt((q * q).sum()))), i) for i, v in vectors.items() if i != query]
    return [(i, -score) for score, i in sorted(scored)[:k]]


def test_nearest_vectors_with_odd_and_equal_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (2004, [1.0, None] * 4), (2005, [1.0] * 3), (2006, [float("inf")] * 8), rows[5]]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, list int").repartition(3)
    found = defaultdict(list)
    for row in nearest_vectors(table, table.filter("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    hits = total = 0
    for query in (i for i, _ in rows if i % 50 == 0):
        wanted = exact_neighbours(rows, query, 5)
        total += len(wanted)
        hits += len({i for i, _ in wanted} & {i for i, _ in found[query]})
        assert found[query] == sorted(found[query], key=lambda hit: (-hit[1], hit[0])) and len(found[query]) == len(wanted)
    assert hits >= 0.9 * total
    assert [i for i, _ in found[0]] == [1000, 1001, 1002, 1003, 1004] and [i for i, _ in found[1000]] == [0, 1001, 1002, 1003, 1004]
    few = table.filter("vec_id < 3 or vec_id >= 2000")
    assert nearest_vectors(few, few, 5).count() == 6
    assert nearest_vectors(table.limit(0), table, 5).count() == 0


def test_most_neighbours_are_found_without_clusters(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 64))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in nearest_vectors(table, table.filter("vec_id % 50 = 0"), 5).collect():
        found[row["query_id"]].add(row["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = {i: set(np.argsort(-(units @ units[i]))[1:6].tolist()) for i in range(0, 3000, 50)}
    assert sum(len(wanted[i] & found[i]) for i in wanted) >= 0.9 * 5 * len(wanted)


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def test_url_parts_rules_and_model(spark):
    # Made-up URLs.
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://site.net?x=1": ("site.net", "", None, None),
        "http://b.org/fr/?http://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "no scheme/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://": ("", "", None, None),
        "http://cheap-pills-casino.example.com/bonus": ("cheap-pills-casino.example.com", "/bonus", None, "block"),
        "https://library.example.com/en/catalogue": ("library.example.com", "/en/catalogue", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(cases)], "page_id long, url string, host string, path string")
    model = train_url_model(labelled_urls(spark))
    found = {row["page_id"]: tuple(row)[1:] for row in judge_urls(pages.union(pages), RULES, model).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert found[i][:3] == (host, path, rule)
        assert found[i][3] == verdict if verdict else found[i][3] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES, model).count() == 0


# Made-up URLs that the model does not learn from.
UNSEEN_BLOCKED = """
https://bestcasino.example/welcome-bonus http://poker-stars-club.test/en/deposit-bonus https://www.viagra-shop.test/cheap
https://discount-pills.example/order http://free-porn.test/videos https://xxxlive.example/cams https://movie-torrents.test/free-download
http://crack-keygen.example/photo-editor https://instantloans.test/bad-credit https://replica-bags.example/outlet-sale
https://betting-odds-today.test/football http://ads.clicktrack.example/banner/12 https://win-a-free-phone.test/claim
https://cheap-backlinks.example/seo http://crypto-doubler.test/guaranteed-profit https://slots4you.example/jackpot
https://adult-dating.test/hot-singles http://buy-steroids.example/discount https://make-cash-fast.test/secret https://popads.example/campaign
"""
UNSEEN_ORDINARY = """
https://townlibrary.example/opening-hours http://evening-news.test/en/economy https://www.science-museum.test/tickets
https://river-walks.example/maps http://soup-recipes.test/leek-and-potato https://javaguide.example/classes https://village-school.test/teachers
http://medieval-history.example/castles https://localhospital.test/visitors https://violin-lessons.example/beginners
https://housing-advice.test/rent http://sailing-club.example/weather https://biology-notes.test/cells https://stadtmuseum.example/ausstellung
https://cuisine-familiale.test/tartes http://noticias-locales.example/deportes https://knitting-patterns.test/scarf
https://train-times.example/stations http://garden-tools.test/spades https://statistics-office.example/population
"""


def test_url_model_judges_unseen_sites(spark):
    urls = [(url, verdict) for text, verdict in ((UNSEEN_BLOCKED, "block"), (UNSEEN_ORDINARY, "allow")) for url in text.split()]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(urls)], "page_id long, url string")
    learned = labelled_urls(spark)
    assert learned.filter(F.col("url").isin([url for url, _ in urls])).count() == 0 and learned.filter("url like '%{%' or url is null").count() == 0
    found = {row["page_id"]: row["verdict"] for row in judge_urls(pages, [], train_url_model(learned)).collect()}
    wrong = [url for i, (url, verdict) in enumerate(urls) if found[i] != verdict]
    assert len(wrong) <= 0.1 * len(urls), wrong


def test_urls_are_judged_in_a_session_that_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    pages = spark.createDataFrame([(1, "https://library.example.com/en/catalogue")], "page_id long, url string")
    assert [row["verdict"] for row in judge_urls(pages, [], train_url_model(labelled_urls(spark))).collect()] == ["allow"]


def test_targets_share_by_weight_below_the_bound():
    assert share_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert share_targets([10, 1000, 1000], [3, 1, 1]) == pytest.approx([30, 990, 990])
    assert share_targets([0, 0], [1, 2]) == [0, 0] and share_targets([], []) == []


def test_points_are_counted_without_listing_them():
    slots = np.arange(300)
    points = schedule_points(slots)
    for bound in [0, 1, 1 << 38, 123_456_789_012, (1 << 40) - 1, 1 << 40]:
        assert points_below(slots, np.full(300, bound)).tolist() == [int((points[:i] < bound).sum()) for i in slots]


def test_mixture_meets_targets(odd_documents, no_documents, spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 16)
    rows, docs = odd_documents
    plan, mixture = mix_sources(docs)
    found = plan.collect()
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in found) == Counter((i, len((t or "").split()), s) for i, t, _, s in rows)
    taken, targets, sizes = Counter(), {}, {}
    for row in found:
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
        targets[row["source"]], sizes[row["source"]] = row["target"], row["source_size"]
    order = sorted(targets, key=lambda source: (source is None, source))
    assert [targets[s] for s in order] == pytest.approx(share_targets([sizes[s] for s in order], [1, 2, 3, 1, 2]))
    assert all(abs(taken[s] - targets[s]) <= 6 * 16 for s in order)
    assert mixture.groupBy("slot").sum("words").filter("`sum(words)` > 16").count() == 0
    again = mix_sources(docs.repartition(5))[0].collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mix_sources(no_documents)[0].count() == 0


def test_mixture_equals_a_walk_over_the_slots(odd_documents, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 16)
    plan, mixture = mix_sources(odd_documents[1])
    rows = plan.collect()
    targets = {row["source"]: row["target"] for row in sorted(rows, key=lambda row: (row["source"] is None, row["source"]))}
    sizes = {row["source"]: row["source_size"] for row in rows}
    total, left, expected = sum(sizes.values()), {source: round(target) for source, target in targets.items()}, {}
    edges = list(zip(accumulate(targets.values()), targets, strict=True))

    def take(slot: int, source: str | None) -> None:
        words = min(16, left[source])
        left[source] -= words
        if words:
            expected[slot] = {source: words}

    slots = -(-total // 16)
    for slot in range(slots):
        point = sum((slot >> bit & 1) / 2 ** (bit + 1) for bit in range(30))
        take(slot, next(source for edge, source in edges if point * total < edge))
    for source in targets:
        while left[source]:
            take(slots, source)
            slots += 1
    origin, found = {row["doc_id"]: row["source"] for row in rows}, defaultdict(Counter)
    for row in mixture.collect():
        found[row["slot"]][origin[row["doc_id"]]] += row["words"]
    assert found == expected
    for row in rows:  # no document comes a second time before all others of its source came once
        laps = round(row["target"]) / max(row["source_size"], 1)
        assert int(laps) * row["size"] <= row["taken"] <= -(-laps // 1) * row["size"]


def test_small_sources_get_their_targets(spark):
    rows = [(i, " ".join(["word"] * (20 + i % 30)), "en", f"site{i:03}") for i in range(90)]
    plan, mixture = mix_sources(documents(spark, [*rows, (900, "word " * 3000, "en", "large")]))
    found = plan.collect()
    assert len(found) == 91 and all(row["taken"] == max(1, round(row["target"])) for row in found)
    slots = mixture.groupBy("slot").sum("words").collect()
    assert max(row[1] for row in slots) <= source_mix.BLOCK_WORDS and sum(row[1] for row in slots) == sum(row["taken"] for row in found)


def test_license_notices(spark, odd_documents, no_documents):
    mit = TEMPLATES["MIT"][1]
    wrapped = "\n".join([mit[:90], mit[90:200], mit[200:]])
    texts = ["Some prose.\nReleased under the MIT License.\nMore prose.", "intro\n\n" + wrapped + "\n\nend", "LICENSED under the apache license version 2.0", "the licence of poets", None, ""]
    texts += ["Licensed under CC BY-NC 4.0.\r\nReleased under the MIT License.", "Permission is hereby granted to nobody."]
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    found = {row["doc_id"]: (row["license"], row["licenses"]) for row in license_notices(documents(spark, [*rows, rows[0]])).collect()}
    assert [found[i][0] for i in range(8)] == ["MIT", "MIT", "Apache-2.0", None, None, None, "CC-BY-NC-4.0", None]
    assert found[6][1] == ["CC-BY-NC-4.0", "MIT"]
    rows, docs = odd_documents
    assert license_notices(docs).count() == len(rows) and license_notices(no_documents).count() == 0


def test_license_notices_within_longer_lines_and_comments(spark):
    mit = TEMPLATES["MIT"][1].split()
    lines = [" ".join(mit[i : i + 9]) for i in range(0, len(mit), 9)]
    texts = [
        "This library is free to use. Released under the MIT License.",
        "/*\n * Copyright someone\n *\n" + "".join(f" * {line}\n" for line in lines) + " *\n * More words follow here.\n */\nint main() {}",
        "# A tool for words\n#\n" + "".join(f"# {line}\n" for line in lines) + "import this",
        "many words " * 300 + " ".join(mit) + " and more" * 300,
        "The license of the software is under the terms of the house, and permission is granted by the owner.",
    ]
    found = license_notices(documents(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])).collect()
    assert {row["doc_id"]: row["license"] for row in found} == {0: "MIT", 1: "MIT", 2: "MIT", 3: "MIT", 4: None}
    assert all(row["dice"] == 1 for row in found if row["license"])


def test_related_licenses_are_told_apart(spark):
    known = {(name, text) for name, all_of in TEMPLATES.items() for text in all_of}
    rows = [(i, f"Some words before. {text} Some words after.", name, "a") for i, (name, text) in enumerate(sorted(known))]
    found = {row["doc_id"]: row for row in license_notices(documents(spark, rows)).collect()}
    for i, text, name, _ in rows:
        shared = sorted(other for other, all_of in TEMPLATES.items() if text[19:-18] in all_of)
        assert (found[i]["licenses"], found[i]["dice"]) == (shared, 1), name
    kernel = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    both = "Licensed under CC BY-NC-SA 4.0.\nThis work is licensed under the GNU Affero General Public License, version 3."
    found = license_notices(documents(spark, [(0, kernel, "en", "a"), (1, both, "en", "a")])).orderBy("doc_id").collect()
    assert [row["licenses"] for row in found] == [["GPL-2.0"], ["AGPL-3.0", "CC-BY-NC-SA-4.0"]]


def test_rows_that_share_an_id_keep_their_own_licenses(spark):
    notice = "Released under the MIT License."
    rows = [(1, notice), (1, "Plain prose."), (None, notice), (None, "More prose."), (1, notice)]
    found = license_notices(documents(spark, [(*row, "en", "a") for row in rows])).collect()
    assert sorted(str((row["doc_id"], row["license"])) for row in found) == sorted(str((doc_id, "MIT" if text == notice else None)) for doc_id, text in rows)
