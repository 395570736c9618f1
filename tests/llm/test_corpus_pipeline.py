"""What the stages of the corpus pipeline keep."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from corpus_rows import documents, sentence
from pyspark.sql import functions as F


def kept(spark, stage, rows: list[tuple]) -> Counter:
    found = stage(spark, documents(spark, rows), "")
    return Counter((row["doc_id"], row["text"]) for row in found.collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_equal_texts, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage):
    rng = random.Random(2)
    a, b, c, d, e = (sentence(rng, "en", 30) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (2, b), (None, d), (None, d), (None, e), (4, e)]
    assert kept(spark, stage, [(*row, "en", "a") for row in rows]) == Counter([(1, a), (2, b), (2, c), (None, d), (4, e)])


def test_rows_that_share_an_id_are_weighed_each(spark):
    rng = random.Random(3)
    texts = [sentence(rng, "en", 20) for _ in range(12)]
    light = [(7, text, "en", "a") for text in texts]
    heavy = [(7, text.upper(), "en", "b") for text in texts]
    found = kept(spark, corpus_pipeline.weigh_sources, light + heavy)
    # Of 480 words, the first source's target is 160 and the second's 320.
    assert sum(n for (_, text), n in found.items() if text.islower()) == 8
    assert sum(n for (_, text), n in found.items() if text.isupper()) == 16


def test_mixed_languages_stay_and_noise_goes(spark):
    rng = random.Random(4)
    known = [(i, sentence(rng, lang, 40), lang, "a") for i in range(90) for lang in ("en", "de", "es")]
    mixed = [(1000 + i, " ".join(sentence(rng, lang, 20) for lang in ("en", "de", "es")), None, "a") for i in range(20)]
    # Made-up noise: random letters.
    noise = [(2000 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)), None, "a") for i in range(20)]
    found = kept(spark, corpus_pipeline.keep_known_languages, known + mixed + noise)
    assert sum(n for (i, _), n in found.items() if i < 1000) == 270
    assert sum(n for (i, _), n in found.items() if 1000 <= i < 2000) == 20
    assert sum(n for (i, _), n in found.items() if i >= 2000) <= 4


def test_documents_with_letters_stay_without_labels(spark):
    texts = ["some words", "\u00e9", "7 + 8", "", None]
    found = kept(spark, corpus_pipeline.keep_known_languages, [(i, text, None, "a") for i, text in enumerate(texts)])
    assert set(found) == {(0, "some words"), (1, "\u00e9")}


def test_null_doc_ids_of_different_texts_all_stay(spark):
    rows = [(None, "one text here", "en", "a"), (None, "another text there", "en", "a"), (None, None, "en", "a")]
    assert sum(kept(spark, corpus_pipeline.drop_equal_texts, rows).values()) == 3


@pytest.mark.parametrize("name", ["odd", "none"])
def test_all_stages_run_on_odd_rows_and_on_none(spark, odd_documents, no_documents, tmp_path, name):
    docs = odd_documents[1] if name == "odd" else no_documents
    docs = docs.withColumns({"stage_row": F.lit("x"), "place": F.lit("y")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert found.filter("stage_row is distinct from 'x' or place is distinct from 'y'").isEmpty()
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.isEmpty() == (name == "none")
