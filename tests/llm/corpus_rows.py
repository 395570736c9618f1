"""Small tables of made-up documents, with odd rows, that the corpus tests share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row string, slot string, size string, node string, part string, component string, digest string, best string, passes string"
)
SYLLABLES = {"en": "the and ing tion er wh ou ly", "de": "sch ung keit ein zu ge ich der", "es": "ción ado que os ar mente ía el"}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    """Invented words of one language's syllables."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def odd_rows(count: int = 60, seed: int = 1) -> list[tuple]:
    """(doc_id, text, lang, source): prose, copies, near copies, and null, empty, blank, long and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, sentence(rng, lang, rng.randint(1, 80)).capitalize() + ".", lang, f"site{i % 4}"))
    base = sentence(rng, "en", 120).split()
    for i in range(12):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"word{rng.randrange(9)}"
        rows.append((100 + i, " ".join(words), "en", "site0"))
    rows += [(200, rows[0][1].upper(), "en", None), (201, rows[0][1], None, "site1"), (202, None, "en", "site1"), (203, "", None, None)]
    rows += [(204, " \n\t ", "de", "site2"), (205, "7 + 8 = 15 !!", "en", "site2"), (206, "É é ß", "es", "site3"), (207, "a", "en", "site3")]
    rows += [(208, sentence(rng, "de", 9000), "de", "site0"), (None, "no id here", "en", "site1"), rows[3], rows[3]]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table whose other columns bear names that operators use themselves."""
    full = [(*row, len(row[1] or ""), *["x"] * 9) for row in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
