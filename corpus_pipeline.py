"""Prepare a table of documents for training: from raw texts to packed sequences.

Each stage is a function of (spark, docs, folder) that works on all that the stage before it kept.  All but the last
return the columns of `docs`.  Every row is judged on its own, also where rows share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.binary_packing import pack_by_length
from saldo.llm.exact_dedup import exact_duplicates
from saldo.llm.jaccard_join import similar_documents
from saldo.llm.language_crf import in_known_languages, train_language_model
from saldo.llm.source_mix import mix_sources
from saldo.llm.storage import discard, written
from saldo.llm.tokenizing import tokenizer_file
from saldo.session import new_workdir

# A text whose words' languages are less certain on average is taken for noise.  Prose in one or several known
# languages lies above 0.9, and random letters mostly below 0.8.
LEAST_CERTAINTY = 0.8


def _placed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column for each row's place in the files that they are read from, and its name.

    The place is the same whenever the files are read, so rows can be told apart without a copy of their texts.
    Documents that do not come from files are written first.
    """
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        return _placed(written(docs, "documents"))
    place = "place"
    while place in docs.columns:
        place += "_"
    return docs.withColumn(place, F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))), place


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose words belong to no language that the model knows.

    Mixed languages stay.  Without labels to learn from, every document with letters does.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    return in_known_languages(docs, model, LEAST_CERTAINTY)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts, that with the largest doc_id."""
    placed, place = _placed(docs)
    named = placed.select(F.struct("doc_id", F.col(place).alias("place")).alias("doc_id"), "text")
    kept = exact_duplicates(named).filter("kept").select(F.col("doc_id.place").alias(place))
    return placed.join(kept, place, "left_semi").drop(place)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its runs of words, that with the smallest doc_id."""
    placed, place = _placed(docs)
    nameless = F.isnull("doc_id").alias("nameless")
    named = placed.select(F.struct(nameless, "doc_id", F.col(place).alias("place")).alias("doc_id"), "text")
    kept = similar_documents(named).filter("doc_id = component_id").select(F.col("doc_id.place").alias(place))
    return placed.join(kept, place, "left_semi").drop(place)


def weigh_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of the words.

    A document appears as often as the mixture takes its first word.
    """
    placed, place = _placed(docs)
    taken = mix_sources(placed, row=place)[0].filter("passes > 0")
    times = taken.select(place, F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))).alias("time"))
    return placed.join(times, place).select(*[placed[name] for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and cut them into sequences of binary length."""
    return pack_by_length(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("equal texts", drop_equal_texts),
    ("near copies", drop_near_copies),
    ("source weights", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next begins.

    What a stage has written goes once the next one's result stands.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES:
        path = new_workdir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        if before:
            discard(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
