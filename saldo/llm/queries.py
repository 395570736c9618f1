"""Corpus jobs over a folder of Parquet tables, each over the whole table that it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.binary_packing import pack_by_length
from saldo.llm.exact_dedup import LOWER, UPPER, exact_duplicates
from saldo.llm.hash_manifest import folded, hash_manifest, row_digest, siblings
from saldo.llm.jaccard_join import similar_documents
from saldo.llm.language_crf import detect_languages, train_language_model
from saldo.llm.license_scan import license_notices
from saldo.llm.private_data import KINDS, personal_data
from saldo.llm.shared_search import search_documents
from saldo.llm.source_mix import mix_sources
from saldo.llm.token_codes import read_token_files, write_token_files
from saldo.llm.token_counts import token_counts
from saldo.llm.tokenizing import tokenizer_file
from saldo.llm.url_filter import judge_urls, labelled_urls, train_url_model
from saldo.llm.vector_search import nearest_vectors
from saldo.session import new_workdir

# Which sites to leave out or in, whatever the model says: verdict, host and path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept from training, to measure the language model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = detect_languages(docs, train_language_model(docs.filter(~held_out())))
    return found.withColumn("held_out", held_out())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files written."""
    path = new_workdir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(_table(spark, folder, "documents"), every_digest=True)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of up to 4096 tokens, with their ids' checksums."""
    pieces = pack_by_length(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% or more of their runs of four words, directly or through others."""
    return similar_documents(_table(spark, folder, "documents"), width=4, percent=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to keep, by the rules and the model for the rest."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, train_url_model(labelled_urls(spark)))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with sources weighted 1, 2, 3 in turn takes of every document."""
    return mix_sources(_table(spark, folder, "documents"))[0]


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_notices(_table(spark, folder, "documents"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A proof of membership for every document, tried on rows of which a third had their texts lower-cased."""
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    text = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    found = hash_manifest(docs, columns, also={"claimed": row_digest([*map(F.col, columns[:-1]), text])})
    root = found.withColumn("folded_root", folded(F.col("path"), F.col("claimed")))
    return root.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans as text."""
    strict = F.filter("spans", lambda span: span["strict"])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
