"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, pii
from ledgerline.llm.decontamination import benchmark_passages
from ledgerline.llm.embedding_dedup import near_duplicate_vectors
from ledgerline.llm.html_text import extract_main_text
from ledgerline.llm.language_id import hash_fold, identify_language, language_prototypes
from ledgerline.llm.lm_scoring import score_documents
from ledgerline.llm.minhash_dedup import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.url_filter import judge_urls

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = hash_fold("doc_id", 4) == 2
    prototypes = language_prototypes(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats, and a digest of those kept."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that applies to every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it lies."""
    found = pii.find_personal_data(_table(spark, folder, "documents")).select("doc_id", "base_spans", "spans")

    def count(rank: int):
        return F.size(F.filter("base_spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.BASE_KINDS)],
        F.sha2(pii.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and the item."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    held_out = hash_fold("doc_id", 7) == 2
    found = score_documents(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    encoded = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    return byte_pairs.decode(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
