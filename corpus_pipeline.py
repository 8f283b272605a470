"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the stage before it kept, as a written
table, so a lost executor or a failed stage costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import pii
from ledgerline.llm.decontamination import benchmark_passages
from ledgerline.llm.language_id import UNDETERMINED, identify_language, language_prototypes
from ledgerline.llm.minhash_dedup import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: Documents less like every language than this are noise; short texts score low but stay above it.
LEAST_LIKENESS = 0.05


#: Tells rows apart while a stage decides on them, as ids may be missing or repeated.
ROW = "_row"


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, written so that every later read sees the same keys."""
    return write_snapshot(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{run_dir(spark, 'keyed_documents')}/rows")


def _without(spark: SparkSession, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose rows are not listed; a short list is written first, so that Spark sees its size."""
    listed = write_snapshot(rows.select(ROW).distinct(), f"{run_dir(spark, 'dropped_documents')}/rows")
    return docs.join(listed, ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, and fill in missing languages."""
    judged = identify_language(docs, language_prototypes(docs))
    kept = judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LIKENESS))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = _with_row_keys(spark, docs)
    return _without(spark, docs, near_duplicates(docs, id_col=ROW).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs, benchmark = _with_row_keys(spark, docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(spark, docs, benchmark_passages(docs, benchmark, id_col=ROW))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = pii.find_personal_data(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    clean = found.withColumn("text", pii.redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, folder), f"{target}/{name}")
    return docs
