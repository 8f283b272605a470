"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, keep_known_languages

COPIED = " ".join(f"copied{k}" for k in range(40))
OTHER = " ".join(f"other{k}" for k in range(40))
ITEM = " ".join(f"item{k}" for k in range(12))


def test_one_copy_stays_whatever_the_ids(spark):
    for ids in ((None, None, None), (1, 1, 1), (1, None, 2)):
        docs = spark.createDataFrame([*((i, COPIED) for i in ids), (ids[0], OTHER), (None, None)], "doc_id long, text string")
        kept = drop_near_duplicates(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text or "" for r in kept.collect()) == ["", COPIED, OTHER]


def test_only_leaking_rows_are_dropped(spark, tmp_path):
    spark.createDataFrame([(8, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"x {ITEM}"), (None, OTHER), (1, ITEM), (1, COPIED)], "doc_id long, text string")
    assert sorted(r.text for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [COPIED, OTHER]


def test_each_text_is_judged_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = keep_known_languages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
