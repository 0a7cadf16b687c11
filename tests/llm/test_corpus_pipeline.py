"""Stages of the corpus pipeline on rows whose ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

A, B, C = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")


def kept(spark, stage, rows, data_dir=""):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_copies_are_dropped_by_row(spark):
    rows = [(5, A), (5, B), (9, A), (9, A), (None, A), (None, C), (None, C)]
    assert kept(spark, corpus_pipeline.drop_copies, rows) == sorted([(9, A), (5, B), (None, C)], key=str)


def test_near_copies_are_dropped_by_row(spark):
    rows = [(5, A), (5, B), (3, A + " more"), (3, A + " more"), (None, A + " still"), (None, C), (None, C + " more")]
    got = kept(spark, corpus_pipeline.drop_near_copies, rows)
    assert len(got) == 3 and {(3, A + " more"), (5, B)} < set(got)


def test_contaminated_rows_are_dropped_by_row(spark, tmp_path):
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert kept(spark, corpus_pipeline.drop_contaminated, [(5, A), (5, B), (None, "x " + A), (None, C)], str(tmp_path)) == sorted([(5, B), (None, C)], key=str)
