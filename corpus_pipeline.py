"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with all their
columns; the last returns their pieces. Every row is decided on by itself, also if its id repeats or is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm import decontaminate, exact_dedup, near_dedup, pieces, toxicity
from cellarlab.llm.common import staged


KEY = "__row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs``, written once with a key of its own for every row, as ids can repeat or be missing."""
    return staged(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")


def _texts(keyed: DataFrame) -> DataFrame:
    """The texts with their keys as ids."""
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key isn't in ``dropped``, which is staged so that the planner knows its size."""
    return keyed.join(staged(dropped.select(KEY), "dropped-rows"), KEY, "left_anti").drop(KEY)


def _one_of_each(keyed: DataFrame, groups: DataFrame, stays: Column) -> DataFrame:
    """The rows outside of ``groups``, which has a key and a group in each row, and the row that ``stays`` of each group."""
    members = staged(groups.toDF(KEY, "group").join(keyed.select(KEY, "doc_id"), KEY), "group-members")
    kept = members.groupBy("group").agg(stays.alias("stays")).select(f"stays.{KEY}")
    return _without(keyed, members.join(kept, KEY, "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    return toxicity.drop_toxic(docs, *toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    keyed = _keyed(docs)
    copies = exact_dedup.exact_duplicates(_texts(keyed)).where("group_size > 1").select("doc_id", "keep_id")
    return _one_of_each(keyed, copies, F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", KEY)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id."""
    keyed = _keyed(docs)
    linked = near_dedup.near_duplicates(_texts(keyed)).where("n_links > 0").select("doc_id", "class_id")
    return _one_of_each(keyed, linked, F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", KEY)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    return _without(keyed, decontaminate.find_contamination(_texts(keyed), items).where("contaminated").withColumnRenamed("doc_id", KEY))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Ids of the pieces of each document."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
