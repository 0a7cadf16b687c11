"""Exact duplicates by a persistent digest index."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ascii_lower, shared_folder, staged

BUCKETS = 64


class DigestIndex:
    """A Parquet table of text digests, bucketed and sorted by digest, that grows with each batch.

    ``location`` is a folder that all executors share. A later session that opens the same folder
    with the same number of buckets goes on where the last one ended. Batches must not be added
    at the same time.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'")

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Decide on every row of a batch and append its new texts to the index.

        Texts are equal if they are identical after lower-casing A-Z; null counts as empty. A text
        that the index already has is dropped in favour of the document stored with it; of new equal
        texts the one with the largest id stays. Rows that repeat an id and its text share its
        decision. Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row for each row of
        ``docs``; ``group_size`` counts the rows of this batch with that text.
        """
        rows = docs.select(
            F.col(f"`{id_column}`").cast("long").alias("doc_id"),
            F.unhex(F.sha2(ascii_lower(F.col(f"`{text_column}`")).cast("binary"), 256)).alias("digest"))
        batch = staged(rows.groupBy("digest").agg(
            F.max("doc_id").alias("largest_id"), F.count(F.lit(1)).alias("group_size")), "digests")
        self._append(batch.join(self.spark.table(self.table), "digest", "left_anti"))
        decided = batch.join(self.spark.table(self.table), "digest").select("digest", "keep_id", "group_size")
        return rows.join(decided, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    def _append(self, new: DataFrame) -> None:
        (new.select("digest", F.col("largest_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Decisions for all rows of ``docs`` as the first batch of an index of its own."""
    spark = docs.sparkSession
    return DigestIndex(spark, f"{shared_folder(spark)}/digest-index-{uuid.uuid4().hex}").add(docs)


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it stays and which document stands for its text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
