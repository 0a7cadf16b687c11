"""Stable placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import shared_folder

SHARDS = 256
SLOTS = 65_537


def lookup_table(shards: int = SHARDS, slots: int = SLOTS) -> list[int]:
    """The shard of every slot.

    Each shard has its own permutation of the slots, an offset and a stride in a table of prime
    size. The shards take turns, each claiming the first free slot in its order, so shares differ
    by one slot at most, and adding or removing a shard moves few slots besides its own.
    """
    if not 0 < shards <= slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime of at least the number of shards")
    wish, stride = [], []
    for shard in range(shards):
        digest = hashlib.sha256(str(shard).encode()).digest()
        wish.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(1 + int.from_bytes(digest[8:16], "big") % max(1, slots - 1))
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % shards
        while table[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + stride[shard]) % slots
        table[wish[shard]] = shard
    return table


def _slots_frame(spark: SparkSession, table: list[int]) -> DataFrame:
    listed = F.split(F.lit(",".join(map(str, table))), ",")
    return spark.range(1).select(F.posexplode(listed).alias("__slot", "__shard")).select(
        "__slot", F.col("__shard").cast("int").alias("__shard"))


def place(df: DataFrame, *keys: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``, which replace columns of those names.

    A row's slot is the hash of its key columns; null keys hash like any value, so every row is
    placed, and equal keys share a shard. Only the lookup table travels, and it has ``slots`` rows
    whatever the size of ``df``. Key columns should tell rows apart: one key stays in one shard.
    """
    table = _slots_frame(df.sparkSession, lookup_table(shards, slots))
    hashed = df.withColumn("__slot", F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).cast("int"))
    placed = hashed.join(F.broadcast(table), "__slot")
    return placed.withColumn("slot", F.col("__slot")).withColumn("shard", F.col("__shard")).drop("__slot", "__shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int | None = None, spread: Column | None = None) -> None:
    """Write placed rows as Parquet, one folder per shard.

    By default a shard gets as many files as its data needs: Spark splits what is larger than its advisory
    partition size over several tasks, so no task grows with a shard. ``files_per_shard`` sets the most
    files instead; then ``spread`` deals a shard's rows over them, by default by the hash of all columns.
    """
    if files_per_shard is None:
        dealt = placed.hint("rebalance", F.col("shard"))
    else:
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in placed.columns]) if spread is None else spread
        count = placed.sparkSession.conf.get("spark.sql.shuffle.partitions")
        dealt = placed.withColumn("__file", F.pmod(spread, F.lit(files_per_shard))).repartition(int(count), "shard", "__file").drop("__file")
    dealt.write.partitionBy("shard").parquet(path)


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its slot and shard, read from the shards that this writes to the shared folder."""
    placed = place(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(placed.columns)
