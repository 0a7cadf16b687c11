"""Global row numbers over a distributed sort, and per-group top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def global_row_number(df: DataFrame, order: list[str], alias: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the total order ``order`` (which must be unique).

    The rows are range-partitioned on ``order`` (a sampled, balanced split), tagged
    with their range, and checkpointed so every branch sees the same split.  Each
    range is numbered on its own and shifted by the sizes of the ranges before it,
    which come from a count per range (one small row per partition).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = tagged.groupBy("_range").agg(F.count("*").alias("_size"))
    w_off = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range partition: bounded by the partition count, not by the data
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(w_off), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_range").orderBy(*order)
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        alias, F.row_number().over(w) + F.col("_offset"))
    return numbered.drop("_range", "_offset")


def top_k(df: DataFrame, by: list[str], order: list, k: int, alias: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``by`` group under ``order`` (row_number, so ties need a final key)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w).cast("int")).where(F.col(alias) <= k)
