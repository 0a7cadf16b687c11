"""Gap-based sessionization that stays balanced when one key holds a large share of rows.

Rows are windowed per (key, time bucket) rather than per key, so a hot caller is
spread over many tasks.  The previous timestamp of a bucket's first row and the
session numbers of earlier buckets come from a per-(key, bucket) summary table,
which has one row per active bucket instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket: str = "hour", tiebreak: str | None = None) -> DataFrame:
    """``df`` with ``session_no``: per ``key``, a new session starts after a gap over ``gap_seconds``."""
    order = [ts] + ([tiebreak] if tiebreak else [])
    b = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    inb = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_prev", F.lag(ts).over(inb))
    summary = b.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"), F.min(ts).alias("_first"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(per_key))
    b = b.join(summary.select(key, "_bucket", "_prev_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = prev.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > gap_seconds * 1_000_000)
    b = b.withColumn("_start", starts.cast("int"))
    counts = b.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n_starts"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n_starts").over(before), F.lit(0))).select(key, "_bucket", "_offset")
    b = b.join(offsets, [key, "_bucket"])
    run = inb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("session_no", F.col("_offset") + F.sum("_start").over(run))
    return b.drop("_bucket", "_prev", "_prev_last", "_start", "_offset")
