"""Model registry history: stage intervals, audits, consistency and production lineage.

Events are ordered by (event_time, event_id).  Windows partition by model (and
stage or version); the registry log is a small reference table, one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from ..session import use_utc
from ..sources.tables import Tables
from .runs import metric_summary

STAGES = ["Staging", "Production"]
DEFAULT_INSTANT = "2024-12-31 00:00:00"
DEFAULT_END = "2025-01-01 00:00:00"


def intervals_from_events(events: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of each entry into Staging or Production.

    An entry ends at the first later event of the same model that enters the same
    stage (any version) or moves this version out of it; the last one stays open.
    """
    enters = events.where(F.col("to_stage").isin(STAGES)).select(
        "model_name", F.col("to_stage").alias("stage"), "version", "event_time", "event_id", F.lit(True).alias("_enter"))
    exits = events.where(F.col("from_stage").isin(STAGES)).select(
        "model_name", F.col("from_stage").alias("stage"), "version", "event_time", "event_id", F.lit(False).alias("_enter"))
    marks = enters.unionByName(exits)
    order = ["event_time", "event_id", "_enter"]  # an event that moves a version within a stage first ends its old interval
    by_stage = Window.partitionBy("model_name", "stage").orderBy(*order)
    by_version = Window.partitionBy("model_name", "stage", "version").orderBy(*order)
    next_enter = F.min(F.when(F.col("_enter"), F.col("event_time"))).over(by_stage.rowsBetween(1, Window.unboundedFollowing))
    next_exit = F.min(F.when(~F.col("_enter"), F.col("event_time"))).over(by_version.rowsBetween(1, Window.unboundedFollowing))
    m = marks.select("*", next_enter.alias("_ne"), next_exit.alias("_nx")).where(F.col("_enter"))
    valid_to = F.least(F.col("_ne"), F.col("_nx"))
    out = m.select(F.col("event_id").alias("entry_event_id"), "model_name", "stage", "version",
                   F.col("event_time").alias("valid_from"), valid_to.alias("valid_to"))
    return out.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def live_at(intervals: DataFrame, instant: Column) -> DataFrame:
    return intervals.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to"))))


def stage_intervals(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return intervals_from_events(Tables(spark, base).registry_events)


def current_stage_versions(spark: SparkSession, base: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    use_utc(spark)
    iv = intervals_from_events(Tables(spark, base).registry_events)
    return live_at(iv, F.lit(instant).cast("timestamp")).select("model_name", "stage", "version", "valid_from")


def registry_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    ev = Tables(spark, base).registry_events
    w = Window.partitionBy("model_name", "version").orderBy("event_time", "event_id")
    stage_after = F.when(F.col("event_type") == "created", F.lit("None")).otherwise(F.col("to_stage"))
    s = ev.withColumn("_after", stage_after)
    created_before = F.coalesce(F.max((F.col("event_type") == "created").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) == 1
    s = s.select("*", F.lag("_after").over(w).alias("expected_from"), created_before.alias("_created"))
    bad = (~F.col("_created")) | ~F.col("from_stage").eqNullSafe(F.col("expected_from"))
    return s.where((F.col("event_type") == "stage_transition") & bad).select(
        "event_id", "model_name", "version", "from_stage", "expected_from")
