"""What is computed for a row is computed once, however many columns and filters use it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarlab.operators.medians import values_at_ranks
from cellarlab.plans.lab import curated_readings, feature_table, registry_from_deliveries
from cellarlab.plans.request_checks import challenger_promotion_test
from cellarlab.plans.request_examples import point_in_time_examples
from cellarlab.plans.serving import feature_drift_psi, request_instances
from cellarlab.plans.styles import approx_similar_wines
from cellarlab.sources.tables import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_readings_are_classified_once_for_all_features(spark):
    readings, samples = (spark.createDataFrame([], SCHEMAS[t]) for t in ("lab_readings", "wine_samples"))
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = _plan(feature_table(curated_readings(readings), registry_from_deliveries(samples)))
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert plan.count("unknown_unit") == 1


def test_a_filter_on_valid_instances_does_not_repeat_their_checks(spark):
    requests = spark.range(3).select(F.col("id").alias("request_id"), F.lit("application/json").alias("content_type"), F.col("id").cast("string").alias("payload"))
    assert _plan(request_instances(requests).where("valid")).count(":not_finite") == 1


def test_drift_parses_requests_once(spark, odd_dir):
    assert _plan(feature_drift_psi(spark, odd_dir)).count("] parquet") == 1


def test_copies_of_requests_are_dropped_without_their_bodies(spark, odd_dir):
    assert "first(payload" not in _plan(point_in_time_examples(spark, odd_dir))


def test_only_requests_answered_by_both_versions_are_parsed(spark, odd_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        parsed, joined = _plan(challenger_promotion_test(spark, odd_dir)).split("Join LeftSemi")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "text/csv" in parsed and "text/csv" not in joined


def test_similar_wines_are_searched_in_kept_tables(spark, odd_dir):
    assert "] parquet" not in _plan(approx_similar_wines(spark, odd_dir))  # else the readings are ingested once for each use


@pytest.mark.parametrize("size", [1, 7, 1000, 4321])
def test_values_at_ranks_of_few_groups_are_a_local_table(spark, size):
    df = spark.range(size).select(F.when(F.col("id") % 3 > 0, F.lit("a")).alias("g"), (F.col("id") * 7919 % 1009 / 4).alias("v"))
    got = values_at_ranks(df, ["g"], "v", [lambda n: F.lit(1), lambda n: F.ceil(n / 2), lambda n: n])
    assert "Join" not in _plan(got) and "Aggregate" not in _plan(got)
    want = {}
    for i in range(size):
        want.setdefault("a" if i % 3 else None, []).append(i * 7919 % 1009 / 4)
    assert {r["g"]: tuple(r)[1:] for r in got.collect()} == {g: (len(v), min(v), sorted(v)[-(-len(v) // 2) - 1], max(v)) for g, v in want.items()}
