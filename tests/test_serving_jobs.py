"""Streams, version history, scoring and storage against independent computations."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cellarlab.functions.analytes import ANALYTES
from cellarlab.operators.medians import ranked_values
from cellarlab.plans.lab import merge_delivery_batch
from cellarlab.plans.registry import intervals_from_events
from cellarlab.plans.serving import score_instances_by_live_version, score_python_model, valid_instances
from cellarlab.sources.tables import SCHEMAS
from cellarlab.sources.tracking import register_version


def _at(hour):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_reentry_and_rollback_keep_a_live_version(spark):
    rows = [(1, "m", 1, "None", "Production", _at(0)), (2, "m", 1, "Production", "Production", _at(1)),
            (3, "m", 2, "None", "Production", _at(2)), (4, "m", 1, "Production", "Archived", _at(2)), (5, "m", 1, "Archived", "Production", _at(3))]
    events = spark.createDataFrame(rows, "event_id long, model_name string, version int, from_stage string, to_stage string, event_time timestamp")
    hours = {r["entry_event_id"]: (r["version"], r["f"], r["t"]) for r in intervals_from_events(events).select(
        "*", F.hour("valid_from").alias("f"), F.hour("valid_to").alias("t")).collect()}
    assert hours == {1: (1, 0, 1), 2: (1, 1, 2), 3: (2, 2, 3), 5: (1, 3, None)}


def test_version_without_coefficients_is_null(spark):
    row = (7, 0, "m", _at(1), *[1.0] * len(ANALYTES))
    instance = spark.createDataFrame([row, (8, 0, "m", _at(5), *row[4:])], "request_id long, instance_index int, model_name string, received_at timestamp, " + ", ".join(f"{a} double" for a in ANALYTES))
    intervals = spark.createDataFrame([("m", "Production", 1, _at(0), _at(4)), ("m", "Production", 2, _at(4), None)], "model_name string, stage string, version int, valid_from timestamp, valid_to timestamp")
    weights = spark.createDataFrame([("m", 1, t, 1.0) for t in ["intercept", *ANALYTES]], "model_name string, version int, term string, coefficient double")
    got = {r["request_id"]: (r["model_version"], r["prediction"]) for r in score_instances_by_live_version(instance, intervals, weights).collect()}
    assert got == {7: (1, 12.0), 8: (None, None)}


def test_python_model_equals_formula(spark, odd_dir):
    weights = [0.01 * i for i in range(len(ANALYTES))]
    want = {(r["request_id"], r["instance_index"]): 1 / (1 + math.exp(-(-0.5 + sum(w * r[a] for w, a in zip(weights, ANALYTES, strict=True)))))
            for r in valid_instances(spark, odd_dir).where("model_name = 'good-wine-classifier'").collect()}
    got = score_python_model(spark, odd_dir, (-0.5, weights)).collect()
    assert want and {(r["request_id"], r["instance_index"]) for r in got} == set(want)
    for r in got:
        assert r["probability"] == pytest.approx(want[r["request_id"], r["instance_index"]]) and r["label"] == (r["probability"] >= 0.5)


def test_ranks_are_exact_in_one_large_group(spark):
    values = [(i * 7919) % 3001 / 7 for i in range(6000)] + [5.0] * 500
    rows = [("a", v) for v in values] + [("b", 1.0), ("b", None), (None, 2.0)]
    got = {(r["g"], r["v"]): (r["_cum"], r["_n"]) for r in ranked_values(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    ordered = sorted(values)
    assert got == {("a", v): (i + 1, len(values)) for i, v in enumerate(ordered)} | {("b", 1.0): (1, 1), (None, 2.0): (1, 1)}


def test_registries_go_on_in_a_store_named_by_uri(spark, odd_dir, tmp_path):
    deliveries = spark.read.schema(SCHEMAS["wine_samples"]).parquet(os.path.join(odd_dir, "wine_samples.parquet"))
    root, old = f"file://{tmp_path}/deliveries", F.pmod(F.col("sample_id"), F.lit(2)) == 0
    merge_delivery_batch(spark, root, deliveries.where(old))
    once = merge_delivery_batch(spark, root, deliveries.where(~old)).collect()
    again = merge_delivery_batch(spark, root, deliveries).collect()
    assert sorted(map(str, once)) == sorted(map(str, again)) and len(once) == deliveries.select("sample_id").distinct().count()
    assert [register_version(spark, f"file://{tmp_path}/runs", "m", "r") for _ in range(3)] == [1, 2, 3]
