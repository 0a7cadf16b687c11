"""Drift of predictions and served features, and the control sample's chart, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from cellarlab.functions.analytes import ANALYTES
from cellarlab.operators.sizes import broadcast_if_small
from cellarlab.plans import examples, lab, serving
from cellarlab.sources.tables import Tables

NONE = -999.0


def sd(values):
    return float(np.std(values, ddof=1)) if len(values) > 1 else None


def monday(at):
    day = dt.datetime(at.year, at.month, at.day)
    return day - dt.timedelta(days=day.weekday())


def known(*values):
    return [NONE if v is None else float(v) for v in values]


def test_prediction_drift(spark, odd_dir):
    served = defaultdict(list)
    for r in Tables(spark, odd_dir).served_predictions.where("status_code = 200 AND traffic_role = 'primary' AND model_version IS NOT NULL").collect():
        served[r["model_name"], r["model_version"]] += [(r["served_at"], p) for p in r["predictions"] or []]
    expected = {}
    for version, values in served.items():
        if values:
            start = min(at for at, _ in values)
            reference = [p for at, p in values if at < start + dt.timedelta(days=7) and p is not None]
            for day in {at.date() for at, _ in values}:
                today = [p for at, p in values if at.date() == day]
                given = [p for p in today if p is not None]
                mean = np.mean(given) if given else None
                expected[*version, day] = known(len(today), mean, sd(given), (mean - np.mean(reference)) / sd(reference) if given and sd(reference) else None)
    rows = serving.prediction_drift_daily(spark, odd_dir).where("model_version IS NOT NULL").collect()
    got = {(r["model_name"], r["model_version"], r["day"]): known(r["n"], r["mean"], r["stddev"], r["z_shift"]) for r in rows}
    assert got.keys() == expected.keys() and len(rows) == len(got) > 0
    for key, values in got.items():
        assert values == pytest.approx(expected[key], abs=1e-9), key


def test_control_chart(spark, odd_dir):
    control = {r["sample_id"] for r in lab.upsert_sample_registry(spark, odd_dir).where("lot_code = 'QC-CONTROL-A'").collect()}
    readings = [r for r in lab.ingest_lab_readings(spark, odd_dir).collect() if r["sample_id"] in control]
    weeks, base = defaultdict(list), defaultdict(list)
    for r in readings:
        weeks[r["analyte"], monday(r["measured_at"])].append(r["value"])
        if dt.datetime(2023, 1, 1) <= r["measured_at"] < dt.datetime(2023, 4, 1):
            base[r["analyte"]].append(r["value"])
    rows = lab.control_sample_chart(spark, odd_dir).collect()
    assert {(r["analyte"], r["week_start"]) for r in rows} == set(weeks) and len(rows) == len(weeks)
    for r in rows:
        values, before = weeks[r["analyte"], r["week_start"]], base[r["analyte"]]
        z = (np.mean(values) - np.mean(before)) / (sd(before) / math.sqrt(len(values))) if before and sd(before) else None
        assert known(r["n"], r["mean"], r["z"]) == pytest.approx(known(len(values), np.mean(values), z))
        assert r["out_of_control"] == (None if z is None else abs(z) > 3)


def test_feature_drift(spark, odd_dir):
    train = examples.labelled_examples(spark, odd_dir).where("fold <> 0").toPandas()
    served = defaultdict(list)
    arrived = {r["request_id"]: r["received_at"] for r in Tables(spark, odd_dir).score_requests.collect()}
    for r in serving.validate_request_instances(spark, odd_dir).where("valid").collect():
        served[monday(arrived[r["request_id"]])].append(r)
    got = {(r["feature"], r["week_start"]): (r["n_served"], r["psi"]) for r in serving.feature_drift_psi(spark, odd_dir).collect()}
    assert set(got) == {(a, week) for a in ANALYTES for week in served} and got
    for (feature, week), row in got.items():
        values = np.sort(train[feature])
        edges = [values[math.ceil(j * len(values) / 10) - 1] for j in range(1, 10)]

        def shares(rows, edges=edges):
            counts = np.bincount(np.searchsorted(edges, rows, side="left"), minlength=10) / len(rows)
            return np.where(counts == 0, 0.0001, counts)

        s, r = shares([x[feature] for x in served[week]]), shares(values)
        assert row == pytest.approx((len(served[week]), np.sum((s - r) * np.log(s / r))))


def test_only_small_tables_are_broadcast(spark):
    hinted = [broadcast_if_small(spark.range(n), 10)._jdf.queryExecution().logical().toString() for n in (10, 11)]
    assert ["broadcast" in plan for plan in hinted] == [True, False]
