"""Registry history, text files, neighbours by region and explained predictions against plain computations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.functions.analytes import ANALYTES
from cellarlab.plans import examples, lab, styles
from cellarlab.sources.tables import SCHEMAS, Tables
from cellarlab.sources.text_files import OPTIONS, load_text_files


def _history(deliveries):
    by_sample = defaultdict(dict)
    for d in deliveries:
        color = (d["color"] or "").strip(" ").lower()
        by_sample[d["sample_id"]][d["updated_at"]] = {
            **{a: d[a] for a in lab.ATTRIBUTES}, "color": color if color in ("red", "white") else None, "vintage": d["vintage"] or None}
    out = set()
    for sample, states in by_sample.items():
        kept, before = [], None
        for at in sorted(states):
            if before is None or states[at] != before:
                changed = [] if before is None else sorted(a for a in states[at] if states[at][a] != before[a])
                kept.append((at, states[at], changed))
            before = states[at]
        ends = [k[0] for k in kept[1:]] + [None]
        out |= {(sample, at, end, *s.values(), tuple(changed)) for (at, s, changed), end in zip(kept, ends, strict=True)}
    return out


def test_history_is_the_same_for_any_order_of_batches(spark, odd_dir, tmp_path):
    deliveries = Tables(spark, odd_dir).wine_samples
    want = _history(deliveries.collect())
    as_set = lambda df: {(*r[:-1], tuple(r[-1])) for r in df.collect()}
    assert as_set(lab.sample_registry_history(spark, odd_dir)) == want
    roots = f"file://{tmp_path}/deliveries", f"file://{tmp_path}/history"
    late = F.dayofmonth("updated_at") % 2 == 0
    for part in (deliveries.where(~late), deliveries.where(late), deliveries.where(~late)):
        merged = lab.merge_history_batch(spark, *roots, part)
    assert as_set(merged) == want
    current = {r["sample_id"]: tuple(r[a] for a in lab.ATTRIBUTES) for r in lab.upsert_sample_registry(spark, odd_dir).collect()}
    assert current == {r[0]: r[3:9] for r in want if r[2] is None}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_keep_values_and_set_misfits_aside(spark, tmp_path, file_format):
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    texts = [None, "", " outer ", 'a "quoted", one', "back\\slash\\", '\\"', "line\nbreak\r\nend", "é 😀", "null", '""', "#x"]
    rows = [(i, 7, "red", t, 2020, t, t, at, at, "f") for i, t in enumerate(texts)]
    source, schema = f"file://{tmp_path}/{file_format}", SCHEMAS["wine_samples"]
    good = spark.createDataFrame(rows, schema)
    good.write.format(file_format).options(**OPTIONS[file_format]).save(source)
    good.limit(1).withColumn("vintage", F.lit("n/a")).write.format(file_format).options(**OPTIONS[file_format]).mode("append").save(source)
    accepted, rejected = load_text_files(spark, source, file_format, schema, f"file://{tmp_path}/loaded")
    assert accepted.columns == schema.names and sorted(map(tuple, accepted.collect())) == sorted(map(tuple, good.collect()))
    assert ["n/a" in r[0] for r in rejected.collect()] == [True]
    with pytest.raises(ValueError):
        load_text_files(spark, source, file_format, None, f"file://{tmp_path}/other")


def test_region_neighbors_equal_brute_force(spark):
    random = np.random.default_rng(4)
    wines = [(i, ("red", "white")[i % 2], *map(float, random.integers(0, 3, len(ANALYTES))), float(i % 9)) for i in range(120)]
    df = spark.createDataFrame(wines, "sample_id long, color string, " + ", ".join(f"{a} double" for a in ANALYTES) + ", quality double")
    wineries = [(1, " Alta", "x"), (2, "alta ", "x"), (3, "Alta", "y"), (4, None, "x"), (5, "  ", "x")]
    registry = spark.createDataFrame([(i, i % 7 or None) for i in range(120)], "sample_id long, winery_id long")
    places = styles.wine_places(registry, spark.createDataFrame(wineries, "winery_id long, region string, country string"))
    got = styles.neighbors_by_region(df.where("sample_id < 40").drop("quality"), df.where("sample_id >= 40"), places).collect()
    place = {w: (c, r.strip().lower()) for w, r, c in wineries if r and r.strip()}
    want = set()
    for q in wines[:40]:
        near = sorted((math.dist(q[2:-1], r[2:-1]), r[0], r[-1]) for r in wines[40:] if r[1] == q[1] and q[0] % 7 in place and place.get(r[0] % 7) == place[q[0] % 7])
        want |= {(q[0], k + 1, i, round(d, 9), y, *place[q[0] % 7], q[0] % 7, i % 7) for k, (d, i, y) in enumerate(near[:5])}
    assert {(*r[:3], round(r[3], 9), *r[4:]) for r in got} == want and want


def test_clusters_are_refilled(spark):
    points = np.repeat(np.arange(5.0), [50, 1, 1, 1, 1])
    df = spark.createDataFrame([(i, *[float(x)] * len(ANALYTES)) for i, x in enumerate(points)], "sample_id long, " + ", ".join(f"{a} double" for a in ANALYTES))
    centers = styles.lloyd_centers(df, [[0.0] * len(ANALYTES)] * 5)
    assert sorted(c[0] for c in centers) == [0, 1, 2, 3, 4]
    assert len(styles.lloyd_centers(df.where("sample_id < 50"), [[0.0] * len(ANALYTES)] * 3)) == 3


def test_writers_keep_versions(spark, small_dir, tmp_path):
    made = examples.Lab(spark, small_dir)
    for _ in range(2):
        features = lab.write_feature_table(made.features, f"file://{tmp_path}/features")
        labelled = examples.write_examples(made.examples, f"file://{tmp_path}/examples")
    assert features.endswith("version=000002") and spark.read.parquet(features).count() == made.features.count()
    assert spark.read.parquet(labelled).select(made.examples.columns).exceptAll(made.examples).isEmpty()


def test_instrument_load_and_orphans_equal_plain_counts(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    readings = {r["reading_id"]: r for r in tables.lab_readings.collect()}.values()
    control = {r["sample_id"] for r in lab.upsert_sample_registry(spark, odd_dir).collect() if r["lot_code"] == lab.QC_LOT}
    known, load, orphans = {r["sample_id"] for r in tables.wine_samples.collect()}, defaultdict(list), defaultdict(list)
    for r in readings:
        load[r["instrument_id"], r["measured_at"] and r["measured_at"].date()].append(r)
        if r["sample_id"] not in known:
            orphans[r["sample_id"]].append(r["measured_at"])
    want = {(*k, len(v), sum((r["status"] or "").strip().lower() == "void" for r in v), sum(r["sample_id"] in control for r in v) / len(v)) for k, v in load.items()}
    assert {tuple(r) for r in lab.instrument_daily_load(spark, odd_dir).collect()} == want
    assert {tuple(r) for r in lab.orphan_readings(spark, odd_dir).collect()} == {(i, len(at), min(at), max(at)) for i, at in orphans.items()}
