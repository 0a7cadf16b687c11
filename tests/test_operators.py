"""Operators checked against brute-force Python over small rows built here."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from cellarlab.operators.intervals import join_containing_interval
from cellarlab.operators.medians import group_median, median_of_counts
from cellarlab.operators.ranking import global_row_number, top_k
from cellarlab.operators.sessions import sessionize


def test_group_median_matches_statistics(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("a", 2.0), ("b", 5.0), ("b", None), ("b", 7.0),
            ("c", None), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in group_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got == want


def test_median_of_counts_even_and_odd(spark):
    df = spark.createDataFrame([(1, [(6, 2), (4, 1)]), (2, [(5, 1), (7, 1)]), (3, [(3, 1)])],
                               "id int, h array<struct<v:int,c:bigint>>")
    got = {r["id"]: r["m"] for r in df.select("id", median_of_counts(F.col("h")).alias("m")).collect()}
    assert got == {1: 6.0, 2: 6.0, 3: 3.0}


def _ts(minutes: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_sessionize_matches_brute_force_across_buckets(spark):
    # minutes chosen so sessions span hour and day boundaries; key 2 has one row
    events = [(1, m) for m in (0, 10, 55, 61, 140, 141, 200, 231)] + [(2, 5)] + [(3, m) for m in (0, 30, 60, 90)]
    df = spark.createDataFrame([(k, _ts(m), i) for i, (k, m) in enumerate(events)], "k int, ts timestamp, id int")
    got = {r["id"]: r["session_no"] for r in sessionize(df, "k", "ts", 30 * 60, tiebreak="id").collect()}
    want = {}
    for k in {e[0] for e in events}:
        rows = sorted((m, i) for i, (kk, m) in enumerate(events) if kk == k)
        s, prev = 0, None
        for m, i in rows:
            if prev is None or m - prev > 30:
                s += 1
            want[i] = s
            prev = m
    assert got == want


def _interval_case(spark):
    iv = spark.createDataFrame([
        ("m", 1, _ts(0), _ts(60)), ("m", 2, _ts(60), _ts(3000)), ("m", 1, _ts(3000), None),
        ("n", 7, _ts(100), _ts(200))], "name string, version int, valid_from timestamp, valid_to timestamp")
    ev = spark.createDataFrame([(i, k, _ts(m)) for i, (k, m) in enumerate(
        [("m", -5), ("m", 0), ("m", 59), ("m", 60), ("m", 2999), ("m", 3000), ("m", 9000), ("n", 150),
         ("n", 200), ("x", 10)])], "id int, endpoint string, at timestamp")
    want = {0: None, 1: 1, 2: 1, 3: 2, 4: 2, 5: 1, 6: 1, 7: 7, 8: None, 9: None}
    return iv, ev, want


def test_interval_join_broadcast_path(spark):
    iv, ev, want = _interval_case(spark)
    j = join_containing_interval(ev, iv, "endpoint", "name", "at")
    assert {r["id"]: r["version"] for r in j.collect()} == want


def test_interval_join_day_bucketed_path(spark):
    iv, ev, want = _interval_case(spark)
    j = join_containing_interval(ev, iv, "endpoint", "name", "at", broadcast_limit=0)
    rows = j.collect()
    assert len(rows) == len(want)
    assert {r["id"]: r["version"] for r in rows} == want


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    out = global_row_number(df, ["v"], partitions=7).collect()
    assert sorted((r["position"], r["v"]) for r in out) == [(i + 1, i) for i in range(5000)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 9, 2), ("a", 5, 3), ("b", 1, 4)], "g string, s int, id int")
    got = sorted((r["g"], r["id"], r["rank"]) for r in top_k(df, ["g"], [F.desc("s"), "id"], 2).collect())
    assert got == [("a", 2, 1), ("a", 3, 2), ("b", 4, 1)]
