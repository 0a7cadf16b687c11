"""Debiased labels, repeated training, request checks and watching streams against NumPy and plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.functions.analytes import ANALYTES
from cellarlab.operators.linear import determined, moments_by
from cellarlab.plans import evaluation, examples, kernel, lab, leniency, models, panel, request_checks, retraining, serving
from cellarlab.sources.tables import SCHEMAS, Tables

TERMS = [*ANALYTES, "is_red"]


@pytest.fixture(scope="module")
def wines(spark, odd_dir):
    w = examples.labelled_examples(spark, odd_dir).toPandas()
    w["is_red"] = (w["color"] == "red").astype(float)
    return w


def fitted(train, features=TERMS):
    """Intercept and weights, or none if they aren't unique."""
    x = np.column_stack([np.ones(len(train)), train[features]])
    scaled = x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)
    if len(train) < 30 or np.linalg.matrix_rank(scaled, 1e-9) < x.shape[1]:
        return None
    return np.linalg.lstsq(x, train["quality"].to_numpy(), rcond=None)[0]


def mae(model, rows, features=TERMS):
    return None if model is None or not len(rows) else float(np.abs(model[0] + rows[features].to_numpy() @ model[1:] - rows["quality"]).mean())


def known(*values):
    """``values`` with -1 for those that are missing, so that they can be compared roughly."""
    return [-1 if x is None else x for x in values]


# ---------------------------------------------------------------- labels without leniency

def test_debiased_labels_equal_the_dense_solution(spark, odd_dir, tmp_path):
    tastings = Tables(spark, odd_dir).tastings
    labels = {r["sample_id"]: r for r in panel.quality_labels(spark, odd_dir).collect()}
    grades = [(r["sample_id"], r["taster_id"], r["grade"]) for r in panel.valid_grades(tastings).collect() if r["sample_id"] in labels]
    samples, tasters = sorted(labels), sorted({t for _, t, _ in grades})
    system = np.zeros((len(grades) + len(tasters), len(samples) + len(tasters)))
    for i, (s, t, _) in enumerate(grades):
        system[i, samples.index(s)] = system[i, len(samples) + tasters.index(t)] = 1
    system[len(grades):, len(samples):] = np.eye(len(tasters))
    want = np.linalg.lstsq(system, np.array([g for *_, g in grades] + [0.0] * len(tasters)), rcond=None)[0]

    got, biases = leniency.debias(tastings, f"{tmp_path}/work")
    rows = {r["sample_id"]: r for r in got.collect()}
    assert {i: (r["n_grades"], r["quality"]) for i, r in rows.items()} == {i: (r["n_grades"], r["quality"]) for i, r in labels.items()}
    np.testing.assert_allclose([rows[s]["adjusted_quality"] for s in samples], want[:len(samples)], atol=1e-9)
    written = {r["taster_id"]: r["bias"] for r in spark.read.parquet(f"{tmp_path}/work/biases").collect()}
    np.testing.assert_allclose([written[t] for t in tasters], want[len(samples):], atol=1e-9)
    assert biases.count() == len(tasters)


def test_debiased_labels_of_tasters_who_agree(spark, tmp_path):
    rows = [(i, i % 5, i % 4, 6, None, None) for i in range(20)]
    got, biases = leniency.debias(spark.createDataFrame(rows, SCHEMAS["tastings"]), f"{tmp_path}/same")
    assert {r["adjusted_quality"] for r in got.collect()} == {6.0} and {r["bias"] for r in biases.collect()} == {0.0}
    none, _ = leniency.debias(spark.createDataFrame([], SCHEMAS["tastings"]), f"{tmp_path}/none")
    assert none.collect() == []


# ---------------------------------------------------------------- training again and again

def test_monthly_retraining_equals_a_plain_loop(spark, odd_dir, wines, tmp_path):
    tasted = {r["sample_id"]: r["last_tasted_at"].date().replace(day=1) for r in panel.quality_labels(spark, odd_dir).collect()}
    months = wines["sample_id"].map(tasted)
    want, live = {}, None
    for month in sorted(set(months)):
        train, test = wines[months < month], wines[months == month]
        model = fitted(train)
        errors = mae(model, test), mae(live and live[1], test) if live else None
        promoted = errors[0] is not None and (errors[1] is None or errors[0] < errors[1])
        want[month] = (len(train), len(test), *errors, promoted, live and live[0])
        live = (month, list(model)) if promoted else live
        live = live and (live[0], np.array(live[1]))
    spark.conf.set("cellarlab.tracking.dir", f"{tmp_path}/runs")
    try:
        got = retraining.monthly_retraining(spark, odd_dir).collect()
    finally:
        spark.conf.unset("cellarlab.tracking.dir")
    assert {r["month"]: tuple(r)[1:3] + tuple(r)[5:] for r in got} == {m: w[:2] + w[4:] for m, w in want.items()}
    for r in got:
        assert known(r["mae_candidate"], r["mae_live"]) == pytest.approx(known(*want[r["month"]][2:4]), rel=1e-6)
    assert spark.read.parquet(f"{tmp_path}/runs/runs").count() == sum(w[2] is not None for w in want.values())
    assert spark.read.parquet(f"{tmp_path}/runs/registry_events").agg(F.max("version")).first()[0] == sum(w[4] for w in want.values()) > 1


def test_each_variety_has_its_own_model(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        w = examples.labelled_examples(spark, folder).toPandas()
        w["is_red"] = (w["color"] == "red").astype(float)
        names = {r["sample_id"]: (r["grape_variety"] or "").strip(" ").lower() for r in lab.upsert_sample_registry(spark, folder).collect()}
        variety, pooled = w["sample_id"].map(names), fitted(w[w["fold"] != 0])
        got = {r["grape_variety"]: r for r in retraining.fit_quality_by_variety(spark, folder).collect()}
        assert set(got) == set(variety) - {""}
        for name, r in got.items():
            train, test = w[(variety == name) & (w["fold"] != 0)], w[(variety == name) & (w["fold"] == 0)]
            assert (r["n_train"], r["n_holdout"]) == (len(train), len(test))
            own = mae(fitted(train, ANALYTES), test, ANALYTES)
            assert r["mae_own"] == (own if own is None else pytest.approx(own, rel=1e-6))
            if pooled is not None:
                assert r["mae_pooled"] == (pytest.approx(mae(pooled, test), rel=1e-6) if len(test) else None)


def test_groups_too_small_or_collinear_get_no_model(spark, tmp_path):
    random = np.random.default_rng(4)
    rows = []
    for group, n in (("few", 29), ("enough", 60), ("collinear", 60), ("constant", 60)):
        x = random.normal(size=(n, len(ANALYTES)))
        x[:, 1] = 2 * x[:, 0] + 1 if group == "collinear" else 7.3 if group == "constant" else x[:, 1]
        rows += [(group, *map(float, r), float(3 + r[0])) for r in x]
    frame = spark.createDataFrame(rows, ", ".join(["name string", *[f"{a} double" for a in ANALYTES], "quality double"]))
    got = retraining.fit_each(frame, "name").collect()
    assert [r["name"] for r in got] == ["enough"]
    assert [got[0][c] for c in retraining.COEFFICIENTS] == pytest.approx([3, 1, *[0] * (len(ANALYTES) - 1)], abs=1e-9)
    moments = moments_by(frame, ANALYTES, ["name"])
    assert {k[0]: determined(m, ANALYTES) for k, m in moments.items()} == {"few": True, "enough": True, "collinear": False, "constant": False}


def test_kernel_regression_is_near_the_exact_one(spark, odd_dir, wines, tmp_path):
    train, test = wines[wines["fold"] != 0], wines[wines["fold"] == 0]
    x, z = (((w[TERMS] - train[TERMS].mean()) / train[TERMS].std()).to_numpy() for w in (train, test))

    def near(a, b):
        return np.exp(-((a[:, None] - b[None]) ** 2).sum(axis=2) / 48)

    mean = train["quality"].mean()
    exact = mean + near(z, x) @ np.linalg.solve(near(x, x) + 0.001 * len(x) * np.eye(len(x)), train["quality"] - mean)
    spark.conf.set("cellarlab.tracking.dir", f"{tmp_path}/runs")
    try:
        got = kernel.fit_kernel_quality(spark, odd_dir).toPandas().set_index("sample_id").loc[test["sample_id"]]
    finally:
        spark.conf.unset("cellarlab.tracking.dir")
    assert (got["quality"].to_numpy() == test["quality"].to_numpy()).all()
    assert math.sqrt(((got["prediction"] - exact) ** 2).mean()) < 0.02
    assert os.listdir(f"{tmp_path}/runs/models/wine-quality-kernel") == ["1"]


def test_kernel_regression_follows_curves_however_rows_are_split(spark):
    random = np.random.default_rng(6)
    rows = [(i, *map(float, x), float(x[0] * x[1] + x[2] ** 2)) for i, x in enumerate(random.normal(size=(1500, 3)))]
    table = spark.createDataFrame(rows, "id int, a double, b double, c double, y double")
    features, scores = ["a", "b", "c"], []
    for parts in (1, 7):
        mean, weights = kernel.fit_series(table.where("id < 1000").repartition(parts), "y", features, width=6.0, penalty=1e-5)
        scores.append(kernel.score_series(table.where("id >= 1000"), mean, weights, features, width=6.0).orderBy("id").toPandas())
    np.testing.assert_allclose(scores[0]["prediction"], scores[1]["prediction"], atol=1e-6)
    x, y = np.array(rows)[:, 1:4], np.array(rows)[:, 4]
    line = np.linalg.lstsq(np.column_stack([np.ones(1000), x[:1000]]), y[:1000], rcond=None)[0]
    linear = np.abs(line[0] + x[1000:] @ line[1:] - y[1000:]).mean()
    assert np.abs(scores[0]["prediction"] - scores[0]["y"]).mean() < 0.3 * linear


def test_error_ranges_equal_numpy_with_the_same_weights(spark, odd_dir, wines):
    test = wines[wines["fold"] == 0]
    mean = wines.loc[wines["fold"] != 0, "quality"].mean()
    error = np.abs(fitted(wines[wines["fold"] != 0])[0] + test[TERMS].to_numpy() @ fitted(wines[wines["fold"] != 0])[1:] - test["quality"].to_numpy())
    gain = np.abs(test["quality"].to_numpy() - mean) - error
    steps = np.cumsum([math.exp(-1) / math.factorial(j) for j in range(20)])
    draws = np.array([[int(hashlib.md5(f"{r}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in test["sample_id"]] for r in range(1, 1001)])
    weights = np.searchsorted(steps, draws, "right")
    got = {r["color"]: tuple(r)[1:] for r in evaluation.holdout_error_ranges(spark, odd_dir).collect()}
    assert set(got) == {"red", "white", "all"}
    for color, values in got.items():
        of = np.ones(len(test), bool) if color == "all" else (test["color"] == color).to_numpy()
        w = weights[:, of][weights[:, of].sum(axis=1) > 0]
        want = [of.sum()]
        for v in (error[of], gain[of]):
            drawn = np.sort(w @ v / w.sum(axis=1))
            want += [v.mean(), drawn[math.ceil(len(w) / 40) - 1], drawn[math.ceil(39 * len(w) / 40) - 1]]
        assert values == pytest.approx(tuple(want), rel=1e-5)


# ---------------------------------------------------------------- requests and versions

def test_extrapolated_requests_and_units(spark, odd_dir, wines):
    train = wines.loc[wines["fold"] != 0, ANALYTES].to_numpy()
    inverse = np.linalg.inv(np.cov(train.T))

    def distance(x):
        return math.sqrt((x - train.mean(axis=0)) @ inverse @ (x - train.mean(axis=0)))

    farthest = max(map(distance, train))
    valid = serving.valid_instances(spark, odd_dir)
    want = {(r["request_id"], r["instance_index"]): d for r in valid.collect() if (d := distance(np.array([r[a] for a in ANALYTES]))) > farthest * (1 + 1e-9)}
    got = request_checks.extrapolated_requests(spark, odd_dir).collect()
    assert want and {(r["request_id"], r["instance_index"]): r["distance"] for r in got} == pytest.approx(want, rel=1e-6)
    assert all(r["max_training_distance"] == pytest.approx(farthest, rel=1e-6) for r in got)

    known = examples.labelled_examples(spark, odd_dir).where("fold <> 0")
    scaled = [df.withColumns({a: F.col(a) * 10.0 ** (i - 5) for i, a in enumerate(ANALYTES)}) for df in (valid, known)]
    assert {(r["request_id"], r["instance_index"]) for r in request_checks.extrapolated(*scaled).collect()} == set(want)
    assert request_checks.extrapolated(valid, known.withColumn("alcohol", F.col("ph") * 2)).count() == 0


def test_sent_values_are_compared_with_the_lab(spark, odd_dir):
    features = {r["sample_id"]: r for r in lab.wine_feature_table(spark, odd_dir).collect()}
    deviation = {a: np.std([r[a] for r in features.values() if r[a] is not None], ddof=1) for a in ANALYTES}
    clients = {r["request_id"]: r["client_id"] for r in Tables(spark, odd_dir).score_requests.collect()}
    pairs = defaultdict(list)
    for r in serving.validate_request_instances(spark, odd_dir).collect():
        for a in ANALYTES if r["sample_id"] in features else ():
            if r[a] is not None and features[r["sample_id"]][a] is not None:
                pairs[clients[r["request_id"]], a].append((r[a], features[r["sample_id"]][a]))
    got = {(r["client_id"], r["feature"]): tuple(r)[2:] for r in request_checks.training_serving_skew(spark, odd_dir).collect()}
    assert set(got) == set(pairs)
    for key, p in pairs.items():
        sent, known = np.array(p).T
        apart = np.abs(sent - known)
        assert got[key] == pytest.approx((len(p), sent.mean(), known.mean(), apart.mean(), (apart > deviation[key[1]]).mean()), rel=1e-9)


def test_challengers_are_judged_by_wine(spark, odd_dir):
    responses = {}
    for r in sorted(Tables(spark, odd_dir).served_predictions.collect(), key=lambda r: -r["response_id"]):
        if r["status_code"] == 200 and r["model_name"] in request_checks.REGRESSION_MODELS:
            responses[r["request_id"], r["traffic_role"]] = r
    quality = {r["sample_id"]: r["quality"] for r in panel.quality_labels(spark, odd_dir).collect()}
    errors = defaultdict(lambda: defaultdict(list))
    for r in serving.validate_request_instances(spark, odd_dir).collect():
        a, b = (responses.get((r["request_id"], role)) for role in ("primary", "shadow"))
        if a and b and r["sample_id"] in quality and None not in (a["model_version"], b["model_version"]):
            i = r["instance_index"]
            p = [dict(enumerate(x["predictions"] or [])).get(i) for x in (a, b)]
            if all(x is not None and math.isfinite(x) for x in p):
                errors[a["model_name"], a["model_version"], b["model_version"]][r["sample_id"]].append([abs(x - quality[r["sample_id"]]) for x in p])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in request_checks.challenger_promotion_test(spark, odd_dir).collect()}
    assert errors and set(got) == set(errors)
    for key, of in errors.items():
        means = np.array([np.mean(e, axis=0) for e in of.values()])
        gain = means[:, 0] - means[:, 1]
        error = gain.std(ddof=1) / math.sqrt(len(gain)) if len(gain) > 1 else None
        assert known(*got[key][:5]) == pytest.approx(known(len(gain), *means.mean(axis=0), gain.mean(), error), rel=1e-6, abs=1e-9)
        assert got[key][5] == (None if error is None else gain.mean() > 2 * error)


def test_pairs_take_the_first_successful_response_of_each_version(spark):
    rows = [(9, 1, 2, "primary", 200, [5.0, 6.0]), (3, 1, 1, "primary", 200, [4.0, None, 7.0]), (1, 1, 1, "primary", 500, None),
            (5, 1, 3, "shadow", 200, [4.5, 5.5]), (6, 2, 1, "primary", 200, [5.0]), (7, 3, 3, "shadow", 200, [5.0]),
            (10, None, 1, "primary", 200, [5.0]), (11, None, 3, "shadow", 200, [5.0]), (12, 4, 1, None, 200, [5.0]), (13, 4, 3, "shadow", 200, [5.0]),
            (14, 5, None, "primary", 200, [5.0]), (15, 5, 3, "shadow", 200, [6.0]), (16, 6, 1, "primary", 200, None), (17, 6, 3, "shadow", 200, [6.0])]
    served = spark.createDataFrame(rows, "response_id long, request_id long, model_version int, traffic_role string, status_code int, predictions array<double>")
    pairs = serving.paired_predictions(served.withColumns({"model_name": F.lit("wine-quality"), "served_at": F.lit(None).cast("timestamp")}))
    columns = ["request_id", "instance_index", "primary_version", "shadow_version", "primary", "shadow"]
    assert {tuple(r) for r in pairs.select(*columns).collect()} == {(1, 0, 1, 3, 4.0, 4.5), (5, 0, None, 3, 5.0, 6.0)}


# ---------------------------------------------------------------- watching streams

def in_files(table, folder, order, parts):
    """``table`` in the order of ``order``, cut into files."""
    rows = sorted(table.collect(), key=lambda r: r[order])
    for i in range(parts):
        part = rows[len(rows) * i // parts:len(rows) * (i + 1) // parts]
        table.sparkSession.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(folder)


def plain_alarms(hours, reference):
    out = []
    for model in sorted({h[0] for h in hours}):
        rows = sorted(h[1:] for h in hours if h[0] == model)
        first = [m for _, m in rows[:reference]]
        if len(first) < reference or not np.std(first):
            continue
        sums, since = {"up": 0.0, "down": 0.0}, {}
        for start, value in rows[reference:]:
            z = (value - np.mean(first)) / np.std(first, ddof=1)
            for name, sign in (("up", 1), ("down", -1)):
                since[name] = since[name] if sums[name] else start
                sums[name] = max(0.0, sums[name] + sign * z - 0.5)
            for name in ("up", "down"):
                if sums[name] > 5:
                    out.append((model, start, name, pytest.approx(sums[name]), since[name]))
                    sums = {"up": 0.0, "down": 0.0}
    return sorted(out, key=lambda x: x[:2])


def test_runs_and_versions_are_kept(spark, odd_dir, tmp_path):
    spark.conf.set("cellarlab.tracking.dir", f"{tmp_path}/runs")
    try:
        models.fit_linear_quality(spark, odd_dir)
        varieties = retraining.fit_quality_by_variety(spark, odd_dir).count()
    finally:
        spark.conf.unset("cellarlab.tracking.dir")
    logged = spark.read.parquet(f"{tmp_path}/runs/runs").collect()
    assert len({r["run_id"] for r in logged}) == len(logged) == varieties + 1
    assert {r["metric_key"] for r in spark.read.parquet(f"{tmp_path}/runs/run_metrics").collect()} >= {"mae", "rmse", "pooled_mae"}
    assert os.listdir(f"{tmp_path}/runs/models/quality-by-variety") and os.listdir(f"{tmp_path}/runs/models/wine-quality") == ["1"]
