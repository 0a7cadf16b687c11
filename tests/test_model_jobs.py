"""Training, evaluation, run history and scoring jobs against NumPy, pandas and plain Python.

The jobs run over tables with nulls, repeated rows and ties. What a job reads from an earlier job is
taken from that job's own result, which has a test of its own here.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.functions.analytes import ANALYTES
from cellarlab.operators import metrics
from cellarlab.plans import evaluation, examples, lab, models, panel, registry, runs, serving
from cellarlab.sources.tables import SCHEMAS, Tables

TERMS = [*ANALYTES, "is_red"]


def fold(key, k, seed):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % k


def least_squares(x, y):
    """Intercept and weights."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def by_key(rows, *key):
    out = {tuple(r[k] for k in key): r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def wines(spark, odd_dir):
    """Labelled examples with ``is_red`` and the predictions of least squares on the training folds."""
    w = examples.labelled_examples(spark, odd_dir).toPandas().sort_values("sample_id", ignore_index=True)
    w["is_red"] = (w["color"] == "red").astype(float)
    train = w[w["fold"] != 0]
    w["prediction"] = least_squares(train[TERMS], train["quality"]) @ np.column_stack([np.ones(len(w)), w[TERMS]]).T
    return w


def slices(holdout):
    return {"red": holdout[holdout["color"] == "red"], "white": holdout[holdout["color"] == "white"], "all": holdout}


# ---------------------------------------------------------------- prepared tables

def test_features_are_means_and_examples_are_complete(spark, odd_dir, wines):
    readings = lab.ingest_lab_readings(spark, odd_dir).toPandas()
    means = readings.pivot_table(index="sample_id", columns="analyte", values="value", aggfunc="mean").reindex(columns=ANALYTES)
    colors = {r["sample_id"]: r["color"] for r in lab.upsert_sample_registry(spark, odd_dir).collect()}
    means = means[means.index.isin(colors)]
    got = lab.wine_feature_table(spark, odd_dir).toPandas().set_index("sample_id").sort_index()
    np.testing.assert_allclose(got[ANALYTES].astype(float), means, rtol=1e-12)
    assert got["n_readings"].to_dict() == readings[readings["sample_id"].isin(colors)].groupby("sample_id").size().to_dict()

    labels = {r["sample_id"]: r["quality"] for r in panel.quality_labels(spark, odd_dir).collect()}
    complete = {i for i in means.dropna().index if colors[i] in ("red", "white")}
    assert {(r.sample_id, r.quality, r.fold) for r in wines.itertuples()} == {(i, labels[i], fold(i, 3, 42)) for i in complete & labels.keys()}
    assert {r["sample_id"] for r in examples.unlabelled_samples(spark, odd_dir).collect()} == complete - labels.keys()


def test_labels_are_medians_of_valid_grades(spark, odd_dir):
    grades = defaultdict(list)
    for r in Tables(spark, odd_dir).tastings.dropDuplicates(["tasting_id"]).collect():
        if r["grade"] is not None and 0 <= r["grade"] <= 10:
            grades[r["sample_id"]].append(r["grade"])
    got = {r["sample_id"]: (r["quality"], r["n_grades"], r["grade_min"], r["grade_max"]) for r in panel.quality_labels(spark, odd_dir).collect()}
    assert got == {i: (float(np.median(g)), len(g), min(g), max(g)) for i, g in grades.items() if len(g) >= 3}


def test_folds_depend_on_the_id_only(spark, odd_dir):
    got = lab.assign_sample_folds(spark, odd_dir).collect()
    ids = {r[0] for r in Tables(spark, odd_dir).wine_samples.select("sample_id").collect()}
    assert sorted(map(tuple, got)) == sorted((i, fold(i, 5, 42)) for i in ids)


def test_profile_distribution_and_z_scores(spark, odd_dir, wines):
    features = lab.wine_feature_table(spark, odd_dir).toPandas()
    got = by_key(examples.profile_wine_features(spark, odd_dir).collect(), "color", "feature")
    for color in ("red", "white", None):
        part = features[features["color"] == color] if color else features[~features["color"].isin(["red", "white"])]
        for f in ANALYTES if len(part) else ():
            r, v = got.pop((color, f)), part[f].dropna().astype(float)
            assert (r["n"], r["n_missing"]) == (len(part), len(part) - len(v))
            want = (v.min(), v.max(), v.mean(), v.std()) if len(v) > 1 else (*[v.iloc[0] if len(v) else None] * 3, None)
            assert (r["min"], r["max"], r["mean"], r["stddev"]) == pytest.approx(want)
    assert not got

    shares = {(r["color"], r["quality"]): (r["n"], r["share"]) for r in examples.quality_distribution(spark, odd_dir).collect()}
    sizes = Counter(wines["color"])
    assert shares == {k: (n, pytest.approx(n / sizes[k[0]])) for k, n in Counter(zip(wines["color"], wines["quality"], strict=True)).items()}

    scaled = examples.standardize_features(spark, odd_dir).toPandas().sort_values("sample_id")
    train = wines.loc[wines["fold"] != 0, ANALYTES]
    np.testing.assert_allclose(scaled[ANALYTES], (wines[ANALYTES] - train.mean()) / train.std(), atol=1e-8)


# ---------------------------------------------------------------- training

def test_linear_coefficients_are_least_squares(spark, odd_dir, wines):
    train = wines[wines["fold"] != 0]
    want = dict(zip(["intercept", *TERMS], least_squares(train[TERMS], train["quality"]), strict=True))
    got = models.fit_linear_quality(spark, odd_dir).collect()
    assert {r["term"]: r["coefficient"] for r in got} == pytest.approx(want, rel=1e-5) and {r["n_train"] for r in got} == {len(train)}


@pytest.mark.parametrize("job", [models.fit_good_wine_logistic, models.fit_good_wine_svm, models.fit_good_wine_mlp])
def test_classifiers_predict_the_holdout(spark, odd_dir, job):
    known = {r["sample_id"]: int(r["quality"] >= 7) for r in examples.labelled_examples(spark, odd_dir).where("fold = 0").collect()}
    got = job(spark, odd_dir).toPandas()
    assert len(got) == len(known) and dict(zip(got["sample_id"], got["good"], strict=True)) == known
    score, middle = (got["probability"], 0.5) if "probability" in got else (got["margin"], 0)
    assert ((score >= middle) == (got["predicted"] == 1)).all()
    good, other = score[got["good"] == 1], score[got["good"] == 0]
    assert np.mean(good.to_numpy()[:, None] > other.to_numpy()[None, :]) > 0.6


def test_forest_and_grades_predict_the_holdout(spark, small_dir):
    ex = examples.labelled_examples(spark, small_dir).toPandas()
    known, mean = ex[ex["fold"] == 0].set_index("sample_id")["quality"], ex.loc[ex["fold"] != 0, "quality"].mean()
    for job in (models.fit_quality_forest, models.fit_quality_gbt):
        got = job(spark, small_dir).toPandas().set_index("sample_id")
        assert got["quality"].to_dict() == known.to_dict() and got["prediction"].between(0, 10).all()
        if job is models.fit_quality_forest:
            assert ((got["prediction"] - got["quality"]) ** 2).mean() < ((known - mean) ** 2).mean()
    grades = models.multiclass_grade_classifier(spark, small_dir).collect()
    assert {r["sample_id"]: r["grade"] for r in grades} == {i: math.floor(q + 0.5) for i, q in known.items()}
    assert {r["predicted_grade"] for r in grades} <= {math.floor(q + 0.5) for q in ex.loc[ex["fold"] != 0, "quality"]}


def test_cross_validation_and_its_comparison(spark, odd_dir, wines):
    train = wines[wines["fold"] != 0]
    inner = train["sample_id"].map(lambda i: fold(i, 5, 43))
    want = {}
    for k in sorted(set(inner)):
        a, b = train[inner != k], train[inner == k]
        linear = np.column_stack([np.ones(len(b)), b[TERMS]]) @ least_squares(a[TERMS], a["quality"])
        for model, prediction in (("linear", linear), ("mean_baseline", a["quality"].mean())):
            e = prediction - b["quality"]
            want[model, 0, k] = len(a), len(b), e.abs().mean(), math.sqrt((e * e).mean())
    got = by_key(evaluation.cross_validate_quality(spark, odd_dir).collect(), "model", "repeat", "fold")
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert tuple(got[key])[3:] == pytest.approx(values, rel=1e-5)

    for r in evaluation.compare_with_baseline(spark, odd_dir).collect():
        at = {"mae": 2, "rmse": 3}[r["metric"]]
        d = np.array([want["linear", 0, k][at] - want["mean_baseline", 0, k][at] for k in sorted(set(inner))])
        error = d.std(ddof=1) / math.sqrt(len(d))
        assert tuple(r)[1:] == pytest.approx((len(d), d.mean(), error, d.mean() / error), rel=1e-4)


def test_ridge_penalties_are_ranked(spark, odd_dir, wines):
    train = wines[wines["fold"] != 0]
    inner = train["sample_id"].map(lambda i: fold(i, 3, 43))
    want = {}
    for penalty in (0, 0.01, 0.1, 1, 10):
        errors = []
        for k in range(3):
            a, b = train[inner != k], train[inner == k]
            z = (a[TERMS] - a[TERMS].mean()) / a[TERMS].std()
            weights = np.linalg.solve(z.T @ z / len(a) + penalty * np.eye(len(TERMS)), z.T @ a["quality"] / len(a))
            errors.append(np.abs(a["quality"].mean() + (b[TERMS] - a[TERMS].mean()) / a[TERMS].std() @ weights - b["quality"]).mean())
        want[penalty] = np.mean(errors)
    got = evaluation.tune_quality_model(spark, odd_dir).collect()
    assert {r["reg_param"]: r["mean_mae"] for r in got} == pytest.approx(want, rel=1e-5)
    assert [r["reg_param"] for r in sorted(got, key=lambda r: r["rank"])] == sorted(want, key=lambda p: (want[p], p))
    assert [r["rank"] for r in got if r["best"]] == [1]


def test_sensitivity_and_backward_selection(spark, odd_dir, wines):
    train, holdout = wines[wines["fold"] != 0], wines[wines["fold"] == 0]
    b, *w = least_squares(train[TERMS], train["quality"])
    weights = dict(zip(TERMS, w, strict=True))
    got = by_key(evaluation.feature_sensitivity(spark, odd_dir).collect(), "color", "feature", "level")
    for color, part in train.groupby("color"):
        means = part[TERMS].mean()
        levels = {f: np.linspace(part[f].min(), part[f].max(), 5) for f in ANALYTES}
        spread = {f: np.var(weights[f] * x) for f, x in levels.items()}
        for f, xs in levels.items():
            for level, x in enumerate(xs, start=1):
                prediction = b + sum(weights[g] * (x if g == f else means[g]) for g in TERMS)
                assert tuple(got.pop((color, f, level)))[3:] == pytest.approx((x, prediction, spread[f] / sum(spread.values())), rel=1e-4)
    assert not got

    current, want = list(ANALYTES), []
    while current:
        b, *w = least_squares(train[[*current, "is_red"]], train["quality"])
        error = np.abs(b + holdout[[*current, "is_red"]] @ w - holdout["quality"]).mean()
        least = min(current, key=lambda f: (np.var(w[current.index(f)] * np.linspace(train[f].min(), train[f].max(), 5)), f))
        want.append((len(want) + 1, len(current), current, pytest.approx(error, abs=2e-6), least if len(current) > 1 else None))
        current = [f for f in current if f != least]
    rounds = sorted(evaluation.backward_feature_selection(spark, odd_dir).collect(), key=lambda r: r["round"])
    assert [tuple(r)[:5] for r in rounds] == want
    assert [r["round"] for r in rounds if r["selected"]] == [min(rounds, key=lambda r: (r["holdout_mae"], r["n_features"]))["round"]]


# ---------------------------------------------------------------- evaluation

def test_errors_by_slice(spark, odd_dir, wines):
    got = by_key(evaluation.regression_metrics_by_slice(spark, odd_dir).collect(), "color")
    within = by_key(evaluation.rec_curve(spark, odd_dir).collect(), "color", "tolerance")
    areas = by_key(evaluation.good_wine_auc(spark, odd_dir).collect(), "color")
    for color, part in slices(wines[wines["fold"] == 0]).items():
        e, variance = part["prediction"] - part["quality"], part["quality"].var(ddof=0)
        want = len(part), 0, e.abs().mean(), math.sqrt((e * e).mean()), e.mean(), 1 - (e * e).mean() / variance if variance else None
        assert tuple(got[color,])[1:] == pytest.approx(want, rel=1e-4, abs=1e-7)
        for t in (0.25, 0.5, 1.0):
            assert tuple(within.pop((color, t)))[2:] == pytest.approx((len(part), (e.abs() <= t).mean()))
        score, good = part["prediction"].round(4).to_numpy(), (part["quality"] >= 7).to_numpy()
        a, b = score[good][:, None], score[~good][None, :]
        assert tuple(areas[color,])[1:] == pytest.approx((good.sum(), (~good).sum(), np.mean((a > b) + (a == b) / 2) if a.size and b.size else None), abs=1e-3)
    assert not within and len(got) == len(areas) == 3


def test_metrics_of_ties_and_missing_values(spark):
    rows = [("a", 7.0, 6.0), ("a", 5.0, 6.0), ("a", 8.0, 6.0), ("a", 5.0, math.nan), ("a", None, 5.0), ("b", 4.0, 4.0), ("b", 4.0, 4.5)]
    df = spark.createDataFrame(rows, "color string, quality double, prediction double")
    got = by_key(metrics.regression_metrics(df, ["color"]).collect(), "color")
    assert tuple(got["a",])[1:] == pytest.approx((3, 2, 4 / 3, math.sqrt(2), -2 / 3, 1 - 2 / (14 / 9)))
    assert tuple(got["b",])[1:] == pytest.approx((2, 0, 0.25, math.sqrt(0.125), 0.25, None))
    ranked = metrics.auc(df.where("quality is not null and not isnan(prediction)"), ["color"], F.col("quality") >= 7, F.col("prediction"))
    assert {tuple(r) for r in ranked.collect()} == {("a", 2, 1, 0.5), ("b", 0, 2, None)}


def test_confusion_and_what_follows_from_it(spark, odd_dir, wines):
    cells = defaultdict(Counter)
    for r in wines[wines["fold"] == 0].itertuples():
        actual = math.floor(r.quality + 0.5)
        cells[r.color][actual, actual if abs(r.prediction - r.quality) <= 0.5 else math.floor(r.prediction + 0.5)] += 1
    got = evaluation.grade_confusion_matrix(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == {(c, *k, n) for c, cell in cells.items() for k, n in cell.items()}

    per_grade = by_key(evaluation.grade_class_metrics(spark, odd_dir).collect(), "color", "grade")
    agreement = by_key(evaluation.grade_agreement(spark, odd_dir).collect(), "color")
    for color, cell in cells.items():
        rows, columns, n = Counter(), Counter(), sum(cell.values())
        for (a, p), k in cell.items():
            rows[a] += k
            columns[p] += k
        for grade in rows.keys() | columns.keys():
            right = cell[grade, grade]
            precision, recall = right / columns[grade] if columns[grade] else None, right / rows[grade] if rows[grade] else None
            f1 = 2 * precision * recall / (precision + recall) if precision and recall else None
            assert tuple(per_grade.pop((color, grade)))[2:] == pytest.approx((rows[grade], precision, recall, f1))
        observed, chance = sum(cell[g, g] for g in rows) / n, sum(rows[g] * columns[g] for g in rows) / n**2
        assert tuple(agreement[color,])[1:] == pytest.approx((n, observed, (observed - chance) / (1 - chance) if chance != 1 else None))
    assert not per_grade


# ---------------------------------------------------------------- run and version history

def test_run_summaries_and_ranks(spark, odd_dir):
    rows = {tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r): r for r in Tables(spark, odd_dir).run_metrics.collect()}
    series = defaultdict(list)
    for r in rows.values():
        series[r["run_id"], r["metric_key"]].append(r)
    want = {}
    for key, logged in series.items():
        finite = [(r["step"], r["logged_at"], r["value"]) for r in logged if r["value"] is not None and math.isfinite(r["value"])]
        values = [v for *_, v in finite]
        want[key] = (len(finite), len(logged) - len(finite), *((max(finite)[2], max(finite)[0], min(values), max(values)) if finite else [None] * 4))
    assert {(r[0], r[1]): tuple(r)[2:] for r in runs.summarize_run_metrics(spark, odd_dir).collect()} == want

    groups = defaultdict(list)
    for r in Tables(spark, odd_dir).runs.collect():
        latest = want.get((r["run_id"], "mae"), [None] * 3)[2]
        if r["status"] == "FINISHED" and r["lifecycle_stage"] == "active" and latest is not None:
            groups[r["experiment_id"]].append((latest, r["run_id"], r["run_name"]))
    for down in (False, True):
        best = {(e, k, i, name, v) for e, g in groups.items()
                for k, (v, i, name) in enumerate(sorted(g, key=lambda x: (-x[0] if down else x[0], x[1]))[:3], start=1)}
        assert {tuple(r) for r in runs.rank_runs(spark, odd_dir, ascending=not down).collect()} == best


def test_stage_intervals(spark, odd_dir):
    events = sorted(Tables(spark, odd_dir).registry_events.collect(), key=lambda e: (e["event_time"], e["event_id"]))
    want = set()
    for i, e in enumerate(events):
        if (stage := e["to_stage"]) in ("Staging", "Production"):
            ends = [x["event_time"] for x in events[i + 1:] if x["model_name"] == e["model_name"]
                    and (x["to_stage"] == stage or x["from_stage"] == stage and x["version"] == e["version"])]
            if not ends or ends[0] > e["event_time"]:
                want.add((e["event_id"], e["model_name"], stage, e["version"], e["event_time"], ends[0] if ends else None))
    assert {tuple(r) for r in registry.stage_intervals(spark, odd_dir).collect()} == want


# ---------------------------------------------------------------- scoring

def test_requests_are_checked_against_the_signature(spark, tmp_path):
    full = {f.replace("_", " ") if i % 2 else f.upper(): i + 0.5 for i, f in enumerate(ANALYTES)} | {"sample_id": 9, "other": [1]}
    rest = list(full)[2:]
    bodies = {  # made-up request bodies
        1: json.dumps({"instances": [full, {k: str(v) for k, v in full.items() if k != "other"}]}),
        2: json.dumps({"dataframe_split": {"columns": rest, "data": [[full[k] for k in rest]]}}),
        3: json.dumps({"inputs": [full | {"FIXED_ACIDITY": math.nan}]}), 4: '{"inputs": [{"ph"', 5: "", 6: json.dumps({"rows": [full]}),
        7: json.dumps({"inputs": []}), 8: json.dumps({"dataframe_records": [full | {"FIXED_ACIDITY": None}]})}
    at = dt.datetime(2024, 5, 1)
    rows = [(i, 1, "m", at, at, "application/json", body) for i, body in bodies.items()]
    second = ["high" if i == 3 else "" if i == 10 else "2" for i in range(len(ANALYTES))]
    rows += [(9, 1, "m", at, at, "text/csv; charset=utf-8", "\n".join(map(",".join, [ANALYTES, second, ["1"] * len(ANALYTES)]))), rows[0]]
    spark.createDataFrame(rows, SCHEMAS["score_requests"]).write.parquet(f"{tmp_path}/score_requests.parquet")
    checked = serving.validate_request_instances(spark, str(tmp_path))
    got = {(r["request_id"], r["instance_index"]): r["reasons"] for r in checked.collect()}
    broken = ["body:unparseable"]
    assert got == {
        (1, 0): [], (1, 1): [], (2, 0): sorted(f"{f}:missing" for f in ANALYTES[:2]), (3, 0): ["fixed_acidity:not_finite"], (4, None): broken,
        (5, None): broken, (6, None): broken, (8, 0): ["fixed_acidity:null"],
        (9, 0): [f"{ANALYTES[10]}:null", f"{ANALYTES[3]}:type"], (9, 1): []}
    good = checked.where("request_id = 1 and instance_index = 1").first()
    assert [good[f] for f in ANALYTES] == [i + 0.5 for i in range(len(ANALYTES))] and good["sample_id"] == 9
    serving.write_validated(checked, f"{tmp_path}/valid", f"{tmp_path}/rejected")
    assert [spark.read.parquet(f"{tmp_path}/{x}").count() for x in ("valid", "rejected")] == [3, 7]


def test_batch_scores_are_tagged_and_replaced_by_date(spark, odd_dir, wines, tmp_path):
    train = wines[wines["fold"] != 0]
    b, *w = least_squares(train[TERMS], train["quality"])
    scores = serving.batch_score_unlabelled(spark, odd_dir, "2024-08-01 12:00:00")
    new = examples.unlabelled_samples(spark, odd_dir).toPandas()
    new["is_red"] = (new["color"] == "red").astype(float)
    got = scores.collect()
    assert {r["sample_id"]: r["prediction"] for r in got} == pytest.approx(dict(zip(new["sample_id"], b + new[TERMS] @ w, strict=True)), rel=1e-5)
    live = registry.current_stage_versions(spark, odd_dir, "2024-08-01 12:00:00").where("model_name = 'wine-quality' and stage = 'Production'").collect()
    assert {r["model_version"] for r in got} == ({live[0]["version"]} if live else {None})
    target = f"{tmp_path}/scores"
    for part in (scores, scores.withColumn("scored_at", F.lit("2024-08-02").cast("timestamp")), scores.limit(1)):
        serving.write_scores(part, target)
    counts = {str(r["scored_date"]): r["count"] for r in spark.read.parquet(target).groupBy("scored_date").count().collect()}
    assert counts == {"2024-08-01": 1, "2024-08-02": len(got)}
