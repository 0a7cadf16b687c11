"""Summaries of wines, readings, requests and runs against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellarlab.functions.analytes import ANALYTES
from cellarlab.plans import evaluation, examples, lab, panel, runs, serving
from cellarlab.sources.tables import Tables


def monday(at):
    day = dt.datetime(at.year, at.month, at.day)
    return day - dt.timedelta(days=day.weekday())


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def same(rows, keys, values, expected):
    """Whether ``rows`` hold exactly the keys of ``expected``, each once, with its values."""
    got = {tuple(r[k] for k in keys): [r[v] for v in values] for r in rows}
    assert len(rows) == len(got) > 0 and got.keys() == expected.keys()
    for key, row in got.items():
        assert row == [e if e is None or isinstance(e, (str, dt.datetime)) else pytest.approx(e) for e in expected[key]], key


@pytest.fixture(scope="module")
def registry(spark, odd_dir):
    return {r["sample_id"]: r for r in lab.upsert_sample_registry(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def wines(spark, odd_dir):
    return examples.labelled_examples(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def readings(spark, odd_dir):
    return list({r["reading_id"]: r for r in Tables(spark, odd_dir).lab_readings.collect()}.values())


def test_quality_by_vintage(spark, odd_dir, registry, wines):
    qualities = grouped(((w["color"], registry[w["sample_id"]]["vintage"]), w["quality"]) for w in wines)
    expected = {(color, vintage): [len(q), np.mean(q), np.mean(sum((qualities.get((color, vintage - i), []) for i in range(3)), []))]
                for (color, vintage), q in list(qualities.items()) if vintage is not None}
    same(examples.vintage_quality_trend(spark, odd_dir).collect(), ["color", "vintage"], ["n", "mean_quality", "trailing_mean"], expected)


def test_quality_by_region(spark, odd_dir, registry, wines):
    wineries = {r["winery_id"]: r for r in Tables(spark, odd_dir).wineries.collect()}
    found = []
    for w in wines:
        winery = wineries.get(registry[w["sample_id"]]["winery_id"])
        if winery:
            country, region = winery["country"], winery["region"] and winery["region"].strip(" ").lower()
            found += [(key, w["quality"]) for key in [(3, country, region, w["color"]), (2, country, None, w["color"]), (1, country, None, None), (0, None, None, None)]]
    expected = {key: [len(q), np.mean(q)] for key, q in grouped(found).items()}
    same(examples.region_color_rollup(spark, odd_dir).collect(), ["level", "country", "region", "color"], ["n", "mean_quality"], expected)


def test_orphan_readings(spark, odd_dir, readings):
    known = {r["sample_id"] for r in Tables(spark, odd_dir).wine_samples.collect()}
    orphans = grouped(((r["sample_id"],), r["measured_at"]) for r in readings if r["sample_id"] not in known)
    same(lab.orphan_readings(spark, odd_dir).collect(), ["sample_id"], ["n_readings", "first_measured_at", "last_measured_at"],
         {key: [len(at), min(at), max(at)] for key, at in orphans.items()})


def test_late_exports(spark, odd_dir, readings):
    delays = grouped(((r["instrument_id"], monday(r["exported_at"])), (r["exported_at"] - r["measured_at"]).total_seconds() / 3600) for r in readings)
    same(lab.late_exports(spark, odd_dir).collect(), ["instrument_id", "week_start"], ["n_readings", "n_late", "share_late", "max_delay_hours"],
         {key: [len(d), sum(x > 24 for x in d), np.mean([x > 24 for x in d]), max(d)] for key, d in delays.items()})


def test_taster_bias(spark, odd_dir):
    quality = {r["sample_id"]: r["quality"] for r in panel.quality_labels(spark, odd_dir).collect()}
    tastings = {r["tasting_id"]: r for r in Tables(spark, odd_dir).tastings.collect()}.values()
    off = grouped(((r["taster_id"],), r["grade"] - quality[r["sample_id"]]) for r in tastings
                  if r["grade"] is not None and 0 <= r["grade"] <= 10 and r["sample_id"] in quality)
    same(panel.taster_bias(spark, odd_dir).collect(), ["taster_id"], ["n", "mean_deviation", "mean_abs_deviation"],
         {key: [len(d), np.mean(d), np.mean(np.abs(d))] for key, d in off.items()})


def test_monthly_submissions(spark, odd_dir, registry):
    counts = Counter((r["winery_id"], r["first_received_at"].date().replace(day=1)) for r in registry.values())
    expected = {(winery, month): [n, sum(c for (w, m), c in counts.items() if w == winery and m <= month)] for (winery, month), n in counts.items()}
    same(lab.winery_monthly_submissions(spark, odd_dir).collect(), ["winery_id", "month"], ["n_samples", "running_total"], expected)


def test_busiest_clients(spark, odd_dir):
    requests = {r["request_id"]: r for r in Tables(spark, odd_dir).score_requests.collect()}.values()
    days = {day: Counter(clients) for day, clients in grouped((r["received_at"].date(), r["client_id"]) for r in requests).items()}
    expected = {(day, rank): [client, n, n / clients.total()] for day, clients in days.items()
                for rank, (client, n) in enumerate(sorted(clients.items(), key=lambda c: (-c[1], c[0]))[:5], 1)}
    same(serving.top_clients_daily(spark, odd_dir).collect(), ["day", "rank"], ["client_id", "n_requests", "share"], expected)


def test_weekly_outcomes(spark, odd_dir):
    weeks = grouped(((r["experiment_id"], monday(r["start_time"])), r) for r in Tables(spark, odd_dir).runs.collect())
    expected = {}
    for key, rows in weeks.items():
        minutes = [(r["end_time"] - r["start_time"]).total_seconds() / 60 for r in rows if r["end_time"]]
        failed = [r["status"] in ("FAILED", "KILLED") for r in rows]
        expected[key] = [len(rows), sum(failed), np.mean(failed), float(np.median(minutes)) if minutes else None]
    same(runs.weekly_run_outcomes(spark, odd_dir).collect(), ["experiment_id", "week_start"], ["n_runs", "n_failed", "share_failed", "median_minutes"], expected)


@pytest.fixture(scope="module")
def holdout(spark, odd_dir, wines):
    """Error of the least-squares model, and of the training mean, for each wine held out."""
    def terms(rows):
        return np.array([[1.0, *[w[a] for a in ANALYTES], w["color"] == "red"] for w in rows], dtype=float)

    train, test = [w for w in wines if w["fold"] != 0], [w for w in wines if w["fold"] == 0]
    quality = np.array([w["quality"] for w in train])
    weights = np.linalg.lstsq(terms(train), quality, rcond=None)[0]
    return [(w, p - w["quality"], quality.mean() - w["quality"]) for w, p in zip(test, terms(test) @ weights, strict=True)]


def test_holdout_errors_by_color(spark, odd_dir, holdout):
    slices = grouped(((color,), errors) for w, *errors in holdout for color in (w["color"], "all"))
    expected = {key: [len(e), *np.abs(e).mean(axis=0)] for key, e in slices.items()}
    rows = evaluation.holdout_mae_by_color(spark, odd_dir).collect()
    assert {r["color"] for r in rows} == {c for c, in expected} and len(rows) == len(expected) > 0
    for r in rows:
        assert [r["n"], r["mae"], r["baseline_mae"]] == pytest.approx(expected[r["color"],], abs=2e-6)


def test_residuals_by_vintage(spark, odd_dir, registry, holdout):
    vintages = grouped(((w["color"], registry[w["sample_id"]]["vintage"]), error) for w, error, _ in holdout)
    same(evaluation.residuals_by_vintage(spark, odd_dir).collect(), ["color", "vintage"], ["n", "mean_residual", "share_large"],
         {key: [len(e), np.mean(e), np.mean(np.abs(e) > 1)] for key, e in vintages.items()})


def test_wineries(spark, odd_dir, registry, wines):
    wineries = {r["winery_id"]: r for r in Tables(spark, odd_dir).wineries.collect()}
    qualities = grouped(((registry[w["sample_id"]]["winery_id"],), w["quality"]) for w in wines)
    same(examples.winery_quality_summary(spark, odd_dir).collect(), ["winery_id"], ["winery_name", "country", "n_samples", "mean_quality", "share_good"],
         {(i,): [wineries[i]["winery_name"], wineries[i]["country"], len(q), np.mean(q), np.mean(np.array(q) >= 7)] for (i,), q in qualities.items() if i in wineries})


def test_replicates(spark, odd_dir):
    values = grouped(((r["sample_id"], r["analyte"]), r["value"]) for r in lab.ingest_lab_readings(spark, odd_dir).collect())
    expected = {key: [len(v), np.mean(v), np.ptp(v), np.ptp(v) / np.mean(v)] for key, v in values.items()
                if len(v) > 1 and np.mean(v) > 0 and np.ptp(v) / np.mean(v) > 0.05}
    same(lab.replicate_disagreement(spark, odd_dir).collect(), ["sample_id", "analyte"], ["n", "mean", "spread", "relative_spread"], expected)


def test_training_curves(spark, odd_dir):
    kept = {}
    for r in Tables(spark, odd_dir).run_metrics.where("metric_key = 'train_loss'").collect():
        if r["value"] is not None and np.isfinite(r["value"]):
            at = r["run_id"], r["step"]
            kept[at] = max(kept.get(at, (r["logged_at"], r["value"])), (r["logged_at"], r["value"]))
    expected = {(run, step): [value, np.mean([kept[run, s][1] for s in range(step - 4, step + 1) if (run, s) in kept])] for (run, step), (_, value) in kept.items()}
    same(runs.smoothed_training_curves(spark, odd_dir).collect(), ["run_id", "step"], ["value", "moving_avg"], expected)
