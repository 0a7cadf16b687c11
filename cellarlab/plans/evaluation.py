"""Holdout evaluation, cross-validation, tuning, sensitivity and feature selection.

Linear fits use per-fold moments (one aggregate for all folds), then a single
scoring pass joins each row to its fold's coefficients: a table of
``repeats x folds x models`` rows, small by construction and broadcast.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..functions.hashing import hash_fold, hash_unit
from ..operators import metrics as M
from ..operators.linear import Moments, merge, moments_by, ols
from ..operators.medians import values_at_ranks
from ..operators.ranking import global_row_number
from ..sources.tracking import log_run, tracking_dir
from .examples import Lab
from .models import TERMS, LinearModel, fit_ols, holdout_scores, linear_quality_model, with_is_red


def _holdout(spark: SparkSession, base: str) -> tuple[Lab, DataFrame]:
    lab = Lab(spark, base)
    return lab, holdout_scores(lab.examples)


def holdout_mae_by_color(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    ex = lab.examples
    model = linear_quality_model(ex)
    h = M.with_all_slice(holdout_scores(ex, model))
    return h.groupBy("color").agg(
        F.count("*").alias("n"),
        F.round(F.avg(F.abs(F.col("quality") - F.col("prediction"))), 6).alias("mae"),
        F.round(F.avg(F.abs(F.col("quality") - F.lit(model.mean_label))), 6).alias("baseline_mae"))


def poisson_weight(u: Column) -> Column:
    """How often a row is drawn: the smallest whole number whose Poisson distribution function (mean 1) exceeds ``u``."""
    steps = np.cumsum([math.exp(-1) / math.factorial(j) for j in range(16)]).tolist()
    return F.transform(F.array(u), lambda x: reduce(add, [(x >= step).cast("int") for step in steps]))[0]  # `u` is computed once


def error_ranges(errors: DataFrame, draws: int = 1000) -> DataFrame:
    """Mean error and gain per color and overall, each with bounds that hold 95 % of ``draws`` resampled means.

    A wine's weight in a draw comes from a hash of both, so all draws are one aggregate in which each
    task adds up its own rows; nothing is resampled row by row and every run gives the same bounds.
    """
    weight = poisson_weight(hash_unit(F.col("sample_id"), F.col("draw")))
    drawn = errors.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).withColumn("w", weight).groupBy("color", "draw").agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("error")).alias("error"), F.sum(F.col("w") * F.col("gain")).alias("gain"))
    means = M.with_all_slice(drawn).groupBy("color", "draw").agg(F.sum("w").alias("w"), F.sum("error").alias("error"), F.sum("gain").alias("gain")).where("w > 0")
    ranges = means.groupBy("color").agg(*[F.sort_array(F.collect_list(F.col(c) / F.col("w"))).alias(f"_{c}") for c in ("error", "gain")])  # a value for each draw

    def bound(c: str, fortieths: int) -> Column:
        return F.element_at(f"_{c}", F.ceil(F.size(f"_{c}") * fortieths / 40).cast("int"))

    known = M.with_all_slice(errors).groupBy("color").agg(F.count("*").alias("n"), F.avg("error").alias("mae"), F.avg("gain").alias("gain"))
    return known.join(ranges, "color").select(
        "color", "n", "mae", bound("error", 1).alias("mae_low"), bound("error", 39).alias("mae_high"),
        "gain", bound("gain", 1).alias("gain_low"), bound("gain", 39).alias("gain_high"))


def holdout_error_ranges(spark: SparkSession, base: str) -> DataFrame:
    """How far chance in the choice of holdout wines moves the linear model's error and its gain over the training mean."""
    examples = Lab(spark, base).examples
    model = linear_quality_model(examples)
    error = F.abs(F.col("prediction") - F.col("quality"))
    gain = F.abs(F.col("quality") - F.lit(model.mean_label)) - error
    return error_ranges(holdout_scores(examples, model).select("sample_id", "color", error.alias("error"), gain.alias("gain")))


def regression_metrics_by_slice(spark: SparkSession, base: str) -> DataFrame:
    _, h = _holdout(spark, base)
    return M.regression_metrics(M.with_all_slice(h), ["color"])


def rec_curve(spark: SparkSession, base: str, tolerances: tuple[float, ...] = (0.25, 0.5, 1.0)) -> DataFrame:
    _, h = _holdout(spark, base)
    return M.rec_points(M.with_all_slice(h), ["color"], list(tolerances))


def _confusion(spark, base, tolerance):
    _, h = _holdout(spark, base)
    return M.confusion(h.where(F.col("color").isin("red", "white")), ["color"], tolerance)


def grade_confusion_matrix(spark: SparkSession, base: str, tolerance: float = 0.5) -> DataFrame:
    return _confusion(spark, base, tolerance).select("color", "actual", "predicted", "n")


def grade_class_metrics(spark: SparkSession, base: str, tolerance: float = 0.5) -> DataFrame:
    return M.class_metrics(_confusion(spark, base, tolerance), ["color"])


def grade_agreement(spark: SparkSession, base: str, tolerance: float = 0.5) -> DataFrame:
    return M.agreement(_confusion(spark, base, tolerance), ["color"])


def good_wine_auc(spark: SparkSession, base: str, decimals: int = 4) -> DataFrame:
    _, h = _holdout(spark, base)
    return M.auc(M.with_all_slice(h), ["color"], F.col("quality") >= 7, F.round(F.col("prediction"), decimals))


def residuals_by_vintage(spark: SparkSession, base: str) -> DataFrame:
    lab, h = _holdout(spark, base)
    j = h.join(lab.registry.select("sample_id", "vintage"), "sample_id", "left")
    r = F.col("prediction") - F.col("quality")
    return j.groupBy("color", "vintage").agg(F.count("*").alias("n"), F.avg(r).alias("mean_residual"),
                                             F.avg((F.abs(r) > 1).cast("double")).alias("share_large"))


def calibration_by_decile(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    _, h = _holdout(spark, base)
    pos = global_row_number(h.select("sample_id", "prediction", "quality"), ["prediction", "sample_id"])
    n = pos.count()
    b = F.ceil(F.lit(bins) * F.col("position") / F.lit(n)).cast("int")
    return pos.groupBy(b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("prediction").alias("mean_prediction"), F.avg("quality").alias("mean_quality"),
        F.min("prediction").alias("min_prediction"), F.max("prediction").alias("max_prediction"))


# ---------------------------------------------------------------- single predictions

def explain_predictions(wines: DataFrame, model: LinearModel, train: Moments) -> DataFrame:
    """A row per wine and term: how far the term moves its prediction from the average training wine's.

    ``train`` has the means of the terms and of ``quality``. Contributions are ranked by size
    within each row, so nothing is shuffled.
    """
    mean = dict(zip(train.names, train.mean.tolist()))
    parts = []
    for term, weight in model.weights.items():
        moved = F.lit(weight) * (F.col(term) - F.lit(mean[term]))
        parts.append(F.struct((-F.abs(moved)).alias("order"), F.lit(term).alias("term"), F.col(term).alias("value"), moved.alias("contribution")))
    ranked = with_is_red(wines).select("sample_id", F.posexplode(F.array_sort(F.array(*parts))).alias("at", "part"))
    return ranked.select("sample_id", "part.term", "part.value", "part.contribution",
                         (F.col("at") + 1).cast("int").alias("rank"), F.lit(mean["quality"]).alias("base_value"))


def explain_quality_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Why each unlabelled wine is predicted better or worse than the average training wine."""
    lab = Lab(spark, base)
    train = moments_by(with_is_red(lab.examples).where(F.col("fold") != 0), [*TERMS, "quality"])[()]
    intercept, weights = ols(train, TERMS, "quality")
    return explain_predictions(lab.unlabelled, LinearModel(intercept, dict(zip(TERMS, weights)), train.n), train)


def prediction_intervals(wines: DataFrame, holdout: DataFrame) -> DataFrame:
    """Ranges around each ``prediction`` that should hold nine in ten true qualities.

    The width is an order statistic of the color's absolute holdout errors, the one that a new
    error stays below with that chance; too few errors give no range.
    """
    errors = holdout.select("color", F.abs(F.col("prediction") - F.col("quality")).alias("error"))
    widths = values_at_ranks(errors, ["color"], "error", [lambda n: n + 1 - F.floor((n + 1) / 10)])
    width = F.col("_r0")
    return wines.join(F.broadcast(widths), "color", "left").select(  # a row for each of the two colors
        "sample_id", "color", "prediction", (F.col("prediction") - width).alias("lower"),
        (F.col("prediction") + width).alias("upper"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_holdout"))


def quality_prediction_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Predicted quality of each unlabelled wine with the range that its color's holdout errors allow."""
    lab = Lab(spark, base)
    examples = lab.examples
    model = linear_quality_model(examples)
    wines = with_is_red(lab.unlabelled).withColumn("prediction", model.expr())
    return prediction_intervals(wines, holdout_scores(examples, model))


# ---------------------------------------------------------------- cross-validation

def _inner_folds(train: DataFrame, k: int, repeats: int, seed0: int = 43) -> DataFrame:
    reps = train.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    return reps.withColumn("ifold", hash_fold(F.col("sample_id"), k, (F.col("repeat") + seed0).cast("string")))


def _score_folds(rows: DataFrame, coef: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Join rows to the coefficients of their fold (a small, broadcast table) and predict."""
    j = rows.join(F.broadcast(coef), keys)
    pred = reduce(lambda a, f: a + F.col(f) * F.col(f"w_{f}"), features, F.col("w_intercept"))
    return j.withColumn("prediction", pred)


def _coef_frame(spark, rows: list[tuple], key_schema: str, features: list[str]) -> DataFrame:
    schema = key_schema + ", w_intercept double, " + ", ".join(f"w_{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def cv_errors(spark: SparkSession, examples: DataFrame, k: int = 5, repeats: int = 1) -> DataFrame:
    """Per model (linear, mean_baseline), repeat and inner fold: n_train, n_test, MAE, RMSE."""
    train = with_is_red(examples.where(F.col("fold") != 0))
    folded = _inner_folds(train, k, repeats)
    mom = moments_by(folded, TERMS + ["quality"], ["repeat", "ifold"])
    coef_rows, sizes = [], []
    qi = TERMS.index("is_red") + 1
    for (r, f), test_m in mom.items():
        others = [m for (r2, f2), m in mom.items() if r2 == r and f2 != f]
        if not others:
            continue
        tm = merge(others)
        b, w = ols(tm, TERMS, "quality")
        coef_rows.append((r, f, "linear", b, *w))
        coef_rows.append((r, f, "mean_baseline", float(tm.mean[qi]), *([0.0] * len(TERMS))))
        sizes += [(r, f, "linear", tm.n), (r, f, "mean_baseline", tm.n)]
    coef = _coef_frame(spark, coef_rows, "repeat int, ifold int, model string", TERMS)
    n_train = spark.createDataFrame(sizes, "repeat int, ifold int, model string, n_train bigint")
    scored = _score_folds(folded, coef, ["repeat", "ifold"], TERMS)
    e = F.col("prediction") - F.col("quality")
    g = scored.groupBy("model", "repeat", "ifold").agg(
        F.count("*").alias("n_test"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    return g.join(F.broadcast(n_train), ["model", "repeat", "ifold"]).select(
        "model", "repeat", F.col("ifold").alias("fold"), "n_train", "n_test", "mae", "rmse")


def cross_validate_quality(spark: SparkSession, base: str, k: int = 5, repeats: int = 1) -> DataFrame:
    return cv_errors(spark, Lab(spark, base).examples, k, repeats)


def paired_comparison(cv: DataFrame, model: str = "linear", baseline: str = "mean_baseline") -> DataFrame:
    """Mean paired difference (model minus baseline), standard error and t per metric."""
    a = cv.where(F.col("model") == model).select("repeat", "fold", F.col("mae").alias("a_mae"), F.col("rmse").alias("a_rmse"))
    b = cv.where(F.col("model") == baseline).select("repeat", "fold", F.col("mae").alias("b_mae"), F.col("rmse").alias("b_rmse"))
    j = a.join(b, ["repeat", "fold"])
    d = j.select(F.inline(F.array(
        F.struct(F.lit("mae").alias("metric"), (F.col("a_mae") - F.col("b_mae")).alias("d")),
        F.struct(F.lit("rmse").alias("metric"), (F.col("a_rmse") - F.col("b_rmse")).alias("d")))))
    g = d.groupBy("metric").agg(F.count("*").alias("n_pairs"), F.avg("d").alias("mean_diff"),
                                (F.stddev_samp("d") / F.sqrt(F.count("*"))).alias("std_error"))
    t = F.when(F.col("std_error") != 0, F.col("mean_diff") / F.col("std_error"))
    return g.select("metric", "n_pairs", "mean_diff", "std_error", t.alias("t"))


def compare_with_baseline(spark: SparkSession, base: str) -> DataFrame:
    return paired_comparison(cross_validate_quality(spark, base))


RIDGE_GRID = (0.0, 0.01, 0.1, 1.0, 10.0)


def tune_quality_model(spark: SparkSession, base: str, grid: tuple[float, ...] = RIDGE_GRID, k: int = 3) -> DataFrame:
    """Ridge penalties ranked by 3-fold cross-validated MAE (features standardized per fold)."""
    examples = Lab(spark, base).examples
    train = with_is_red(examples.where(F.col("fold") != 0))
    folded = _inner_folds(train, k, 1)
    mom = moments_by(folded, TERMS + ["quality"], ["ifold"])
    rows = []
    for (f,), _ in mom.items():
        others = [m for (f2,), m in mom.items() if f2 != f]
        if not others:
            continue
        tm = merge(others)
        for gi, reg in enumerate(grid):
            b, w = ols(tm, TERMS, "quality", reg, standardize=True)
            rows.append((f, gi, b, *w))
    coef = _coef_frame(spark, rows, "ifold int, grid_index int", TERMS)
    scored = _score_folds(folded, coef, ["ifold"], TERMS)
    per_fold = scored.groupBy("grid_index", "ifold").agg(F.avg(F.abs(F.col("prediction") - F.col("quality"))).alias("mae"))
    regs = F.array(*[F.lit(float(g)) for g in grid])
    g = per_fold.groupBy("grid_index").agg(F.avg("mae").alias("mean_mae")).withColumn(
        "reg_param", F.get(regs, F.col("grid_index")))
    w = Window.orderBy("mean_mae", "reg_param")
    # one row per grid value: the ranking window is bounded by the grid size
    out = g.select("reg_param", "mean_mae", F.row_number().over(w).cast("int").alias("rank"))
    out = out.withColumn("best", F.col("rank") == 1)
    root = tracking_dir(spark)
    if root:
        best = out.where("best").first()
        model = fit_ols(train, ridge=best["reg_param"], standardize=True)
        log_run(spark, root, "tune_quality_ridge", {"model_type": "ridge", "reg_param": best["reg_param"],
                                                    "features": ",".join(TERMS)},
                {"cv_mae": best["mean_mae"], "n_train": model.n_train})
    return out


# ---------------------------------------------------------------- sensitivity and selection

def _level_frame(stats: DataFrame, intercept: float, weights: dict[str, float], features: list[str],
                 fixed: dict[str, str], levels: int) -> DataFrame:
    """Explode (feature, level) probes over one stats row per group and predict each probe."""
    probes = []
    for f in features:
        for lv in range(1, levels + 1):
            x = F.col(f"min_{f}") + (F.col(f"max_{f}") - F.col(f"min_{f}")) * F.lit((lv - 1) / (levels - 1))
            pred = F.lit(intercept) + F.lit(weights[f]) * x
            for g in features:
                if g != f:
                    pred = pred + F.lit(weights[g]) * F.col(f"mean_{g}")
            for g, src in fixed.items():
                pred = pred + F.lit(weights[g]) * F.col(src)
            probes.append(F.struct(F.lit(f).alias("feature"), F.lit(lv).alias("level"), x.alias("x"),
                                   pred.alias("prediction")))
    return stats.select("*", F.inline(F.array(*probes)))


def _importance(probes: DataFrame, by: list[str]) -> DataFrame:
    v = probes.withColumn("_v", F.var_pop("prediction").over(Window.partitionBy(*by, "feature")))
    return v.withColumn("importance", F.col("_v") / F.sum(F.when(F.col("level") == 1, F.col("_v"))).over(
        Window.partitionBy(*by)))


def feature_sensitivity(spark: SparkSession, base: str, levels: int = 5) -> DataFrame:
    ex = Lab(spark, base).examples
    model = linear_quality_model(ex)
    aggs = []
    for f in ANALYTES:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}"), F.avg(f).alias(f"mean_{f}")]
    stats = ex.where(F.col("fold") != 0).groupBy("color").agg(*aggs).withColumn(
        "_red", (F.col("color") == "red").cast("double"))
    probes = _level_frame(stats, model.intercept, model.weights, ANALYTES, {"is_red": "_red"}, levels)
    return _importance(probes, ["color"]).select("color", "feature", F.col("level").cast("int"), "x", "prediction",
                                                 "importance")


def backward_selection(spark: SparkSession, examples: DataFrame, levels: int = 5) -> DataFrame:
    """Backward elimination by least importance; all holdout MAEs in one scoring pass."""
    ex = with_is_red(examples)
    train = ex.where(F.col("fold") != 0)
    mom = moments_by(train, TERMS + ["quality"])[()]
    rng = train.agg(*[F.min(f).alias(f"min_{f}") for f in ANALYTES], *[F.max(f).alias(f"max_{f}") for f in ANALYTES]).first()
    current = list(ANALYTES)
    rounds = []
    while True:
        b, w = ols(mom, current + ["is_red"], "quality")
        weights = dict(zip(current + ["is_red"], w))
        imp = {}
        for f in current:
            xs = np.linspace(rng[f"min_{f}"], rng[f"max_{f}"], levels)
            imp[f] = float(np.var(weights[f] * xs))
        dropped = None if len(current) == 1 else min(current, key=lambda f: (imp[f], f))
        rounds.append((list(current), b, weights, dropped))
        if dropped is None:
            break
        current = [f for f in current if f != dropped]
    hold = ex.where(F.col("fold") == 0)
    maes = []
    for i, (feats, b, weights, _) in enumerate(rounds):
        pred = reduce(lambda a, f: a + F.col(f) * F.lit(weights[f]), feats + ["is_red"], F.lit(b))
        maes.append(F.round(F.avg(F.abs(pred - F.col("quality"))), 6).alias(f"r{i}"))
    mrow = hold.agg(*maes).first()
    mae = [mrow[f"r{i}"] for i in range(len(rounds))]
    best = min(range(len(rounds)), key=lambda i: (mae[i], len(rounds[i][0])))
    rows = [(i + 1, len(feats), feats, mae[i], dropped, i == best) for i, (feats, _, _, dropped) in enumerate(rounds)]
    return spark.createDataFrame(rows, "round int, n_features int, features array<string>, holdout_mae double, "
                                       "dropped string, selected boolean")


def backward_feature_selection(spark: SparkSession, base: str) -> DataFrame:
    return backward_selection(spark, Lab(spark, base).examples)
