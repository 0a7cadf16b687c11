"""Quality models trained over and over: each month on what is known by then, and for each grape variety."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..functions.timeparts import month_start
from ..operators.linear import Moments, determined, linear_expr, moment_columns, moments_by, moments_from_row, ols
from ..sources.tracking import log_run, log_runs, register_version, tracking_dir
from .examples import Lab
from .models import TERMS, LinearModel, coefficient_frame, linear_quality_model, with_is_red

FEWEST_EXAMPLES = 30
COEFFICIENTS = ["intercept", *ANALYTES]


def unique_fit(m: Moments, features: list[str], label: str = "quality") -> LinearModel | None:
    """Ordinary least squares, or none if the examples are too few or don't determine every coefficient."""
    if m.n < FEWEST_EXAMPLES or not determined(m, features):
        return None
    intercept, weights = ols(m, features, label)
    return LinearModel(intercept, dict(zip(features, weights, strict=True)), m.n, float(m.mean[m.index(label)]))


# ---------------------------------------------------------------- month by month

def candidates_by_month(moments: dict[dt.date, Moments]) -> dict[dt.date, tuple[int, LinearModel | None]]:
    """For each month the number of earlier examples and the model trained on them, from the months' own moments."""
    out, before = {}, None
    for month in sorted(moments):
        out[month] = (before.n if before else 0, unique_fit(before, TERMS) if before else None)
        before = before + moments[month] if before else moments[month]
    return out


def errors_by_month(examples: DataFrame, candidates: dict[dt.date, LinearModel]) -> dict[tuple[dt.date, dt.date], float]:
    """Mean absolute error of each candidate in its own and every later month, in one pass over the examples."""
    if not candidates:
        return {}
    models = F.array(*[F.struct(F.lit(month).alias("trained"), F.abs(F.col("quality") - model.expr()).alias("error")) for month, model in candidates.items()])
    errors = examples.select("month", F.inline(models)).where(F.col("trained") <= F.col("month"))
    return {(r["trained"], r["month"]): r["mae"] for r in errors.groupBy("trained", "month").agg(F.avg("error").alias("mae")).collect()}


def replay(candidates: dict[dt.date, tuple[int, LinearModel | None]], sizes: dict[dt.date, int], errors: dict[tuple[dt.date, dt.date], float]) -> list[tuple]:
    """Months in order, with the live model carried along: a candidate takes over from the next month on if it was better."""
    rows, live = [], None
    for month, (n_train, model) in sorted(candidates.items()):
        candidate, current = (errors[month, month] if model else None), (errors[live, month] if live else None)
        promoted = candidate is not None and (current is None or candidate < current)
        rows.append((month, n_train, sizes[month], candidate, current, promoted, live))
        live = month if promoted else live
    return rows


def monthly_retraining(spark: SparkSession, base: str) -> DataFrame:
    """One row per month with new labels. Logs each candidate's run and registers promoted ones if a run log is set."""
    lab = Lab(spark, base)
    tasted = lab.labels.select("sample_id", F.to_date(month_start(F.col("last_tasted_at"))).alias("month"))
    examples = with_is_red(lab.examples).join(tasted, "sample_id").select("month", "quality", *TERMS).persist()
    moments = {k[0]: m for k, m in moments_by(examples, [*TERMS, "quality"], ["month"]).items()}  # a row for each month
    candidates = candidates_by_month(moments)
    errors = errors_by_month(examples, {month: model for month, (_, model) in candidates.items() if model})
    examples.unpersist()
    rows = replay(candidates, {month: m.n for month, m in moments.items()}, errors)
    root = tracking_dir(spark)
    for month, n_train, _, candidate, live, promoted, _ in rows if root else []:
        if candidate is not None:
            run = log_run(spark, root, f"retrained_{month:%Y_%m}", {"model_type": "ols", "month": month, "n_train": n_train}, {"mae": candidate, "live_mae": live})
            if promoted:
                register_version(spark, root, "wine-quality-monthly", run, coefficient_frame(spark, candidates[month][1]))
    return spark.createDataFrame(rows, "month date, n_train bigint, n_test bigint, mae_candidate double, mae_live double, promoted boolean, live_month date")


# ---------------------------------------------------------------- variety by variety

def fit_each(train: DataFrame, by: str) -> DataFrame:
    """``by`` and the coefficients of its own model on the analytes, for each group of ``train`` whose rows determine one.

    Groups become one row of moments each; the small systems are solved where those rows are.
    """
    names = [*ANALYTES, "quality"]
    moments = train.groupBy(by).agg(*moment_columns(names))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            models = [(key, unique_fit(moments_from_row(row, names), ANALYTES)) for key, row in zip(batch[by], batch.to_dict("records"), strict=True)]
            yield pd.DataFrame([(key, m.intercept, *m.weights.values()) for key, m in models if m], columns=[by, *COEFFICIENTS])

    return moments.mapInPandas(solve, ", ".join([f"{by} string", *[f"{c} double" for c in COEFFICIENTS]]))


def fit_quality_by_variety(spark: SparkSession, base: str) -> DataFrame:
    """Holdout errors of each variety's own model and the pooled one. Models and runs are kept if a run log is set."""
    lab = Lab(spark, base)
    variety = F.lower(F.trim("grape_variety")).alias("grape_variety")
    known = lab.registry.select("sample_id", variety).where(F.col("grape_variety") != "")
    examples = with_is_red(lab.examples)
    pooled = linear_quality_model(lab.examples)
    varieties = examples.join(known, "sample_id")
    own = fit_each(varieties.where("fold <> 0"), "grape_variety")
    root = tracking_dir(spark)
    if root:
        path = os.path.join(root, "models", "quality-by-variety", uuid.uuid4().hex)
        own.write.parquet(path)
        own = spark.read.parquet(path)
    weights = own.select("grape_variety", *[F.col(c).alias(f"_{c}") for c in COEFFICIENTS])
    scored = varieties.join(weights, "grape_variety", "left")
    holdout = F.col("fold") == 0
    own_error = F.abs(F.col("quality") - linear_expr(F.col("_intercept"), {f: F.col(f"_{f}") for f in ANALYTES}))
    out = scored.groupBy("grape_variety").agg(
        F.count_if(~holdout).alias("n_train"), F.count_if(holdout).alias("n_holdout"),
        F.avg(F.when(holdout, own_error)).alias("mae_own"), F.avg(F.when(holdout, F.abs(F.col("quality") - pooled.expr()))).alias("mae_pooled"))
    if root:
        rows = out.collect()  # a row for each grape variety
        log_runs(spark, root, [(f"quality_{r['grape_variety']}", {"model_type": "ols", "grape_variety": r["grape_variety"], "n_train": r["n_train"]},
                                {"mae": r["mae_own"], "pooled_mae": r["mae_pooled"]}) for r in rows])
        return spark.createDataFrame(rows, out.schema)
    return out
