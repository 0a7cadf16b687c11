"""Which kind of model predicts quality best, on the same folds for all."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_fold
from ..sources.tracking import log_runs, register_version, tracking_dir
from .examples import Lab, standardized, training_stats
from .kernel import fit_series, named_coefficients, score_series
from .models import TERMS, boosted_trees, fit_ols, forest, with_is_red

#: Fits that run side by side; each is a series of small Spark jobs.
PARALLEL = 4
#: Boosting passes over the rows hundreds of times, so tasks with few rows would cost more than the work in them.
ROWS_A_TASK = 20_000
CLOSE = 0.5


@dataclass(frozen=True)
class Fitted:
    """A trained model: ``predict`` adds ``prediction`` to rows; the rest is what a registry stores."""

    predict: Callable[[DataFrame], DataFrame]
    coefficients: list[tuple[str, float]] | None = None
    pipeline: PipelineModel | None = None


def fit_mean(train: DataFrame) -> Fitted:
    mean = train.agg(F.avg("quality")).first()[0]
    return Fitted(lambda rows: rows.withColumn("prediction", F.lit(mean)), [("intercept", mean)])


def fit_linear(train: DataFrame) -> Fitted:
    model = fit_ols(train)
    return Fitted(lambda rows: rows.withColumn("prediction", model.expr()), [(term, value) for term, value, _ in model.rows()])


def fit_kernel(train: DataFrame) -> Fitted:
    stats = training_stats(train, TERMS)
    mean, weights = fit_series(standardized(train, stats, ["quality"]), "quality")
    return Fitted(lambda rows: score_series(standardized(rows, stats, ["sample_id", "quality"]), mean, weights), named_coefficients(mean, weights, stats))


def fit_trees(trees: Pipeline) -> Callable[[DataFrame], Fitted]:
    def fit(train: DataFrame) -> Fitted:
        model = trees.fit(train)
        return Fitted(model.transform, pipeline=model)
    return fit


FAMILIES: dict[str, Callable[[DataFrame], Fitted]] = {
    "mean_baseline": fit_mean,
    "linear": fit_linear,
    "kernel": fit_kernel,
    "forest": lambda train: fit_trees(forest())(train),
    "boosted_trees": lambda train: fit_trees(boosted_trees())(train),
}


def compare_families(train: DataFrame, families: dict[str, Callable[[DataFrame], Fitted]], k: int = 5, seed: int = 43) -> list[tuple]:
    """``model, n, mae, share_close, rank, best`` for each of ``families``, best first.

    Every row of ``train`` is predicted once by each, trained on the other folds only. Rows that all fall into one
    fold leave nothing to train on and give no result. Only sums come to the driver.
    """
    kept = train.withColumn("inner", hash_fold(F.col("sample_id"), k, seed)).persist()
    sizes = {r["inner"]: r["count"] for r in kept.groupBy("inner").count().collect()}
    folds = list(sizes)
    folded = kept.coalesce(max(1, math.ceil(sum(sizes.values()) / ROWS_A_TASK)))

    def errors(task: tuple[str, int]) -> tuple:
        name, fold = task
        model = families[name](folded.where(F.col("inner") != fold))
        error = F.abs(F.col("prediction") - F.col("quality"))
        return name, *model.predict(folded.where(F.col("inner") == fold)).agg(F.count(error), F.sum(error), F.count_if(error <= CLOSE)).first()

    tasks = [(name, fold) for name in families for fold in folds] if len(folds) > 1 else []
    with ThreadPoolExecutor(PARALLEL) as pool:
        parts = list(pool.map(inheritable_thread_target(train.sparkSession)(errors), tasks))
    kept.unpersist()
    totals = {name: [sum(p[i] for p in parts if p[0] == name) for i in (1, 2, 3)] for name in families} if parts else {}
    ranked = sorted((error / n, name, n, close / n) for name, (n, error, close) in totals.items())
    return [(name, n, mae, close, rank, rank == 1) for rank, (mae, name, n, close) in enumerate(ranked, 1)]


def compare_model_families(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated errors of five kinds of models. If a run log is set, each is logged, and the best is trained on all training rows and registered."""
    train = with_is_red(Lab(spark, base).examples).where("fold <> 0")
    results = compare_families(train, FAMILIES)
    root = tracking_dir(spark)
    if root and results:
        runs = log_runs(spark, root, [(f"family_{name}", {"model_type": name, "folds": 5, "features": ",".join(TERMS)}, {"mae": mae, "share_close": close})
                                      for name, _, mae, close, _, _ in results])
        best = FAMILIES[results[0][0]](train)
        coefficients = best.coefficients and spark.createDataFrame(best.coefficients, "term string, coefficient double")
        register_version(spark, root, "wine-quality", runs[0], coefficients, best.pipeline)
    return spark.createDataFrame(results, "model string, n bigint, mae double, share_close double, rank int, best boolean")
