"""Gaussian-kernel regression of quality, as a linear model on the kernel's power series.

``exp(-|x - y|^2 / (2 w))`` is a product of a factor for ``x``, one for ``y`` and ``exp(x.y / w)``. The
terms of that series up to a given degree are products of features, so the kernel becomes a dot
product and training a least-squares fit: its moments add up over partitions and never hold a pair of
wines. For standardized features and wide kernels a few degrees are enough, and nothing is random.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tracking import log_run, register_version, tracking_dir
from .examples import Lab, standardized, training_stats
from .models import TERMS, _holdout_regression_metrics, with_is_red

#: The kernel's squared width; distances count as ``|x - y|^2 / 48``.
WIDTH = 24.0
PENALTY = 0.001
DEGREE = 3


def series_terms(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """The products of features up to ``degree``, each as the indexes of its factors."""
    return [term for k in range(degree + 1) for term in combinations_with_replacement(range(n_features), k)]


def series_features(x: np.ndarray, terms: list[tuple[int, ...]], width: float) -> np.ndarray:
    """A row of values for each row of ``x``; their dot products are the kernel up to the degree of ``terms``."""
    column = {(): np.exp(-(x**2).sum(axis=1) / (2 * width))}
    for term in terms[1:]:
        # a factor that stands k times among equal ones is divided by the square root of k, which makes the factorials of the series
        column[term] = column[term[:-1]] * x[:, term[-1]] / math.sqrt(width * term.count(term[-1]))
    return np.stack([column[term] for term in terms], axis=1)


def fit_series(train: DataFrame, label: str, features: list[str] = TERMS, width: float = WIDTH, penalty: float = PENALTY, degree: int = DEGREE) -> tuple[float, np.ndarray]:
    """Mean label, and a weight for each term of the series, from standardized rows.

    Each task sums the products of its rows' terms; Spark adds these up row by row of the matrix, and
    the driver gets one matrix of the number of terms, however many wines there are.
    """
    terms = series_terms(len(features), degree)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(terms) + 1, len(terms) + 2))
        for batch in batches:
            z = series_features(batch[features].to_numpy(float), terms, width)
            right = np.column_stack([z, batch[label].to_numpy(float), np.ones(len(z))])
            total += np.column_stack([z, np.ones(len(z))]).T @ right
        yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    parts = train.select(*features, label).mapInPandas(products, "line int, sums array<double>")
    sums = parts.groupBy("line").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(terms) + 2)]).alias("sums")).orderBy("line").collect()
    moments = np.array([r["sums"] for r in sums])
    n = moments[-1, -1] if len(moments) else 0
    if not n:
        raise ValueError("no examples to train on")
    mean = moments[-1, -2] / n
    gram, with_label, total = moments[:-1, :-2], moments[:-1, -2], moments[:-1, -1]
    return float(mean), np.linalg.solve(gram + penalty * n * np.eye(len(terms)), with_label - mean * total)


def score_series(rows: DataFrame, mean: float, weights: np.ndarray, features: list[str] = TERMS, width: float = WIDTH, degree: int = DEGREE) -> DataFrame:
    """``rows`` with the model's ``prediction``."""
    terms = series_terms(len(features), degree)

    def predict(*columns: pd.Series) -> pd.Series:
        return pd.Series(mean + series_features(np.column_stack(columns), terms, width) @ weights)

    return rows.withColumn("prediction", F.pandas_udf(predict, "double")(*features))


def named_coefficients(mean: float, weights: np.ndarray, stats: dict[str, tuple[float, float]]) -> list[tuple[str, float]]:
    """All that scoring needs, by name: the mean, a weight for each product of terms, and how the terms were scaled."""
    names = ["intercept"] + ["*".join(TERMS[i] for i in term) or "1" for term in series_terms(len(TERMS), DEGREE)]
    scales = [(f"{kind} of {t}", float(v or 0.0)) for t, (m, s) in stats.items() for kind, v in (("mean", m), ("deviation", s))]
    return [*zip(names, [mean, *map(float, weights)], strict=True), *scales]


def fit_kernel_quality(spark: SparkSession, base: str) -> DataFrame:
    """Holdout predictions. Logs a run and registers the model's weights if a run log is set."""
    examples = with_is_red(Lab(spark, base).examples)
    stats = training_stats(examples, TERMS)
    rows = standardized(examples, stats, ["sample_id", "fold", "quality"])
    mean, weights = fit_series(rows.where("fold <> 0"), "quality")
    out = score_series(rows.where("fold = 0"), mean, weights).select("sample_id", "prediction", "quality")
    root = tracking_dir(spark)
    if root:
        params = {"model_type": "gaussian_kernel", "width": WIDTH, "penalty": PENALTY, "degree": DEGREE, "features": ",".join(TERMS)}
        run = log_run(spark, root, "quality_kernel", params, _holdout_regression_metrics(out))
        coefficients = spark.createDataFrame(named_coefficients(mean, weights, stats), "term string, coefficient double")
        register_version(spark, root, "wine-quality-kernel", run, coefficients)
    return out
