"""What to do next with wines that have no label: which to taste, and what would make them better."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..operators.linear import determined, moments_by
from .examples import Lab
from .models import TERMS, LinearModel, linear_quality_model, with_is_red

PICKS = 50
GOOD = 7.0


# ---------------------------------------------------------------- which wines to taste

def quadratic(rows: np.ndarray, form: np.ndarray) -> np.ndarray:
    """``row @ form @ row`` of every row, summed in the same order for each, so that equal rows get equal results."""
    total = np.zeros(len(rows))
    for i in range(len(form)):
        for j in range(len(form)):
            total += rows[:, i] * rows[:, j] * form[i, j]
    return total


def most_informative(train: DataFrame, wines: DataFrame, features: list[str] = TERMS, picks: int = PICKS) -> DataFrame:
    """The ``wines`` whose labels would most reduce the mean variance of a linear model's predictions for all of them.

    Wines are chosen one by one, each the best beside those before it, the least ``sample_id`` among equals.
    Each choice is one pass over the wines that sends back the best of every batch; the driver keeps
    a matrix with a line for each term. There are no rows if the training rows don't determine a model.
    Returns ``pick, sample_id, color, uncertainty``.
    """
    spark = train.sparkSession
    schema = "pick int, sample_id bigint, color string, uncertainty double"
    m = moments_by(train, features)[()]
    if not determined(m, features):
        return spark.createDataFrame([], schema)
    # in units of the training rows' deviations, which changes no prediction's variance
    deviation = m.sd_samp()
    scaled = [((F.col(f) - F.lit(float(a))) / F.lit(float(s))).alias(f) for f, a, s in zip(features, m.mean, deviation, strict=True)]
    size = len(features) + 1
    inverse = np.zeros((size, size))
    inverse[0, 0] = 1 / m.n
    inverse[1:, 1:] = np.linalg.inv(m.comoment / np.outer(deviation, deviation))

    candidates = wines.select("sample_id", "color", *scaled).persist()
    every = moments_by(candidates, features)[()]
    rows, chosen = [], []
    if every.n:
        mean = np.concatenate([[1.0], every.mean])
        spread = np.outer(mean, mean)
        spread[1:, 1:] += every.cov_pop()
    while len(rows) < min(picks, every.n):
        best = _best_candidate(candidates, features, inverse, inverse @ spread @ inverse, chosen)
        x = np.array([1.0, *[best[f] for f in features]])
        reach = inverse @ x
        inverse = inverse - np.outer(reach, reach) / (1 + x @ reach)
        chosen.append(best["sample_id"])
        rows.append((len(chosen), best["sample_id"], best["color"], float(np.sum(inverse * spread))))
    candidates.unpersist()
    return spark.createDataFrame(rows, schema)


def _best_candidate(candidates: DataFrame, features: list[str], inverse: np.ndarray, gain: np.ndarray, chosen: list[int]):
    """The row that lowers the mean variance most when it is added to the training rows."""
    taken = list(chosen)

    def best_of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[~batch["sample_id"].isin(taken)]
            if len(batch):
                x = np.column_stack([np.ones(len(batch)), batch[features].to_numpy(float)])
                lowered = batch.assign(lowered=quadratic(x, gain) / (1 + quadratic(x, inverse)))
                yield lowered.sort_values(["lowered", "sample_id"], ascending=[False, True]).head(1)

    fields = ", ".join(["sample_id bigint", "color string", *[f"{f} double" for f in features], "lowered double"])
    return candidates.mapInPandas(best_of_batch, fields).orderBy(F.desc("lowered"), "sample_id").first()


def next_wines_to_taste(spark: SparkSession, base: str) -> DataFrame:
    """The fifty unlabelled wines that a panel should taste next to sharpen the quality model."""
    lab = Lab(spark, base)
    return most_informative(with_is_red(lab.examples).where("fold <> 0"), with_is_red(lab.unlabelled))


# ---------------------------------------------------------------- what would make a wine better

def least_changes(wines: DataFrame, model: LinearModel, train: DataFrame, target: float = GOOD) -> DataFrame:
    """For each wine predicted below ``target``, the smallest change of its analytes that reaches it.

    Changes count in standard deviations of the training rows, squared and summed. No value leaves the range
    of the training rows of the wine's color, unless the wine lies outside already. At the optimum each analyte moves in
    proportion to its weight times its variance until it meets its bound. The common factor ``pace``
    is the largest that any set of bound analytes asks for, so it follows from one sorted array for each
    row. ``advised`` is null if the bounds keep the target out of reach.
    """
    deviations = train.agg(*[F.stddev_samp(f).alias(f) for f in ANALYTES]).first()
    ranges = train.groupBy("color").agg(*[F.struct(F.min(f).alias("low"), F.max(f).alias("high")).alias(f"_{f}") for f in ANALYTES])
    scored = with_is_red(wines).withColumn("prediction", model.expr()).where(F.col("prediction") < target)
    bounded = scored.join(F.broadcast(ranges), "color", "left")  # a row for each of the two colors

    parts = []
    for f in ANALYTES:
        weight, deviation = model.weights[f], deviations[f] or 0.0
        bound = F.greatest(F.col(f), F.col(f"_{f}.high")) if weight > 0 else F.least(F.col(f), F.col(f"_{f}.low"))
        move, rate = weight * deviation**2, (weight * deviation) ** 2
        most = (bound - F.col(f)) * F.lit(weight) if rate else F.lit(0.0)
        parts.append(F.struct(
            (most / F.lit(rate) if rate else F.lit(0.0)).alias("until"), most.alias("most"), F.lit(rate).alias("rate"),
            F.lit(f).alias("feature"), F.col(f).alias("value"), F.lit(move).alias("move"), bound.alias("bound")))
    # each array is a column of its own that later steps read, so that nothing is computed once per analyte
    ordered = bounded.select("sample_id", "prediction", F.array_sort(F.array(*parts)).alias("parts"))

    def total(values, field):
        return F.aggregate(values, F.lit(0.0), lambda sum_, part: sum_ + part[field])

    missing = F.lit(target) - F.col("prediction")
    paces = F.transform(F.sequence(F.lit(0), F.lit(len(ANALYTES) - 1)), lambda bound: F.try_divide(
        missing - total(F.slice("parts", F.lit(1), bound), "most"), total(F.slice("parts", bound + 1, F.lit(len(ANALYTES))), "rate")))
    pace = F.when(total(F.col("parts"), "most") >= missing, F.array_max(paces))
    part = F.col("part")
    moved = part["value"] + part["move"] * F.col("pace")
    advised = (F.when(F.col("pace").isNull(), F.lit(None)).when(part["move"] > 0, F.least(moved, part["bound"]))
               .when(part["move"] < 0, F.greatest(moved, part["bound"])).otherwise(part["value"]))
    return ordered.withColumn("pace", pace).select("sample_id", "prediction", "pace", F.explode("parts").alias("part")).select(
        "sample_id", part["feature"].alias("feature"), "prediction", part["value"].alias("value"), advised.alias("advised"))


def winemaker_advice(spark: SparkSession, base: str) -> DataFrame:
    """How to lift every unlabelled wine that is predicted below good quality."""
    lab = Lab(spark, base)
    examples = lab.examples
    return least_changes(lab.unlabelled, linear_quality_model(examples), examples.where("fold <> 0"))
