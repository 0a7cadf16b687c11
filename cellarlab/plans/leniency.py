"""Quality labels free of their tasters' leniency, fitted for all wines and tasters together.

Every grade is explained as the wine's quality plus the taster's bias. Eliminating the qualities
leaves a sparse system over the tasters alone, which conjugate gradients solve: each step multiplies
the graph of grades by one number for each taster, so neither wines nor tasters ever meet in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path, use_utc
from ..sources.tables import Tables
from .panel import labels_from_tastings, valid_grades

#: Steps end when the preconditioned residual has shrunk by this factor (squared).
PRECISION = 1e-26
MOST_STEPS = 1000


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_biases(grades: DataFrame, folder: str) -> DataFrame:
    """``taster_id, bias`` from ``grades (sample_id, taster_id, grade)``; intermediate tables go to ``folder``.

    With the quality ``q(s)`` of every sample and the bias ``b(t)`` of every taster, the sum over all
    grades of ``(grade - q(s) - b(t))**2`` plus that over all tasters of ``b(t)**2`` is at its minimum.
    """
    by_sample = Window.partitionBy("sample_id")
    counts = grades.groupBy("sample_id", "taster_id").agg(F.count("*").alias("n"), F.sum("grade").alias("total"))
    edges = _written(counts.select(
        "*", F.sum("n").over(by_sample).alias("in_sample"), (F.sum("total").over(by_sample) / F.sum("n").over(by_sample)).alias("mean")), os.path.join(folder, "edges"))
    start = edges.groupBy("taster_id").agg((F.sum("n") + 1).cast("double").alias("scale"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("residual"))
    state = _written(start.select("taster_id", "scale", F.lit(0.0).alias("bias"), "residual", (F.col("residual") / F.col("scale")).alias("step")), os.path.join(folder, "step-0"))

    first = None
    for i in range(1, MOST_STEPS):
        # the system times `step`: what a taster's grades would shift by, less what the means of their samples would
        spread = F.sum(F.col("n") * F.col("step")).over(by_sample) / F.col("in_sample")
        moved = edges.join(state.select("taster_id", "step"), "taster_id").select("taster_id", (F.col("n") * spread).alias("shift"))
        product = moved.groupBy("taster_id").agg(F.sum("shift").alias("shift"))
        now = _written(state.join(product, "taster_id").withColumn("image", F.col("scale") * F.col("step") - F.col("shift")).drop("shift"), os.path.join(folder, f"step-{i}"))
        dot = now.agg(
            F.sum(F.col("residual") ** 2 / F.col("scale")).alias("left"), F.sum(F.col("step") * F.col("image")).alias("curve"),
            F.sum(F.col("residual") * F.col("image") / F.col("scale")).alias("along"), F.sum(F.col("image") ** 2 / F.col("scale")).alias("size")).first()
        first = first or dot["left"]
        if not dot["left"] or dot["left"] <= PRECISION * first or dot["curve"] <= 0:
            break
        length = dot["left"] / dot["curve"]
        left = max(0.0, dot["left"] - 2 * length * dot["along"] + length**2 * dot["size"])
        residual = F.col("residual") - length * F.col("image")
        state = now.select(
            "taster_id", "scale", (F.col("bias") + length * F.col("step")).alias("bias"), residual.alias("residual"),
            (residual / F.col("scale") + left / dot["left"] * F.col("step")).alias("step"))
    return state.select("taster_id", "bias")


def debias(tastings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Adjusted labels and the biases behind them, which are written to ``folder``/biases.

    Only grades of samples with a quality label count. A wine's adjusted quality is the mean of its
    grades, each less its taster's bias.
    """
    labels = labels_from_tastings(tastings).select("sample_id", "n_grades", "quality")
    grades = valid_grades(tastings).select("sample_id", "taster_id", "grade").join(labels.select("sample_id"), "sample_id", "left_semi")
    biases = _written(fit_biases(grades, folder), os.path.join(folder, "biases"))
    adjusted = grades.join(biases, "taster_id").groupBy("sample_id").agg(F.avg(F.col("grade") - F.col("bias")).alias("adjusted_quality"))
    return labels.join(adjusted, "sample_id").select("sample_id", "n_grades", "quality", "adjusted_quality"), biases


def debiased_quality_labels(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return debias(Tables(spark, base).tastings, scratch_path(spark, "taster-biases"))[0]
