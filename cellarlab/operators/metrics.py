"""Prediction-quality metrics as single aggregates over prediction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.analytes import is_finite


def with_all_slice(df: DataFrame, by: str = "color", all_label: str = "all") -> DataFrame:
    """Each row once under its own ``by`` value and once under ``all_label``."""
    return df.withColumn(by, F.explode(F.array(F.col(by), F.lit(all_label))))


def regression_metrics(df: DataFrame, by: list[str], label: str = "quality", pred: str = "prediction") -> DataFrame:
    """n, n_skipped, MAE, RMSE, bias and R^2 per group; non-finite rows are skipped."""
    ok = is_finite(F.col(label)) & is_finite(F.col(pred))
    e = F.when(ok, F.col(pred) - F.col(label))
    y = F.when(ok, F.col(label))
    g = df.groupBy(*by).agg(
        F.count(e).alias("n"), F.count_if(~ok).alias("n_skipped"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"), F.avg(e).alias("bias"),
        F.var_pop(y).alias("_var"))
    r2 = F.when((F.col("_var") > 0) & (F.col("n") > 0), 1 - F.col("_mse") / F.col("_var"))
    return g.select(*by, "n", "n_skipped", "mae", F.sqrt("_mse").alias("rmse"), "bias", r2.alias("r2"))


def rec_points(df: DataFrame, by: list[str], tolerances: list[float], label: str = "quality",
               pred: str = "prediction") -> DataFrame:
    """Share of rows with ``abs(pred - label) <= t`` for each tolerance, per group."""
    err = F.abs(F.col(pred) - F.col(label))
    parts = [F.struct(F.lit(float(t)).alias("tolerance"), F.count_if(err <= t).alias("_k")) for t in tolerances]
    g = df.groupBy(*by).agg(F.count("*").alias("n"), F.array(*parts).alias("_p"))
    return g.select(*by, "n", F.inline("_p")).select(
        *by, "tolerance", "n", (F.col("_k") / F.col("n")).alias("share_within"))


def graded(df: DataFrame, tolerance: float, label: str = "quality", pred: str = "prediction") -> DataFrame:
    """``actual`` and ``predicted`` grades: within tolerance counts as the actual grade."""
    actual = F.floor(F.col(label) + 0.5).cast("int")
    predicted = F.when(F.abs(F.col(pred) - F.col(label)) <= tolerance, actual).otherwise(
        F.floor(F.col(pred) + 0.5).cast("int"))
    return df.withColumn("actual", actual).withColumn("predicted", predicted)


def confusion(df: DataFrame, by: list[str], tolerance: float = 0.5) -> DataFrame:
    return graded(df, tolerance).groupBy(*by, "actual", "predicted").agg(F.count("*").alias("n"))


def class_metrics(conf: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per grade from confusion cells."""
    diag = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    as_actual = conf.select(*by, F.col("actual").alias("grade"), F.col("n").alias("_sup"),
                            F.lit(0).cast("long").alias("_pred"), diag.cast("long").alias("_ok"))
    as_pred = conf.select(*by, F.col("predicted").alias("grade"), F.lit(0).cast("long").alias("_sup"),
                          F.col("n").alias("_pred"), F.lit(0).cast("long").alias("_ok"))
    g = as_actual.unionByName(as_pred).groupBy(*by, "grade").agg(
        F.sum("_sup").alias("support"), F.sum("_pred").alias("_np"), F.sum("_ok").alias("_ok"))
    p = F.when(F.col("_np") > 0, F.col("_ok") / F.col("_np"))
    r = F.when(F.col("support") > 0, F.col("_ok") / F.col("support"))
    f1 = F.when(p.isNotNull() & r.isNotNull() & ((p + r) > 0), 2 * p * r / (p + r))
    return g.select(*by, "grade", "support", p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def agreement(conf: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and Cohen's kappa per group from confusion cells."""
    tot = conf.groupBy(*by).agg(F.sum("n").alias("_t"),
                                F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("_d"))
    a = conf.groupBy(*by, F.col("actual").alias("g")).agg(F.sum("n").alias("_a"))
    p = conf.groupBy(*by, F.col("predicted").alias("g")).agg(F.sum("n").alias("_p"))
    pe = a.join(p, by + ["g"], "inner").groupBy(*by).agg(F.sum(F.col("_a") * F.col("_p")).alias("_ap"))
    j = tot.join(pe, by, "left")
    po = F.col("_d") / F.col("_t")
    pe_c = F.coalesce(F.col("_ap"), F.lit(0)) / (F.col("_t") * F.col("_t"))
    kappa = F.when(pe_c != 1, (po - pe_c) / (1 - pe_c))
    return j.select(*by, F.col("_t").alias("n"), po.alias("accuracy"), kappa.alias("kappa"))


def auc(df: DataFrame, by: list[str], positive: Column, score: Column) -> DataFrame:
    """Area under the ROC curve per group: P(positive outscores negative), ties half.

    Rows are counted per distinct score first, so the ordered running sum runs
    over distinct scores (bounded after rounding), not over rows.
    """
    c = df.groupBy(*by, score.alias("_s")).agg(F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
    w = Window.partitionBy(*by).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    g = c.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                           F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2)).alias("_w"))
    a = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return g.select(*by, "n_pos", "n_neg", a.alias("auc"))
