"""Training-run history: metric summaries, rankings, typed parameters and run health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import is_finite
from ..functions.payload import plain_number
from ..functions.timeparts import hours_between, seconds_between, week_start
from ..operators.medians import group_median
from ..operators.ranking import top_k
from ..session import use_utc
from ..sources.tables import Tables


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Per run and metric: finite count, non-finite count, latest, last step, lowest, highest.

    Latest is the finite value with the greatest (step, logged_at, value), found with
    ``max_by`` so a long curve never sorts in one task.
    """
    m = metrics.dropDuplicates()
    ok = is_finite(F.col("value"))
    fin = F.when(ok, F.struct("step", "logged_at", "value"))
    g = m.groupBy("run_id", "metric_key").agg(
        F.count_if(ok).alias("n_values"), F.count_if(~ok).alias("n_nonfinite"),
        F.max(fin).alias("_last"), F.min(F.when(ok, F.col("value"))).alias("lowest"),
        F.max(F.when(ok, F.col("value"))).alias("highest"))
    return g.select("run_id", "metric_key", "n_values", "n_nonfinite", F.col("_last.value").alias("latest"),
                    F.col("_last.step").alias("last_step"), "lowest", "highest")


def summarize_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return metric_summary(Tables(spark, base).run_metrics)


def best_runs(runs: DataFrame, summary: DataFrame, metric: str = "mae", k: int = 3, ascending: bool = True) -> DataFrame:
    cand = runs.where((F.col("status") == "FINISHED") & (F.col("lifecycle_stage") == "active")).join(
        summary.where((F.col("metric_key") == metric) & F.col("latest").isNotNull()).select(
            "run_id", F.col("latest").alias("value")), "run_id")
    order = F.col("value").asc() if ascending else F.col("value").desc()
    return top_k(cand, ["experiment_id"], [order, F.col("run_id")], k).select(
        "experiment_id", "rank", "run_id", "run_name", "value")


def rank_runs(spark: SparkSession, base: str, metric: str = "mae", k: int = 3, ascending: bool = True) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return best_runs(t.runs, metric_summary(t.run_metrics), metric, k, ascending)


PARAM_KEYS = ["model_type", "reg_param", "elastic_net", "max_depth", "num_trees", "layers", "features", "color", "seed"]


def run_params_wide(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    p = t.run_params.groupBy("run_id").pivot("param_key", PARAM_KEYS).agg(F.first("param_value"))
    j = t.runs.select("run_id").join(p, "run_id", "left")

    def num(c, typ):
        return plain_number(F.trim(F.col(c))) if typ == "double" else F.trim(F.col(c)).try_cast(typ)

    feats = F.filter(F.transform(F.split(F.col("features"), ","), lambda s: F.trim(s)), lambda s: s != "")
    return j.select("run_id", "model_type", num("reg_param", "double").alias("reg_param"),
                    num("elastic_net", "double").alias("elastic_net"), num("max_depth", "int").alias("max_depth"),
                    num("num_trees", "int").alias("num_trees"), "layers", feats.alias("features"),
                    F.lower(F.trim(F.col("color"))).alias("color"), num("seed", "int").alias("seed"))


def smoothed_training_curves(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    use_utc(spark)
    m = Tables(spark, base).run_metrics.where((F.col("metric_key") == "train_loss") & is_finite(F.col("value")))
    kept = m.groupBy("run_id", "step").agg(F.max(F.struct("logged_at", "value")).alias("_k")).select(
        "run_id", "step", F.col("_k.value").alias("value"))
    w = Window.partitionBy("run_id").orderBy("step").rangeBetween(-(window - 1), 0)
    return kept.select("run_id", "step", "value", F.avg("value").over(w).alias("moving_avg"))


def stale_running_runs(spark: SparkSession, base: str, as_of: str | None = None, idle_hours: float = 24.0) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    last = t.run_metrics.groupBy("run_id").agg(F.max("logged_at").alias("_last"))
    cand = t.runs.where((F.col("status") == "RUNNING") & (F.col("lifecycle_stage") == "active")).join(last, "run_id", "left")
    at = F.lit(as_of).cast("timestamp") if as_of else F.lit(t.run_metrics.agg(F.max("logged_at")).first()[0])
    act = F.coalesce(F.col("_last"), F.col("start_time"))
    out = cand.select("run_id", "experiment_id", "user_name", "start_time", act.alias("last_activity"),
                      hours_between(at, act).alias("idle_hours"))
    return out.where(F.col("idle_hours") > idle_hours)


def weekly_run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    r = Tables(spark, base).runs.withColumn("week_start", week_start(F.col("start_time")))
    g = r.groupBy("experiment_id", "week_start").agg(
        F.count("*").alias("n_runs"), F.count_if(F.col("status").isin("FAILED", "KILLED")).alias("n_failed"))
    dur = r.where(F.col("end_time").isNotNull()).withColumn(
        "_min", seconds_between(F.col("end_time"), F.col("start_time")) / 60)
    med = group_median(dur, ["experiment_id", "week_start"], "_min", "median_minutes")
    return g.join(med, ["experiment_id", "week_start"], "left").select(
        "experiment_id", "week_start", "n_runs", "n_failed", (F.col("n_failed") / F.col("n_runs")).alias("share_failed"),
        "median_minutes")


def search_run_summary(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    mae = metric_summary(t.run_metrics).where(F.col("metric_key") == "mae").select("run_id", F.col("latest").alias("_mae"))
    kids = t.runs.where(F.col("parent_run_id").isNotNull()).join(mae, "run_id", "left")
    best = F.min(F.when(F.col("_mae").isNotNull(), F.struct("_mae", "run_id")))
    g = kids.groupBy(F.col("parent_run_id").alias("run_id")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("status") == "FINISHED").alias("n_finished_children"),
        best.alias("_b"))
    return g.select("run_id", "n_children", "n_finished_children", F.col("_b.run_id").alias("best_child_run_id"),
                    F.col("_b._mae").alias("best_child_mae"))


# ---------------------------------------------------------------- what parameters explain

def same_value(text: Column) -> Column:
    """``text`` in a form that equal parameter values share: trimmed and in lower case, numbers as their digits and power of ten.

    Numbers are never rounded, so long seeds stay apart: ``0.10`` is ``1e-1``, ``-20`` is ``-2e1``.
    """
    plain = F.lower(F.trim(text))
    number = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:e([+-]?[0-9]+))?$"
    fraction, exponent = F.regexp_extract(plain, number, 3), F.regexp_extract(plain, number, 4)
    digits = F.concat(F.regexp_extract(plain, number, 2), fraction)
    short = F.regexp_replace(digits, "0+$", "")
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("bigint")) - F.length(fraction) + F.length(digits) - F.length(short)
    sign = F.when(F.regexp_extract(plain, number, 1) == "-", "-").otherwise("")
    size = F.when(short == "", F.lit("0")).otherwise(F.concat(sign, F.regexp_replace(short, "^0+", ""), F.lit("e"), power.cast("string")))
    return F.when(plain.rlike(number) & plain.rlike(r"^[+-]?\.?[0-9]"), F.coalesce(size, plain)).otherwise(plain)


def explained_by_parameters(errors: DataFrame, params: DataFrame) -> DataFrame:
    """Per experiment and parameter, the share of the runs' variance in ``mae`` that its values explain.

    Both variances are divided by their degrees of freedom, so a parameter with many values gains
    nothing from their number. ``errors`` has ``run_id, experiment_id, mae``. Runs are reduced to a row
    for each value before anything is joined.
    """
    keys = ["experiment_id", "param_key"]
    rows = params.dropDuplicates(["run_id", "param_key"]).join(errors, "run_id").select(*keys, same_value(F.col("param_value")).alias("value"), "mae")
    n = F.count("mae")
    within = rows.groupBy(*keys, "value").agg((F.var_pop("mae") * n).alias("w")).groupBy(*keys).agg(
        F.count("*").alias("n_values"), F.sum("w").alias("w"))
    total = rows.groupBy(*keys).agg(n.alias("n_runs"), (F.var_pop("mae") * n).alias("t"), (F.min("mae") < F.max("mae")).alias("differ"))
    left = (F.col("w") / (F.col("n_runs") - F.col("n_values"))) / (F.col("t") / (F.col("n_runs") - 1))
    return total.join(within, keys).where("n_values > 1").select(
        *keys, "n_runs", "n_values", F.when(F.col("differ") & (F.col("n_runs") > F.col("n_values")), 1 - left).alias("explained"))


def parameter_importance(spark: SparkSession, base: str) -> DataFrame:
    """Which parameters made finished runs better or worse, by their final mean absolute error."""
    use_utc(spark)
    t = Tables(spark, base)
    final = metric_summary(t.run_metrics.where(F.col("metric_key") == "mae")).where("latest IS NOT NULL").select("run_id", F.col("latest").alias("mae"))
    finished = t.runs.where((F.col("status") == "FINISHED") & (F.col("lifecycle_stage") == "active")).select("run_id", "experiment_id")
    return explained_by_parameters(finished.join(final, "run_id"), t.run_params)
