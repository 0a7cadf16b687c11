"""Whether served requests and models can be trusted: wines unlike the training data, callers whose
values differ from the lab's, challengers that do better than the live model, and responses that
should not have been given."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES, is_finite
from ..operators.intervals import join_containing_interval
from ..operators.linear import Moments, determined, moments_by
from ..session import use_utc
from ..sources.tables import Tables
from .examples import Lab
from .registry import intervals_from_events
from .serving import distinct_requests, paired_predictions, request_instances

REGRESSION_MODELS = ["wine-quality", "wine-quality-white"]


# ---------------------------------------------------------------- wines unlike any in training

def mahalanobis(m: Moments, features: list[str]) -> Column:
    """Distance of a row from the mean of ``m``, in the metric of its sample covariance, which must have an inverse."""
    at = [m.index(f) for f in features]
    deviation = m.sd_samp()[at]
    correlation = m.comoment[np.ix_(at, at)] / (m.n - 1) / np.outer(deviation, deviation)
    forms = np.linalg.inv(np.linalg.cholesky(correlation)) / deviation
    centered = [F.col(f) - F.lit(float(mean)) for f, mean in zip(features, m.mean[at], strict=True)]
    # one array per row, so that each form is computed once before it is squared
    values = F.array(*[reduce(add, [c * F.lit(float(w)) for c, w in zip(centered[:i + 1], form, strict=False)]) for i, form in enumerate(forms)])
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v))


def extrapolated(instances: DataFrame, train: DataFrame, features: list[str] = ANALYTES) -> DataFrame:
    """``instances`` farther from the training rows' mean than any of these, with ``distance`` and ``max_training_distance``.

    There are none if the training rows' covariance has no inverse.
    """
    m = moments_by(train, features)[()]
    if not determined(m, features):
        return instances.where(F.lit(False)).withColumns({"distance": F.lit(0.0), "max_training_distance": F.lit(0.0)})
    distance = mahalanobis(m, features)
    farthest = train.agg(F.max(distance)).first()[0]
    return instances.withColumn("distance", distance).where(F.col("distance") > farthest).withColumn("max_training_distance", F.lit(farthest))


def extrapolated_requests(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    instances = request_instances(distinct_requests(lab.tables.score_requests), ("endpoint",)).where("valid")
    return extrapolated(instances, lab.examples.where("fold <> 0")).select(
        "request_id", "instance_index", "sample_id", "endpoint", "distance", "max_training_distance")


# ---------------------------------------------------------------- sent values against the lab's

def sent_against_lab(instances: DataFrame, features: DataFrame) -> DataFrame:
    """Per ``client_id`` and feature, how the values sent for known wines compare with the lab's.

    A difference is ``off`` if it exceeds the feature's standard deviation over all wines. Everything
    is one aggregate with a column for each feature, so no row is repeated for its features.
    """
    deviations = features.agg(*[F.stddev_samp(f).alias(f) for f in ANALYTES]).first()
    lab = features.select("sample_id", *[F.col(f).alias(f"_{f}") for f in ANALYTES])
    matched = instances.select("client_id", "sample_id", *ANALYTES).where(F.col("sample_id").isNotNull()).join(lab, "sample_id")

    def compared(f: str) -> Column:
        both = F.col(f).isNotNull() & F.col(f"_{f}").isNotNull()
        apart = F.when(both, F.abs(F.col(f) - F.col(f"_{f}")))
        return F.struct(
            F.lit(f).alias("feature"), F.count(apart).alias("n"), F.avg(F.when(both, F.col(f))).alias("mean_sent"), F.avg(F.when(both, F.col(f"_{f}"))).alias("mean_lab"),
            F.avg(apart).alias("mean_abs_diff"), F.avg((apart > F.lit(deviations[f]).cast("double")).cast("double")).alias("share_off")).alias(f)

    return matched.groupBy("client_id").agg(*[compared(f) for f in ANALYTES]).select("client_id", F.inline(F.array(*ANALYTES))).where("n > 0")


def training_serving_skew(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    return sent_against_lab(request_instances(distinct_requests(lab.tables.score_requests), ("client_id",)), lab.features)


# ---------------------------------------------------------------- challenger against live model

def promotion_test(pairs: DataFrame) -> DataFrame:
    """Per model and pair of versions, whether the shadow's errors are smaller by more than two standard errors.

    ``pairs`` has ``primary`` and ``shadow`` predictions with the wine's ``quality``. A wine's pairs are
    averaged first, so that one scored many times counts once.
    """
    versions = ["model_name", "primary_version", "shadow_version"]
    wines = pairs.groupBy(*versions, "sample_id").agg(
        F.avg(F.abs(F.col("primary") - F.col("quality"))).alias("primary"), F.avg(F.abs(F.col("shadow") - F.col("quality"))).alias("shadow"))
    gain = F.col("primary") - F.col("shadow")
    tested = wines.groupBy(*versions).agg(
        F.count("*").alias("n_samples"), F.avg("primary").alias("mae_primary"), F.avg("shadow").alias("mae_shadow"),
        F.avg(gain).alias("mean_gain"), (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("stderr"))
    return tested.withColumn("promote", F.col("mean_gain") > 2 * F.col("stderr"))


def challenger_promotion_test(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    pairs = paired_predictions(lab.tables.served_predictions.where(F.col("model_name").isin(REGRESSION_MODELS)))
    known = F.col("primary_version").isNotNull() & F.col("shadow_version").isNotNull()
    pairs = pairs.where(known & is_finite(F.col("primary")) & is_finite(F.col("shadow")))
    # Bodies are costly to parse, so only those of requests that both versions answered are. An unparseable body has no
    # index; -1 matches no pair either, and spares a filter on the index, which would parse all bodies before the first join.
    requests = distinct_requests(lab.tables.score_requests).join(pairs.select("request_id"), "request_id", "left_semi")
    wines = request_instances(requests).select("request_id", F.coalesce("instance_index", F.lit(-1)).alias("instance_index"), "sample_id")
    return promotion_test(pairs.join(wines, ["request_id", "instance_index"]).join(lab.labels.select("sample_id", "quality"), "sample_id"))


# ---------------------------------------------------------------- responses that should not have been given

def response_problems(served: DataFrame, requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Successful responses with what is wrong with each, in alphabetical order; those without a problem are left out.

    ``requests`` may hold retries. A body that can't be parsed has no instances, and a response to an
    unknown request is only judged by its version.
    """
    once = distinct_requests(requests)
    checked = request_instances(once).groupBy("request_id").agg(
        F.count("instance_index").alias("_instances"), F.count_if(~F.col("valid")).alias("_invalid"))
    # a body can be a list without instances, so requests are joined beside their instances
    known = once.select("request_id", F.col("endpoint").alias("_endpoint")).join(checked, "request_id", "left")
    stage = F.when(F.col("traffic_role") == "shadow", "Staging").otherwise("Production")
    responses = served.where(F.col("status_code") == 200).withColumn("_live", F.struct("model_name", stage.alias("stage")))
    live = intervals.select(F.struct("model_name", "stage").alias("_of"), F.col("version").alias("_version"), "valid_from", "valid_to")
    judged = join_containing_interval(responses, live, "_live", "_of", "served_at").join(known, "request_id", "left")

    answered = F.col("_endpoint").isNotNull()
    given = F.coalesce(F.size("predictions"), F.lit(0))
    tests = {
        "invalid_input": answered & (F.coalesce("_invalid", F.lit(0)) > 0),
        "other_model": answered & (F.col("model_name") != F.col("_endpoint")),
        "unknown_request": ~answered,
        "version_not_live": ~F.coalesce(F.col("model_version") == F.col("_version"), F.lit(False)),
        "wrong_count": answered & (given != F.coalesce("_instances", F.lit(0))),
    }
    problems = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return judged.select("response_id", "request_id", "model_name", "model_version", "traffic_role", "served_at",
                         problems.alias("problems")).where(F.size("problems") > 0)


def audit_served_predictions(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return response_problems(t.served_predictions, t.score_requests, intervals_from_events(t.registry_events))
