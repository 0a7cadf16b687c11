"""Scoring service: request parsing and validation, scoring, reconciliation and usage reports."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.analytes import ANALYTES
from ..functions.payload import checked_instances, exploded_instances, plain_number, with_parsed_body
from ..functions.timeparts import hour_start, seconds_between, week_start
from ..operators.dedupe import once_per_key
from ..operators.intervals import join_containing_interval
from ..operators.linear import linear_expr, merge, moments_by, ols
from ..operators.medians import values_at_ranks
from ..operators.ranking import top_k
from ..operators.sessions import sessionize
from ..operators.sizes import broadcast_if_small
from ..session import use_utc
from ..sources.tables import Tables
from .examples import Lab
from .models import linear_quality_model
from .registry import DEFAULT_INSTANT, intervals_from_events, live_at

INSTANCE_COLUMNS = ["request_id", "instance_index", "sample_id", *ANALYTES, "valid", "reasons"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests once per request_id (client retries are identical copies)."""
    return once_per_key(requests, "request_id")


def request_instances(requests: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per instance of each request body, checked against the eleven-feature signature.

    Unparseable bodies give a single row with null ``instance_index`` and reason
    ``body:unparseable``.  ``carry`` names request columns to keep on each row.
    Input requests must already be distinct by request_id.
    """
    keep = ["request_id", *carry]
    return checked_instances(exploded_instances(with_parsed_body(requests, keep), keep), [*keep, "instance_index"])


def payload_formats(requests: DataFrame) -> DataFrame:
    keep = ["request_id", "client_id", "endpoint", "received_at"]
    p = with_parsed_body(requests, keep)
    return p.select(*keep, "body_format",
                    F.when(F.col("body_format").isNotNull(), F.size("instances")).cast("int").alias("n_instances"))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return distinct_requests(Tables(spark, base).score_requests)


def validate_request_instances(spark: SparkSession, base: str) -> DataFrame:
    return request_instances(_requests(spark, base))


def write_validated(instances: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid instances and, separately, rejected ones with their reasons."""
    instances.where("valid").drop("reasons").write.mode("overwrite").parquet(valid_path)
    instances.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)


def parse_request_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payload_formats(_requests(spark, base))


def dedupe_score_requests(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    cols = ["client_id", "endpoint", "sent_at", "received_at", "content_type", "payload"]
    g = Tables(spark, base).score_requests.groupBy("request_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count("*").alias("n_copies"))
    return g.select("request_id", *cols, "n_copies")


def late_requests(spark: SparkSession, base: str, late_seconds: float = 3600.0) -> DataFrame:
    r = _requests(spark, base).where(F.col("sent_at").isNotNull())
    d = seconds_between(F.col("received_at"), F.col("sent_at"))
    kind = F.when(d > late_seconds, F.lit("late")).when(d < 0, F.lit("clock_skew"))
    return r.select("request_id", "client_id", "endpoint", "sent_at", "received_at", d.alias("delay_seconds"),
                    kind.alias("kind")).where(F.col("kind").isNotNull())


def request_response_reconcile(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    req = t.score_requests.groupBy("request_id").agg(F.count("*").alias("_n"))
    resp = t.served_predictions.groupBy("request_id").agg(
        F.count_if(F.col("traffic_role") == "primary").alias("_p"), F.count_if(F.col("traffic_role") == "shadow").alias("_s"),
        F.count("*").alias("_r"))
    j = req.join(resp, "request_id", "full_outer")
    n_req = F.coalesce(F.col("_n"), F.lit(0))
    n_p = F.coalesce(F.col("_p"), F.lit(0))
    outcome = F.when(n_req == 0, F.lit("orphan_response")).when(n_p > 0, F.lit("answered")).otherwise(F.lit("unanswered"))
    return j.select("request_id", n_req.cast("long").alias("n_request_copies"), n_p.cast("long").alias("n_primary"),
                    F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("n_shadow"), outcome.alias("outcome"))


def client_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    raw = Tables(spark, base).score_requests
    day = F.to_date("received_at").alias("day")
    per_req = raw.groupBy("client_id", day, "request_id").agg(F.count("*").alias("_c"))
    reqs = per_req.groupBy("client_id", "day").agg(F.count("*").alias("n_requests"), F.sum(F.col("_c") - 1).alias("n_retry_copies"))
    inst = request_instances(distinct_requests(raw), ("client_id", "received_at")).groupBy(
        "client_id", F.to_date("received_at").alias("day")).agg(
        F.count("instance_index").alias("n_instances"), F.count_if(~F.col("valid")).alias("n_rejected"))
    return reqs.join(inst, ["client_id", "day"], "left").select(
        "client_id", "day", "n_requests", "n_retry_copies", F.coalesce("n_instances", F.lit(0)).alias("n_instances"),
        F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"))


def top_clients_daily(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    from pyspark.sql import Window
    r = _requests(spark, base).withColumn("day", F.to_date("received_at"))
    per = r.groupBy("day", "client_id").agg(F.count("*").alias("n_requests"))
    per = per.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(Window.partitionBy("day")))
    return top_k(per, ["day"], [F.desc("n_requests"), F.col("client_id")], k).select(
        "day", "rank", "client_id", "n_requests", "share")


def client_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    r = _requests(spark, base).select("client_id", "request_id", "received_at", "endpoint")
    s = sessionize(r, "client_id", "received_at", gap_minutes * 60, tiebreak="request_id")
    return s.groupBy("client_id", "session_no").agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count("*").alias("n_requests"), F.count_distinct("endpoint").alias("n_endpoints")).drop("session_no")


def approx_distinct_clients(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact request counts and HyperLogLog++ distinct callers per endpoint and day."""
    use_utc(spark)
    r = Tables(spark, base).score_requests
    return r.groupBy("endpoint", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("n_requests"), F.approx_count_distinct("client_id", rsd).alias("approx_clients"))


# ---------------------------------------------------------------- served responses

def served_values(served: DataFrame) -> DataFrame:
    """Successful responses exploded to one row per prediction, with its instance index."""
    ok = served.where(F.col("status_code") == 200)
    return ok.select("*", F.posexplode("predictions").alias("instance_index", "prediction")).drop("predictions")


def serving_health_hourly(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    use_utc(spark)
    s = Tables(spark, base).served_predictions
    code = F.col("status_code")
    g = s.groupBy("model_name", hour_start(F.col("served_at")).alias("hour")).agg(
        F.count("*").alias("n_responses"), F.count_if(code.between(400, 499)).alias("n_client_errors"),
        F.count_if(code.between(500, 599)).alias("n_server_errors"),
        F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_p"))
    return g.select("model_name", "hour", "n_responses", "n_client_errors", "n_server_errors",
                    (F.col("n_server_errors") / F.col("n_responses")).alias("error_rate"),
                    F.col("_p")[0].alias("latency_p50"), F.col("_p")[1].alias("latency_p95"))


def paired_predictions(served: DataFrame) -> DataFrame:
    """Predictions of the primary and the shadow version for the same instance, from the first successful response of each."""
    def first(role: str):
        response = F.struct("model_name", "model_version", "served_at", "predictions")
        return F.min_by(response, F.when(F.col("traffic_role") == role, F.col("response_id")))

    answered = served.where((F.col("status_code") == 200) & F.col("request_id").isNotNull()).groupBy("request_id").agg(
        first("primary").alias("_p"), first("shadow").alias("_s"))
    pairs = answered.where(F.col("_p").isNotNull() & F.col("_s").isNotNull()).select(
        "request_id", F.col("_p.served_at").alias("served_at"), F.col("_p.model_name").alias("model_name"),
        F.col("_p.model_version").alias("primary_version"), F.col("_s.model_version").alias("shadow_version"),
        F.posexplode(F.arrays_zip(F.col("_p.predictions").alias("a"), F.col("_s.predictions").alias("b"))).alias("instance_index", "_z"))
    return pairs.select("*", F.col("_z.a").alias("primary"), F.col("_z.b").alias("shadow")).drop("_z").where(
        F.col("primary").isNotNull() & F.col("shadow").isNotNull())


def champion_challenger_compare(spark: SparkSession, base: str, close: float = 0.5) -> DataFrame:
    use_utc(spark)
    pairs = paired_predictions(Tables(spark, base).served_predictions)
    d = F.col("shadow") - F.col("primary")
    return pairs.groupBy(F.to_date("served_at").alias("day"), "model_name", "primary_version", "shadow_version").agg(
        F.count("*").alias("n_pairs"), F.avg(d).alias("mean_diff"), F.avg(F.abs(d)).alias("mean_abs_diff"),
        F.avg((F.abs(d) <= close).cast("double")).alias("share_close"))


def served_outcome_evaluation(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    t = lab.tables
    vals = served_values(t.served_predictions.where(F.col("model_name").isin("wine-quality", "wine-quality-white")))
    inst = request_instances(distinct_requests(t.score_requests)).where(F.col("instance_index").isNotNull()).select(
        "request_id", "instance_index", "sample_id")
    j = vals.join(inst, ["request_id", "instance_index"]).join(lab.labels.select("sample_id", "quality"), "sample_id")
    e = F.col("prediction") - F.col("quality")
    return j.groupBy("model_name", "model_version", "traffic_role", week_start(F.col("served_at")).alias("week_start")).agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def prediction_drift_daily(spark: SparkSession, base: str, reference_days: int = 7) -> DataFrame:
    use_utc(spark)
    v = served_values(Tables(spark, base).served_predictions.where(F.col("traffic_role") == "primary"))
    keys = ["model_name", "model_version"]
    first = v.groupBy(*keys).agg(F.min("served_at").alias("_first"))
    vj = v.join(broadcast_if_small(first), keys)  # one version can have most of the traffic
    in_ref = F.col("served_at") < F.col("_first") + F.expr(f"INTERVAL {reference_days} DAYS")
    ref = vj.where(in_ref).groupBy(*keys).agg(F.avg("prediction").alias("_rm"), F.stddev_samp("prediction").alias("_rs"))
    daily = v.groupBy(*keys, F.to_date("served_at").alias("day")).agg(
        F.count("*").alias("n"), F.avg("prediction").alias("mean"), F.stddev_samp("prediction").alias("stddev"))
    j = daily.join(ref, keys, "left")
    z = F.when(F.col("_rs") != 0, (F.col("mean") - F.col("_rm")) / F.col("_rs"))
    return j.select(*keys, "day", "n", "mean", "stddev", z.alias("z_shift"))


def feature_drift_psi(spark: SparkSession, base: str, bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """Weekly population stability index of each served feature against training deciles."""
    lab = Lab(spark, base)
    ref = lab.examples.where(F.col("fold") != 0).persist()  # read for the edges, then for the bins between them
    long = ref.unpivot(["sample_id"], ANALYTES, "feature", "value")
    ranks = [lambda n, j=j: F.ceil(F.lit(j) * n / F.lit(bins)) for j in range(1, bins)]
    edges = values_at_ranks(long, ["feature"], "value", ranks)
    edges = edges.select("feature", F.array(*[F.col(f"_r{i}") for i in range(bins - 1)]).alias("edges"),
                         F.col("_n").alias("_n"))
    edges = spark.createDataFrame(edges.collect(), edges.schema)  # a row for each feature

    def bin_of(x):
        return sum((F.when(F.col("edges")[i] < x, 1).otherwise(0) for i in range(bins - 1)), F.lit(0))

    ref_b = long.join(F.broadcast(edges), "feature").groupBy("feature", bin_of(F.col("value")).alias("bin")).agg(
        (F.count("*") / F.first("_n")).alias("r"))
    ref_b = spark.createDataFrame(ref_b.collect(), ref_b.schema)  # a row for each feature and bin
    ref.unpersist()
    served = request_instances(distinct_requests(lab.tables.score_requests), ("received_at",)).where("valid")
    s_long = served.select(week_start(F.col("received_at")).alias("week_start"), *ANALYTES).unpivot(
        ["week_start"], ANALYTES, "feature", "value")
    s_b = s_long.join(F.broadcast(edges.drop("_n")), "feature").groupBy("feature", "week_start", bin_of(F.col("value")).alias("bin")).agg(
        F.count("*").alias("_c"))
    # bins and totals come from one grouping, so that requests are parsed once
    weeks = s_b.groupBy("feature", "week_start").agg(F.sum("_c").alias("n_served"), F.map_from_entries(F.collect_list(F.struct("bin", "_c"))).alias("_counts"))
    grid = weeks.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).withColumn("_c", F.col("_counts")[F.col("bin")])
    j = grid.join(ref_b, ["feature", "bin"], "left")
    s = F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col("n_served"), F.lit(0.0))
    s = F.when(s == 0, F.lit(floor)).otherwise(s)
    r = F.when(F.coalesce(F.col("r"), F.lit(0.0)) == 0, F.lit(floor)).otherwise(F.col("r"))
    return j.groupBy("feature", "week_start", "n_served").agg(F.sum((s - r) * F.log(s / r)).alias("psi")).select(
        "feature", "week_start", "n_served", "psi")


# ---------------------------------------------------------------- scoring

def batch_scores(unlabelled: DataFrame, model_expr, intervals: DataFrame, model_name: str, at: str) -> DataFrame:
    """Score rows and tag them with ``model_name``'s Production version live at ``at``."""
    at_c = F.lit(at).cast("timestamp")
    live = live_at(intervals.where((F.col("model_name") == model_name) & (F.col("stage") == "Production")), at_c)
    version = live.agg(F.max("version")).first()[0]
    return unlabelled.select("sample_id", "color", model_expr.alias("prediction"), F.lit(model_name).alias("model_name"),
                             F.lit(version).cast("int").alias("model_version"), at_c.alias("scored_at"))


def write_scores(scores: DataFrame, path: str) -> None:
    """Write predictions partitioned by scoring date; a rerun replaces only its own dates."""
    (scores.withColumn("scored_date", F.to_date("scored_at")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("scored_date").parquet(path))


def batch_score_unlabelled(spark: SparkSession, base: str, at: str = DEFAULT_INSTANT) -> DataFrame:
    lab = Lab(spark, base)
    model = linear_quality_model(lab.examples)
    scored = lab.unlabelled.withColumn("is_red", (F.col("color") == "red").cast("double"))
    return batch_scores(scored, model.expr(), intervals_from_events(lab.tables.registry_events), "wine-quality", at)


def score_with_linear(instances: DataFrame, intercept: float, weights: dict[str, float]) -> DataFrame:
    return instances.withColumn("prediction", linear_expr(intercept, weights))


def score_instances_by_live_version(instances: DataFrame, intervals: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Score each instance with the Production version of its endpoint's model live at arrival.

    ``coefficients`` has (model_name, version, term, coefficient); it is pivoted to
    one row per version, so the join to instances is on (model_name, version).
    """
    prod = intervals.where(F.col("stage") == "Production").select("model_name", "version", "valid_from", "valid_to")
    tagged = join_containing_interval(instances, prod, "model_name", "model_name", "received_at")
    wide = coefficients.groupBy("model_name", "version").pivot("term", ["intercept", *ANALYTES]).agg(F.first("coefficient"))
    wide = wide.select("model_name", "version", *[F.col(t).alias(f"_w_{t}") for t in ["intercept", *ANALYTES]])
    j = tagged.join(wide, ["model_name", "version"], "left")
    pred = linear_expr(F.col("_w_intercept"), {f: F.col(f"_w_{f}") for f in ANALYTES})
    known = F.when(F.col("_w_intercept").isNotNull(), F.col("version"))
    return j.select("request_id", "instance_index", "model_name", "received_at", known.alias("model_version"),
                    pred.alias("prediction"))


def valid_instances(spark: SparkSession, base: str) -> DataFrame:
    """Valid request instances with their request's endpoint (as model_name) and arrival time."""
    inst = request_instances(_requests(spark, base), ("endpoint", "received_at")).where("valid")
    return inst.withColumnRenamed("endpoint", "model_name")


def logistic_predictor(intercept: float, weights: list[float]) -> Callable:
    """A ``make_predict_fn`` for ``predict_batch_udf``: builds the model once per Python worker."""
    def make_predict_fn():
        import numpy as np
        w = np.asarray(weights, dtype=float)

        def predict(x):
            return 1.0 / (1.0 + np.exp(-(x @ w + intercept)))
        return predict
    return make_predict_fn


def score_python(instances: DataFrame, make_predict_fn: Callable, features: list[str] = ANALYTES,
                 batch_size: int = 1024) -> DataFrame:
    """Probabilities from a caller-supplied Python model, Arrow-batched through ``predict_batch_udf``."""
    from pyspark.ml.functions import predict_batch_udf
    udf = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(features)]])
    probability = udf(F.array(*[F.col(f).cast("double") for f in features]))
    both = F.transform(F.array(probability), lambda p: F.struct(p.alias("probability"), (p >= 0.5).cast("int").alias("label")))
    return instances.select("request_id", "instance_index", F.inline(both))  # the model stands once in the plan


def version_coefficients(spark: SparkSession, lab: Lab) -> DataFrame:
    """Linear coefficients (model_name, version, term, coefficient) for every registered version.

    Each version is refitted from its source run's parameters: ridge penalty
    ``reg_param`` (0 when absent or not a number) on standardized analytes, trained
    on the training folds of the color named by the run's ``color`` parameter (all
    colors otherwise, and white only for the white-wine model).  The moments are one
    aggregate per color; each version is then a small solve on the driver.
    """
    events = lab.tables.registry_events
    created = events.where(F.col("event_type") == "created").groupBy("model_name", "version").agg(
        F.min_by("run_id", F.struct("event_time", "event_id")).alias("run_id"))
    params = lab.tables.run_params.dropDuplicates(["run_id", "param_key"]).groupBy("run_id").agg(
        F.max(F.when(F.col("param_key") == "reg_param", plain_number(F.trim(F.col("param_value"))))).alias("reg"),
        F.max(F.when(F.col("param_key") == "color", F.lower(F.trim(F.col("param_value"))))).alias("color"))
    # one row per registered version: the registry is a small reference table
    versions = created.join(params, "run_id", "left").collect()
    train = lab.examples.where(F.col("fold") != 0)
    mom = moments_by(train, ANALYTES + ["quality"], ["color"])
    by_color = {k[0]: m for k, m in mom.items() if k[0] in ("red", "white")}
    rows = []
    for v in versions:
        color = "white" if v["model_name"].endswith("-white") else v["color"]
        m = by_color.get(color) if color in ("red", "white") else merge(list(by_color.values()))
        if m is None or m.n < 2:
            continue
        ridge = v["reg"] if v["reg"] is not None and v["reg"] >= 0 else 0.0
        b, w = ols(m, ANALYTES, "quality", ridge, standardize=True)
        rows.append((v["model_name"], int(v["version"]), "intercept", b))
        rows += [(v["model_name"], int(v["version"]), f, x) for f, x in zip(ANALYTES, w)]
    return spark.createDataFrame(rows, "model_name string, version int, term string, coefficient double")


def score_by_live_version(spark: SparkSession, base: str, coefficients: DataFrame | None = None) -> DataFrame:
    """Valid instances scored by ``coefficients``, or by versions refitted from their source runs."""
    lab = Lab(spark, base)
    inst = request_instances(distinct_requests(lab.tables.score_requests), ("endpoint", "received_at")).where("valid")
    inst = inst.withColumnRenamed("endpoint", "model_name")
    intervals = intervals_from_events(lab.tables.registry_events)
    return score_instances_by_live_version(inst, intervals, coefficients or version_coefficients(spark, lab))


CLASSIFIER_ENDPOINT = "good-wine-classifier"


def good_wine_weights(examples: DataFrame, reg_param: float = 0.0) -> tuple[float, list[float]]:
    """Intercept and analyte weights of a logistic model of good wine (quality >= 7) on the training folds."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    train = examples.where(F.col("fold") != 0).withColumn("good", (F.col("quality") >= 7).cast("double"))
    vec = VectorAssembler(inputCols=ANALYTES, outputCol="features").transform(train)
    m = LogisticRegression(featuresCol="features", labelCol="good", regParam=reg_param, maxIter=100).fit(vec)
    return float(m.intercept), [float(x) for x in m.coefficients.toArray()]


def score_python_model(spark: SparkSession, base: str, weights: tuple[float, list[float]] | None = None) -> DataFrame:
    """Valid classifier requests scored by a Python logistic model with the given intercept and weights,
    by default those fitted on the labelled wines."""
    lab = Lab(spark, base)
    b, w = weights or good_wine_weights(lab.examples)
    inst = request_instances(distinct_requests(lab.tables.score_requests), ("endpoint",)).where(
        F.col("valid") & (F.col("endpoint") == CLASSIFIER_ENDPOINT))
    return score_python(inst, logistic_predictor(b, w))
