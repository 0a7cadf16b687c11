"""Lab ingest: curated readings, quarantine, the sample registry and the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES, canonical_analyte, is_finite, unit_factor
from ..functions.binding import let
from ..functions.hashing import hash_fold
from ..functions.timeparts import hours_between, month_start, week_start
from ..operators.dedupe import once_per_key
from ..operators.sizes import broadcast_if_small
from ..session import use_utc
from ..sources.tables import SCHEMAS, Tables
from ..sources.versioned import read_latest, write_next

READING_COLUMNS = ["reading_id", "sample_id", "analyte", "value", "replicate", "instrument_id",
                   "measured_at", "exported_at"]
QC_LOT = "QC-CONTROL-A"


def classify_readings(readings: DataFrame) -> DataFrame:
    """Each raw reading with its canonical analyte, canonical value and first failing check.

    Checks, in order: unknown_analyte, void_status, missing_value (null, NaN or
    infinite), negative_value, unknown_unit.  ``reason`` is null for valid readings.
    """
    value = F.col("value")

    def classified(analyte: Column, factor: Column) -> Column:
        reason = (F.when(analyte.isNull(), F.lit("unknown_analyte"))
                  .when(F.lower(F.trim(F.col("status"))) == "void", F.lit("void_status"))
                  .when(~is_finite(value), F.lit("missing_value"))
                  .when(value < 0, F.lit("negative_value"))
                  .when(factor.isNull(), F.lit("unknown_unit")))
        return F.struct(analyte.alias("_analyte"), (value * factor).alias("_value"), reason.alias("reason"))

    found = let(canonical_analyte(F.col("analyte")), lambda a: let(unit_factor(a, F.col("unit")), lambda f: classified(a, f)))
    return readings.select("*", F.inline(F.array(found)))  # the checks stand once in the plan, however often their columns are used


def curated_readings(readings: DataFrame) -> DataFrame:
    """Valid readings, once per reading_id, in canonical names and units."""
    c = classify_readings(once_per_key(readings, "reading_id")).where(F.col("reason").isNull())
    return c.select("reading_id", "sample_id", F.col("_analyte").alias("analyte"), F.col("_value").alias("value"),
                    "replicate", "instrument_id", "measured_at", "exported_at")


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Invalid readings, once per reading_id, as stored, with the first failing check."""
    c = classify_readings(once_per_key(readings, "reading_id")).where(F.col("reason").isNotNull())
    return c.select("reading_id", "sample_id", "analyte", "unit", "reason")


def write_curated(readings: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Write curated and quarantined readings; rerunning over the same files rewrites the same rows."""
    curated_readings(readings).write.mode("overwrite").parquet(curated_path)
    rejected_readings(readings).write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------- sample registry

def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with copies removed: equal (sample_id, updated_at) means the same delivery."""
    return deliveries.dropDuplicates(["sample_id", "updated_at"])


ATTRIBUTES = ["winery_id", "color", "grape_variety", "vintage", "lot_code", "remarks"]


def cleaned_attributes(deliveries: DataFrame) -> DataFrame:
    """Deliveries with colors in lower case, unknown ones null, and zero vintages null."""
    color = F.lower(F.trim(F.col("color")))
    return deliveries.withColumns({"color": F.when(color.isin("red", "white"), color),
                                   "vintage": F.when(F.col("vintage") != 0, F.col("vintage"))})


def history_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every state of each sample's registration, from the delivery that brought it to the next change.

    ``changed`` names the attributes that differ from the state before; nulls equal each other
    only. A sample has few deliveries once copies are gone, so one task can order them.
    """
    order = Window.partitionBy("sample_id").orderBy("updated_at")
    seen = cleaned_attributes(distinct_deliveries(deliveries)).withColumn("before", F.lag(F.struct(*ATTRIBUTES)).over(order))
    differs = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"before.{a}")), F.lit(a)) for a in sorted(ATTRIBUTES)]))
    none = F.array().cast("array<string>")
    states = seen.withColumn("changed", F.when(F.col("before").isNull(), none).otherwise(differs)).where(
        F.col("before").isNull() | (F.size("changed") > 0))
    return states.select("sample_id", F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(order).alias("valid_to"), *ATTRIBUTES, "changed")


def registry_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """One current row per sample: the newest delivery wins, cleaned of casing and zero vintages."""
    d = cleaned_attributes(distinct_deliveries(deliveries))
    g = d.groupBy("sample_id").agg(
        F.max_by(F.struct(*ATTRIBUTES, "updated_at"), F.col("updated_at")).alias("_c"),
        F.min("received_at").alias("first_received_at"),
        F.count("*").alias("n_deliveries"),
    )
    return g.select("sample_id", *[F.col(f"_c.{a}").alias(a) for a in ATTRIBUTES],
                    "first_received_at", F.col("_c.updated_at").alias("updated_at"), "n_deliveries")


def add_deliveries(spark: SparkSession, deliveries_root: str, batch: DataFrame) -> DataFrame:
    """Add a batch to the versioned delivery table, which holds each distinct delivery once, and return it."""
    current = read_latest(spark, deliveries_root, SCHEMAS["wine_samples"])
    path = write_next(distinct_deliveries(batch if current is None else current.unionByName(batch)), deliveries_root)
    return spark.read.schema(SCHEMAS["wine_samples"]).parquet(path)


def merge_delivery_batch(spark: SparkSession, deliveries_root: str, batch: DataFrame) -> DataFrame:
    """Merge a delivery batch into the versioned delivery table and return the registry.

    Applying batches in any order, in any split, or twice yields the same registry; an
    older delivery never wins over a newer one because the registry always takes the
    greatest updated_at.
    """
    return registry_from_deliveries(add_deliveries(spark, deliveries_root, batch))


def merge_history_batch(spark: SparkSession, deliveries_root: str, history_root: str, batch: DataFrame) -> DataFrame:
    """Merge a delivery batch and write the history that follows as its next version.

    A late delivery corrects the periods around it, and a batch applied again changes nothing.
    """
    path = write_next(history_from_deliveries(add_deliveries(spark, deliveries_root, batch)), history_root)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- features and labels

def feature_table(curated: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered sample with valid readings: the mean of each analyte.

    Readings are aggregated per sample first (the QC sample's tenth of all readings
    collapses map-side), then joined to the registry on sample_id.
    """
    per = curated.groupBy("sample_id").agg(
        *[F.avg(F.when(F.col("analyte") == a, F.col("value"))).alias(a) for a in ANALYTES],
        F.count("*").alias("n_readings"),
    )
    return per.join(registry.select("sample_id", "color"), "sample_id", "inner").select(
        "sample_id", "color", *ANALYTES, "n_readings")


def write_feature_table(features: DataFrame, root: str) -> str:
    """Write features as the next version of the table under ``root`` and return its folder."""
    return write_next(features, root)


def complete_features(features: DataFrame) -> DataFrame:
    """Rows of known color with all eleven analytes present."""
    cond = F.col("color").isin("red", "white")
    for a in ANALYTES:
        cond = cond & F.col(a).isNotNull()
    return features.where(cond)


def assign_folds(df: DataFrame, key: str = "sample_id", k: int = 5, seed: int = 42) -> DataFrame:
    return df.withColumn("fold", hash_fold(F.col(key), k, seed))


def sample_folds(samples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    return assign_folds(samples.select("sample_id").distinct(), "sample_id", k, seed)


# ---------------------------------------------------------------- jobs

def _curated(t: Tables) -> DataFrame:
    return curated_readings(t.lab_readings)


def _registry(t: Tables) -> DataFrame:
    return registry_from_deliveries(t.wine_samples)


def ingest_lab_readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return _curated(Tables(spark, base))


def quarantine_lab_readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return rejected_readings(Tables(spark, base).lab_readings)


def sample_registry_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of each sample's registration with its validity period."""
    use_utc(spark)
    return history_from_deliveries(Tables(spark, base).wine_samples)


def upsert_sample_registry(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return _registry(Tables(spark, base))


def wine_feature_table(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return feature_table(_curated(t), _registry(t))


def assign_sample_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    use_utc(spark)
    return sample_folds(Tables(spark, base).wine_samples, k, seed)


def samples_missing_analytes(spark: SparkSession, base: str) -> DataFrame:
    """Registered samples lacking a valid reading of one or more analytes."""
    use_utc(spark)
    t = Tables(spark, base)
    have = _curated(t).groupBy("sample_id").agg(F.collect_set("analyte").alias("_have"))
    reg = _registry(t).select("sample_id").join(have, "sample_id", "left")
    canon = F.array(*[F.lit(a) for a in ANALYTES])
    missing = F.filter(canon, lambda a: ~F.coalesce(F.array_contains(F.col("_have"), a), F.lit(False)))
    return (reg.select("sample_id", missing.alias("missing"))
            .where(F.size("missing") > 0)
            .select("sample_id", "missing", F.size("missing").cast("int").alias("n_missing")))


def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings (valid or not) of samples never registered, grouped by sample before the join."""
    use_utc(spark)
    t = Tables(spark, base)
    r = once_per_key(t.lab_readings, "reading_id")
    per_sample = r.groupBy("sample_id").agg(
        F.count("*").alias("n_readings"), F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"))
    return per_sample.join(t.wine_samples.select("sample_id").distinct(), "sample_id", "left_anti")


def late_exports(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    r = once_per_key(Tables(spark, base).lab_readings, "reading_id")
    delay = hours_between(F.col("exported_at"), F.col("measured_at"))
    g = r.groupBy("instrument_id", week_start(F.col("exported_at")).alias("week_start")).agg(
        F.count("*").alias("n_readings"), F.count_if(delay > 24).alias("n_late"),
        F.max(delay).alias("max_delay_hours"))
    return g.select("instrument_id", "week_start", "n_readings", "n_late",
                    (F.col("n_late") / F.col("n_readings")).alias("share_late"), "max_delay_hours")


def qc_samples(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("lot_code") == QC_LOT).select("sample_id")


def instrument_daily_load(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    r = once_per_key(t.lab_readings, "reading_id")
    qc = qc_samples(_registry(t)).withColumn("_qc", F.lit(True))
    # counted per sample first, so that the many readings of the control sample don't meet in the join
    per_sample = r.groupBy("instrument_id", F.to_date("measured_at").alias("day"), "sample_id").agg(
        F.count("*").alias("_n"), F.count_if(F.lower(F.trim(F.col("status"))) == "void").alias("_void"))
    g = per_sample.join(qc, "sample_id", "left").groupBy("instrument_id", "day").agg(
        F.sum("_n").alias("n_readings"), F.sum("_void").alias("n_void"),
        F.sum(F.when(F.col("_qc"), F.col("_n")).otherwise(0)).alias("_n_qc"))
    return g.select("instrument_id", "day", "n_readings", "n_void",
                    (F.col("_n_qc") / F.col("n_readings")).alias("share_qc"))


def control_sample_chart(spark: SparkSession, base: str, baseline_start: str = "2023-01-01",
                         baseline_end: str = "2023-04-01") -> DataFrame:
    """Weekly QC means per analyte against three-sigma limits from a baseline period."""
    use_utc(spark)
    t = Tables(spark, base)
    qc = broadcast_if_small(qc_samples(_registry(t)))  # a tenth of all readings can be of one control sample
    r = _curated(t).join(qc, "sample_id", "left_semi")
    in_base = (F.col("measured_at") >= F.lit(baseline_start).cast("timestamp")) & (
        F.col("measured_at") < F.lit(baseline_end).cast("timestamp"))
    basel = r.where(in_base).groupBy("analyte").agg(
        F.avg("value").alias("baseline_mean"), F.stddev_samp("value").alias("baseline_sd"))
    weekly = r.groupBy("analyte", week_start(F.col("measured_at")).alias("week_start")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"))
    j = weekly.join(basel, "analyte", "left")
    z = F.when(F.col("baseline_sd") > 0,
               (F.col("mean") - F.col("baseline_mean")) / (F.col("baseline_sd") / F.sqrt(F.col("n"))))
    return j.select("analyte", "week_start", "n", "mean", "baseline_mean", "baseline_sd", z.alias("z"),
                    (F.abs(z) > 3).alias("out_of_control"))


def replicate_disagreement(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    g = _curated(Tables(spark, base)).groupBy("sample_id", "analyte").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"),
        (F.max("value") - F.min("value")).alias("spread"))
    g = g.where((F.col("n") >= 2) & (F.col("mean") > 0))
    return g.select("*", (F.col("spread") / F.col("mean")).alias("relative_spread")).where(
        F.col("relative_spread") > 0.05)


def winery_monthly_submissions(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import Window
    use_utc(spark)
    t = Tables(spark, base)
    g = _registry(t).groupBy("winery_id", month_start(F.col("first_received_at")).alias("month")).agg(
        F.count("*").alias("n_samples"))
    names = t.wineries.select("winery_id", "winery_name")
    w = Window.partitionBy("winery_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.join(names, "winery_id", "left").select(
        "winery_id", "month", "winery_name", "n_samples", F.sum("n_samples").over(w).alias("running_total"))
