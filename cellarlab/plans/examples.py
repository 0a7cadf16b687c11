"""Training examples and feature analysis over the feature table and quality labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..functions.hashing import hash_fold, hash_unit
from ..operators.medians import group_median, ranked_values
from ..session import use_utc
from ..sources.tables import Tables
from ..sources.versioned import write_next
from .lab import complete_features, curated_readings, feature_table, registry_from_deliveries
from .panel import labels_from_tastings


def examples_from(features: DataFrame, labels: DataFrame, seed: int = 42) -> DataFrame:
    """Complete feature rows joined to quality labels, with holdout fold 0 of 3."""
    j = complete_features(features).join(labels.select("sample_id", "quality"), "sample_id", "inner")
    return j.select("sample_id", "color", *ANALYTES, "quality",
                    hash_fold(F.col("sample_id"), 3, seed).alias("fold"))


def write_examples(examples: DataFrame, root: str) -> str:
    """Write labelled examples, in a folder for each fold, as the next version under ``root``."""
    return write_next(examples, root, ["fold"])


def unlabelled_from(features: DataFrame, labels: DataFrame) -> DataFrame:
    return complete_features(features).join(labels.select("sample_id"), "sample_id", "left_anti").select(
        "sample_id", "color", *ANALYTES)


class Lab:
    """The curated lab tables of one data folder, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, base: str):
        use_utc(spark)
        self.spark, self.tables = spark, Tables(spark, base)
        self.registry = registry_from_deliveries(self.tables.wine_samples)
        self.curated = curated_readings(self.tables.lab_readings)
        self.features = feature_table(self.curated, self.registry)
        self.labels = labels_from_tastings(self.tables.tastings)

    @property
    def examples(self) -> DataFrame:
        return examples_from(self.features, self.labels)

    @property
    def unlabelled(self) -> DataFrame:
        return unlabelled_from(self.features, self.labels)


def training_stats(examples: DataFrame, features: list[str] = ANALYTES) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each feature over training folds 1 and 2."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    row = examples.where(F.col("fold") != 0).agg(*aggs).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def standardized(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    """z-scores with given statistics; a feature with zero deviation becomes 0."""
    cols = []
    for f, (m, s) in stats.items():
        cols.append((F.lit(0.0) if not s else (F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
    return df.select(*keep, *cols)


def labelled_examples(spark: SparkSession, base: str) -> DataFrame:
    return Lab(spark, base).examples


def unlabelled_samples(spark: SparkSession, base: str) -> DataFrame:
    return Lab(spark, base).unlabelled


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples
    return standardized(ex, training_stats(ex), ["sample_id", "fold"])


def _long(df: DataFrame, ids: list[str], features: list[str] = ANALYTES) -> DataFrame:
    """One row per id and feature: ``feature``, ``value`` (nulls kept)."""
    return df.unpivot(ids, features, "feature", "value")


def profile_wine_features(spark: SparkSession, base: str) -> DataFrame:
    """Per color group and feature: n, n_missing, min, max, mean, sample stddev.

    One aggregate over the wide table (no row explosion); the result is stacked long.
    """
    feats = Lab(spark, base).features
    color = F.when(F.col("color").isin("red", "white"), F.col("color")).alias("color")
    aggs = [F.count("*").alias("n")]
    for f in ANALYTES:
        aggs += [F.struct(F.lit(f).alias("feature"), (F.count("*") - F.count(f)).alias("n_missing"),
                          F.min(f).alias("min"), F.max(f).alias("max"), F.avg(f).alias("mean"),
                          F.stddev_samp(f).alias("stddev")).alias(f"_{f}")]
    g = feats.groupBy(color).agg(*aggs)
    s = g.select("color", "n", F.inline(F.array(*[F.col(f"_{f}") for f in ANALYTES])))
    return s.select("color", "feature", "n", "n_missing", "min", "max", "mean", "stddev")


def quality_distribution(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples
    g = ex.groupBy("color", "quality").agg(F.count("*").alias("n"))
    return g.select("color", "quality", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("color"))).alias("share"))


def _nan_null(c):
    return F.when(~F.isnan(c), c)


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples
    pairs = [(a, b) for i, a in enumerate(ANALYTES) for b in ANALYTES[i + 1:]]
    aggs = [F.count("*").alias("n")] + [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), _nan_null(F.corr(a, b)).alias("pearson"))
        .alias(f"_{a}__{b}") for a, b in pairs]
    g = ex.groupBy("color").agg(*aggs)
    return g.select("color", "n", F.inline(F.array(*[F.col(f"_{a}__{b}") for a, b in pairs]))).select(
        "color", "feature_a", "feature_b", "n", "pearson")


def rank_correlations(examples: DataFrame) -> DataFrame:
    """``spearman`` of each feature and quality per color, where ties share their mean rank.

    Ranks come from counts of distinct values. The ranks of quality are a few rows and are added up for
    each value of a feature, so ranks are never joined back to the wines and no task sorts a whole group.
    """
    away = F.col("_cum") - (F.col("_c") - 1) / 2 - (F.col("_n") + 1) / 2  # a value's mean rank, less that of its group
    quality = ranked_values(examples, ["color"], "quality").select("color", "quality", away.alias("_q"))
    quality = examples.sparkSession.createDataFrame(quality.collect(), quality.schema)  # medians of grades: few distinct values
    long = _long(examples.join(F.broadcast(quality), ["color", "quality"]).select("color", "_q", *ANALYTES), ["color", "_q"]).withColumn("_qq", F.col("_q") ** 2)
    sums = ranked_values(long, ["color", "feature"], "value", ("_q", "_qq")).groupBy("color", "feature").agg(
        F.sum(away * F.col("_q")).alias("fq"), F.sum(away * away * F.col("_c")).alias("ff"), F.sum("_qq").alias("qq"))
    return sums.select("color", "feature", F.when((F.col("ff") > 0) & (F.col("qq") > 0), F.col("fq") / F.sqrt("ff") / F.sqrt("qq")).alias("spearman"))


def feature_quality_correlation(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples.select("color", "quality", *ANALYTES).persist()  # read for both correlations
    linear = ex.groupBy("color").agg(F.count("*").alias("n"), *[_nan_null(F.corr(f, "quality")).alias(f) for f in ANALYTES])
    out = linear.unpivot(["color", "n"], ANALYTES, "feature", "pearson").join(rank_correlations(ex), ["color", "feature"]).select(
        "color", "feature", "n", "pearson", "spearman")
    out = spark.createDataFrame(out.collect(), out.schema)  # a row for each color and feature
    ex.unpersist()
    return out


def _color_medians(long: DataFrame) -> DataFrame:
    return group_median(long, ["color", "feature"], "value", "median")


def impute_missing_features(spark: SparkSession, base: str) -> DataFrame:
    feats = Lab(spark, base).features.where(F.col("color").isin("red", "white"))
    med = _color_medians(_long(feats, ["sample_id", "color"]).where(F.col("value").isNotNull()))
    wide = med.groupBy("color").pivot("feature", ANALYTES).agg(F.first("median"))
    wide = wide.select("color", *[F.col(f).alias(f"_med_{f}") for f in ANALYTES])
    j = feats.join(F.broadcast(wide), "color", "left")  # two rows, one for each color
    cols = [F.coalesce(F.col(f), F.col(f"_med_{f}")).alias(f) for f in ANALYTES]
    n_imp = sum((F.col(f).isNull() & F.col(f"_med_{f}").isNotNull()).cast("int") for f in ANALYTES)
    return j.select("sample_id", "color", *cols, n_imp.cast("int").alias("n_imputed"))


def feature_outliers(spark: SparkSession, base: str, threshold: float = 3.5) -> DataFrame:
    feats = Lab(spark, base).features.where(F.col("color").isin("red", "white")).select("sample_id", "color", *ANALYTES)
    feats.persist()  # read for the medians, then for the deviations from them
    long = _long(feats, ["sample_id", "color"]).where(F.col("value").isNotNull())
    med = _color_medians(long)
    # medians and deviations have a row for each of two colors and eleven features
    dev = long.join(F.broadcast(med), ["color", "feature"]).withColumn("_ad", F.abs(F.col("value") - F.col("median")))
    mad = group_median(dev, ["color", "feature"], "_ad", "mad")
    feats.unpersist()
    j = dev.join(F.broadcast(mad), ["color", "feature"]).where(F.col("mad") > 0)
    z = (F.col("value") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))
    return j.select("sample_id", "feature", "color", "value", z.alias("robust_z")).where(F.abs(F.col("robust_z")) > threshold)


def winery_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    j = lab.examples.join(lab.registry.select("sample_id", "winery_id"), "sample_id").join(
        lab.tables.wineries.select("winery_id", "winery_name", "country"), "winery_id")
    return j.groupBy("winery_id", "winery_name", "country").agg(
        F.count("*").alias("n_samples"), F.avg("quality").alias("mean_quality"),
        F.avg((F.col("quality") >= 7).cast("double")).alias("share_good"))


def vintage_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    j = lab.examples.join(lab.registry.select("sample_id", "vintage"), "sample_id").where(F.col("vintage").isNotNull())
    g = j.groupBy("color", "vintage").agg(F.count("*").alias("n"), F.sum("quality").alias("_s"))
    w = Window.partitionBy("color").orderBy("vintage").rangeBetween(-2, 0)
    return g.select("color", "vintage", "n", (F.col("_s") / F.col("n")).alias("mean_quality"),
                    (F.sum("_s").over(w) / F.sum("n").over(w)).alias("trailing_mean"))


def region_color_rollup(spark: SparkSession, base: str) -> DataFrame:
    lab = Lab(spark, base)
    w = lab.tables.wineries.select("winery_id", "country", F.lower(F.trim(F.col("region"))).alias("region"))
    j = lab.examples.join(lab.registry.select("sample_id", "winery_id"), "sample_id").join(w, "winery_id")
    g = j.groupingSets([["country", "region", "color"], ["country", "color"], ["country"], []],
                       "country", "region", "color").agg(
        F.count("*").alias("n"), F.avg("quality").alias("mean_quality"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 2, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "country", "region", "color", "n", "mean_quality")


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_feature_quantiles(spark: SparkSession, base: str, probs: list[float] = QUANTILE_PROBS,
                             accuracy: int = 10000) -> DataFrame:
    """Per color and feature: exact n and approximate quantiles (Greenwald-Khanna sketches)."""
    feats = Lab(spark, base).features.where(F.col("color").isin("red", "white"))
    long = _long(feats, ["sample_id", "color"]).where(F.col("value").isNotNull())
    g = long.groupBy("color", "feature").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    pv = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return g.select("color", "feature", "n", F.inline(pv)).select("color", "feature", "p", "n", "value")


def stratified_quality_sample(spark: SparkSession, base: str, target: int = 200, seed: int = 7) -> DataFrame:
    """About ``target`` examples per grade, kept by a reproducible hash draw."""
    ex = Lab(spark, base).examples.withColumn("grade", F.floor(F.col("quality") + 0.5).cast("int"))
    sizes = ex.groupBy("grade").agg(F.count("*").alias("_ng"))
    # grades are integers from 0 to 10, so the size table has at most eleven rows
    j = ex.join(F.broadcast(sizes), "grade")
    frac = F.least(F.lit(1.0), F.lit(float(target)) / F.col("_ng"))
    return j.select("sample_id", "grade", frac.alias("fraction")).where(
        hash_unit(F.col("sample_id"), seed) < F.col("fraction"))


def sample_turnaround(spark: SparkSession, base: str) -> DataFrame:
    from ..functions.timeparts import hours_between, month_start
    lab = Lab(spark, base)
    first = lab.curated.groupBy("sample_id").agg(F.min("measured_at").alias("_first"))
    j = (lab.registry.select("sample_id", "first_received_at")
         .join(first, "sample_id", "left")
         .join(lab.labels.select("sample_id", "last_tasted_at"), "sample_id", "left"))
    j = j.select(month_start(F.col("first_received_at")).alias("month"),
                 hours_between(F.col("_first"), F.col("first_received_at")).alias("_h"),
                 (hours_between(F.col("last_tasted_at"), F.col("first_received_at")) / 24).alias("_d"))
    n = j.groupBy("month").agg(F.count("*").alias("n_samples"))
    mh = group_median(j, ["month"], "_h", "median_hours_to_reading")
    md = group_median(j, ["month"], "_d", "median_days_to_label")
    return n.join(mh, "month", "left").join(md, "month", "left")
