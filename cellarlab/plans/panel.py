"""Tasting panel: quality labels and panel diagnostics."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedupe import once_per_key
from ..operators.medians import median_of_counts
from ..session import use_utc
from ..sources.tables import Tables


def valid_grades(tastings: DataFrame) -> DataFrame:
    """Tastings once per tasting_id with a grade from 0 to 10."""
    return once_per_key(tastings, "tasting_id").where(F.col("grade").between(0, 10))


def labels_from_tastings(tastings: DataFrame, min_grades: int = 3) -> DataFrame:
    """Median panel grade per sample with at least ``min_grades`` valid grades.

    Grades are counted per (sample, grade) first, so each sample's median comes from
    at most eleven counts however many tastings it has.
    """
    g = valid_grades(tastings)
    counts = g.groupBy("sample_id", "grade").agg(F.count("*").alias("c"), F.max("tasted_at").alias("last"))
    per = counts.groupBy("sample_id").agg(
        F.collect_list(F.struct(F.col("grade").alias("v"), F.col("c"))).alias("_h"),
        F.sum("c").alias("n_grades"), F.min("grade").alias("grade_min"), F.max("grade").alias("grade_max"),
        F.max("last").alias("last_tasted_at"))
    return per.where(F.col("n_grades") >= min_grades).select(
        "sample_id", median_of_counts(F.col("_h")).alias("quality"), "n_grades",
        F.col("grade_min").cast("int"), F.col("grade_max").cast("int"), "last_tasted_at")


def quality_labels(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return labels_from_tastings(Tables(spark, base).tastings)


def taster_bias(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base).tastings
    labels = labels_from_tastings(t).select("sample_id", "quality")
    j = valid_grades(t).join(labels, "sample_id")
    d = F.col("grade") - F.col("quality")
    return j.groupBy("taster_id").agg(F.count("*").alias("n"), F.avg(d).alias("mean_deviation"),
                                      F.avg(F.abs(d)).alias("mean_abs_deviation"))


def first_grade_per_taster(tastings: DataFrame) -> DataFrame:
    """One grade per (sample, taster): the valid grade with the smallest tasting_id."""
    g = valid_grades(tastings)
    return g.groupBy("sample_id", "taster_id").agg(
        F.min_by("grade", "tasting_id").alias("grade"))


def taster_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Agreement per pair of tasters on commonly graded samples.

    The self-join is on sample_id, and a sample's panel is small (a handful of tasters),
    so the pairs per sample are bounded by the panel size, not by the data.
    """
    use_utc(spark)
    g = first_grade_per_taster(Tables(spark, base).tastings)
    a = g.select("sample_id", F.col("taster_id").alias("taster_a"), F.col("grade").alias("ga"))
    b = g.select("sample_id", F.col("taster_id").alias("taster_b"), F.col("grade").alias("gb"))
    j = a.join(b, "sample_id").where(F.col("taster_a") < F.col("taster_b"))
    diff = F.abs(F.col("ga") - F.col("gb"))
    return j.groupBy("taster_a", "taster_b").agg(
        F.count("*").alias("n_common"), F.avg((diff == 0).cast("double")).alias("share_equal"),
        F.avg((diff <= 1).cast("double")).alias("share_within_1"), F.avg(diff.cast("double")).alias("mean_abs_diff"))


def disputed_labels(spark: SparkSession, base: str, min_spread: int = 3) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base).tastings
    labels = labels_from_tastings(t).where(F.col("grade_max") - F.col("grade_min") >= min_spread)
    g = valid_grades(t).join(labels.select("sample_id", "quality"), "sample_id")
    per = g.groupBy("sample_id", "quality").agg(
        F.array_sort(F.collect_list(F.struct("grade", "taster_id", "tasting_id"))).alias("_g"))
    return per.select("sample_id", "quality", F.transform("_g", lambda x: x["grade"]).alias("grades"),
                      F.transform("_g", lambda x: x["taster_id"]).alias("tasters"))


def tasting_note_terms(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """Top terms per grade by the number of notes containing them.

    Unicode NFC composition has no built-in Spark function; it runs as an
    Arrow-batched pandas UDF on each note, the rest is built-in.
    """
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql import Window

    @pandas_udf(T.StringType())
    def nfc(s):
        # Defined inline so the executors need nothing but the standard library.
        import unicodedata as ud
        return s.map(lambda x: None if x is None else ud.normalize("NFC", x))

    use_utc(spark)
    g = valid_grades(Tables(spark, base).tastings).where(F.col("notes").isNotNull())
    terms = g.select("tasting_id", "grade", F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower(nfc("notes")), F.lit(r"\p{L}{2,}"), 0))).alias("term"))
    counts = terms.groupBy("grade", "term").agg(F.count("*").alias("n_notes"))
    w = Window.partitionBy("grade").orderBy(F.desc("n_notes"), F.col("term").cast("binary"))
    return counts.select("grade", F.row_number().over(w).cast("int").alias("rank"), "term", "n_notes").where(
        F.col("rank") <= top)
