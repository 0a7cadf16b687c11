"""Training examples from past requests, with only what the lab had reported when each request arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..functions.payload import instance_sample_id, with_parsed_body
from ..operators.dedupe import once_per_key
from ..sources.versioned import write_next
from .examples import Lab

def wines_asked(requests: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each instance that names a wine, with ``request_id``, ``instance_index``, ``sample_id`` and the ``carry`` columns.

    Bodies are cut down to their wines before copies of a request are dropped, so no body is shuffled or sorted.
    """
    keep = ["request_id", *carry]
    wines = F.transform("instances", lambda entries: instance_sample_id(entries["k"], entries["v"]))
    listed = once_per_key(with_parsed_body(requests, keep).select(*keep, wines.alias("_wines")), "request_id")
    return listed.select(*keep, F.posexplode("_wines").alias("instance_index", "sample_id")).where(F.col("sample_id").isNotNull())


def known_values(asked: DataFrame, readings: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """``asked`` with the mean of each analyte over the readings exported by ``received_at``, and their number ``n_readings``.

    ``asked`` has ``sample_id`` and ``received_at``; no other column may bear an analyte's name. The columns of
    ``samples``, which has a row for each ``sample_id`` at most, are added where the sample is known.

    Running totals go over a sample's days, and over the moments of one day, so a sample with a large share of
    all readings is never in one task as a whole. Readings stay narrow until they are beside the requests of
    their day: only then each gets a total for every analyte. ``samples`` stand before the first day of each
    sample, so that the totals over days carry them along and the wide result isn't shuffled for a join.
    """
    values = readings.select("sample_id", F.col("exported_at").alias("_at"), "analyte", "value")
    requests = asked.select("sample_id", F.col("received_at").alias("_at"), F.struct(*asked.columns).alias("_asked"))
    events = values.unionByName(requests, allowMissingColumns=True).withColumn("_day", F.to_date("_at")).where(
        F.col("sample_id").isNotNull() & F.col("_day").isNotNull()).repartition("sample_id", "_day")
    totals = {"_readings": F.count_if(F.col("_asked").isNull())}
    for a in ANALYTES:
        of_analyte = F.when(F.col("analyte") == a, F.col("value"))
        totals |= {f"_sum_{a}": F.sum(of_analyte), f"_count_{a}": F.count(of_analyte)}

    within = Window.partitionBy("sample_id", "_day").orderBy("_at")  # includes what was exported at the same moment
    today = events.select("sample_id", "_day", "_asked", *[t.over(within).alias(c) for c, t in totals.items()]).where(F.col("_asked").isNotNull())
    before = Window.partitionBy("sample_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("sample_id", "_day").agg(*[t.alias(c) for c, t in totals.items()], F.count("_asked").alias("_requests"))
    added = [c for c in samples.columns if c != "sample_id"] if samples is not None else []
    if added:
        days = days.unionByName(samples, allowMissingColumns=True)  # without a day, which sorts first
    past = days.select("sample_id", "_day", "_requests", *[F.sum(c).over(before).alias(f"_past{c}") for c in totals],
                       *[F.first(c, ignorenulls=True).over(before).alias(c) for c in added]).where("_requests > 0")

    def total(c: str):
        return F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_past{c}"), F.lit(0))

    return today.join(past, ["sample_id", "_day"]).select(
        "_asked.*", *[F.try_divide(total(f"_sum_{a}"), total(f"_count_{a}")).alias(a) for a in ANALYTES], total("_readings").alias("n_readings"), *added)


def write_request_examples(examples: DataFrame, root: str) -> str:
    """Write the examples as the next version of the table under ``root`` and return its folder."""
    return write_next(examples, root)


def point_in_time_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every wine sent for scoring with the lab values known at that time and its quality label, if it has one by now."""
    lab = Lab(spark, base)
    asked = wines_asked(lab.tables.score_requests, ("endpoint", "received_at"))
    return known_values(asked, lab.curated, lab.labels.select("sample_id", "quality")).select(
        "request_id", "instance_index", "sample_id", "endpoint", "received_at", *ANALYTES, "n_readings", "quality")
