"""Exact medians that never hold a whole group's rows in one task.

Approximate quantiles cut each group into about a hundred ranges. A running sum of value counts
within each range starts from the total of the ranges below, and so ranks are exact although no
task sorts more than about a hundredth of a group. Where only a few ranks are asked for and the
groups are few, the ranges are counted first, and just those that hold a rank are sorted.
For small value domains (panel grades) the counts fit in one array per group and
the median is read with higher-order functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.binding import let

RANGES = 100
#: Up to so many groups, cuts and order statistics go through the driver as small tables.
FEW_GROUPS = 1_000


def ranked_values(df: DataFrame, by: list[str], value: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct non-null value of each group with its count ``_c``, the count ``_cum`` of
    values up to it and the group's count ``_n``. Groups with a null key are one group.
    ``sums`` names columns to add up over the rows of each value."""
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count("*").alias("_c"), *[F.sum(c).alias(c) for c in sums])
    cuts = _cut_groups(present, by, value)
    same = _same_group(by)
    placed = counts.join(cuts, same).withColumn("_range", _range_of(F.col("_cuts"), F.col(value))).select(
        *by, value, "_c", "_n", "_range", *sums)
    totals = placed.groupBy(*[F.col(b).alias(f"_by_{b}") for b in by], F.col("_range").alias("_at")).agg(F.sum("_c").alias("_in"))
    below = totals.withColumn("_below", F.sum("_in").over(
        Window.partitionBy(*[f"_by_{b}" for b in by]).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_in"))
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("_run", F.sum("_c").over(within))
    return running.join(below, same & (F.col("_range") == F.col("_at"))).select(
        *by, value, "_c", (F.col("_below") + F.col("_run")).alias("_cum"), "_n", *sums)


def _cut_groups(present: DataFrame, by: list[str], value: str) -> DataFrame:
    """For each group its count ``_n`` and the values ``_cuts`` between its ranges, with the keys as ``_by_<key>``."""
    return present.groupBy(*[F.col(b).alias(f"_by_{b}") for b in by]).agg(
        F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10_000).alias("_cuts"), F.count("*").alias("_n"))


def _range_of(cuts: Column, value: Column) -> Column:
    """The number of ``cuts`` below ``value``: every tenth is compared first, then the ones after the last of these."""
    tenths = F.array(*[cuts[i] for i in range(9, RANGES - 1, 10)])
    return let(10 * F.size(F.filter(tenths, lambda cut: cut < value)), lambda k: k + F.size(F.filter(F.slice(cuts, k + 1, 10), lambda cut: cut < value)))


def _same_group(by: list[str]) -> Column:
    """Whether the keys equal those named ``_by_<key>``; nulls are equal."""
    return reduce(lambda same, b: same & F.col(b).eqNullSafe(F.col(f"_by_{b}")), by, F.lit(True))


def values_at_ranks(df: DataFrame, by: list[str], value: str, ranks: list) -> DataFrame:
    """Order statistics per group: for each ``rank(n)`` the value at that 1-based rank.

    ``ranks`` are functions of the group's non-null count ``n`` (a Column).  Output
    columns are ``by``, ``_n`` and ``_r0``, ``_r1``, ... in the order of ``ranks``. The
    statistics of up to ``FEW_GROUPS`` groups are computed at once and returned as a local table.
    """
    n = F.col("_n")

    def at_ranks(ranked: DataFrame) -> DataFrame:
        return ranked.groupBy(*by).agg(
            F.first("_n").alias("_n"),
            *[F.min(F.when(F.col("_cum") >= r(n), F.col(value))).alias(f"_r{i}") for i, r in enumerate(ranks)])

    spark = df.sparkSession
    present = df.select(*by, value).where(F.col(value).isNotNull()).persist()  # read for the cuts, the ranges and the values
    try:
        cuts = _cut_groups(present, by, value)
        groups = cuts.limit(FEW_GROUPS + 1).collect()
        if len(groups) > FEW_GROUPS:
            return at_ranks(ranked_values(df, by, value))
        placed = present.join(F.broadcast(spark.createDataFrame(groups, cuts.schema)), _same_group(by)).withColumn(
            "_range", _range_of(F.col("_cuts"), F.col(value)))
        order = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = placed.groupBy(*by, "_range").agg(F.count("*").alias("_in"), F.first("_n").alias("_n")).withColumn("_upto", F.sum("_in").over(order))
        holds = reduce(lambda some, r: some | ((F.col("_upto") >= r(n)) & (F.col("_upto") - F.col("_in") < r(n))), ranks, F.lit(False))
        asked = ranges.where(holds).select(*[F.col(b).alias(f"_by_{b}") for b in by], F.col("_range").alias("_at"), (F.col("_upto") - F.col("_in")).alias("_below"))
        asked = spark.createDataFrame(asked.collect(), asked.schema)  # a few rows for each group
        counts = placed.drop(*[f"_by_{b}" for b in by]).join(F.broadcast(asked), _same_group(by) & (F.col("_range") == F.col("_at"))).groupBy(
            *by, "_range", value).agg(F.count("*").alias("_c"), F.first("_n").alias("_n"), F.first("_below").alias("_below"))
        within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = at_ranks(counts.withColumn("_cum", F.col("_below") + F.sum("_c").over(within)))
        return spark.createDataFrame(found.collect(), found.schema)
    finally:
        present.unpersist()


def group_median(df: DataFrame, by: list[str], value: str, alias: str = "median") -> DataFrame:
    """Median of non-null ``value`` per ``by`` group (mean of the two middle values when even)."""
    out = values_at_ranks(df, by, value, [lambda n: F.floor((n + 1) / 2), lambda n: F.floor(n / 2) + 1])
    return out.select(*by, ((F.col("_r0") + F.col("_r1")) / 2).cast("double").alias(alias))


def median_of_counts(counts: Column) -> Column:
    """Median from an array of ``struct(v, c)`` value counts (any order)."""
    s = F.array_sort(counts)
    n = F.aggregate(s, F.lit(0).cast("long"), lambda acc, x: acc + x["c"])
    cum = F.transform(s, lambda x, i: F.struct(
        x["v"].alias("v"),
        F.aggregate(F.slice(s, 1, i + 1), F.lit(0).cast("long"), lambda acc, y: acc + y["c"]).alias("cum")))

    def at(rank: Column) -> Column:
        return F.get(F.filter(cum, lambda x: x["cum"] >= rank), 0)["v"]

    return ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).cast("double")
