"""Benchmark passages in training documents, found by a prefix-filtered set join.

An item's windows are sets of shingles. A window can only occur where all its shingles do, so
joining its rarest shingle alone finds every place where the whole window may stand. Offsets give
the start of the window there, and its words are then compared with the document's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import staged, words

WINDOW = 10
SHINGLE = 4


def _shingle(tokens: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(size)])


def _runs(tokens: Column, size: int) -> Column:
    """The ``size`` words from each position on, as a struct; the last ones lack some."""
    return F.arrays_zip(*[F.slice(tokens, F.lit(i + 1), F.greatest(F.size(tokens) - i, F.lit(0))) for i in range(size)])


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window with its words joined by spaces, its length and the ids of its items."""
    tokens = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    each = tokens.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("start"))
    return each.groupBy(F.array_join(F.slice("w", F.col("start") + 1, window), " ").alias("passage")).agg(
        F.collect_set("item").alias("items")).withColumn("length", F.size(F.split("passage", " ")))


def _window_shingles(windows: DataFrame, size: int) -> DataFrame:
    """A row for each shingle of each window; windows shorter than ``size`` are one shingle."""
    parts = []
    for n in range(1, size + 1):
        of_size = windows.where(F.col("length") == n if n < size else F.col("length") >= n)
        parts.append(of_size.withColumn("w", F.split("passage", " ")).select(
            "passage", "length", "w", F.explode(F.sequence(F.lit(0), F.col("length") - n)).alias("offset")).select(
            "passage", "length", F.lit(n).alias("size"), "offset", _shingle(F.col("w"), F.col("offset"), n).alias("shingle")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """How much of each document stands in windows of ``window`` words of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. An item of fewer words is one window; a text without words, null included, has none.
    Returns a row for each row of ``docs``: ``doc_id``, its words, those inside an occurrence of a
    window, the items with such windows, the SHA-256 of their sorted ids, and whether there are any.
    """
    windows = staged(_item_windows(items, window), "windows")
    shingles = staged(_window_shingles(windows, shingle), "window-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())  # at most `shingle` values

    tokens = docs.select("doc_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    known = shingles.select("shingle").distinct()
    places = None
    for n in sizes:
        found = (tokens.where(F.size("w") >= n).select("doc_id", F.posexplode(_runs(F.col("w"), n)).alias("position", "run"))
                 .select("doc_id", "position", F.xxhash64(*[F.col("run")[str(i)] for i in range(n)]).alias("shingle"))
                 .join(known, "shingle", "left_semi"))
        places = found if places is None else places.unionByName(found)
    if places is None:
        places = docs.select("doc_id", F.lit(0).alias("position"), F.lit(0).cast("long").alias("shingle")).limit(0)
    places = staged(places, "shingle-places")

    rarity = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("places"))
    prefix = (shingles.join(rarity, "shingle", "left").groupBy("passage", "length").agg(
        F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("places", F.lit(0)), "offset")).alias("rarest"),
        F.min(F.coalesce("places", F.lit(0))).alias("fewest")).where("fewest > 0")
        .select("passage", "length", "rarest.shingle", "rarest.offset"))
    candidates = places.join(prefix, "shingle").select(
        "doc_id", (F.col("position") - F.col("offset")).alias("start"), "length", "passage").where("start >= 0")
    by_doc = candidates.join(windows.select("passage", "items"), "passage").groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_list(F.struct("start", "length", "passage", "items")).alias("found"))

    checked = (docs.select("doc_id", "text").join(by_doc, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
               .select("doc_id", words(F.col("text")).alias("w"), "found")
               .select("doc_id", F.size("w").cast("long").alias("n_words"), F.filter(
                   F.coalesce("found", F.array()), lambda x: F.array_join(F.slice("w", x["start"] + 1, x["length"]), " ") == x["passage"]).alias("hits")))
    spans = F.array_distinct(F.transform("hits", lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))))
    covered = F.flatten(F.transform(spans, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    return checked.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda x: x["items"])))).alias("item_ids")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
