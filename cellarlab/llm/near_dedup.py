"""Near duplicates by word shingles: banded MinHash signatures, then exact verification.

Every set of shingles has several signatures of one length, the longest at which a pair at the
threshold shares one with the wanted probability. Sets that share a signature are gathered into
candidate groups, within which all pairs are compared exactly, so signatures can only miss pairs, and
only as rarely as asked for. Large groups cost time with the square of their size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package, staged
from cellarlab.llm.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
TREES = 16
LONGEST_PREFIX = 8
BLOCK = 256
BATCH_BYTES = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, recall: float, trees: int) -> int:
    """The longest prefix at which pairs of that similarity meet often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that scatters 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether words hold it, and a random number that stands for it in any case."""
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    inside = (lower >= 128) | (lower >= 97) & (lower <= 122) | (lower >= 48) & (lower <= 57)
    return inside, _mixed((lower.astype(np.uint64) + np.uint64(1)) * STEP)


def _hashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``values``: the sum of its members weighted by the powers of an odd number."""
    base, inverse = np.uint64(0xD6E8FEB86659FD93), np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    powers = np.cumprod(np.full(len(values) + 1, base, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64))
    back = np.cumprod(np.full(len(values) + 1, inverse, np.uint64))
    return _mixed((sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64))


def shingle_sets(texts: list[str], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; all its words if it has fewer."""
    inside, numbers = _letters()
    encoded = [x.encode("utf-8", "replace") for x in texts]
    raw = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    turns = np.flatnonzero(np.diff(inside[raw], prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    words = _hashes(numbers[raw], starts, ends - starts)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in encoded]))
    count = np.diff(bounds)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = np.repeat(bounds[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    shingles = _hashes(words, first, np.repeat(np.minimum(count, size), runs))
    return [np.unique(x) for x in np.split(shingles, np.cumsum(runs)[:-1])]


def _digests(sets: list[np.ndarray]) -> pd.Series:
    """A number for each set of shingles, the same for equal sets; null for empty ones."""
    sums = np.array([x.sum() ^ _mixed(np.bitwise_xor.reduce(x, keepdims=True) + np.uint64(len(x)))[0] for x in sets], np.uint64)
    return pd.Series(_mixed(sums).view(np.int64), dtype="Int64").mask(np.array([len(x) == 0 for x in sets], bool))


def _signatures(sets: list[np.ndarray], trees: int, length: int) -> np.ndarray:
    """For each set that isn't empty, the hash of its prefix in each tree."""
    joined = np.concatenate(sets)
    begins = np.cumsum([0] + [len(x) for x in sets[:-1]])
    out = np.zeros((len(sets), trees), np.uint64)
    for tree in range(trees):
        for k in range(length):
            seed = _mixed(np.array([tree * LONGEST_PREFIX + k + 1], np.uint64) * STEP)
            lowest = np.minimum.reduceat((joined ^ seed) * (seed | np.uint64(1)), begins)
            out[:, tree] = _mixed(out[:, tree] * STEP + lowest)
    return out


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in portions of a few megabytes, or single longer texts."""
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).cumsum() // BATCH_BYTES
        for _, part in batch.groupby(sizes.to_numpy()):
            yield part


def _sign(docs: DataFrame, trees: int, length: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _portions(batches):
            sets = shingle_sets([x or "" for x in part["text"]])
            full = [x for x in sets if len(x)]
            signed = iter(_signatures(full, trees, length).view(np.int64) if full else [])
            prefixes = [next(signed) if len(x) else None for x in sets]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "digest": _digests(sets), "prefixes": prefixes})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(sign, "doc_id long, digest long, prefixes array<long>")


def _compare(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets are similar; a matrix of their shared members is summed in slices."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, member, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[member] > 1
    owner, member = owner[shared], np.unique(member[shared], return_inverse=True)[1]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, 4096):
        a, b = np.searchsorted(member, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], member[a:b] - low] = 1
        both += has @ has.T
    size = np.array([len(x) for x in sets], np.float64)
    similar = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _verify(threshold: float):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        """Links of the members of one block, or between two blocks, and a tie to one similar member."""
        group = group.drop_duplicates(["set_id", "digest"]).sort_values(["set_id", "digest"])
        left, right = group["left"].iloc[0], group["right"].iloc[0]
        similar = _compare([np.frombuffer(x, np.uint64) for x in group["shingles"]], threshold)
        block = group["block"].to_numpy()
        if left != right:
            similar &= block[:, None] != block[None, :]
        ids, digests, copies = (group[x].to_numpy() for x in ("set_id", "digest", "copies"))
        root = np.arange(len(ids))
        while True:  # each member takes the least root around it until all of a component agree
            least = np.minimum(root, np.where(similar, root[None, :], len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least
        linked = similar.any(axis=1)
        return pd.DataFrame({"set_id": ids, "digest": digests, "links": similar @ copies, "root_id": ids[root], "root_digest": digests[root]})[linked]

    return verify


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs (doc_id, text)``; other columns are ignored.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
    ``threshold``. A class is a connected group of links, named for its least ``doc_id``, and
    ``n_links`` counts all documents linked to this one, copies too. Texts without words, null
    included, are linked to nothing; a text of fewer than five words is one shingle.
    Repeated rows and rows that share an id count one by one. A text that only rows without an id have
    is linked to its copies alone, and its class is null.
    """
    ship_package(docs.sparkSession)
    signed = staged(_sign(docs, trees, prefix_length(threshold, recall, trees)), "signatures")
    # a set goes by the least id of its documents and, as several texts may share an id, by its digest
    name = F.struct("set_id", "digest")
    sets = staged(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count(F.lit(1)).alias("copies"), F.first("prefixes").alias("prefixes")), "shingle-sets")

    nodes = sets.where(F.col("set_id").isNotNull()).select(name.alias("id"), F.posexplode("prefixes").alias("tree", "prefix"))
    heads = nodes.groupBy("tree", "prefix").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("under")).where("under > 1")
    met = nodes.join(heads, ["tree", "prefix"]).select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = staged(connected_components(met), "candidates")
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").select("id.set_id", "id.digest", "component", "blocks").join(
        sets.select("digest", "copies"), "digest").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _portions(batches):
            found = shingle_sets([x or "" for x in part["text"]])
            full = part.drop(columns="text").assign(shingles=[x.tobytes() for x in found])
            yield full[(_digests(found) == part["digest"].to_numpy()).fillna(False).to_numpy(bool)]

    known = ["set_id", "digest", "component", "copies", "block", "blocks"]
    texts = docs.select(F.col("doc_id").cast("long").alias("set_id"), "text").join(members, "set_id").select(*known, "text")
    full = texts.mapInPandas(shingled, texts.drop("text").withColumn("shingles", F.lit(b"")).schema)
    pairs = full.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("component").alias("component"), "set_id", "digest", "copies", "block", "shingles",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    verified = staged(pairs.groupBy("component", "left", "right").applyInPandas(
        _verify(threshold), "set_id long, digest long, links long, root_id long, root_digest long"), "links")

    classes = connected_components(verified.select(name.alias("a"), F.struct(F.col("root_id").alias("set_id"), F.col("root_digest").alias("digest")).alias("b")))
    links = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    decided = sets.join(links, "digest", "left").join(classes.select("id.digest", F.col("component.set_id").alias("class_id")), "digest", "left").select(
        "digest", "copies", F.coalesce("class_id", "set_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("doc_id", "digest").join(decided, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
