"""Long passages that documents share, found by suffix arrays and their common-prefix intervals.

Passages of a given length meet by an anchor: of all short runs of bytes in a passage, the one with
the least hash, which is the same wherever the passage stands. A document so falls into stretches,
each with the passages of one anchor. Equal stretches are kept once. The others that share an anchor
go into one suffix array. A scan of its common prefixes with a stack yields every repeat that can't
be extended, with all its occurrences; all but the first are covered.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package, staged

LENGTH = 100
#: Bytes of an anchor, also the shortest passages that can be asked for.
ANCHOR = 32
#: Bytes that are looked at side by side.
PORTION = 1_000_000
#: Stretches in one suffix array that share an anchor; passages of more frequent anchors are compared one by one by their hashes.
LARGEST_GROUP = 5_000
#: One document in so many is looked at for very frequent anchors, those that one in ``FREQUENT`` of them has. This decides only how rows are dealt out.
SAMPLED = 128
FREQUENT = 1_000
NO_ID = 2**63 - 1
FOUND = "part long, content long, place long, tag int, start int, stop int, covered boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    return np.cumprod(np.full(size, base, np.uint64)), np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))


class Hashed:
    """Hashes of any runs of bytes of a text, from running sums."""

    def __init__(self, raw: np.ndarray):
        powers, self.inverse = _powers(1 << max(20, len(raw).bit_length()))
        letters = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(letters[raw] * powers[:len(raw)], out=self.sums[1:])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))

    def everywhere(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])


def anchored_stretches(raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of concatenated texts that end at ``ends``: text, start, stop, hash of the anchor and of the content.

    Every passage of ``length`` bytes of a text begins in one stretch and lies in it whole.
    """
    if len(raw) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = Hashed(raw)
    anchors = hashed.everywhere(ANCHOR)
    place = np.uint64((1 << 31) - 1)
    least = anchors & ~place | np.arange(len(anchors), dtype=np.uint64)  # ties go to the first in the passage
    width, reach = length - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & place).astype(np.int64)
    begins = np.append(0, ends[:-1])
    cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(at)) + 1, begins, np.maximum(begins, ends - length + 1), [len(at)]]))
    cuts = cuts[cuts <= len(at)]
    starts, stops = cuts[:-1], cuts[1:] - 1 + length
    text = np.searchsorted(ends, starts, "right")
    whole = stops <= ends[text]
    text, starts, stops = text[whole], starts[whole], stops[whole]
    return text, starts, stops, anchors[at[starts]], hashed.runs(starts, stops)


def merged(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans in order, with those that touch or overlap within a text made one."""
    if not len(text):
        return text, starts, stops
    order = np.lexsort([starts, text])
    text, starts, stops = text[order], starts[order], stops[order]
    reached = np.maximum.accumulate((text << 32) + stops)
    first = np.append(True, (text[1:] << 32) + starts[1:] > reached[:-1])
    last = np.append(np.flatnonzero(first)[1:] - 1, len(text) - 1)
    return text[first], starts[first], reached[last] - (text[first] << 32)


def suffix_array(raw: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of at least ``shortest`` bytes of concatenated texts in order, and how many bytes each shares with the one before.

    A suffix ends with its text. Positions are ranked by their first 7 bytes, then 14, 28 and so on.
    """
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(raw))
    first = np.zeros(len(raw), np.int64)
    for i in range(min(7, len(raw))):
        first[:len(raw) - i] += np.where(left[:len(raw) - i] > i, raw[i:].astype(np.int64) + 1, 0) << (9 * (6 - i))
    sizes, ranks = [7], [np.unique(first, return_inverse=True)[1]]

    def doubled(positions: np.ndarray) -> np.ndarray:
        after = ranks[-1][np.minimum(positions + sizes[-1], len(raw) - 1)] + 1
        return (ranks[-1][positions] << 32) + np.where(left[positions] > sizes[-1], after, 0)

    while 2 * sizes[-1] < left.max(initial=0):
        ranks.append(np.unique(doubled(np.arange(len(raw))), return_inverse=True)[1])
        sizes.append(2 * sizes[-1])
    order = np.flatnonzero(left >= shortest)
    order = order[np.argsort(doubled(order), kind="stable")]

    a, b = order[:-1], order[1:]
    shared, room = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
    for size, rank in [(sizes[-1], ranks[-1]), *zip(sizes[::-1], ranks[::-1], strict=True), *[(1, raw)] * 6]:
        on = np.flatnonzero(shared < room)
        on = on[rank[a[on] + shared[on]] == rank[b[on] + shared[on]]]
        shared[on] = np.minimum(shared[on] + size, room[on])
    return order, np.append(0, shared)[:len(order)]


def maximal_repeats(shared: np.ndarray, before: np.ndarray, shortest: int) -> np.ndarray:
    """Rows of ``low, high, length``: what the suffixes from ``low`` to ``high`` of the array have in common.

    These are the intervals of common prefixes whose members don't all follow the same letter, so
    that the repeat can't be made longer at either end. ``before`` has those letters, -1 at the start of a text.
    """
    found, stack = [], []  # length, low, the letter before all members or -1
    letters = before.tolist()
    for i, now in enumerate([*shared[1:].tolist(), 0]):
        if now < shortest:
            if not stack:
                continue
            now = 0
        low, letter = i, letters[i]
        while stack and stack[-1][0] > now:
            length, low, other = stack.pop()
            letter = letter if letter == other else -1
            if letter < 0:
                found.append((low, i + 1, length))
        if now and stack and stack[-1][0] == now:
            if stack[-1][2] != letter:
                stack[-1][2] = -1
        elif now:
            stack.append([now, low, letter])
    return np.array(found, np.int64).reshape(-1, 3)


def later_occurrences(raw: np.ndarray, ends: np.ndarray, turn: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all occurrences of repeats but the first of each, that of the least ``turn``."""
    order, shared = suffix_array(raw, ends, shortest)
    before = np.append(-1, raw[:-1].astype(np.int64))
    before[np.append(0, ends[:-1])] = -1
    low, high, length = maximal_repeats(shared, before[order], shortest).T
    size = high - low
    begin = np.cumsum(size) - size
    member = order[np.repeat(low - begin, size) + np.arange(size.sum())]
    later = turn[member] != np.repeat(np.minimum.reduceat(turn[member], begin), size) if len(member) else np.zeros(0, bool)
    covered = np.zeros(len(raw), np.int64)
    np.maximum.at(covered, member[later], np.repeat(length, size)[later])
    starts = np.flatnonzero(covered)
    return starts, covered[starts]


def _portions(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in portions of about ``PORTION`` bytes, or single longer texts, with their joined bytes and where each text ends."""
    for batch in batches:
        sizes = batch[column].str.len()
        for _, rows in batch.groupby((sizes.cumsum() // PORTION).to_numpy()):
            rows = rows.drop_duplicates(["place", "tag", *rows.columns.intersection(["start"])]).sort_values(["place", "tag"])
            yield rows, np.frombuffer(b"".join(rows[column]), np.uint8), np.cumsum(rows[column].str.len().to_numpy(np.int64))


def _passages(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every passage of some stretches: index of the stretch, start, and two hashes."""
    size = stops - starts - length + 1
    of = np.repeat(np.arange(len(size)), size)
    at = starts[of] + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    hashed = Hashed(raw)
    return of, at, hashed.runs(at, at + length), hashed.runs(at, at + length // 2)


def _rows(rows: pd.DataFrame, text: np.ndarray, starts: np.ndarray, stops: np.ndarray, part: np.ndarray, content: np.ndarray) -> pd.DataFrame:
    """What these texts tell of their stretches: each distinct one where it first occurs, and the spans that all others cover."""
    _, index = np.unique(part * np.uint64(0x9E3779B97F4A7C15) ^ content, return_index=True)
    covered = np.ones(len(text), bool)
    covered[index] = False
    spans = merged(text[covered], starts[covered], stops[covered])
    text, starts, stops = (np.concatenate([x[index], y]) for x, y in zip((text, starts, stops), spans, strict=True))
    spread = _mixed(np.arange(len(spans[0]), dtype=np.uint64) + content[:1].sum())
    return pd.DataFrame({
        "part": np.concatenate([part[index], spread]).view(np.int64), "content": np.concatenate([content[index], spread]).view(np.int64),
        "place": rows["place"].to_numpy()[text], "tag": rows["tag"].to_numpy()[text], "start": starts, "stop": stops,
        "covered": np.arange(len(text)) >= len(index)})


def _stretches(length: int, common: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, raw, ends in _portions(batches, "text"):
            text, starts, stops, part, content = anchored_stretches(raw, ends, length)
            often = np.isin(part, common)
            if often.any():
                of, at, whole, half = _passages(raw, starts[often], stops[often], length)
                text, starts, stops, part, content = (np.concatenate([x[~often], y]) for x, y in (
                    (text, text[often][of]), (starts, at), (stops, at + length), (part, whole), (content, half)))
                order = np.lexsort([starts, text])
                text, starts, stops, part, content = (x[order] for x in (text, starts, stops, part, content))
            begin = ends[text] - rows["text"].str.len().to_numpy()[text]
            yield _rows(rows, text, starts - begin, stops - begin, part, content)

    return find


def _common_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Anchors of at least one in ``FREQUENT`` of the sampled documents; they are no more than ``FREQUENT`` times those of an average document."""
    sample = texts.where(F.pmod(F.xxhash64("place"), F.lit(SAMPLED)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, raw, ends in _portions(batches, "text"):
            text, _, _, anchor, _ = anchored_stretches(raw, ends, length)
            pairs = pd.DataFrame({"text": text, "anchor": anchor.view(np.int64)}).drop_duplicates()
            yield pairs.groupby("anchor").size().rename("n").reset_index()

    least = max(8, sample.select("place").count() // FREQUENT)
    counts = sample.mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([x.anchor for x in counts.where(F.col("n") >= least).select("anchor").collect()], np.int64).view(np.uint64)


def _decided(found: DataFrame) -> DataFrame:
    """``found`` without what occurs nowhere else: spans are covered if an equal stretch comes earlier, others have ``rivals`` with the same anchor."""
    earlier = F.rank().over(Window.partitionBy("part", "content").orderBy("place", "tag", "start")) > 1
    ranked = found.repartition("part").withColumn("covered", F.col("covered") | earlier)
    rivals = F.sum((~F.col("covered")).cast("long")).over(Window.partitionBy("part"))
    return staged(ranked.withColumn("rivals", rivals).where("covered or rivals > 1"), "stretches")


def _search(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Spans that repeat what comes earlier, among stretches in the order of their anchors."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["place", "tag", "start"])
        sizes = rows["stretch"].str.len().to_numpy(np.int64)
        ends = np.cumsum(sizes)
        document = rows.groupby(["place", "tag"]).ngroup().to_numpy(np.int64)
        shift = rows["start"].to_numpy(np.int64) - (ends - sizes)  # from here to the document
        turn = np.repeat((document << 32) + shift, sizes) + np.arange(ends[-1])
        at, covered = later_occurrences(np.frombuffer(b"".join(rows["stretch"]), np.uint8), ends, turn, length)
        of = np.searchsorted(ends, at, "right")
        document, starts, stops = merged(document[of], at + shift[of], at + shift[of] + covered)
        known = rows.assign(document=rows.groupby(["place", "tag"]).ngroup()).drop_duplicates("document").set_index("document")
        return pd.DataFrame({"place": known["place"].to_numpy()[known.index.get_indexer(document)], "tag": known["tag"].to_numpy()[known.index.get_indexer(document)],
                             "start": starts, "stop": stops})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["stretch"].str.len().sum())
            if size >= PORTION:
                rows = pd.concat(held)
                last = (rows["part"] == rows["part"].iloc[-1]).to_numpy()  # may go on in the next batch
                if not last.all():
                    yield spans(rows[~last])
                held, size = [rows[last]], int(rows["stretch"][last].str.len().sum())
        if held and len(rows := pd.concat(held)):
            yield spans(rows)

    return search


def _single(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """All passages of some stretches one by one."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, raw, ends in _portions(batches, "stretch"):
            sizes = np.diff(ends, prepend=0)
            of, at, whole, half = _passages(raw, ends - sizes, ends, length)
            start = at + (rows["start"].to_numpy(np.int64) - (ends - sizes))[of]
            order = np.lexsort([start, rows["tag"].to_numpy()[of], rows["place"].to_numpy()[of]])
            yield _rows(rows, of[order], start[order], start[order] + length, whole[order], half[order])

    return find


def _keep(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """What of each text no span covers, and the spans with those that touch made one."""
    out = []
    for text, a, b in zip(texts, starts, stops, strict=True):
        if a is None:
            out.append((text, [], []))
        else:
            _, a, b = merged(np.zeros(len(a), np.int64), np.array(a, np.int64), np.array(b, np.int64))
            out.append((b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)], strict=True)), a, b))
    return pd.DataFrame(out, columns=["kept", "starts", "stops"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs (doc_id, text)``; other columns are ignored.

    ``spans`` are the bytes of the text in UTF-8 covered by any passage of ``length`` bytes that also
    starts earlier, in a document with a smaller id or further up in the same one; ``kept`` has the
    remaining bytes. Null counts as empty. Documents without an id come last. Those that share an id go by a hash of
    their texts, and rows with the same id and text are one document, with one result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages must have {2 * ANCHOR} bytes at least")
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    tag = F.pmod(F.xxhash64(text), F.lit(2**31 - 1)).cast("int")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), F.when(F.col("doc_id").isNull(), -1 - tag).otherwise(tag).alias("tag"), text.alias("text"))
    decided = _decided(texts.mapInPandas(_stretches(length, _common_anchors(texts, length)), FOUND))

    def stretches(which: DataFrame) -> DataFrame:
        wanted = which.groupBy("place", "tag").agg(F.collect_list(F.struct("part", "start", "stop")).alias("wanted"))
        cut = F.transform("wanted", lambda x: F.struct(x["part"].alias("part"), x["start"].alias("start"), F.substring("text", x["start"] + 1, x["stop"] - x["start"]).alias("stretch")))
        return texts.join(wanted, ["place", "tag"]).select("place", "tag", F.explode(cut).alias("x")).select("place", "tag", "x.*")

    span = ["place", "tag", "start", "stop"]
    rivals = decided.where("not covered")
    groups = stretches(rivals.where(F.col("rivals") <= largest_group)).repartition("part").sortWithinPartitions("part")
    spans = decided.where("covered").select(span).union(groups.mapInPandas(_search(length), "place long, tag int, start int, stop int"))
    large = rivals.where(F.col("rivals") > largest_group)
    if not large.isEmpty():
        spans = spans.union(_decided(stretches(large).mapInPandas(_single(length), FOUND)).where("covered").select(span))

    by_document = spans.groupBy("place", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    keep = F.pandas_udf(_keep, "kept binary, starts array<int>, stops array<int>")
    cut = texts.join(by_document, ["place", "tag"], "left").select("place", "tag", F.length("text").cast("long").alias("n_bytes"), keep("text", "spans.start", "spans.stop").alias("cut"))
    return cut.select(
        F.when(F.col("tag") >= 0, F.col("place")).alias("doc_id"), "n_bytes",
        F.arrays_zip(F.col("cut.starts").alias("start"), F.col("cut.stops").alias("stop")).alias("spans"), F.col("cut.kept").alias("kept"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 100 bytes from earlier on, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
