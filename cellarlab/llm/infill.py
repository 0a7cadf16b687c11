"""Documents rearranged so that a model learns to fill in their middle.

A document is cut between lines into prefix, middle and suffix. Its lines are counted through
content-defined chunks: a rolling hash of the bytes sets the borders, so text that documents share
falls into the same chunks, and what is known of a chunk's line ends is kept and used again.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A border depends on this many bytes before it, and follows a chunk of about ``2**CHUNK_BITS`` bytes.
ROLLED = 32
CHUNK_BITS = 11
#: A border with another one so near before it is none; this keeps even runs of one letter in large chunks.
LEAST_GAP = 256
KNOWN_BYTES = 32_000_000


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunk_borders(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end."""
    rolled, width = _letters()[np.frombuffer(text, np.uint8)], 1
    while width < min(ROLLED, len(rolled)):
        rolled[width:] += rolled[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
        width *= 2
    found = np.flatnonzero(rolled[ROLLED - 1:] >> np.uint32(32 - CHUNK_BITS) == 0) + ROLLED
    borders = found[np.diff(found, prepend=-LEAST_GAP) >= LEAST_GAP].tolist()
    return borders if borders and borders[-1] == len(text) else [*borders, len(text)]


class LineIndex:
    """Line ends of texts by their chunks; each distinct chunk is read once.

    Chunks are looked up by their whole content, so those that only share a hash are never mixed up.
    """

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, np.ndarray]] = {}
        self.size = 0

    def _summary(self, chunk: bytes) -> tuple[int, np.ndarray]:
        """The characters that start in ``chunk``, and how many of them each line feed ends."""
        found = self.known.get(chunk)
        if found is None:
            raw = np.frombuffer(chunk, np.uint8)
            begun = np.cumsum((raw & 0xC0) != 0x80)
            found = int(begun[-1]), begun[raw == 10]
            self.size += len(chunk) + found[1].nbytes + 200
            if self.size > KNOWN_BYTES:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
        return found

    def cuts(self, text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
        """The number n of lines, and how many characters the first ``draw % (n + 1)`` of them have, for each draw."""
        if not text:
            return 0, 0, 0
        borders = chunk_borders(text)
        parts = [self._summary(text[a:b]) for a, b in zip([0, *borders], borders, strict=False)]
        chars = np.cumsum([0] + [n for n, _ in parts])
        lines = np.cumsum([0] + [len(ends) for _, ends in parts])
        n = int(lines[-1]) + (text[-1] != 10)

        def before(line: int) -> int:
            if line == 0:
                return 0
            if line > lines[-1]:
                return int(chars[-1])
            part = int(np.searchsorted(lines, line)) - 1
            return int(chars[part] + parts[part][1][line - lines[part] - 1])

        return n, before(draws[0] % (n + 1)), before(draws[1] % (n + 1))


@functools.lru_cache(maxsize=1)
def _index() -> LineIndex:
    return LineIndex()


def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = [_index().cuts(text, draws) for text, *draws in zip(texts, first, second, strict=True)]
    return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs (doc_id, text)``.

    ``n`` counts lines; each keeps its line feed. Cuts and form are drawn by a hash of ``seed`` and
    id, so they are the same in every run; rows without an id draw as the id ``null``. ``rate`` percent
    of the documents are rearranged, ``suffix_first`` percent of these in form ``spm``, which starts with
    the suffix, the others in form ``psm``. Texts that are empty, null or hold one of the marks stay
    as they are (``plain``, with null lengths). Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    cut = rows.withColumn("cut", cuts(F.col("text").cast("binary"), "draw0", "draw1"))

    marked = functools.reduce(Column.__or__, [F.col("text").contains(x) for x in (PREFIX, SUFFIX, MIDDLE)])
    form = F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= rate), "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    low, high = F.least("cut.first", "cut.second"), F.greatest("cut.first", "cut.second")
    formed = cut.select("doc_id", "text", F.col("cut.n").alias("n"), form.alias("form"), low.alias("low"), high.alias("high"))

    prefix = F.substring("text", F.lit(1), F.col("low").cast("int"))
    middle = F.substring("text", (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low")).cast("int"))
    suffix = F.substring("text", (F.col("high") + 1).cast("int"), F.length("text"))
    output = F.when(F.col("form") == "plain", F.col("text")).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    moved = F.col("form") != "plain"
    return formed.select(
        "doc_id", "n", "form", F.when(moved, F.col("low")).alias("prefix_chars"), F.when(moved, F.col("high") - F.col("low")).alias("middle_chars"),
        output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    parts = F.split(output, "<[PSM]>")
    before, after = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(before, parts[3], after))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and lengths for every document, with digests of its rearranged and its rebuilt text."""
    out = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
