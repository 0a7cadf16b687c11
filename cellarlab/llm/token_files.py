"""Token ids of documents in compact binary files.

A file is a run of blocks, each followed by a line feed. All numbers are little-endian. A block has
``MAGIC``, its number of documents and of words (unsigned 64-bit), then for each document its id,
its number of token ids and the offset of its first word (signed 64-bit), then the words. A word
(unsigned 64-bit) has a selector in its upper 4 bits, which says how many ids of how many bits
follow, lowest bits first. An id over 30 bits escapes into a word of its own. A document
starts a new word, so the offsets let a reader decode any document, or all at once, without a loop;
what its last word has beyond the number of its ids is to be ignored.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlab.llm.common import shared_folder, ship_package, staged

MAGIC = b"TOKENS8\0"
END_ID = 2
BLOCK_IDS = 200_000
#: Blocks in a file; ids take two to four bytes each, so files stay far below what can be read as one value.
FILE_BLOCKS = 400
#: Bytes of text in a sorted partition.
PARTITION_BYTES = 256_000_000
#: Characters of texts that are encoded side by side.
PORTION = 4_000_000
#: Stands for a missing document id in the files.
NO_ID = -2**63
KNOWN_CHUNKS = 800_000
#: Characters of the longest chunk that is remembered; longer ones, as in texts without spaces, hardly recur.
KNOWN_LENGTH = 50
#: Ids in a word, by selector; each takes 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 15])
WHITE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
#: Where splitting would part a run of white space: at a space or line feed between other white space and more of it
#: or the end, and between the line feed before a text and white space at its start.
INSIDE_RUN = rf"{WHITE}[ \n](?:{WHITE}|\z)|\A\n{WHITE}"
#: Latin and Cyrillic letters or digits, behind a line feed or not: the pre-tokenizer leaves them in one piece.
PLAIN_WORD = re.compile(r"\n?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]{1,40}|[0-9]{1,40})")
#: The letter that byte-level vocabularies write for each byte: one of its own for those that don't print.
LETTERS = np.arange(256, dtype="<u4")
LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
LETTERS[10] = 10  # line feeds stay, to stand between words


def follow(after: np.ndarray) -> np.ndarray:
    """The places from 0 on, where ``after`` names the one that follows each, until one lies past the end."""
    jumps = [np.append(after, len(after))]
    for _ in range(3):
        jumps.append(jumps[-1][jumps[-1]])  # twice as far
    far, found, at = memoryview(jumps.pop()), [], 0
    while at < len(after):
        found.append(at)
        at = far[at]
    places = np.array(found, np.int64)
    for jump in reversed(jumps):
        places = np.stack([places, jump[places]], axis=1).ravel()
    return places[places < len(after)]


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of concatenated sequences, and the offset of each sequence's first word."""
    ids = ids.astype(np.uint32)
    selector, widest = np.zeros(len(ids), np.uint8), ids.copy()
    for count in range(2, int(COUNTS[-1]) + 1):
        widest[:1 - count] = np.maximum(widest[:1 - count], ids[count - 1:])  # of the next `count` ids
        if count in COUNTS:
            selector[widest < 1 << (60 // count)] = np.searchsorted(COUNTS, count)
    ends = np.cumsum(lengths)
    starts = follow(np.minimum(COUNTS[selector] + np.arange(len(ids)), np.repeat(ends, lengths)))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.append(ids, np.zeros(COUNTS[-1], ids.dtype)).astype(np.uint64)
    for s, count in enumerate(COUNTS.tolist()):
        of = np.flatnonzero(chosen == s)
        for k in range(count):
            words[of] |= padded[starts[of] + k] << np.uint64(k * (60 // count))
    return words, np.searchsorted(starts, ends - lengths)


def unpack(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated sequences that ``pack`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    room = COUNTS[selector]
    first = np.cumsum(room) - room
    slots = np.zeros(int(room.sum()), np.uint64)
    for s, count in enumerate(COUNTS):
        of, bits = np.flatnonzero(selector == s), 60 // count
        values = words[of, None] >> (np.arange(count) * bits).astype(np.uint64)
        slots[first[of, None] + np.arange(count)] = values & np.uint64((1 << int(bits)) - 1)
    begins = np.append(first, len(slots))[offsets]
    return slots[np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))]


def write_block(doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    words, offsets = pack(ids, lengths)
    head = np.array([len(doc_ids), len(words)], "<u8").tobytes()
    return b"".join([MAGIC, head, np.stack([doc_ids, lengths, offsets]).astype("<i8").tobytes(), words.astype("<u8").tobytes()])


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, concatenated token ids and their counts, block by block."""
    at = 0
    while at < len(content):
        if content[at:at + 8] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        docs, words = map(int, np.frombuffer(content, "<u8", 2, at + 8))
        doc_ids, lengths, offsets = np.frombuffer(content, "<i8", 3 * docs, at + 24).reshape(3, docs)
        at += 24 + 24 * docs
        yield doc_ids, unpack(np.frombuffer(content, "<u8", words, at), offsets, lengths), lengths
        at += 8 * words + 1


class ChunkEncoder:
    """Byte-level BPE by the tokenizers library that encodes each distinct chunk once.

    The pre-tokenizer never joins a space or a line feed to what stands before it, nor a line feed to what
    follows, so a text may be cut before any of them, unless that is inside a run of white space; such texts go
    through the library whole, and so do those that hold one of its special tokens.

    Chunks are written without their space, but with their line feed.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer.from_file(path)  # for plain words, which need no pattern to be told apart
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes: each is one letter of a token's name
        self.sizes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([INSIDE_RUN, *special])
        self.line = self._encode(["\n"])[0]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        # one at a time, as what the library returns takes far more memory than the ids
        return [np.array(self.tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, "<u4").tobytes() for x in texts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of plain words, which go through the library in one text, in the letters that stand for their bytes."""
        text = np.frombuffer("\n".join([x[1:] if x[0] == "\n" else " " + x for x in words]).encode(), np.uint8)
        letters = LETTERS[text].tobytes().decode("utf-32-le")
        ids = np.array(self.words.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(text == 10), len(text)) - np.arange(len(words))  # in bytes of words alone
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
        raw = ids.tobytes()
        return [self.line + raw[i:j] if x[0] == "\n" else raw[i:j] for x, i, j in zip(words, [0, *cuts[:-1]], cuts, strict=True)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks. Punctuation behind a word is a token of its own, so words are encoded without it."""
        cores = [x.rstrip(string.punctuation) for x in chunks]
        plain = [PLAIN_WORD.fullmatch(x) is not None for x in cores]
        words = list(set(itertools.compress(cores, plain)).difference(self.known))
        for at in range(0, len(words), 5000):
            part = words[at:at + 5000]
            self.known.update(zip(part, self._encode_words(part), strict=True))
        ended = [(x, core) for x, core, p in zip(chunks, cores, plain, strict=True) if p and x != core]
        marks = list({x[len(core):] for x, core in ended})
        encoded = dict(zip(marks, self._encode(marks), strict=True))
        self.known.update((x, self.known[core] + encoded[x[len(core):]]) for x, core in ended)
        rest = [x for x, p in zip(chunks, plain, strict=True) if not p]
        self.known.update(zip(rest, self._encode([x if x[:1] == "\n" else " " + x for x in rest]), strict=True))

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that may be cut. Each is read with a line feed before it, whose ids are left out again."""
        cut = pc.split_pattern(pa.array(["\n" + x.replace("\n", " \n") for x in texts], pa.large_string()), " ")
        coded = cut.flatten().dictionary_encode()
        chunks, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = list(map(self.known.get, chunks))
        new = [x for x, ids in zip(chunks, found, strict=True) if ids is None]
        if len(self.known) + len(new) > KNOWN_CHUNKS:  # keep what is in use
            self.known = {x: ids for x, ids in zip(chunks, found, strict=True) if ids is not None}
        self._learn(new)
        found = [self.known[x] if ids is None else ids for x, ids in zip(chunks, found, strict=True)]
        for x in new:
            if len(x) > KNOWN_LENGTH:
                del self.known[x]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lengths = sizes[which]
        ends = np.append(0, np.cumsum(lengths))
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths)
        places += np.arange(len(places))
        raw = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        bounds = (4 * ends[cut.offsets.to_numpy()]).tolist()
        return [raw[i + len(self.line):j] for i, j in itertools.pairwise(bounds)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        uncut = pc.match_substring_regex(pa.array(["\n" + x for x in texts], pa.large_string()), self.uncut).to_pylist()
        whole = iter(self._encode([x for x, u in zip(texts, uncut, strict=True) if u]))
        cut = iter(self._encode_cut([x for x, u in zip(texts, uncut, strict=True) if not u]))
        return [next(whole if u else cut) for u in uncut]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` under ``path``, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; null counts as empty, and rows without an id come first. ``end_id``
    ends each document. Files are in order by the numbers in their names, of the partition and within it;
    their number follows the size of the texts. Spark commits them, so a task that is run again leaves no traces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, doc_ids, encoded, size = _encoder(tokenizer), [], [], 0

        def block() -> pd.DataFrame:
            lengths = np.array([len(x) // 4 for x in encoded], np.int64)
            return pd.DataFrame({"value": [write_block(np.array(doc_ids, np.int64), np.frombuffer(b"".join(encoded), "<u4"), lengths)]})

        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby((texts.str.len().cumsum() // PORTION).to_numpy()):
                for doc_id, ids in zip(batch["doc_id"][part.index], encoder.encode(part.tolist()), strict=True):
                    encoded.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(encoded[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        doc_ids, encoded, size = [], [], 0
        if encoded:
            yield block()

    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)
    ordered = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, "value binary").select(F.col("value").cast("string")).write.option("compression", "none").option(
        "maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files under ``path`` hold: for each document its id, where its ids start among those
    of all documents, how many there are, and their checksum as unsigned 32-bit integers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, content in zip(batch["part"], batch["content"], strict=True):
                before = 0
                for doc_ids, ids, lengths in read_blocks(content):
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                    yield pd.DataFrame({"part": part, "doc_id": doc_ids, "before": before + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})
                    before += int(ends[-1])

    ship_package(spark)
    # the number of the partition, then that of the file within it
    numbers = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2)]
    part = (numbers[0] * 1_000_000 + numbers[1]).alias("part")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(part, "content")
    found = staged(files.mapInPandas(documents, "part long, doc_id long, before long, n_tokens long, ids_crc32 long"), "token-index")
    totals = found.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    offsets = totals.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("offset"))
    return found.join(offsets, "part").select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and list what those hold."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
