"""SentencePiece BPE encoding by suffix-array matching, and decoding.

Texts are cut into words, as no piece spans two. The distinct words of a batch are concatenated, and
a suffix array over them is searched for every piece of the vocabulary, which gives all places where
pieces stand. Sorted by where they end, these edges are relaxed from left to right. The last piece of
a BPE encoding of a prefix is the only one that goes with the last piece before it, that is, whose
concatenation with that one encodes to just these two. So each position keeps one piece, and the
result equals that of merging by rank.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cellarlab.llm.common import ship_package

SPACE = "▁"
KNOWN_WORDS = 400_000
KNOWN_PAIRS = 500_000
BATCH_CHARACTERS = 400_000
RUNS = re.compile(r" *[^ ]+| +")


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, a dummy prefix and no normalization."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        ids = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in ids):
            raise ValueError("the model has pieces that span words")
        self.scores = {names[i]: model.get_score(i) for i in ids}
        self.bytes_of = [b""] * size
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        for i in ids:
            self.bytes_of[i] = names[i].replace(SPACE, " ").encode()
        # characters that only stand inside pieces can still begin a merge; they get numbers past the vocabulary
        letters = sorted({c for i in ids for c in names[i]})
        self.pieces = dict(zip((names[i] for i in ids), ids, strict=True))
        self.pieces |= {c: size + k for k, c in enumerate(c for c in letters if c not in self.pieces)}
        self.size, self.other = size, size + len(letters)
        self.code = np.zeros(0x110000, ">u2")
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.longest = max(4, *map(len, self.pieces))
        texts = list(self.pieces)
        keys = np.zeros((len(texts), self.longest), ">u2")
        for row, text in enumerate(texts):
            keys[row, :len(text)] = self.code[[ord(c) for c in text]]
        self.from_key = keys.view(f"S{2 * self.longest}").ravel()
        self.to_key = np.where(keys == 0, 0xFFFF, keys).astype(">u2").view(f"S{2 * self.longest}").ravel()
        self.piece_ids = np.array(list(self.pieces.values()))
        self.lengths = np.ones(self.other + 1, np.int64)
        self.lengths[self.piece_ids] = [len(x) for x in texts]
        self.names = {i: x for x, i in self.pieces.items()}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging its best-scored neighbours, leftmost first, while any are a piece."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _go_together(self, pairs: list[int]) -> np.ndarray:
        """Whether two pieces, as numbers in one key, stay as they are when encoded together; never for keys below zero."""
        known = self.pairs
        for pair in pairs:
            if pair not in known:
                left, right = divmod(pair, self.other + 1)
                a, b = self.names.get(left, ""), self.names.get(right, "")
                known[pair] = pair >= 0 and (not (a and b) or a + b not in self.scores and self._merged(a + b) == [a, b])
        return np.fromiter(map(known.__getitem__, pairs), bool, len(pairs))

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and id of every piece at every place of the text where it stands."""
        padded = np.append(codes, np.zeros(self.longest, codes.dtype)).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(codes)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(np.ascontiguousarray(windows[:, :4]).view(">u8").ravel().astype(np.uint64))  # leaves little to compare
        order = order[np.argsort(suffixes[order], kind="stable")]
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.from_key)
        counts = np.searchsorted(suffixes, self.to_key, "right") - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(low, counts) + within], np.repeat(self.piece_ids, counts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        words = [SPACE + x.replace(" ", SPACE) for x in words]
        text = "\0".join(words) + "\0"
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        codes = self.code[characters]
        codes[ends] = 0
        start, piece = self._edges(codes)
        strange = np.setdiff1d(np.flatnonzero(codes == 0), ends)
        start, piece = np.append(start, strange), np.append(piece, np.full(len(strange), self.other))
        end = start + self.lengths[piece]
        reached = end - np.repeat(begins, sizes + 1)[start]
        order = np.argsort(reached, kind="stable")
        start, piece, end, reached = start[order], piece[order], end[order], reached[order]

        last = np.full(len(codes) + 1, -1)
        last[begins] = self.other  # goes with anything
        steps = np.append(np.flatnonzero(np.diff(reached, prepend=-1)), len(reached))
        for a, b in zip(steps, steps[1:], strict=False):
            before = last[start[a:b]]
            pairs, at = np.unique(before * (self.other + 1) + piece[a:b], return_inverse=True)
            good = self._go_together(pairs.tolist())[at]
            last[end[a:b][good]] = piece[a:b][good]

        cut, at, of = np.zeros(len(codes) + 1, bool), ends.copy(), begins.copy()
        while len(at := at[live := at > of]):
            of = of[live]
            cut[at] = True
            at = at - self.lengths[last[at]]
        where = np.flatnonzero(cut)
        ids = last[where]
        bounds = np.searchsorted(where, ends, "right")
        strange = np.zeros(len(words), bool)
        strange[np.searchsorted(ends, where[ids >= self.size])] = True
        raw, out, a = ids.astype("<i4").tobytes(), [], 0
        for k, b in enumerate(bounds.tolist()):
            out.append(self._spelled(text, where[a:b], ids[a:b]) if strange[k] else raw[4 * a:4 * b])
            a = b
        return out

    def _spelled(self, text: str, ends: np.ndarray, ids: np.ndarray) -> bytes:
        """Ids of a word in which characters outside the vocabulary become bytes."""
        out: list[int] = []
        for end, i in zip(ends.tolist(), ids.tolist(), strict=True):
            out += [i] if i < self.size else [self.byte_ids[b] for b in text[end - 1].encode("utf-8", "replace")]
        return np.array(out, "<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        new, size = [], 0
        for word in words:
            new.append(word)
            size += len(word)
            if size > BATCH_CHARACTERS:
                self.words.update(zip(new, self._encode_words(new), strict=True))
                new, size = [], 0
        if new:
            self.words.update(zip(new, self._encode_words(new), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; empty texts have none."""
        cut = []  # into words without the space before them
        for text in texts:
            text = text.replace(SPACE, " ")
            runs = text.startswith(" ") or "  " in text
            cut.append([x[1:] for x in RUNS.findall(" " + text)] if runs else text.split(" ") if text else [])
        new = set().union(*cut).difference(self.words)
        if len(self.words) + len(new) > KNOWN_WORDS:
            self.words.clear()
            new = set().union(*cut)
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the dummy prefix."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, rows: int = 500) -> DataFrame:
    """``doc_id``, the ids of the text, their number, and the text decoded from them, for every row.

    Null texts count as empty and have no ids. Other columns are ignored. ``rows`` texts are matched
    at a time, each of them whole.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                ids = codec.encode([x or "" for x in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "n_pieces": [len(x) for x in ids], "decoded": [codec.decode(x) for x in ids]})

    ship_package(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, n_pieces long, decoded string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
