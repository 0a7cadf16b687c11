"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. Each word comes as evidence from two sources, the word itself
and its characters: how much likelier toxic texts are to have it, or its most telling run of
characters, than others. Long runs of letters, as in scripts without spaces, are read in overlapping
pieces. A text is as toxic as its worst window.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package

WORD = re.compile(r"[^\W_]+")
LONGEST_WORD = 40
PIECE, PIECE_STRIDE = 16, 8
WINDOW, STRIDE = 64, 32
HIDDEN = 8
INPUTS = 3
TRAINING_ROWS = 3_000
TOXIC = 0.7
KNOWN_WORDS = 400_000


def _words(text: str) -> list[str]:
    """The lower-cased words of a text. Of those above ``LONGEST_WORD`` come all pieces, with a mark on all but the first."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    out = []
    for word in words:
        if len(word) <= LONGEST_WORD:
            out.append(word)
        else:
            out.append(word[:PIECE])
            out += ["_" + word[i:i + PIECE] for i in range(PIECE_STRIDE, len(word) - PIECE + PIECE_STRIDE, PIECE_STRIDE)]
    return out


def _runs(word: str) -> set[str]:
    """Runs of five characters and the beginnings of a word, with a mark for its start.

    Words of East Asian scripts are short, so runs of two and three characters count there too.
    """
    inner = word[0] == "_"
    marked = word[1:] if inner else "<" + word
    runs = {marked[i:i + 5] for i in range(len(marked) - 4)}
    if not inner:
        runs |= {marked[:n] for n in range(4, min(len(marked), 10) + 1)}
    if max(word) >= "\u2e80":
        runs |= {marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)}
    return runs


class Evidence:
    """Log odds, shrunk towards none, that a text with a word or a run of characters is toxic."""

    def __init__(self, texts: list[list[str]], toxic: np.ndarray, shrink: float = 2.0):
        share = max(1, toxic.sum()) / max(1, len(toxic))
        self.words, self.runs = (self._odds(texts, toxic, parts, share, shrink) for parts in (set, lambda w: set().union(*map(_runs, set(w)))))
        self.forget()

    @staticmethod
    def _odds(texts: list[list[str]], toxic: np.ndarray, parts: Callable, share: float, shrink: float) -> dict[str, float]:
        """For what at least two toxic texts have; only that is counted in the other texts."""
        bad, good = Counter(), Counter()
        for i in np.flatnonzero(toxic):
            bad.update(parts(texts[i]))
        bad = {x: n for x, n in bad.items() if n >= 2}
        for i in np.flatnonzero(toxic == 0):
            good.update(bad.keys() & parts(texts[i]))
        return {x: float(np.log((n + shrink * share) / (n + good[x] + shrink) / share)) for x, n in bad.items() if n > 1.5 * share * (n + good[x])}

    def forget(self) -> None:
        """Drop the inputs of the words met so far."""
        self.rows: dict[str, int] = {}
        self.inputs = np.zeros((1024, INPUTS), np.float32)

    def _row(self, word: str) -> int:
        found = sorted((self.runs.get(x, 0.0) for x in _runs(word)), reverse=True)
        if len(self.rows) == len(self.inputs):
            self.inputs = np.concatenate([self.inputs, np.zeros_like(self.inputs)])
        row = self.rows[word] = len(self.rows)
        self.inputs[row] = self.words.get(word, 0.0), found[0] if found else 0.0, sum(found) / max(1, len(found))
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """A row of inputs for each word."""
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        rows = [r if (r := self.rows.get(w)) is not None else self._row(w) for w in words]
        return self.inputs[rows]


def cut_windows(inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows, as steps x windows x inputs; which steps are words; each one's text.

    A text without words has one window with a single neutral step.
    """
    counts = [max(1, -(-(len(x) - WINDOW) // STRIDE) + 1) for x in inputs]
    padded = np.concatenate([np.concatenate([x, np.zeros(((n - 1) * STRIDE + WINDOW - len(x), INPUTS), np.float32)]) for x, n in zip(inputs, counts, strict=True)])
    first = np.cumsum([0] + [(n - 1) * STRIDE + WINDOW for n in counts[:-1]])
    text = np.repeat(np.arange(len(inputs)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    steps = within * STRIDE + np.arange(WINDOW)[:, None]
    real = steps < np.maximum(1, [len(x) for x in inputs])[text]
    return padded[first[text] + steps], real, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, attention over steps, a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.p = {}
        for d in "fb":
            self.p |= {f"w{d}": random.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), f"u{d}": random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)), f"c{d}": np.zeros(3 * HIDDEN)}
        self.p |= {"attend": random.normal(0, 0.3, 2 * HIDDEN), "out": random.normal(0, 0.3, 2 * HIDDEN), "bias": np.array([-2.0])}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        w, u, h, out = x @ self.p[f"w{d}"] + self.p[f"c{d}"], self.p[f"u{d}"], np.zeros((x.shape[1], HIDDEN), np.float32), []
        for step in w:
            inner = h @ u
            gates = _sigmoid(step[:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(step[:, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, hold, reset, new, inner[:, 2 * HIDDEN:]))
            h = new + hold * (h - new)
            out.append(h)
        return np.stack(out)

    def logits(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        traces = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._read(x, "f", traces[0]), self._read(x[::-1], "b", traces[1])[::-1]], axis=2)
        scores = np.where(real, states @ self.p["attend"], -1e9)
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        if keep is not None:
            keep.update(traces=traces, states=states, weights=weights, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by back-propagation through time."""
        kept: dict = {}
        error = (_sigmoid(self.logits(x, real, kept)) - labels) / len(labels)
        states, weights, pooled = kept["states"], kept["weights"], kept["pooled"]
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        along = np.einsum("tbh,bh->tb", states, to_pooled)
        to_scores = weights * (along - (weights * along).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbh->h", to_scores, states)
        to_states = weights[:, :, None] * to_pooled + to_scores[:, :, None] * self.p["attend"]
        for d, inputs, into, trace in (("f", x, to_states[:, :, :HIDDEN], kept["traces"][0]), ("b", x[::-1], to_states[::-1, :, HIDDEN:], kept["traces"][1])):
            w, u, c, u_now = np.zeros_like(self.p[f"w{d}"]), np.zeros_like(self.p[f"u{d}"]), np.zeros_like(self.p[f"c{d}"]), self.p[f"u{d}"]
            carried = np.zeros_like(into[0])
            for t in range(len(trace) - 1, -1, -1):
                h, hold, reset, new, inner = trace[t]
                to_h = into[t] + carried
                to_new = to_h * (1 - hold) * (1 - new * new)
                to_hold, to_reset = to_h * (h - new) * hold * (1 - hold), to_new * inner * reset * (1 - reset)
                outer = np.concatenate([to_hold, to_reset, to_new], axis=1)
                through = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
                w += inputs[t].T @ outer
                u += h.T @ through
                c += outer.sum(axis=0)
                carried = to_h * hold + through @ u_now.T
            grad |= {f"w{d}": w, f"u{d}": u, f"c{d}": c}
        return grad

    def worst(self, x: np.ndarray, real: np.ndarray, text: np.ndarray, portion: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """The logit of each text's worst window, and that window's number."""
        logits = np.concatenate([self.logits(x[:, i:i + portion], real[:, i:i + portion]) for i in range(0, len(text), portion)])
        return _highest(logits, text, logits)


def _highest(values: np.ndarray, text: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((-values, text))
    found = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
    return of[found], found


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, passes: int = 4, rate: float = 0.01) -> tuple[Network, Evidence]:
    """Fit evidence and network to labelled texts.

    While the network learns, each half of the texts is read with the evidence of the other half, so
    that it learns how far to trust evidence on unseen texts. In each round it learns from the window
    that it holds the worst of each text.
    """
    words = [[sys.intern(w) for w in _words(x)] for x in texts]
    if not texts:
        return Network(), Evidence(words, toxic)
    half, inputs = np.arange(len(texts)) % 2, [np.zeros((0, INPUTS), np.float32)] * len(texts)
    for side in (0, 1):
        other = Evidence([w for w, h in zip(words, half, strict=True) if h != side], toxic[half != side])
        for i in np.flatnonzero(half == side):
            inputs[i] = other.of(words[i])
    network, random, step = Network(), np.random.default_rng(11), 0
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    x, real, text = cut_windows(inputs)
    evident = x.sum(axis=(0, 2))
    worst = _highest(evident, text, evident)[1]
    for turn in range(rounds):
        if turn:
            worst = network.worst(x, real, text)[1]
        for _ in range(passes * max(1, 2000 // len(texts))):
            for part in np.array_split(random.permutation(len(texts)), -(-len(texts) // 64)):
                step += 1
                for k, g in network.gradients(x[:, worst[part]], real[:, worst[part]], toxic[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    network.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network, Evidence(words, toxic)


def _scores(network: Network, evidence: Evidence, texts: Iterable[str | None]) -> np.ndarray:
    logits, _ = network.worst(*cut_windows([evidence.of(_words(x or "")) for x in texts]))
    return _sigmoid(logits.astype(np.float64))


def is_held_out(doc_id: Column) -> Column:
    """Marks a third of all ids, by their checksums, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """``text`` and ``toxic`` of up to ``rows`` labelled documents, by the hash of their ids."""
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()


def drop_toxic(docs: DataFrame, network: Network, evidence: Evidence, rows: int = 200) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``TOXIC``."""
    ship_package(docs.sparkSession)
    evidence.forget()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield part.filter(pa.array(_scores(network, evidence, part.column("text").to_pylist()) < TOXIC))

    return docs.mapInArrow(clean, docs.schema)


def score_toxicity(docs: DataFrame, network: Network, evidence: Evidence, rows: int = 200) -> DataFrame:
    """``doc_id``, ``held_out``, a ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    Reads ``doc_id`` and ``text`` only. Null texts count as empty and get the score of a text without evidence.
    """
    ship_package(docs.sparkSession)
    evidence.forget()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "held_out": part["held_out"].to_numpy(), "score": _scores(network, evidence, part["text"])})

    read = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return read.mapInPandas(score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Network, Evidence]:
    """Train on a sample of the labelled rows of ``docs``."""
    sample = labelled_sample(docs, labels)
    return train([x or "" for x in sample["text"]], sample["toxic"].to_numpy(np.int64))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(documents, *fit(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
