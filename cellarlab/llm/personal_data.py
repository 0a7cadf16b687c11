"""Personal data in texts: strict patterns, and a semi-Markov random field for looser spellings.

The field scores whole spans. Dynamic programming picks the best cut of a region into typed spans of
bounded length and single tokens outside them, so boundaries and types are chosen together. It learns
from spans that the patterns find, and from looser spellings of them.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.common import ship_package

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),  # no number is tried again from its middle
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An e-mail address is what stands before an at sign, of these characters, and a domain.
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
GAP = re.compile(r"[ \n\t]")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|\s+|.", re.DOTALL)
SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
#: A word before an at sign that stands alone, and what follows one: a word, and further ones after spaced dots.
WORD_BEFORE = re.compile(r"\S{1,64}[ \t]\Z")
WORD_AFTER = re.compile(r"[ \t]\S+")
DOT_AFTER = re.compile(r"[ \t](?:\.|\(dot\)|\[dot\])[ \t]?\S+")
LONGEST = 15
TRAINING_TEXTS = 1_000
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    digits = "".join(filter(str.isdigit, text))
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, searched from their at signs, so that long runs of letters are read once."""
    low, at = 0, text.find("@")
    while at >= 0:
        begin = low + len(text[low:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if begin < at else None
        low = domain.end() if domain else at + 1
        if domain:
            yield begin, low
        at = text.find("@", low)


def strict_spans(text: str) -> list[Span]:
    """Start, end and kind of all matches of the patterns that hold, by start, then kind."""
    found = [(a, b, KINDS.index("email")) for a, b in _emails(text)]
    for order, kind in enumerate(KINDS):
        if kind == "email" or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), m.end(), order) for m in PATTERNS[kind].finditer(text) if _holds(kind, m[0])]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of the text around digits and at signs, out to white space; neighbours are joined.

    An at sign between spaces takes in the words on both sides.
    """
    found: list[tuple[int, int]] = []
    at = 0
    while m := SIGN.search(text, at):
        begin = max(text.rfind(x, at, m.start()) for x in " \n\t") + 1 or at
        gap = GAP.search(text, m.start())
        at = gap.start() if gap else len(text)
        if not m[0].isdigit():
            if begin == m.start() and (word := WORD_BEFORE.search(text[max(0, begin - 65):begin])):
                begin -= len(word[0])
            if at == m.end() and (word := WORD_AFTER.match(text, at)):
                at = word.end()
            while word := DOT_AFTER.match(text, at):
                at = word.end()
        if found and begin - found[-1][1] <= 1 and "\n" not in text[found[-1][1]:begin]:
            begin = min(begin, found.pop()[0])
        found.append((begin, at))
    return found


def features(text: str, begin: int, end: int) -> list[float]:
    """What a whole span looks like, and its neighbours."""
    span = text[begin:end]
    groups = re.findall(r"[0-9]+", span)
    digits, letters = sum(map(len, groups)), bool(re.search(r"[^\W\d_]", span))
    plain = not letters and re.fullmatch(r"[\s().0-9+-]+", span) is not None
    return [
        1.0, float(letters), float(plain),
        float(re.fullmatch(r"[\w.%+-]+\s?(@|\(at\)|\[at\])\s?[\w-]+(\s?(\.|\(dot\)|\[dot\])\s?[\w-]+)+", span) is not None),
        float(plain and len(groups) == 4 and span.count(".") == 3 and all(len(g) < 4 and int(g) < 256 for g in groups)),
        float(plain and 14 <= digits <= 19 and luhn("".join(groups))), float(plain and 14 <= digits <= 19 and len(set(map(len, groups))) < 3),
        float(plain and 10 <= digits <= 13), float(plain and len(groups) in (3, 4) and len(groups[-1]) == 4 and 10 <= digits <= 13),
        float(span[0] in "+("), float(not (span[0].isalnum() or span[0] in "+(")), float(not span[-1].isalnum()),
        float(begin > 0 and (text[begin - 1].isalnum() or text[begin - 1] in "+.-@")), float(end < len(text) and (text[end].isalnum() or text[end] == "@")),
        float(digits < 7 and "@" not in span), float(len(groups) > 5)]


class SpanField:
    """Weights of the features for each kind, and the sums over all cuts of a region that they need."""

    def __init__(self):
        self.weights = np.zeros((len(features("0", 0, 1)), len(KINDS)))

    @staticmethod
    def spans(text: str) -> tuple[int, list[tuple[int, int]], np.ndarray, dict[int, int]]:
        """The number of tokens, all spans of up to ``LONGEST`` tokens, their features, and token starts."""
        edges = [m.start() for m in TOKEN.finditer(text)] + [len(text)]
        pairs = [(i, j) for i in range(len(edges) - 1) for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1)]
        return len(edges) - 1, pairs, np.array([features(text, edges[i], edges[j]) for i, j in pairs]), {e: i for i, e in enumerate(edges)}

    def expected(self, size: int, pairs: list[tuple[int, int]], x: np.ndarray) -> np.ndarray:
        """How likely each span is to be of each kind."""
        scores = x @ self.weights
        total = np.logaddexp.reduce(scores, axis=1).tolist()
        before, after = [0.0] + [-np.inf] * size, [-np.inf] * size + [0.0]
        starting: list[list[tuple[int, float]]] = [[(i + 1, 0.0)] for i in range(size)]
        for (i, j), s in zip(pairs, total, strict=True):
            starting[i].append((j, s))
        for i in range(size):
            for j, s in starting[i]:
                before[j] = np.logaddexp(before[j], before[i] + s)
        for i in range(size - 1, -1, -1):
            after[i] = np.logaddexp.reduce([after[j] + s for j, s in starting[i]])
        around = np.array([before[i] + after[j] for i, j in pairs]) - before[size]
        return np.exp(scores + around[:, None])

    def fit(self, texts: list[tuple[str, list[Span]]], passes: int = 40, rate: float = 0.5, decay: float = 0.01) -> SpanField:
        """Raise the likelihood of the given spans by adaptive gradient steps."""
        data = []
        for text, gold in texts:
            size, pairs, x, at = self.spans(text)
            y = np.zeros((len(pairs), len(KINDS)))
            where = {p: k for k, p in enumerate(pairs)}
            for a, b, kind in gold:
                if (at.get(a), at.get(b)) in where:
                    y[where[at[a], at[b]], KINDS.index(kind)] = 1
            data.append((size, pairs, x, y))
        square = np.full_like(self.weights, 1e-6)
        for _ in range(passes if data else 0):
            step = sum(x.T @ (y - self.expected(size, pairs, x)) for size, pairs, x, y in data) / len(data) - decay * self.weights
            square += step * step
            self.weights += rate * step / np.sqrt(square)
        return self

    def best(self, text: str, taken: list[tuple[int, int]]) -> list[Span]:
        """The spans of the best cut that leave the taken stretches alone."""
        edges = [m.start() for m in TOKEN.finditer(text)] + [len(text)]
        free = [True] * (len(edges) - 1)
        for a, b in taken:
            for i in range(max(0, bisect.bisect_right(edges, a) - 1), min(bisect.bisect_left(edges, b), len(free))):
                free[i] = False
        top: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(-np.inf, 0, -1)] * (len(edges) - 1)
        for i in range(len(edges) - 1):
            top[i + 1] = max(top[i + 1], (top[i][0], i, -1))
            ends = []
            for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1):
                if not free[j - 1]:
                    break
                ends.append(j)
            if ends and SIGN.search(text, edges[i], edges[ends[-1]]):
                scores = np.array([features(text, edges[i], edges[j]) for j in ends]) @ self.weights
                for j, kind, s in zip(ends, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), strict=True):
                    top[j] = max(top[j], (top[i][0] + s, i, kind))
        out, at = [], len(edges) - 1
        while at:
            _, i, kind = top[at]
            if kind >= 0:
                out.append((edges[i], edges[at], KINDS[kind]))
            at = i
        return out[::-1]


def _looser(text: str, kind: str) -> list[str]:
    """Other ways in which people write the same thing."""
    if kind == "email":
        return [text.replace("@", "(at)"), text.replace("@", "[at]"), text.replace("@", " (at) ")]
    if kind == "phone":
        return [re.sub(r"^\+[0-9]{1,3}[\s-]*(?=\()", "", text), text.replace("+", "00")]
    return [".".join(re.findall("[0-9]{4}", text))] if kind == "card" else []


def _broken(text: str, kind: str) -> list[str]:
    """Much the same characters that mean something else: a wrong check digit, a number too large."""
    if kind == "card":
        return [text[:-1] + str((int(text[-1]) + 1) % 10)]
    return ["999" + text] if kind == "ip" else []


def train(texts: list[str], most: int = 400) -> SpanField:
    """Fit a field to the regions of ``texts``, labelled by the patterns in their first 200 characters.

    Up to ``most`` examples are drawn by hash from all texts, in equal shares for each kind of data, for
    broken cards, for broken addresses and for regions without any.
    """
    groups: dict[str, list[tuple[str, list[Span]]]] = {}
    for text in texts:
        for a, b in regions(text):
            region = text[a:b][:200]
            gold = strict_spans(region)
            groups.setdefault(gold[0][2] if gold else "none", []).append((region, [s for i, s in enumerate(gold) if not i or s[0] >= gold[i - 1][1]]))
            for x, y, kind in gold:
                groups.setdefault(kind, []).extend((f"a {other} b", [(2, 2 + len(other), kind)]) for other in _looser(region[x:y], kind) if len(other) > 6)
                groups.setdefault(f"broken {kind}", []).extend((f"a {other} b", []) for other in _broken(region[x:y], kind))
    chosen = []
    for _, examples in sorted(groups.items()):
        order = sorted(range(len(examples)), key=lambda i: hashlib.blake2b(f"{i} {examples[i][0]}".encode("utf-8", "replace"), digest_size=8).digest())
        chosen += [examples[i] for i in order[:most // (len(KINDS) + 3)]]
    return SpanField().fit(chosen)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """For every row of ``docs (doc_id, text)``, its spans of personal data in code points.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` tell of what the patterns find; ``spans``
    has the field's further spans too, which never overlap those. Null counts as empty.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                base = strict_spans(text)
                more, first = [], 0
                for a, b in regions(text):
                    while first < len(base) and base[first][1] <= a and base[first][0] < a:
                        first += 1
                    taken = []
                    for i in range(first, len(base)):
                        x, y, _ = base[i]
                        if x >= b:
                            break
                        taken.append((x - a, y - a))
                    more += [(a + x, a + y, kind) for x, y, kind in field.best(text[a:b], taken)]
                kinds = [s[2] for s in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_written(base).encode()).hexdigest(), _written(base + more)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def fit_field(docs: DataFrame, rows: int = TRAINING_TEXTS) -> SpanField:
    """Train on up to ``rows`` texts with digits or at signs, by the hash of their ids."""
    chosen = docs.where(F.col("text").rlike("@|[0-9]{2}")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    return train([x or "" for x in sample["text"]])


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(documents, fit_field(documents))
