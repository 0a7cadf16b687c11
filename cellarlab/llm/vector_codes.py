"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is on integers, so results don't depend on the order of rows or on partitioning. The
nearest entry is found by Orchard's search: every entry has a list of the others by their distance;
a search walks along the list of the best entry so far, jumps to the list of any better one that it
meets, and ends where the list goes beyond twice the current distance, as nothing there can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cellarlab.llm.common import ship_package, staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components count as not finite; squared distances of smaller ones fit into 64 bits.
LARGEST = 2.0**17
#: Searches that run side by side.
BATCH = 20_000


class Codebook:
    """Entries of one part, with the list of neighbours of each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)
        self.guesses = np.unique(np.linspace(0, len(entries) - 1, max(1, int(len(entries) ** 0.5))).astype(int))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the index of the nearest entry, the least of those equally near, and its squared distance."""
        if len(points) > BATCH:
            found = [self.nearest(points[i:i + BATCH]) for i in range(0, len(points), BATCH)]
            return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
        seen = np.zeros((len(points), len(self.entries)), bool)
        best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry in self.guesses:
            now = ((points - self.entries[entry]) ** 2).sum(axis=1)
            best, distance = np.where(now < distance, entry, best), np.minimum(now, distance)
        seen[:, self.guesses] = True
        at = np.zeros(len(points), np.int64)  # on the list of the best entry
        walking = np.arange(len(points))
        while len(walking):
            on = best[walking]
            # squared distances, so that twice a distance is four times; divided instead, and rounded up, so that nothing overflows
            walking = walking[(self.apart[on, at[walking]] + 3) // 4 <= distance[walking]]
            entry = self.neighbours[best[walking], at[walking]]
            at[walking] += 1
            new = ~seen[walking, entry]
            point, entry = walking[new], entry[new]
            seen[point, entry] = True
            now = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
            better = (now < distance[point]) | (now == distance[point]) & (entry < best[point])
            point = point[better]
            best[point], distance[point], at[point] = entry[better], now[better], 0
            walking = walking[at[walking] < len(self.entries)]
        return best, distance


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """Components by vector, part and position."""
    return batch["cells"].flatten().to_numpy().astype(np.int64).reshape(len(batch), PARTS, -1)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, cells`` of the usable rows of ``vectors (vec_id, embedding, label)``, written once.

    Each component becomes ``floor(1024 * x)``. Vectors that are null or hold a null, infinite or
    undefined component are dropped, and so are those of another length than the vector with the least id.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = staged(vectors.where(F.col("embedding").isNotNull() & sound & (F.size("embedding") > 0)).select("vec_id", "label", cells.alias("cells")), "integer-vectors")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "cells").select(F.size("cells")).first()
    if first and first[0] % PARTS:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {PARTS} equal parts")
    return kept.where(F.size("cells") == first[0]) if first else kept


def fit_codebooks(kept: DataFrame) -> np.ndarray:
    """Entries by part, index and position, from the result of ``integer_vectors``.

    They start as the parts of the vectors with the least ids and become the rounded-down means of the
    parts assigned to them, round by round. Only sums for each entry reach the driver.
    """
    ship_package(kept.sparkSession)
    start = [x.cells for x in kept.orderBy(F.col("vec_id").asc_nulls_last(), "cells").limit(ENTRIES).select("cells").collect()]
    if not start:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.array(start, np.int64).reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            search = [Codebook(x) for x in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if len(batch):
                    cells = _parts(batch)
                    for part in range(PARTS):
                        entry, _ = search[part].nearest(cells[:, part])
                        np.add.at(total[part], entry, cells[:, part])
                        count[part] += np.bincount(entry, minlength=books.shape[1])
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({
                "entry": np.repeat(used, books.shape[2]), "position": np.tile(np.arange(books.shape[2]), len(used)),
                "total": total.reshape(-1, books.shape[2])[used].ravel(), "n": np.repeat(count.ravel()[used], books.shape[2])})

        summed = kept.select("cells").mapInArrow(sums, "entry long, position long, total long, n long").groupBy("entry", "position").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        books = books.copy()
        books.reshape(-1, books.shape[2])[summed["entry"], summed["position"]] = summed["total"] // summed["n"]
    return books


def encode_vectors(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: the index of the nearest entry for each part as two hex digits, and the squared distances summed."""
    ship_package(kept.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(x) for x in books]
        for batch in batches:
            if len(batch):
                cells = _parts(batch)
                found = [search[part].nearest(cells[:, part]) for part in range(PARTS)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "label": batch["label"],
                    "code": [x.tobytes().hex() for x in codes], "error": sum(distance for _, distance in found)})

    schema = kept.select("vec_id", "label").schema.add("code", StringType()).add("error", LongType())
    return kept.mapInArrow(encode, schema)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of all embeddings with its label, and the codebooks' digest."""
    kept = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    books = fit_codebooks(kept)
    codes = staged(encode_vectors(kept, books), "vector-codes")
    by_label = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
