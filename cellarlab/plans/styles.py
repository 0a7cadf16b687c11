"""Structure of the standardized analyte space: wine styles, principal components, similar wines.

All three jobs work on the eleven analytes standardized with the training statistics
(folds 1 and 2) of the labelled examples.

* ``kmeans_wine_styles`` clusters with MLlib k-means, then goes on with Lloyd steps until
  no row changes cluster. Centers travel as literals (``k`` x 11 numbers), so every row ends
  in the cluster of its nearest center and each center is its members' mean.
* ``pca_wine_features`` gathers the 11 x 11 covariance matrix in one distributed
  aggregation and decomposes that small matrix on the driver.
* ``nearest_similar_wines`` is an exact blocked k-nearest-neighbour search: both sides are
  split into blocks of bounded size per color, every (query block, reference block) pair
  is one task that keeps only its best ``n`` per query, and a final window keeps the best
  ``n`` overall.  No pair is ever materialized as a row and no task holds a whole color.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analytes import ANALYTES
from ..functions.hashing import hash_fold, hash_unit
from .examples import Lab, standardized, training_stats
from .lab import complete_features


def _squared_distance(center: list[float]) -> F.Column:
    return sum(((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(ANALYTES, center)), F.lit(0.0))


def _nearest_center(centers: list[list[float]]) -> F.Column:
    """Squared distance ``d`` to the nearest center and its index ``c``; ties go to the lower index.

    The minimum of (distance, index) structs is one flat expression, so generated code
    stays small however many centers there are.
    """
    return F.array_min(F.array(*[F.struct(_squared_distance(c).alias("d"), F.lit(i).alias("c")) for i, c in enumerate(centers)]))


def lloyd_centers(points: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """Move ``centers`` to the means of their nearest points until no point changes its center.

    A center without points moves to the point farthest from its own center, so clusters are
    only empty if there are fewer distinct points than centers. Each step is one aggregation of
    a row per center. The total squared distance falls at every step; once rounding
    keeps it from falling, the points still moving are ties.
    """
    previous, last_cost = None, math.inf
    while True:
        was = F.lit(-1) if previous is None else _nearest_center(previous)["c"]
        found = points.select(*ANALYTES, _nearest_center(centers).alias("near"), was.alias("was")).groupBy("near.c").agg(
            *[F.avg(f).alias(f) for f in ANALYTES], F.sum("near.d").alias("cost"),
            F.sum((F.col("near.c") != F.col("was")).cast("long")).alias("moved"),
            F.max_by(F.struct(*ANALYTES), "near.d").alias("farthest"), F.max("near.d").alias("reach")).collect()
        means = {r["c"]: [r[f] for f in ANALYTES] for r in found}
        empty = [i for i in range(len(centers)) if i not in means]
        spare = sorted((r for r in found if r["reach"] > 0), key=lambda r: -r["reach"])
        cost = sum(r["cost"] for r in found)
        if not (empty and spare) and (cost >= last_cost or not any(r["moved"] for r in found)):
            return centers
        means |= {i: list(r["farthest"]) for i, r in zip(empty, spare)}
        previous, last_cost, centers = centers, cost, [means.get(i, c) for i, c in enumerate(centers)]


def kmeans_styles(points: DataFrame, k: int = 6, seed: int = 1, max_iter: int = 100) -> DataFrame:
    """``sample_id``, ``cluster`` and Euclidean ``distance`` to the cluster's member mean."""
    points = points.select("sample_id", *ANALYTES).persist()
    vec = VectorAssembler(inputCols=ANALYTES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vec)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    centers = lloyd_centers(points, start + start[:1] * (k - len(start)))
    near = points.select("sample_id", _nearest_center(centers).alias("near"))
    return near.select("sample_id", F.col("near.c").alias("cluster"), F.sqrt("near.d").alias("distance"))


def _standardized_examples(spark: SparkSession, base: str) -> DataFrame:
    ex = Lab(spark, base).examples
    return standardized(ex, training_stats(ex), ["sample_id", "fold", "color", "quality"])


def kmeans_wine_styles(spark: SparkSession, base: str, k: int = 6, seed: int = 1) -> DataFrame:
    z = _standardized_examples(spark, base)
    return kmeans_styles(z, k=k, seed=seed)


def principal_components(points: DataFrame, n: int = 3) -> list[tuple[int, str, float, float]]:
    """Top ``n`` eigenvectors of the sample covariance, each signed so its largest |loading| is positive."""
    pairs = [(a, b) for i, a in enumerate(ANALYTES) for b in ANALYTES[i:]]
    row = points.agg(*[F.covar_samp(a, b).alias(f"{a}|{b}") for a, b in pairs]).first()
    d = len(ANALYTES)
    cov = np.zeros((d, d))
    for a, b in pairs:
        i, j = ANALYTES.index(a), ANALYTES.index(b)
        cov[i, j] = cov[j, i] = row[f"{a}|{b}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    out = []
    for comp, idx in enumerate(order[:n], start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        ratio = float(vals[idx]) / total if total else float("nan")
        out += [(comp, f, float(v[i]), ratio) for i, f in enumerate(ANALYTES)]
    return out


def pca_wine_features(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    z = _standardized_examples(spark, base)
    rows = principal_components(z.where(F.col("fold").isin(1, 2)), n)
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance_ratio double")


NEIGHBOR_SCHEMA = "sample_id bigint, neighbor_id bigint, distance double, neighbor_quality double"


#: Query and reference rows that a task compares at a time, and reference rows of which it first looks at the nearest only.
TILE = (512, 2048)
BUNCH = 32


def _first(row: np.ndarray, col: np.ndarray, d2: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` smallest distances of each ``row``; ties go to the lower ``col``."""
    order = np.lexsort((col, d2, row))
    row, col, d2 = row[order], col[order], d2[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[kept], col[kept], d2[kept]


def closest(q: np.ndarray, r: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``q``, row of ``r`` and squared distance of the ``n`` nearest rows of ``r`` for each of ``q``; ties go to the lower row.

    A matrix product gives the distances of a tile up to rounding. The ``n``-th smallest of the bunches'
    minima so far bounds that of the ``n``-th neighbor, and only rows within it get their exact distance.
    """
    center = r.mean(axis=0)
    qc, rc = q - center, r - center
    norms = (rc * rc).sum(axis=1)
    slack = 1e-12 * ((qc * qc).sum(axis=1) + norms.max())
    tiles = []
    for at in range(0, len(r), TILE[1]):
        size = min(TILE[1], len(r) - at)
        tile = np.zeros((r.shape[1] + 1, -(-size // BUNCH) * BUNCH))
        tile[:-1, :size], tile[-1, :size], tile[-1, size:] = -2 * rc[at:at + size].T, norms[at:at + size], np.inf
        tiles.append((at, tile))
    found = []
    for s in range(0, len(q), TILE[0]):
        part = np.column_stack([qc[s:s + TILE[0]], np.ones(len(q[s:s + TILE[0]]))])
        best, near = np.full((len(part), n), np.inf), []
        for at, tile in tiles:
            far = (part @ tile).reshape(len(part), BUNCH, -1)
            least = far.min(axis=1)
            closer = (least < best.max(axis=1)[:, None]).any(axis=1)
            best[closer] = np.partition(np.column_stack([best[closer], least[closer]]), n - 1, axis=1)[:, :n]
            bound = best.max(axis=1) + slack[s:s + TILE[0]]
            row, bunch = np.nonzero((least <= bound[:, None]) & (least < np.inf))
            hit, place = np.nonzero((far[row, :, bunch] <= bound[row][:, None]) & (far[row, :, bunch] < np.inf))
            row, col = row[hit], at + place * far.shape[2] + bunch[hit]
            near.append(_first(row, col, ((q[s + row] - r[col]) ** 2).sum(axis=1), n))
        row, col, d2 = _first(*[np.concatenate(x) for x in zip(*near, strict=True)], n)
        found.append((s + row, col, d2))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _block_top_n(n: int):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({"sample_id": pd.Series(dtype="int64"), "neighbor_id": pd.Series(dtype="int64"),
                                 "distance": pd.Series(dtype="float64"),
                                 "neighbor_quality": pd.Series(dtype="float64")})
        refs = refs.sort_values("ref_id", kind="stable")  # so that the lower neighbor id comes first on ties
        rows, cols, d2 = closest(queries[ANALYTES].to_numpy(dtype="float64"), refs[[f"ref_{f}" for f in ANALYTES]].to_numpy(dtype="float64"), n)
        return pd.DataFrame({"sample_id": queries["sample_id"].to_numpy()[rows], "neighbor_id": refs["ref_id"].to_numpy()[cols],
                             "distance": np.sqrt(d2), "neighbor_quality": refs["quality"].to_numpy(dtype="float64")[cols]})
    return run


def nearest_neighbors(queries: DataFrame, refs: DataFrame, n: int = 5, block_rows: int = 100_000) -> DataFrame:
    """Exact ``n`` nearest reference rows of the same color for every query row.

    ``queries`` has ``sample_id``, ``color`` and the analytes; ``refs`` also has ``quality``.
    The number of blocks per color is derived from the per-color counts (a small
    aggregate) so that a block holds about ``block_rows`` rows however large or skewed
    a color is.  Ties in distance go to the lower neighbor id.
    """
    counts = {(r["color"], r["side"]): r["n"] for r in
              queries.select("color", F.lit("q").alias("side")).unionByName(
                  refs.select("color", F.lit("r").alias("side"))).groupBy("color", "side").count()
              .withColumnRenamed("count", "n").collect()}
    colors = {c for c, _ in counts}
    qb = {c: max(1, math.ceil(counts.get((c, "q"), 0) / block_rows)) for c in colors}
    rb = {c: max(1, math.ceil(counts.get((c, "r"), 0) / block_rows)) for c in colors}

    def lookup(table: dict) -> F.Column:
        split = [F.lit(x) for color, blocks in table.items() if color is not None and blocks > 1 for x in (color, blocks)]
        return F.coalesce(F.create_map(*split)[F.col("color")], F.lit(1)) if split else F.lit(1)

    qn, rn = lookup(qb), lookup(rb)
    q = (queries.withColumn("qblock", F.pmod(F.xxhash64("sample_id"), qn).cast("int"))
         .withColumn("rblock", F.explode(F.sequence(F.lit(0), rn - 1))))
    r = (refs.withColumn("rblock", F.pmod(F.xxhash64("sample_id"), rn).cast("int"))
         .withColumn("qblock", F.explode(F.sequence(F.lit(0), qn - 1))))
    # both sides usually derive from the same tables, so the reference side gets fresh column
    # names to keep the co-group unambiguous
    refs_side = r.select(F.col("color").alias("ref_color"), "qblock", "rblock",
                         F.col("sample_id").alias("ref_id"), *[F.col(f).alias(f"ref_{f}") for f in ANALYTES],
                         "quality")
    partial = (q.select("color", "qblock", "rblock", "sample_id", *ANALYTES).groupBy("color", "qblock", "rblock")
               .cogroup(refs_side.groupBy("ref_color", "qblock", "rblock"))
               .applyInPandas(_block_top_n(n), NEIGHBOR_SCHEMA))
    w = Window.partitionBy("sample_id").orderBy("distance", "neighbor_id")
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("sample_id", F.col("rank").cast("int"), "neighbor_id", "distance", "neighbor_quality"))


def compared_wines(spark: SparkSession, base: str) -> tuple[Lab, DataFrame, DataFrame]:
    """The lab, its unlabelled wines and its labelled examples, both standardized with the statistics of the training folds.

    All wines are kept after their features and labels are joined, as the search reads them several times.
    """
    lab = Lab(spark, base)
    wines = complete_features(lab.features).join(lab.labels.select("sample_id", "quality"), "sample_id", "left").select(
        "sample_id", "color", *ANALYTES, "quality", hash_fold(F.col("sample_id"), 3, 42).alias("fold")).persist()
    labelled = F.col("quality").isNotNull()
    stats = training_stats(wines.where(labelled))
    refs = standardized(wines.where(labelled), stats, ["sample_id", "color", "quality"])
    return lab, standardized(wines.where(~labelled), stats, ["sample_id", "color"]), refs


def nearest_similar_wines(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    _, queries, refs = compared_wines(spark, base)
    return nearest_neighbors(queries, refs, n)


def wine_places(registry: DataFrame, wineries: DataFrame) -> DataFrame:
    """Winery, country and region of each registered wine whose winery and region are known."""
    places = wineries.select("winery_id", "country", F.lower(F.trim("region")).alias("region"))
    return registry.select("sample_id", "winery_id").join(
        places.where((F.col("region") != "") & F.col("country").isNotNull()), "winery_id")


def neighbors_by_region(queries: DataFrame, refs: DataFrame, places: DataFrame, n: int = 5) -> DataFrame:
    """The exact ``n`` nearest reference wines of the same color, country and region."""
    def placed(wines: DataFrame) -> DataFrame:
        here = places.select("sample_id", F.concat_ws("\0", "country", "region").alias("place"))
        return wines.join(here, "sample_id").withColumn("color", F.concat_ws("\0", "color", "place")).drop("place")

    theirs = places.select(F.col("sample_id").alias("neighbor_id"), F.col("winery_id").alias("neighbor_winery_id"))
    return nearest_neighbors(placed(queries), placed(refs), n).join(places, "sample_id").join(theirs, "neighbor_id").select(
        "sample_id", "rank", "neighbor_id", "distance", "neighbor_quality", "country", "region", "winery_id", "neighbor_winery_id")


def similar_wines_by_region(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """For each unlabelled wine, the most similar labelled wines of its color and region."""
    lab, queries, refs = compared_wines(spark, base)
    return neighbors_by_region(queries, refs, wine_places(lab.registry, lab.tables.wineries).persist(), n)


def with_nearest_cells(points: DataFrame, centers: dict[str, np.ndarray], cells: int) -> DataFrame:
    """Each row once for every one of the ``cells`` centers of its color that are nearest to it, named ``cell``."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearest = [[0]] * len(batch)
            for color, at in batch.groupby("color").indices.items():
                c = centers.get(color, np.zeros((1, len(ANALYTES))))
                for part in np.array_split(at, math.ceil(len(at) * len(c) / 4_000_000)):
                    far = (c * c).sum(axis=1) - 2 * batch[ANALYTES].to_numpy(dtype="float64")[part] @ c.T
                    near = np.argpartition(far, cells - 1, axis=1)[:, :cells] if cells < len(c) else np.tile(np.arange(len(c)), (len(part), 1))
                    for row, found in zip(part, near, strict=True):
                        nearest[row] = found
            yield batch.assign(cell=nearest)

    schema = points.withColumn("cell", F.array(F.lit(0))).schema
    found = points.mapInPandas(assign, schema).persist()  # read for the sizes of cells, then for the search
    return found.withColumn("cell", F.explode("cell"))


def approx_neighbors(queries: DataFrame, refs: DataFrame, n: int = 5, probes: int = 20, block_rows: int = 100_000) -> DataFrame:
    """Approximate ``n`` nearest reference rows of the same color, with exact distances.

    About the square root of a color's reference rows, drawn by a hash of their ids, are the centers
    of its cells. A reference row lives in the cell of its nearest center, and a query is compared
    with the rows of the ``probes`` cells nearest to it. So the work of a query grows with the square
    root of the reference rows, and a color of at most ``probes`` cells is searched exactly. Inside
    the probed cells the search is the exact blocked one, so large cells are still split.
    """
    sizes = {r["color"]: r["count"] for r in refs.groupBy("color").count().collect() if r["color"] is not None}
    chosen = reduce(lambda rest, c: F.when(F.col("color") == c, sizes[c] ** -0.5).otherwise(rest), sizes, F.lit(0.0))
    drawn = refs.where(hash_unit(F.col("sample_id"), 17) < chosen).select("color", *ANALYTES).toPandas()
    centers = {color: part[ANALYTES].to_numpy(dtype="float64") for color, part in drawn.groupby("color")}

    def keyed(points: DataFrame, cells: int) -> DataFrame:
        placed = with_nearest_cells(points, centers, cells)
        return placed.withColumn("color", F.concat_ws("#", "color", F.col("cell").cast("string"))).drop("cell")

    return nearest_neighbors(keyed(queries, probes), keyed(refs, 1), n, block_rows)


def approx_similar_wines(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    _, queries, refs = compared_wines(spark, base)
    return approx_neighbors(queries, refs, n)
