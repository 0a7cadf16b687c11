"""Clustering, principal components and nearest-neighbour search against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from cellarlab.functions.analytes import ANALYTES
from cellarlab.plans.styles import _block_top_n, approx_neighbors, kmeans_styles, nearest_neighbors, principal_components


def _points(spark, rng, n, start=0, colors=("red", "white"), quality=False):
    rows = []
    for i in range(n):
        vals = [float(v) for v in rng.normal(size=len(ANALYTES))]
        row = [start + i, colors[i % len(colors)], *vals]
        if quality:
            row.append(float(rng.integers(3, 9)))
        rows.append(row)
    schema = "sample_id bigint, color string, " + ", ".join(f"{f} double" for f in ANALYTES)
    if quality:
        schema += ", quality double"
    return spark.createDataFrame(rows, schema), rows


def test_nearest_neighbors_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    refs, ref_rows = _points(spark, rng, 60, start=1000, quality=True)
    # an exact duplicate of a reference row under a new id, so distances tie
    dup = list(ref_rows[0])
    dup[0] = 999
    ref_rows.append(dup)
    # a color with only two reference rows: fewer neighbours than asked for
    ref_rows += [[2000 + i, "rose", *[float(v) for v in rng.normal(size=len(ANALYTES))], 5.0] for i in range(2)]
    refs = spark.createDataFrame(ref_rows, refs.schema)
    queries, q_rows = _points(spark, rng, 25, colors=("red", "white", "rose"))
    got = nearest_neighbors(queries, refs, n=5, block_rows=7).collect()
    got = {(r["sample_id"], r["rank"]): (r["neighbor_id"], r["distance"], r["neighbor_quality"]) for r in got}

    want = {}
    for q in q_rows:
        cands = []
        for r in ref_rows:
            if r[1] == q[1]:
                d = float(np.sqrt(sum((a - b) ** 2 for a, b in zip(q[2:], r[2:2 + len(ANALYTES)]))))
                cands.append((d, r[0], r[-1]))
        cands.sort(key=lambda t: (t[0], t[1]))
        for rank, (d, rid, qual) in enumerate(cands[:5], start=1):
            want[(q[0], rank)] = (rid, d, qual)
    assert got.keys() == want.keys()
    for k, (rid, d, qual) in want.items():
        assert got[k][0] == rid and abs(got[k][1] - d) < 1e-9 and got[k][2] == qual


def test_kmeans_converges_to_nearest_member_mean(spark):
    rng = np.random.default_rng(3)
    pts, rows = _points(spark, rng, 200)
    out = {r["sample_id"]: (r["cluster"], r["distance"]) for r in kmeans_styles(pts, k=4, seed=5).collect()}
    assert set(out) == {r[0] for r in rows}
    x = np.array([r[2:] for r in rows])
    lab = np.array([out[r[0]][0] for r in rows])
    assert set(lab) == {0, 1, 2, 3}
    centers = np.array([x[lab == c].mean(axis=0) for c in range(4)])
    d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    for i, r in enumerate(rows):
        assert d[i, lab[i]] <= d[i].min() * (1 + 1e-6) + 1e-12
        assert abs(out[r[0]][1] - d[i, lab[i]]) < 1e-9


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(11)
    mix = rng.normal(size=(len(ANALYTES), len(ANALYTES)))
    data = rng.normal(size=(300, len(ANALYTES))) @ mix
    rows = [[i, *map(float, v)] for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "sample_id bigint, " + ", ".join(f"{f} double" for f in ANALYTES))
    got = principal_components(df, 3)
    vals, vecs = np.linalg.eigh(np.cov(data, rowvar=False))
    order = np.argsort(vals)[::-1]
    for comp in range(3):
        v = vecs[:, order[comp]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        mine = [t for t in got if t[0] == comp + 1]
        assert [t[1] for t in mine] == ANALYTES
        assert np.allclose([t[2] for t in mine], v, atol=1e-8)
        assert abs(mine[0][3] - vals[order[comp]] / vals.sum()) < 1e-9


def test_approx_neighbors_exact_distances_and_recall(spark):
    rng = np.random.default_rng(23)
    refs, ref_rows = _points(spark, rng, 400, start=10_000, quality=True)
    queries, q_rows = _points(spark, rng, 80)
    by_id = {r[0]: r for r in ref_rows}
    got = approx_neighbors(queries, refs, n=5, block_rows=50).collect()
    exact = {(r["sample_id"], r["neighbor_id"]) for r in nearest_neighbors(queries, refs, n=5).collect()}
    per_sample = {}
    for r in got:
        ref = by_id[r["neighbor_id"]]
        q = q_rows[r["sample_id"]]
        assert ref[1] == q[1]
        d = float(np.sqrt(sum((a - b) ** 2 for a, b in zip(q[2:], ref[2:2 + len(ANALYTES)]))))
        assert abs(r["distance"] - d) < 1e-9 and r["neighbor_quality"] == ref[-1]
        per_sample.setdefault(r["sample_id"], []).append((r["rank"], r["distance"], r["neighbor_id"]))
    for rows in per_sample.values():
        rows.sort()
        assert [t[0] for t in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert [(t[1], t[2]) for t in rows] == sorted((t[1], t[2]) for t in rows)
    found = {(r["sample_id"], r["neighbor_id"]) for r in got}
    assert len(found & exact) / len(exact) >= 0.9


def test_comparing_blocks_takes_little_memory_and_keeps_ties(spark):
    rng = np.random.default_rng(5)
    refs = np.round(rng.normal(size=(20_000, len(ANALYTES))), 1)
    refs[5_000:5_009] = refs[17]  # equal wines: the lower ids win
    queries = np.vstack([rng.normal(size=(250, len(ANALYTES))), refs[17]])
    left = pd.DataFrame(queries, columns=ANALYTES).assign(sample_id=np.arange(len(queries)))
    right = pd.DataFrame(refs, columns=[f"ref_{f}" for f in ANALYTES]).assign(ref_id=np.arange(len(refs)), quality=5.0)
    tracemalloc.start()
    got = _block_top_n(5)(left, right.sample(frac=1, random_state=1))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6
    for i, q in enumerate(queries):
        d2 = ((q - refs) ** 2).sum(axis=1)
        want = np.argsort(d2, kind="stable")[:5]
        mine = got[got["sample_id"] == i].sort_values(["distance", "neighbor_id"])
        assert mine["neighbor_id"].tolist() == want.tolist() and np.allclose(mine["distance"], np.sqrt(d2[want]))
