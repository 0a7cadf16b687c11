"""Least-squares and ridge fits from distributed sufficient statistics.

One aggregate computes, per group (for example per cross-validation fold), the row
count, the means and the co-moment matrix of the features and the label with
Spark's numerically stable ``covar_pop``.  Group statistics merge exactly, so the
statistics of "all folds but f" come from the per-fold ones without another pass.
The solve itself is a (p+1)x(p+1) system on the driver: a model-sized result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, means and co-moment sums (n times population covariance) of ``names``."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    comoment: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        com = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.names, n, mean, com)

    def cov_pop(self) -> np.ndarray:
        return self.comoment / self.n

    def sd_samp(self) -> np.ndarray:
        return np.sqrt(np.diag(self.comoment) / (self.n - 1)) if self.n > 1 else np.full(len(self.names), np.nan)

    def index(self, name: str) -> int:
        return self.names.index(name)


def moment_columns(names: list[str]) -> list[Column]:
    """Aggregates from which :func:`moments_from_row` makes the :class:`Moments` of ``names``."""
    p = len(names)
    aggs = [F.count("*").alias("_n")] + [F.avg(c).alias(f"_m{i}") for i, c in enumerate(names)]
    return aggs + [F.covar_pop(names[i], names[j]).alias(f"_c{i}_{j}") for i in range(p) for j in range(i, p)]


def moments_from_row(row, names: list[str]) -> Moments:
    p, n = len(names), row["_n"]
    com = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            com[i, j] = com[j, i] = (row[f"_c{i}_{j}"] or 0.0) * n
    return Moments(tuple(names), n, np.array([row[f"_m{i}"] for i in range(p)], dtype=float), com)


def moments_by(df: DataFrame, names: list[str], by: list[str] = ()) -> dict[tuple, Moments]:
    """Per-group :class:`Moments` of ``names`` (rows must be non-null in all of them)."""
    rows = df.groupBy(*by).agg(*moment_columns(names)).collect()
    return {tuple(r[b] for b in by): moments_from_row(r, names) for r in rows}


def determined(m: Moments, features: list[str]) -> bool:
    """Whether the rows behind ``m`` determine an intercept and a weight for each feature uniquely.

    Judged on correlations, so that units don't matter.
    """
    at = [m.index(f) for f in features]
    spread = np.diag(m.comoment)[at] if m.n > len(features) else np.zeros(1)
    if not (np.sqrt(spread) > 1e-9 * np.sqrt(m.n) * np.maximum(np.abs(m.mean[at]), 1e-300)).all():
        return False
    return bool(np.linalg.eigvalsh(m.comoment[np.ix_(at, at)] / np.sqrt(np.outer(spread, spread)))[0] > 1e-10)


def merge(parts) -> Moments:
    return reduce(lambda a, b: a + b, parts)


def ols(m: Moments, features: list[str], label: str, ridge: float = 0.0, standardize: bool = False):
    """Intercept and weights minimizing mean squared error / 2 + ridge / 2 * |w|^2.

    With ``standardize`` the penalty applies to weights of features scaled by their
    sample standard deviation (constant features get weight 0); the returned weights
    are on the original scale.  Rank-deficient designs get the minimum-norm solution.
    """
    fi = [m.index(f) for f in features]
    yi = m.index(label)
    cov = m.cov_pop()
    cxx = cov[np.ix_(fi, fi)]
    cxy = cov[fi, yi]
    if standardize:
        sd = m.sd_samp()[fi]
        scale = np.where(sd > 0, sd, np.inf)
        czz = cxx / np.outer(scale, scale)
        czy = cxy / scale
        w_std = np.linalg.lstsq(czz + ridge * np.eye(len(fi)), czy, rcond=None)[0]
        w = np.where(sd > 0, w_std / np.where(sd > 0, sd, 1.0), 0.0)
    else:
        w = np.linalg.lstsq(cxx + ridge * np.eye(len(fi)), cxy, rcond=None)[0]
    b = m.mean[yi] - float(np.dot(w, m.mean[fi]))
    return float(b), [float(x) for x in w]


def linear_expr(intercept: float | Column, weights: dict[str, float | Column]) -> Column:
    """``intercept + sum(weight * feature)`` as one codegen-friendly expression."""
    terms = [F.col(f) * (w if isinstance(w, Column) else F.lit(float(w))) for f, w in weights.items()]
    b = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    return reduce(lambda a, c: a + c, terms, b)
