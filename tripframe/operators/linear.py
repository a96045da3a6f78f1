"""Linear fare models from sufficient statistics.

One distributed aggregate (map-side combined) collects n, the feature and label sums and every
cross-product; only that p×p summary reaches the driver, where the small system is solved. This
gives the exact least-squares, ridge, lasso and elastic-net minimisers whatever the row count,
and fold-wise statistics (grouped by fold) give every cross-validation fit from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Gram:
    """Centred summary of rows: n, feature means, label mean, and centred cross-products
    Cxx = Σ(x - x̄)(x - x̄)ᵀ, Cxy = Σ(x - x̄)(y - ȳ), Cyy = Σ(y - ȳ)².

    Built from Spark's ``avg`` and ``covar_pop`` aggregates, which update their moments
    incrementally, so no large raw sums of squares cancel against each other.
    """

    n: float
    xm: np.ndarray
    ym: float
    cxx: np.ndarray
    cxy: np.ndarray
    cyy: float

    def __add__(self, other: "Gram") -> "Gram":
        """Merge two disjoint summaries (the pairwise update of means and co-moments)."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        dx = other.xm - self.xm
        dy = other.ym - self.ym
        f = self.n * other.n / n
        return Gram(
            n,
            self.xm + dx * other.n / n,
            self.ym + dy * other.n / n,
            self.cxx + other.cxx + f * np.outer(dx, dx),
            self.cxy + other.cxy + f * dx * dy,
            self.cyy + other.cyy + f * dy * dy,
        )

    @staticmethod
    def zero(p: int) -> "Gram":
        return Gram(0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0)

    def select(self, idx: Sequence[int]) -> "Gram":
        """The summary restricted to some features."""
        ix = np.array(list(idx), dtype=int)
        return Gram(self.n, self.xm[ix], self.ym, self.cxx[np.ix_(ix, ix)], self.cxy[ix], self.cyy)

    def centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """(x̄, Cxx, Cxy, ȳ)."""
        return self.xm, self.cxx, self.cxy, self.ym


def gram_aggs(features: Sequence[str], label: str, prefix: str = "") -> list[Column]:
    """Aggregate expressions of one centred summary (rows with a null input are left out upstream)."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias(f"{prefix}n"), F.avg(y).alias(f"{prefix}ym"), F.var_pop(y).alias(f"{prefix}vy")]
    aggs += [F.avg(x[i]).alias(f"{prefix}xm{i}") for i in range(p)]
    aggs += [F.covar_pop(x[i], y).alias(f"{prefix}cxy{i}") for i in range(p)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"{prefix}cxx{i}_{j}") for i in range(p) for j in range(i, p)]
    return aggs


def gram_from_row(row, p: int, prefix: str = "") -> Gram:
    def g(k: str) -> float:
        return float(row[f"{prefix}{k}"] or 0.0)

    n = g("n")
    cxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cxx[i, j] = cxx[j, i] = n * g(f"cxx{i}_{j}")
    return Gram(
        n, np.array([g(f"xm{i}") for i in range(p)]), g("ym"), cxx, n * np.array([g(f"cxy{i}") for i in range(p)]), n * g("vy")
    )


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def gram(df: DataFrame, features: Sequence[str], label: str) -> Gram:
    """The Gram summary of the complete rows of ``df``."""
    row = complete_rows(df, [*features, label]).agg(*gram_aggs(features, label)).first()
    return gram_from_row(row, len(features))


def gram_by(df: DataFrame, key: str, features: Sequence[str], label: str) -> dict:
    """Gram summaries per value of ``key`` (one aggregation pass; one small row per key)."""
    rows = complete_rows(df, [*features, label]).groupBy(key).agg(*gram_aggs(features, label)).collect()
    return {r[key]: gram_from_row(r, len(features)) for r in rows}


def solve_ridge(g: Gram, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Minimise Σ(y - b - xᵀw)² + α‖w‖² (intercept unpenalised); α = 0 is ordinary least squares."""
    xm, cxx, cxy, ym = g.centered()
    a = cxx + alpha * np.eye(len(xm))
    w = np.linalg.lstsq(a, cxy, rcond=None)[0] if alpha == 0 else np.linalg.solve(a, cxy)
    return float(ym - xm @ w), w


def solve_elastic_net(g: Gram, alpha: float, l1_ratio: float, tol: float = 1e-13, max_iter: int = 100_000) -> tuple[float, np.ndarray]:
    """Minimise RSS/(2n) + α·r‖w‖₁ + α(1 - r)‖w‖²/2 by coordinate descent on the covariance.

    l1_ratio = 1 is the lasso. Converges to the unique minimiser (the objective is strictly convex
    once the ridge part or a full-rank covariance is present).
    """
    xm, cxx, cxy, ym = g.centered()
    c = cxx / g.n
    b = cxy / g.n
    p = len(xm)
    w = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if c[j, j] <= 0:
                continue
            rho = b[j] - c[j] @ w + c[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (c[j, j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    else:
        raise ArithmeticError(f"coordinate descent has not converged after {max_iter} sweeps (last change {delta:g})")
    return float(ym - xm @ w), w


def sse(g: Gram, b0: float, w: np.ndarray) -> float:
    """Σ(y - b0 - xᵀw)² over the rows summarised by ``g``."""
    shift = g.ym - b0 - g.xm @ w
    return float(g.cyy - 2 * (w @ g.cxy) + w @ g.cxx @ w + g.n * shift * shift)


def objective(g: Gram, b0: float, w: np.ndarray, alpha: float, l1_ratio: float) -> float:
    """RSS/(2n) + α·r‖w‖₁ + α(1 - r)‖w‖²/2 evaluated from the summary."""
    return sse(g, b0, w) / (2 * g.n) + alpha * l1_ratio * np.abs(w).sum() + alpha * (1 - l1_ratio) * (w @ w) / 2


def prediction(features: Sequence[str], intercept: float, weights: Sequence[float]) -> Column:
    """The linear prediction as a column expression."""
    out = F.lit(float(intercept))
    for c, w in zip(features, weights):
        out = out + F.lit(float(w)) * F.col(c).cast("double")
    return out


def coefficient_table(spark, features: Sequence[str], intercept: float, weights: Sequence[float]) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(c, float(w)) for c, w in zip(features, weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")
