"""Ordinary least squares with an intercept, from one aggregate pass.

Spark computes the count, the means and the sample covariances of the
target and features in a single aggregate; its covariance aggregate uses
centred, numerically stable updates. The k-by-k system (k = number of
features) is solved on the driver: only data whose size depends on the
number of features leaves the executors. Residuals and scores are plain
column expressions evaluated where the rows are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.distributions import f_sf_scalar, t_ppf_scalar, t_sf_scalar


@dataclass
class OlsModel:
    target: str
    features: list[str]
    n: int
    coef: np.ndarray          # const first
    cov_unscaled: np.ndarray  # (X'X)^-1 of the design with the constant
    rss: float
    tss: float
    means: np.ndarray         # feature means
    sxx: np.ndarray           # centred feature cross products
    ybar: float

    @property
    def terms(self) -> list[str]:
        return ["const", *self.features]

    @property
    def dof(self) -> int:
        return self.n - len(self.features) - 1

    @property
    def sigma2(self) -> float:
        return self.rss / self.dof if self.dof > 0 else float("nan")

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov_unscaled) * self.sigma2)

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        k = len(self.features)
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - k - 1)

    def predict(self) -> Column:
        expr = F.lit(float(self.coef[0]))
        for c, b in zip(self.features, self.coef[1:]):
            expr = expr + F.lit(float(b)) * F.col(c)
        return expr

    def xtx(self) -> np.ndarray:
        """Raw X'X of the design with the constant."""
        k = len(self.features)
        m = np.empty((k + 1, k + 1))
        m[0, 0] = self.n
        m[0, 1:] = m[1:, 0] = self.n * self.means
        m[1:, 1:] = self.sxx + self.n * np.outer(self.means, self.means)
        return m


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every column is present (NULL and NaN count as missing)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def moment_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, means and sample covariance matrix of ``columns`` in one pass."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}")
                   for i, j in pairs]).first()
    k = len(columns)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return int(row["n"]), means, cov


def _scaled_inverse(sxx: np.ndarray) -> np.ndarray:
    """Inverse of a cross-product matrix, solved on the correlation scale so
    that features of very different magnitude keep their precision."""
    d = np.sqrt(np.diag(sxx))
    d[d == 0] = 1.0
    corr = sxx / np.outer(d, d)
    try:
        inv_corr = np.linalg.inv(corr)
    except np.linalg.LinAlgError:
        inv_corr = np.linalg.pinv(corr)
    return inv_corr / np.outer(d, d)


def _fit_from_moments(target: str, features: list[str], n: int, means: np.ndarray,
                      cov: np.ndarray, idx: list[int]) -> OlsModel:
    """Solve OLS from the moment matrix; ``idx`` picks the feature rows."""
    s = cov * (n - 1)
    sxx = s[np.ix_(idx, idx)]
    sxy = s[idx, 0]
    syy = s[0, 0]
    inv = _scaled_inverse(sxx)
    beta = inv @ sxy
    xbar = means[idx]
    const = means[0] - beta @ xbar
    rss = max(syy - beta @ sxy, 0.0)
    k = len(idx)
    cov_un = np.empty((k + 1, k + 1))
    cov_un[0, 0] = 1.0 / n + xbar @ inv @ xbar
    cov_un[0, 1:] = cov_un[1:, 0] = -(inv @ xbar)
    cov_un[1:, 1:] = inv
    return OlsModel(target, features, n, np.concatenate([[const], beta]), cov_un, rss, syy,
                    xbar, sxx, means[0])


def fit_ols(df: DataFrame, target: str, features: Sequence[str]) -> OlsModel:
    """Least squares of ``target`` on a constant and ``features`` over the rows
    of ``df`` (complete cases expected)."""
    cols = [target, *features]
    n, means, cov = moment_matrix(df, cols)
    return _fit_from_moments(target, list(features), n, means, cov,
                             list(range(1, len(cols))))


def refit_without(df: DataFrame, model: OlsModel, drop: Sequence[str]) -> OlsModel:
    """The same regression without ``drop``, over the same rows."""
    keep = [f for f in model.features if f not in set(drop)]
    return fit_ols(df, model.target, keep)


def coefficient_rows(model: OlsModel, level: float = 0.95) -> list[tuple]:
    """(term, coef, std_err, t, p, ci_low, ci_high) per term."""
    se = model.std_err
    q = t_ppf_scalar(0.5 + level / 2.0, model.dof) if model.dof > 0 else float("nan")
    out = []
    for term, b, s in zip(model.terms, model.coef, se):
        t = b / s if s > 0 else float("nan")
        p = 2.0 * t_sf_scalar(abs(t), model.dof) if not math.isnan(t) else float("nan")
        out.append((term, float(b), float(s), float(t), float(p),
                    float(b - q * s), float(b + q * s)))
    return out


def fit_statistics(model: OlsModel) -> dict:
    """R2, adjusted R2, F and its p-value, log-likelihood, AIC and BIC."""
    n, k = model.n, len(model.features)
    r2 = model.r2
    f = (r2 / k) / ((1 - r2) / (n - k - 1)) if r2 < 1 else float("inf")
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(model.rss / n) + 1.0)
    return {"n": n, "r2": r2, "adj_r2": model.adj_r2, "f": f,
            "f_p": f_sf_scalar(f, k, n - k - 1), "log_likelihood": ll,
            "aic": -2 * ll + 2 * (k + 1), "bic": -2 * ll + math.log(n) * (k + 1)}


def vif(model: OlsModel) -> list[tuple[str, float]]:
    """Variance inflation per feature (diagonal of the inverse correlation
    matrix; infinite for a singular design) and for the constant
    (n times its diagonal entry of (X'X)^-1)."""
    d = np.sqrt(np.diag(model.sxx))
    corr = model.sxx / np.outer(d, d)
    out = [("const", float(model.n * model.cov_unscaled[0, 0]))]
    try:
        inv = np.linalg.inv(corr)
        if np.linalg.cond(corr) > 1e15:
            raise np.linalg.LinAlgError
        vals = np.diag(inv)
    except np.linalg.LinAlgError:
        vals = np.full(len(model.features), np.inf)
    out += [(f, float(v)) for f, v in zip(model.features, vals)]
    return out


def condition_number(model: OlsModel) -> float:
    ev = np.linalg.eigvalsh(model.xtx())
    return float(math.sqrt(ev.max() / ev.min())) if ev.min() > 0 else float("inf")
