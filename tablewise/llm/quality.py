"""Document quality from trusted positives and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.llm.common import fold, read
from tablewise.llm.labelled import bounded_sample, labelled_sample

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",",
            b"!?", b"|", b"#$%&*+=<>@^_~\\/", b"'\"()[]{}:;-`", bytes(range(128, 256)), b"\t\r\x0b\x0c\x00"]
_TABLE = np.array([[float(b in c) for c in _CLASSES] for b in range(256)])


def features(text: str | None) -> np.ndarray:
    """Shares and logarithms that describe the shape of the whole text: kinds of
    characters, word lengths, repetition of words and lines, and size."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _TABLE / max(1, len(raw))
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(1, len(words))
    letters = max(1e-9, shares[0] + shares[1] + shares[11])
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.array([
        *shares, shares[1] / letters, repeats, len(set(words)) / n, len(set(words)) / n ** 0.8,
        np.log1p(len(raw) / n), np.log1p(len(words)), np.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines), max(map(len, words), default=0) ** 0.5])


@dataclass(frozen=True)
class QualityModel:
    """Additive logistic model over features cut at quantiles."""
    cuts: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_steps(x, self.cuts) @ self.weights + self.bias, -30, 30)))


def _steps(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return (x[:, :, None] > cuts[None]).reshape(len(x), -1).astype(np.float32)


def _descend(x: np.ndarray, gradient, rounds: int = 500, rate: float = 0.01, decay: float = 1e-4):
    """Adam on weights and bias for a loss given by its gradient in the logits. The
    steps are small, as hundreds of weights move a logit at once: from far out,
    where all gradients are near zero, there is no way back."""
    middle = x.mean(axis=0)
    x = x - middle
    w, m, v = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for t in range(1, rounds + 1):
        g = gradient(np.clip(x @ w[:-1].astype(x.dtype) + w[-1], -30, 30)).astype(x.dtype)
        step = np.append(x.T @ g + decay * w[:-1], g.sum())
        m, v = 0.9 * m + 0.1 * step, 0.999 * v + 0.001 * step ** 2
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1], w[-1] - middle @ w[:-1]


def estimate_prior(x: np.ndarray, positive: np.ndarray) -> float:
    """Share of positives among the unlabelled rows.

    One half of the rows fits a model that tells trusted positives from
    unlabelled rows. Among the other half, the unlabelled rows above a score are
    at least the prior times the share of positives above it; the least such
    ratio, with a margin for few rows, is the estimate.
    """
    half = np.random.default_rng(0).permutation(len(x)) % 2 == 0
    share = np.where(positive[half], 0.5 / max(1, positive[half].sum()), 0.5 / max(1, (~positive[half]).sum()))
    w, b = _descend(x[half], lambda z: share * (1 / (1 + np.exp(-z)) - positive[half]), 200)
    z = x[~half] @ w + b
    p, u = np.sort(z[positive[~half]]), np.sort(z[~positive[~half]])
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.searchsorted(p, p) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(np.log(20) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit_quality(x: np.ndarray, positive: np.ndarray, prior: float | None = None) -> QualityModel:
    """Minimise the non-negative unbiased risk of positives and unlabelled rows.

    The risk of negatives is that of the unlabelled rows less the prior's share
    of positives counted as negative. Where it falls below zero the model has
    begun to memorise, and the step goes the other way.
    """
    cuts = np.stack([np.quantile(x[:, j], np.linspace(0.02, 0.98, 25)) for j in range(x.shape[1])])
    steps = _steps(x, cuts)
    prior = estimate_prior(steps, positive) if prior is None else prior
    p, u = positive / max(1, positive.sum()), ~positive / max(1, (~positive).sum())

    def gradient(z: np.ndarray) -> np.ndarray:
        s = 1 / (1 + np.exp(-z))
        loss = np.logaddexp(0, z)  # of a row counted as negative
        if (u - prior * p) @ loss < 0:
            return -(u - prior * p) * s
        return prior * p * (s - 1) + (u - prior * p) * s

    weights, bias = _descend(steps, gradient)
    return QualityModel(cuts, weights, float(bias), prior)


def score_quality(docs: DataFrame, labels: DataFrame, use: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", sample_rows: int = 10_000,
                  score_col: str = "score") -> DataFrame:
    """``docs`` with ``score``, the chance that a document is good, from 0 to 1.
    A column that is called ``score_col`` already is replaced.

    Trusted positives are documents with label 1 where ``use`` holds; labels of 0
    are never read as such. They are set against unlabelled text, drawn from all
    documents where ``use`` holds. At most about ``sample_rows`` of each are used
    to fit; every document is scored, on its whole text. A null text counts as
    empty. Without positives every score is 0.5.
    """
    udf = F.pandas_udf(lambda texts: pd.Series([features(t).tolist() for t in texts]), "array<double>")
    trusted = labels.where(F.col(label_col) == 1)
    sample = (labelled_sample(docs, trusted, id_col, label_col, sample_rows, use)
              .select(id_col, udf(text_col).alias("x"), F.lit(True).alias("positive"))
              .union(bounded_sample(docs.where(use), id_col, sample_rows)
                     .select(id_col, udf(text_col).alias("x"), F.lit(False).alias("positive"))))
    rows = sample.orderBy(id_col, "positive").select("x", "positive").toPandas()
    positive = rows["positive"].to_numpy(bool)
    if not positive.any():
        return docs.withColumn(score_col, F.lit(0.5))
    model = fit_quality(np.stack(rows["x"]), positive)
    score = F.pandas_udf(
        lambda texts: pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [],
                                dtype="float64"), "double")
    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on two of three folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read(spark, data_dir, "labels"), fold("doc_id", 3) != 1)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
