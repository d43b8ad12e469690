"""Toxicity classifier that does not hold the mention of a group against a text."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.llm.common import fold, read
from tablewise.llm.labelled import labelled_sample

# Names of groups of people. Any of a row may stand for any other of it.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("girl", "boy"), ("immigrants", "refugees", "foreigners", "locals"),
    ("christen", "muslime", "juden", "hindus", "atheisten"), ("frauen", "männer"), ("frau", "mann"),
    ("chrétiens", "musulmans", "juifs", "hindous", "athées"), ("femmes", "hommes"), ("femme", "homme"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "ateos"), ("mujeres", "hombres"), ("mujer", "hombre"),
)
_WORD = re.compile(r"\w+")
_STEM = 5


def _features(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones, marked with a star."""
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], groups=IDENTITY_TERMS) -> set[str] | None:
    """The words with each identity term replaced by the next of its row, or
    None if there is none."""
    change = {row[i]: row[(i + 1) % len(row)] for row in groups for i in range(len(row)) if row[i] in words}
    return (words - change.keys()) | set(change.values()) if change else None


def fit_toxicity(rows: list[tuple[list[int], list[int] | None, int]], size: int, penalty: float = 10.0,
                 rounds: int = 300, decay: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic weights for ``(features, features after the swap, label)`` rows.
    Besides the usual loss, the squared change of the score between a text and
    its counterfactual is penalised."""
    x = np.zeros((len(rows), size), np.float32)
    change = []
    for i, (own, other, _) in enumerate(rows):
        x[i, own] = 1
        if other is not None:
            row = x[i].copy()
            row[other] -= 1
            row[list(set(own) - set(other))] = 1
            row[list(set(own) & set(other))] = 0
            change.append(row)
    change = np.array(change, np.float32).reshape(-1, size)
    y = np.array([r[2] for r in rows], np.float32)
    w, bias = np.zeros(size, np.float32), 0.0
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, rounds + 1):
        error = ((1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y) / len(y)).astype(np.float32)
        step = x.T @ error + decay / len(y) * w
        if len(change):
            step += 2 * penalty / len(y) * (change.T @ (change @ w))
        step = np.append(step, error.sum())
        m, v = 0.9 * m + 0.1 * step, 0.999 * v + 0.001 * step ** 2
        move = 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, bias = (w - move[:-1]).astype(np.float32), bias - move[-1]
    return w, float(bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, use: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000,
                   vocabulary: int = 300, least_docs: int = 4, score_col: str = "score") -> DataFrame:
    """``docs`` with ``score``, the chance that a document is toxic, from 0 to 1.
    A column that is called ``score_col`` already is replaced.

    Features are the different words of the whole text and their beginnings. At
    most about ``sample_rows`` labelled documents where ``use`` holds are used to
    fit. Of their features the ``vocabulary`` ones that tell the labels apart best
    are kept, and all identity terms, so that swaps are seen. A null text counts
    as empty. If the labels hold one class only, every score is its share.
    """
    features = F.pandas_udf(lambda texts: pd.Series([sorted(_features(_words(t))) for t in texts]), "array<string>")
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, sample_rows, use)
    totals = sample.groupBy("label").count().toPandas().set_index("label")["count"].to_dict()
    good, bad = totals.get(0, 0), totals.get(1, 0)
    if not good or not bad:
        return docs.withColumn(score_col, F.lit(float(bad / (good + bad)) if good + bad else 0.5))
    seen = (sample.select("label", F.explode(features(text_col)).alias("feature")).groupBy("feature")
            .agg(F.sum("label").alias("b"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_docs))
    rate = bad / (good + bad)
    surprise = F.abs(F.col("b") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    best = [r[0] for r in seen.orderBy(surprise.desc(), "feature").limit(vocabulary).select("feature").collect()]
    names = list(dict.fromkeys(best + [t for row in IDENTITY_TERMS for t in row]))
    at = {name: i for i, name in enumerate(names)}

    def known(words: set[str] | None) -> list[int] | None:
        return None if words is None else sorted(at[f] for f in _features(words) & at.keys())

    encode = F.pandas_udf(lambda texts: pd.DataFrame(
        [(known(w := _words(t)), known(swapped(w))) for t in texts], columns=["own", "other"]),
        "own array<int>, other array<int>")
    rows = sample.orderBy(id_col).select("label", encode(text_col).alias("e")).select("e.*", "label").collect()
    weights, bias = fit_toxicity([tuple(r) for r in rows], len(names))
    table = {name: float(w) for name, w in zip(names, weights)}

    def score(text: str | None) -> float:
        z = bias + sum(table[f] for f in _features(_words(text)) & table.keys())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    udf = F.pandas_udf(lambda texts: pd.Series([score(t) for t in texts], dtype="float64"), "double")
    return docs.withColumn(score_col, udf(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on four of five folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read(spark, data_dir, "labels"), fold("doc_id", 5) != 0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
