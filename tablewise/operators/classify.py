"""Category codes, naive Bayes models, evaluation and ROC analysis.

Fitting is a grouped aggregate whose result is a parameter table with one
row per (class, feature, value): its size depends on the vocabulary, not on
the rows. Scoring is a projection: the parameters are turned into literal
lookup maps, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.ordering import cumulative, row_numbers
from tablewise.session import checkpoint, new_folder
from tablewise.sources.files import write_snapshot

UNSEEN = 1e-6


def encode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code): distinct non-null values of each column
    numbered from 0 in code-point order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    return row_numbers(values, ["value"], "code", by=["column_name"], start=0).withColumn("code", F.col("code").cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str],
                suffix: str = "_code") -> DataFrame:
    """Replace category values by their codes (-1 for NULL or unknown)."""
    codes = write_snapshot(codes, new_folder(df.sparkSession, "category_codes"))
    out = df
    for c in columns:
        mine = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        out = (out.join(mine, out[c].cast("string") == mine["_value"], "left")
                  .withColumn(c + suffix, F.coalesce("_code", F.lit(-1))).drop("_value", "_code"))
    return out


def naive_bayes_fit(train: DataFrame, label: str, categorical: Sequence[str],
                    numeric: Sequence[str]) -> DataFrame:
    """Mixed naive Bayes parameters: class priors; unsmoothed categorical
    likelihoods count(value, class) / count(class); per-class mean and sample
    deviation of numeric features.

    Columns: kind, class, feature, value, prior, likelihood, mean, std."""
    t = train.withColumn("_class", F.col(label).cast("int"))
    sizes = t.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    priors = sizes.select(F.lit("prior").alias("kind"), F.col("_class").alias("class"),
                          F.lit(None).cast("string").alias("feature"),
                          F.lit(None).cast("string").alias("value"),
                          (F.col("_n") / total).alias("prior"),
                          F.lit(None).cast("double").alias("likelihood"),
                          F.lit(None).cast("double").alias("mean"),
                          F.lit(None).cast("double").alias("std"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                      for c in categorical])
    counts = (t.select("_class", F.inline(pairs)).groupBy("_class", "feature", "value")
               .agg(F.count(F.lit(1)).alias("_c")))
    # one row per class: a proven bound
    cat = counts.join(F.broadcast(sizes), "_class").select(
        F.lit("categorical").alias("kind"), F.col("_class").alias("class"), "feature", "value",
        F.lit(None).cast("double").alias("prior"), (F.col("_c") / F.col("_n")).alias("likelihood"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"))
    nums = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                     for c in numeric])
    gauss = (t.select("_class", F.inline(nums)).groupBy("_class", "feature")
              .agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
              .select(F.lit("numeric").alias("kind"), F.col("_class").alias("class"), "feature",
                      F.lit(None).cast("string").alias("value"),
                      F.lit(None).cast("double").alias("prior"),
                      F.lit(None).cast("double").alias("likelihood"), "mean", "std"))
    return priors.unionByName(cat).unionByName(gauss)


def naive_bayes_predict(df: DataFrame, model: DataFrame, categorical: Sequence[str],
                        numeric: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Adds ``p_churn`` (posterior of class 1) and ``predicted``.

    score_c = prior_c * prod likelihoods * prod normal densities, computed in
    logs. A value unseen in training scores UNSEEN in both classes; a value
    seen in one class only scores 0 in the other. Both scores 0 gives NULL.
    """
    small = model.where(F.col("kind") != "categorical").collect()  # a row per class and numeric feature
    prior = {r["class"]: r["prior"] for r in small if r["kind"] == "prior"}
    gauss = {(r["feature"], r["class"]): (r["mean"], r["std"]) for r in small if r["kind"] == "numeric"}
    chance = lambda c: F.max(F.when(F.col("class") == c, F.col("likelihood"))).alias(f"_chance{c}")
    chances = model.where(F.col("kind") == "categorical").groupBy("feature", "value").agg(chance(0), chance(1))
    chances = write_snapshot(chances, new_folder(df.sparkSession, "likelihoods"))
    logs = {c: F.lit(math.log(prior[c]) if prior.get(c) else 0.0) for c in (0, 1)}
    zero = {c: F.lit(not prior.get(c)) for c in (0, 1)}
    found = df
    for i, f in enumerate(categorical):
        mine = chances.where(F.col("feature") == f).select(
            F.col("value").alias(f"_value{i}"), F.col("_chance0").alias(f"_{i}_0"), F.col("_chance1").alias(f"_{i}_1"))
        found = found.join(mine, df[f].cast("string") == mine[f"_value{i}"], "left")
        for c in (0, 1):
            own, other = F.col(f"_{i}_{c}"), F.col(f"_{i}_{1 - c}")
            zero[c] = zero[c] | (own.isNull() & other.isNotNull())
            logs[c] = logs[c] + F.coalesce(F.log(own), F.lit(math.log(UNSEEN)))
    for f in numeric:
        for c in (0, 1):
            mean, std = gauss.get((f, c), (None, None))
            if mean is None or not std:
                zero[c] = F.lit(True)
                continue
            x = F.col(f).cast("double")
            logs[c] = logs[c] - 0.5 * ((x - mean) / std) ** 2 - math.log(std * math.sqrt(2 * math.pi))
    p = (F.when(zero[0] & zero[1], None)
          .when(zero[0], F.lit(1.0)).when(zero[1], F.lit(0.0))
          .otherwise(1.0 / (1.0 + F.exp(logs[0] - logs[1]))))
    out = found.select(*[df[c] for c in df.columns if c != "p_churn"], p.alias("p_churn"))
    return out.withColumn("predicted", F.when(F.col("p_churn") > threshold, 1).otherwise(0))


def gaussian_nb(train: DataFrame, test: DataFrame, label: str, features: Sequence[str],
                var_smoothing: float = 1e-9) -> DataFrame:
    """Gaussian naive Bayes on all ``features``: per-class mean and population
    variance plus ``var_smoothing`` times the largest feature variance over
    the training rows. Adds ``predicted`` (the class with the greater
    posterior; ties to 0)."""
    t = train.withColumn("_class", F.col(label).cast("int"))
    overall = t.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    eps = var_smoothing * max(float(overall[f] or 0.0) for f in features)
    per = t.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.avg(f).alias(f"m_{f}") for f in features],
                                  *[F.var_pop(f).alias(f"v_{f}") for f in features]).collect()
    n = sum(r["_n"] for r in per)
    jll = {}
    for r in per:
        c = r["_class"]
        e = F.lit(math.log(r["_n"] / n))
        for f in features:
            var = float(r[f"v_{f}"]) + eps
            e = e - 0.5 * math.log(2 * math.pi * var) \
                - (F.col(f).cast("double") - float(r[f"m_{f}"])) ** 2 / (2 * var)
        jll[c] = e
    pred = F.when(jll.get(1, F.lit(float("-inf"))) > jll.get(0, F.lit(float("-inf"))), 1) \
            .otherwise(0)
    return test.withColumn("predicted", pred)


def classification_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 for class 1; a
    zero denominator gives 0."""
    a, p = F.col(actual), F.col(predicted)
    m = df.agg(F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
               F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))

    def ratio(n: Column, d: Column) -> Column:
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    m = m.withColumn("accuracy", ratio(tp + tn, tp + tn + fp + fn)) \
         .withColumn("precision", ratio(tp, tp + fp)) \
         .withColumn("recall", ratio(tp, tp + fn))
    m = m.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")))
    return m.select("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


def score_counts(df: DataFrame, actual: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score (NULL scores left out)."""
    return (df.where(F.col(score).isNotNull())
              .groupBy(F.col(score).alias("s"))
              .agg(F.count_if(F.col(actual) == 1).alias("pos"),
                   F.count_if(F.col(actual) != 1).alias("neg")))


def roc_curve(df: DataFrame, actual: str, score: str) -> DataFrame:
    """False and true positive rates at each distinct score, descending,
    after a start row at +infinity with (0, 0). Running sums are taken
    per range of scores, not in one global partition."""
    counts = checkpoint(score_counts(df, actual, score))  # read several times below
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(tot["P"] or 0), int(tot["N"] or 0)
    cum = cumulative(counts, "s", ["pos", "neg"], descending=True)
    pts = cum.select(F.col("s").alias("threshold"),
                     F.try_divide(F.col("cum_neg").cast("double"), F.lit(N)).alias("fpr"),
                     F.try_divide(F.col("cum_pos").cast("double"), F.lit(P)).alias("tpr"))
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)],
                                            "threshold double, fpr double, tpr double")
    return start.unionByName(pts).orderBy(F.desc("threshold"))


def roc_auc(df: DataFrame, actual: str, score: str) -> DataFrame:
    """Probability that a random positive scores above a random negative,
    ties counting one half (the trapezoid area under the ROC curve)."""
    counts = checkpoint(score_counts(df, actual, score))  # read several times below
    cum = cumulative(counts, "s", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(F.sum(F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))).alias("u"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.try_divide(F.col("u"), F.col("P").cast("double") * F.col("N")).cast("double").alias("auc"))
