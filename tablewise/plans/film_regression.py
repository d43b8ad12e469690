"""Least-squares regression of film gross on budget, votes, score, runtime
and year over complete cases, with inference, collinearity checks,
residual diagnostics, a refit and a holdout score."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import hash_unit
from tablewise.operators.ordering import row_numbers
from tablewise.operators.profile import nan_as_null
from tablewise.operators.regression import (
    OlsModel, coefficient_rows, complete_cases, condition_number, fit_ols, fit_statistics,
    refit_without, vif,
)
from tablewise.session import new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table

TARGET = "gross"
FEATURES = ["budget", "votes", "score", "runtime", "year"]


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cases of the target and all features (NaN is missing)."""
    m = nan_as_null(read_table(spark, data_dir, "movies"))
    return complete_cases(m, [TARGET, *FEATURES]).select(
        "movie_id", *[F.col(c).cast("double") for c in [TARGET, *FEATURES]])


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, OlsModel]:
    rows = regression_rows(spark, data_dir)
    return rows, fit_ols(rows, TARGET, FEATURES)


def _plain(v):
    return v.item() if hasattr(v, "item") else v


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A result table of a few rows (one per model term or statistic)."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient, standard error, t, two-sided p and 95% interval per term."""
    _, model = _fit(spark, data_dir)
    return _frame(spark, coefficient_rows(model),
                  "term string, coef double, std_err double, t double, p double, "
                  "ci_low double, ci_high double")


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, adjusted R2, F test, log-likelihood, AIC and BIC."""
    _, model = _fit(spark, data_dir)
    s = fit_statistics(model)
    return _frame(spark, [tuple(s.values())],
                  "n bigint, r2 double, adj_r2 double, f double, f_p double, "
                  "log_likelihood double, aic double, bic double")


def vif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each feature and of the constant."""
    _, model = _fit(spark, data_dir)
    return _frame(spark, vif(model), "term string, vif double")


def ols_refit(spark: SparkSession, data_dir: str, drop: tuple[str, ...] = ("votes",)) -> DataFrame:
    """The regression refitted without ``drop`` over the same rows."""
    rows, model = _fit(spark, data_dir)
    refit = refit_without(rows, model, drop)
    return _frame(spark, [(t, b, s, tt, p, refit.r2, refit.adj_r2)
                          for t, b, s, tt, p, _, _ in coefficient_rows(refit)],
                  "term string, coef double, std_err double, t double, p double, "
                  "r2 double, adj_r2 double")


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every film used by the fit."""
    rows, model = _fit(spark, data_dir)
    fitted = model.predict()
    return rows.select("movie_id", TARGET, fitted.alias("fitted"),
                       (F.col(TARGET) - fitted).alias("residual"))


def durbin_watson(residuals: DataFrame, order: str, value: str = "residual") -> float:
    """Sum of squared differences of consecutive residuals in ``order``,
    over their sum of squares. Consecutive rows are paired through a global
    row number, then an equi-join."""
    numbered = row_numbers(residuals.select(order, value), [order], "_rn")
    prev = numbered.select((F.col("_rn") + 1).alias("_rn"), F.col(value).alias("_prev"))
    num = numbered.join(prev, "_rn").agg(F.sum((F.col(value) - F.col("_prev")) ** 2)).first()[0]
    den = residuals.agg(F.sum(F.col(value) ** 2)).first()[0]
    return float(num or 0.0) / den if den else float("nan")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew, raw kurtosis, Jarque-Bera and its p-value, Durbin-Watson in
    movie_id order, and the condition number of X'X."""
    rows, model = _fit(spark, data_dir)
    res = rows.select("movie_id", (F.col(TARGET) - model.predict()).alias("residual"))
    m = res.agg(F.skewness("residual").alias("s"), F.kurtosis("residual").alias("k"),
                F.count(F.lit(1)).alias("n")).first()
    skew, kurt, n = float(m["s"]), float(m["k"]) + 3.0, int(m["n"])
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    return _frame(spark, [(skew, kurt, jb, math.exp(-jb / 2.0),
                           durbin_watson(res, "movie_id"), condition_number(model))],
                  "skew double, kurtosis double, jarque_bera double, jb_p double, "
                  "durbin_watson double, condition_number double")


def holdout_split(df: DataFrame, id_col: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Adds ``split``: 'test' when the id's hash falls below ``test``."""
    u = hash_unit(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return df.withColumn("split", F.when(u < test, "test").otherwise("train"))


def regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the repeatable 80% and score R2 and RMSE on the other 20%."""
    rows = holdout_split(regression_rows(spark, data_dir), "movie_id")
    model = fit_ols(rows.where(F.col("split") == "train"), TARGET, FEATURES)
    test = rows.where(F.col("split") == "test").withColumn("_e", F.col(TARGET) - model.predict())
    w = test.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_e") ** 2).alias("sse"),
                 (F.var_pop(TARGET) * F.count(F.lit(1))).alias("sst")).first()
    n_test = int(w["n"])
    r2 = 1.0 - w["sse"] / w["sst"] if w["sst"] else None
    rmse = math.sqrt(w["sse"] / n_test) if n_test else None
    return _frame(spark, [(model.n, n_test, r2, rmse)],
                  "n_train bigint, n_test bigint, r2 double, rmse double")


def gross_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end regression job. Writes fit statistics, residuals per film,
    residual diagnostics, the refit without votes and the holdout score under
    a new folder, and returns the full fit with each term's VIF."""
    root = new_folder(spark, "gross_regression")
    rows, model = _fit(spark, data_dir)
    ols_fit_stats(spark, data_dir).write.parquet(f"{root}/fit_statistics")
    write_snapshot(ols_residuals(spark, data_dir), f"{root}/residuals")
    residual_diagnostics(spark, data_dir).write.parquet(f"{root}/diagnostics")
    ols_refit(spark, data_dir).write.parquet(f"{root}/refit_without_votes")
    regression_holdout(spark, data_dir).write.parquet(f"{root}/holdout")
    vifs = dict(vif(model))
    out = [(t, b, s, tt, p, vifs[t]) for t, b, s, tt, p, _, _ in coefficient_rows(model)]
    return write_snapshot(_frame(spark, out, "term string, coef double, std_err double, "
                                             "t double, p double, vif double"),
                          f"{root}/fit")


