"""Event probabilities and two-arm experiment tests.

Every test reduces the rows to a handful of per-arm aggregates in one pass;
test statistics and tail probabilities are column expressions on that
one-row result, so the whole test stays a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import hash_unit
from tablewise.functions.distributions import normal_sf, t_sf


def conditional_probability(df: DataFrame, event: Column,
                            conditions: Mapping[str, Column]) -> DataFrame:
    """(condition, n, churned, p): P(event | condition) for each named
    condition in one pass; p is NULL when no row meets the condition."""
    aggs = []
    for i, cond in enumerate(conditions.values()):
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"n{i}"), F.count_if(c & event).alias(f"e{i}")]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(name).alias("condition"), F.col(f"n{i}").alias("n"),
                               F.col(f"e{i}").alias("churned"))
                      for i, name in enumerate(conditions)])
    return wide.select(F.inline(cells)).withColumn(
        "p", F.try_divide(F.col("churned").cast("double"), F.col("n")))


def rate_by_group(df: DataFrame, event: Column, features: Sequence[str]) -> DataFrame:
    """Event rate for every level of each feature: (feature, level, n,
    churned, rate). Levels are compared as text."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                      for f in features])
    long = df.select(event.alias("_e"), F.inline(cells))
    return (long.groupBy("feature", "level")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("_e").alias("churned"))
                .withColumn("rate", F.col("churned") / F.col("n")))


def assign_variant(df: DataFrame, id_col: str, salt: str = "ab:42:",
                   share_a: float = 0.5) -> DataFrame:
    """Arm 'A' or 'B' from a hash of the id: repeatable and independent of
    partitioning."""
    u = hash_unit(F.concat(F.lit(salt), F.col(id_col).cast("string")))
    return df.select(id_col, F.when(u < share_a, "A").otherwise("B").alias("variant"))


def arm_stats(df: DataFrame, arm: str, metric: str, control: str = "A",
              treatment: str = "B") -> DataFrame:
    """n, mean and sample variance of ``metric`` per arm, one row."""
    out = []
    for tag, label in (("a", control), ("b", treatment)):
        x = F.when((F.col(arm) == label) & F.col(metric).isNotNull(), F.col(metric).cast("double"))
        out += [F.count(x).alias(f"n_{tag}"), F.avg(x).alias(f"mean_{tag}"),
                F.var_samp(x).alias(f"v_{tag}")]
    return df.agg(*out)


def two_proportion_ztest(df: DataFrame, arm: str, outcome: str, control: str = "A",
                         treatment: str = "B", alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test of treatment > control (one-sided)."""
    out = []
    for tag, label in (("a", control), ("b", treatment)):
        is_arm = F.col(arm) == label
        out += [F.count_if(is_arm).alias(f"n_{tag}"),
                F.sum(F.when(is_arm, F.col(outcome))).cast("bigint").alias(f"successes_{tag}")]
    s = df.agg(*out)
    for tag in ("a", "b"):
        s = s.withColumn(f"successes_{tag}", F.coalesce(f"successes_{tag}", F.lit(0)).cast("bigint"))
        s = s.withColumn(f"rate_{tag}", F.try_divide(F.col(f"successes_{tag}").cast("double"),
                                                     F.col(f"n_{tag}")))
    pooled = F.try_divide((F.col("successes_a") + F.col("successes_b")).cast("double"),
                          F.col("n_a") + F.col("n_b"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("n_a"))
                                         + F.try_divide(F.lit(1.0), F.col("n_b"))))
    z = F.when(se > 0, (F.col("rate_b") - F.col("rate_a")) / se)
    s = s.withColumn("z", z).withColumn("p_value", normal_sf(F.col("z")))
    return s.select("n_a", "successes_a", "rate_a", "n_b", "successes_b", "rate_b", "z",
                    "p_value", (F.col("p_value") < alpha).alias("reject"))


def pooled_ttest(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test of mean_b > mean_a from ``arm_stats``."""
    df_ = (F.col("n_a") + F.col("n_b") - 2).cast("double")
    sp2 = F.try_divide((F.col("n_a") - 1) * F.col("v_a") + (F.col("n_b") - 1) * F.col("v_b"), df_)
    t = F.try_divide(F.col("mean_b") - F.col("mean_a"),
                     F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    out = stats.withColumn("df", df_).withColumn("t", F.when(df_ > 0, t))
    out = out.withColumn("p_value", t_sf(F.col("t"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def welch_ttest(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t-test from ``arm_stats``: one-sided (b > a)
    and two-sided p-values."""
    qa, qb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    t = F.try_divide(F.col("mean_b") - F.col("mean_a"), F.sqrt(qa + qb))
    dof = F.try_divide((qa + qb) ** 2, qa ** 2 / (F.col("n_a") - 1) + qb ** 2 / (F.col("n_b") - 1))
    out = stats.select(t.alias("t"), dof.alias("df"))
    out = out.withColumn("p_one", t_sf(F.col("t"), F.col("df"))) \
             .withColumn("p_two", 2.0 * t_sf(F.abs(F.col("t")), F.col("df")))
    return out.select("t", "df", "p_one", "p_two", (F.col("p_one") < alpha).alias("reject_one"),
                      (F.col("p_two") < alpha).alias("reject_two"))


def check_sample_size(df: DataFrame, arm: str, outcome: str, minimum: int = 10) -> DataFrame:
    """Successes and failures per arm and whether both reach ``minimum``."""
    return (df.groupBy(arm)
              .agg(F.count_if(F.col(outcome) == 1).alias("successes"),
                   F.count_if(F.col(outcome) == 0).alias("failures"))
              .withColumn("ok", (F.col("successes") >= minimum) & (F.col("failures") >= minimum)))
