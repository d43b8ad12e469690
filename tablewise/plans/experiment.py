"""A/B experiment on the site visitor log, and arm assignment of accounts.

Valid rows: exact repeats counted once (rows with one visitor_id are
copies) and rows without an arm left out. A is control, B is treatment;
every test's alternative is B > A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import experiments as X
from tablewise.session import new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor log, one row per visitor, rows without an arm left out."""
    v = read_table(spark, data_dir, "site_visits").dropDuplicates(["visitor_id"])
    return v.where(F.col("group").isNotNull())


VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM site_visits WHERE "group" IS NOT NULL)
"""


def two_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled z-test that B converts better than A."""
    return X.two_proportion_ztest(visits(spark, data_dir), "group", "converted")


def two_sample_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-tests that B spends more time and views more pages."""
    v = visits(spark, data_dir)
    parts = []
    for metric in ("time_on_site", "pages_viewed"):
        t = X.pooled_ttest(X.arm_stats(v, "group", metric))
        parts.append(t.select(F.lit(metric).alias("metric"), "n_a", "mean_a", "n_b", "mean_b",
                              "t", "df", "p_value", "reject"))
    return parts[0].unionByName(parts[1])


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of time on site between arms."""
    return X.welch_ttest(X.arm_stats(visits(spark, data_dir), "group", "time_on_site"))


def check_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """At least ten conversions and ten non-conversions per arm?"""
    return X.check_sample_size(visits(spark, data_dir), "group", "converted", minimum=10)


CHECK_SAMPLE_SIZE_SQL = VISITS_SQL + """
SELECT "group", COUNT(*) FILTER (WHERE converted = 1)::BIGINT AS successes,
       COUNT(*) FILTER (WHERE converted = 0)::BIGINT AS failures,
       COUNT(*) FILTER (WHERE converted = 1) >= 10 AND COUNT(*) FILTER (WHERE converted = 0) >= 10 AS ok
FROM v GROUP BY "group"
"""


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end A/B job: quarantine rows without a valid arm, drop exact
    repeats, check sample sizes, run the three one-sided tests and write the
    report table."""
    root = new_folder(spark, "ab_test")
    raw = read_table(spark, data_dir, "site_visits")
    raw.where(F.col("group").isNull() | ~F.col("group").isin("A", "B")) \
       .write.parquet(f"{root}/quarantine")
    v = raw.where(F.col("group").isin("A", "B")).dropDuplicates(["visitor_id"])
    X.check_sample_size(v, "group", "converted").write.parquet(f"{root}/sample_size")
    z = X.two_proportion_ztest(v, "group", "converted").select(
        F.lit("conversion").alias("test"), F.col("rate_a").alias("mean_a"),
        F.col("rate_b").alias("mean_b"), F.col("z").alias("statistic"), "p_value", "reject")
    rows = [z]
    for metric in ("time_on_site", "pages_viewed"):
        t = X.pooled_ttest(X.arm_stats(v, "group", metric))
        rows.append(t.select(F.lit(metric).alias("test"), "mean_a", "mean_b",
                             F.col("t").alias("statistic"), "p_value", "reject"))
    report = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return write_snapshot(report, f"{root}/report")


def assign_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm A or B for every customer account from a hash of its id."""
    return X.assign_variant(read_table(spark, data_dir, "shoppers"), "customer_id")


ASSIGN_VARIANT_SQL = """
SELECT customer_id, CASE WHEN CAST(('0x' || substr(md5('ab:42:' || CAST(customer_id AS VARCHAR)), 1, 8))
       AS BIGINT) / 4294967296.0 < 0.5 THEN 'A' ELSE 'B' END AS variant FROM shoppers
"""
