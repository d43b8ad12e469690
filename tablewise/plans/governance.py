"""Access to sensitive data, and orders that do not add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.sources.tables import table_path


def _sensitive(*classes: str) -> Column:
    return F.lower(F.regexp_replace("classification", r"(?U)^\s+|\s+\z", "")).isin(*classes)


def audit_access_grants(spark: SparkSession, data_dir: str, longest_days: int = 90) -> DataFrame:
    """Grants of access to restricted data that lack a justification or an
    approval, have no end, or run longer than ``longest_days``, with each finding."""
    grants = spark.read.parquet(table_path(data_dir, "access_grants")).where(_sensitive("restricted"))
    blank = lambda c: F.coalesce(F.trim(c) == "", F.lit(True))
    days = F.datediff("expires_on", "granted_on")
    return (grants.select(
        "grant_id", "grantee", "asset", "granted_on", "expires_on", blank("justification").alias("no_justification"),
        blank("approved_by").alias("no_approval"), F.coalesce(days > longest_days, F.lit(True)).alias("too_long"))
        .where("no_justification OR no_approval OR too_long"))


def compliance_rate_reviews(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Share of grants to confidential or restricted data whose reviews due in a
    quarter were all done on time."""
    grants = (spark.read.parquet(table_path(data_dir, "access_grants"))
              .where(_sensitive("confidential", "restricted")).select("grant_id"))
    reviews = (spark.read.parquet(table_path(data_dir, "access_reviews")).where(F.col("due_on") < F.lit(as_of))
               .dropDuplicates(["review_id"]).join(grants, "grant_id", "left_semi"))
    quarter = F.concat(F.year("due_on"), F.lit("-Q"), F.quarter("due_on"))
    on_time = F.coalesce(F.col("reviewed_on") <= F.col("due_on"), F.lit(False))
    due = reviews.groupBy(quarter.alias("quarter"), "grant_id").agg(F.min(on_time).alias("met"))
    return (due.groupBy("quarter").agg(F.count(F.lit(1)).alias("due"), F.count_if("met").alias("met"))
               .select("quarter", "due", "met", (100.0 * F.col("met") / F.col("due")).alias("pct"),
                       (F.col("met") == F.col("due")).alias("meets_target")))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header total is missing or differs from the sum of their lines.
    Lines are summed per order before they meet the headers."""
    lines = (spark.read.parquet(table_path(data_dir, "order_lines"))
             .select("line_id", "order_id", "quantity", "price_at_order").dropDuplicates(["line_id"]))
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.col("quantity") * F.col("price_at_order")).alias("line_total"))
    orders = spark.read.parquet(table_path(data_dir, "book_orders")).select("order_id", "total_amount")
    total = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)")
    return (orders.join(sums, "order_id", "left").select(
        "order_id", "total_amount", F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"), total.alias("line_total"),
        (F.col("total_amount").cast("decimal(37,2)") - total).cast("decimal(38,2)").alias("difference"))
        .where("total_amount IS NULL OR difference != 0"))
