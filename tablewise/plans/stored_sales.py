"""The sales fact as a stored table, one folder per order month: its first build,
loads of newly arrived orders, and reports that read only the months they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewise.functions.columns import utc_date
from tablewise.operators.ordering import row_numbers
from tablewise.operators.warehouse import (
    first_entry_per_key, first_versions, merge_versions, point_in_time, sales_lines, scd2_versions,
)
from tablewise.session import checkpoint, new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.partitioned import add_rows, write_partitions
from tablewise.sources.tables import read_table

MONEY = "decimal(38,2)"
LOADED_UNTIL = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)


def monthly_sales_lines(spark: SparkSession, data_dir: str, orders_where: Column | None = None) -> DataFrame:
    """Fact rows of the orders that the condition picks (all without one), with
    their ``order_month``."""
    orders = read_table(spark, data_dir, "book_orders")
    if orders_where is not None:
        orders = orders.where(orders_where)
    fact = sales_lines(read_table(spark, data_dir, "order_lines"), orders, read_table(spark, data_dir, "book_catalog"))
    return fact.select("line_id", "order_id", "customer_id", "isbn", "quantity", "price_at_order", "revenue",
                       F.date_format(utc_date("ordered_at"), "yyyy-MM").alias("order_month"))


def sales_fact_incremental_load(spark: SparkSession, data_dir: str, loaded_until: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """Per order month that grows: its lines before and the lines added by the
    orders that arrived from ``loaded_until`` on, and its revenue afterwards. Late
    orders go to the month in which they were placed."""
    path = f"{new_folder(spark, 'sales')}/fact"
    late = F.col("ingested_at") >= F.lit(loaded_until)
    write_partitions(monthly_sales_lines(spark, data_dir, ~late), path, "order_month")
    return month_growth(add_rows(monthly_sales_lines(spark, data_dir, late), path, "line_id", "order_month"))


def month_growth(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_month").agg(
        F.count_if(~F.col("added")).alias("lines_before"), F.count_if("added").alias("lines_added"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


STORED_FACT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, order_id, isbn, quantity, price_at_order FROM order_lines),
fact AS (SELECT l.*, o.ingested_at, o.ordered_at, l.quantity * l.price_at_order AS revenue
         FROM lines l JOIN book_orders o USING (order_id) WHERE l.isbn IN (SELECT isbn FROM book_catalog))
"""

SALES_FACT_INCREMENTAL_LOAD_SQL = STORED_FACT_SQL + """
SELECT strftime(ordered_at::TIMESTAMP, '%Y-%m') AS order_month,
       COUNT(*) FILTER (WHERE ingested_at < TIMESTAMP '2024-12-15') AS lines_before,
       COUNT(*) FILTER (WHERE ingested_at >= TIMESTAMP '2024-12-15') AS lines_added,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact GROUP BY 1 HAVING lines_added > 0
"""


def category_revenue(fact: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """Revenue per genre of one year, highest first, from a fact partitioned by
    order month. The condition on the month leaves other years' folders unread, and
    revenue is summed per isbn before the catalog is looked up."""
    months = fact.where(F.col("order_month").between(f"{year}-01", f"{year}-12"))
    per_isbn = months.groupBy("isbn").agg(F.sum("revenue").alias("revenue"))
    genres = first_entry_per_key(catalog, "isbn", "book_id", ["genre"])
    out = per_isbn.join(genres, "isbn").groupBy("genre").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("genre"))


def revenue_by_category_partitioned(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Write the sales fact by order month, and report one year of it per genre."""
    path = f"{new_folder(spark, 'sales')}/fact"
    fact = monthly_sales_lines(spark, data_dir)
    write_partitions(fact, path, "order_month")
    return category_revenue(spark.read.schema(fact.schema).parquet(path), read_table(spark, data_dir, "book_catalog"), year)


REVENUE_BY_CATEGORY_PARTITIONED_SQL = STORED_FACT_SQL + """
SELECT genre, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact JOIN (SELECT isbn, arg_min({'genre': genre}, book_id).genre AS genre FROM book_catalog GROUP BY isbn) USING (isbn)
WHERE year(ordered_at::TIMESTAMP) = 2024
GROUP BY genre ORDER BY revenue DESC NULLS LAST, genre NULLS FIRST
"""


def book_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact rows with the ``customer_key`` of the version valid on the order date,
    null if the customer had none."""
    valid = versions.select("customer_id", "effective_date", "expiry_date", "customer_key")
    found = point_in_time(lines, valid, "customer_id", "order_date", outer=True)
    return found.select("line_id", "quantity", "revenue", "customer_key", F.date_format("order_date", "yyyy-MM").alias("order_month"))


def refresh_sales_warehouse(spark: SparkSession, data_dir: str, refreshed_at: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """Store the customer versions and the sales fact as they were at ``refreshed_at``,
    then refresh them with all that arrived since: merge the new tier changes into
    the versions, and book the new lines on the version valid when they were ordered.
    Returns every version with what the refresh did to it and the sales booked on it."""
    root = new_folder(spark, "sales_warehouse")
    changes, orders = read_table(spark, data_dir, "tier_changes"), read_table(spark, data_dir, "book_orders")
    new_change, new_order = (F.col(c) >= F.lit(refreshed_at) for c in ("recorded_at", "ingested_at"))
    lines = lambda picked: sales_lines(read_table(spark, data_dir, "order_lines"), picked, read_table(
        spark, data_dir, "book_catalog")).withColumn("order_date", utc_date("ordered_at"))
    versions, _ = scd2_versions(first_versions(read_table(spark, data_dir, "shoppers")), changes.where(~new_change))
    keyed = row_numbers(versions, ["customer_id", "customer_version"], "customer_key")
    stored = write_snapshot(keyed, f"{root}/versions_1")
    write_partitions(book_lines(lines(orders.where(~new_order)), stored), f"{root}/fact", "order_month")
    return refresh(stored, changes.where(new_change), lines(orders.where(new_order)), root)


def refresh(stored: DataFrame, changes: DataFrame, lines: DataFrame, root: str, number: int = 2) -> DataFrame:
    """Refresh number ``number`` of the warehouse under ``root``: writes the versions as a
    new snapshot, the rejected changes beside it, and only the months of the fact that
    get lines. Repeating it with the same input changes nothing stored."""
    merged, rejected = merge_versions(stored, changes)
    merged = checkpoint(merged)
    versions = write_snapshot(merged.drop("state"), f"{root}/versions_{number}")
    write_snapshot(rejected, f"{root}/rejected_{number}")
    booked = book_lines(lines, versions)
    add_rows(booked, f"{root}/fact", "line_id", "order_month")
    fact = lines.sparkSession.read.schema(booked.schema).parquet(f"{root}/fact")
    sales = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"))
    return merged.join(sales, "customer_key", "left").select(
        "customer_id", "customer_version", "loyalty_tier", "effective_date", "expiry_date", "state",
        F.coalesce("lines", F.lit(0)).alias("lines"), "revenue")
