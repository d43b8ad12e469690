"""Reports over order documents: headers with their items nested as an
array of (book_id, quantity) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import utc_date
from tablewise.sources.tables import read_table

MONEY = "decimal(38,2)"


def doc_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all order document totals (NULL totals ignored)."""
    o = read_table(spark, data_dir, "book_orders")
    return o.agg(F.sum("total_amount").cast(MONEY).alias("total_revenue"))


DOC_TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue FROM book_orders
"""


def doc_avg_order_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order total and order count per customer (NULL customer is one
    group), highest mean first."""
    o = read_table(spark, data_dir, "book_orders")
    return (o.groupBy("customer_id")
             .agg(F.avg(F.col("total_amount").cast("double")).alias("avg_total"),
                  F.count(F.lit(1)).alias("order_count"))
             .orderBy(F.desc_nulls_last("avg_total"), F.asc_nulls_first("customer_id")))


DOC_AVG_ORDER_BY_CUSTOMER_SQL = """
SELECT customer_id, AVG(CAST(total_amount AS DOUBLE)) AS avg_total, COUNT(*)::BIGINT AS order_count
FROM book_orders GROUP BY customer_id ORDER BY avg_total DESC NULLS LAST, customer_id NULLS FIRST
"""


def doc_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product from the nested items, with the title, largest first.

    Items are unwound (NULL or empty arrays contribute nothing) and summed per
    book_id before the join to the catalog, so the best seller is combined
    map-side."""
    items = (read_table(spark, data_dir, "book_orders")
             .select(F.explode("items").alias("it"))
             .select("it.book_id", "it.quantity"))
    per_book = items.groupBy("book_id").agg(F.sum("quantity").alias("total_quantity"))
    cat = read_table(spark, data_dir, "book_catalog").select("book_id", "title")
    return (per_book.join(cat, "book_id")
                    .select("book_id", "title", F.col("total_quantity").cast("bigint"))
                    .orderBy(F.desc("total_quantity"), "book_id"))


DOC_TOP_PRODUCTS_SQL = """
WITH items AS (SELECT unnest(items, recursive := true) FROM book_orders)
SELECT c.book_id, c.title, SUM(i.quantity)::BIGINT AS total_quantity
FROM items i JOIN book_catalog c ON c.book_id = i.book_id
GROUP BY c.book_id, c.title ORDER BY total_quantity DESC, c.book_id
"""


def doc_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents per UTC calendar (year, month), ascending."""
    o = read_table(spark, data_dir, "book_orders").withColumn("d", utc_date("ordered_at"))
    return (o.groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))
             .agg(F.count(F.lit(1)).alias("order_count"))
             .orderBy("year", "month"))


DOC_ORDERS_BY_MONTH_SQL = """
SELECT CAST(year(CAST(ordered_at AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(ordered_at AS DATE)) AS INTEGER) AS month, COUNT(*)::BIGINT AS order_count
FROM book_orders GROUP BY 1, 2 ORDER BY 1, 2
"""


def orders_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the distinct catalog entries its items name, as an
    array of (book_id, title, price) sorted by book_id; [] when none.

    Item references are de-duplicated per order before the catalog join, and
    the per-order arrays are bounded by the number of items of one order."""
    orders = read_table(spark, data_dir, "book_orders")
    refs = (orders.select("order_id", F.explode("items.book_id").alias("book_id"))
                  .where(F.col("book_id").isNotNull()).distinct())
    cat = read_table(spark, data_dir, "book_catalog").select("book_id", "title", "price")
    nested = (refs.join(cat, "book_id")
                  .groupBy("order_id")
                  .agg(F.array_sort(F.collect_list(F.struct("book_id", "title", "price")))
                       .alias("books")))
    empty = F.array().cast("array<struct<book_id:bigint,title:string,price:decimal(10,2)>>")
    return (orders.select("order_id").join(nested, "order_id", "left")
                  .select("order_id", F.coalesce("books", empty).alias("books")))
