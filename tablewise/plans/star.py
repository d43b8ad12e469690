"""Sales star schema over the bookstore tables and its reports.

Fact: one row per distinct order line whose order and isbn exist, revenue =
quantity * price_at_order. Products: one per isbn, attributes of the entry
with the smallest book_id. Customers: the accounts, with their current tier,
or their tier as it was on the order date through a type-2 history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import date_key, month_name, utc_date
from tablewise.operators.warehouse import (
    VERSION, build_date_dimension, customer_dimension, first_entry_per_key, first_versions, keep_keys, order_revenue,
    placed_lines, point_in_time, product_dimension, sales_lines, scd1_overwrite, scd2_versions,
)
from tablewise.session import new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table

MONEY = "decimal(38,2)"


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(read_table(spark, data_dir, "order_lines"),
                       read_table(spark, data_dir, "book_orders"),
                       read_table(spark, data_dir, "book_catalog"))


def _sums_per_isbn(spark: SparkSession, data_dir: str, measure: str, name: str) -> DataFrame:
    """``measure`` of the placed lines summed per isbn, in the catalog or not. The
    sum is taken where the lines lie, so each task sends one row per isbn."""
    placed = placed_lines(read_table(spark, data_dir, "order_lines"),
                          read_table(spark, data_dir, "book_orders"))
    return placed.groupBy("isbn").agg(F.sum(measure).alias(name))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_entry_per_key(read_table(spark, data_dir, "book_catalog"), "isbn", "book_id",
                               ["title", "genre", "price"])


FACT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, order_id, isbn, quantity, price_at_order FROM order_lines),
fact AS (
  SELECT l.line_id, l.order_id, o.customer_id, o.ordered_at, l.isbn, l.quantity,
         l.price_at_order, l.quantity * l.price_at_order AS revenue
  FROM lines l JOIN book_orders o ON o.order_id = l.order_id
  WHERE l.isbn IN (SELECT isbn FROM book_catalog)),
products AS (
  SELECT isbn, book_id, title, genre, price FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY book_id) AS rn FROM book_catalog)
  WHERE rn = 1)
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per book genre over the sales fact, highest first.

    Revenue is summed per isbn first (the best seller combines map-side),
    then joined to the one-row-per-isbn product table, which drops unknown
    isbns, and summed per genre.
    """
    per_isbn = _sums_per_isbn(spark, data_dir, "revenue", "revenue")
    by_genre = (per_isbn.join(_products(spark, data_dir), "isbn")
                .groupBy("genre").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    return by_genre.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("genre"))


REVENUE_BY_CATEGORY_SQL = FACT_SQL + """
SELECT p.genre, CAST(SUM(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN products p USING (isbn)
GROUP BY p.genre ORDER BY revenue DESC NULLS LAST, genre NULLS FIRST
"""


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and revenue per current loyalty tier."""
    orders = order_revenue(_fact(spark, data_dir))
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id", "loyalty_tier")
    out = (orders.join(shoppers, "customer_id")
                 .groupBy("loyalty_tier")
                 .agg(F.count("order_id").alias("order_count"),
                      F.sum("revenue").cast(MONEY).alias("revenue")))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("loyalty_tier"))


REVENUE_BY_TIER_SQL = FACT_SQL + """
SELECT s.loyalty_tier, COUNT(DISTINCT f.order_id)::BIGINT AS order_count,
       CAST(SUM(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN shoppers s ON s.customer_id = f.customer_id
GROUP BY s.loyalty_tier ORDER BY revenue DESC NULLS LAST, loyalty_tier NULLS FIRST
"""


def star_monthly_revenue(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Revenue per month of one year, with month number and full name."""
    lo = F.lit(f"{year}-01-01").cast("timestamp")
    hi = F.lit(f"{year + 1}-01-01").cast("timestamp")
    # the orders are filtered before the join, so this range of instants reaches
    # their scan; the UTC year below is exact
    orders = read_table(spark, data_dir, "book_orders").where(
        (F.col("ordered_at") >= lo - F.expr("INTERVAL 1 DAY"))
        & (F.col("ordered_at") < hi + F.expr("INTERVAL 1 DAY")))
    f = sales_lines(read_table(spark, data_dir, "order_lines"), orders,
                    read_table(spark, data_dir, "book_catalog"))
    f = f.withColumn("d", utc_date("ordered_at")).where(F.year("d") == year)
    out = (f.groupBy(F.month("d").alias("month"))
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.first(month_name("d")).alias("month_name")))
    return out.select(F.col("month").cast("int"), "month_name", "revenue").orderBy("month")


STAR_MONTHLY_REVENUE_SQL = FACT_SQL + """
SELECT CAST(month(CAST(ordered_at AS DATE)) AS INTEGER) AS month,
       strftime(CAST(ordered_at AS DATE), '%B') AS month_name,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact WHERE year(CAST(ordered_at AS DATE)) = 2024
GROUP BY 1, 2 ORDER BY month
"""


def _top_quantity(per_isbn: DataFrame, products: DataFrame, k: int) -> DataFrame:
    top = per_isbn.orderBy(F.desc("total_quantity"), F.asc("isbn")).limit(k)
    return (top.join(products.select("isbn", "title"), "isbn")
               .select("isbn", "title", F.col("total_quantity").cast("bigint"))
               .orderBy(F.desc("total_quantity"), "isbn"))


def star_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k isbns with the largest quantity sold over the fact."""
    products = _products(spark, data_dir)
    per_isbn = _sums_per_isbn(spark, data_dir, "quantity", "total_quantity")
    return _top_quantity(per_isbn.join(products, "isbn", "left_semi"), products, k)


STAR_TOP_PRODUCTS_SQL = FACT_SQL + """
SELECT f.isbn, p.title, SUM(f.quantity)::BIGINT AS total_quantity
FROM fact f JOIN products p USING (isbn)
GROUP BY f.isbn, p.title ORDER BY total_quantity DESC, isbn LIMIT 3
"""


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue / distinct orders (not the mean of line revenues)."""
    f = _fact(spark, data_dir)
    agg = f.agg(F.sum("revenue").alias("t"), F.count_distinct("order_id").alias("n"))
    return agg.select(
        F.col("t").cast(MONEY).alias("total_revenue"),
        F.col("n").cast("bigint").alias("order_count"),
        F.round(F.try_divide(F.col("t"), F.col("n")), 2).cast(MONEY).alias("avg_order_value"))


AVERAGE_ORDER_VALUE_SQL = FACT_SQL + """
SELECT CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT order_id)::BIGINT AS order_count,
       CAST(ROUND(SUM(revenue) / NULLIF(COUNT(DISTINCT order_id), 0), 2) AS DECIMAL(38,2))
         AS avg_order_value
FROM fact
"""


def star_big_spenders(spark: SparkSession, data_dir: str, minimum: str = "1000.00") -> DataFrame:
    """Customers whose line revenue over the fact exceeds ``minimum``."""
    per_customer = order_revenue(_fact(spark, data_dir)).groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"))
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id", "name")
    out = (per_customer.where(F.col("revenue") > F.lit(minimum).cast("decimal(12,2)"))
                       .join(shoppers, "customer_id")
                       .select("customer_id", "name", F.col("revenue").cast(MONEY)))
    return out.orderBy(F.desc("revenue"), "customer_id")


STAR_BIG_SPENDERS_SQL = FACT_SQL + """
SELECT s.customer_id, s.name, CAST(SUM(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN shoppers s ON s.customer_id = f.customer_id
GROUP BY s.customer_id, s.name HAVING SUM(f.revenue) > 1000.00
ORDER BY revenue DESC, customer_id
"""


def build_date_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the distinct UTC order dates."""
    orders = read_table(spark, data_dir, "book_orders")
    return build_date_dimension(orders.select(utc_date("ordered_at").alias("date")))


BUILD_DATE_DIMENSION_SQL = """
SELECT DISTINCT CAST(strftime(CAST(ordered_at AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(ordered_at AS DATE) AS date, CAST(year(CAST(ordered_at AS DATE)) AS INTEGER) AS year,
       CAST(quarter(CAST(ordered_at AS DATE)) AS INTEGER) AS quarter,
       CAST(month(CAST(ordered_at AS DATE)) AS INTEGER) AS month,
       strftime(CAST(ordered_at AS DATE), '%B') AS month_name,
       strftime(CAST(ordered_at AS DATE), '%A') AS day_of_week
FROM book_orders
"""


def build_product_dimension(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Product dimension: one row per isbn with a surrogate key. Builds that share
    the folder ``registry`` give an isbn the same key; without one, keys are new."""
    return product_dimension(read_table(spark, data_dir, "book_catalog"),
                             read_table(spark, data_dir, "book_authors"),
                             read_table(spark, data_dir, "authors"), registry or new_folder(spark, "product_keys"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema; return the fact as written.

    Writes the date, product and customer dimensions, the fact partitioned by
    order month, the quarantined lines (unknown order or isbn), and a key
    check of the fact against its dimensions.
    """
    root = new_folder(spark, "star")
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "book_orders")
    fact = sales_lines(lines, orders, read_table(spark, data_dir, "book_catalog"))
    products = write_snapshot(build_product_dimension(spark, data_dir, f"{root}/product_keys"), f"{root}/dim_product")
    customers = write_snapshot(customer_dimension(read_table(spark, data_dir, "shoppers"), f"{root}/customer_keys"),
                               f"{root}/dim_customer")
    dates = write_snapshot(build_date_dimension_job(spark, data_dir), f"{root}/dim_date")
    quarantine = (lines.dropDuplicates(["line_id"])
                  .join(fact.select("line_id"), "line_id", "left_anti"))
    write_snapshot(quarantine, f"{root}/quarantine_lines")
    out = (fact.join(products.select("isbn", "product_key"), "isbn", "left")
               .join(customers.select("customer_id", "customer_key"), "customer_id", "left")
               .withColumn("d", utc_date("ordered_at"))
               .select("line_id", "order_id", "customer_id", "isbn",
                       date_key("d").alias("date_key"), "quantity",
                       F.col("price_at_order").alias("unit_price"),
                       F.col("revenue").cast("decimal(21,2)"), "product_key", "customer_key",
                       F.date_format("d", "yyyy-MM").alias("order_month")))
    written = write_snapshot(out, f"{root}/fact_sales", partition_by=("order_month",))
    checks = [written.select(key).where(F.col(key).isNotNull()).distinct().join(dim.select(key), key, "left_anti")
              .agg(F.lit(key).alias("key"), F.count(F.lit(1)).alias("unknown"))
              for key, dim in (("product_key", products), ("customer_key", customers), ("date_key", dates))]
    check = checks[0].unionByName(checks[1]).unionByName(checks[2])
    write_snapshot(check, f"{root}/fact_key_check")
    return written.drop("order_month")


# --- versioned customers ----------------------------------------------------

def _versions(spark: SparkSession, data_dir: str, only: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Versions and rejected changes of the customers that the condition picks."""
    customers = read_table(spark, data_dir, "shoppers")
    changes = read_table(spark, data_dir, "tier_changes")
    if only is not None:
        customers, changes = customers.where(only), changes.where(only)
    return scd2_versions(first_versions(customers), changes)


def customer_scd2(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Versioned customer dimension; written as a new snapshot together with
    the rejected changes. A version keeps its key, by customer and first day, in
    all builds that share the folder ``registry``."""
    versions, rejected = _versions(spark, data_dir)
    root = new_folder(spark, "dim_customer_v2")
    write_snapshot(rejected, f"{root}/rejected_changes")
    keyed = keep_keys(versions, ["customer_id", "effective_date"], "customer_key", registry or f"{root}/keys")
    return write_snapshot(keyed.select("customer_key", *VERSION), f"{root}/versions")


SCD2_SQL = """
WITH ch AS (
  SELECT customer_id, changed_on, arg_max(loyalty_tier, change_id) AS loyalty_tier
  FROM (SELECT DISTINCT * FROM tier_changes) t
  WHERE loyalty_tier IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)
  GROUP BY customer_id, changed_on),
seq AS (
  SELECT customer_id, registration_date AS effective_date, loyalty_tier FROM shoppers
  UNION ALL
  SELECT c.customer_id, c.changed_on, c.loyalty_tier FROM ch c
  JOIN shoppers s ON s.customer_id = c.customer_id WHERE c.changed_on > s.registration_date),
marked AS (
  SELECT *, row_number() OVER w AS rn, lag(loyalty_tier) OVER w AS prev FROM seq
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)),
kept AS (SELECT customer_id, effective_date, loyalty_tier FROM marked
         WHERE rn = 1 OR prev IS DISTINCT FROM loyalty_tier),
versions AS (
  SELECT customer_id,
         CAST(row_number() OVER w AS INTEGER) AS customer_version, loyalty_tier, effective_date,
         CAST(lead(effective_date) OVER w - INTERVAL 1 DAY AS DATE) AS expiry_date,
         lead(effective_date) OVER w IS NULL AS is_current
  FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date))
"""

CUSTOMER_SCD2_SQL = SCD2_SQL + """
SELECT customer_id, customer_version, loyalty_tier, effective_date, expiry_date, is_current
FROM versions
"""


def scd2_history(spark: SparkSession, data_dir: str, customer_id: int = 1) -> DataFrame:
    """All versions of one customer, in version order."""
    versions, _ = _versions(spark, data_dir, F.col("customer_id") == customer_id)
    return (versions.select("customer_version", "loyalty_tier", "effective_date",
                            "expiry_date", "is_current")
                    .orderBy("customer_version"))


SCD2_HISTORY_SQL = SCD2_SQL + """
SELECT customer_version, loyalty_tier, effective_date, expiry_date, is_current
FROM versions WHERE customer_id = 1 ORDER BY customer_version
"""


def _sales_with_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per customer and day, with the version valid then. Summed
    before the join, the busiest customer has one row per day."""
    days = order_revenue(_fact(spark, data_dir)).groupBy("customer_id", "order_date").agg(
        F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"))
    versions, _ = _versions(spark, data_dir)
    return point_in_time(days, versions, "customer_id", "order_date")


def revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer version valid on the order date."""
    pit = _sales_with_versions(spark, data_dir)
    return (pit.groupBy("customer_id", "customer_version")
               .agg(F.first("loyalty_tier").alias("loyalty_tier"), F.sum("orders").alias("order_count"),
                    F.sum("revenue").cast(MONEY).alias("revenue")))


PIT_SQL = SCD2_SQL + """,
""" + FACT_SQL.replace("WITH lines", "lines") + """,
pit AS (
  SELECT f.*, v.customer_version, v.loyalty_tier FROM fact f JOIN versions v
    ON v.customer_id = f.customer_id AND CAST(f.ordered_at AS DATE) >= v.effective_date
   AND (v.expiry_date IS NULL OR CAST(f.ordered_at AS DATE) <= v.expiry_date))
"""

REVENUE_BY_VERSION_SQL = PIT_SQL + """
SELECT customer_id, customer_version, loyalty_tier, COUNT(DISTINCT order_id)::BIGINT AS order_count,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM pit GROUP BY customer_id, customer_version, loyalty_tier
"""


def revenue_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per loyalty tier as it was when each order was placed."""
    pit = _sales_with_versions(spark, data_dir)
    out = (pit.groupBy("loyalty_tier")
              .agg(F.sum("orders").alias("order_count"),
                   F.sum("revenue").cast(MONEY).alias("revenue")))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("loyalty_tier"))


REVENUE_POINT_IN_TIME_SQL = PIT_SQL + """
SELECT loyalty_tier, COUNT(DISTINCT order_id)::BIGINT AS order_count,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM pit GROUP BY loyalty_tier
"""


def scd1_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with tiers overwritten in place, as a new snapshot."""
    out = scd1_overwrite(read_table(spark, data_dir, "shoppers"),
                         read_table(spark, data_dir, "tier_changes"))
    return write_snapshot(out, new_folder(spark, "dim_customer_scd1"))


SCD1_OVERWRITE_SQL = """
WITH ranked AS (
  SELECT customer_id, loyalty_tier, row_number() OVER (PARTITION BY customer_id
         ORDER BY changed_on DESC, change_id DESC) AS rn
  FROM tier_changes WHERE loyalty_tier IS NOT NULL)
SELECT s.customer_id, s.name, COALESCE(r.loyalty_tier, s.loyalty_tier) AS loyalty_tier,
       r.customer_id IS NOT NULL AS changed
FROM shoppers s LEFT JOIN ranked r ON r.customer_id = s.customer_id AND r.rn = 1
"""
