"""Relational reports, lookups and integrity checks over the bookstore.

Tables: book_catalog, authors, book_authors (isbn-author bridge), shoppers,
book_orders (headers) and order_lines. Per-entity reports group by the key
and show the name; header totals and line sums are different measures and
are never swapped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import utc_date
from tablewise.operators.constraints import check_table, missing_keys, repeated_keys, union
from tablewise.operators.warehouse import first_entry_per_key
from tablewise.session import new_folder
from tablewise.sources.files import read_csv, write_csv, write_snapshot
from tablewise.sources.tables import read_table

MONEY = "decimal(38,2)"


def _instant_window(col: str, start: dt.date, end_exclusive: dt.date):
    """Instant range with a day of margin on each side; an exact UTC-date test
    follows. The range reaches the Parquet scan as a pushed filter."""
    lo = F.lit(start - dt.timedelta(days=1)).cast("timestamp")
    hi = F.lit(end_exclusive + dt.timedelta(days=1)).cast("timestamp")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def catalog_with_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book with at least one known author: title, the distinct author
    names joined with ', ' in code-point order, and price, by title."""
    names = (read_table(spark, data_dir, "book_authors").distinct()
             .join(read_table(spark, data_dir, "authors").select("author_id", "name"),
                   "author_id")
             .groupBy("isbn")
             .agg(F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("authors")))
    books = read_table(spark, data_dir, "book_catalog").select("book_id", "isbn", "title", "price")
    return (books.join(names, "isbn").select("book_id", "title", "authors", "price")
                 .orderBy("title", "book_id"))


CATALOG_WITH_CONTRIBUTORS_SQL = """
WITH names AS (
  SELECT b.isbn, string_agg(DISTINCT a.name, ', ' ORDER BY a.name) AS authors
  FROM book_authors b JOIN authors a ON a.author_id = b.author_id GROUP BY b.isbn)
SELECT c.book_id, c.title, n.authors, c.price
FROM book_catalog c JOIN names n ON n.isbn = c.isbn ORDER BY c.title, c.book_id
"""


def registered_in_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Customers who registered in ``year`` (a half-open date range)."""
    s = read_table(spark, data_dir, "shoppers")
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (s.where((F.col("registration_date") >= F.lit(lo))
                    & (F.col("registration_date") < F.lit(hi)))
             .select("customer_id", "name", "registration_date"))


REGISTERED_IN_YEAR_SQL = """
SELECT customer_id, name, registration_date FROM shoppers
WHERE registration_date >= DATE '2023-01-01' AND registration_date < DATE '2024-01-01'
"""


def recent_orders_by_status(spark: SparkSession, data_dir: str, status: str = "pending",
                            as_of: dt.date = dt.date(2024, 12, 31), days: int = 30) -> DataFrame:
    """Orders with ``status`` placed in [as_of - days, as_of] (UTC dates)."""
    start = as_of - dt.timedelta(days=days)
    o = read_table(spark, data_dir, "book_orders")
    o = o.where((F.col("status") == status)
                & _instant_window("ordered_at", start, as_of + dt.timedelta(days=1)))
    o = o.withColumn("order_date", utc_date("ordered_at"))
    return (o.where(F.col("order_date").between(F.lit(start), F.lit(as_of)))
             .select("order_id", "customer_id", "order_date", "total_amount", "status"))


RECENT_ORDERS_BY_STATUS_SQL = """
SELECT order_id, customer_id, CAST(ordered_at AS DATE) AS order_date, total_amount, status
FROM book_orders WHERE status = 'pending'
  AND CAST(ordered_at AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct isbns per author, authors without books at zero."""
    counts = (read_table(spark, data_dir, "book_authors").distinct()
              .groupBy("author_id").agg(F.count("isbn").alias("book_count")))
    authors = read_table(spark, data_dir, "authors").select("author_id", "name")
    return (authors.join(counts, "author_id", "left")
                   .select("author_id", "name",
                           F.coalesce("book_count", F.lit(0)).cast("bigint").alias("book_count"))
                   .orderBy(F.desc("book_count"), "author_id"))


BOOKS_PER_AUTHOR_SQL = """
SELECT a.author_id, a.name, COUNT(DISTINCT b.isbn)::BIGINT AS book_count
FROM authors a LEFT JOIN book_authors b ON b.author_id = a.author_id
GROUP BY a.author_id, a.name ORDER BY book_count DESC, a.author_id
"""


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per account, accounts without orders at zero. Orders are
    counted per customer before the join (partial aggregation absorbs the
    shared walk-in account)."""
    counts = (read_table(spark, data_dir, "book_orders").where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    s = read_table(spark, data_dir, "shoppers").select("customer_id", "name")
    return (s.join(counts, "customer_id", "left")
             .select("customer_id", "name",
                     F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
             .orderBy(F.desc("order_count"), "customer_id"))


ORDERS_PER_CUSTOMER_SQL = """
SELECT s.customer_id, s.name, COUNT(o.order_id)::BIGINT AS order_count
FROM shoppers s LEFT JOIN book_orders o ON o.customer_id = s.customer_id
GROUP BY s.customer_id, s.name ORDER BY order_count DESC, s.customer_id
"""


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines").dropDuplicates(["line_id"])


def line_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of quantity * price_at_order over distinct lines."""
    lines = _distinct_lines(spark, data_dir)
    return lines.agg(F.round(F.sum(F.col("quantity") * F.col("price_at_order")), 2)
                     .cast(MONEY).alias("line_revenue"))


LINE_REVENUE_TOTAL_SQL = """
SELECT CAST(ROUND(SUM(quantity * price_at_order), 2) AS DECIMAL(38,2)) AS line_revenue
FROM (SELECT DISTINCT line_id, quantity, price_at_order FROM order_lines)
"""


def best_sellers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k catalog isbns with the most units sold over all distinct lines."""
    per_isbn = (_distinct_lines(spark, data_dir).groupBy("isbn")
                .agg(F.sum("quantity").alias("total_quantity")))
    titles = first_entry_per_key(read_table(spark, data_dir, "book_catalog"), "isbn",
                                 "book_id", ["title"])
    top = (per_isbn.join(titles.select("isbn"), "isbn", "left_semi")
                   .orderBy(F.desc("total_quantity"), "isbn").limit(k))
    return (top.join(titles, "isbn")
               .select("isbn", "title", F.col("total_quantity").cast("bigint"))
               .orderBy(F.desc("total_quantity"), "isbn"))


BEST_SELLERS_SQL = """
WITH t AS (SELECT isbn, title FROM (SELECT *, row_number() OVER (PARTITION BY isbn
           ORDER BY book_id) rn FROM book_catalog) WHERE rn = 1)
SELECT l.isbn, t.title, SUM(l.quantity)::BIGINT AS total_quantity
FROM (SELECT DISTINCT line_id, isbn, quantity FROM order_lines) l JOIN t ON t.isbn = l.isbn
GROUP BY l.isbn, t.title ORDER BY total_quantity DESC, l.isbn LIMIT 3
"""


def big_spenders(spark: SparkSession, data_dir: str, minimum: str = "500.00") -> DataFrame:
    """Accounts whose summed order header totals exceed ``minimum``."""
    per = (read_table(spark, data_dir, "book_orders").where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.sum("total_amount").alias("total_spent")))
    s = read_table(spark, data_dir, "shoppers").select("customer_id", "name")
    return (per.where(F.col("total_spent") > F.lit(minimum).cast("decimal(12,2)"))
               .join(s, "customer_id")
               .select("customer_id", "name", F.col("total_spent").cast(MONEY)))


BIG_SPENDERS_SQL = """
SELECT s.customer_id, s.name, CAST(SUM(o.total_amount) AS DECIMAL(38,2)) AS total_spent
FROM shoppers s JOIN book_orders o ON o.customer_id = s.customer_id
GROUP BY s.customer_id, s.name HAVING SUM(o.total_amount) > 500.00
"""


def monthly_sales(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Order count and header sales per 'YYYY-MM' month of ``year``."""
    o = read_table(spark, data_dir, "book_orders")
    o = (o.where(_instant_window("ordered_at", dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
          .withColumn("d", utc_date("ordered_at")).where(F.year("d") == year))
    return (o.groupBy(F.date_format("d", "yyyy-MM").alias("month"))
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.sum("total_amount").cast(MONEY).alias("sales"))
             .orderBy("month"))


MONTHLY_SALES_SQL = """
SELECT strftime(CAST(ordered_at AS DATE), '%Y-%m') AS month, COUNT(*)::BIGINT AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS sales
FROM book_orders WHERE year(CAST(ordered_at AS DATE)) = 2024 GROUP BY 1 ORDER BY 1
"""


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly sales report as CSV with a header under a fresh
    folder and return what reading it back with the report's schema gives."""
    report = monthly_sales(spark, data_dir)
    path = write_csv(report, new_folder(spark, "monthly_sales_csv"))
    return read_csv(spark, path, schema="month STRING, order_count BIGINT, sales DECIMAL(38,2)")


EXPORT_REPORT_CSV_SQL = MONTHLY_SALES_SQL


def find_first_order(spark: SparkSession, data_dir: str, customer_id: int = 2) -> DataFrame:
    """The earliest order of one account (ties to the smallest order_id)."""
    o = read_table(spark, data_dir, "book_orders").where(F.col("customer_id") == customer_id)
    return (o.orderBy("ordered_at", "order_id").limit(1)
             .select("order_id", "ordered_at", "status", "total_amount"))


FIND_FIRST_ORDER_SQL = """
SELECT order_id, ordered_at, status, total_amount FROM book_orders WHERE customer_id = 2
ORDER BY ordered_at, order_id LIMIT 1
"""


def open_orders_excluding_account(spark: SparkSession, data_dir: str,
                                  statuses: tuple[str, ...] = ("pending", "shipped"),
                                  account: int = 1) -> DataFrame:
    """Orders with a listed status whose customer is not ``account``; a
    missing customer counts as not equal."""
    o = read_table(spark, data_dir, "book_orders")
    return (o.where(F.col("status").isin(list(statuses))
                    & ~F.col("customer_id").eqNullSafe(F.lit(account)))
             .select("order_id", "customer_id", "status"))


OPEN_ORDERS_EXCLUDING_ACCOUNT_SQL = """
SELECT order_id, customer_id, status FROM book_orders
WHERE status IN ('pending', 'shipped') AND customer_id IS DISTINCT FROM 1
"""


def books_price_between(spark: SparkSession, data_dir: str, low: str = "20.00",
                        high: str = "100.00") -> DataFrame:
    """Catalog books priced in [low, high]."""
    c = read_table(spark, data_dir, "book_catalog")
    return (c.where(F.col("price").between(F.lit(low).cast("decimal(10,2)"),
                                           F.lit(high).cast("decimal(10,2)")))
             .select("book_id", "title", "price"))


BOOKS_PRICE_BETWEEN_SQL = """
SELECT book_id, title, price FROM book_catalog WHERE price BETWEEN 20.00 AND 100.00
"""


def books_with_tag(spark: SparkSession, data_dir: str, tag: str = "bestseller") -> DataFrame:
    """Catalog books whose tag list contains ``tag`` (exact)."""
    c = read_table(spark, data_dir, "book_catalog")
    return c.where(F.coalesce(F.array_contains("tags", tag), F.lit(False))).select("book_id", "title")


BOOKS_WITH_TAG_SQL = """
SELECT book_id, title FROM book_catalog WHERE list_contains(tags, 'bestseller')
"""


# The rules of the tables, as SQL expressions
PAIR = "concat_ws('|', isbn, author_id)"
ROW_IDS = {"book_catalog": "book_id", "shoppers": "customer_id", "book_orders": "order_id", "order_lines": "line_id",
           "book_authors": PAIR}
CHECKS = {"book_catalog": {"price_nonnegative": "price >= 0", "stock_nonnegative": "stock_qty >= 0"},
          "book_orders": {"status_domain": "status IN ('pending', 'shipped', 'delivered', 'cancelled')"},
          "order_lines": {"quantity_positive": "quantity > 0"}}
UNIQUE = [("book_catalog", "isbn_unique", "isbn", "book_id"), ("shoppers", "email_unique", "email", "customer_id"),
          ("order_lines", "line_unique", "line_id", None), ("book_authors", "pair_unique", PAIR, None)]
REFERENCES = [("book_orders", "customer_reference", "customer_id", "shoppers", "customer_id"),
              ("order_lines", "order_reference", "order_id", "book_orders", "order_id"),
              ("order_lines", "isbn_reference", "isbn", "book_catalog", "isbn"),
              ("book_authors", "author_reference", "author_id", "authors", "author_id"),
              ("book_authors", "isbn_reference", "isbn", "book_catalog", "isbn")]


def bookstore_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all bookstore tables in bulk; write the violations table and
    clean copies of each table without its violating rows."""
    root = new_folder(spark, "bookstore_checks")
    read = lambda name: read_table(spark, data_dir, name)
    named = lambda keys, table, rule: keys.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key")
    broken = write_snapshot(union(
        [named(repeated_keys(read(t), F.expr(key), by), t, rule) for t, rule, key, by in UNIQUE]
        + [named(missing_keys(read(t), fk, read(parent), pk), t, rule) for t, rule, fk, parent, pk in REFERENCES]),
        f"{root}/broken_keys")
    keys = {t: {} for t in ROW_IDS}
    for table, rule, key, _ in UNIQUE:
        keys[table][rule] = key
    for table, rule, key, _, _ in REFERENCES:
        keys[table][rule] = key
    found = write_snapshot(union([check_table(read(t), t, row_id, CHECKS.get(t, {}), keys[t], broken)
                                  for t, row_id in ROW_IDS.items()]), f"{root}/violations")
    for table, row_id in ROW_IDS.items():
        bad = found.where(F.col("table_name") == table).select(F.col("row_id").alias("bad_id"))
        rows = read(table)
        rows.join(bad, F.expr(row_id).cast("string") == bad["bad_id"], "left_anti").write.parquet(f"{root}/clean/{table}")
    return found


BOOKSTORE_INTEGRITY_CHECKS_SQL = """
SELECT DISTINCT * FROM (
 SELECT 'book_catalog' AS table_name, 'isbn_unique' AS rule, CAST(book_id AS VARCHAR) AS row_id
   FROM book_catalog WHERE isbn IN (SELECT isbn FROM book_catalog GROUP BY isbn
                                    HAVING COUNT(DISTINCT book_id) > 1)
 UNION ALL SELECT 'book_catalog', 'price_nonnegative', CAST(book_id AS VARCHAR)
   FROM book_catalog WHERE price < 0
 UNION ALL SELECT 'book_catalog', 'stock_nonnegative', CAST(book_id AS VARCHAR)
   FROM book_catalog WHERE stock_qty < 0
 UNION ALL SELECT 'shoppers', 'email_unique', CAST(customer_id AS VARCHAR) FROM shoppers
   WHERE email IN (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY email
                   HAVING COUNT(DISTINCT customer_id) > 1)
 UNION ALL SELECT 'book_orders', 'status_domain', CAST(order_id AS VARCHAR) FROM book_orders
   WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
 UNION ALL SELECT 'book_orders', 'customer_reference', CAST(order_id AS VARCHAR) FROM book_orders
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
 UNION ALL SELECT 'order_lines', 'quantity_positive', CAST(line_id AS VARCHAR) FROM order_lines
   WHERE quantity <= 0
 UNION ALL SELECT 'order_lines', 'line_unique', CAST(line_id AS VARCHAR) FROM order_lines
   WHERE line_id IN (SELECT line_id FROM order_lines GROUP BY line_id HAVING COUNT(*) > 1)
 UNION ALL SELECT 'order_lines', 'order_reference', CAST(line_id AS VARCHAR) FROM order_lines
   WHERE order_id NOT IN (SELECT order_id FROM book_orders)
 UNION ALL SELECT 'order_lines', 'isbn_reference', CAST(line_id AS VARCHAR) FROM order_lines
   WHERE isbn NOT IN (SELECT isbn FROM book_catalog)
 UNION ALL SELECT 'book_authors', 'pair_unique', isbn || '|' || CAST(author_id AS VARCHAR)
   FROM book_authors GROUP BY isbn, author_id HAVING COUNT(*) > 1
 UNION ALL SELECT 'book_authors', 'author_reference', isbn || '|' || CAST(author_id AS VARCHAR)
   FROM book_authors WHERE author_id NOT IN (SELECT author_id FROM authors)
 UNION ALL SELECT 'book_authors', 'isbn_reference', isbn || '|' || CAST(author_id AS VARCHAR)
   FROM book_authors WHERE isbn NOT IN (SELECT isbn FROM book_catalog))
"""
