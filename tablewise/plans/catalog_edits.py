"""Bulk edits of the bookstore tables, each written as a new snapshot with
a one-row report of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.mutate import (
    apply_defaults, cascade_delete, delete_first, delete_restrict, delete_where, observed_write,
    update_first, update_where,
)
from tablewise.session import new_folder
from tablewise.sources.tables import read_table


def _report(spark: SparkSession, root: str, values: dict) -> None:
    spark.createDataFrame([tuple(int(v or 0) for v in values.values())],
                          ", ".join(f"{k} bigint" for k in values)) \
         .write.parquet(f"{root}/report")


def raise_genre_prices(spark: SparkSession, data_dir: str, genre: str = "Technology",
                       factor: str = "1.1") -> DataFrame:
    """Raise prices of one genre by ``factor``, rounded half away from zero to
    cents; rows with a NULL price are not changed."""
    cat = read_table(spark, data_dir, "book_catalog").withColumn("old_price", F.col("price"))
    hit = (F.col("genre") == genre) & F.col("price").isNotNull()
    new = F.round(F.col("price") * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(10,2)")
    out = update_where(cat, hit, {"price": new}, flag="changed")
    root = new_folder(spark, "catalog_price_raise")
    table, m = observed_write(out, f"{root}/catalog", columns=[c for c in cat.columns if c != "old_price"],
                              updated=F.count_if("changed"))
    _report(spark, root, m)
    return cat.select("book_id", "genre", "old_price", F.coalesce(hit, F.lit(False)).alias("changed")).join(
        table.select("book_id", F.col("price").alias("new_price")), "book_id").select(
        "book_id", "genre", "old_price", "new_price", "changed")


RAISE_GENRE_PRICES_SQL = """
SELECT book_id, genre, price AS old_price,
       CASE WHEN genre = 'Technology' AND price IS NOT NULL
            THEN CAST(ROUND(price * 1.1, 2) AS DECIMAL(10,2)) ELSE price END AS new_price,
       COALESCE(genre = 'Technology' AND price IS NOT NULL, false) AS changed
FROM book_catalog
"""


def delete_low_stock(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Delete books with stock below ``threshold``; keep the rest."""
    cat = read_table(spark, data_dir, "book_catalog")
    root = new_folder(spark, "catalog_low_stock")
    kept = delete_where(cat, F.col("stock_qty") < threshold)
    table, m = observed_write(kept, f"{root}/catalog", kept=F.count(F.lit(1)))
    _report(spark, root, {"deleted": cat.count() - m["kept"]})
    return table.select("book_id", "stock_qty")


DELETE_LOW_STOCK_SQL = """
SELECT book_id, stock_qty FROM book_catalog WHERE NOT COALESCE(stock_qty < 10, false)
"""


def delete_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete only the out-of-stock book with the smallest book_id."""
    cat = read_table(spark, data_dir, "book_catalog")
    root = new_folder(spark, "catalog_delete_first")
    kept = delete_first(cat, F.col("stock_qty") == 0, "book_id")
    table, m = observed_write(kept, f"{root}/catalog", kept=F.count(F.lit(1)))
    _report(spark, root, {"deleted": cat.count() - m["kept"]})
    return table.select("book_id", "stock_qty")


DELETE_FIRST_MATCH_SQL = """
SELECT book_id, stock_qty FROM book_catalog
WHERE book_id IS DISTINCT FROM (SELECT MIN(book_id) FROM book_catalog WHERE stock_qty = 0)
"""


def tag_first_match(spark: SparkSession, data_dir: str, genre: str = "Poetry",
                    tag: str = "featured") -> DataFrame:
    """Append ``tag`` to the tags of the lowest book_id in ``genre`` only."""
    cat = read_table(spark, data_dir, "book_catalog")
    new_tags = F.array_append(F.coalesce("tags", F.array().cast("array<string>")), F.lit(tag))
    out = update_first(cat, F.col("genre") == genre, "book_id", {"tags": new_tags})
    root = new_folder(spark, "catalog_tag_first")
    table, m = observed_write(out, f"{root}/catalog", updated=F.count_if("updated"))
    _report(spark, root, m)
    return table.select("book_id", "tags", "updated")


def author_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion requests for authors without a birth year, decided under a
    restrict rule; allowed authors are removed in a new snapshot."""
    authors = read_table(spark, data_dir, "authors")
    bridge = read_table(spark, data_dir, "book_authors")
    requests = authors.where(F.col("birth_year").isNull())
    decided = delete_restrict(authors, requests, bridge, "author_id", "isbn")
    root = new_folder(spark, "authors_delete")
    allowed = decided.where(F.col("decision") == "allowed").select("author_id")
    authors.join(allowed, "author_id", "left_anti").write.parquet(f"{root}/authors")
    return decided.select("author_id", "decision", F.col("linked").alias("linked_books"))


AUTHOR_DELETE_REQUESTS_SQL = """
SELECT a.author_id,
       CASE WHEN COUNT(DISTINCT b.isbn) > 0 THEN 'blocked' ELSE 'allowed' END AS decision,
       COUNT(DISTINCT b.isbn)::BIGINT AS linked_books
FROM authors a LEFT JOIN book_authors b ON b.author_id = a.author_id
WHERE a.birth_year IS NULL GROUP BY a.author_id
"""


def delete_inactive_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive accounts, their orders and those orders' lines; write
    the three new snapshots (children first) and report counts per table."""
    shoppers = read_table(spark, data_dir, "shoppers")
    orders = read_table(spark, data_dir, "book_orders")
    lines = read_table(spark, data_dir, "order_lines")
    doomed = shoppers.where(~F.col("active")).select("customer_id")
    shoppers_after, orders_after = cascade_delete(shoppers, doomed, "customer_id",
                                                  orders, "customer_id")
    doomed_orders = orders.join(doomed, "customer_id", "left_semi").select("order_id")
    _, lines_after = cascade_delete(orders, doomed_orders, "order_id", lines, "order_id")
    root = new_folder(spark, "cascade_inactive")
    counts = {}
    for name, before, after in [("order_lines", lines, lines_after),
                                ("book_orders", orders, orders_after),
                                ("shoppers", shoppers, shoppers_after)]:
        _, m = observed_write(after, f"{root}/{name}", n=F.count(F.lit(1)))
        counts[name] = (before.count(), m["n"])
    rows = [(n, b, b - a, a) for n, (b, a) in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, "
                                       "rows_deleted bigint, rows_after bigint")


DELETE_INACTIVE_CASCADE_SQL = """
WITH gone AS (SELECT customer_id FROM shoppers WHERE NOT active),
gone_orders AS (SELECT order_id FROM book_orders WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT 'shoppers' AS table_name, (SELECT COUNT(*) FROM shoppers)::BIGINT AS rows_before,
       (SELECT COUNT(*) FROM gone)::BIGINT AS rows_deleted,
       (SELECT COUNT(*) FROM shoppers WHERE active)::BIGINT AS rows_after
UNION ALL
SELECT 'book_orders', (SELECT COUNT(*) FROM book_orders)::BIGINT,
       (SELECT COUNT(*) FROM gone_orders)::BIGINT,
       (SELECT COUNT(*) FROM book_orders)::BIGINT - (SELECT COUNT(*) FROM gone_orders)::BIGINT
UNION ALL
SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines)::BIGINT,
       (SELECT COUNT(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM gone_orders))::BIGINT,
       (SELECT COUNT(*) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM gone_orders))::BIGINT
"""


def order_defaults() -> dict:
    """Declared column defaults of order headers."""
    return {"status": F.lit("pending"),
            "total_amount": F.lit(0).cast("decimal(10,2)"),
            "items": F.array().cast("array<struct<book_id:bigint,quantity:int>>"),
            "ingested_at": F.current_timestamp()}


def append_orders(orders: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` order rows to ``orders``: columns the source
    omits get their declared defaults; explicit NULLs stay NULL."""
    filled = apply_defaults(incoming, order_defaults())
    filled = filled.select(*[F.col(f.name).cast(f.dataType) for f in orders.schema.fields])
    return orders.unionByName(filled)
