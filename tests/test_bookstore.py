"""Bookstore reports, document reports and bulk edits against DuckDB."""

import pytest

from tablewise.plans import bookstore as b, catalog_edits as e, documents as d
from sql_compare import assert_same

CASES = [
    (b.catalog_with_contributors, b.CATALOG_WITH_CONTRIBUTORS_SQL, True),
    (b.registered_in_year, b.REGISTERED_IN_YEAR_SQL, False),
    (b.recent_orders_by_status, b.RECENT_ORDERS_BY_STATUS_SQL, False),
    (b.books_per_author, b.BOOKS_PER_AUTHOR_SQL, True),
    (b.orders_per_customer, b.ORDERS_PER_CUSTOMER_SQL, True),
    (b.line_revenue_total, b.LINE_REVENUE_TOTAL_SQL, False),
    (b.best_sellers, b.BEST_SELLERS_SQL, True),
    (b.big_spenders, b.BIG_SPENDERS_SQL, False),
    (b.monthly_sales, b.MONTHLY_SALES_SQL, True),
    (b.export_report_csv, b.EXPORT_REPORT_CSV_SQL, False),
    (b.find_first_order, b.FIND_FIRST_ORDER_SQL, False),
    (b.open_orders_excluding_account, b.OPEN_ORDERS_EXCLUDING_ACCOUNT_SQL, False),
    (b.books_price_between, b.BOOKS_PRICE_BETWEEN_SQL, False),
    (b.books_with_tag, b.BOOKS_WITH_TAG_SQL, False),
    (b.bookstore_integrity_checks, b.BOOKSTORE_INTEGRITY_CHECKS_SQL, False),
    (d.doc_total_revenue, d.DOC_TOTAL_REVENUE_SQL, False),
    (d.doc_avg_order_by_customer, d.DOC_AVG_ORDER_BY_CUSTOMER_SQL, True),
    (d.doc_top_products, d.DOC_TOP_PRODUCTS_SQL, True),
    (d.doc_orders_by_month, d.DOC_ORDERS_BY_MONTH_SQL, True),
    (e.raise_genre_prices, e.RAISE_GENRE_PRICES_SQL, False),
    (e.delete_low_stock, e.DELETE_LOW_STOCK_SQL, False),
    (e.delete_first_match, e.DELETE_FIRST_MATCH_SQL, False),
    (e.author_delete_requests, e.AUTHOR_DELETE_REQUESTS_SQL, False),
    (e.delete_inactive_cascade, e.DELETE_INACTIVE_CASCADE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data, ordered=ordered)


def test_tag_first_match_touches_one_row(spark, odd):
    out = e.tag_first_match(spark, odd).toPandas()
    hit = out[out.updated]
    assert len(hit) <= 1
    if len(hit):
        assert list(hit.iloc[0].tags)[-1] == "featured"


def test_orders_with_books_nested(spark):
    from pyspark.sql import functions as F
    from tablewise.plans.documents import orders_with_books
    import tempfile, os
    root = tempfile.mkdtemp()
    orders = spark.createDataFrame(
        [(1, [(10, 1), (10, 2), (11, 1), (99, 1)]), (2, None), (3, [])],
        "order_id bigint, items array<struct<book_id:bigint,quantity:int>>")
    orders = orders.select("order_id", F.lit(None).cast("bigint").alias("customer_id"),
                           F.lit(None).cast("timestamp").alias("ordered_at"),
                           F.lit(None).cast("string").alias("status"),
                           F.lit(None).cast("decimal(10,2)").alias("total_amount"), "items",
                           F.current_timestamp().alias("ingested_at"))
    cat = spark.createDataFrame([(11, "b", 2.5), (10, "a", 1.0)], "book_id bigint, title string, p double") \
        .select("book_id", F.lit("x").alias("isbn"), "title", F.lit(None).cast("string").alias("publisher"),
                F.lit(None).cast("int").alias("publication_year"), F.lit(None).cast("string").alias("genre"),
                F.col("p").cast("decimal(10,2)").alias("price"), F.lit(1).alias("stock_qty"),
                F.lit(None).cast("array<string>").alias("tags"))
    orders.write.parquet(os.path.join(root, "book_orders.parquet"))
    cat.write.parquet(os.path.join(root, "book_catalog.parquet"))
    got = {r.order_id: [b.book_id for b in r.books] for r in orders_with_books(spark, root).collect()}
    assert got == {1: [10, 11], 2: [], 3: []}
