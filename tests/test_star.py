"""Star-schema reports against DuckDB, on the regular and the odd tables."""

import datetime as dt
import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewise.operators import warehouse as W
from tablewise.plans import star, stored_sales
from tablewise.session import storage_root
from tablewise.sources.tables import read_table
from sql_compare import assert_same

CASES = [
    (star.revenue_by_category, star.REVENUE_BY_CATEGORY_SQL, True),
    (star.revenue_by_tier, star.REVENUE_BY_TIER_SQL, True),
    (star.star_monthly_revenue, star.STAR_MONTHLY_REVENUE_SQL, True),
    (star.star_top_products, star.STAR_TOP_PRODUCTS_SQL, True),
    (star.average_order_value, star.AVERAGE_ORDER_VALUE_SQL, False),
    (star.star_big_spenders, star.STAR_BIG_SPENDERS_SQL, True),
    (star.build_date_dimension_job, star.BUILD_DATE_DIMENSION_SQL, False),
    (star.customer_scd2, star.CUSTOMER_SCD2_SQL, False),
    (star.scd2_history, star.SCD2_HISTORY_SQL, True),
    (star.revenue_by_version, star.REVENUE_BY_VERSION_SQL, False),
    (star.revenue_point_in_time, star.REVENUE_POINT_IN_TIME_SQL, False),
    (star.scd1_overwrite_job, star.SCD1_OVERWRITE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    d = request.getfixturevalue(folder)
    df = job(spark, d)
    if job is star.customer_scd2:
        df = df.drop("customer_key")
    assert_same(df, sql, d, ordered=ordered)


@pytest.mark.parametrize("job", [star.star_big_spenders, star.revenue_by_tier, star.average_order_value])
def test_lines_are_not_sorted_in_few_large_tasks(spark, sf001, capsys, job):
    """A best seller's lines stream past the catalog; the others keep all shuffle partitions."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, sf001).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [isbn" in plan and "SortMergeJoin [isbn" not in plan and "REPARTITION_BY_NUM" in plan


def test_keys_last_over_rebuilds(spark, odd, tmp_path):
    catalog, bridge, authors = (read_table(spark, odd, t) for t in ("book_catalog", "book_authors", "authors"))
    build = lambda books: {r.isbn: r for r in W.product_dimension(books, bridge, authors, str(tmp_path / "keys")).collect()}
    before = build(catalog.where("book_id % 3 <> 0"))
    after = build(catalog)
    assert len(after) > len(before) and len({r.product_key for r in after.values()}) == len(after)
    assert all(after[i].product_key == r.product_key for i, r in before.items())
    assert min(after[i].product_key for i in after.keys() - before.keys()) > max(r.product_key for r in before.values())
    first = {r.isbn: r for r in reversed(catalog.orderBy("book_id").collect())}
    names = {a.author_id: a.name for a in authors.collect()}
    writers = defaultdict(set)
    for b in bridge.collect():
        writers[b.isbn] |= {names[b.author_id]} if b.author_id in names else set()
    assert {i: tuple(r)[2:] for i, r in after.items()} == {
        i: (b.book_id, b.title, min(writers[i], default=None), b.genre, b.price) for i, b in first.items()}


def test_star_schema_has_only_known_keys(spark, odd):
    fact = star.star_schema_build(spark, odd).collect()
    root = max(glob.glob(f"{storage_root(spark)}/tablewise/star-*"), key=os.path.getmtime)
    read = lambda name: spark.read.parquet(f"{root}/{name}").collect()
    assert {(r.key, r.unknown) for r in read("fact_key_check")} == {(k, 0) for k in ("product_key", "customer_key", "date_key")}
    isbns, customers = ({r[k]: r[v] for r in read(t)} for t, k, v in (
        ("dim_product", "isbn", "product_key"), ("dim_customer", "customer_id", "customer_key")))
    orders = {o.order_id: o for o in read_table(spark, odd, "book_orders").withColumn("day", F.date_format("ordered_at", "yyyyMMdd")).collect()}
    lines = {r.line_id: r for r in read_table(spark, odd, "order_lines").collect()}
    expected = {(i, r.order_id, (o := orders[r.order_id]).customer_id, r.isbn, int(o.day), r.quantity, r.price_at_order,
                 None if r.price_at_order is None else r.quantity * r.price_at_order, isbns[r.isbn], customers.get(o.customer_id))
                for i, r in lines.items() if r.order_id in orders and r.isbn in isbns}
    assert len(fact) == len(expected) and set(map(tuple, fact)) == expected
    assert {r.line_id for r in read("quarantine_lines")} == lines.keys() - {r.line_id for r in fact}


def made_up(spark):
    day = lambda m, d=1: dt.date(2024, m, d)
    customers = spark.createDataFrame([(1, "Gold", day(1)), (2, None, day(1)), (3, "Gold", day(1))],
                                      "customer_id bigint, loyalty_tier string, registration_date date")
    rows = [(1, 1, "Silver", day(3)), (2, 1, "Silver", day(4)), (3, 1, "Gold", day(1)), (4, 1, "Bronze", day(1)), (5, 2, "Gold", day(2)),
            (6, 1, "Silver", day(2)), (7, 1, "Bronze", day(5)), (8, 1, "Gold", day(6)), (9, 9, "Gold", day(6)), (10, 2, None, day(7))]
    changes = spark.createDataFrame(rows, "change_id bigint, customer_id bigint, loyalty_tier string, changed_on date")
    return customers, changes


def test_versions_are_merged_without_moving_keys(spark):
    customers, changes = made_up(spark)
    versions, rejected = W.scd2_versions(W.first_versions(customers), changes.where("change_id < 6"))
    assert [r.change_id for r in rejected.collect()] == [4]  # a change to the tier a customer has is no rejection
    stored = versions.withColumn("customer_key", F.col("customer_id") * 10 + F.col("customer_version"))
    merged, rejected = W.merge_versions(stored, changes.where("change_id >= 6"))
    got = {(r.customer_id, r.customer_version): (r.loyalty_tier, r.effective_date.month, r.expiry_date and str(r.expiry_date), r.state, r.customer_key)
           for r in merged.collect()}
    assert got == {(1, 1): ("Gold", 1, "2024-02-29", "kept", 11), (1, 2): ("Silver", 3, "2024-04-30", "closed", 12),
                   (1, 3): ("Bronze", 5, "2024-05-31", "opened", 32), (1, 4): ("Gold", 6, None, "opened", 33),
                   (2, 1): (None, 1, "2024-01-31", "kept", 21), (2, 2): ("Gold", 2, None, "kept", 22), (3, 1): ("Gold", 1, None, "kept", 31)}
    assert rejected.count() == 0
    again, _ = W.merge_versions(merged.drop("state"), changes.where("change_id >= 6"))
    assert {tuple(r)[:-1] for r in again.collect()} == {tuple(r)[:-1] for r in merged.collect()}
    assert {r.state for r in again.collect()} == {"kept"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_warehouse(spark, request, folder):
    """Against the same steps taken one by one in plain Python."""
    d, cut = request.getfixturevalue(folder), stored_sales.LOADED_UNTIL
    read = lambda t, *more: read_table(spark, d, t).select("*", *more).collect()
    versions = {r.customer_id: [[r.loyalty_tier, r.registration_date, None, "kept"]] for r in read("shoppers")}
    fact, day = {}, F.to_date("ordered_at").alias("day")
    isbns = {r.isbn for r in read("book_catalog")}
    lines = {r.line_id: r for r in read("order_lines") if r.isbn in isbns}
    for state, part in (("kept", "<"), ("opened", ">=")):
        best = {}
        for r in read_table(spark, d, "tier_changes").where(f"recorded_at {part} timestamp'{cut:%Y-%m-%d} 00:00:00Z'").collect():
            if r.loyalty_tier is not None and r.customer_id in versions:
                key = (r.customer_id, r.changed_on)
                best[key] = max(best.get(key, (0, "")), (r.change_id, r.loyalty_tier))
        for (customer, on), (_, tier) in sorted(best.items()):
            now = versions[customer][-1]
            if tier != now[0] and on > now[1]:
                now[2] = on - dt.timedelta(1)
                now[3] = "closed" if state == "opened" and now[3] == "kept" else now[3]
                versions[customer].append([tier, on, None, state])
        orders = {o.order_id: o for o in read_table(spark, d, "book_orders").where(
            f"ingested_at {part} timestamp'{cut:%Y-%m-%d} 00:00:00Z'").select("*", day).collect()}
        for i, r in lines.items():
            if (o := orders.get(r.order_id)) and o.customer_id in versions:
                for n, v in enumerate(versions[o.customer_id], 1):
                    if v[1] <= o.day and (v[2] is None or o.day <= v[2]):
                        fact.setdefault((o.customer_id, n), []).append(None if r.price_at_order is None else r.quantity * r.price_at_order)
    expected = {}
    for customer, some in versions.items():
        for n, v in enumerate(some, 1):
            sales = fact.get((customer, n), [])
            known = [x for x in sales if x is not None]
            expected[customer, n] = (*v, len(sales), sum(known) if known else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stored_sales.refresh_sales_warehouse(spark, d).collect()}
    assert got == expected and {v[3] for v in got.values()} == {"kept", "closed", "opened"}
