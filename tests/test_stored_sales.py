"""The sales fact stored by month: loads, reruns and pruned reads."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_same
from tablewise.plans import star, stored_sales as s
from tablewise.sources.partitioned import add_rows, write_partitions
from tablewise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(s.sales_fact_incremental_load(spark, d), s.SALES_FACT_INCREMENTAL_LOAD_SQL, d)
    assert_same(s.revenue_by_category_partitioned(spark, d), s.REVENUE_BY_CATEGORY_PARTITIONED_SQL, d, ordered=True)


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}


def test_load_touches_only_its_months_and_a_rerun_nothing(spark, odd, tmp_path):
    path, late = str(tmp_path / "fact"), F.col("ingested_at") >= F.lit(s.LOADED_UNTIL)
    write_partitions(s.monthly_sales_lines(spark, odd, ~late), path, "order_month")
    before = files(path)
    arrivals = s.monthly_sales_lines(spark, odd, late)
    grown = {r.order_month for r in s.month_growth(add_rows(arrivals, path, "line_id", "order_month")).collect()}
    after = files(path)
    other = {f for f in before if f.split("order_month=")[1][:7] not in grown}
    assert grown and other and {f: before[f] for f in other} == {f: t for f, t in after.items() if f in other}
    assert not {f for f in before if f not in other} & after.keys()
    once = s.monthly_sales_lines(spark, odd)
    stored = spark.read.schema(once.schema).parquet(path)
    assert sorted(stored.collect(), key=str) == sorted(once.collect(), key=str)
    assert add_rows(arrivals, path, "line_id", "order_month").count() == 0
    assert files(path) == after


def test_report_opens_no_other_year(spark, odd, tmp_path):
    path, fact = str(tmp_path / "fact"), s.monthly_sales_lines(spark, odd)
    write_partitions(fact, path, "order_month")
    catalog = read_table(spark, odd, "book_catalog")
    stored = spark.read.schema(fact.schema).parquet(path)
    years = [s.category_revenue(stored, catalog, y) for y in range(2021, 2025)]
    total = {}
    for row in (r for df in years for r in df.collect() if r.revenue is not None):
        total[row.genre] = total.get(row.genre, 0) + row.revenue
    assert total == {r.genre: r.revenue for r in star.revenue_by_category(spark, odd).collect() if r.revenue is not None}
    for name in glob.glob(f"{path}/order_month=2023-*/*.parquet"):
        with open(name, "wb") as f:
            f.write(b"made unreadable for the test")
    assert s.category_revenue(stored, catalog, 2024).count() > 0
    with pytest.raises(Exception):
        s.category_revenue(stored, catalog, 2023).collect()
