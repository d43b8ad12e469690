"""Grant audit, review compliance and order totals against DuckDB; linking and
arithmetic on small tables made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sql_compare import assert_same
from tablewise.functions.columns import email_syntax_ok
from tablewise.operators.experiments import pooled_ttest, welch_ttest
from tablewise.operators.graph import connected_components
from tablewise.plans import governance

GRANTS_SQL = """
SELECT * FROM (SELECT grant_id, grantee, asset, granted_on, expires_on,
  coalesce(trim(justification) = '', true) AS no_justification, coalesce(trim(approved_by) = '', true) AS no_approval,
  coalesce(expires_on - granted_on > 90, true) AS too_long
  FROM access_grants WHERE lower(trim(classification)) = 'restricted')
WHERE no_justification OR no_approval OR too_long"""

REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM access_reviews WHERE due_on < DATE '2025-01-01' AND grant_id IN (
  SELECT grant_id FROM access_grants WHERE lower(trim(classification)) IN ('confidential', 'restricted'))),
g AS (SELECT year(due_on) || '-Q' || quarter(due_on) AS quarter, grant_id,
  bool_and(coalesce(reviewed_on <= due_on, false)) AS met FROM r GROUP BY ALL)
SELECT quarter, count(*) AS due, count(*) FILTER (met) AS met, 100.0 * count(*) FILTER (met) / count(*) AS pct,
  bool_and(met) AS meets_target FROM g GROUP BY quarter"""

TOTALS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, coalesce(sum(quantity * price_at_order), 0) AS total
  FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) GROUP BY order_id)
SELECT order_id, total_amount, coalesce(n, 0) AS line_count, coalesce(total, 0) AS line_total,
  total_amount - coalesce(total, 0) AS difference
FROM book_orders LEFT JOIN l USING (order_id) WHERE total_amount IS DISTINCT FROM coalesce(total, 0)"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (governance.audit_access_grants, GRANTS_SQL), (governance.compliance_rate_reviews, REVIEWS_SQL),
    (governance.reconcile_order_totals, TOTALS_SQL)])
def test_against_sql(spark, tables, job, sql):
    assert_same(job(spark, data_dir(tables)), sql, data_dir(tables))


def test_long_chain_and_star_are_one_group_each(spark):
    chain = [(i, i + 1) for i in range(1, 150)]
    star = [(1000, i) for i in range(1001, 1100)]
    pairs = spark.createDataFrame(chain + star + [(5, 5), (None, 7)], "a bigint, b bigint")
    groups = {r.component: r.n for r in connected_components(pairs, "a", "b").groupBy("component")
              .agg(F.count("*").alias("n")).collect()}
    assert groups == {1: 150, 1000: 100}


def test_constant_metric_gives_no_statistic(spark):
    stats = spark.createDataFrame([(5, 2.0, 0.0, 5, 2.0, 0.0)],
                                  "n_a long, mean_a double, v_a double, n_b long, mean_b double, v_b double")
    assert pooled_ttest(stats).head().t is None
    assert welch_ttest(stats).head().t is None


def test_emails_with_white_space_fail(spark):
    rows = spark.createDataFrame([("a@b.c",), ("a@b.c\n",), ("a b@b.c",)], "e string")
    assert [r[0] for r in rows.select(email_syntax_ok("e")).collect()] == [True, False, False]
