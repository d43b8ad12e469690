"""Object-store inventory reports: version states, listings, lifecycle
decisions and storage per prefix. They never move or delete an object."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import utc_date
from tablewise.operators import lake as L
from tablewise.sources.tables import read_table


def resolve_object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, noncurrent or delete marker for every version."""
    return L.resolve_versions(read_table(spark, data_dir, "lake_objects"))


RESOLVE_OBJECT_VERSIONS_SQL = """
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY key ORDER BY last_modified DESC,
           version_id DESC) AS INTEGER) AS version_rank FROM lake_objects),
h AS (SELECT key, is_delete_marker AS key_hidden FROM r WHERE version_rank = 1)
SELECT version_id, key, version_rank,
       CASE WHEN is_delete_marker THEN 'delete_marker' WHEN version_rank = 1 THEN 'current'
            ELSE 'noncurrent' END AS status, key_hidden
FROM r JOIN h USING (key)
"""


def object_inventory(spark: SparkSession, data_dir: str, prefix: str = "reports/") -> DataFrame:
    """Visible objects under ``prefix`` with size and time, and their count.
    The prefix test reaches the Parquet scan as a pushed filter."""
    objs = read_table(spark, data_dir, "lake_objects").where(F.col("key").startswith(prefix))
    vis = L.visible_objects(objs).select("key", "version_id", "size", "last_modified")
    # a single global count: one row, a proven broadcast bound
    count = F.broadcast(vis.agg(F.count(F.lit(1)).alias("object_count")))
    return vis.join(count, how="inner", on=F.lit(True))


NEWEST_SQL = """
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY last_modified DESC,
        version_id DESC) AS rn FROM lake_objects) WHERE rn = 1 AND NOT is_delete_marker)"""

OBJECT_INVENTORY_SQL = "WITH" + NEWEST_SQL + """
SELECT key, version_id, size, last_modified, COUNT(*) OVER ()::BIGINT AS object_count
FROM n WHERE starts_with(key, 'reports/')
"""


def lifecycle_plan(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                   prefix: str = "archive/") -> DataFrame:
    """Objects under ``prefix`` a lifecycle rule moves to STANDARD_IA (30
    days), GLACIER (90) or expires (365), as of ``as_of``."""
    objs = read_table(spark, data_dir, "lake_objects").where(F.col("key").startswith(prefix))
    vis = L.visible_objects(objs)
    age = F.datediff(F.lit(as_of), utc_date("last_modified"))
    action = (F.when(F.col("age_days") >= 365, "expire").when(F.col("age_days") >= 90, "GLACIER")
               .when(F.col("age_days") >= 30, "STANDARD_IA"))
    out = vis.select("key", "version_id", age.cast("int").alias("age_days"))
    return out.withColumn("action", action).where(F.col("action").isNotNull())


LIFECYCLE_PLAN_SQL = "WITH" + NEWEST_SQL + """,
a AS (SELECT key, version_id, CAST(DATE '2025-01-01' - CAST(last_modified AS DATE) AS INTEGER) AS age_days
      FROM n WHERE starts_with(key, 'archive/'))
SELECT key, version_id, age_days, CASE WHEN age_days >= 365 THEN 'expire' WHEN age_days >= 90
       THEN 'GLACIER' ELSE 'STANDARD_IA' END AS action FROM a WHERE age_days >= 30
"""


def lake_storage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible and old-version bytes, hidden keys and markers per prefix."""
    return L.storage_by_prefix(read_table(spark, data_dir, "lake_objects"))


LAKE_STORAGE_BY_PREFIX_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY last_modified DESC,
           version_id DESC) AS rn FROM lake_objects),
k AS (SELECT key, CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) || '/' ELSE key END AS prefix,
             bool_or(rn = 1 AND is_delete_marker) AS hidden,
             SUM(CASE WHEN rn = 1 AND NOT is_delete_marker THEN size ELSE 0 END) AS vis_bytes,
             SUM(CASE WHEN NOT is_delete_marker THEN size ELSE 0 END) AS all_bytes,
             COUNT(*) FILTER (WHERE is_delete_marker) AS markers FROM r GROUP BY key)
SELECT prefix, COUNT(*) FILTER (WHERE NOT hidden)::BIGINT AS visible_objects,
       SUM(vis_bytes)::BIGINT AS visible_bytes, SUM(all_bytes - vis_bytes)::BIGINT AS noncurrent_bytes,
       COUNT(*) FILTER (WHERE hidden)::BIGINT AS hidden_keys, SUM(markers)::BIGINT AS delete_markers
FROM k GROUP BY prefix
"""
