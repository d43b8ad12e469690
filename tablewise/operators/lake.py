"""Reports on an object-store inventory with one row per object version.

The newest entry of a key is the version with the greatest last_modified,
ties to the greater version_id. It is found with an aggregate (``max_by``),
which combines map-side, so a key with very many versions is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ordering import row_numbers

NEWEST = ["version_id", "size", "last_modified", "is_delete_marker", "metadata"]


def newest_versions(objects: DataFrame) -> DataFrame:
    """One row per key: the attributes of its newest entry."""
    pick = F.max_by(F.struct(*NEWEST), F.struct("last_modified", "version_id"))
    return objects.groupBy("key").agg(pick.alias("n")).select("key", "n.*")


def visible_objects(objects: DataFrame) -> DataFrame:
    """Keys whose newest entry is not a delete marker, with that entry."""
    return newest_versions(objects).where(~F.col("is_delete_marker"))


def resolve_versions(objects: DataFrame) -> DataFrame:
    """version_rank (1 = newest), status and key_hidden for every version."""
    ranked = row_numbers(objects.select("version_id", "key", "last_modified", "is_delete_marker"),
                         ["last_modified", "version_id"], "version_rank", by=["key"], descending=True)
    hidden = (newest_versions(objects).select("key", F.col("is_delete_marker").alias("key_hidden")))
    status = (F.when(F.col("is_delete_marker"), "delete_marker")
               .when(F.col("version_rank") == 1, "current").otherwise("noncurrent"))
    return (ranked.join(hidden, "key")
                  .select("version_id", "key", F.col("version_rank").cast("int"), status.alias("status"),
                          "key_hidden"))


def top_prefix(key: str = "key"):
    """Key up to and including its first '/', or the whole key."""
    k = F.col(key)
    return (F.when(F.instr(k, "/") > 0, F.concat(F.substring_index(k, "/", 1), F.lit("/")))
             .otherwise(k))


def storage_by_prefix(objects: DataFrame) -> DataFrame:
    """Visible objects and bytes, bytes of old versions, hidden keys and
    delete markers per top-level prefix."""
    newest = newest_versions(objects).select("key", F.col("size").alias("_ns"),
                                              F.col("is_delete_marker").alias("_nm"))
    per_key = (objects.groupBy("key").agg(
        F.sum(F.when(~F.col("is_delete_marker"), F.col("size")).otherwise(0)).alias("_bytes"),
        F.count_if("is_delete_marker").alias("_markers")))
    j = per_key.join(newest, "key")
    vis_bytes = F.when(~F.col("_nm"), F.col("_ns")).otherwise(0)
    return (j.groupBy(top_prefix("key").alias("prefix")).agg(
        F.count_if(~F.col("_nm")).alias("visible_objects"),
        F.sum(vis_bytes).cast("bigint").alias("visible_bytes"),
        F.sum(F.col("_bytes") - vis_bytes).cast("bigint").alias("noncurrent_bytes"),
        F.count_if("_nm").alias("hidden_keys"),
        F.sum("_markers").cast("bigint").alias("delete_markers")))
