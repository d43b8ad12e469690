"""Bulk mutations as new snapshots.

Parquet tables cannot be updated in place, so every mutation returns the
whole new table; callers write it to a fresh folder. Counts are taken with
``DataFrame.observe`` during that write, so reporting costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _true(p: Column) -> Column:
    """A predicate that is NULL counts as not matching."""
    return F.coalesce(p, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column],
                 flag: str = "changed") -> DataFrame:
    """Apply ``assignments`` to every matching row; ``flag`` marks them."""
    hit = _true(predicate)
    out = df.withColumn(flag, hit)
    return out.withColumns({c: F.when(F.col(flag), e).otherwise(F.col(c))
                            for c, e in assignments.items()})


def first_match_key(df: DataFrame, predicate: Column, id_col: str) -> DataFrame:
    """One-row frame holding the smallest ``id_col`` among matching rows (or
    no row). It is a global minimum, so it always fits a broadcast."""
    return (df.where(_true(predicate)).agg(F.min(id_col).alias(id_col))
              .where(F.col(id_col).isNotNull()))


def update_first(df: DataFrame, predicate: Column, id_col: str,
                 assignments: Mapping[str, Column], flag: str = "updated") -> DataFrame:
    """Apply ``assignments`` only to the matching row with the smallest id."""
    target = first_match_key(df, predicate, id_col).withColumn(flag, F.lit(True))
    out = df.join(F.broadcast(target), id_col, "left")
    out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.withColumns({c: F.when(F.col(flag), e).otherwise(F.col(c))
                            for c, e in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop matching rows; rows whose predicate is NULL stay."""
    return df.where(~_true(predicate))


def delete_first(df: DataFrame, predicate: Column, id_col: str) -> DataFrame:
    """Drop only the matching row with the smallest id."""
    target = first_match_key(df, predicate, id_col)
    return df.join(F.broadcast(target), id_col, "left_anti")


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str], change: str = "change") -> DataFrame:
    """INSERT OR REPLACE: rows of ``new`` replace stored rows with their key whole,
    NULLs included; the others are kept. ``change`` tells what became of each row:
    replaced, inserted or kept.

    Both sides are unique on ``keys``, and NULL keys are equal. One aggregate over
    both sides decides, so each side is shuffled once and no key can pile up.
    """
    both = old.withColumn("_new", F.lit(0)).unionByName(new.select(*old.columns).withColumn("_new", F.lit(1)))
    others = [c for c in old.columns if c not in keys]
    merged = both.groupBy(*keys).agg(
        F.max_by(F.struct(F.lit(0), *others), "_new").alias("_row"), F.min("_new").alias("_min"), F.max("_new").alias("_max"))
    fate = F.when(F.col("_max") == 0, "kept").when(F.col("_min") == 1, "inserted").otherwise("replaced")
    return merged.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in old.columns], fate.alias(change))


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add declared defaults for columns the source omits; a column that is
    present keeps its values, explicit NULLs included."""
    missing = {c: e for c, e in defaults.items() if c not in df.columns}
    return df.withColumns(missing)


def delete_restrict(parents: DataFrame, requests: DataFrame, children: DataFrame,
                    key: str, child_item: str) -> DataFrame:
    """Decide deletion requests under a restrict rule: a parent that still has
    children is 'blocked', else 'allowed'. ``linked`` counts distinct
    ``child_item`` values referring to it."""
    links = (children.select(key, child_item).distinct()
                     .join(requests.select(key), key, "left_semi")
                     .groupBy(key).agg(F.count(child_item).alias("linked")))
    out = requests.select(key).join(links, key, "left")
    out = out.withColumn("linked", F.coalesce("linked", F.lit(0)).cast("bigint"))
    return out.withColumn("decision", F.when(F.col("linked") > 0, "blocked")
                                       .otherwise("allowed"))


def cascade_delete(parent: DataFrame, doomed_parent_keys: DataFrame, key: str,
                   child: DataFrame, child_fk: str) -> tuple[DataFrame, DataFrame]:
    """Delete parents and, through ``child_fk``, their children.

    Returns (parent after, child after). Children whose key is NULL or names
    an unknown parent are untouched."""
    keys = doomed_parent_keys.select(F.col(key)).distinct()
    parent_after = parent.join(keys, key, "left_anti")
    child_after = child.join(keys.withColumnRenamed(key, child_fk), child_fk, "left_anti")
    return parent_after, child_after


def remap_keys(df: DataFrame, column: str, mapping: DataFrame, old: str, new: str,
               keep_as: str | None = None) -> DataFrame:
    """Rewrite ``column`` through a key map (old -> new); unmapped or NULL
    values stay as they are. ``keep_as`` keeps the original value."""
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    out = df.join(m, df[column] == m["_old"], "left")
    if keep_as:
        out = out.withColumn(keep_as, F.col(column))
    return out.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def observed_write(df: DataFrame, path: str, columns: Sequence[str] | None = None, **metrics: Column) -> tuple[DataFrame, dict]:
    """Write ``df``, or these ``columns`` of it, as Parquet at ``path`` while observing
    ``metrics`` (aggregate expressions); return the re-read table and the metric values."""
    obs = Observation("mutation")
    written = df.observe(obs, *[e.alias(n) for n, e in metrics.items()]).select(*(columns or df.columns))
    written.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(written.schema).parquet(path), obs.get
