"""Declared keys, checks and references, validated in bulk.

The keys that break a uniqueness or reference rule are found first, for all rules,
and stored: on mostly clean data they are few. One scan of each table then tests
its rows against every rule at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: Column, distinct_on: str | None = None) -> DataFrame:
    """Non-null keys held more than once: by more than one ``distinct_on`` value
    when given, else by more than one physical row."""
    n = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    return df.where(key.isNotNull()).groupBy(key.cast("string").alias("key")).agg(n.alias("_n")).where("_n > 1").select("key")


def missing_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Different non-null keys of ``child`` that have no parent."""
    keys = child.select(F.col(fk).alias("key")).where(F.col("key").isNotNull()).distinct()
    return keys.join(parent.select(F.col(pk).alias("key")), "key", "left_anti").select(F.col("key").cast("string"))


def check_table(df: DataFrame, table: str, row_id: str, checks: Mapping[str, str],
                keys: Mapping[str, str], broken: DataFrame) -> DataFrame:
    """Violations ``(table_name, rule, row_id)`` of all rules of a table in one scan.

    Expressions are SQL. ``checks`` are conditions by rule; one that is NULL passes.
    ``keys`` are keys by rule, looked up in ``broken``, a stored table ``(table_name, rule, key)``.
    A row id is reported once per rule.
    """
    failed = [F.when(~F.expr(condition), F.lit(rule)) for rule, condition in checks.items()]
    rows = df
    for i, (rule, key) in enumerate(keys.items()):
        bad = broken.where((F.col("table_name") == table) & (F.col("rule") == rule)).select(F.col("key").alias(f"_bad{i}"))
        rows = rows.join(bad, F.expr(key).cast("string") == bad[f"_bad{i}"], "left")
        failed.append(F.when(F.col(f"_bad{i}").isNotNull(), F.lit(rule)))
    rules = F.array_compact(F.array(*failed))
    found = rows.select(F.expr(row_id).cast("string").alias("row_id"), F.explode(rules).alias("rule"))
    return found.select(F.lit(table).alias("table_name"), "rule", "row_id").distinct()


def union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
