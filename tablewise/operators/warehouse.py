"""Dimensional modelling: sales fact, dimensions, slowly changing dimensions.

The sales fact has order-line grain: one row per distinct line whose order and
book exist. Reports aggregate the fact *before* joining dimensions whenever
the grouping key allows it, so the heaviest products and customers are
combined map-side instead of landing whole in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewise.functions.columns import date_key, month_name, utc_date, weekday_name
from tablewise.operators.ordering import row_numbers
from tablewise.session import checkpoint
from tablewise.sources.files import read_table_or_empty


def first_entry_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``cols`` of the row with the smallest ``order``."""
    picked = F.min_by(F.struct(F.col(order).alias(order), *[F.col(c) for c in cols]), order)
    return df.groupBy(key).agg(picked.alias("_first")).select(key, "_first.*")


def placed_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's customer and time, one row per line_id whose
    order exists, and revenue = quantity * price_at_order.

    Copies of a line share its order, so de-duplicating on (order_id, line_id)
    right after the order join reuses the join's partitioning instead of
    shuffling again. All shuffle partitions are kept: joined into few large
    ones, their lines would take gigabytes to sort in one task.
    """
    o = orders.select("order_id", "customer_id", "ordered_at")
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    f = (lines.select("line_id", "order_id", "isbn", "quantity", "price_at_order")
              .repartition(partitions, "order_id")
              .join(o, "order_id")
              .dropDuplicates(["order_id", "line_id"]))
    return f.withColumn("revenue", F.col("quantity") * F.col("price_at_order"))


def sales_lines(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """The placed lines whose isbn is in the catalog.

    The catalog's isbns are hashed and the lines stream past them, so a best
    seller's lines take no memory. As this comes first, rows stay partitioned by
    order, and what groups them by order shuffles nothing.
    """
    isbns = catalog.select("isbn").distinct().hint("shuffle_hash")
    return placed_lines(lines.join(isbns, "isbn", "left_semi"), orders)


def order_revenue(fact: DataFrame) -> DataFrame:
    """Fact rolled up to one row per order: customer, UTC order date, revenue."""
    return (fact.groupBy("order_id")
                .agg(F.first("customer_id").alias("customer_id"),
                     F.first("ordered_at").alias("ordered_at"),
                     F.sum("revenue").alias("revenue"),
                     F.sum("quantity").alias("quantity"))
                .withColumn("order_date", utc_date("ordered_at")))


def build_date_dimension(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar dimension: one row per distinct date."""
    d = dates.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), month_name("date").alias("month_name"),
        weekday_name("date").alias("day_of_week"))


def keep_keys(df: DataFrame, natural_key: Sequence[str], name: str, registry: str) -> DataFrame:
    """Surrogate keys for rows unique on ``natural_key``, lasting over rebuilds.

    ``registry`` is the folder of a table that only grows: natural keys found there
    keep their number, and new ones are added with larger numbers than any issued.
    So a key never moves, also when rows come or go. One job at a time may add keys.
    """
    spark, key = df.sparkSession, [df.schema[c] for c in natural_key]
    schema = StructType([*key, StructField(name, LongType())])
    issued = read_table_or_empty(spark, registry, schema)
    top = issued.agg(F.max(name)).first()[0] or 0
    fresh = df.select(*natural_key).join(issued, list(natural_key), "left_anti")
    row_numbers(fresh, natural_key, name, start=top + 1).write.mode("append").parquet(registry)
    return df.join(read_table_or_empty(spark, registry, schema), list(natural_key))


def product_dimension(catalog: DataFrame, bridge: DataFrame, authors: DataFrame, registry: str) -> DataFrame:
    """One row per isbn with the attributes of its smallest book_id and the
    code-point-smallest name among its known authors. Keys come from ``registry``."""
    first = first_entry_per_key(catalog, "isbn", "book_id", ["title", "genre", "price"])
    first = first.withColumnRenamed("book_id", "product_id")
    names = (bridge.select("isbn", "author_id").distinct()
                   .join(authors.select("author_id", "name"), "author_id")
                   .groupBy("isbn").agg(F.min("name").alias("author")))
    dim = first.join(names, "isbn", "left")
    dim = keep_keys(dim, ["isbn"], "product_key", registry)
    return dim.select("product_key", "isbn", "product_id", "title", "author", "genre", "price")


def customer_dimension(shoppers: DataFrame, registry: str) -> DataFrame:
    """One row per customer account with a surrogate key from ``registry``."""
    d = shoppers.select("customer_id", "name", "email", "loyalty_tier", "registration_date")
    return keep_keys(d, ["customer_id"], "customer_key", registry)


# --- slowly changing dimensions ---------------------------------------------

def clean_tier_changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers, non-null tier, one change per customer and day (the
    greatest change_id; replays of a change_id are copies)."""
    c = (changes.where(F.col("loyalty_tier").isNotNull())
                .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return (c.groupBy("customer_id", "changed_on")
             .agg(F.max_by(F.struct("change_id", "loyalty_tier"), "change_id").alias("c"))
             .select("customer_id", "changed_on", "c.change_id", "c.loyalty_tier"))


VERSION = ["customer_id", "customer_version", "loyalty_tier", "effective_date", "expiry_date", "is_current"]


def first_versions(customers: DataFrame) -> DataFrame:
    """Version 1 of every customer, current since registration."""
    return customers.select("customer_id", F.lit(1).alias("customer_version"), "loyalty_tier",
                            F.col("registration_date").alias("effective_date"))


def scd2_versions(current: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-2 history of ``loyalty_tier`` from the ``current`` versions on.

    Changes are applied in changed_on order; a change equal to the current tier
    is a no-op, another one dated on or before the current version's start is
    rejected, and any other closes the current version the day before and opens
    the next. One change per customer and day survives cleaning, so each window
    holds at most one row per calendar day of a customer, whatever the table size.

    Returns (versions, rejected changes); the versions begin with the current ones.
    """
    base = current.select("customer_id", F.col("customer_version").alias("_base"), F.col("loyalty_tier").alias("_tier"),
                          F.col("effective_date").alias("_since"))
    daily = clean_tier_changes(changes, current).join(base, "customer_id")
    late = F.col("changed_on") <= F.col("_since")
    rejected = daily.where(late & ~F.col("loyalty_tier").eqNullSafe(F.col("_tier")))
    seq = (base.select("customer_id", "_base", F.col("_since").alias("effective_date"), F.col("_tier").alias("loyalty_tier"))
               .unionByName(daily.where(~late).select("customer_id", "_base", F.col("changed_on").alias("effective_date"), "loyalty_tier")))
    w = Window.partitionBy("customer_id").orderBy("effective_date")
    seq = seq.withColumn("_prev", F.lag("loyalty_tier").over(w)) \
             .withColumn("_first", F.row_number().over(w) == 1)
    kept = seq.where(F.col("_first") | ~F.col("loyalty_tier").eqNullSafe(F.col("_prev")))
    versions = (kept
        .withColumn("customer_version", (F.col("_base") + F.row_number().over(w) - 1).cast("int"))
        .withColumn("_next", F.lead("effective_date").over(w))
        .withColumn("expiry_date", F.date_sub("_next", 1))
        .withColumn("is_current", F.col("_next").isNull()))
    return versions.select(*VERSION), rejected.select("change_id", "customer_id", "changed_on", "loyalty_tier")


def merge_versions(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply new changes to a stored versioned dimension, whose rows have the columns
    of ``scd2_versions`` and a ``customer_key``.

    Only the current versions of customers with a change are worked on. All other
    rows come through as they are, and closed versions never change. ``state`` tells
    what happened to each version: opened, closed or kept. New versions get larger
    keys than any issued. Returns (versions, rejected changes).
    """
    touched = stored.where("is_current").join(changes.select("customer_id").distinct(), "customer_id", "left_semi")
    applied, rejected = scd2_versions(touched, changes)
    old = touched.select("customer_id", "customer_version", "customer_key")
    applied = checkpoint(applied.join(old, ["customer_id", "customer_version"], "left"))
    known = applied.where(F.col("customer_key").isNotNull()).withColumn("state", F.when(F.col("is_current"), "kept").otherwise("closed"))
    top = stored.agg(F.max("customer_key")).first()[0] or 0
    fresh = applied.where(F.col("customer_key").isNull()).drop("customer_key")
    opened = row_numbers(fresh, ["customer_id", "customer_version"], "customer_key", start=top + 1).withColumn("state", F.lit("opened"))
    rest = stored.join(old.select("customer_key"), "customer_key", "left_anti").withColumn("state", F.lit("kept"))
    columns = ["customer_key", *VERSION, "state"]
    return rest.select(*columns).unionByName(known.select(*columns)).unionByName(opened.select(*columns)), rejected


def point_in_time(facts: DataFrame, versions: DataFrame, key: str, date_col: str, outer: bool = False) -> DataFrame:
    """Attach the version valid on each fact's date: effective <= date and
    (no expiry or date <= expiry). With ``outer``, facts without one stay.

    The range condition is solved once for each key and day. The facts then join
    on both, so the facts of one key are spread by their dates over the tasks.
    """
    days = facts.select(F.col(key).alias("_key"), F.col(date_col).alias("_day")).distinct()
    v = versions.withColumnRenamed(key, "_vkey")
    valid = days.join(v, (F.col("_key") == F.col("_vkey")) & (F.col("_day") >= F.col("effective_date"))
                      & (F.col("expiry_date").isNull() | (F.col("_day") <= F.col("expiry_date")))).drop("_vkey")
    same = (facts[key] == valid["_key"]) & (facts[date_col] == valid["_day"])
    return facts.join(valid, same, "left" if outer else "inner").drop("_key", "_day")


def scd1_overwrite(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite each customer's tier with its latest change (greatest
    changed_on, then change_id); history is lost, keys are kept."""
    latest = (changes.where(F.col("loyalty_tier").isNotNull())
                     .groupBy("customer_id")
                     .agg(F.max_by("loyalty_tier", F.struct("changed_on", "change_id"))
                          .alias("_new")))
    out = customers.join(latest, "customer_id", "left")
    return out.select("customer_id", "name",
                      F.coalesce("_new", "loyalty_tier").alias("loyalty_tier"),
                      F.col("_new").isNotNull().alias("changed"))
