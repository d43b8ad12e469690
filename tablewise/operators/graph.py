"""Connected components of an edge table of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewise.session import checkpoint


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).head())


def _join_least(edges: DataFrame, least: DataFrame, key: str) -> DataFrame:
    """Attach the least neighbour of ``key``. The rebalance gives the join an
    exchange of its own on both sides, so Spark can split a node that holds a
    large share of the edges."""
    return edges.join(least.hint("rebalance"), key)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, where ``component``
    is the smallest node that can be reached.

    Alternates two star steps until the edges no longer change: each node
    first hands its larger neighbours to its least neighbour, then links its
    smaller neighbours to the least of them. A chain of n nodes needs about
    log n rounds. The number of edges never grows, and only a count and a
    checksum reach the driver. Null ends and self links are left out.
    """
    e = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
              .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
              .where("hi != lo"))
    e = checkpoint(e.distinct())
    before = _summary(e)
    while before[0]:
        around = (e.select(F.col("lo").alias("node"), F.lit(None).cast(e.schema["lo"].dataType).alias("other"))
                   .union(e.select("hi", "lo")))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        e = (_join_least(e.withColumnRenamed("lo", "node"), least, "node")
             .select("hi", F.col("least").alias("lo")).distinct())
        e = checkpoint(e)
        least = e.groupBy("hi").agg(F.min("lo").alias("least"))
        linked = _join_least(e, least, "hi")
        e = checkpoint(linked.select(F.explode(F.array(
            F.struct(F.col("hi").alias("hi"), F.col("least").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("_e"))
            .select("_e.hi", "_e.lo").where("hi != lo").distinct())
        after = _summary(e)
        if after == before:
            break
        before = after
    return (e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
             .union(e.select("lo", "lo").distinct()))
