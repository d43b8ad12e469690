"""Global order without a single partition.

Spark ranks and running sums over a whole table (a window with no
``partitionBy``) pull every row into one task. Here the rows are sorted over the
cluster instead: ``repartitionByRange`` deals them into ranges whose number follows
the data, the window runs inside each range in parallel, and the totals of the
earlier ranges, one row each, are added.

Values are counted before they are ordered, so one value that fills a third of
the table becomes a single row. No bounds, values or totals reach the driver, and
every size takes the same path.

Used for exact interpolated quantiles, running sums (ROC curves, Q-Q ranks),
category codes, version ranks and surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import checkpoint


def cumulative(df: DataFrame, order: str | Sequence[str], measures: Sequence[str], by: Sequence[str] = (),
               descending: bool = False) -> DataFrame:
    """Running sums of ``measures`` in ``order`` within each ``by`` group.

    ``order`` is unique within a group (aggregate ties first). Adds ``cum_<m>``,
    inclusive of the current row, and the group's ``total_<m>`` for each measure.
    A NULL is a group of its own. The ranges are stored before they are read
    twice, as their limits come from a sample.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = [F.desc(c) if descending else F.asc(c) for c in order]
    d = df.withColumn("_group", F.struct(F.lit(0), *by))  # structs are equal where their NULLs are
    d = checkpoint(d.repartitionByRange("_group", *keys).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_group", "_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"_in_{m}": F.sum(m).over(inside) for m in measures})
    totals = d.groupBy("_group", "_range").agg(*[F.sum(m).alias(f"_sum_{m}") for m in measures])
    group = Window.partitionBy("_group")
    totals = totals.select("_group", "_range", *[x for m in measures for x in (
        (F.sum(f"_sum_{m}").over(group.orderBy("_range")) - F.col(f"_sum_{m}")).alias(f"_before_{m}"),
        F.sum(f"_sum_{m}").over(group).alias(f"total_{m}"))])
    out = d.join(totals, ["_group", "_range"])
    return out.select(*df.columns, *[(F.col(f"_before_{m}") + F.col(f"_in_{m}")).alias(f"cum_{m}") for m in measures],
                      *[f"total_{m}" for m in measures])


def row_numbers(df: DataFrame, order: Sequence[str], name: str, by: Sequence[str] = (), descending: bool = False,
                start: int = 1) -> DataFrame:
    """Number the rows of each ``by`` group from ``start`` in ``order``, which must be
    unique within a group. The numbers depend only on the rows, so a rerun gives
    the same ones, and a group that holds most rows is numbered by many tasks."""
    numbered = cumulative(df.withColumn("_one", F.lit(1)), order, ["_one"], by, descending)
    return numbered.withColumn(name, F.col("cum__one") + (start - 1)).drop("_one", "cum__one", "total__one")


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct present values of ``value`` per group with their counts and
    rank span: ``rank_lo`` values precede it, ``rank_hi = rank_lo + count``.

    Columns: by..., ``value`` (double), ``count``, ``rank_lo``, ``rank_hi``, and
    ``n``, the present values of the group.
    """
    x = F.col(value).cast("double")
    base = df.select(*by, x.alias("value")).filter(F.col("value").isNotNull()
                                                   & ~F.isnan("value"))
    vc = base.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = cumulative(vc, "value", ["count"], by=by)
    return ranked.select(*by, "value", "count", (F.col("cum_count") - F.col("count")).alias("rank_lo"),
                         F.col("cum_count").alias("rank_hi"), F.col("total_count").alias("n"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n-1)p of the
    sorted present values (NaN and NULL skipped), the pandas default.

    Returns by..., ``p``, ``quantile``, ``n``; a group with no present value
    is absent. Only the value rows that hold a wanted rank leave the ranking
    step, at most two per quantile.
    """
    place = lambda p: (F.col("n") - 1) * p
    targets = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p: F.struct(
        p.alias("p"), F.floor(place(p)).alias("r_lo"), F.ceil(place(p)).alias("r_hi"),
        (place(p) - F.floor(place(p))).alias("frac")))

    def holds(r: Column) -> Column:
        return (r >= F.col("rank_lo")) & (r < F.col("rank_hi"))

    picks = value_ranks(df, value, by).select(
        *by, "value", "n", "rank_lo", "rank_hi",
        F.inline(F.filter(targets, lambda t: holds(t["r_lo"]) | holds(t["r_hi"]))))
    out = picks.groupBy(*by, "p").agg(
        F.first("n").alias("n"), F.first("frac").alias("frac"),
        F.max(F.when(holds(F.col("r_lo")), F.col("value"))).alias("v_lo"),
        F.max(F.when(holds(F.col("r_hi")), F.col("value"))).alias("v_hi"))
    return out.select(*by, "p",
                      (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
                      .alias("quantile"), "n")


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Stack numeric columns into (by..., column_name, value double)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*by, F.inline(pairs))


def quantile_columns(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several numeric columns in one ranking pass: the
    columns are stacked into long form and ranked per (column_name, by...)."""
    return exact_quantiles(long_values(df, columns, by), "value", probs, by=["column_name", *by])
