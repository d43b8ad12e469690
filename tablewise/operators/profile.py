"""Table profiles, distributions, outliers and correlation.

Every statistic of several columns is computed in one aggregate pass (or
one ranking pass for quantiles, see ``ordering``). Plots are re-aimed as the
small tables behind them: histogram bins, density curves, box statistics,
Q-Q points and two-dimensional bin counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablewise.functions.columns import nan_to_null
from tablewise.functions.distributions import normal_ppf
from tablewise.operators.ordering import long_values, quantile_columns, value_ranks


def double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column."""
    return df.withColumns({c: nan_to_null(c) for c in double_columns(df)})


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn spaces and '/' into '_'.
    Two names that become equal are an error."""
    new = [c.lower().replace(" ", "_").replace("/", "_") for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"normalized column names collide: {new}")
    return df.toDF(*new)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, present values
    (neither NULL nor NaN), plus the table's row and column counts."""
    dbl = double_columns(df)
    present = [F.count_if(F.col(c).isNotNull() & ~F.isnan(c)) if c in dbl
               else F.count(F.col(c)) for c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[p.alias(f"_nn{i}") for i, p in enumerate(present)])
    meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_nn{i}").cast("bigint").alias("non_null"))
                     for i, f in enumerate(df.schema.fields)])
    return (agg.select(F.inline(meta), F.col("_rows").alias("row_count"))
               .withColumn("column_count", F.lit(len(df.columns))))


def columns_of_kind(df: DataFrame) -> dict[str, str]:
    """Each column's kind by its type: numeric, text or other."""
    kind = lambda t: "numeric" if isinstance(t, NumericType) else "text" if isinstance(t, StringType) else "other"
    return {f.name: kind(f.dataType) for f in df.schema.fields}


def profile_by_type(df: DataFrame) -> DataFrame:
    """One row per column, whatever the table: present values (neither NULL nor
    NaN) and their exact number of different values; mean, sample deviation and range
    of numeric columns; the most frequent value of text columns, ties to the smallest.

    Moments take one aggregate over the rows. Different values are counted where
    the rows lie, as (column, value) pairs of all columns at once, so a value that
    fills a column is one row in the shuffle.
    """
    kinds, dbl = columns_of_kind(df), double_columns(df)
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in kinds}
    value = {c: nan_to_null(q) if c in dbl else q for c, q in quoted.items()}
    number = {c: value[c].cast("double") if k == "numeric" else F.lit(None).cast("double") for c, k in kinds.items()}
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(kinds[c]).alias("kind"), F.count(value[c]).alias("present"),
                      F.avg(number[c]).alias("mean"), F.stddev_samp(number[c]).alias("std"),
                      F.min(number[c]).alias("min_value"), F.max(number[c]).alias("max_value")) for c in kinds]
    moments = (df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*cells).alias("cells"))
               .select("row_count", F.inline("cells")))
    same = lambda c: F.when(value[c] == 0, F.lit("0")).otherwise(value[c].cast("string")) if c in dbl else value[c].cast("string")
    pairs = [F.struct(F.lit(c).alias("column_name"), same(c).alias("value")) for c, k in kinds.items() if k != "other"]
    if not pairs:
        pairs = [F.struct(F.lit("").alias("column_name"), F.lit(None).cast("string").alias("value"))]
    counted = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    top = F.min(F.struct((-F.col("count")).alias("n"), "value"))
    values = counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"), top.alias("top"))
    text = lambda c: F.when(F.col("kind") == "text", c)
    return moments.join(values, "column_name", "left").select(
        "column_name", "kind", "row_count", "present",
        F.when(F.col("kind") != "other", F.coalesce("distinct_values", F.lit(0))).alias("distinct_values"),
        "mean", "std", "min_value", "max_value", text(F.col("top.value")).alias("top_value"), text(-F.col("top.n")).alias("top_count"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    dbl = double_columns(df)
    miss = [F.count_if(F.col(c).isNull() | F.isnan(c)) if c in dbl
            else F.count_if(F.col(c).isNull()) for c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[m.alias(f"_m{i}") for i, m in enumerate(miss)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_m{i}").cast("bigint").alias("missing"))
                      for i, c in enumerate(df.columns)])
    out = agg.select(F.inline(cells), "_rows")
    return out.select("column_name", "missing",
                      (100.0 * F.col("missing") / F.col("_rows")).alias("missing_pct"))


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample variance/deviation, min, max per column, long form."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def _names(columns: Sequence[str]) -> DataFrame:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                 "column_name string, _pos int")


def _wide_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float],
                    by: Sequence[str] = ()) -> DataFrame:
    q = quantile_columns(df, columns, list(probs.values()), by=by)
    aggs = [F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    return q.groupBy("column_name", *by).agg(*aggs)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, quartiles (linear interpolation) and max."""
    m = moments(df, columns)
    q = _wide_quantiles(df, columns, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = _names(columns).join(m, "column_name", "left").join(q, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        "std", "min", "q25", "q50", "q75", "max")


def value_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent value per column, the smallest on ties. Values are
    counted with partial aggregation; the pick is one more aggregate."""
    vc = (long_values(df, columns).where(F.col("value").isNotNull())
          .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return vc.groupBy("column_name").agg(
        F.max_by("value", F.struct("n", -F.col("value"))).alias("mode"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """mean, median, mode, range, sample variance and deviation, IQR."""
    m = moments(df, columns)
    q = _wide_quantiles(df, columns, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    out = (_names(columns).join(m, "column_name", "left").join(q, "column_name", "left")
           .join(value_mode(df, columns), "column_name", "left"))
    return out.orderBy("_pos").select(
        "column_name", "mean", "median", "mode",
        (F.col("max") - F.col("min")).alias("value_range"), "variance", "std",
        (F.col("q75") - F.col("q25")).alias("iqr"))


def coefficient_of_variation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """std / mean per column, NULL when the mean is 0, most variable first."""
    m = moments(df, columns)
    return (m.select("column_name", F.try_divide("std", "mean").alias("cv"))
             .orderBy(F.desc_nulls_last("cv"), "column_name"))


def pearson_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """3 (mean - median) / std per column (not the third-moment skewness)."""
    m = moments(df, columns)
    q = _wide_quantiles(df, columns, {"median": 0.5})
    return (m.join(q, "column_name")
             .select("column_name", F.try_divide(3.0 * (F.col("mean") - F.col("median")),
                                                 F.col("std")).alias("skewness")))


def categorical_summary(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Per text column: distinct count and the top k values with count and
    percent of non-null rows. The rank filter is planned as a window group
    limit, so each partition forwards only its local top k per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    vc = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = vc.groupBy("column_name").agg(F.sum("count").alias("_nn"),
                                           F.count(F.lit(1)).alias("n_distinct"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    top = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "column_name")
               .select("column_name", F.col("rank").cast("int"), "value", "count",
                       (100.0 * F.col("count") / F.col("_nn")).alias("pct"), "n_distinct"))


def fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """Interquartile fences (q25 - k iqr, q75 + k iqr) per column; a few
    numbers per column reach the driver."""
    q = _wide_quantiles(df, columns, {"q25": 0.25, "q75": 0.75}).collect()
    out = {}
    for r in q:
        iqr = r["q75"] - r["q25"]
        out[r["column_name"]] = (r["q25"] - k * iqr, r["q75"] + k * iqr)
    return out


def iqr_outliers(df: DataFrame, column: str, id_col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the interquartile fences of ``column``."""
    f = fences(df, [column], k).get(column)
    if f is None:
        return df.select(id_col, column, F.lit(None).cast("string").alias("side")).limit(0)
    lo, hi = f
    x = F.col(column)
    return (df.where((x < lo) | (x > hi))
              .select(id_col, column, F.when(x < lo, "low").otherwise("high").alias("side")))


def outlier_impact(df: DataFrame, columns: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows that are outliers in any column: count, total, share of ``value``."""
    f = fences(df, columns, k)
    flag = F.lit(False)
    for c in columns:
        if c in f:
            lo, hi = f[c]
            flag = flag | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    return df.agg(F.count_if(flag).alias("outlier_count"),
                  F.count(F.lit(1)).alias("total_count"),
                  (100.0 * F.try_divide(F.sum(F.when(flag, F.col(value))),
                                        F.sum(value))).alias("gross_share_pct"))


def sigma_coverage(df: DataFrame, column: str, ks: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Percent of all rows within mean +/- k sample deviations (inclusive)."""
    st = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    m, s = st["m"], st["s"]
    x = F.col(column)
    cells = [F.count_if(x.between(m - k * s, m + k * s)) if m is not None and s is not None
             else F.lit(0) for k in ks]
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[c.alias(f"_c{k}") for c, k in zip(cells, ks)])
    arr = F.array(*[F.struct(F.lit(k).alias("k"),
                             (100.0 * F.col(f"_c{k}") / F.col("_n")).alias("pct")) for k in ks])
    return agg.select(F.inline(arr))


def qq_points(df: DataFrame, column: str, chunk: int = 100_000) -> DataFrame:
    """Sorted values against standard normal quantiles at Filliben positions,
    with the least-squares line of sample on theoretical.

    Values are counted, ranked with running sums per range, and expanded back
    to one row per value in chunks of at most ``chunk`` rows, so a value that
    repeats a third of the table is expanded by many tasks.
    """
    ranks = value_ranks(df, column)
    n = ranks.agg(F.max("n")).first()[0] or 0
    chunks = ranks.select("value", "rank_lo", "rank_hi",
                          F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / chunk)
                                               .cast("bigint"))).alias("_c"))
    chunks = chunks.repartition(max(1, int(df.sparkSession.conf.get(
        "spark.sql.shuffle.partitions", "200"))))
    start = F.col("rank_lo") + 1 + F.col("_c") * chunk
    end = F.least(F.col("rank_hi"), start + chunk - 1)
    pts = chunks.select(F.explode(F.sequence(start, end)).alias("i"),
                        F.col("value").alias("sample"))
    un = 0.5 ** (1.0 / n) if n else None
    u = (F.when(F.col("i") == n, F.lit(un)).when(F.col("i") == 1, F.lit(1 - un if un else None))
          .otherwise((F.col("i") - 0.3175) / (n + 0.365)))
    pts = pts.withColumn("theoretical", normal_ppf(u))
    fit = pts.agg(F.regr_slope("sample", "theoretical").alias("slope"),
                  F.regr_intercept("sample", "theoretical").alias("intercept")).first()
    return pts.select(F.col("i").cast("bigint"), "theoretical", "sample",
                      F.lit(fit["slope"]).cast("double").alias("slope"),
                      F.lit(fit["intercept"]).cast("double").alias("intercept"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width counts from min to max per column; the last bin holds the
    maximum; every bin appears, empty ones with 0; a constant column has one
    bin."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rng = F.broadcast(rng)  # one row per column: a proven bound
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)) \
         .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / w) + 1, F.lit(bins)))
    counts = (long.join(rng, "column_name").withColumn("bin", b.cast("int"))
                  .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("column_name", "lo", "hi", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
         .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    grid = grid.withColumn("lower", F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                                     .otherwise(F.col("lo") + (F.col("bin") - 1) * w)) \
               .withColumn("upper", F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                                     .otherwise(F.col("lo") + F.col("bin") * w))
    return (grid.join(counts, ["column_name", "bin"], "left")
                .select("column_name", F.col("bin").cast("int"), "lower", "upper",
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kde_curve(df: DataFrame, value: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid over the group's
    range, Scott bandwidth s * n^(-1/5). Values are counted first, so the
    kernel runs once per distinct value and grid point, weighted by count."""
    x = F.col(value)
    base = df.select(by, x.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = (base.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                   F.min("v").alias("lo"), F.max("v").alias("hi"))
                 .where((F.col("n") >= 2) & (F.col("s") > 0))
                 .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2)))
    vc = base.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c"))
    grid = F.sequence(F.lit(1), F.lit(points))
    pts = (vc.join(stats, by)
             .select(by, "v", "c", "n", "h", "lo", "hi", F.explode(grid).alias("j"))
             .withColumn("x", F.col("lo") + (F.col("j") - 1) * (F.col("hi") - F.col("lo"))
                         / (points - 1)))
    z = (F.col("x") - F.col("v")) / F.col("h")
    k = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    return (pts.groupBy(by, "j")
               .agg(F.first("x").alias("x"),
                    (F.sum(F.col("c") * k) / (F.first("n") * F.first("h"))).alias("density"),
                    F.first("h").alias("bandwidth"))
               .select(by, F.col("j").cast("int"), "x", "density", "bandwidth"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the 1.5 IQR fences,
    and the outlier count, per group."""
    q = _wide_quantiles(df, [value], {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[by])
    q = q.drop("column_name").withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col(value)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = df.select(by, x.alias("v")).where(F.col("v").isNotNull()).join(q, by)
    v = F.col("v")
    return j.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))


def group_spread(df: DataFrame, value: str, by: str) -> DataFrame:
    """n, exact median and sample deviation of ``value`` per group."""
    med = _wide_quantiles(df, [value], {"median": 0.5}, by=[by]).drop("column_name")
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("std"))
    return agg.join(med, by, "left")


def flag_top(df: DataFrame, metric: str, key: str, name: str) -> DataFrame:
    """Mark the single row with the greatest non-null ``metric`` (ties to the
    smallest ``key``)."""
    best = (df.where(F.col(metric).isNotNull())
              .orderBy(F.desc(metric), F.asc(key)).limit(1).select(key)
              .withColumn(name, F.lit(True)))
    return (df.join(F.broadcast(best), key, "left")
              .withColumn(name, F.coalesce(name, F.lit(False))))


# --- correlation -------------------------------------------------------------

def _pair_aggs(a: str, b: str, i: int) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
    r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
    return [F.count_if(both).alias(f"_n{i}"), r.alias(f"_r{i}")]


def corr_long(df: DataFrame, columns: Sequence[str], diagonal: bool = True,
              ordered: bool = True) -> DataFrame:
    """Pearson correlation with pairwise deletion for every pair, in one pass:
    (col1, col2, n, corr). NULL when fewer than two rows or a side is
    constant. NaN must already be NULL."""
    pairs = list(combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_aggs(a, b, i)
    diag = [F.count(F.col(c)).alias(f"_d{i}") for i, c in enumerate(columns)]
    diag_s = [F.stddev_samp(F.col(c)).alias(f"_s{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs, *diag, *diag_s)
    cells = []
    for i, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("col1"), F.lit(b).alias("col2"),
                              F.col(f"_n{i}").alias("n"), F.col(f"_r{i}").alias("corr")))
        if ordered:
            cells.append(F.struct(F.lit(b).alias("col1"), F.lit(a).alias("col2"),
                                  F.col(f"_n{i}").alias("n"), F.col(f"_r{i}").alias("corr")))
    if diagonal:
        for i, c in enumerate(columns):
            ok = (F.col(f"_d{i}") >= 2) & (F.col(f"_s{i}") > 0)
            cells.append(F.struct(F.lit(c).alias("col1"), F.lit(c).alias("col2"),
                                  F.col(f"_d{i}").alias("n"),
                                  F.when(ok, F.lit(1.0)).alias("corr")))
    return wide.select(F.inline(F.array(*cells))).withColumn("n", F.col("n").cast("bigint"))


def pair_density(df: DataFrame, columns: Sequence[str], hue: str, bins: int = 30) -> DataFrame:
    """Two-dimensional bin counts for every pair of columns and each ``hue``
    value; each column is binned once over its global range."""
    rng = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in columns],
                 *[F.max(c).alias(f"_hi_{c}") for c in columns]).first()
    binned = df.select(hue, *[
        (F.when(F.col(c).isNull(), None)
          .when(F.lit(rng[f"_hi_{c}"] == rng[f"_lo_{c}"]), F.lit(1))
          .otherwise(F.least(F.floor(F.lit(bins) * (F.col(c) - F.lit(rng[f"_lo_{c}"]))
                                     / F.lit((rng[f"_hi_{c}"] or 0) - (rng[f"_lo_{c}"] or 0)
                                             or 1)) + 1, F.lit(bins)))
          ).cast("int").alias(c) for c in columns])
    cells = F.array(*[F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                               F.col(a).alias("bin_x"), F.col(b).alias("bin_y"))
                      for a, b in combinations(columns, 2)])
    return (binned.select(hue, F.inline(cells))
                  .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
                  .groupBy("col_x", "col_y", hue, "bin_x", "bin_y")
                  .agg(F.count(F.lit(1)).alias("count")))
