"""Film-table analysis: cleaning, profiling, distributions, outliers and
correlation.

The cleaning step treats NaN as missing, fills budget, gross, runtime,
score and votes with each column's exact median over all rows, keeps rows
with budget >= 0, gross >= 0 and runtime >= 10, and derives profit and
profit margin. Many reports start from that cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators import profile as P
from tablewise.operators.ordering import quantile_columns
from tablewise.session import new_folder
from tablewise.sources.files import write_snapshot
from tablewise.sources.tables import read_table

RAW_NUMERIC = ["year", "score", "votes", "budget", "gross", "runtime"]
IMPUTED = ["budget", "gross", "runtime", "score", "votes"]
TEXT = ["rating", "genre", "director", "star", "country", "company"]


def raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film table with NaN read as NULL."""
    return P.nan_as_null(read_table(spark, data_dir, "movies"))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Impute exact medians, drop invalid rows, derive profit and margin.

    The five medians come from one distributed ranking pass; five numbers
    reach the driver and are applied as literals."""
    m = P.nan_as_null(movies)
    med = {r["column_name"]: r["quantile"]
           for r in quantile_columns(m, IMPUTED, [0.5]).collect()}
    m = m.withColumns({c: F.coalesce(F.col(c), F.lit(med.get(c)).cast("double"))
                       for c in IMPUTED})
    m = m.where((F.col("budget") >= 0) & (F.col("gross") >= 0) & (F.col("runtime") >= 10))
    return (m.withColumn("profit", F.col("gross") - F.col("budget"))
             .withColumn("profit_margin", F.try_divide(F.col("gross") - F.col("budget"),
                                                       F.col("budget"))))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movies(read_table(spark, data_dir, "movies"))


CLEAN_COLUMNS = ["movie_id", "year", "genre", "director", "budget", "gross", "runtime",
                 "score", "votes", "profit", "profit_margin"]


def movies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned film table, written as a new snapshot with a one-row
    report of the rows dropped by validation."""
    raw = read_table(spark, data_dir, "movies")
    root = new_folder(spark, "movies_clean")
    out = write_snapshot(clean_movies(raw).select(*CLEAN_COLUMNS), f"{root}/movies")
    dropped = raw.count() - out.count()
    spark.createDataFrame([(dropped,)], "rows_dropped bigint").write.parquet(f"{root}/report")
    return out


NULLED_SQL = """
m AS (SELECT movie_id, name, rating, genre, year, director, star, country, company,
        CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
        CASE WHEN isnan(votes) THEN NULL ELSE votes END AS votes,
        CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
        CASE WHEN isnan(gross) THEN NULL ELSE gross END AS gross,
        CASE WHEN isnan(runtime) THEN NULL ELSE runtime END AS runtime FROM movies)"""

CLEAN_SQL = "WITH" + NULLED_SQL + """,
med AS (SELECT median(budget) AS mb, median(gross) AS mg, median(runtime) AS mr,
               median(score) AS ms, median(votes) AS mv FROM m),
imp AS (SELECT m.movie_id, m.year, m.genre, m.director, m.rating,
               COALESCE(budget, mb) AS budget, COALESCE(gross, mg) AS gross,
               COALESCE(runtime, mr) AS runtime, COALESCE(score, ms) AS score,
               COALESCE(votes, mv) AS votes FROM m, med),
clean AS (SELECT *, gross - budget AS profit,
                 CASE WHEN budget = 0 THEN NULL ELSE (gross - budget) / budget END AS profit_margin
          FROM imp WHERE budget >= 0 AND gross >= 0 AND runtime >= 10)
"""

MOVIES_CLEAN_SQL = CLEAN_SQL + """
SELECT movie_id, year, genre, director, budget, gross, runtime, score, votes, profit, profit_margin
FROM clean
"""


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each column's name, type and present values."""
    return P.profile_table(read_table(spark, data_dir, "movies"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per film column."""
    return P.missing_counts(read_table(spark, data_dir, "movies"))


MISSING_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in {"score", "votes", "budget", "gross", "runtime"} else "")
    + f")::BIGINT AS missing, 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in {"score", "votes", "budget", "gross", "runtime"} else "")
    + ") / COUNT(*) AS missing_pct FROM movies"
    for c in ["movie_id", "name", "rating", "genre", "year", "score", "votes", "director",
              "star", "country", "company", "budget", "gross", "runtime"])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric column."""
    return P.describe_numeric(raw_movies(spark, data_dir), RAW_NUMERIC)


DESCRIBE_NUMERIC_SQL = "WITH" + NULLED_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, AVG({c}) AS mean, "
    f"STDDEV_SAMP({c}) AS std, MIN({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM m"
    for c in RAW_NUMERIC)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central tendency and spread of each imputed column after cleaning."""
    return P.numeric_summary(cleaned(spark, data_dir), IMPUTED)


NUMERIC_SUMMARY_SQL = CLEAN_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, AVG({c}) AS mean, median({c}) AS median, "
    f"(SELECT {c} FROM clean GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS mode, "
    f"MAX({c}) - MIN({c}) AS value_range, VAR_SAMP({c}) AS variance, STDDEV_SAMP({c}) AS std, "
    f"quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr FROM clean"
    for c in IMPUTED)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and top ten values of each text column."""
    return P.categorical_summary(read_table(spark, data_dir, "movies"), TEXT, k=10)


CATEGORICAL_SUMMARY_SQL = "WITH v AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM movies WHERE {c} IS NOT NULL"
    for c in TEXT) + """),
c AS (SELECT column_name, value, COUNT(*) AS count FROM v GROUP BY 1, 2),
t AS (SELECT column_name, SUM(count) AS nn, COUNT(*) AS n_distinct FROM c GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c)
SELECT r.column_name, CAST(r.rank AS INTEGER) AS rank, r.value, r.count::BIGINT AS count,
       100.0 * r.count / t.nn AS pct, t.n_distinct::BIGINT AS n_distinct
FROM r JOIN t USING (column_name) WHERE r.rank <= 10
"""


def coefficient_of_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """std / mean per imputed column, most variable first."""
    return P.coefficient_of_variation(cleaned(spark, data_dir), IMPUTED)


COEFFICIENT_OF_VARIATION_SQL = CLEAN_SQL + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN AVG({c}) = 0 THEN NULL ELSE STDDEV_SAMP({c}) / AVG({c}) END AS cv FROM clean"
    for c in IMPUTED) + ") ORDER BY cv DESC NULLS LAST, column_name"


def pearson_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's median skewness of each imputed column."""
    return P.pearson_skewness(cleaned(spark, data_dir), IMPUTED)


PEARSON_SKEWNESS_SQL = CLEAN_SQL + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN STDDEV_SAMP({c}) = 0 THEN NULL ELSE "
    f"3 * (AVG({c}) - median({c})) / STDDEV_SAMP({c}) END AS skewness FROM clean"
    for c in IMPUTED)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose gross is strictly outside the 1.5 IQR fences."""
    return P.iqr_outliers(cleaned(spark, data_dir), "gross", "movie_id", k=1.5)


IQR_OUTLIERS_SQL = CLEAN_SQL + """,
q AS (SELECT quantile_cont(gross, 0.25) AS q1, quantile_cont(gross, 0.75) AS q3 FROM clean)
SELECT movie_id, gross, CASE WHEN gross < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM clean, q WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1)
"""


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that are outliers in budget, gross or votes, and their share of
    total gross."""
    return P.outlier_impact(cleaned(spark, data_dir), ["budget", "gross", "votes"], "gross")


OUTLIER_IMPACT_SQL = CLEAN_SQL + """,
q AS (SELECT quantile_cont(budget, 0.25) AS b1, quantile_cont(budget, 0.75) AS b3,
             quantile_cont(gross, 0.25) AS g1, quantile_cont(gross, 0.75) AS g3,
             quantile_cont(votes, 0.25) AS v1, quantile_cont(votes, 0.75) AS v3 FROM clean),
f AS (SELECT clean.*, (budget < b1 - 1.5 * (b3 - b1) OR budget > b3 + 1.5 * (b3 - b1)
                  OR gross < g1 - 1.5 * (g3 - g1) OR gross > g3 + 1.5 * (g3 - g1)
                  OR votes < v1 - 1.5 * (v3 - v1) OR votes > v3 + 1.5 * (v3 - v1)) AS o FROM clean, q)
SELECT COUNT(*) FILTER (WHERE o)::BIGINT AS outlier_count, COUNT(*)::BIGINT AS total_count,
       100.0 * SUM(gross) FILTER (WHERE o) / SUM(gross) AS gross_share_pct FROM f
"""


def sigma_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of films whose score is within 1, 2 and 3 deviations of the mean."""
    return P.sigma_coverage(cleaned(spark, data_dir), "score")


SIGMA_COVERAGE_SQL = CLEAN_SQL + """,
s AS (SELECT AVG(score) AS m, STDDEV_SAMP(score) AS sd FROM clean)
SELECT k, 100.0 * COUNT(*) FILTER (WHERE score BETWEEN m - k * sd AND m + k * sd) / COUNT(*) AS pct
FROM clean, s, (SELECT unnest([1, 2, 3]) AS k) ks GROUP BY k ORDER BY k
"""


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of cleaned film scores with the fitted line."""
    return P.qq_points(cleaned(spark, data_dir), "score")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin equal-width histograms of score, budget, gross and runtime."""
    return P.histogram(raw_movies(spark, data_dir), ["score", "budget", "gross", "runtime"], 30)


HISTOGRAM_SQL = "WITH" + NULLED_SQL + """,
v AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM m WHERE {c} IS NOT NULL"
    for c in ["score", "budget", "gross", "runtime"]) + """),
r AS (SELECT column_name, MIN(value) AS lo, MAX(value) AS hi FROM v GROUP BY 1),
b AS (SELECT v.column_name, CASE WHEN hi = lo THEN 1 ELSE
        LEAST(CAST(floor((value - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END AS bin
      FROM v JOIN r USING (column_name)),
c AS (SELECT column_name, bin, COUNT(*) AS count FROM b GROUP BY 1, 2),
g AS (SELECT column_name, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS bin FROM r)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 30) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 30) END AS upper,
       COALESCE(c.count, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.column_name = g.column_name AND c.bin = g.bin
"""


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of film scores per genre on a 200-point grid."""
    return P.kde_curve(raw_movies(spark, data_dir), "score", "genre", points=200)


KDE_CURVE_SQL = "WITH" + NULLED_SQL + """,
s AS (SELECT genre, COUNT(score) AS n, STDDEV_SAMP(score) AS sd, MIN(score) AS lo, MAX(score) AS hi
      FROM m WHERE score IS NOT NULL GROUP BY genre HAVING COUNT(score) >= 2 AND STDDEV_SAMP(score) > 0),
g AS (SELECT genre, n, sd * pow(n, -0.2) AS h, unnest(range(1, 201)) AS j, lo, hi FROM s),
x AS (SELECT genre, n, h, j, lo + (j - 1) * (hi - lo) / 199 AS x FROM g)
SELECT x.genre, CAST(x.j AS INTEGER) AS j, x.x,
       SUM(exp(-0.5 * ((x.x - m.score) / x.h) ^ 2) / sqrt(2 * pi())) / (x.n * x.h) AS density,
       x.h AS bandwidth
FROM x JOIN m ON m.genre = x.genre AND m.score IS NOT NULL
GROUP BY x.genre, x.j, x.x, x.n, x.h
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of cleaned gross per genre."""
    out = P.box_stats(cleaned(spark, data_dir), "gross", "genre")
    return out.select("genre", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "outliers")


BOX_STATS_SQL = CLEAN_SQL + """,
q AS (SELECT genre, quantile_cont(gross, 0.25) AS q1, median(gross) AS med,
             quantile_cont(gross, 0.75) AS q3 FROM clean GROUP BY genre)
SELECT c.genre, COUNT(*)::BIGINT AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(med) AS median, ANY_VALUE(q3) AS q3,
       MIN(gross) FILTER (WHERE gross >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       MAX(gross) FILTER (WHERE gross <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM clean c JOIN q USING (genre) GROUP BY c.genre
"""


def genre_gross_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and deviation of gross per genre, flagging the top of each."""
    s = P.group_spread(cleaned(spark, data_dir), "gross", "genre")
    s = s.withColumnRenamed("median", "median_gross").withColumnRenamed("std", "std_gross")
    s = P.flag_top(s, "median_gross", "genre", "top_median")
    s = P.flag_top(s, "std_gross", "genre", "top_spread")
    return s.select("genre", "n", "median_gross", "std_gross", "top_median", "top_spread")


GENRE_GROSS_SPREAD_SQL = CLEAN_SQL + """,
g AS (SELECT genre, COUNT(*)::BIGINT AS n, median(gross) AS median_gross,
             STDDEV_SAMP(gross) AS std_gross FROM clean GROUP BY genre)
SELECT genre, n, median_gross, std_gross,
       genre = (SELECT genre FROM g ORDER BY median_gross DESC, genre LIMIT 1) AS top_median,
       COALESCE(genre = (SELECT genre FROM g WHERE std_gross IS NOT NULL
                         ORDER BY std_gross DESC, genre LIMIT 1), false) AS top_spread
FROM g
"""


def director_top_stats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Film count, mean score and mean profit margin of the k most prolific
    directors (ties by name)."""
    c = cleaned(spark, data_dir)
    per = c.groupBy("director").agg(F.count(F.lit(1)).alias("movies_count"),
                                    F.avg("score").alias("avg_score"),
                                    F.avg("profit_margin").alias("avg_profit_margin"))
    return per.orderBy(F.desc("movies_count"), "director").limit(k)


DIRECTOR_TOP_STATS_SQL = CLEAN_SQL + """
SELECT director, COUNT(*)::BIGINT AS movies_count, AVG(score) AS avg_score,
       AVG(profit_margin) AS avg_profit_margin
FROM clean GROUP BY director ORDER BY movies_count DESC, director LIMIT 10
"""


def yearly_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean budget per year and its three-row rolling mean over the years
    present. The window runs over the per-year table (one row per year)."""
    c = cleaned(spark, data_dir).where(F.col("year").isNotNull())
    per = c.groupBy("year").agg(F.avg("budget").alias("avg_budget"),
                                F.avg("score").alias("avg_score"))
    w = Window.orderBy("year").rowsBetween(-2, 0)
    return per.select("year", "avg_budget",
                      F.when(F.count("avg_budget").over(w) == 3, F.avg("avg_budget").over(w))
                      .alias("rolling_avg"), "avg_score").orderBy("year")


YEARLY_ROLLING_MEAN_SQL = CLEAN_SQL + """,
y AS (SELECT year, AVG(budget) AS avg_budget, AVG(score) AS avg_score FROM clean
      WHERE year IS NOT NULL GROUP BY year)
SELECT year, avg_budget,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(avg_budget) OVER w END AS rolling_avg, avg_score
FROM y WINDOW w AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ORDER BY year
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of budget and gross from mergeable sketches, rank error at
    most 1/1000 of the rows: one cheap pass, no sort."""
    m = raw_movies(spark, data_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = m.agg(*[F.percentile_approx(c, probs, 10000).alias(c) for c in ["budget", "gross"]])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"),
                               F.col(c)[i].alias("value"))
                      for c in ["budget", "gross"] for i, p in enumerate(probs)])
    return agg.select(F.inline(cells)).where(F.col("value").isNotNull())


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded (half to even) mean score, runtime and gross per rating."""
    m = raw_movies(spark, data_dir).where(F.col("rating").isNotNull())
    out = m.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.bround(F.avg("score"), 2).alias("mean_score"),
        F.bround(F.avg("runtime"), 2).alias("mean_runtime"),
        F.bround(F.avg("gross"), 2).alias("mean_gross"))
    return out.orderBy(F.asc_nulls_last("mean_score"), "rating")


GROUP_MEANS_SQL = "WITH" + NULLED_SQL + """
SELECT rating, COUNT(*)::BIGINT AS n, round_even(AVG(score), 2) AS mean_score,
       round_even(AVG(runtime), 2) AS mean_runtime, round_even(AVG(gross), 2) AS mean_gross
FROM m WHERE rating IS NOT NULL GROUP BY rating ORDER BY mean_score NULLS LAST, rating
"""


def corr_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of budget and gross over films with both present."""
    c = P.corr_long(raw_movies(spark, data_dir), ["budget", "gross"], diagonal=False,
                    ordered=False)
    return c.select("n", F.col("corr").alias("r"))


CORR_PAIR_SQL = "WITH" + NULLED_SQL + """
SELECT COUNT(*) FILTER (WHERE budget IS NOT NULL AND gross IS NOT NULL)::BIGINT AS n,
       CASE WHEN STDDEV_SAMP(budget) FILTER (WHERE gross IS NOT NULL) > 0
             AND STDDEV_SAMP(gross) FILTER (WHERE budget IS NOT NULL) > 0
            THEN corr(budget, gross) END AS r FROM m
"""


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the numeric columns in long form."""
    return P.corr_long(raw_movies(spark, data_dir), RAW_NUMERIC)


CORR_MATRIX_SQL = "WITH" + NULLED_SQL + ",\nc AS (" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col1, '{b}' AS col2, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
    + ("CASE WHEN COUNT(" + a + ") >= 2 AND STDDEV_SAMP(" + a + ") > 0 THEN 1.0 END AS corr FROM m"
       if a == b else
       f"CASE WHEN STDDEV_SAMP({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND "
       f"STDDEV_SAMP({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS corr FROM m")
    for a in RAW_NUMERIC for b in RAW_NUMERIC) + ")\nSELECT * FROM c"


def _upper(spark: SparkSession, data_dir: str) -> DataFrame:
    c = P.corr_long(raw_movies(spark, data_dir), RAW_NUMERIC, diagonal=False, ordered=False)
    order = F.create_map(*[x for i, c_ in enumerate(RAW_NUMERIC) for x in (F.lit(c_), F.lit(i))])
    return c.withColumn("_i", order[F.col("col1")]).withColumn("_j", order[F.col("col2")])


def top_correlated_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair of distinct columns with the largest signed r below 1."""
    c = _upper(spark, data_dir).where(F.col("corr").isNotNull() & (F.col("corr") < 1 - 1e-12))
    return c.orderBy(F.desc("corr"), "_i", "_j").limit(1).select("col1", "col2", "corr")


TOP_CORRELATED_PAIR_SQL = CORR_MATRIX_SQL.replace("SELECT * FROM c", """
SELECT col1, col2, corr FROM c WHERE corr IS NOT NULL AND corr < 1 - 1e-12
  AND list_position(['year','score','votes','budget','gross','runtime'], col1)
    < list_position(['year','score','votes','budget','gross','runtime'], col2)
ORDER BY corr DESC, list_position(['year','score','votes','budget','gross','runtime'], col1),
         list_position(['year','score','votes','budget','gross','runtime'], col2) LIMIT 1""")


def strong_correlations(spark: SparkSession, data_dir: str, pos: float = 0.7,
                        neg: float = -0.3) -> DataFrame:
    """Pairs with pos < r < 1 ('positive') or r < neg ('negative')."""
    c = _upper(spark, data_dir)
    r = F.col("corr")
    return (c.where(((r > pos) & (r < 1)) | (r < neg))
             .select("col1", "col2", "corr",
                     F.when(r > pos, "positive").otherwise("negative").alias("kind")))


STRONG_CORRELATIONS_SQL = CORR_MATRIX_SQL.replace("SELECT * FROM c", """
SELECT col1, col2, corr, CASE WHEN corr > 0.7 THEN 'positive' ELSE 'negative' END AS kind
FROM c WHERE ((corr > 0.7 AND corr < 1) OR corr < -0.3)
  AND list_position(['year','score','votes','budget','gross','runtime'], col1)
    < list_position(['year','score','votes','budget','gross','runtime'], col2)""")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts per column pair and genre (scatter-plot data)."""
    return P.pair_density(raw_movies(spark, data_dir), ["score", "votes", "budget", "gross"],
                          "genre", bins=30)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber table under normalized column names."""
    return P.normalize_names(read_table(spark, data_dir, "subscribers"))


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT customerID AS customerid, gender, SeniorCitizen AS seniorcitizen, Partner AS partner, tenure,
       InternetService AS internetservice, Contract AS contract, PaperlessBilling AS paperlessbilling,
       PaymentMethod AS paymentmethod, MonthlyCharges AS monthlycharges, TotalCharges AS totalcharges, Churn AS churn
FROM subscribers
"""
