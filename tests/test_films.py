"""Film-table statistics against DuckDB and against pandas."""

import numpy as np
import pandas as pd
import pytest

from tablewise.plans import films as f
from sql_compare import assert_same

CASES = [
    (f.movies_clean, f.MOVIES_CLEAN_SQL, False),
    (f.missing_counts, f.MISSING_COUNTS_SQL, False),
    (f.describe_numeric, f.DESCRIBE_NUMERIC_SQL, False),
    (f.numeric_summary, f.NUMERIC_SUMMARY_SQL, False),
    (f.categorical_summary, f.CATEGORICAL_SUMMARY_SQL, False),
    (f.coefficient_of_variation, f.COEFFICIENT_OF_VARIATION_SQL, True),
    (f.pearson_skewness, f.PEARSON_SKEWNESS_SQL, False),
    (f.iqr_outliers, f.IQR_OUTLIERS_SQL, False),
    (f.outlier_impact, f.OUTLIER_IMPACT_SQL, False),
    (f.sigma_coverage, f.SIGMA_COVERAGE_SQL, False),
    (f.histogram, f.HISTOGRAM_SQL, False),
    (f.kde_curve, f.KDE_CURVE_SQL, False),
    (f.box_stats, f.BOX_STATS_SQL, False),
    (f.genre_gross_spread, f.GENRE_GROSS_SPREAD_SQL, False),
    (f.director_top_stats, f.DIRECTOR_TOP_STATS_SQL, True),
    (f.yearly_rolling_mean, f.YEARLY_ROLLING_MEAN_SQL, True),
    (f.group_means, f.GROUP_MEANS_SQL, True),
    (f.corr_pair, f.CORR_PAIR_SQL, False),
    (f.corr_matrix, f.CORR_MATRIX_SQL, False),
    (f.top_correlated_pair, f.TOP_CORRELATED_PAIR_SQL, False),
    (f.strong_correlations, f.STRONG_CORRELATIONS_SQL, False),
    (f.normalize_column_names, f.NORMALIZE_COLUMN_NAMES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data, ordered=ordered)


def test_profile_table(spark, odd):
    out = f.profile_table(spark, odd).toPandas()
    assert list(out.position) == list(range(1, 15))
    assert set(out.data_type) <= {"bigint", "string", "int", "double"}
    assert (out.non_null <= out.row_count).all()


def test_qq_points_against_numpy(spark, sf001):
    out = f.qq_points(spark, sf001).orderBy("i").toPandas()
    scores = np.sort(f.cleaned(spark, sf001).select("score").toPandas().score.to_numpy())
    n = len(scores)
    assert list(out.i) == list(range(1, n + 1))
    assert np.allclose(out["sample"], scores)
    from statistics import NormalDist
    u = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    u[-1] = 0.5 ** (1 / n)
    u[0] = 1 - u[-1]
    want = np.array([NormalDist().inv_cdf(x) for x in u])
    assert np.allclose(out.theoretical, want, atol=1e-9)
    slope, intercept = np.polyfit(want, scores, 1)
    assert np.isclose(out.slope[0], slope) and np.isclose(out.intercept[0], intercept)


def test_approx_quantiles_rank_window(spark, sf001):
    out = f.approx_quantiles(spark, sf001).toPandas()
    raw = f.raw_movies(spark, sf001).select("budget", "gross").toPandas()
    for row in out.itertuples():
        v = raw[row.column_name].dropna().sort_values().to_numpy()
        n = len(v)
        ranks = np.nonzero(v == row.value)[0] + 1
        assert len(ranks) and np.any(np.abs(ranks - row.p * n) <= 0.01 * n)


def test_pair_density_counts_match_rows(spark, sf001):
    out = f.pair_density(spark, sf001).toPandas()
    raw = f.raw_movies(spark, sf001).select("budget", "gross").toPandas()
    both = raw.dropna().shape[0]
    assert out[(out.col_x == "budget") & (out.col_y == "gross")]["count"].sum() == both
    assert out.bin_x.between(1, 30).all() and out.bin_y.between(1, 30).all()


def test_normalize_names_rejects_collisions(spark):
    from tablewise.operators.profile import normalize_names
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a/b` int")
    with pytest.raises(ValueError):
        normalize_names(df)
    assert normalize_names(spark.createDataFrame([(1,)], "`Math Score/X` int")).columns == ["math_score_x"]
