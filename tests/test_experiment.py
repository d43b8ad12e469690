"""A/B tests against closed forms computed with the standard library."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tablewise.functions.distributions import t_sf_scalar
from tablewise.plans import experiment as x
from sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sql_cases(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(x.check_sample_size(spark, data), x.CHECK_SAMPLE_SIZE_SQL, data)
    assert_same(x.assign_variant(spark, data), x.ASSIGN_VARIANT_SQL, data)


@pytest.fixture(scope="module")
def visits(spark, odd):
    return x.visits(spark, odd).toPandas()


def test_ztest(spark, odd, visits):
    r = x.two_proportion_ztest(spark, odd).first()
    a, b = visits[visits.group == "A"], visits[visits.group == "B"]
    pa, pb = a.converted.mean(), b.converted.mean()
    p = (a.converted.sum() + b.converted.sum()) / (len(a) + len(b))
    z = (pb - pa) / math.sqrt(p * (1 - p) * (1 / len(a) + 1 / len(b)))
    assert r.n_a == len(a) and np.isclose(r.z, z)
    assert np.isclose(r.p_value, 1 - NormalDist().cdf(z))


def test_ttests(spark, odd, visits):
    rows = {r.metric: r for r in x.two_sample_ttest(spark, odd).collect()}
    for metric in ("time_on_site", "pages_viewed"):
        d = visits.dropna(subset=[metric])
        a, b = d[d.group == "A"][metric], d[d.group == "B"][metric]
        sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
        t = (b.mean() - a.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
        r = rows[metric]
        assert np.isclose(r.t, t) and r.df == len(a) + len(b) - 2
        assert np.isclose(r.p_value, t_sf_scalar(t, r.df))
    w = x.welch_ttest(spark, odd).first()
    d = visits.dropna(subset=["time_on_site"])
    a, b = d[d.group == "A"].time_on_site, d[d.group == "B"].time_on_site
    qa, qb = a.var() / len(a), b.var() / len(b)
    assert np.isclose(w.t, (b.mean() - a.mean()) / math.sqrt(qa + qb))
    assert np.isclose(w.p_two, 2 * t_sf_scalar(abs(w.t), w.df))


def test_report(spark, odd):
    rep = {r.test: r for r in x.ab_test_report(spark, odd).collect()}
    assert set(rep) == {"conversion", "time_on_site", "pages_viewed"}
    z = x.two_proportion_ztest(spark, odd).first()
    assert np.isclose(rep["conversion"].statistic, z.z)


def test_assign_variant_is_balanced(spark, sf001):
    v = x.assign_variant(spark, sf001).toPandas()
    assert abs((v.variant == "A").mean() - 0.5) < 0.05
