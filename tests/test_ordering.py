"""Distributed ordering helpers against pandas, on skewed input with a hot
value, NaN and NULL."""

import numpy as np
import pandas as pd
import pytest

from tablewise.operators import ordering as O


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 4000
    g = rng.choice(["a", "b", "c"], n, p=[0.6, 0.3, 0.1])
    x = np.round(rng.normal(size=n), 2)
    x[: n // 3] = 5.0          # one value holds a third of the rows
    x[10], x[11] = np.nan, np.nan
    pdf = pd.DataFrame({"g": g, "x": x})
    return pdf, spark.createDataFrame(pdf)


def test_exact_quantiles(skewed):
    pdf, df = skewed
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = O.exact_quantiles(df, "x", probs).toPandas().set_index("p")
    for p in probs:
        assert np.isclose(got["quantile"][p], pdf.x.dropna().quantile(p))
    got = O.exact_quantiles(df, "x", [0.25, 0.5], by=["g"]).toPandas()
    for r in got.itertuples():
        assert np.isclose(r[3], pdf[pdf.g == r.g].x.dropna().quantile(r.p))


def test_cumulative_and_ranks(spark):
    pdf = pd.DataFrame({"k": ["a"] * 50 + ["b"] * 5, "t": list(range(50)) + list(range(5)),
                        "v": list(range(55))})
    df = spark.createDataFrame(pdf)
    cum = O.cumulative(df, "t", ["v"], by=["k"], descending=True).toPandas()
    for r in cum.itertuples():
        sub = pdf[(pdf.k == r.k) & (pdf.t >= r.t)]
        assert r.cum_v == sub.v.sum()
    ranked = O.row_numbers(df, ["t", "v"], "rk", by=["k"], descending=True).toPandas()
    for r in ranked.itertuples():
        assert r.rk == (pdf[(pdf.k == r.k) & (pdf.t > r.t)].shape[0] + 1)
    ids = O.row_numbers(df, ["k", "t"], "sk", start=100).toPandas()
    assert sorted(ids.sk) == list(range(100, 155))


def test_null_groups_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", None), ("b", 2.0)], "g string, x double")
    got = {r.g: (r["quantile"], r.n) for r in O.exact_quantiles(df, "x", [0.5], by=["g"]).collect()}
    assert got == {None: (2.0, 2), "b": (2.0, 1)}
    assert O.exact_quantiles(df.limit(0), "x", [0.5]).count() == 0
    assert O.row_numbers(df.limit(0), ["x"], "i").count() == 0
