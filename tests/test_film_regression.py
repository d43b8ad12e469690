"""Regression jobs against a direct NumPy least-squares solution."""

import numpy as np
import pytest

from tablewise.plans import film_regression as r


@pytest.fixture(scope="module")
def design(spark, sf001):
    pdf = r.regression_rows(spark, sf001).toPandas().sort_values("movie_id")
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in r.FEATURES])
    return pdf, X, pdf[r.TARGET].to_numpy()


def test_ols_coefficients_match_numpy(spark, sf001, design):
    pdf, X, y = design
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    out = r.ols_fit(spark, sf001).toPandas()
    assert list(out.term) == ["const", *r.FEATURES]
    assert np.allclose(out.coef, beta, rtol=1e-6, atol=1e-6)
    resid = y - X @ beta
    n, k = X.shape
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / (n - k))
    assert np.allclose(out.std_err, se, rtol=1e-5)
    assert ((out.p >= 0) & (out.p <= 1)).all()
    assert (out.ci_low < out.coef).all() and (out.coef < out.ci_high).all()


def test_fit_stats_and_residuals(spark, sf001, design):
    pdf, X, y = design
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    st = r.ols_fit_stats(spark, sf001).first()
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert st.n == len(y) and np.isclose(st.r2, r2)
    res = r.ols_residuals(spark, sf001).toPandas().sort_values("movie_id")
    assert np.allclose(res.residual.to_numpy(), resid, rtol=1e-6, atol=1e-3)
    assert abs(res.residual.sum()) < 1e-3 * np.abs(y).sum()


def test_vif_and_diagnostics(spark, sf001, design):
    pdf, X, y = design
    v = dict(r.vif_job(spark, sf001).collect())
    for j, name in enumerate(r.FEATURES, start=1):
        others = np.delete(X, j, axis=1)
        b, *_ = np.linalg.lstsq(others, X[:, j], rcond=None)
        e = X[:, j] - others @ b
        r2 = 1 - e @ e / ((X[:, j] - X[:, j].mean()) @ (X[:, j] - X[:, j].mean()))
        assert np.isclose(v[name], 1 / (1 - r2), rtol=1e-6)
    assert np.isclose(v["const"], len(y) * np.linalg.inv(X.T @ X)[0, 0], rtol=1e-5)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    d = r.residual_diagnostics(spark, sf001).first()
    assert np.isclose(d.durbin_watson, np.sum(np.diff(e) ** 2) / (e @ e), rtol=1e-6)
    m2, m3, m4 = [np.mean((e - e.mean()) ** p) for p in (2, 3, 4)]
    assert np.isclose(d.skew, m3 / m2 ** 1.5, rtol=1e-6)
    assert np.isclose(d.kurtosis, m4 / m2 ** 2, rtol=1e-6)
    ev = np.linalg.eigvalsh(X.T @ X)
    assert np.isclose(d.condition_number, np.sqrt(ev.max() / ev.min()), rtol=1e-4)


def test_refit_and_holdout(spark, sf001, design):
    pdf, X, y = design
    keep = [0] + [i + 1 for i, c in enumerate(r.FEATURES) if c != "votes"]
    beta, *_ = np.linalg.lstsq(X[:, keep], y, rcond=None)
    out = r.ols_refit(spark, sf001).toPandas()
    assert "votes" not in set(out.term)
    assert np.allclose(out.coef, beta, rtol=1e-6, atol=1e-6)
    h = r.regression_holdout(spark, sf001).first()
    assert h.n_train + h.n_test == len(y) and 0 < h.n_test < h.n_train
    assert h.rmse > 0
