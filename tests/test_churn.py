"""Churn probabilities, naive Bayes and campaign targeting: SQL where it
states the result, brute-force pandas where it does not."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from tablewise.plans import churn as c
from sql_compare import assert_same

CASES = [
    (c.churn_rate, c.CHURN_RATE_SQL),
    (c.conditional_churn, c.CONDITIONAL_CHURN_SQL),
    (c.churn_rate_by_feature, c.CHURN_RATE_BY_FEATURE_SQL),
    (c.joint_lift, c.JOINT_LIFT_SQL),
    (c.encode_categories, c.ENCODE_CATEGORIES_SQL),
    (c.train_test_split, c.TRAIN_TEST_SPLIT_SQL),
    (c.naive_bayes_fit, c.NAIVE_BAYES_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data)


@pytest.fixture(scope="module")
def frames(spark, sf001):
    s = c.with_split(c.subscribers(spark, sf001)).toPandas()
    scores = c.naive_bayes_scores(spark, sf001).toPandas().set_index("customerID")
    return s, scores


def _brute_force_nb(s: pd.DataFrame) -> pd.Series:
    train, test = s[s.split == "train"], s[s.split == "test"]
    out = {}
    for _, row in test.iterrows():
        score = {}
        for k in (0, 1):
            tk = train[train.label == k]
            v = len(tk) / len(train)
            for f in c.CATEGORICAL:
                if (train[f] == row[f]).sum() == 0:
                    v *= 1e-6
                else:
                    v *= (tk[f] == row[f]).sum() / len(tk)
            for f in c.NUMERIC:
                m, sd = tk[f].mean(), tk[f].std(ddof=1)
                v *= math.exp(-0.5 * ((row[f] - m) / sd) ** 2) / (sd * math.sqrt(2 * math.pi))
            score[k] = v
        tot = score[0] + score[1]
        out[row.customerID] = score[1] / tot if tot > 0 else None
    return pd.Series(out)


def test_naive_bayes_scores_match_brute_force(frames):
    s, scores = frames
    want = _brute_force_nb(s)
    got = scores.p_churn.reindex(want.index)
    assert np.allclose(got.to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-6,
                       equal_nan=True)
    assert ((scores.p_churn > 0.5).astype(int) == scores.predicted).all()


def test_expected_value_of_an_offer(spark, sf001, frames):
    scores, got = frames[1]["p_churn"], c.expected_value_scores(spark, sf001).toPandas().set_index("customerID")
    assert got.index.is_unique and set(got.index) == set(scores.index)
    expected = (scores * 2000 * 0.4 - 300).reindex(got.index)
    np.testing.assert_allclose(got["ev"], expected, rtol=1e-9, atol=1e-9)


def test_roc_auc_is_pairwise_probability(spark, sf001, frames):
    _, scores = frames
    sc = scores.dropna(subset=["p_churn"])
    pos, neg = sc[sc.actual == 1].p_churn.to_numpy(), sc[sc.actual == 0].p_churn.to_numpy()
    diff = pos[:, None] - neg[None, :]
    want = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg))
    assert np.isclose(c.roc_auc(spark, sf001).first().auc, want)
    roc = c.roc_curve(spark, sf001).toPandas()
    assert roc.threshold.iloc[0] == float("inf") and roc.fpr.iloc[0] == 0
    assert np.isclose(roc.fpr.iloc[-1], 1) and np.isclose(roc.tpr.iloc[-1], 1)
    assert np.isclose(np.trapezoid(roc.tpr, roc.fpr), want)


def test_metrics_and_campaign(spark, sf001, frames):
    _, scores = frames
    m = c.naive_bayes_evaluate(spark, sf001).first()
    a, p = scores.actual, scores.predicted
    assert m.tp == ((a == 1) & (p == 1)).sum() and m.tn == ((a == 0) & (p == 0)).sum()
    assert np.isclose(m.accuracy, (m.tp + m.tn) / len(scores))
    ev = scores.p_churn * 2000 * 0.4 - 300
    cand = ev[ev > 0].sort_values(ascending=False)
    t = c.budget_targets(spark, sf001).toPandas()
    assert len(t) == min(166, len(cand)) and list(t["rank"]) == list(range(1, len(t) + 1))
    assert np.isclose(t.ev.sum(), cand.iloc[:166].sum())
    summ = c.campaign_summary(spark, sf001).first()
    assert summ.n_targeted == len(t) and np.isclose(summ.total_ev, t.ev.sum())
    grid = c.sensitivity_grid(spark, sf001).toPandas()
    assert len(grid) == 8
    for r in grid.itertuples():
        e = (scores.p_churn * r.clv * r.success - r.cost).dropna()
        e = e[e > 0].sort_values(ascending=False).iloc[: 50000 // r.cost]
        assert r.n_targeted == len(e) and np.isclose(r.total_ev, e.sum())
    seg = c.risk_value_segments(spark, sf001).toPandas()
    assert sorted(seg.segment) == ["HV_HR", "HV_LR", "LV_HR", "LV_LR"]
    assert np.allclose(seg.expected_gain, 0.4 * seg.expected_loss - 300 * seg.n)


def test_gaussian_nb_evaluate_runs(spark, sf001):
    m = c.gaussian_nb_evaluate(spark, sf001).first()
    assert m.tn + m.fp + m.fn + m.tp > 0 and 0 <= m.accuracy <= 1


def test_unseen_and_one_class_values(spark):
    from tablewise.operators.classify import naive_bayes_fit, naive_bayes_predict
    # made-up rows for the test: 'z' is unseen, 'y' is seen in class 1 only
    train = spark.createDataFrame([(0, "x", 1.0), (0, "x", 2.0), (1, "y", 3.0), (1, "x", 4.0)],
                                  "label int, f string, n double")
    test = spark.createDataFrame([("x", 2.5), ("y", 2.5), ("z", 2.5)], "f string, n double")
    model = naive_bayes_fit(train, "label", ["f"], ["n"])
    out = {r.f: r.p_churn for r in naive_bayes_predict(test, model, ["f"], ["n"]).collect()}
    assert out["y"] == 1.0
    assert 0 < out["x"] < 1 and 0 < out["z"] < 1


def test_naive_bayes_model_is_stored(spark):
    model = c.naive_bayes_fit(spark, data_dir("sf0.001"))
    files = model.inputFiles()
    assert files and all("naive-bayes-model" in f for f in files)
    assert spark.read.parquet(*files).count() == model.count() > 0
