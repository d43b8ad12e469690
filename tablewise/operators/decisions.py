"""Decisions on scored rows: expected value of a retention offer, value by
risk segments, budget-limited targeting and its sensitivity.

A budget reaches at most floor(budget / cost) rows, so targeting is a
distributed top-k (``orderBy().limit(k)``) whose size is set by the budget,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expected_value(p: Column, clv: float = 2000, success: float = 0.4,
                   cost: float = 300) -> Column:
    """EV of targeting: p * clv * success - cost."""
    return p * clv * success - cost


def risk_value_segments(df: DataFrame, p: str, value: str, clv: float = 2000,
                        success: float = 0.4, cost: float = 300, value_cut: float = 70,
                        risk_cut: float = 0.6) -> DataFrame:
    """Count, expected loss and gain per value-by-risk quadrant; all four
    quadrants always appear."""
    hv = F.col(value) > value_cut
    hr = F.coalesce(F.col(p) > risk_cut, F.lit(False))
    seg = F.concat(F.when(hv, "HV").otherwise("LV"), F.lit("_"), F.when(hr, "HR").otherwise("LR"))
    pp = F.coalesce(F.col(p), F.lit(0.0))
    labels = ["HV_HR", "HV_LR", "LV_HR", "LV_LR"]
    aggs = []
    for i, lab in enumerate(labels):
        m = seg == lab
        aggs += [F.count_if(m).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(m, pp * clv)), F.lit(0.0)).alias(f"l{i}"),
                 F.coalesce(F.sum(F.when(m, pp * clv * success - cost)), F.lit(0.0)).alias(f"g{i}")]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(lab).alias("segment"), F.col(f"n{i}").alias("n"),
                               F.col(f"l{i}").cast("double").alias("expected_loss"),
                               F.col(f"g{i}").cast("double").alias("expected_gain"))
                      for i, lab in enumerate(labels)])
    return wide.select(F.inline(cells))


def budget_targets(df: DataFrame, ev: str, id_col: str, budget: float = 50000,
                   cost: float = 300) -> DataFrame:
    """The best floor(budget / cost) rows with ev > 0, ranked by ev
    descending then id; adds ``rank``."""
    k = int(budget // cost)
    top = df.where(F.col(ev) > 0).orderBy(F.desc(ev), F.asc(id_col)).limit(k)
    # at most k rows (a budget-set bound), so one window partition is fine
    w = Window.orderBy(F.desc(ev), F.asc(id_col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def campaign_summary(scored: DataFrame, targets: DataFrame, p: str, id_col: str,
                     risk_cut: float = 0.6) -> DataFrame:
    """Targets reached, their total EV, and the share of all high-risk rows
    they cover."""
    t = targets.select(id_col, "ev", F.lit(True).alias("_t"))
    j = scored.select(id_col, p).join(F.broadcast(t), id_col, "left")
    hr = F.coalesce(F.col(p) > risk_cut, F.lit(False))
    tg = F.coalesce(F.col("_t"), F.lit(False))
    agg = j.agg(F.count_if(tg).alias("n_targeted"),
                F.coalesce(F.sum(F.when(tg, F.col("ev"))), F.lit(0.0)).alias("total_ev"),
                F.count_if(hr & tg).alias("_hr_t"), F.count_if(hr).alias("_hr"))
    return agg.select("n_targeted", F.col("total_ev").cast("double"),
                      F.try_divide(F.col("_hr_t").cast("double"), F.col("_hr"))
                      .alias("high_risk_coverage"))


def sensitivity_grid(df: DataFrame, p: str, successes: Sequence[float] = (0.2, 0.4),
                     costs: Sequence[int] = (300, 500), clvs: Sequence[int] = (1500, 2000),
                     budget: float = 50000) -> DataFrame:
    """Campaign size and total EV for every (success, cost, clv) scenario.

    EV rises with p in every scenario, so each scenario targets a prefix of
    one ranking by p. The largest prefix any scenario can use is
    max(floor(budget / cost)); that top-k is taken once and every scenario
    is a conditional sum over it."""
    kmax = max(int(budget // c) for c in costs)
    top = df.where(F.col(p).isNotNull()).orderBy(F.desc(p)).limit(kmax)
    # kmax rows at most (a budget-set bound)
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc(p))))
    scen = list(product(successes, costs, clvs))
    aggs = []
    for i, (s, c, v) in enumerate(scen):
        e = F.col(p) * v * s - c
        pick = (F.col("_r") <= int(budget // c)) & (e > 0)
        aggs += [F.count_if(pick).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(pick, e)), F.lit(0.0)).alias(f"e{i}")]
    wide = ranked.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(float(s)).alias("success"), F.lit(int(c)).alias("cost"),
                               F.lit(int(v)).alias("clv"), F.col(f"n{i}").alias("n_targeted"),
                               F.col(f"e{i}").cast("double").alias("total_ev"))
                      for i, (s, c, v) in enumerate(scen)])
    return wide.select(F.inline(cells))
