"""Tail probabilities and quantiles of the normal, Student t, chi-square
and F distributions.

Column forms call the special functions of Apache Commons Math, which ships
with Spark, through SQL ``reflect``; they run inside the JVM on every row.
Scalar forms serve the few numbers a fitted model needs on the driver
(for example one t quantile for confidence intervals).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return F.when(z.isNotNull() & ~F.isnan(z),
                  0.5 * _reflect(_ERF, "erfc", z / F.lit(math.sqrt(2.0))))


def normal_ppf(u: Column) -> Column:
    """Standard normal quantile of u in (0, 1)."""
    return F.lit(math.sqrt(2.0)) * _reflect(_ERF, "erfInv", 2.0 * u - 1.0)


def t_sf(t: Column, dof: Column) -> Column:
    """P(T > t) for Student's t with ``dof`` degrees of freedom."""
    x = dof / (dof + t * t)
    half = 0.5 * _reflect(_BETA, "regularizedBeta", x, dof / 2.0, F.lit(0.5))
    return F.when(t.isNull() | dof.isNull() | F.isnan(t), None) \
            .when(t >= 0, half).otherwise(1.0 - half)


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    return F.when(f.isNotNull() & ~F.isnan(f) & (f >= 0),
                  _reflect(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


# --- scalar forms -----------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_sf_scalar(t: float, dof: float) -> float:
    half = 0.5 * betainc(dof / 2.0, 0.5, dof / (dof + t * t))
    return half if t >= 0 else 1.0 - half


def t_ppf_scalar(q: float, dof: float) -> float:
    """Quantile of Student's t by bisection on the upper tail."""
    target = 1.0 - q
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf_scalar(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_sf_scalar(f: float, d1: float, d2: float) -> float:
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
