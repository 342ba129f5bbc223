"""Student's t quantiles as a vectorised pandas UDF.

Spark SQL has no t distribution. Quantiles are found by bisection on the t CDF, which is
written with the regularised incomplete beta function (continued fraction, modified Lentz
method). Degrees of freedom may be fractional. The UDF runs once per fitted group, not per
well, so its cost is negligible next to the aggregates that feed it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def _betacf(a, b, x, iters: int = 300):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-16):
            break
    return h


def incomplete_beta(a, b, x):
    """Regularised incomplete beta ``I_x(a, b)`` for arrays ``a, b > 0`` and ``0 <= x <= 1``."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    a, b, x = np.broadcast_arrays(a, b, x)
    lbeta = (_lgamma(a + b) - _lgamma(a) - _lgamma(b)).astype(float)
    xs = np.clip(x, 1e-300, 1 - 1e-16)
    front = np.exp(lbeta + a * np.log(xs) + b * np.log1p(-xs))
    direct = (x < (a + 1.0) / (a + b + 2.0))
    out = np.where(direct, front * _betacf(a, b, xs) / a,
                   1.0 - front * _betacf(b, a, 1.0 - xs) / b)
    return np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, out))


def t_upper_tail(t, dof):
    """``P(T > t)`` for ``t >= 0``."""
    t, dof = np.asarray(t, dtype=float), np.asarray(dof, dtype=float)
    return 0.5 * incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def t_quantile(p: float, dof) -> np.ndarray:
    """Quantile ``p`` (> 0.5) of Student's t with ``dof`` degrees of freedom; NaN if dof <= 0."""
    dof = np.asarray(dof, dtype=float)
    ok = np.isfinite(dof) & (dof > 0)
    d = np.where(ok, dof, 1.0)
    lo, hi = np.zeros_like(d), np.full_like(d, 1e7)
    tail = 1.0 - p
    for _ in range(120):
        mid = 0.5 * (lo + hi)
        above = t_upper_tail(mid, d) > tail
        lo, hi = np.where(above, mid, lo), np.where(above, hi, mid)
    return np.where(ok, 0.5 * (lo + hi), np.nan)


def t_quantile_column(p: float):
    """A pandas UDF ``dof -> t quantile p``; NULL for missing or non-positive dof."""

    @F.pandas_udf(DoubleType())
    def _q(dof: pd.Series) -> pd.Series:
        values = dof.to_numpy(dtype=float, na_value=np.nan)
        out = np.full(values.shape, np.nan)
        uniq, inverse = np.unique(values, return_inverse=True)
        if len(uniq):
            out = t_quantile(p, uniq)[inverse]
        return pd.Series(out).where(np.isfinite(out), None)

    return _q
