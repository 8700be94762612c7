"""Distribution functions for test statistics.

Spark SQL has no t, F or studentized-range distribution, so p-values and
critical values are computed with NumPy.  They are applied with pandas UDFs
to result rows (one row per model term or test), never to raw data.
"""

from __future__ import annotations

import functools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NORMAL = NormalDist()


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """Upper tail P(T > t) of Student's t."""
    if t is None or df is None or not (df > 0) or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    return min(1.0, 2.0 * t_sf(abs(t), df))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the tail function."""
    if not (0.0 < p < 1.0) or not (df > 0):
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    target = 1.0 - p if upper else p
    lo, hi = 0.0, 1.0
    while t_sf(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if upper else -q


def f_sf(f: float, df1: float, df2: float) -> float:
    """Upper tail P(F > f) of the F distribution."""
    if not (df1 > 0 and df2 > 0) or f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    return _NORMAL.inv_cdf(p)


# Gauss-Legendre nodes for the studentized range integrals.
_GL_X, _GL_W = np.polynomial.legendre.leggauss(32)


_PHI_X = np.linspace(-40.0, 40.0, 80001)
_PHI_Y: np.ndarray | None = None


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF by interpolation in a table computed once
    (step 0.001: interpolation error below 1e-7)."""
    global _PHI_Y
    if _PHI_Y is None:
        _PHI_Y = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in _PHI_X])
    return np.interp(x, _PHI_X, _PHI_Y)


def _range_cdf_inf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w) for each w (infinite df)."""
    z = np.linspace(-8.0, 8.0, 801)
    dz = z[1] - z[0]
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cdf = _phi_cdf(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    shifted = _phi_cdf(z[None, :] - w[:, None])
    integrand = phi[None, :] * np.clip(cdf[None, :] - shifted, 0.0, 1.0) ** (k - 1)
    return np.minimum(1.0, k * np.trapezoid(integrand, dx=dz, axis=1))


def tukey_sf_many(qs, k: int, df: float) -> np.ndarray:
    """Upper tail of the studentized range distribution with k means and df
    degrees of freedom for several q at once (one shared integration grid);
    nan where q is missing or the arguments are out of range."""
    qs = np.atleast_1d(np.asarray(qs, dtype=float))
    out = np.full(qs.shape, np.nan)
    if k < 2 or not (df > 0):
        return out
    ok = ~np.isnan(qs)
    out[ok & (qs <= 0)] = 1.0
    pos = ok & (qs > 0)
    if not pos.any():
        return out
    # Integrate P(range <= q * S) over U = df * S^2 ~ chi-square(df),
    # with composite Gauss-Legendre over the bulk of U's density.
    spread = 12.0 * math.sqrt(2.0 * df)
    edges = np.linspace(max(0.0, df - spread), df + spread + 30.0, 9)
    u = np.concatenate([0.5 * (b - a) * _GL_X + 0.5 * (b + a)
                        for a, b in zip(edges[:-1], edges[1:])])
    wu = np.concatenate([0.5 * (b - a) * _GL_W for a, b in zip(edges[:-1], edges[1:])])
    u = np.maximum(u, 1e-300)
    log_dens = ((df / 2.0 - 1.0) * np.log(u) - u / 2.0
                - (df / 2.0) * math.log(2.0) - math.lgamma(df / 2.0))
    q = qs[pos]
    inner = _range_cdf_inf((q[:, None] * np.sqrt(u / df)[None, :]).ravel(), k).reshape(len(q), len(u))
    cdf = inner @ (wu * np.exp(log_dens))
    out[pos] = np.clip(1.0 - cdf, 0.0, 1.0)
    return out


def tukey_sf(q: float, k: int, df: float) -> float:
    """Upper tail of the studentized range distribution with k means, df."""
    if q is None:
        return float("nan")
    return float(tukey_sf_many([q], k, df)[0])


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    rows = zip(*(s.to_numpy(dtype=float, na_value=np.nan) for s in series))
    out = [fn(*vals) if not any(math.isnan(v) for v in vals) else np.nan for vals in rows]
    return pd.Series(out, dtype=float).where(lambda s: ~s.isna(), None)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_two_sided, t, df)


@F.pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_quantile, p, df)


@F.pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return _vectorise(f_sf, f, df1, df2)


def _d(c) -> Column:
    from tidewater.session import ship_package
    ship_package()
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def t_p_two_sided(t, df) -> Column:
    """Two-sided p-value of a t statistic (null when either input is null)."""
    return _t_two_sided_udf(_d(t), _d(df))


def t_crit(p: float, df) -> Column:
    """Quantile p of Student's t with df degrees of freedom."""
    return _t_quantile_udf(F.lit(float(p)), _d(df))


def f_p_upper(f, df1, df2) -> Column:
    return _f_sf_udf(_d(f), _d(df1), _d(df2))


# Coefficients, constant term first, of the rational approximation AS 241
# (PPND16) of the normal quantile: near the middle, further out, and far out.
MIDDLE = ((3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
           4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3),
          (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3))
OUTER = ((1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
          1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4),
         (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
          1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9))
FAR = ((6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
        2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7),
       (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
        7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15))


def _ratio(parts: tuple[tuple[float, ...], tuple[float, ...]], x: Column) -> Column:
    over, under = (functools.reduce(lambda total, c: total * x + c, reversed(p[:-1]), F.lit(p[-1])) for p in parts)
    return over / under


def normal_q(p) -> Column:
    """Normal quantile of a probability (null outside 0 to 1), as a plain
    column expression with an error below 1e-15 of the value."""
    p = (F.col(p) if isinstance(p, str) else p).cast("double")
    q = p - 0.5
    tail = F.sqrt(-F.log(F.least(p, 1 - p)))
    outside = F.when(tail <= 5, _ratio(OUTER, tail - 1.6)).otherwise(_ratio(FAR, tail - 5))
    value = F.when(F.abs(q) <= 0.425, q * _ratio(MIDDLE, 0.180625 - q * q)).otherwise(F.signum(q) * outside)
    return F.when((p > 0) & (p < 1), value)
