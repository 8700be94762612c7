"""Random-intercept linear mixed model fitted by REML from summed statistics.

Model per fit group g (for instance a test): y = X beta + b_subject + e,
b ~ N(0, s_b^2), e ~ N(0, s^2), with X the cell-mean coding of a
two-factor design (every row lies in exactly one cell).  With
lambda = s_b^2 / s^2 the inverse covariance of a subject with n rows is
(I - c J) / s^2, c = lambda / (1 + n lambda), which depends only on n.  So
Spark reduces the data to sums per (group, subject size n):

    sum of cell counts, sum c_i c_i', sum of cell sums s_i,
    sum c_i (1'y_i), sum y'y, sum (1'y_i)^2, number of subjects

(c_i: the subject's cell counts).  Any lambda then costs only k x k
algebra, and the profiled REML criterion

    (N - p) ln RSS(lambda) + sum m_n ln(1 + n lambda) + ln |A(lambda)|

is minimised in one dimension inside ``applyInPandas`` (one small pandas
frame per fit group: one row per distinct subject size).  Fixed effects of
any coding are linear maps of the cell means, so every reference level and
every contrast comes from this single fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import dist


def subject_size_sums(df: DataFrame, group: str, subject: str, cell: str, y: str,
                      cells: Sequence[str]) -> DataFrame:
    """Two aggregates: per (group, subject), then per (group, subject size)."""
    k = len(cells)
    per_subject = df.groupBy(group, subject).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sy"), F.sum(F.col(y) * F.col(y)).alias("syy"),
        *[F.count_if(F.col(cell) == c).alias(f"c{j}") for j, c in enumerate(cells)],
        *[F.sum(F.when(F.col(cell) == c, F.col(y))).alias(f"s{j}") for j, c in enumerate(cells)])
    per_subject = per_subject.fillna(0.0, subset=[f"s{j}" for j in range(k)])
    aggs = [F.count(F.lit(1)).alias("m"), F.sum("syy").alias("yy"),
            F.sum(F.col("sy") * F.col("sy")).alias("y2")]
    for j in range(k):
        aggs += [F.sum(f"c{j}").alias(f"d{j}"), F.sum(f"s{j}").alias(f"S{j}"),
                 F.sum(F.col(f"c{j}") * F.col("sy")).alias(f"cy{j}")]
        for l in range(j, k):
            aggs.append(F.sum(F.col(f"c{j}") * F.col(f"c{l}")).alias(f"cc{j}_{l}"))
    return per_subject.groupBy(group, "n").agg(*aggs)


def _pieces(pdf: pd.DataFrame, k: int):
    rows = []
    for _, r in pdf.iterrows():
        cc = np.zeros((k, k))
        for j in range(k):
            for l in range(j, k):
                cc[j, l] = cc[l, j] = r[f"cc{j}_{l}"]
        rows.append(dict(n=float(r["n"]), m=float(r["m"]), yy=float(r["yy"]), y2=float(r["y2"]),
                         d=np.array([r[f"d{j}"] for j in range(k)], dtype=float),
                         S=np.array([r[f"S{j}"] for j in range(k)], dtype=float),
                         cy=np.array([r[f"cy{j}"] for j in range(k)], dtype=float), cc=cc))
    return rows


def _system(pieces, lam: float, keep: np.ndarray):
    k = len(keep)
    a = np.zeros((k, k))
    b = np.zeros(k)
    q = 0.0
    logdet_v = 0.0
    for p in pieces:
        c = lam / (1.0 + p["n"] * lam)
        a += np.diag(p["d"][keep]) - c * p["cc"][np.ix_(keep, keep)]
        b += p["S"][keep] - c * p["cy"][keep]
        q += p["yy"] - c * p["y2"]
        logdet_v += p["m"] * math.log1p(p["n"] * lam)
    return a, b, q, logdet_v


def _criterion(pieces, lam, keep, n_obs):
    a, b, q, logdet_v = _system(pieces, lam, keep)
    sign, logdet_a = np.linalg.slogdet(a)
    if sign <= 0:
        return math.inf
    beta = np.linalg.solve(a, b)
    rss = q - float(b @ beta)
    if rss <= 0:
        return math.inf
    return (n_obs - len(keep)) * math.log(rss) + logdet_v + logdet_a


def reml_fit(pieces, k: int):
    """Returns (cell indices kept, beta, cov, n_obs, n_subjects, s_b, s) or None."""
    if not pieces:
        return None
    d = sum(p["d"] for p in pieces)
    keep = np.where(d > 0)[0]
    n_obs = float(sum(p["n"] * p["m"] for p in pieces))
    n_sub = float(sum(p["m"] for p in pieces))
    if len(keep) == 0 or n_obs - len(keep) < 1:
        return None

    def f(theta):
        return _criterion(pieces, math.exp(theta), keep, n_obs)

    grid = np.linspace(-12.0, 8.0, 81)
    vals = [f(t) for t in grid]
    i = int(np.argmin(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    gr = (math.sqrt(5) - 1) / 2
    x1, x2 = hi - gr * (hi - lo), lo + gr * (hi - lo)
    f1, f2 = f(x1), f(x2)
    for _ in range(100):
        if f1 < f2:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - gr * (hi - lo)
            f1 = f(x1)
        else:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + gr * (hi - lo)
            f2 = f(x2)
        if hi - lo < 1e-10:
            break
    theta = 0.5 * (lo + hi)
    lam = math.exp(theta)
    if _criterion(pieces, 0.0, keep, n_obs) <= f(theta):
        lam = 0.0
    a, b, q, _ = _system(pieces, lam, keep)
    inv = np.linalg.inv(a)
    beta = inv @ b
    rss = q - float(b @ beta)
    s2 = rss / (n_obs - len(keep))
    return keep, beta, s2 * inv, n_obs, n_sub, math.sqrt(lam * s2), math.sqrt(s2)


TERM_SCHEMA = T.StructType([
    T.StructField("fit_group", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("ref_a", T.StringType()), T.StructField("ref_b", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("df", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("p_adj", T.DoubleType()), T.StructField("n_obs", T.LongType()),
    T.StructField("n_ids", T.LongType()), T.StructField("sigma_id", T.DoubleType()),
    T.StructField("sigma_resid", T.DoubleType()),
])


def two_factor_mixed(df: DataFrame, group: str, subject: str, factor_a: str, factor_b: str, y: str,
                     levels_a: Sequence[str], levels_b: Sequence[str],
                     references: Sequence[tuple[str, str]] = (), contrasts: bool = False) -> DataFrame:
    """Fit y ~ a * b + (1 | subject) per ``group`` by REML.

    Returns long rows of two kinds: for each pair of reference levels
    (ref_a, ref_b) in ``references`` 'term' rows with treatment-coded fixed
    effects (names 'intercept', 'a=x', 'b=y', 'a=x:b=y' using the factor
    column names), and with ``contrasts`` 'contrast' rows with all pairwise
    differences of factor a within each level of b ('x2 - x1'), with t
    p-values on n_obs - p df and Tukey-adjusted p over the contrasts of that
    level.  The model is fitted once, however many references there are.
    """
    from tidewater.session import ship_package
    ship_package(df.sparkSession)
    levels_a, levels_b = list(levels_a), list(levels_b)
    cells = [f"{a}|{b}" for a in levels_a for b in levels_b]
    k = len(cells)
    data = df.select(F.col(group).cast("string").alias("_g"), F.col(subject).alias("_s"),
                     F.concat_ws("|", F.col(factor_a), F.col(factor_b)).alias("_cell"),
                     F.col(y).cast("double").alias("_y"))
    sums = subject_size_sums(data, "_g", "_s", "_cell", "_y", cells)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["_g"].iloc[0]
        res = reml_fit(_pieces(pdf, k), k)
        if res is None:
            return pd.DataFrame([], columns=[f.name for f in TERM_SCHEMA.fields])
        keep, beta, cov, n_obs, n_sub, s_b, s = res
        pos = {cells[i]: j for j, i in enumerate(keep)}
        dfree = n_obs - len(keep)
        common = dict(fit_group=g, n_obs=int(n_obs), n_ids=int(n_sub), sigma_id=s_b, sigma_resid=s)
        out = []

        def lin(weights):
            if any(c not in pos for c in weights):
                return None
            v = np.zeros(len(keep))
            for c, w in weights.items():
                v[pos[c]] += w
            return float(v @ beta), float(math.sqrt(max(v @ cov @ v, 0.0)))

        def cell(a, b):
            return f"{a}|{b}"

        def terms(ref_a, ref_b):
            yield "intercept", {cell(ref_a, ref_b): 1.0}
            for a in levels_a:
                if a != ref_a:
                    yield f"{factor_a}={a}", {cell(a, ref_b): 1.0, cell(ref_a, ref_b): -1.0}
            for b in levels_b:
                if b != ref_b:
                    yield f"{factor_b}={b}", {cell(ref_a, b): 1.0, cell(ref_a, ref_b): -1.0}
            for a in levels_a:
                for b in levels_b:
                    if a != ref_a and b != ref_b:
                        yield (f"{factor_a}={a}:{factor_b}={b}",
                               {cell(a, b): 1.0, cell(a, ref_b): -1.0, cell(ref_a, b): -1.0, cell(ref_a, ref_b): 1.0})

        for ref_a, ref_b in references:
            for name, w in terms(ref_a, ref_b):
                r = lin(w)
                if r is not None:
                    out.append(dict(common, kind="term", term=name, level=None, ref_a=ref_a, ref_b=ref_b,
                                    estimate=r[0], std_error=r[1], df=dfree, p_value=None, p_adj=None))
        for b in levels_b if contrasts else ():
            present = [a for a in levels_a if cell(a, b) in pos]
            rows = []
            for i, a1 in enumerate(present):
                for a2 in present[i + 1:]:
                    r = lin({cell(a2, b): 1.0, cell(a1, b): -1.0})
                    t = r[0] / r[1] if r[1] > 0 else None
                    p = dist.t_two_sided(t, dfree) if t is not None and dfree > 0 else None
                    padj = (dist.tukey_sf(abs(t) * math.sqrt(2.0), len(present), dfree)
                            if t is not None and dfree > 0 else None)
                    if len(present) == 2:
                        padj = p
                    rows.append(dict(common, kind="contrast", term=f"{a2} - {a1}", level=b, ref_a=None, ref_b=None, estimate=r[0],
                                     std_error=r[1], df=dfree, p_value=p, p_adj=padj))
            out.extend(rows)
        return pd.DataFrame(out, columns=[f.name for f in TERM_SCHEMA.fields])

    # The sums are a few rows per group, which adaptive execution would
    # coalesce into one task; an explicit partition count keeps the groups'
    # fits (the costly part) spread over tasks.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sums.repartition(n, "_g").groupBy("_g").applyInPandas(fit, TERM_SCHEMA)
