"""Linear and logistic regression from summed cross products.

Spark reduces the data to sufficient statistics in one hash aggregate per
model group (n, sum x_i x_j, sum x_i y, sum y^2), with partial aggregation
before the shuffle.  Only the resulting k x k systems are solved in Python,
one row per group inside ``mapInPandas``; nothing row-level leaves Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import dist


def _design(df: DataFrame, keys: Sequence[str], y: Column, xs: dict[str, Column]) -> DataFrame:
    return df.select(*keys, y.cast("double").alias("_y"),
                     *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(xs.values())])


def _sum_columns(k: int) -> dict[str, Column]:
    """The cross-product sums of a design with ``k`` terms, by name."""
    out = {"_n": F.count("_y"), "_yy": F.sum(F.col("_y") * F.col("_y")), "_sy": F.sum("_y")}
    for i in range(k):
        out[f"_xy{i}"] = F.sum(F.col(f"_x{i}") * F.col("_y"))
        for j in range(i, k):
            out[f"_xx{i}_{j}"] = F.sum(F.col(f"_x{i}") * F.col(f"_x{j}"))
    return out


def design_sums(df: DataFrame, groups: Sequence[str], y: Column,
                xs: dict[str, Column]) -> DataFrame:
    """Cross-product sums of the complete cases of each group.

    ``xs`` maps term name -> column (include the intercept as ``lit(1.0)``).
    """
    design = _design(df, groups, y, xs).dropna(subset=["_y"] + [f"_x{i}" for i in range(len(xs))])
    return design.groupBy(*groups).agg(*[c.alias(name) for name, c in _sum_columns(len(xs)).items()])


def running_design_sums(series: DataFrame, key: str, y: Column, xs: dict[str, Column]) -> DataFrame:
    """For every row of a short series, the sums over the complete cases up to
    and including it in the order of ``key``: what ``ols_from_sums`` needs to
    fit the series anew from each of its places, in one pass."""
    design = _design(series, [key], y, xs)
    names = design.columns[1:]
    complete = ~F.greatest(*[F.col(c).isNull() for c in names])
    design = design.select(key, *[F.when(complete, F.col(c)).alias(c) for c in names])
    so_far = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return design.select(key, *[c.over(so_far).alias(name) for name, c in _sum_columns(len(xs)).items()])


FIT_FIELDS = [
    T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("rss", T.DoubleType()), T.StructField("tss", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()), T.StructField("sigma", T.DoubleType()),
    T.StructField("df_resid", T.DoubleType()), T.StructField("f_stat", T.DoubleType()),
    T.StructField("df1", T.IntegerType()), T.StructField("df2", T.IntegerType()),
    T.StructField("p_model", T.DoubleType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("std_error", T.ArrayType(T.DoubleType())),
    T.StructField("t_stat", T.ArrayType(T.DoubleType())),
    T.StructField("p_value", T.ArrayType(T.DoubleType())),
    T.StructField("conf_low", T.ArrayType(T.DoubleType())),
    T.StructField("conf_high", T.ArrayType(T.DoubleType())),
    T.StructField("xtx_inv", T.ArrayType(T.DoubleType())),
]


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and not np.isfinite(v)) else float(v)


def _solve_one(row: pd.Series, names: list[str], has_intercept: bool, min_df: int) -> dict:
    k = len(names)
    n = int(row["_n"])
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"_xx{i}_{j}"]
    xty = np.array([row[f"_xy{i}"] for i in range(k)], dtype=float)
    yy, sy = float(row["_yy"]), float(row["_sy"])
    # drop all-zero columns (a level absent from the data is not estimable)
    keep = [i for i in range(k) if xtx[i, i] > 0]
    out = {"n": n, "terms": names}
    nan = [None] * k
    empty = dict(k=len(keep), rss=None, tss=None, r_squared=None, sigma=None, df_resid=None,
                 f_stat=None, df1=None, df2=None, p_model=None, beta=nan, std_error=nan,
                 t_stat=nan, p_value=nan, conf_low=nan, conf_high=nan, xtx_inv=[None] * (k * k))
    out.update(empty)
    if not keep or n == 0:
        return out
    a = xtx[np.ix_(keep, keep)]
    try:
        inv = np.linalg.inv(a)
        if not np.all(np.isfinite(inv)) or np.linalg.cond(a) > 1e14:
            raise np.linalg.LinAlgError
    except np.linalg.LinAlgError:
        return out
    b = inv @ xty[keep]
    kk = len(keep)
    rss = max(yy - float(b @ xty[keep]), 0.0)
    tss = yy - sy * sy / n if has_intercept else yy
    dfr = n - kk
    beta = [None] * k
    for pos, i in enumerate(keep):
        beta[i] = float(b[pos])
    inv_full = [None] * (k * k)
    for pi, i in enumerate(keep):
        for pj, j in enumerate(keep):
            inv_full[i * k + j] = float(inv[pi, pj])
    out.update(k=kk, rss=rss, tss=tss, beta=beta, xtx_inv=inv_full,
               r_squared=_nan_to_none(1.0 - rss / tss) if tss > 0 else None)
    if dfr < min_df or dfr <= 0:
        out["df_resid"] = float(dfr)
        return out
    s2 = rss / dfr
    tq = dist.t_quantile(0.975, dfr)
    se, tt, pp, lo, hi = [None] * k, [None] * k, [None] * k, [None] * k, [None] * k
    for pos, i in enumerate(keep):
        v = s2 * inv[pos, pos]
        if v > 0:
            se[i] = float(np.sqrt(v))
            tt[i] = beta[i] / se[i]
            pp[i] = dist.t_two_sided(tt[i], dfr)
        elif v == 0:
            se[i] = 0.0
        lo[i] = beta[i] - tq * se[i] if se[i] is not None else None
        hi[i] = beta[i] + tq * se[i] if se[i] is not None else None
    df1 = kk - 1 if has_intercept else kk
    f = p_model = None
    if df1 > 0 and rss > 0:
        f = ((tss - rss) / df1) / s2
        p_model = dist.f_sf(f, df1, dfr)
    out.update(sigma=float(np.sqrt(s2)), df_resid=float(dfr), f_stat=_nan_to_none(f),
               df1=df1 if df1 > 0 else None, df2=dfr, p_model=_nan_to_none(p_model),
               std_error=se, t_stat=tt, p_value=pp, conf_low=lo, conf_high=hi)
    return out


def ols_from_sums(sums: DataFrame, groups: Sequence[str], names: Sequence[str],
                  has_intercept: bool = True, min_df: int = 1) -> DataFrame:
    """Solve each group's normal equations; one fit row per group.

    Result columns: the group columns, then n, k, rss, tss, r_squared,
    sigma, df_resid, f_stat, df1, df2, p_model and per-term arrays
    (terms, beta, std_error, t_stat, p_value, conf_low, conf_high) plus the
    flattened (X'X)^-1 for interval computations.
    """
    from tidewater.session import ship_package
    ship_package(sums.sparkSession)
    names = list(names)
    group_fields = [sums.schema[g] for g in groups]
    schema = T.StructType(group_fields + FIT_FIELDS)

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                fit = _solve_one(row, names, has_intercept, min_df)
                rows.append({**{g: row[g] for g in groups}, **fit})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return sums.mapInPandas(solve, schema)


def ols(df: DataFrame, groups: Sequence[str], y: Column, xs: dict[str, Column],
        has_intercept: bool = True, min_df: int = 1) -> DataFrame:
    """Per-group least squares: complete cases -> sums -> solve."""
    return ols_from_sums(design_sums(df, groups, y, xs), groups, list(xs), has_intercept, min_df)


def term_rows(fit: DataFrame, groups: Sequence[str], term: str | None = None) -> DataFrame:
    """Explode the per-term arrays of ``ols`` fits into one row per term."""
    cols = ["beta", "std_error", "t_stat", "p_value", "conf_low", "conf_high"]
    z = F.arrays_zip(F.col("terms").alias("term"), *[F.col(c).alias(c) for c in cols])
    out = fit.select(*groups, "n", "df_resid", F.inline(z))
    if term is not None:
        out = out.where(F.col("term") == term)
    return out.withColumnRenamed("beta", "estimate")


def design_vector(xs: dict[str, Column]) -> Column:
    """The row's design values as one array<double>, in term order."""
    return F.array(*[c.cast("double") for c in xs.values()])


def fitted_value(xs: dict[str, Column], beta_col: str = "beta") -> Column:
    """x'beta for a row carrying its group's coefficient array (null
    coefficients of dropped columns count as 0).  Written as one array
    expression, so its size does not grow with the number of terms."""
    products = F.zip_with(F.col(beta_col), design_vector(xs),
                          lambda b, x: F.coalesce(b, F.lit(0.0)) * x)
    return F.aggregate(products, F.lit(0.0), lambda acc, t: acc + t)


def leverage(xs: dict[str, Column], inv_col: str = "xtx_inv") -> Column:
    """x'(X'X)^-1 x for a row, from the flattened inverse (null entries of
    dropped columns count as 0), as a nested array fold over k x k."""
    k = len(xs)
    x = design_vector(xs)
    idx = F.sequence(F.lit(0), F.lit(k - 1))
    inv = F.col(inv_col)

    def row_term(i: Column) -> Column:
        inner = F.aggregate(idx, F.lit(0.0), lambda a, j: a + F.coalesce(
            F.element_at(inv, i * k + j + 1), F.lit(0.0)) * F.element_at(x, j + 1))
        return F.element_at(x, i + 1) * inner

    return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + row_term(i))


# ---------------------------------------------------------------- logistic

# How far a row may lie on the wrong side of a separating combination, as a
# share of the largest distance, to allow for rounding.
SEPARATION_TOLERANCE = 1e-7


def logistic_fit(df: DataFrame, y: str, xs: Sequence[str], category: str | None = None,
                 levels: Sequence[str] = (), max_iter: int = 50, tol: float = 1e-12,
                 cache: bool = True) -> dict:
    """Unpenalised maximum likelihood for a logistic model by Newton-Raphson.

    ``df`` holds complete rows with a 0/1 column ``y`` and numeric design
    columns ``xs`` (include a constant column for the intercept).  An
    optional ``category`` column adds one dummy per entry of ``levels``
    (rows of any other level form the reference).  Each iteration is one
    Spark aggregate grouped by category (dummies are exclusive, so the
    information matrix is assembled from per-category blocks of sums); only
    k x k numbers reach Python.  Iteration stops when the Newton decrement
    falls below ``tol``; the covariance is the inverse information of the
    last pass.  Returns beta (numeric terms, then one per level), covariance
    (inverse observed information) and n.  The design is persisted for the
    iterations unless ``cache`` is false (for a ``df`` the caller has
    persisted already).

    Beta and covariance are None where no unique finite estimate exists: no
    rows, linearly dependent terms, or classes that some combination of the
    terms separates (one class only, for example).  In separated data each
    Newton step leads further along such a combination, so every pass also
    tests whether the step before it puts no row on the wrong side.
    """
    from tidewater.session import ship_package
    ship_package(df.sparkSession)
    p_num = len(xs)
    levels = list(levels)
    k = p_num + len(levels)
    cat = F.col(category) if category else F.lit(None).cast("string")
    data = df.select(F.col(y).cast("double").alias("_y"), cat.alias("_cat"),
                     *[F.col(x).cast("double").alias(f"_x{i}") for i, x in enumerate(xs)])
    if cache:
        data = data.persist()
    def linear(b: np.ndarray) -> Column:
        eta = sum((F.lit(float(b[i])) * F.col(f"_x{i}") for i in range(p_num)), F.lit(0.0))
        if levels:
            offsets = F.create_map(*[v for j, lv in enumerate(levels)
                                     for v in (F.lit(lv), F.lit(float(b[p_num + j])))])
            eta = eta + F.coalesce(F.element_at(offsets, F.col("_cat")), F.lit(0.0))
        return eta

    def sums(b: np.ndarray, last_step: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, bool]:
        """Rows, gradient and information at ``b``, and whether ``last_step``
        separates the classes."""
        p = 1.0 / (1.0 + F.exp(-linear(b)))
        w = p * (1.0 - p)
        r = F.col("_y") - p
        moved = linear(last_step)
        # Positive for a row that the step moved away from its own class.
        wrong = F.when(F.col("_y") == 1, -moved).otherwise(moved)
        aggs = [F.count(F.lit(1)).alias("n"), F.max(wrong).alias("wrong"), F.max(F.abs(moved)).alias("moved")]
        for i in range(p_num):
            aggs.append(F.sum(F.col(f"_x{i}") * r).alias(f"g{i}"))
            aggs.append(F.sum(w * F.col(f"_x{i}")).alias(f"wx{i}"))
            for j in range(i, p_num):
                aggs.append(F.sum(w * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"h{i}_{j}"))
        aggs += [F.sum(r).alias("gr"), F.sum(w).alias("sw")]
        rows = data.groupBy("_cat").agg(*aggs).collect()  # one row per category
        grad = np.zeros(k)
        info = np.zeros((k, k))
        index = {lv: p_num + j for j, lv in enumerate(levels)}
        for row in rows:
            for i in range(p_num):
                grad[i] += row[f"g{i}"]
                for j in range(i, p_num):
                    info[i, j] += row[f"h{i}_{j}"]
            c = index.get(row["_cat"])
            if c is not None:
                grad[c] += row["gr"]
                info[c, c] += row["sw"]
                for i in range(p_num):
                    info[i, c] += row[f"wx{i}"]
        info = np.triu(info) + np.triu(info, 1).T
        widest = max((row["moved"] for row in rows), default=0.0)
        separated = widest > 0 and max(row["wrong"] for row in rows) <= SEPARATION_TOLERANCE * widest
        return sum(row["n"] for row in rows), grad, info, separated

    beta, delta, cov, found = np.zeros(k), np.zeros(k), None, False
    try:
        for turn in range(max_iter):
            n, grad, info, separated = sums(beta, delta)
            if not n or separated or (turn == 0 and not _independent(info)):
                break
            try:
                delta = np.linalg.solve(info, grad)
            except np.linalg.LinAlgError:
                break
            beta = beta + delta
            # Newton decrement: delta' grad = delta' info delta is the squared
            # length of the step in standard-error units; after a step that
            # small the remaining error is of the order of its square, and
            # the information changes too little to need another pass.
            if float(delta @ grad) < tol:
                found = True
                cov = np.linalg.inv(info)
                break
    finally:
        if cache:
            data.unpersist()
    return {"beta": beta if found else None, "cov": cov, "n": n, "names": list(xs) + levels}


def _independent(info: np.ndarray) -> bool:
    """Whether no term is a linear combination of the others, from the
    information at zero, which is a quarter of X'X."""
    size = np.sqrt(np.diag(info))
    return bool(size.all()) and np.linalg.cond(info / np.outer(size, size)) < 1e13


def logistic_probability(fit: dict, x: Sequence[float]) -> float | None:
    """Predicted probability at the design values ``x`` (None without a fit)."""
    if fit["beta"] is None:
        return None
    eta = float(np.dot(fit["beta"], x))
    return float(1.0 / (1.0 + np.exp(-eta)) if eta >= 0 else np.exp(eta) / (1.0 + np.exp(eta)))


def logistic_terms(spark: SparkSession, fit: dict, term_names: Sequence[str]) -> DataFrame:
    """Coefficient table of a logistic fit: estimate, std_error, z, p,
    odds ratio and Wald limits on the odds scale."""
    rows = []
    cov = fit["cov"]
    for i, name in enumerate(term_names):
        est = float(fit["beta"][i]) if fit["beta"] is not None else None
        se = float(np.sqrt(cov[i, i])) if cov is not None and cov[i, i] > 0 else None
        z = est / se if se else None
        p = dist.normal_two_sided(z) if z is not None else None
        rows.append((name, est, se, z, p,
                     float(np.exp(est)) if est is not None else None,
                     float(np.exp(est - 1.959964 * se)) if se else None,
                     float(np.exp(est + 1.959964 * se)) if se else None, int(fit["n"])))
    schema = ("term string, estimate double, std_error double, z double, p_value double, "
              "odds_ratio double, conf_low double, conf_high double, n bigint")
    return spark.createDataFrame(rows, schema)
