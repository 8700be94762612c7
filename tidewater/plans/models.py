"""Models on the order fact: monthly revenue trend and season with forecast
and alerts, and logistic regressions of low ratings on delivery delay.

Series models run on the monthly aggregate (one row per month), so their
windows and cross joins see a few dozen rows whatever the order volume.
Logistic fits run Newton iterations whose every step is one Spark
aggregate of k x k sums over the fact rows (``operators.regression``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.operators import regression as reg
from tidewater.operators.ranking import exact_quantiles
from tidewater.plans.commerce import ORDER_FACT_SQL, macro_map, order_fact_build

# ---------------------------------------------------------- revenue series


def indexed_series(g: DataFrame, densify: bool = False) -> DataFrame:
    """(year_month, y) -> (year_month, y, time_index, moy, ref_moy): the
    series sorted, time_index 0, 1, ... by position, ref_moy = calendar
    month of the first series month.  The input has one row per month.

    With ``densify`` every calendar month between the first and the last
    gets a row (y null where the input has none), so a gap keeps its length
    in the time index; fits skip the null months."""
    if densify:
        span = g.agg(F.min("year_month").alias("_a"), F.max("year_month").alias("_b"))
        months = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("year_month"))
        g = months.join(g.select("year_month", "y"), "year_month", "left")  # one row per month each side
    w = Window.orderBy("year_month")  # one row per month: a tiny frame
    g = g.select("year_month", "y").withColumn("time_index", (F.row_number().over(w) - 1).cast("int"))
    first = g.agg(F.min("year_month").alias("_first"))
    return (g.crossJoin(F.broadcast(first))
            .withColumn("moy", F.month("year_month")).withColumn("ref_moy", F.month("_first")).drop("_first"))


def monthly_series(fact: DataFrame, value: Column | None = None, densify: bool = False) -> DataFrame:
    """The indexed monthly series of the fact (see ``indexed_series``).
    ``value`` defaults to revenue (unrounded sum of order value)."""
    g = fact.groupBy(F.col("order_month").alias("year_month")).agg(
        F.sum(F.col("total_order_value").cast("double")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    y = (F.col("revenue") if value is None else value).alias("y")
    return indexed_series(g.select("year_month", y), densify)


def trend_terms() -> dict[str, Column]:
    return {"intercept": F.lit(1.0), "time_index": F.col("time_index").cast("double")}


def season_terms() -> dict[str, Column]:
    """Trend plus one dummy per calendar month other than the reference; a
    month absent from the series gives an all-zero column that the solver
    drops (its effect is 0)."""
    xs = trend_terms()
    for m in range(1, 13):
        xs[f"month_{m}"] = F.when((F.col("moy") == m) & (F.col("ref_moy") != m), 1.0).otherwise(0.0)
    return xs


def _fit(series: DataFrame, xs: dict[str, Column]) -> DataFrame:
    return reg.ols(series, [], F.col("y"), xs)


def _with_fit(series: DataFrame, fit: DataFrame, xs: dict[str, Column]) -> DataFrame:
    j = series.crossJoin(F.broadcast(fit.select("beta", "xtx_inv", "sigma", "df_resid", "n", "r_squared")))
    return j.withColumn("fitted", reg.fitted_value(xs))


def revenue_series(spark: SparkSession, base: str, densify: bool = False) -> DataFrame:
    return monthly_series(order_fact_build(spark, base), densify=densify)


def revenue_trend_aic(spark: SparkSession, base: str) -> DataFrame:
    """Trend-only versus trend-plus-month models: R squared and AIC (both
    the coefficient-count and the variance-counted convention)."""
    s = revenue_series(spark, base)
    out = None
    for name, xs in (("trend", trend_terms()), ("trend_season", season_terms())):
        f = _fit(s, xs).select(F.lit(name).alias("model"), "n", "k", "rss", "r_squared")
        out = f if out is None else out.unionByName(f)
    aic = (F.col("n") * F.log(2 * math.pi * F.col("rss") / F.col("n")) + F.col("n") + 2 * F.col("k"))
    return out.select("model", "n", "k", "rss", "r_squared", aic.alias("aic_sm"), (aic + 2).alias("aic_r"))


def revenue_trend_band(spark: SparkSession, base: str) -> DataFrame:
    """Trend line with the 95% confidence band of the mean."""
    s = revenue_series(spark, base)
    xs = trend_terms()
    j = _with_fit(s, _fit(s, xs), xs)
    half = dist.t_crit(0.975, F.when(F.col("n") >= 3, F.col("n") - 2)) * F.col("sigma") * F.sqrt(reg.leverage(xs))
    j = j.withColumn("_h", F.when(F.col("n") >= 3, half))
    return j.select("year_month", F.col("y").alias("revenue"), "fitted",
                    (F.col("fitted") - F.col("_h")).alias("ci_low"), (F.col("fitted") + F.col("_h")).alias("ci_high"))


def kpi_deviation_alerts(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    """Months whose revenue is more than k residual SDs off the
    trend-plus-season fit."""
    return deviation_alerts_of(revenue_series(spark, base), k)


def deviation_alerts_of(series: DataFrame, k: float = 2.0) -> DataFrame:
    """Alert rows of an indexed monthly series (``indexed_series``)."""
    xs = season_terms()
    j = _with_fit(series, _fit(series, xs), xs)
    resid = F.col("y") - F.col("fitted")
    j = j.select("year_month", F.col("y").alias("revenue"), "fitted", resid.alias("residual"),
                 F.try_divide(resid, F.col("sigma")).alias("z"))
    return j.withColumn("alert", F.abs(F.col("z")) > k)


def revenue_forecast(spark: SparkSession, base: str, horizon: int = 12, densify: bool = False) -> DataFrame:
    """Next ``horizon`` calendar months from trend + month effects with 95%
    prediction intervals.  By default the time index counts the months
    present; ``densify`` counts calendar months, so gaps keep their length."""
    s = revenue_series(spark, base, densify)
    xs = season_terms()
    fit = _fit(s, xs)
    last = s.agg(F.max("year_month").alias("last"), F.max("time_index").alias("ti"),
                 F.first("ref_moy").alias("ref_moy"))
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("h"))
    fut = last.crossJoin(F.broadcast(steps)).select(
        F.add_months("last", F.col("h")).alias("year_month"), (F.col("ti") + F.col("h")).alias("time_index"),
        "ref_moy")
    fut = fut.withColumn("moy", F.month("year_month"))
    j = fut.crossJoin(F.broadcast(fit.select("beta", "xtx_inv", "sigma", "df_resid")))
    j = j.withColumn("forecast", reg.fitted_value(xs))
    half = dist.t_crit(0.975, "df_resid") * F.col("sigma") * F.sqrt(1 + reg.leverage(xs))
    j = j.withColumn("_h", half)
    return j.select("year_month", F.col("time_index").cast("int").alias("time_index"), "forecast",
                    (F.col("forecast") - F.col("_h")).alias("pi_low"), (F.col("forecast") + F.col("_h")).alias("pi_high"))


def aov_trend(spark: SparkSession, base: str) -> DataFrame:
    """Linear trend of monthly average order value, with fitted values."""
    fact = order_fact_build(spark, base)
    s = monthly_series(fact, F.col("revenue") / F.col("orders"))
    xs = trend_terms()
    j = _with_fit(s, _fit(s, xs), xs)
    return j.select("year_month", "time_index", F.col("y").alias("aov"), "fitted",
                    F.col("beta")[1].alias("slope"), F.col("beta")[0].alias("intercept"), "r_squared")

# ------------------------------------------------------------- logistic fits


@contextmanager
def _persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted for the duration of one fit: the Newton steps, the
    level scan and the point lookups all read it instead of rebuilding the
    order fact.  Results are small literal tables, so nothing refers to
    the cached rows after release."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _logit_rows(fact: DataFrame, extra: list[str]) -> DataFrame:
    rows = fact.where(F.col("total_order_value").isNotNull())
    for c in extra:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def category_logit_odds(spark: SparkSession, rows: DataFrame, category: str) -> DataFrame:
    """low_rating_flag ~ delay_flag + total_order_value + ``category``
    (treatment coding, the alphabetically first level as reference),
    reported as odds ratios.  A level whose rows are all one class has an
    infinite estimate: its rows are fitted perfectly by its own dummy, so
    the finite estimates are those of the fit without it, and its row
    reports nulls."""
    rows = rows.select("low_rating_flag", "delay_flag", F.col("total_order_value").cast("double").alias("value"),
                       F.col(category).alias("_level"))
    with _persisted(rows) as rows:
        # levels and their class balance: one row per level
        levels = rows.groupBy("_level").agg(F.count(F.lit(1)).alias("n"), F.sum("low_rating_flag").alias("s"))
        levels = sorted((r["_level"], r["n"], r["s"]) for r in levels.collect())
        n_all = sum(n for _, n, _ in levels)
        separated = {c for c, n, s in levels if s == 0 or s == n}
        ref = levels[0][0] if levels else None
        kept = [c for c, _, _ in levels if c not in separated]
        # With a separated reference every contrast to it is infinite: the
        # fit then uses the first kept level as its baseline and reports the
        # intercept and all level terms as null.
        ref_separated = ref in separated
        dummies = kept[1:] if ref_separated else [c for c in kept if c != ref]
        design = rows.where(F.col("_level").isin(kept)) if separated else rows
        design = design.select("low_rating_flag", F.lit(1.0).alias("intercept"),
                               F.col("delay_flag").cast("double").alias("delay_flag"),
                               F.col("value").alias("total_order_value"), "_level")
        fit = reg.logistic_fit(design, "low_rating_flag", ["intercept", "delay_flag", "total_order_value"],
                               category="_level", levels=dummies, cache=False)
    names = ["intercept", "delay_flag", "total_order_value"] + [f"{category}={c}" for c in dummies]
    fit["n"] = n_all
    out = reg.logistic_terms(spark, fit, names)
    infinite = [f"{category}={c}" for c, _, _ in levels if c != ref and c in separated]
    if ref_separated:
        infinite += ["intercept"] + [f"{category}={c}" for c in dummies]
        out = out.where(~F.col("term").isin(infinite))
    if infinite:
        nulls = spark.createDataFrame([(t, n_all) for t in infinite], "term string, n bigint")
        out = out.unionByName(nulls, allowMissingColumns=True)
    return out


def delay_logit_odds_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Odds ratios of a low rating for late delivery, order value and the
    English category of the order's main product (orders with a category)."""
    fact = order_fact_build(spark, base)
    return category_logit_odds(spark, _logit_rows(fact, ["main_category"]), "main_category")


def delay_logit_macro_odds(spark: SparkSession, base: str) -> DataFrame:
    """As ``delay_logit_odds_ratios`` with the category replaced by its
    macro group, so each level rests on many orders."""
    fact = _logit_rows(order_fact_build(spark, base), ["main_category"])
    mapping = macro_map(spark).withColumnRenamed("product_category_name_english", "main_category")
    rows = (fact.join(F.broadcast(mapping), "main_category", "left")
            .withColumn("category_macro", F.coalesce("category_macro", F.lit("other"))))
    return category_logit_odds(spark, rows, "category_macro")


def delay_days_logit_odds(spark: SparkSession, base: str, at_days: tuple[int, ...] = (0, 5, 10)) -> DataFrame:
    """low_rating ~ delay_days + total_order_value: coefficient table with
    odds ratios, and the predicted probability of a low rating at
    ``at_days`` days of delay with the order value at its mean."""
    fact = order_fact_build(spark, base)
    rows = _logit_rows(fact, ["delay_days"]).select(
        "low_rating_flag", F.lit(1.0).alias("intercept"), F.col("delay_days").cast("double").alias("delay_days"),
        F.col("total_order_value").cast("double").alias("total_order_value"))
    with _persisted(rows) as rows:
        fit = reg.logistic_fit(rows, "low_rating_flag", ["intercept", "delay_days", "total_order_value"],
                               cache=False)
        mean_v = rows.agg(F.avg("total_order_value")).first()[0]
    terms = reg.logistic_terms(spark, fit, ["intercept", "delay_days", "total_order_value"])
    preds = [(f"p_low_at_{d}_days", reg.logistic_probability(fit, [1, d, mean_v]), int(fit["n"])) for d in at_days]
    preds = spark.createDataFrame(preds, "term string, estimate double, n bigint")
    return terms.unionByName(preds, allowMissingColumns=True)


def delay_days_logit_curve(spark: SparkSession, base: str, max_days: int = 20) -> DataFrame:
    """P(low rating) for 0..max_days days of delay at the mean order value,
    from low_rating ~ delay_days + delay_days^2 + total_order_value."""
    fact = order_fact_build(spark, base)
    rows = _logit_rows(fact, ["delay_days"]).select(
        "low_rating_flag", F.lit(1.0).alias("c"), F.col("delay_days").cast("double").alias("d"),
        (F.col("delay_days").cast("double") ** 2).alias("d2"), F.col("total_order_value").cast("double").alias("v"))
    with _persisted(rows) as rows:
        fit = reg.logistic_fit(rows, "low_rating_flag", ["c", "d", "d2", "v"], cache=False)
        mean_v = rows.agg(F.avg("v")).first()[0]
    out = [(d, reg.logistic_probability(fit, [1, d, d * d, mean_v]), int(fit["n"])) for d in range(max_days + 1)]
    return spark.createDataFrame(out, "delay_days int, p_low double, n bigint")


def late_effect_by_value_quartile(spark: SparkSession, base: str) -> DataFrame:
    """Effect of late delivery on P(low rating) in percentage points, at the
    mean order value and at its quartiles, from a model with a
    delay x value interaction."""
    fact = order_fact_build(spark, base)
    rows = _logit_rows(fact, []).select(
        "low_rating_flag", F.lit(1.0).alias("c"), F.col("delay_flag").cast("double").alias("f"),
        F.col("total_order_value").cast("double").alias("v"))
    rows = rows.withColumn("fv", F.col("f") * F.col("v"))
    with _persisted(rows) as rows:
        fit = reg.logistic_fit(rows, "low_rating_flag", ["c", "f", "v", "fv"], cache=False)
        pts = rows.agg(F.avg("v").alias("all")).crossJoin(
            exact_quantiles(rows, "v", [0.25, 0.5, 0.75], names=["q25", "q50", "q75"])).first()

    def p(flag: float, v: float) -> float:
        return reg.logistic_probability(fit, [1, flag, v, flag * v])

    out = []
    for g in ("all", "q25", "q50", "q75"):
        v = pts[g] if pts is not None else None
        if v is None or fit["beta"] is None:
            out.append((g, v, None, None, None))
        else:
            out.append((g, float(v), p(0.0, v), p(1.0, v), 100.0 * (p(1.0, v) - p(0.0, v))))
    return spark.createDataFrame(
        out, "value_group string, value double, p_on_time double, p_late double, effect_pp double")


def delay_value_interaction_curve(spark: SparkSession, base: str, max_days: int = 15,
                                  effect_days: int = 10) -> DataFrame:
    """low_rating ~ delay_days + total_order_value + delay_days x value:
    predicted probability of a low rating for 0..``max_days`` days of delay
    at the lower and upper quartile of order value, with the change in
    percentage points from no delay, and the same change at
    ``effect_days`` days as ``effect_pp_at``."""
    fact = order_fact_build(spark, base)
    rows = _logit_rows(fact, ["delay_days"]).select(
        "low_rating_flag", F.lit(1.0).alias("c"), F.col("delay_days").cast("double").alias("d"),
        F.col("total_order_value").cast("double").alias("v"))
    rows = rows.withColumn("dv", F.col("d") * F.col("v"))
    with _persisted(rows) as rows:
        fit = reg.logistic_fit(rows, "low_rating_flag", ["c", "d", "v", "dv"], cache=False)
        qs = exact_quantiles(rows, "v", [0.25, 0.75], names=["q25", "q75"]).first()

    def p(d: float, v: float) -> float:
        return reg.logistic_probability(fit, [1, d, v, d * v])

    out = []
    for g in ("q25", "q75"):
        v = qs[g] if qs is not None else None
        for d in range(max_days + 1):
            if v is None or fit["beta"] is None:
                out.append((g, v, d, None, None, None, int(fit["n"])))
                continue
            out.append((g, float(v), d, p(d, v), 100.0 * (p(d, v) - p(0, v)),
                        100.0 * (p(effect_days, v) - p(0, v)), int(fit["n"])))
    return spark.createDataFrame(out, "value_group string, order_value double, delay_days int, p_low double, "
                                      "change_pp double, effect_pp_at double, n bigint")


def revenue_trend_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of monthly revenue on the month's start time in
    seconds: slope per second and per day, intercept at the epoch, R
    squared and the number of months.  Unlike the index trend, a gap in
    the months keeps its length."""
    s = revenue_series(spark, base)
    t = F.unix_seconds(F.to_timestamp("year_month")).cast("double")
    return s.agg(
        F.regr_slope("y", t).alias("slope_per_second"),
        (F.regr_slope("y", t) * 86400.0).alias("slope_per_day"),
        F.regr_intercept("y", t).alias("intercept"),
        F.regr_r2("y", t).alias("r_squared"),
        F.regr_count("y", t).alias("n_months"))


REVENUE_TREND_TIMESTAMP_SQL = "WITH fact AS (" + ORDER_FACT_SQL + """),
m AS (SELECT order_month AS year_month, SUM(CAST(total_order_value AS DOUBLE)) AS y FROM fact GROUP BY 1),
x AS (SELECT y, CAST(epoch(CAST(year_month AS TIMESTAMP)) AS DOUBLE) AS t FROM m)
SELECT regr_slope(y, t) AS slope_per_second, regr_slope(y, t) * 86400.0 AS slope_per_day,
       regr_intercept(y, t) AS intercept, regr_r2(y, t) AS r_squared, regr_count(y, t) AS n_months
FROM x
"""
