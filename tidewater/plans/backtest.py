"""How good the monthly revenue forecast is, on months it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.operators import regression as reg
from tidewater.plans.models import revenue_series, season_terms
from tidewater.session import checkpointed

# Months before the first origin: two years with it, so that every calendar
# month occurs twice in the shortest training series.
MONTHS_BEFORE = 23


def backtest_of(series: DataFrame, horizon: int = 12, months_before: int = MONTHS_BEFORE) -> DataFrame:
    """Forecast an indexed monthly series (``models.indexed_series``) from each
    of its months that has ``months_before`` months before it.

    The model of every origin sees the months up to the origin only.  Its
    normal equations are running sums over the series, so one pass serves all
    origins.  One row per origin and later month within ``horizon`` places;
    forecast and limits are null where the training months leave a coefficient
    or the residual variance open."""
    xs = season_terms()
    sums = reg.running_design_sums(series, "time_index", F.col("y"), xs).where(F.col("time_index") >= months_before)
    fits = reg.ols_from_sums(sums, ["time_index"], list(xs)).select(
        F.col("time_index").alias("origin"), "beta", "xtx_inv", "sigma", "df_resid")
    months = series.select(F.col("time_index").alias("origin"), F.col("year_month").alias("origin_month"))
    # A few dozen months on each side.
    ahead = F.col("time_index") - F.col("origin")
    pairs = fits.join(months, "origin").join(F.broadcast(series), ahead.between(1, horizon))
    forecast = F.when(F.col("sigma").isNotNull(), reg.fitted_value(xs))
    half = dist.t_crit(0.975, "df_resid") * F.col("sigma") * F.sqrt(1 + reg.leverage(xs))
    rows = pairs.select("origin_month", "year_month", ahead.cast("int").alias("horizon"), F.col("y").alias("actual"),
                        forecast.alias("forecast"), half.alias("half"))
    low, high = F.col("forecast") - F.col("half"), F.col("forecast") + F.col("half")
    return rows.select("origin_month", "year_month", "horizon", "actual", "forecast", low.alias("pi_low"), high.alias("pi_high"),
                       (F.col("forecast") - F.col("actual")).alias("error"), F.col("actual").between(low, high).alias("inside"))


def revenue_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Revenue forecasts from every possible starting month, next to what the
    months then brought."""
    return backtest_of(checkpointed(revenue_series(spark, base)))


def accuracy_by_horizon(backtest: DataFrame) -> DataFrame:
    """Per months ahead: forecasts, mean absolute error, the same as a share of
    the actual values, and how often the limits held the actual value."""
    rows = backtest.where("error is not null")
    return rows.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.try_divide(F.sum(F.abs("error")), F.sum(F.abs("actual"))).alias("relative_error"),
        F.avg(F.col("inside").cast("double")).alias("coverage"))


def revenue_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Error and interval coverage of the revenue forecast by months ahead."""
    return accuracy_by_horizon(revenue_forecast_backtest(spark, base))
