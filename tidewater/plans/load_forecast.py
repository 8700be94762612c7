"""Training hours of the coming week, predicted from the weeks before."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.activity import activities_latest
from tidewater.session import checkpointed, work_dir

TEST_WEEKS = 52
LAGS = 4
# Longer spans of weeks whose mean hours tell an athlete's habits.
SPANS = (8, 26, 52)
FEATURES = [f"lag_{i}" for i in range(1, LAGS + 1)] + [f"mean_{n}" for n in SPANS]


def weekly_hours(activities: DataFrame) -> DataFrame:
    """Hours per athlete and week (``week``, its Monday), from the athlete's
    first active week to the last active week of anyone; others count 0."""
    weeks = activities.where("athlete_id is not null and start_local is not null").groupBy(
        "athlete_id", F.trunc("start_local", "week").alias("week")).agg((F.sum("moving_time") / 3600).alias("hours"))
    last = weeks.agg(F.max("week").alias("last"))
    spans = weeks.groupBy("athlete_id").agg(F.min("week").alias("first")).crossJoin(F.broadcast(last))
    every = spans.select("athlete_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return every.join(weeks, ["athlete_id", "week"], "left").select("athlete_id", "week", F.coalesce("hours", F.lit(0.0)).alias("hours"))


def lagged_weeks(weeks: DataFrame) -> DataFrame:
    """Each week that has ``LAGS`` weeks before it, with what these tell: the
    hours of the last ``LAGS`` weeks and the mean over longer spans (as far as
    the athlete's weeks go back)."""
    order = Window.partitionBy("athlete_id").orderBy("week")
    columns = [F.lag("hours", i).over(order).alias(f"lag_{i}") for i in range(1, LAGS + 1)]
    columns += [F.avg("hours").over(order.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in SPANS]
    rows = weeks.select("*", *columns).where(F.col(f"lag_{LAGS}").isNotNull())
    return rows.withColumn("baseline_hours", sum(F.col(f"lag_{i}") for i in range(1, LAGS + 1)) / LAGS)


def _with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit_load_model(rows: DataFrame, path: str) -> bool:
    """Fit a linear model on lagged weeks and save it at ``path``.  Returns
    whether there were weeks to learn from."""
    if rows.isEmpty():
        return False
    # The spans overlap, so a small penalty keeps the coefficients apart.
    model = LinearRegression(labelCol="hours", regParam=0.01, solver="normal").fit(_with_features(rows))
    model.write().overwrite().save(path)
    return True


def predicted_hours(rows: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_hours`` by the model saved at ``path``."""
    scored = LinearRegressionModel.load(path).setPredictionCol("predicted").transform(_with_features(rows))
    return scored.withColumn("predicted_hours", F.greatest("predicted", F.lit(0.0))).drop("features", "predicted")


def load_forecast_of(activities: DataFrame, path: str, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Predict the last ``test_weeks`` weeks of every athlete, each from the
    weeks before it, with a model that learnt from earlier weeks only and is
    kept at ``path``.  If there are none, the mean of the last four weeks is
    the prediction."""
    rows = checkpointed(lagged_weeks(weekly_hours(activities)))
    last = rows.agg(F.max("week")).first()[0]
    tested = F.col("week") > F.date_sub(F.lit(last).cast("date"), 7 * test_weeks)
    recent = rows.where(tested)
    if fit_load_model(rows.where(~tested), path):
        recent = predicted_hours(recent, path)
    else:
        recent = recent.withColumn("predicted_hours", F.col("baseline_hours"))
    return recent.select("athlete_id", "week", F.col("hours").alias("actual_hours"), "baseline_hours", "predicted_hours")


def weekly_load_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Predicted, usual and actual training hours of each athlete in each of
    the last 52 weeks; the model is saved in the session's work area."""
    return load_forecast_of(activities_latest(spark, base), work_dir(spark, "load_model"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: ``weeks``, and the root mean square error of the predictions
    (``model_rmse``) and of the mean of the last four weeks (``baseline_rmse``)."""
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual_hours")) ** 2))
    return forecast.agg(F.count(F.lit(1)).alias("weeks"), error("predicted_hours").alias("model_rmse"), error("baseline_hours").alias("baseline_rmse"))
