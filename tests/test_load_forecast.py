"""Weekly training hours: the grid of weeks, the saved model and its error."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.plans import load_forecast as lf
from tidewater.plans.activity import activities_latest


def _expected(activities):
    """Athlete and week -> actual hours and mean of the four weeks before."""
    hours = defaultdict(float)
    for r in activities.collect():
        day = r["start_local"].date()
        hours[r["athlete_id"], day - dt.timedelta(day.weekday())] += r["moving_time"] / 3600
    last = max(week for _, week in hours)
    out = {}
    for athlete in {a for a, _ in hours}:
        first = min(w for a, w in hours if a == athlete)
        for back in range(52):
            week = last - dt.timedelta(7 * back)
            before = [week - dt.timedelta(7 * i) for i in range(1, 5)]
            if before[-1] >= first:
                out[athlete, week] = hours.get((athlete, week), 0.0), sum(hours.get((athlete, w), 0.0) for w in before) / 4
    return out


@pytest.fixture(scope="module")
def activities(spark):
    return activities_latest(spark, data_dir("sf0.01")).select("athlete_id", "start_local", "moving_time").checkpoint()


def test_rows_and_baseline(spark, activities, tmp_path):
    rows = lf.load_forecast_of(activities, str(tmp_path / "m")).collect()
    want = _expected(activities)
    assert len(rows) == len(want) > 0
    for r in rows:
        assert (r["actual_hours"], r["baseline_hours"]) == pytest.approx(want[r["athlete_id"], r["week"]], abs=1e-9)
        assert r["predicted_hours"] >= 0


def test_prediction_uses_earlier_weeks_only(spark, activities, tmp_path):
    """Changing the hours of the last ten weeks changes no prediction before them."""
    cut = activities.agg(F.max("start_local")).first()[0] - dt.timedelta(70)
    changed = activities.withColumn("moving_time", F.when(F.col("start_local") > cut, 1 + F.col("moving_time") * 5).otherwise(F.col("moving_time")))
    one, two = ({(r["athlete_id"], r["week"]): r["predicted_hours"] for r in lf.load_forecast_of(a, str(tmp_path / n)).collect()}
                for n, a in (("a", activities), ("b", changed)))
    early = [k for k in one if k[1] < cut.date() - dt.timedelta(7)]
    assert early and all(one[k] == pytest.approx(two[k], abs=1e-9) for k in early)


def test_model_beats_the_mean_of_four_weeks(spark):
    forecast = lf.weekly_load_forecast(spark, data_dir("sf0.1"))
    errors = lf.forecast_errors(forecast).first()
    assert errors["weeks"] > 1000 and errors["model_rmse"] < errors["baseline_rmse"]


def test_saved_model_gives_the_same_predictions(spark, activities, tmp_path):
    path = str(tmp_path / "m")
    rows = lf.lagged_weeks(lf.weekly_hours(activities))
    assert lf.fit_load_model(rows, path)
    one, two = (lf.predicted_hours(rows, path).orderBy("athlete_id", "week").collect() for _ in range(2))
    assert one == two


def test_short_and_empty_histories(spark, activities, tmp_path):
    few = spark.createDataFrame([(1, dt.datetime(2024, 1, 1 + 7 * i, 9), 3600) for i in range(4)] + [(1, dt.datetime(2024, 1, 29), 7200)],
                                "athlete_id long, start_local timestamp_ntz, moving_time long")
    row, = lf.load_forecast_of(few, str(tmp_path / "m")).collect()
    assert (row["actual_hours"], row["baseline_hours"], row["predicted_hours"]) == (2.0, 1.0, 1.0)
    assert lf.load_forecast_of(few.limit(0), str(tmp_path / "n")).isEmpty()
