"""Forecasts and risk scores against NumPy, and that later data has no part in them."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import dist
from tidewater.plans import backtest, risk
from tidewater.plans.models import indexed_series


def _series(spark, months, gap=()):
    """A made-up series with trend, season and noise; ``gap`` months are missing."""
    rng = np.random.default_rng(2)
    rows = [(dt.date(2015 + i // 12, i % 12 + 1, 1), float(100 + 5 * i + 20 * (i % 12 == 10) + rng.normal())) for i in range(months)]
    return indexed_series(spark.createDataFrame([r for i, r in enumerate(rows) if i not in gap], "year_month date, y double"))


@pytest.mark.parametrize("gap", [(), (2, 14, 30)])
def test_backtest_equals_a_new_fit_from_each_origin(spark, gap):
    series = _series(spark, 40, gap)
    s = [(r["year_month"], r["y"]) for r in series.orderBy("time_index").collect()]
    got = {(r["origin_month"], r["horizon"]): r for r in backtest.backtest_of(series).collect()}
    assert len(got) == sum(min(12, len(s) - 1 - o) for o in range(23, len(s) - 1))
    for origin in range(23, len(s) - 1):
        known = sorted({m.month for m, _ in s[:origin + 1]} - {s[0][0].month})
        row = lambda i: [1.0, i, *(float(s[i][0].month == m) for m in known)]
        x, y = np.array([row(i) for i in range(origin + 1)]), np.array([v for _, v in s[:origin + 1]])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        free = len(y) - x.shape[1]
        sigma = np.sqrt(((y - x @ beta) ** 2).sum() / free)
        for i in range(origin + 1, min(origin + 13, len(s))):
            new = np.array(row(i))
            half = dist.t_quantile(0.975, free) * sigma * np.sqrt(1 + new @ np.linalg.inv(x.T @ x) @ new)
            r = got[s[origin][0], i - origin]
            assert r["year_month"] == s[i][0] and r["actual"] == s[i][1]
            assert r["forecast"] == pytest.approx(new @ beta, rel=1e-6) and r["pi_high"] - r["forecast"] == pytest.approx(half, rel=1e-5)
            assert r["error"] == pytest.approx(new @ beta - s[i][1], abs=1e-3)
            assert r["inside"] == (r["pi_low"] <= s[i][1] <= r["pi_high"])


def test_later_months_change_no_forecast(spark):
    rows = lambda n: {(r["origin_month"], r["year_month"]): tuple(r) for r in backtest.backtest_of(_series(spark, n)).collect()}
    long, short = rows(40), rows(30)
    assert short and all(long[k][:4] == v[:4] and long[k][4:8] == pytest.approx(v[4:8], rel=1e-9) for k, v in short.items())
    assert backtest.backtest_of(_series(spark, 24)).collect() == []


def test_accuracy_by_horizon(spark):
    rows = [(1, 10.0, 2.0, True), (1, 20.0, -4.0, False), (2, 10.0, 1.0, True), (2, 10.0, None, None)]
    df = spark.createDataFrame(rows, "horizon int, actual double, error double, inside boolean")
    got = {r["horizon"]: tuple(r)[1:] for r in backtest.accuracy_by_horizon(df).collect()}
    assert got == {1: (2, 3.0, 0.2, 0.5), 2: (1, 1.0, 0.1, 1.0)}


def _orders(spark, one_class=False):
    """Made-up orders of ten months whose ratings fall with the delay."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(2000):
        delay, value = int(rng.integers(-10, 15)), float(rng.integers(10, 300))
        low = int(rng.random() < 1 / (1 + np.exp(2 - 0.3 * delay)))
        rows.append((f"o{i:04}", dt.date(2020, i % 10 + 1, 1), 0 if one_class else low, delay, value if i % 50 else None))
    return spark.createDataFrame(rows, "order_id string, order_month date, low_rating_flag int, delay_days int, total_order_value double")


def test_scores_come_from_earlier_orders_alone(spark):
    orders = _orders(spark)
    scores = {r["order_id"]: r for r in risk.risk_scores_of(orders).collect()}
    assert {r["order_month"].month for r in scores.values()} == {5, 6, 7, 8, 9, 10} and len(scores) == 1200
    turned = orders.withColumn("low_rating_flag", F.when(F.month("order_month") > 4, 1 - F.col("low_rating_flag")).otherwise(F.col("low_rating_flag")))
    again = {r["order_id"]: r["p_low"] for r in risk.risk_scores_of(turned).collect()}
    assert all(again[i] == pytest.approx(r["p_low"], rel=1e-12) for i, r in scores.items())


def test_no_estimate_no_scores(spark):
    scores = risk.risk_scores_of(_orders(spark, one_class=True))
    assert scores.count() == 1200 and scores.where("p_low is not null").isEmpty()
    assert tuple(risk.ranking_quality(scores).first()) == (0, None, None) and risk.risk_tenths(scores).isEmpty()
    assert risk.risk_scores_of(_orders(spark).limit(0)).isEmpty()


def test_ranking_quality_equals_all_pairs(spark):
    scores = risk.risk_scores_of(_orders(spark)).withColumn("p_low", F.round("p_low", 1))
    rows = [(r["low_rating_flag"], r["p_low"]) for r in scores.collect()]
    low, other = ([p for y, p in rows if y == k] for k in (1, 0))
    got = risk.ranking_quality(scores).first()
    assert got["auc"] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in low for b in other])) and got["auc"] > 0.7
    p = np.clip([p if y else 1 - p for y, p in rows], 1e-15, 1)
    assert got["log_loss"] == pytest.approx(-np.log(p).mean())
    tenths = risk.risk_tenths(scores).orderBy("risk_tenth").collect()
    assert [r["orders"] for r in tenths] == [120] * 10
    ordered = sorted((r["p_low"], r["order_id"], r["low_rating_flag"]) for r in scores.collect())
    assert [r["observed_rate"] for r in tenths] == pytest.approx(np.array([y for *_, y in ordered]).reshape(10, -1).mean(1))
