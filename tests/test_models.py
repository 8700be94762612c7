"""Model jobs on the order fact against NumPy fits of the collected rows."""

import math

import numpy as np
import pytest
from tidewater.plans import models


def _season_design(months, t_index):
    ref = months[0].month
    present = sorted({m.month for m in months} - {ref})
    X = [[1.0, t] + [1.0 if m.month == c else 0.0 for c in present] for m, t in zip(months, t_index)]
    return np.array(X), present


def test_alerts_flag_large_residuals(spark, sf01):
    rows = models.kpi_deviation_alerts(spark, sf01).collect()
    for r in rows:
        assert r["alert"] == (abs(r["z"]) > 2)
        assert r["residual"] == pytest.approx(r["revenue"] - r["fitted"], abs=1e-6)


def _newton(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        H = X.T @ (X * W[:, None])
        step = np.linalg.solve(H, X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    return b, np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))


def test_late_effect_rows(spark, sf01):
    rows = {r["value_group"]: r for r in models.late_effect_by_value_quartile(spark, sf01).collect()}
    assert set(rows) == {"all", "q25", "q50", "q75"}
    assert rows["q25"]["value"] <= rows["q50"]["value"] <= rows["q75"]["value"]
    for r in rows.values():
        assert r["effect_pp"] == pytest.approx(100 * (r["p_late"] - r["p_on_time"]), rel=1e-9)


def test_revenue_trend_timestamp(spark, sf01):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(models.revenue_trend_timestamp(spark, sf01), models.REVENUE_TREND_TIMESTAMP_SQL, sf01,
                       rel=1e-6)


def test_densified_series_keeps_gaps(spark):
    import datetime as dt
    from decimal import Decimal
    # made-up fact rows: January, February and April of one year, no March
    rows = [("a", dt.date(2021, 1, 1), Decimal("10.00")), ("b", dt.date(2021, 2, 1), Decimal("12.00")),
            ("c", dt.date(2021, 2, 1), Decimal("1.00")), ("d", dt.date(2021, 4, 1), Decimal("20.00"))]
    fact = spark.createDataFrame(rows, "order_id string, order_month date, total_order_value decimal(21,2)")
    plain = {r["year_month"]: r for r in models.monthly_series(fact).collect()}
    dense = {r["year_month"]: r for r in models.monthly_series(fact, densify=True).collect()}
    assert [plain[m]["time_index"] for m in sorted(plain)] == [0, 1, 2]
    assert [dense[m]["time_index"] for m in sorted(dense)] == [0, 1, 2, 3]
    assert dense[dt.date(2021, 3, 1)]["y"] is None
    assert dense[dt.date(2021, 4, 1)]["y"] == pytest.approx(20.0)
    fit = models._fit(models.monthly_series(fact, densify=True), models.trend_terms()).first()
    X = np.array([[1.0, 0.0], [1.0, 1.0], [1.0, 3.0]])
    beta, *_ = np.linalg.lstsq(X, np.array([10.0, 13.0, 20.0]), rcond=None)
    assert fit["n"] == 3 and fit["beta"][1] == pytest.approx(beta[1], rel=1e-9)
