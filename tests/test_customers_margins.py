"""Cohorts, customer value and product margins against SQL, and small made-up cases."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tidewater.functions import dist
from tidewater.plans import activity, customers, sales

CASES = [(customers.cohort_repurchase_value, customers.COHORT_REPURCHASE_VALUE_SQL),
         (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
         (sales.product_margin_kpis, sales.PRODUCT_MARGIN_KPIS_SQL),
         (activity.activity_combined_calendar, activity.ACTIVITY_COMBINED_CALENDAR_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, base), sql, base)


def _orders(spark):
    rows = [("ann", dt.datetime(2020, 1, 31, 9), 10), ("ann", dt.datetime(2020, 3, 1, 9), 5), ("ann", dt.datetime(2021, 1, 31, 9), 7),
            ("bob", dt.datetime(2020, 1, 2, 9), None), ("cat", dt.datetime(2020, 3, 3, 9), 4)]
    df = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, total_order_value int")
    df = df.withColumn("total_order_value", F.col("total_order_value").cast("decimal(12,2)"))
    return df.withColumn("order_month", F.trunc("order_purchase_timestamp", "month"))


def test_cohorts_have_every_month(spark):
    rows = customers.cohort_value_of(_orders(spark)).orderBy("cohort_month", "month_no").collect()
    got = [(r["cohort_month"].month, r["month_no"], r["customers"], r["active_customers"], float(r["revenue"]), r["value_per_customer"]) for r in rows]
    assert [g[:2] for g in got] == [(1, i) for i in range(13)] + [(3, i) for i in range(11)]
    assert got[0][2:] == (2, 2, 10, 5) and got[1][2:] == (2, 0, 0, 5) and got[2][2:] == (2, 1, 5, 7.5) and got[12][2:] == (2, 1, 7, 11)
    assert got[13][2:] == (1, 1, 4, 4)


def test_cohorts_of_odd_orders(spark):
    """People without an id are one person, orders without a time are left out, and repeated orders count twice."""
    rows = [(None, 1, 10), (None, 3, 4), ("ann", 1, 6), ("ann", 1, 6), ("ann", None, 50), ("bob", None, 70), ("cat", 2, None)]
    df = spark.createDataFrame(rows, "customer_unique_id string, m int, total_order_value int").selectExpr(
        "customer_unique_id", "make_date(2020, m, 1) order_month", "cast(total_order_value as decimal(12,2)) total_order_value")
    got = [(r["cohort_month"].month, *[float(x) for x in r[1:]]) for r in customers.cohort_value_of(df).orderBy("cohort_month", "month_no").collect()]
    assert got == [(1, 0, 2, 2, 1, 22, 11), (1, 1, 2, 0, 0, 0, 11), (1, 2, 2, 1, 0.5, 4, 13), (2, 0, 1, 1, 1, 0, 0), (2, 1, 1, 0, 0, 0, 0)]
    assert customers.cohort_value_of(df.where("false")).collect() == []


def test_lifetime_value_counts_days_from_the_first_order(spark):
    latest = spark.createDataFrame([(dt.date(2021, 2, 1),)], "latest date")
    rows = {r["customer_unique_id"]: tuple(r)[1:] for r in customers.lifetime_value_of(_orders(spark), latest).collect()}
    # 2020 is a leap year, so the last order comes 366 days after the first.
    assert rows["ann"] == (3, dt.datetime(2020, 1, 31, 9), dt.datetime(2021, 1, 31, 9), 22, pytest.approx(22 / 3), 183.0, 15, 367)
    assert rows["bob"] == (1, dt.datetime(2020, 1, 2, 9), dt.datetime(2020, 1, 2, 9), 0, 0.0, None, 0, 396)


def test_break_even_discount(spark):
    lines = spark.createDataFrame([("o", i, "p" if i < 4 else "q", 80) for i in range(1, 6)],
                                  "order_id string, order_item_id int, product_id string, price int").withColumn("price", F.col("price").cast("decimal(10,2)"))
    costs = spark.createDataFrame([("o", 1, 70, "0.20"), ("o", 2, 30, None), ("o", 4, None, "0.10")],
                                  "order_id string, order_item_id int, unit_cost int, discount string").selectExpr(
        "order_id", "order_item_id", "cast(unit_cost as decimal(10,2)) unit_cost", "cast(discount as decimal(4,2)) discount")
    rows = {r["product_id"]: tuple(r)[1:] for r in sales.product_margins_of(lines, costs).collect()}
    # The list price is 100, and the product costs 70.
    assert rows["p"] == (3, 240, 2, 60, pytest.approx(60 / 160), pytest.approx(0.3)) and rows["q"] == (2, 160, 0, None, None, None)


def test_normal_quantile_equals_the_standard_library(spark):
    probs = [1e-300, 1e-20, 1e-9, 0.001, 0.0749, 0.075, 0.3, 0.5, 0.77, 0.925, 0.9251, 0.999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in [*probs, 0.0, 1.0, None]], "p double")
    got = [r[0] for r in df.select(dist.normal_q("p")).collect()]
    assert got[:-3] == pytest.approx([statistics.NormalDist().inv_cdf(p) for p in probs], rel=1e-12, abs=1e-15) and got[-3:] == [None] * 3
