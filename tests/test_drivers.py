"""What drives late deliveries and growth, against SQL and sums over the result."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tidewater.plans import drivers

CASES = [(drivers.delay_hotspots, drivers.DELAY_HOTSPOTS_SQL), (drivers.growth_drivers, drivers.GROWTH_DRIVERS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_shares_of_late_orders_add_up(spark, sf01):
    shares = drivers.delay_hotspots(spark, sf01).groupBy("main_category").agg(F.sum("late_share").alias("s"), F.sum("late_orders").alias("n"))
    for r in shares.collect():
        assert r["s"] == pytest.approx(1) if r["n"] else r["s"] is None


def test_hotspots_of_odd_rows(spark):
    """Missing sellers, categories and states are groups of their own; repeated lines and buyers count once."""
    fact = spark.createDataFrame([("a", "x", "toys", 1), ("b", "y", "toys", 0), ("c", "z", None, 1), ("d", "x", "toys", 1), (None, "x", "toys", 1)],
                                 "order_id string, customer_id string, main_category string, delay_flag int")
    lines = spark.createDataFrame([("a", "s"), ("a", "s"), ("a", None), ("b", "s"), ("c", None), ("c", None), (None, "s"), ("e", "s")], "order_id string, seller_id string")
    buyers = spark.createDataFrame([("x", "SP"), ("x", "RJ"), ("x", None), ("y", None)], "customer_id string, customer_state string")
    got = {tuple(r) for r in drivers.delay_hotspots_of(fact, lines, buyers).collect()}
    assert got == {("toys", "s", "RJ", 1, 1, 1.0, 2 / 3, 0.5), ("toys", None, "RJ", 1, 1, 1.0, 2 / 3, 0.5),
                   ("toys", "s", None, 1, 0, 0.0, 2 / 3, 0.0), (None, None, None, 1, 1, 1.0, 1.0, 1.0)}


def test_growth_levels_add_up_to_one_change(spark, sf01):
    sums = drivers.growth_drivers(spark, sf01).groupBy("year", "level").agg(F.sum("revenue_change").alias("c"), F.sum("change_share").alias("s")).collect()
    assert {r["level"] for r in sums} == {"product", "seller", "category"}
    for r in sums:
        assert r["s"] == pytest.approx(1)
        assert {o["c"] for o in sums if o["year"] == r["year"]} == {r["c"]}
