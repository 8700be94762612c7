"""Physical-plan properties the jobs rely on at scale, checked on the plans
Spark builds (adaptive execution off, so the static plan is inspected)."""

import pytest

from tidewater.plans import activity, customers, drivers, quality, sales, trial


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _shuffles_above(plan: str, table: str) -> list[str]:
    """The shuffles that rows of ``table`` pass after its first scan in the plan."""
    above = []  # depth and text of the plan nodes that hold the current one
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [n for n in above if n[0] < depth] + [(depth, line)]
        if f"{table}.parquet" in line:
            break
    return [text for _, text in above if "Exchange hashpartitioning" in text]


@pytest.fixture
def no_size_based_broadcasts(spark, static_plans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as at scale
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_k_needs_no_global_sort(spark, sf01, static_plans):
    plan = _executed(sales.top_products(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    plan = _executed(quality.line_fanout_top10(spark, sf01))
    assert "TakeOrderedAndProject" in plan


def test_power_curve_shuffles_once_by_activity(spark, sf01, static_plans):
    streams = spark.read.parquet(f"{sf01}/activity_streams.parquet")
    plan = _executed(activity.best_efforts(streams))
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(activity_id" in plan


def test_orphan_check_aggregates_before_the_parent_lookup(spark, sf01, static_plans):
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    plan = _executed(quality.orphan_count(lines, orders, "order_id"))
    join = plan.index("LeftOuter")
    below = plan[join:]
    assert "partial_count(1)" in below[:below.index("FileScan")]
    assert "LeftAnti" not in plan


def test_quantiles_never_reshuffle_the_ranked_rows(spark, static_plans):
    from pyspark.sql import functions as F

    from tidewater.operators.ranking import exact_quantiles
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as at scale: no size-based broadcasts
    try:
        df = spark.range(0, 2000).select((F.col("id") % 3).cast("string").alias("g"),
                                         (F.col("id") * 7 % 101).cast("double").alias("v"))
        plan = _executed(exact_quantiles(df, "v", [0.25, 0.5], ["g"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_star_view_shuffles_lines_by_order_and_product_only(spark, sf01, no_size_based_broadcasts):
    assert len(_shuffles_above(_executed(sales.sales_star_view(spark, sf01)), "order_lines")) == 2


def test_change_correlations_read_the_trial_once(spark, sf01, static_plans):
    assert "Join" not in _executed(trial.change_correlation_tests(spark, sf01))


def test_cohorts_read_orders_and_buyers_once(spark, sf01, no_size_based_broadcasts):
    plan = _executed(customers.cohort_repurchase_value(spark, sf01))
    assert plan.count("shop_orders.parquet") == plan.count("buyers.parquet") == 1 and "ReusedExchange" not in plan


def test_hotspots_shuffle_by_seller_only_to_count(spark, sf01, no_size_based_broadcasts):
    plan = _executed(drivers.delay_hotspots(spark, sf01)).split("\n")
    shuffles = [line for line in plan if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert sum("seller_id" in s for s in shuffles) == 1 and not any("coalesce(main_category" in s for s in shuffles)
