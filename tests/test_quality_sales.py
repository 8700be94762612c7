import pytest

from tests.conftest import assert_matches_sql
from tidewater.plans import quality as q
from tidewater.plans import sales as s

CASES = [
    (q.marketplace_quality_report, q.MARKETPLACE_QUALITY_REPORT_SQL),
    (q.orders_without_lines, q.ORDERS_WITHOUT_LINES_SQL),
    (q.duplicate_review_keys, q.DUPLICATE_REVIEW_KEYS_SQL),
    (q.grain_check, q.GRAIN_CHECK_SQL),
    (q.line_fanout_top10, q.LINE_FANOUT_TOP10_SQL),
    (q.null_counts_report, q.NULL_COUNTS_REPORT_SQL),
    (q.delivery_interval_extremes, q.DELIVERY_INTERVAL_EXTREMES_SQL),
    (q.table_row_counts, q.TABLE_ROW_COUNTS_SQL),
    (q.line_rule_violations, q.LINE_RULE_VIOLATIONS_SQL),
    (q.orphan_lines, q.ORPHAN_LINES_SQL),
    (s.sales_star_view, s.SALES_STAR_VIEW_SQL),
    (s.seller_monthly_revenue, s.SELLER_MONTHLY_REVENUE_SQL),
    (s.top_products, s.TOP_PRODUCTS_SQL),
    (s.bottom_products, s.BOTTOM_PRODUCTS_SQL),
    (s.top_products_per_seller, s.TOP_PRODUCTS_PER_SELLER_SQL),
    (s.slow_movers, s.SLOW_MOVERS_SQL),
    (s.yearly_growth, s.YEARLY_GROWTH_SQL),
    (s.volume_price_split, s.VOLUME_PRICE_SPLIT_SQL),
    (s.revenue_concentration, s.REVENUE_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd)


def test_quality_gate_fails_over_limit(spark, sf01):
    report = q.marketplace_quality_report(spark, sf01)
    q.enforce_limits(report, {"duplicate_order_ids": 0})
    with pytest.raises(q.QualityGateError):
        q.enforce_limits(report, {"orders_without_lines": -1})


def test_discount_band_margin(spark):
    # made-up lines: margin turns negative from the 5% band on
    lines = spark.createDataFrame(
        [(0.00, 100.0, 90.0, "A", "R1"), (0.02, 98.0, 90.0, "A", "R1"), (0.05, 95.0, 96.0, "B", "R2"),
         (0.08, 92.0, 95.0, "A", "R2"), (0.055, 94.5, 90.0, "A", "R1")],
        "discount double, revenue double, cost double, mode string, region string")
    out = s.discount_band_margin_of(lines).collect()
    assert {r["break_discount_pct"] for r in out} == {8.0}
    five = [r for r in out if r["discount_band_pct"] == 5.0]
    assert sum(r["n_lines"] for r in five) == 2
    for r in out:
        assert r["margin"] == pytest.approx(r["revenue"] - r["cost"])


def test_orphan_lines_flags_each_missing_parent(spark):
    # made-up keys: line 2 lacks its order, line 3 its product, line 4 both
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s", 1.0, 0.0), ("o9", 1, "p1", "s", 2.0, 0.0), ("o1", 2, "p9", "s", 3.0, 0.0),
         ("o8", 1, "p8", "s", 4.0, 0.0), ("o1", 3, "p1", "s", 5.0, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "freight_value double")
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    got = {(r["order_id"], r["order_item_id"]): (r["missing_order"], r["missing_product"])
           for r in q.orphan_lines_of(lines, orders, products).collect()}
    assert got == {("o9", 1): (True, False), ("o1", 2): (False, True), ("o8", 1): (True, True)}
