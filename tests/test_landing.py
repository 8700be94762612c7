import os
import tempfile

from tests.conftest import assert_matches_sql
from tidewater.sources import landing


def test_load_report_matches_counts(spark, sf01):
    assert_matches_sql(landing.load_marketplace_tables(spark, sf01), landing.LOAD_MARKETPLACE_TABLES_SQL, sf01)


def test_odd_rows_report(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(landing.load_marketplace_tables(spark, odd), landing.LOAD_MARKETPLACE_TABLES_SQL, odd)


def test_bad_values_are_quarantined(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # made-up landed rows: one good, one with unparseable money, one without key
    raw = spark.createDataFrame(
        [("o1", "1", "p1", "s1", "2020-01-01 10:00:00", "10.50", "1.00"),
         ("o2", "1", "p1", "s1", "2020-01-01 10:00:00", "ten", "1.00"),
         (None, "2", "p2", "s2", "2020-01-01 10:00:00", "3.00", "0.00")],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")
    read, written, rejected = landing.load_table(raw, "order_lines", out)
    assert (read, written, rejected) == (3, 1, 2)
    typed = spark.read.parquet(f"{out}/order_lines")
    assert dict(typed.dtypes)["price"] == "decimal(10,2)"
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/_quarantine/order_lines").collect())
    assert reasons == ["bad_price", "null_key"]
