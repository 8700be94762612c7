"""Daily order count and order value kept current from streams of orders and
lines (see ``order_values``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import work_dir
from tidewater.streaming.order_values import order_events, period_values, start_order_values


def start_daily_kpis(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Follow the order and line files of ``source_dir``; all orders count."""
    day = F.to_date("order_purchase_timestamp")
    return start_order_values(order_events(spark, source_dir, day, F.lit(True), files_per_batch), root)


def read_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI table as of the last batch."""
    value = F.coalesce("value", F.lit(0)).cast("decimal(38,2)")
    return period_values(spark, root).select(F.col("period").alias("day"), "orders", value.alias("order_value"))


def streaming_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily order count and order value as the streaming job leaves them
    after consuming the order and line files of ``base`` (run into a fresh
    work folder)."""
    root = work_dir(spark, "daily_kpis")
    start_daily_kpis(spark, base, root).awaitTermination()
    return read_daily_kpis(spark, root)


STREAMING_DAILY_KPIS_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM shop_orders
           WHERE order_id IS NOT NULL),
v AS (SELECT order_id, SUM(price + freight_value) AS v FROM order_lines GROUP BY order_id)
SELECT day, COUNT(DISTINCT o.order_id) AS orders, CAST(COALESCE(SUM(v.v), 0) AS DECIMAL(38,2)) AS order_value
FROM o LEFT JOIN v ON o.order_id = v.order_id GROUP BY day
"""
