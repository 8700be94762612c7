"""Monthly revenue deviation alerts kept current as orders and lines arrive.

Revenue follows the order fact: delivered orders, order value = price plus
freight of the order's lines, summed per purchase month (``order_values``).
After every batch, trend and month effects are fitted anew to the monthly
series, which has one row per month whatever the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.columns import month_start
from tidewater.plans.commerce import delivered_filter
from tidewater.plans.models import deviation_alerts_of, indexed_series
from tidewater.session import work_dir
from tidewater.streaming.order_values import order_events, period_values, start_order_values, write_partitions

ALERTS = "year_month date, revenue double, fitted double, residual double, z double, alert boolean"


def start_kpi_alerts(spark: SparkSession, source_dir: str, root: str, k: float = 2.0, files_per_batch: int | None = None) -> StreamingQuery:
    """Follow the order and line files of ``source_dir``."""

    def report(batch: int) -> None:
        series = period_values(spark, root).select(F.col("period").alias("year_month"), F.col("value").cast("double").alias("y"))
        alerts = deviation_alerts_of(indexed_series(series), k)
        write_partitions(alerts.withColumn("batch", F.lit(batch).cast("long")), f"{root}/alerts", "batch")

    spark.createDataFrame([], f"{ALERTS}, batch long").write.mode("append").partitionBy("batch").parquet(f"{root}/alerts")
    month = month_start("order_purchase_timestamp")
    return start_order_values(order_events(spark, source_dir, month, delivered_filter(), files_per_batch), root, report)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of the last batch."""
    alerts = spark.read.schema(f"{ALERTS}, batch long").parquet(f"{root}/alerts")
    last = alerts.agg(F.max("batch")).first()[0]
    return alerts.where(F.col("batch") == F.lit(last)).drop("batch")


def kpi_stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue deviation alerts as the streaming job leaves them
    after consuming the order and line files of ``base`` (run into a fresh
    work folder)."""
    root = work_dir(spark, "kpi_alerts")
    start_kpi_alerts(spark, base, root).awaitTermination()
    return read_alerts(spark, root)
