"""Order count and value per period, kept current from two streams.

Orders and lines arrive as file streams, in any order.  Both are staged in one
table that is partitioned by a hash bucket of the order id, so an order and
its lines lie in one bucket.  A micro-batch adds its rows as a partition of
its own in each bucket, and then sums up the buckets that it touched, and no
others.  Both writes overwrite whole partitions, so a batch that is replayed
after a restart leaves what its first run would have left.  A line whose order
has not arrived yet waits in its bucket and counts as soon as the order does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources.tables import MARKETPLACE_SCHEMAS, stream_table

BUCKETS = 16
EVENTS = "order_id string, is_order boolean, period date, value decimal(12,2), bucket int, batch bigint"
SUMS = "period date, orders bigint, value decimal(38,2), bucket int"


def order_events(spark: SparkSession, source_dir: str, period: Column, kept: Column, files_per_batch: int | None = None) -> DataFrame:
    """One stream of the ``kept`` orders with their ``period`` and of the lines
    with their value.  Every batch sums up its buckets anew, so by default it
    takes all files that have arrived: the work then follows the rows, not the
    number of files."""
    stream = lambda name: stream_table(spark, source_dir, name, MARKETPLACE_SCHEMAS[name], files_per_batch)
    orders = stream("shop_orders").where(kept).select(
        "order_id", F.lit(True).alias("is_order"), period.alias("period"), F.lit(None).cast("decimal(12,2)").alias("value"))
    value = (F.col("price") + F.col("freight_value")).cast("decimal(12,2)")
    lines = stream("order_lines").select("order_id", F.lit(False).alias("is_order"), F.lit(None).cast("date").alias("period"), value.alias("value"))
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")
    return orders.unionByName(lines).where("order_id is not null").withColumn("bucket", bucket)


def write_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` partitioned by ``keys``; partitions that it has rows for are
    replaced, others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def staged_events(spark: SparkSession, root: str, buckets: list[int]) -> DataFrame:
    """Staged rows of some buckets; only their files are read."""
    return spark.read.schema(EVENTS).parquet(f"{root}/events").where(F.col("bucket").isin(buckets))


def bucket_sums(events: DataFrame) -> DataFrame:
    """Orders and their value per bucket and period.  Repeated rows of an order
    count once; the value is null where no order has a line."""
    period = F.when(F.col("is_order"), F.struct("period"))
    orders = events.groupBy("bucket", "order_id").agg(F.collect_set(period).alias("periods"), F.sum("value").alias("value"))
    return orders.select("bucket", "value", F.inline("periods")).groupBy("bucket", "period").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast("decimal(38,2)").alias("value"))


def start_order_values(events: DataFrame, root: str, after: Callable[[int], None] = lambda batch: None) -> StreamingQuery:
    """Keep ``period_values`` of ``root`` current; ``after`` runs at the end of
    every batch."""
    spark = events.sparkSession
    for name, schema, keys in (("events", EVENTS, ("bucket", "batch")), ("sums", SUMS, ("bucket",))):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*keys).parquet(f"{root}/{name}")

    def each_batch(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("batch", F.lit(number).cast("long"))
        write_partitions(batch.repartition(BUCKETS, "bucket"), f"{root}/events", "bucket", "batch")
        written = staged_events(spark, root, list(range(BUCKETS))).where(F.col("batch") == number)
        touched = [r["bucket"] for r in written.select("bucket").distinct().collect()]
        write_partitions(bucket_sums(staged_events(spark, root, touched)), f"{root}/sums", "bucket")
        after(number)

    return (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def period_values(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value per period as of the last batch."""
    sums = spark.read.schema(SUMS).parquet(f"{root}/sums")
    return sums.groupBy("period").agg(F.sum("orders").alias("orders"), F.sum("value").cast("decimal(38,2)").alias("value"))
