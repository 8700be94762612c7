"""Activity ingest as a Structured Streaming job.

Landed activity pages arrive as files in any order.  Spark's streaming state
keeps the earliest version of every activity; a micro-batch appends the
activities that it brought or whose earliest version it changed, as a partition
of its own.  A batch that is replayed after a restart overwrites its partition.
The table is read with one row per activity, the earliest that was appended.

The state holds one version per activity for good, as late pages are allowed;
for large tables set ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import activity
from tidewater.session import work_dir
from tidewater.sources.tables import ACTIVITY_SCHEMA, read_table, stream_table
from tidewater.streaming.order_values import write_partitions


def earliest_versions(flat: DataFrame) -> DataFrame:
    """One row per activity, that with the earliest ``fetched_at``, ties to the
    smallest name and then to the smallest other values, nulls last.  As an
    aggregate it also works on streams."""
    names = [f.name for f in ACTIVITY_SCHEMA.fields]
    first = ["fetched_at", "name"]
    order = F.struct(*[x for c in first + [n for n in names if n not in first] for x in (F.col(c).isNull(), F.col(c))])
    rows = flat.where("activity_id is not null").groupBy(F.col("activity_id").alias("key"))
    return rows.agg(F.min_by(F.struct(*names), order).alias("row")).select("row.*")


def ingest_stream(pages: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Start the ingest of a stream of activity pages into ``target``."""
    spark = pages.sparkSession
    spark.createDataFrame([], ACTIVITY_SCHEMA).withColumn("batch", F.lit(0).cast("long")).write.mode("append").partitionBy("batch").parquet(target)

    def each_batch(changed: DataFrame, number: int) -> None:
        write_partitions(changed.withColumn("batch", F.lit(number).cast("long")), target, "batch")

    flat = activity.align_to_schema(activity.flatten_pages(pages))
    return (earliest_versions(flat).writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_activities(spark: SparkSession, target: str) -> DataFrame:
    """The activity table, one row per activity."""
    return earliest_versions(spark.read.schema(ACTIVITY_SCHEMA).parquet(target))


def activity_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the activity pages of ``base`` into a fresh activity table in
    the session's work area and return the table."""
    root = work_dir(spark, "activity_stream")
    pages = stream_table(spark, base, "activities", read_table(spark, base, "activities").schema)
    ingest_stream(pages, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_activities(spark, f"{root}/table")
