"""Restart-safe writes and streaming jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import _norm, assert_matches_sql, rows_equal
from tidewater.operators import ingest
from tidewater.plans import activity, models
from tidewater.streaming import activity_stream, daily_kpis, kpi_alerts, order_values


def _tmp():
    return tempfile.mkdtemp(prefix="run-")


def test_insert_if_absent_twice_is_unchanged(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/activities.parquet")
    root = _tmp()
    first = activity.ingest_pages(pages, root).count()
    second = activity.ingest_pages(pages, root).count()
    assert first == second == pages.select("activity_id").distinct().count()
    assert_matches_sql(ingest.read_table(spark, root), activity.ACTIVITY_INGEST_SQL, sf01)


def test_insert_if_absent_in_two_batches_equals_one(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/activities.parquet")
    cut = pages.agg(F.expr("percentile(unix_seconds(cast(fetched_at as timestamp)), 0.5)")).first()[0]
    early = pages.where(F.expr(f"unix_seconds(cast(fetched_at as timestamp)) <= {cut}"))
    late = pages.where(F.expr(f"unix_seconds(cast(fetched_at as timestamp)) > {cut}"))
    root = _tmp()
    activity.ingest_pages(early, root)
    activity.ingest_pages(late, root, tag="b2")
    activity.ingest_pages(late, root, tag="b2")  # replayed batch: skipped
    assert_matches_sql(ingest.read_table(spark, root), activity.ACTIVITY_INGEST_SQL, sf01)


def test_upsert_replaces_atomically(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/activities.parquet")
    root = _tmp()
    half = pages.where(F.col("activity_id") % 2 == 0)
    activity.upsert_pages(half, root)
    out = activity.upsert_pages(pages, root)
    assert_matches_sql(out, activity.ACTIVITY_UPSERT_LATEST_SQL, sf01)
    assert len(ingest.visible_parts(spark, root)) == 1


def test_uncommitted_part_is_invisible(spark):
    root = _tmp()
    ingest.append(spark.range(3).toDF("x"), root)
    # a writer that died after writing data but before its commit record
    spark.range(100).toDF("x").write.parquet(f"{root}/data/part=1")
    assert ingest.read_table(spark, root).count() == 3
    ingest.append(spark.range(2).toDF("x"), root)  # reuses part 1, overwriting the partial folder
    assert ingest.read_table(spark, root).count() == 5


def test_power_curve_incremental_equals_full(spark, sf01):
    streams = spark.read.parquet(f"{sf01}/activity_streams.parquet")
    pages = spark.read.parquet(f"{sf01}/activities.parquet")
    root = _tmp()
    activity.update_power_curve(streams.where(F.col("activity_id") % 2 == 0), pages, root)
    out = activity.update_power_curve(streams, pages, root)
    assert_matches_sql(out, activity.POWER_CURVE_SQL, sf01)
    zones = _tmp()
    activity.append_power_zones(streams, pages, out, zones)
    again = activity.append_power_zones(streams, pages, out, zones)
    assert_matches_sql(again, activity.POWER_ZONE_SECONDS_SQL, sf01)


def test_activity_stream_matches_batch_ingest(spark, sf01):
    assert_matches_sql(activity_stream.activity_stream_ingest(spark, sf01), activity.ACTIVITY_INGEST_SQL, sf01)


def _streamed(spark, folder, root):
    """Stream a folder of page files, one by one, into the table of ``root``."""
    schema = spark.read.parquet(folder).schema
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    activity_stream.ingest_stream(pages, f"{root}/t", f"{root}/c").awaitTermination()
    return activity_stream.read_activities(spark, f"{root}/t")


def test_activity_stream_restart_from_checkpoint(spark, sf01):
    """Files that arrive after a stop; a restart without any changes nothing."""
    pages = spark.read.parquet(f"{sf01}/activities.parquet")
    root = _tmp()
    pages.where("activity_id % 3 = 0").coalesce(1).write.parquet(f"{root}/in")
    _streamed(spark, f"{root}/in", root)
    pages.where("activity_id % 3 != 0").repartition(2, "fetched_at").write.mode("append").parquet(f"{root}/in")
    _streamed(spark, f"{root}/in", root)
    assert_matches_sql(_streamed(spark, f"{root}/in", root), activity.ACTIVITY_INGEST_SQL, sf01)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_order_of_files_does_not_matter(spark, sf01, order):
    """Versions with the same fetch time, or an earlier one, that come later."""
    page = spark.read.parquet(f"{sf01}/activities.parquet").orderBy("activity_id").limit(4).checkpoint()
    versions = [page.withColumn("name", F.lit("zzz")), page.withColumn("name", F.lit("aaa")),
                page.withColumn("name", F.lit("late")).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))]
    root = _tmp()
    for i in order:
        versions[i].coalesce(1).write.mode("append").parquet(f"{root}/in")
        out = _streamed(spark, f"{root}/in", root)
    assert [r["name"] for r in out.collect()] == ["aaa"] * page.select("activity_id").distinct().count()
    table = _tmp()
    for i in order:
        out = activity.ingest_pages(versions[i], table)
    assert {r["name"] for r in out.collect()} == {"aaa"}


def test_a_batch_reads_only_the_buckets_it_touches(spark, tmp_path):
    """Made-up orders: later lines of one order leave the files of other buckets alone."""
    event = lambda i, value: (f"o{i}", value is None, dt.date(2024, 1, 1) if value is None else None, value)
    rows = lambda events: spark.createDataFrame(events, "order_id string, is_order boolean, period date, value int").selectExpr(
        "order_id", "is_order", "period", "cast(value as decimal(12,2)) value", f"cast(pmod(xxhash64(order_id), {order_values.BUCKETS}) as int) bucket")
    stream = lambda: spark.readStream.schema(rows([]).schema).parquet(f"{tmp_path}/in")
    rows([event(i, None) for i in range(100)]).coalesce(1).write.parquet(f"{tmp_path}/in")
    order_values.start_order_values(stream(), f"{tmp_path}/t").awaitTermination()
    written = lambda: {p.parent.name: p.stat().st_mtime_ns for p in (tmp_path / "t" / "sums").glob("bucket=*/*.parquet")}
    before = written()
    rows([event(7, 5), event(7, 6)]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    order_values.start_order_values(stream(), f"{tmp_path}/t").awaitTermination()
    after = written()
    assert len(before) == len(after) == order_values.BUCKETS and sum(before[b] != after[b] for b in after) == 1
    assert [tuple(r) for r in order_values.period_values(spark, f"{tmp_path}/t").collect()] == [(dt.date(2024, 1, 1), 100, 11)]
    plan = order_values.bucket_sums(order_values.staged_events(spark, f"{tmp_path}/t", [3]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_daily_kpis_stream(spark, sf01):
    assert_matches_sql(daily_kpis.streaming_daily_kpis(spark, sf01), daily_kpis.STREAMING_DAILY_KPIS_SQL, sf01)


def test_daily_kpis_stream_odd_rows_and_restart(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = _tmp()
    daily_kpis.start_daily_kpis(spark, odd, root).awaitTermination()
    daily_kpis.start_daily_kpis(spark, odd, root).awaitTermination()
    assert_matches_sql(daily_kpis.read_daily_kpis(spark, root), daily_kpis.STREAMING_DAILY_KPIS_SQL, odd)


def _rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def test_kpi_stream_alerts_equal_batch_alerts(spark, sf01):
    streamed = kpi_alerts.kpi_stream_alerts(spark, sf01)
    batch = models.kpi_deviation_alerts(spark, sf01)
    assert streamed.columns == batch.columns
    ok, msg = rows_equal(_rows(streamed), _rows(batch), rel=1e-7, abs_tol=1e-6)
    assert ok, msg


def test_kpi_stream_alerts_odd_rows_and_restart(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = _tmp()
    kpi_alerts.start_kpi_alerts(spark, odd, root).awaitTermination()
    kpi_alerts.start_kpi_alerts(spark, odd, root).awaitTermination()
    ok, msg = rows_equal(_rows(kpi_alerts.read_alerts(spark, root)),
                         _rows(models.kpi_deviation_alerts(spark, odd)), rel=1e-7, abs_tol=1e-6)
    assert ok, msg
