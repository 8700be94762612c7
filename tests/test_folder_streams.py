"""Streams over tables stored as folders, late pages, and series that do not
vary; the rows are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.plans import activity, sales, trial
from tidewater.streaming import activity_stream, daily_kpis, kpi_alerts


def rows(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("job", [activity_stream.activity_stream_ingest, daily_kpis.streaming_daily_kpis, kpi_alerts.kpi_stream_alerts])
def test_streams_read_folders_like_files(spark, tmp_path, job):
    base = data_dir("sf0.001")
    for name in ("activities", "shop_orders", "order_lines"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = rows(job(spark, base))
    assert whole and rows(job(spark, str(tmp_path))) == whole


def test_batches_of_daily_kpis_do_not_follow_the_files(spark, tmp_path):
    """Many small files are one batch; taken one by one they give the same rows."""
    for name in ("shop_orders", "order_lines"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    found = []
    for files, batches in ((None, 1), (1, 4)):
        query = daily_kpis.start_daily_kpis(spark, str(tmp_path), f"{tmp_path}/{batches}", *([files] if files else []))
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == batches
        found.append(rows(daily_kpis.read_daily_kpis(spark, f"{tmp_path}/{batches}")))
    assert found[0] and found[0] == found[1]


def test_batches_of_alerts_do_not_follow_the_files(spark, tmp_path):
    for name in ("shop_orders", "order_lines"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    query = kpi_alerts.start_kpi_alerts(spark, str(tmp_path), f"{tmp_path}/alerts")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1


def test_batches_of_activities_do_not_follow_the_files(spark, tmp_path):
    """Every batch that brought activities has a partition of its own."""
    spark.read.parquet(f"{data_dir('sf0.001')}/activities.parquet").repartition(3).write.parquet(f"{tmp_path}/activities.parquet")
    table = activity_stream.activity_stream_ingest(spark, str(tmp_path))
    assert len({f.split("batch=")[1].split("/")[0] for f in table.inputFiles() if "batch=" in f}) == 1


def test_earlier_page_that_arrives_late_wins(spark, tmp_path):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/activities.parquet")
    first = pages.orderBy("activity_id").limit(5).checkpoint()
    later = first.withColumn("name", F.lit("edited")).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))
    root = str(tmp_path / "table")
    activity.ingest_pages(later, root, "a")
    out = activity.ingest_pages(first, root, "b")
    assert out.where("name = 'edited'").isEmpty() and out.count() == first.select("activity_id").distinct().count()


@pytest.fixture
def flat_trial(spark, tmp_path):
    """The trial with one outcome constant and one group without that outcome."""
    scores = spark.read.parquet(f"{data_dir('sf0.01')}/trial_scores.parquet")
    scores = scores.withColumns({"sbp_pre": F.lit(120.0), "delta_sbp": F.lit(0.0), "sbp_post": F.lit(120.0)})
    gone = F.when(F.col("group") != "moderate", F.col("delta_dbp"))
    scores.withColumn("delta_dbp", gone).write.parquet(f"{tmp_path}/trial_scores.parquet")
    return str(tmp_path)


def test_constant_and_missing_outcomes_give_null(spark, flat_trial):
    anova = {r["variable"]: r["p_anova"] for r in trial.baseline_table(spark, flat_trial).collect()}
    assert anova["sbp_pre"] is None and anova["ldl_pre"] is not None
    r = {(x["variable"], x["group"]): x["r"] for x in trial.change_correlation_tests(spark, flat_trial).collect()}
    assert all((v is None) == (k[0] == "sbp" or k == ("dbp", "moderate")) for k, v in r.items())
    d = {x["variable"]: x["d_low"] for x in trial.effect_size_ci_approx(spark, flat_trial).collect()}
    assert d["dbp"] is None and d["ldl"] is not None


def test_margin_falls_with_the_discount(spark, sf01):
    bands = sales.discount_band_margin(spark, sf01).groupBy("discount_band_pct").agg((F.sum("margin") / F.sum("revenue")).alias("m"))
    m = {r["discount_band_pct"]: r["m"] for r in bands.collect()}
    assert m[min(m)] > m[max(m)]


def test_strength_cells(spark):
    cells = ["8/60", " 8 / 62,5 ", "-", "8/", "0/20"]
    log = spark.createDataFrame([(1, 2, dt.date(2024, 1, 5), "Overkropp", "  Bench\t PRESS ", *cells), (2, 2, dt.date(2024, 1, 5), None, " ", "", None, "10/kv", "12/0", "5 / 7.5.1")],
                                "entry_id long, athlete_id long, log_date date, session string, exercise string, " + ", ".join(f"set_{i} string" for i in range(1, 6)))
    got = {(r["entry_id"], r["set_no"]): (r["body_part"], r["exercise"], r["reps"], r["load_kg"]) for r in activity.strength_cells(log).collect()}
    assert got == {(1, 1): ("upper", "bench press", 8, 60.0), (1, 2): ("upper", "bench press", 8, 62.5), (1, 3): ("upper", "bench press", None, None),
                   (1, 4): ("upper", "bench press", None, None), (1, 5): ("upper", "bench press", None, None), (2, 3): ("unknown", None, None, None),
                   (2, 4): ("unknown", None, 12, 0.0), (2, 5): ("unknown", None, None, None)}


def test_strength_summary_adds_up(spark, sf01):
    sets = activity.strength_log_clean(spark, sf01).toPandas()
    months = activity.strength_log_summary(spark, sf01).toPandas()
    assert months["sets"].sum() == len(sets)
    assert math.isclose(months["volume_kg"].sum(), (sets["reps"] * sets["load_kg"]).sum(), rel_tol=1e-9)
