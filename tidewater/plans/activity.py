"""Sports-tracker jobs: landed activity pages and power sample streams.

Activities land as pages (several versions of one activity may land); the
jobs flatten them, keep one version per activity and compute calendar
reports.  Power streams are arrays per activity; the power curve uses
prefix sums over the exploded samples, so each duration costs O(samples)
instead of O(samples x duration).  Streams are shuffled once, as compact
arrays, by activity_id; the explode keeps that partitioning, so the sample
window and the per-activity aggregate need no further exchange.  Window
partitions are single activities (bounded by the longest ride), never an
athlete, so the athlete holding many activities does not make a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import iso_utc_timestamp, iso_utc_wallclock
from tidewater.operators.dedup import first_per_key
from tidewater.session import work_dir
from tidewater.sources.tables import ACTIVITY_SCHEMA, read_table

DURATIONS = (5, 30, 60, 300, 600, 1200, 3600, 7200)

# ------------------------------------------------------------- flattening


def align_to_schema(df: DataFrame, schema=ACTIVITY_SCHEMA) -> DataFrame:
    """Keep the schema's columns that exist (cast to the declared type), add
    missing ones as null, and fix the column order."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Landed pages -> flat rows: athlete_id from the athlete struct, start
    time parsed from ISO-8601 UTC text, measures as double."""
    cols = {c: F.col(c) for c in pages.columns}
    if "athlete" in pages.columns:
        cols["athlete_id"] = F.col("athlete.id")
    if "start_date" in pages.columns:
        cols["start_date"] = iso_utc_timestamp("start_date")
        cols["start_local"] = iso_utc_wallclock("start_date")
    for m in ("distance", "average_watts", "average_heartrate", "max_watts", "average_speed"):
        if m in pages.columns:
            cols[m] = F.col(m).cast("double")
    return pages.select(*[c.alias(n) for n, c in cols.items() if n != "athlete"])


# Columns that order two versions equal on fetch time and name, so that
# the kept version never depends on input order.
TIE_COLUMNS = ["start_local", "type", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
               "average_speed", "max_speed", "average_heartrate", "max_heartrate", "average_watts",
               "max_watts", "elev_high", "elev_low", "location_city", "location_state",
               "location_country", "has_kudoed", "athlete_id"]


def _version_order(earliest: bool, df: DataFrame) -> list[Column]:
    if earliest:
        first = [F.col("fetched_at").asc_nulls_last(), F.col("name").asc_nulls_last()]
    else:
        first = [F.col("fetched_at").desc_nulls_last(), F.col("name").desc_nulls_last()]
    return first + [F.col(c).asc_nulls_last() for c in TIE_COLUMNS if c in df.columns]


def first_versions(flat: DataFrame) -> DataFrame:
    """One row per activity: its earliest fetched version (ties: smallest
    name); exact copies collapse."""
    flat = flat.where(F.col("activity_id").isNotNull())
    return first_per_key(flat, ["activity_id"], _version_order(True, flat))


def latest_versions(flat: DataFrame) -> DataFrame:
    """One row per activity: its latest fetched version (ties: greatest name)."""
    flat = flat.where(F.col("activity_id").isNotNull())
    return first_per_key(flat, ["activity_id"], _version_order(False, flat))


def activities_latest(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated activities (latest fetched version) with the flat columns
    plus ``start_local`` (UTC wall clock for calendar parts)."""
    return latest_versions(flatten_pages(read_table(spark, base, "activities")))


INGEST_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]


def activity_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Activities inserted once each, from their earliest fetched version."""
    flat = flatten_pages(read_table(spark, base, "activities"))
    return align_to_schema(first_versions(flat))


def activity_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest fetched version of every activity."""
    flat = flatten_pages(read_table(spark, base, "activities"))
    out = latest_versions(flat)
    return out.select(*INGEST_COLUMNS[:-1], F.col("has_kudoed").cast("boolean"), "fetched_at")


def athlete_high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete, the start time from which the next fetch begins: latest
    stored start minus one hour (the late-data allowance), never below 0."""
    flat = flatten_pages(read_table(spark, base, "activities")).where(F.col("athlete_id").isNotNull())
    g = flat.groupBy("athlete_id").agg(F.max("start_date").alias("last_start"))
    return g.select("athlete_id", "last_start",
                    F.greatest(F.unix_seconds("last_start") - 3600, F.lit(0)).cast("bigint")
                    .alias("fetch_after_epoch"))


def _activities_sql(order: str) -> str:
    return f"""
SELECT * FROM (
  SELECT activity_id, athlete.id AS athlete_id, name, type,
         CAST(strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS start_date,
         CAST(strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS start_local,
         CAST(distance AS DOUBLE) AS distance, moving_time, elapsed_time,
         CAST(average_watts AS DOUBLE) AS average_watts, average_heartrate, has_kudoed, fetched_at,
         row_number() OVER (PARTITION BY activity_id ORDER BY {order}) AS rn
  FROM activities WHERE activity_id IS NOT NULL) t
WHERE rn = 1"""


_REST = ", ".join(("start_date" if c == "start_local" else "athlete.id" if c == "athlete_id" else c)
                  + " ASC NULLS LAST" for c in TIE_COLUMNS)
EARLIEST_ACTIVITIES_SQL = _activities_sql("fetched_at ASC NULLS LAST, name ASC NULLS LAST, " + _REST)
LATEST_ACTIVITIES_SQL = _activities_sql("fetched_at DESC NULLS LAST, name DESC NULLS LAST, " + _REST)

ACTIVITY_INGEST_SQL = ("SELECT activity_id, athlete_id, name, type, start_date, distance, moving_time, "
                       "elapsed_time, average_watts, fetched_at FROM (" + EARLIEST_ACTIVITIES_SQL + ") a")
ACTIVITY_UPSERT_LATEST_SQL = ("SELECT activity_id, athlete_id, name, type, start_date, distance, moving_time, "
                              "elapsed_time, average_watts, has_kudoed, fetched_at FROM ("
                              + LATEST_ACTIVITIES_SQL + ") a")
ATHLETE_HIGH_WATER_MARKS_SQL = """
SELECT athlete.id AS athlete_id, MAX(CAST(strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP)) AS last_start,
       GREATEST(CAST(epoch(MAX(CAST(strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP))) AS BIGINT) - 3600, 0)
         AS fetch_after_epoch
FROM activities WHERE athlete.id IS NOT NULL GROUP BY 1
"""


def _latest_sql(select: str) -> str:
    return "WITH a AS (" + LATEST_ACTIVITIES_SQL + ")\n" + select

# ---------------------------------------------------------- calendar reports


def activity_type_listing(spark: SparkSession, base: str) -> DataFrame:
    """Distinct activity types with their session counts."""
    return activities_latest(spark, base).groupBy("type").agg(F.count(F.lit(1)).alias("sessions"))


ACTIVITY_TYPE_LISTING_SQL = _latest_sql("SELECT type, COUNT(*) AS sessions FROM a GROUP BY type")


def sessions_by_weekday_hour(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per activity type, weekday and start hour."""
    a = activities_latest(spark, base)
    return a.groupBy("type", (F.weekday("start_local") + 1).alias("weekday"),
                     F.hour("start_local").alias("hour")).agg(F.count(F.lit(1)).alias("sessions"))


SESSIONS_BY_WEEKDAY_HOUR_SQL = _latest_sql("""
SELECT type, CAST(isodow(start_local) AS INTEGER) AS weekday, CAST(hour(start_local) AS INTEGER) AS hour,
       COUNT(*) AS sessions FROM a GROUP BY 1, 2, 3
""")


def favourite_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's most frequent weekday (ties to the alphabetically last
    name); the per-athlete step sees at most seven rows."""
    a = activities_latest(spark, base).where(F.col("athlete_id").isNotNull())
    per_day = a.groupBy("athlete_id", F.date_format("start_local", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("sessions"))
    best = per_day.groupBy("athlete_id").agg(
        F.max(F.struct("sessions", "weekday")).alias("b"))
    return best.select("athlete_id", "b.weekday", "b.sessions")


FAVOURITE_WEEKDAY_SQL = _latest_sql("""
SELECT athlete_id, weekday, sessions FROM (
  SELECT athlete_id, weekday, sessions,
         row_number() OVER (PARTITION BY athlete_id ORDER BY sessions DESC, weekday DESC) AS rn
  FROM (SELECT athlete_id, dayname(start_local) AS weekday, COUNT(*) AS sessions FROM a
        WHERE athlete_id IS NOT NULL GROUP BY 1, 2) d) t WHERE rn = 1
""")

# Run distance bands in metres, bounds inclusive.
RUN_BANDS = [("5k", 4900, 5200), ("10k", 9800, 10400), ("half", 20900, 21500), ("full", 41900, 42700)]


def run_band(distance: Column) -> Column:
    expr = None
    for name, lo, hi in RUN_BANDS:
        cond = (distance >= lo) & (distance <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def run_podium(spark: SparkSession, base: str, places: int = 3) -> DataFrame:
    """Fastest runs per athlete and distance band (dense rank <= places).

    The rank filter sits directly above the window, so Spark keeps at most
    the top ranks of each (athlete, band) per task before shuffling; the
    personal best is the moving time of rank 1, read from those rows."""
    a = activities_latest(spark, base).where(F.col("type") == "Run")
    a = a.withColumn("band", run_band(F.col("distance"))).where(F.col("band").isNotNull())
    w = Window.partitionBy("athlete_id", "band").orderBy(F.col("moving_time").asc_nulls_last())
    top = a.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= places)
    best = Window.partitionBy("athlete_id", "band")
    return top.select("athlete_id", "band", "activity_id", "moving_time", "rank",
                      F.min("moving_time").over(best).alias("personal_best"))


RUN_PODIUM_SQL = _latest_sql("""
, b AS (SELECT *, CASE WHEN distance BETWEEN 4900 AND 5200 THEN '5k' WHEN distance BETWEEN 9800 AND 10400 THEN '10k'
                       WHEN distance BETWEEN 20900 AND 21500 THEN 'half' WHEN distance BETWEEN 41900 AND 42700 THEN 'full'
                  END AS band FROM a WHERE type = 'Run')
SELECT athlete_id, band, activity_id, moving_time, rank, personal_best FROM (
  SELECT athlete_id, band, activity_id, moving_time,
         CAST(dense_rank() OVER (PARTITION BY athlete_id, band ORDER BY moving_time) AS INTEGER) AS rank,
         MIN(moving_time) OVER (PARTITION BY athlete_id, band) AS personal_best
  FROM b WHERE band IS NOT NULL) t WHERE rank <= 3
""")


def _monthly_sessions(a: DataFrame) -> DataFrame:
    return a.groupBy("athlete_id", F.trunc(F.to_date("start_local"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"))


def sessions_same_period_last_year(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sessions next to the same calendar month a year earlier (a
    self-join on month - 12, so gaps in the series cannot shift it)."""
    m = _monthly_sessions(activities_latest(spark, base))
    ly = m.select("athlete_id", F.add_months("month", 12).alias("month"), F.col("sessions").alias("ly"))
    j = m.join(ly, ["athlete_id", "month"], "left")
    return j.select("athlete_id", "month", "sessions",
                    F.coalesce("ly", F.lit(0)).cast("bigint").alias("sessions_ly"),
                    (F.col("sessions") - F.coalesce("ly", F.lit(0))).cast("bigint").alias("change"))


SESSIONS_SAME_PERIOD_LAST_YEAR_SQL = _latest_sql("""
, m AS (SELECT athlete_id, CAST(date_trunc('month', start_local) AS DATE) AS month, COUNT(*) AS sessions
        FROM a GROUP BY 1, 2)
SELECT x.athlete_id, x.month, x.sessions, COALESCE(y.sessions, 0) AS sessions_ly,
       x.sessions - COALESCE(y.sessions, 0) AS change
FROM m x LEFT JOIN m y ON x.athlete_id IS NOT DISTINCT FROM y.athlete_id
                      AND y.month = CAST(x.month - INTERVAL 12 MONTH AS DATE)
""")


def monthly_volume_change(spark: SparkSession, base: str) -> DataFrame:
    """Monthly hours on a dense per-athlete calendar, with month-over-month
    change and the three-month rolling mean."""
    a = activities_latest(spark, base)
    month = F.trunc(F.to_date("start_local"), "month")
    hours = a.groupBy("athlete_id", month.alias("month")).agg(
        (F.sum("moving_time") / 3600.0).alias("hours"))
    span = hours.groupBy("athlete_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = span.select("athlete_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = cal.join(hours, ["athlete_id", "month"], "left").withColumn(
        "hours", F.coalesce("hours", F.lit(0.0)))
    w = Window.partitionBy("athlete_id").orderBy("month")
    return dense.select("athlete_id", "month", "hours",
                        (F.col("hours") - F.lag("hours").over(w)).alias("mom_change"),
                        F.avg("hours").over(w.rowsBetween(-2, 0)).alias("rolling_3m"))


MONTHLY_VOLUME_CHANGE_SQL = _latest_sql("""
, h AS (SELECT athlete_id, CAST(date_trunc('month', start_local) AS DATE) AS month,
               SUM(moving_time) / 3600.0 AS hours FROM a GROUP BY 1, 2),
s AS (SELECT athlete_id, MIN(month) AS lo, MAX(month) AS hi FROM h GROUP BY 1),
c AS (SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
d AS (SELECT c.athlete_id, c.month, COALESCE(h.hours, 0.0) AS hours FROM c LEFT JOIN h
        ON c.athlete_id IS NOT DISTINCT FROM h.athlete_id AND c.month = h.month)
SELECT athlete_id, month, hours,
       hours - lag(hours) OVER (PARTITION BY athlete_id ORDER BY month) AS mom_change,
       AVG(hours) OVER (PARTITION BY athlete_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m
FROM d
""")


def weekly_volume_stability(spark: SparkSession, base: str) -> DataFrame:
    """Mean, SD and CV of weekly hours from the first to the last active
    week.  Empty weeks count 0, so the moments follow from sums over the
    active weeks and the week span; no calendar is materialised."""
    a = activities_latest(spark, base)
    week = F.date_trunc("week", "start_local").cast("date")
    wk = a.groupBy("athlete_id", week.alias("week")).agg((F.sum("moving_time") / 3600.0).alias("h"))
    g = wk.groupBy("athlete_id").agg(
        F.min("week").alias("lo"), F.max("week").alias("hi"),
        F.sum("h").alias("s"), F.sum(F.col("h") * F.col("h")).alias("ss"))
    n = (F.datediff("hi", "lo") / 7 + 1).cast("bigint")
    g = g.withColumn("n_weeks", n).withColumn("mean_hours", F.col("s") / F.col("n_weeks"))
    var = (F.col("ss") - F.col("s") * F.col("s") / F.col("n_weeks")) / (F.col("n_weeks") - 1)
    sd = F.when(F.col("n_weeks") > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return g.select("athlete_id", "n_weeks", "mean_hours", sd.alias("sd_hours")).withColumn(
        "cv", F.when(F.col("mean_hours") != 0, F.col("sd_hours") / F.col("mean_hours")))


WEEKLY_VOLUME_STABILITY_SQL = _latest_sql("""
, w AS (SELECT athlete_id, CAST(date_trunc('week', start_local) AS DATE) AS week,
               SUM(moving_time) / 3600.0 AS h FROM a GROUP BY 1, 2),
s AS (SELECT athlete_id, MIN(week) AS lo, MAX(week) AS hi FROM w GROUP BY 1),
c AS (SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM s),
d AS (SELECT c.athlete_id, COALESCE(w.h, 0.0) AS h FROM c LEFT JOIN w
        ON c.athlete_id IS NOT DISTINCT FROM w.athlete_id AND c.week = w.week)
SELECT athlete_id, COUNT(*) AS n_weeks, AVG(h) AS mean_hours, stddev_samp(h) AS sd_hours,
       CASE WHEN AVG(h) <> 0 THEN stddev_samp(h) / AVG(h) END AS cv
FROM d GROUP BY athlete_id
""")

# Body-part rules for strength sessions: first match wins on the upper-cased name.
BODY_PART_RULES = [
    ("upper", ["UB", "UPPER", "OVERKROPP"]),
    ("lower", ["LB", "LOWER", "BEIN"]),
    ("full", ["FULL"]),
]


def body_part(name: Column) -> Column:
    up = F.upper(name)
    expr = F.when(name.isNull(), F.lit(None).cast("string"))
    for part, words in BODY_PART_RULES:
        cond = None
        for wd in words:
            c = up.contains(wd)
            cond = c if cond is None else cond | c
        expr = expr.when(cond, part)
    return expr.otherwise("other")


def session_body_part_class(spark: SparkSession, base: str) -> DataFrame:
    """Strength sessions classified as upper, lower or full body from their free-text names."""
    a = activities_latest(spark, base).where(F.col("type") == "WeightTraining")
    return a.select("activity_id", "athlete_id", "name", body_part(F.col("name")).alias("body_part"))


SESSION_BODY_PART_CLASS_SQL = _latest_sql("""
SELECT activity_id, athlete_id, name,
  CASE WHEN name IS NULL THEN NULL
       WHEN upper(name) LIKE '%UB%' OR upper(name) LIKE '%UPPER%' OR upper(name) LIKE '%OVERKROPP%' THEN 'upper'
       WHEN upper(name) LIKE '%LB%' OR upper(name) LIKE '%LOWER%' OR upper(name) LIKE '%BEIN%' THEN 'lower'
       WHEN upper(name) LIKE '%FULL%' THEN 'full' ELSE 'other' END AS body_part
FROM a WHERE type = 'WeightTraining'
""")


def athlete_period_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Volume, intensity and type mix per athlete, month and type."""
    a = activities_latest(spark, base)
    g = a.groupBy("athlete_id", F.trunc(F.to_date("start_local"), "month").alias("month"), "type").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("moving_time") / 3600.0).alias("hours"),
        (F.sum("distance") / 1000.0).alias("distance_km"), F.avg("average_watts").alias("mean_watts"),
        F.avg("average_heartrate").alias("mean_heartrate"))
    w = Window.partitionBy("athlete_id", "month")
    return g.withColumn("type_share", F.col("sessions") / F.sum("sessions").over(w))


ATHLETE_PERIOD_INTENSITY_SQL = _latest_sql("""
, g AS (SELECT athlete_id, CAST(date_trunc('month', start_local) AS DATE) AS month, type, COUNT(*) AS sessions,
               SUM(moving_time) / 3600.0 AS hours, SUM(distance) / 1000.0 AS distance_km,
               AVG(average_watts) AS mean_watts, AVG(average_heartrate) AS mean_heartrate
        FROM a GROUP BY 1, 2, 3)
SELECT *, sessions / SUM(sessions) OVER (PARTITION BY athlete_id, month) AS type_share FROM g
""")


# White space around a number, no-break spaces included, and one set's cell.
_GAP = r"[\s\u00A0\u2007\u202F]*"
SET_CELL = rf"^{_GAP}(0*[1-9][0-9]{{0,3}}){_GAP}/{_GAP}(0*[0-9]{{1,4}}(?:[.,][0-9]+)?){_GAP}$"
SESSION_PART = (("upper", "UB|UPPER|OVER"), ("lower", "LB|BEIN|LOWER|REHAB"))


def strength_cells(log: DataFrame) -> DataFrame:
    """Every filled set cell of a strength log with ``reps`` and ``load_kg``,
    both null where the cell cannot be read."""
    cells = F.array(*[F.struct(F.lit(i).alias("set_no"), F.col(f"set_{i}").alias("cell")) for i in range(1, 6)])
    part = F.lit("unknown")
    for name, words in reversed(SESSION_PART):
        part = F.when(F.upper("session").rlike(words), name).otherwise(part)
    exercise = F.lower(F.trim(F.regexp_replace("exercise", r"[\s\u00A0\u2007\u202F]+", " ")))
    rows = log.select("entry_id", "athlete_id", "log_date", "session", part.alias("body_part"),
                      F.when(exercise != "", exercise).alias("exercise"), F.explode(cells).alias("s"))
    rows = rows.where(~F.col("s.cell").rlike(f"^{_GAP}$"))
    reps = F.regexp_extract("s.cell", SET_CELL, 1).try_cast("int")
    load = F.regexp_replace(F.regexp_extract("s.cell", SET_CELL, 2), ",", ".").try_cast("double")
    fits = reps.isNotNull() & (load <= 9999)
    return rows.select("entry_id", "s.set_no", "athlete_id", "log_date", "session", "body_part", "exercise",
                       F.when(fits, reps).alias("reps"), F.when(fits, load).alias("load_kg"), "s.cell")


def write_strength_log(log: DataFrame, root: str) -> None:
    """Write the readable sets to ``root/sets`` and the other cells, with
    entry, set number and text, to ``root/quarantine``."""
    cells = strength_cells(log)
    cells.where("reps is not null").drop("cell").write.parquet(f"{root}/sets")
    cells.where("reps is null").select("entry_id", "set_no", "cell").write.parquet(f"{root}/quarantine")


def strength_log_clean(spark: SparkSession, base: str) -> DataFrame:
    """The hand-kept strength log as one row per readable set; unreadable
    cells are quarantined beside it in the session's work area."""
    root = work_dir(spark, "strength_log")
    write_strength_log(read_table(spark, base, "strength_log"), root)
    return spark.read.parquet(f"{root}/sets")


def strength_log_summary(spark: SparkSession, base: str) -> DataFrame:
    """Strength training per athlete and month of the log: sessions (days with
    an entry), distinct exercises, sets, repetitions and volume (repetitions
    times load), volume and mean load per session, and the share of upper-
    and lower-body sets."""
    s = strength_cells(read_table(spark, base, "strength_log")).where("reps is not null")
    volume = F.col("reps") * F.col("load_kg")
    g = s.groupBy("athlete_id", F.trunc("log_date", "month").alias("month")).agg(
        F.count_distinct("log_date").alias("sessions"), F.count_distinct("exercise").alias("exercises"),
        F.count(F.lit(1)).alias("sets"), F.sum("reps").alias("reps"), F.sum(volume).alias("volume_kg"),
        F.try_divide(F.sum(volume), F.sum("reps")).alias("mean_load_kg"),
        F.avg((F.col("body_part") == "upper").cast("double")).alias("upper_share"),
        F.avg((F.col("body_part") == "lower").cast("double")).alias("lower_share"))
    return g.withColumn("volume_per_session", F.try_divide("volume_kg", "sessions"))


def combined_calendar_of(tracker: DataFrame, strength: DataFrame) -> DataFrame:
    """Two session sources of different shape on one daily calendar.

    ``tracker`` rows carry (athlete_id, day, minutes, distance_km) and
    ``strength`` rows (athlete_id, day, programme).  They are
    unioned by column name - a column one source lacks is null for its rows
    - tagged with their source and summed per day, athlete and source; the
    date attributes of the shared calendar (year, month, ISO week, weekday)
    are derived from the day, so both sources slice by the same dimension."""
    both = (tracker.withColumn("source", F.lit("tracker"))
            .unionByName(strength.withColumn("source", F.lit("strength")), allowMissingColumns=True))
    g = both.groupBy("day", "athlete_id", "source").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("minutes").alias("minutes"),
        F.sum("distance_km").alias("distance_km"), F.count_distinct("programme").alias("programmes"))
    return g.select("day", F.year("day").alias("year"), F.month("day").alias("month"),
                    F.weekofyear("day").alias("iso_week"), F.date_format("day", "EEEE").alias("weekday"),
                    "athlete_id", "source", "sessions", "minutes", "distance_km", "programmes")


def strength_sessions(log: DataFrame) -> DataFrame:
    """Sessions of the strength log: one row per athlete, day and session name
    (without regard to case and outer spaces; none is a session as well)."""
    return log.select("athlete_id", F.col("log_date").alias("day"), F.lower(F.trim("session")).alias("programme")).distinct()


def activity_combined_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of the tracker and of the hand-kept strength log per day and
    athlete on one calendar, with a source column.  The log knows no minutes
    and no distance, the tracker no programmes."""
    tracker = activities_latest(spark, base).select(
        "athlete_id", F.to_date("start_local").alias("day"), (F.col("moving_time") / 60.0).alias("minutes"),
        (F.col("distance") / 1000.0).alias("distance_km"))
    return combined_calendar_of(tracker, strength_sessions(read_table(spark, base, "strength_log")))


ACTIVITY_COMBINED_CALENDAR_SQL = _latest_sql(r"""
, u AS (
  SELECT athlete_id, CAST(start_local AS DATE) AS day, 'tracker' AS source, moving_time / 60.0 AS minutes,
         distance / 1000.0 AS distance_km, CAST(NULL AS VARCHAR) AS programme
  FROM a
  UNION ALL
  SELECT DISTINCT athlete_id, log_date, 'strength', NULL, NULL, lower(trim(session)) FROM strength_log)
SELECT day, year(day) AS year, month(day) AS month, weekofyear(day) AS iso_week, dayname(day) AS weekday,
       athlete_id, source, COUNT(*) AS sessions, SUM(minutes) AS minutes, SUM(distance_km) AS distance_km,
       COUNT(DISTINCT programme) AS programmes
FROM u GROUP BY day, athlete_id, source
""")


def recent_unkudoed_activities(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Activities started in the 24 hours up to ``as_of`` without kudos.

    Without ``as_of`` the latest start in the table is used, so the report
    always covers the most recent day of data."""
    a = activities_latest(spark, base)
    if as_of is None:
        ref = a.agg(F.max("start_date").alias("_asof"))
    else:
        ref = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_asof"))
    j = a.crossJoin(F.broadcast(ref))
    keep = ((F.col("start_date") > F.col("_asof") - F.expr("INTERVAL 24 HOURS"))
            & (F.col("start_date") <= F.col("_asof")) & ~F.coalesce(F.col("has_kudoed"), F.lit(False)))
    return j.where(keep).select("activity_id", "athlete_id", "start_date")


RECENT_UNKUDOED_ACTIVITIES_SQL = _latest_sql("""
, r AS (SELECT MAX(start_date) AS ref_ts FROM a)
SELECT activity_id, athlete_id, start_date FROM a, r
WHERE start_date > ref_ts - INTERVAL 24 HOUR AND start_date <= ref_ts AND NOT COALESCE(has_kudoed, false)
""")

# ---------------------------------------------------------------- streams


def stream_samples(streams: DataFrame) -> DataFrame:
    """One row per array position of streams with watts; a shorter array
    gives null beyond its end."""
    s = streams.where(F.col("watts").isNotNull())
    z = F.arrays_zip(F.col("time").alias("t"), F.col("watts").alias("watts"))
    return s.select("activity_id", F.posexplode(z).alias("sample_no", "z")).select(
        "activity_id", "sample_no", F.col("z.t").alias("t"), F.col("z.watts").alias("watts"))


def stream_samples_long(spark: SparkSession, base: str) -> DataFrame:
    """Each activity's paired time and watts arrays as one row per sample."""
    return stream_samples(read_table(spark, base, "activity_streams"))


STREAM_SAMPLES_LONG_SQL = """
SELECT activity_id, CAST(i - 1 AS INTEGER) AS sample_no, time[i] AS t, watts[i] AS watts
FROM (SELECT activity_id, time, watts,
             unnest(generate_series(1, GREATEST(len(time), len(watts)))) AS i
      FROM activity_streams WHERE watts IS NOT NULL) s
"""


def power_streams(streams: DataFrame) -> DataFrame:
    """Streams with watts, one per activity, hash-partitioned by activity_id
    while still compact arrays."""
    s = streams.where(F.col("watts").isNotNull()).select("activity_id", "time", "watts")
    s = s.dropDuplicates(["activity_id"])  # repeated streams of an id are equal
    return s.repartition("activity_id")


def best_efforts(streams: DataFrame, durations=DURATIONS) -> DataFrame:
    """Best mean watts over d consecutive samples for each duration d.

    Prefix sums of watts (nulls as 0) and of null flags give every window
    sum as a difference: mean = (cs[i+d-1] - cs[i] + w[i]) / d; windows
    holding a null are skipped; null when no full window exists."""
    s = power_streams(streams)
    samples = s.select("activity_id", F.posexplode("watts").alias("pos", "w"))
    w = Window.partitionBy("activity_id").orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    samples = samples.select(
        "activity_id", "pos", F.coalesce("w", F.lit(0)).cast("long").alias("w0"),
        F.col("w").isNull().cast("int").alias("nul"),
        F.sum(F.coalesce("w", F.lit(0)).cast("long")).over(run).alias("cs"),
        F.sum(F.col("w").isNull().cast("int")).over(run).alias("cn"))
    means = []
    for d in durations:
        total = F.lead("cs", d - 1).over(w) - F.col("cs") + F.col("w0")
        nulls = F.lead("cn", d - 1).over(w) - F.col("cn") + F.col("nul")
        means.append(F.when(nulls == 0, total / float(d)).alias(f"m{d}"))
    windows = samples.select("activity_id", *means)
    best = windows.groupBy("activity_id").agg(*[F.max(f"m{d}").alias(f"b{d}") for d in durations])
    return best.select("activity_id", F.inline(F.array(*[
        F.struct(F.lit(d).alias("duration_sec"), F.col(f"b{d}").alias("best_watt")) for d in durations])))


def power_curve_of(streams: DataFrame, activities_flat_latest: DataFrame) -> DataFrame:
    curve = best_efforts(streams)
    who = activities_flat_latest.select("activity_id", "athlete_id",
                                        F.year("start_local").alias("year"))
    return curve.join(who, "activity_id", "left").select(
        "activity_id", "athlete_id", "year", "duration_sec", "best_watt")


def power_curve(spark: SparkSession, base: str) -> DataFrame:
    """Best mean power over 5 s to 2 h for every activity with a power stream."""
    return power_curve_of(read_table(spark, base, "activity_streams"), activities_latest(spark, base))


def best_effort_durations_check(spark: SparkSession, base: str) -> DataFrame:
    """Per stream: samples, null samples, time span and the longest curve
    duration it can fill (array functions on each row, no explode)."""
    s = read_table(spark, base, "activity_streams").where(F.col("watts").isNotNull())
    s = s.dropDuplicates(["activity_id"])
    n = F.size("watts")
    longest = None
    for d in DURATIONS:
        longest = F.when(n >= d, F.lit(d)) if longest is None else F.when(n >= d, F.lit(d)).otherwise(longest)
    return s.select("activity_id", n.alias("n_samples"),
                    F.size(F.filter("watts", lambda x: x.isNull())).alias("n_null"),
                    (F.element_at("time", -1) - F.element_at("time", 1)).alias("span_sec"),
                    longest.alias("longest_duration"))


BEST_EFFORT_DURATIONS_CHECK_SQL = """
SELECT activity_id, CAST(len(watts) AS INTEGER) AS n_samples,
       CAST(len(list_filter(watts, lambda x: x IS NULL)) AS INTEGER) AS n_null,
       time[len(time)] - time[1] AS span_sec,
       CASE WHEN len(watts) >= 7200 THEN 7200 WHEN len(watts) >= 3600 THEN 3600 WHEN len(watts) >= 1200 THEN 1200
            WHEN len(watts) >= 600 THEN 600 WHEN len(watts) >= 300 THEN 300 WHEN len(watts) >= 60 THEN 60
            WHEN len(watts) >= 30 THEN 30 WHEN len(watts) >= 5 THEN 5 END AS longest_duration
FROM (SELECT DISTINCT ON (activity_id) * FROM activity_streams WHERE watts IS NOT NULL) s
"""


def ftp_of(curve: DataFrame) -> DataFrame:
    """FTP per athlete and year: 0.95 x best 20-minute mean power."""
    c = curve.where((F.col("duration_sec") == 1200) & F.col("best_watt").isNotNull()
                    & F.col("athlete_id").isNotNull())
    return c.groupBy("athlete_id", "year").agg((0.95 * F.max("best_watt")).alias("ftp"))


def ftp_per_athlete_year(spark: SparkSession, base: str) -> DataFrame:
    """Functional threshold power per athlete and year: 95% of the best 20-minute mean power."""
    return ftp_of(power_curve(spark, base))


# Zone upper bounds as fractions of FTP (right-closed); above the last is Z6.
ZONE_BOUNDS = [("Z1", 0.55), ("Z2", 0.75), ("Z3", 0.90), ("Z4", 1.05), ("Z5", 1.20)]


def power_zone(watts: Column, ftp: Column) -> Column:
    expr = F.when(watts.isNull(), F.lit(None).cast("string"))
    for name, frac in ZONE_BOUNDS:
        expr = expr.when(watts <= ftp * frac, name)
    return expr.otherwise("Z6")


def power_zones_of(streams: DataFrame, latest: DataFrame, ftp: DataFrame) -> DataFrame:
    """Seconds per power zone per activity.  Each sample lasts until the next
    time stamp; the last sample lasts 1 s."""
    who = latest.select("activity_id", "athlete_id", F.year("start_local").alias("year"))
    rated = who.join(ftp, ["athlete_id", "year"])
    s = power_streams(streams)
    z = F.arrays_zip(F.col("time").alias("t"), F.col("watts").alias("w"))
    samples = s.select("activity_id", F.posexplode(z).alias("pos", "z")).select(
        "activity_id", "pos", F.col("z.t").alias("t"), F.col("z.w").alias("w"))
    w = Window.partitionBy("activity_id").orderBy("pos")
    samples = samples.withColumn("dt", F.coalesce(F.lead("t").over(w) - F.col("t"), F.lit(1)))
    j = samples.join(rated, "activity_id")
    j = j.withColumn("zone", power_zone(F.col("w"), F.col("ftp"))).where(F.col("zone").isNotNull())
    g = j.groupBy("activity_id", "athlete_id", "zone").agg(F.sum("dt").cast("bigint").alias("seconds"))
    return g.where(F.col("seconds") > 0)


def power_zone_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Seconds in each power zone per activity, zones set by the athlete's FTP of that year."""
    streams = read_table(spark, base, "activity_streams")
    latest = activities_latest(spark, base)
    return power_zones_of(streams, latest, ftp_of(power_curve_of(streams, latest)))


def _curve_sql() -> str:
    parts = []
    for d in DURATIONS:
        parts.append(f"""SELECT activity_id, {d} AS duration_sec,
  MAX(CASE WHEN cnt_{d} = {d} AND nn_{d} = {d} THEN sum_{d} / {d}.0 END) AS best_watt FROM s GROUP BY activity_id""")
    frames = ",\n".join(
        f"COUNT(*) OVER (PARTITION BY activity_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND {d - 1} FOLLOWING) AS cnt_{d}, "
        f"COUNT(w) OVER (PARTITION BY activity_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND {d - 1} FOLLOWING) AS nn_{d}, "
        f"SUM(w) OVER (PARTITION BY activity_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND {d - 1} FOLLOWING) AS sum_{d}"
        for d in DURATIONS)
    return ("WITH a AS (" + LATEST_ACTIVITIES_SQL + "),\n"
            "st AS (SELECT DISTINCT ON (activity_id) activity_id, watts FROM activity_streams WHERE watts IS NOT NULL),\n"
            "x AS (SELECT activity_id, unnest(generate_series(1, len(watts))) AS pos, watts FROM st),\n"
            "y AS (SELECT activity_id, pos, watts[pos] AS w FROM x),\n"
            "s AS (SELECT activity_id, pos, " + frames + " FROM y),\n"
            "c AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT c.activity_id, a.athlete_id, CAST(year(a.start_local) AS INTEGER) AS year, "
            "CAST(c.duration_sec AS INTEGER) AS duration_sec, c.best_watt "
            "FROM c LEFT JOIN a ON c.activity_id = a.activity_id")


POWER_CURVE_SQL = _curve_sql()
FTP_PER_ATHLETE_YEAR_SQL = ("WITH pc AS (" + POWER_CURVE_SQL + ")\n"
                            "SELECT athlete_id, year, 0.95 * MAX(best_watt) AS ftp FROM pc "
                            "WHERE duration_sec = 1200 AND best_watt IS NOT NULL AND athlete_id IS NOT NULL "
                            "GROUP BY 1, 2")
POWER_ZONE_SECONDS_SQL = ("WITH ftp AS (" + FTP_PER_ATHLETE_YEAR_SQL + "),\n"
                          "a AS (" + LATEST_ACTIVITIES_SQL + "),\n"
                          """st AS (SELECT DISTINCT ON (activity_id) activity_id, time, watts FROM activity_streams
        WHERE watts IS NOT NULL),
x AS (SELECT activity_id, unnest(generate_series(1, GREATEST(len(time), len(watts)))) AS pos, time, watts FROM st),
y AS (SELECT activity_id, pos, time[pos] AS t, watts[pos] AS w FROM x),
d AS (SELECT activity_id, w, COALESCE(lead(t) OVER (PARTITION BY activity_id ORDER BY pos) - t, 1) AS dt FROM y),
r AS (SELECT a.activity_id, a.athlete_id, f.ftp FROM a JOIN ftp f
        ON a.athlete_id = f.athlete_id AND CAST(year(a.start_local) AS INTEGER) = f.year),
z AS (SELECT d.activity_id, r.athlete_id, d.dt,
        CASE WHEN d.w IS NULL THEN NULL WHEN d.w <= 0.55 * r.ftp THEN 'Z1' WHEN d.w <= 0.75 * r.ftp THEN 'Z2'
             WHEN d.w <= 0.90 * r.ftp THEN 'Z3' WHEN d.w <= 1.05 * r.ftp THEN 'Z4'
             WHEN d.w <= 1.20 * r.ftp THEN 'Z5' ELSE 'Z6' END AS zone
      FROM d JOIN r ON d.activity_id = r.activity_id)
SELECT activity_id, athlete_id, zone, CAST(SUM(dt) AS BIGINT) AS seconds FROM z WHERE zone IS NOT NULL
GROUP BY 1, 2, 3 HAVING SUM(dt) > 0""")

# ------------------------------------------------------- restart-safe jobs


def ingest_pages(pages: DataFrame, root: str, tag: str | None = None) -> DataFrame:
    """Insert-if-absent of landed pages into the activity table at ``root``:
    flatten, align to the activity schema, keep each id's earliest version,
    append only ids not stored yet.  Safe to rerun after a stop."""
    from tidewater.operators.ingest import insert_if_absent
    flat = align_to_schema(flatten_pages(pages).withColumn("start_local", F.lit(None)))
    order = [F.col("fetched_at").asc_nulls_last(), F.col("name").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in INGEST_COLUMNS if c not in ("fetched_at", "name")]]
    return insert_if_absent(flat, root, ["activity_id"], order, tag, earliest=["fetched_at", "name"])


def upsert_pages(pages: DataFrame, root: str) -> DataFrame:
    """Keep the latest fetched version of every activity at ``root``,
    replacing the table atomically."""
    from tidewater.operators.ingest import upsert
    flat = flatten_pages(pages)
    cols = [*INGEST_COLUMNS[:-1], "has_kudoed", "fetched_at"]
    flat = flat.select(*[F.col(c) if c in flat.columns else F.lit(None).alias(c) for c in cols])
    order = [F.col("fetched_at").desc_nulls_last(), F.col("name").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in cols if c not in ("fetched_at", "name")]]
    return upsert(flat.where(F.col("activity_id").isNotNull()), root, ["activity_id"], order)


def update_power_curve(streams: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Add the curves of activities not yet in the curve table and upsert
    on (activity_id, duration_sec)."""
    from tidewater.operators.ingest import read_table as read_stored
    from tidewater.operators.ingest import upsert
    spark = streams.sparkSession
    stored = read_stored(spark, root)
    todo = streams if stored is None else streams.join(stored.select("activity_id").distinct(),
                                                       "activity_id", "left_anti")
    latest = latest_versions(flatten_pages(pages))
    fresh = power_curve_of(todo, latest).withColumn("_new", F.lit(1))
    if stored is not None:
        fresh = stored.withColumn("_new", F.lit(0)).unionByName(fresh)
    return upsert(fresh, root, ["activity_id", "duration_sec"], [F.col("_new").desc()]).drop("_new")


def append_power_zones(streams: DataFrame, pages: DataFrame, curve: DataFrame, root: str) -> DataFrame:
    """Append zone seconds of activities not yet zoned."""
    from tidewater.operators.ingest import append, read_table as read_stored
    spark = streams.sparkSession
    stored = read_stored(spark, root)
    todo = streams if stored is None else streams.join(stored.select("activity_id").distinct(),
                                                       "activity_id", "left_anti")
    zones = power_zones_of(todo, latest_versions(flatten_pages(pages)), ftp_of(curve))
    append(zones, root)
    return read_stored(spark, root)
