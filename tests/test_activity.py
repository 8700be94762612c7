import os

import pytest

from tests.conftest import assert_matches_sql
from tidewater.plans import activity as a

CASES = [
    (a.activity_combined_calendar, a.ACTIVITY_COMBINED_CALENDAR_SQL),
    (a.activity_ingest, a.ACTIVITY_INGEST_SQL),
    (a.activity_upsert_latest, a.ACTIVITY_UPSERT_LATEST_SQL),
    (a.athlete_high_water_marks, a.ATHLETE_HIGH_WATER_MARKS_SQL),
    (a.activity_type_listing, a.ACTIVITY_TYPE_LISTING_SQL),
    (a.sessions_by_weekday_hour, a.SESSIONS_BY_WEEKDAY_HOUR_SQL),
    (a.favourite_weekday, a.FAVOURITE_WEEKDAY_SQL),
    (a.run_podium, a.RUN_PODIUM_SQL),
    (a.sessions_same_period_last_year, a.SESSIONS_SAME_PERIOD_LAST_YEAR_SQL),
    (a.monthly_volume_change, a.MONTHLY_VOLUME_CHANGE_SQL),
    (a.weekly_volume_stability, a.WEEKLY_VOLUME_STABILITY_SQL),
    (a.session_body_part_class, a.SESSION_BODY_PART_CLASS_SQL),
    (a.athlete_period_intensity, a.ATHLETE_PERIOD_INTENSITY_SQL),
    (a.recent_unkudoed_activities, a.RECENT_UNKUDOED_ACTIVITIES_SQL),
    (a.stream_samples_long, a.STREAM_SAMPLES_LONG_SQL),
    (a.best_effort_durations_check, a.BEST_EFFORT_DURATIONS_CHECK_SQL),
    (a.power_curve, a.POWER_CURVE_SQL),
    (a.ftp_per_athlete_year, a.FTP_PER_ATHLETE_YEAR_SQL),
    (a.power_zone_seconds, a.POWER_ZONE_SECONDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd)
