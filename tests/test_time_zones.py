"""Day, hour and span logic is UTC whatever the session time zone."""

import pytest

from telemetra.plans import device_series, reports
from tests.oracle import assert_same

CASES = [
    (reports.daily_country_summary, reports.DAILY_COUNTRY_SUMMARY_SQL),
    (reports.hourly_device_rollup, reports.HOURLY_DEVICE_ROLLUP_SQL),
    (reports.timestamp_quality_report, reports.TIMESTAMP_QUALITY_REPORT_SQL),
    (reports.country_daily_top3, reports.COUNTRY_DAILY_TOP3_SQL),
    (reports.new_devices_per_day, reports.NEW_DEVICES_PER_DAY_SQL),
    (device_series.device_gap_detection, device_series.DEVICE_GAP_DETECTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_in_another_session_zone(spark, small_dir, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same(query(spark, small_dir), sql, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
