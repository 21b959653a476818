"""Physical plans keep the properties that matter at scale."""

import re

from telemetra.plans import device_series, device_state, ingest, reports
from telemetra.plans.layers import to_gold, to_silver
from telemetra.sources.tables import bronze_rows, readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(p: str) -> list[str]:
    return [line.strip() for line in p.splitlines() if "Exchange hashpartitioning" in line]


def test_filters_reach_the_parquet_scan(spark, small_dir):
    p = plan(reports.readings_of_type(spark, small_dir))
    assert "EqualTo(device_type,sensor-ipad)" in p and not exchanges(p)
    p = plan(ingest.parsed_day(spark, small_dir, "day03"))
    assert "StringStartsWith(landing_path,landing/day03/)" in p
    assert re.search(r"ReadSchema: struct<landing_path:string,payload:string>", p)


def test_gold_is_one_exchange_after_partial_aggregation(spark, small_dir):
    p = plan(to_gold(to_silver(bronze_rows(spark, small_dir))))
    assert len(exchanges(p)) == 1
    assert p.count("HashAggregate") >= 2


def test_ordered_device_work_is_split_by_time_bucket(spark, small_dir):
    for df in (device_series.rolling_device_temp(spark, small_dir),
               device_series.fill_missing_readings(spark, small_dir)):
        ex = exchanges(plan(df))
        # The large shuffle is keyed by device and time bucket, never by device alone
        # over the readings.
        assert any(re.search(r"hashpartitioning\(device_id#\d+L, __b#\d+L", e) for e in ex)


def test_device_picks_are_aggregates_not_device_wide_sorts(spark, small_dir):
    for df in (reports.latest_reading_per_device(spark, small_dir), reports.device_profile(spark, small_dir)):
        assert "Window" not in plan(df)


def test_device_profile_reads_the_archive_once(spark, small_dir):
    p = plan(reports.device_profile(spark, small_dir))
    assert p.count("FileScan") == 1 and "Join" not in p
    assert len(exchanges(p)) == 2


def test_device_history_shuffles_the_readings_once(spark, small_dir):
    p = plan(device_state.readings_with_news(readings(spark, small_dir)))
    counts, whole_rows = sorted(exchanges(p), key=lambda e: "busy_hour" in e)
    assert "busy_hour" not in counts and re.search(r"hashpartitioning\(device_id#\d+L, busy_hour#\d+L", whole_rows)
    assert "SortMergeJoin" not in p
