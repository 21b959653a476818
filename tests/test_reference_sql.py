"""Each query against its reference SQL, on the small and the odd data."""

import pytest

from telemetra.plans import backfill, device_series, device_state, erasure, followed, ingest, reports, runlog_reports, table_jobs
from tests.oracle import assert_same

CASES = [
    (ingest.medallion_ingest, ingest.GOLD_FROM_DAY03_SQL),
    (ingest.gold_incremental_update, ingest.GOLD_FROM_LANDING_SQL),
    (ingest.silver_refine, ingest.SILVER_SQL),
    (ingest.gold_country_summary, ingest.GOLD_SQL),
    (table_jobs.stored_bronze_by_path, table_jobs.BRONZE_SQL),
    (table_jobs.stored_bronze_by_name, table_jobs.BRONZE_SQL),
    (reports.type_counts, reports.TYPE_COUNTS_SQL),
    (reports.gold_per_type, reports.GOLD_PER_TYPE_SQL),
    (reports.gold_normalized_country, reports.GOLD_NORMALIZED_COUNTRY_SQL),
    (reports.exact_devices_per_country, reports.EXACT_DEVICES_PER_COUNTRY_SQL),
    (reports.daily_country_summary, reports.DAILY_COUNTRY_SUMMARY_SQL),
    (reports.readings_of_type, reports.READINGS_OF_TYPE_SQL),
    (reports.dedup_readings, reports.DEDUP_READINGS_SQL),
    (reports.top_devices_by_readings, reports.TOP_DEVICES_BY_READINGS_SQL),
    (reports.country_daily_top3, reports.COUNTRY_DAILY_TOP3_SQL),
    (reports.exact_temp_median_per_country, reports.EXACT_TEMP_MEDIAN_PER_COUNTRY_SQL),
    (reports.hourly_device_rollup, reports.HOURLY_DEVICE_ROLLUP_SQL),
    (reports.device_attribute_conflicts, reports.DEVICE_ATTRIBUTE_CONFLICTS_SQL),
    (reports.timestamp_quality_report, reports.TIMESTAMP_QUALITY_REPORT_SQL),
    (reports.temp_outliers, reports.TEMP_OUTLIERS_SQL),
    (reports.device_profile, reports.DEVICE_PROFILE_SQL),
    (reports.new_devices_per_day, reports.NEW_DEVICES_PER_DAY_SQL),
    (device_series.rolling_device_temp, device_series.ROLLING_DEVICE_TEMP_SQL),
    (device_series.fill_missing_readings, device_series.FILL_MISSING_READINGS_SQL),
    (device_series.device_gap_detection, device_series.DEVICE_GAP_DETECTION_SQL),
    (device_series.device_sessions, device_series.DEVICE_SESSIONS_SQL),
    (device_state.device_history, device_state.DEVICE_HISTORY_SQL),
    (device_state.device_service_list, device_state.DEVICE_SERVICE_SQL),
    (device_series.battery_replacement_check, device_series.BATTERY_REPLACEMENT_CHECK_SQL),
    (device_series.battery_curve_since_replacement, device_series.BATTERY_CURVE_SINCE_REPLACEMENT_SQL),
    (table_jobs.type_update_statements, table_jobs.TYPE_UPDATES_SQL),
    (table_jobs.type_recode_rewrite, table_jobs.TYPE_RECODE_SQL),
    (table_jobs.read_table_version, table_jobs.VERSION_TWO_AFTER_UPDATES_SQL),
    (table_jobs.restore_first_version, table_jobs.BRONZE_SQL),
    (table_jobs.table_purge_reload, table_jobs.BRONZE_SQL),
    (table_jobs.delete_statements, table_jobs.DELETE_STATEMENTS_SQL),
    (table_jobs.delete_filter_rewrite, table_jobs.DELETE_FILTER_REWRITE_SQL),
    (table_jobs.merge_new_readings, table_jobs.MERGE_NEW_READINGS_SQL),
    (table_jobs.gold_delta_after_delete, table_jobs.GOLD_DELTA_AFTER_DELETE_SQL),
    (table_jobs.delete_request_audit, table_jobs.DELETE_REQUEST_AUDIT_SQL),
    (table_jobs.insert_batch_audit, table_jobs.INSERT_BATCH_AUDIT_SQL),
    (followed.layers_follow_changes, followed.GOLD_AFTER_CHANGES_SQL),
    (backfill.medallion_backfill, backfill.GOLD_BY_DAY_SQL),
    (erasure.erase_requested_devices, erasure.GOLD_AFTER_ERASURE_SQL),
    (table_jobs.version_diff, table_jobs.VERSION_DIFF_SQL),
    (runlog_reports.run_log_summary, runlog_reports.RUN_LOG_SUMMARY_SQL),
    (runlog_reports.run_log_variant_speedup, runlog_reports.RUN_LOG_VARIANT_SPEEDUP_SQL),
    (runlog_reports.run_log_latest_per_job, runlog_reports.RUN_LOG_LATEST_PER_JOB_SQL),
    (reports.latest_reading_per_device, reports.LATEST_READING_PER_DEVICE_SQL),
    (reports.ip_validation_report, reports.IP_VALIDATION_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query", [table_jobs.bulk_insert_statements, table_jobs.bulk_insert_rewrite,
                                   table_jobs.stored_bronze_by_path])
def test_inserts_add_every_queued_row(spark, odd_dir, query):
    out = query(spark, odd_dir)
    sql = table_jobs.BULK_INSERT_SQL if query is not table_jobs.stored_bronze_by_path else table_jobs.BRONZE_SQL
    assert_same(out, sql, odd_dir, ignore=("timestamp",))
    if query is not table_jobs.stored_bronze_by_path:
        archive_nulls = spark.read.parquet(f"{odd_dir}/device_readings.parquet").where("timestamp IS NULL").count()
        assert out.where("timestamp IS NULL").count() == archive_nulls


def test_history_lists_every_version(spark, small_dir):
    rows = sorted(tuple(r) for r in table_jobs.table_history(spark, small_dir).collect())
    n = spark.read.parquet(f"{small_dir}/device_readings.parquet").count()
    assert [r[0] for r in rows] == list(range(6))
    assert all(r[2] == n for r in rows)
    assert rows[0][1] != rows[5][1] == "restore"


def test_version_audit_counts_the_changed_rows(spark, small_dir):
    import duckdb

    out = sorted(tuple(r) for r in table_jobs.version_history_audit(spark, small_dir).collect())
    n = spark.read.parquet(f"{small_dir}/device_readings.parquet").count()
    by_type = dict(duckdb.sql(f"SELECT device_type, count(*) FROM '{small_dir}/device_readings.parquet' "
                              "GROUP BY 1").fetchall())
    steps = [by_type.get(t, 0) for t in ("sensor-ipad", "sensor-igauge", "sensor-istick", "sensor-inest")]
    assert [r[0] for r in out] == list(range(6))
    assert out[0][2:] == (n, n, 0)
    for v, changed in enumerate(steps, start=1):
        assert out[v][2:] == (n, changed, changed)
    assert out[5][2:] == (n, sum(steps), sum(steps)) and out[5][1] == "restore"
