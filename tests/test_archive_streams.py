"""Streams over arriving readings: what they store, and what later arrivals change."""

import datetime as dt

import pytest

from telemetra.plans.reports import daily_country_rows
from telemetra.session import Workspace, new_run_dir
from telemetra.sources.versioned import VersionedTable
from telemetra.streaming import evidence, jobs
from tests.test_stream_pairs import READINGS, at, reading


@pytest.fixture
def no_size_limit_broadcast(spark):
    """Spark itself sends no table to every task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, usual)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def arrive(spark, source, *rows):
    """The rows as one arriving file."""
    spark.createDataFrame(list(rows), READINGS).coalesce(1).write.mode("append").parquet(source)


def test_few_faults_do_not_move_readings(spark, no_size_limit_broadcast):
    faults, readings = (spark.createDataFrame([], s) for s in (evidence.FAULTS, evidence.READINGS))
    assert "BroadcastHashJoin" in plan(evidence.matched(faults, readings, 10))
    assert "SortMergeJoin" in plan(evidence.matched(faults, readings, evidence.FEW_FAULTS + 1))


def test_few_deleted_keys_do_not_move_the_table(spark, no_size_limit_broadcast):
    table = VersionedTable(spark, new_run_dir(spark, "few_keys"))
    table.create(spark.range(10))
    table.delete_keys(spark.createDataFrame([(3,), (4,)], "key long"), "id")
    assert "BroadcastHashJoin" in plan(table.read()) and table.read().count() == 8


def test_first_arrival_is_kept_within_and_between_files(spark):
    ws = Workspace(spark, "dedup_test")
    source = ws.path("in")

    def run(*rows):
        arrive(spark, source, *rows)
        table = jobs.dedup_stream(spark, source, spark.read.parquet(source).schema, ws.path("out"), ws.path("ck"))
        return sorted((r.device_id or 0, r.temp) for r in table.read().collect())

    first = run(reading(at(1), 9, arrived=at(3)), reading(at(1), 5, arrived=at(2)), reading(at(1), 1, None, at(2)),
                reading(at(1), 1, None, at(2)))
    assert first == [(0, 1), (0, 1), (1, 5)]
    assert run(reading(at(1), 7, arrived=at(4)), reading(at(2), 8, arrived=at(4))) == [*first, (1, 8)]


def test_sessions_grow_and_join_with_late_readings(spark):
    ws = Workspace(spark, "sessions_test")
    source, minute = ws.path("in"), dt.timedelta(minutes=1)

    def run(*minutes):
        arrive(spark, source, *[reading(at(1) + m * minute) for m in minutes])
        table = jobs.sessions_stream(spark, source, spark.read.parquet(source).schema, ws.path("out"), ws.path("ck"))
        base = at(1).timestamp()
        return sorted(((r.session_start.timestamp() - base) / 60, (r.session_end.timestamp() - base) / 60, r.readings)
                      for r in table.read().collect())

    assert run(*[0] * 50, 30, 61) == [(0, 60, 51), (61, 91, 1)]
    assert VersionedTable(spark, ws.path("out/stretches")).read().count() == 3
    assert run(45, 200) == [(0, 91, 53), (200, 230, 1)]


def test_stretches_join_in_order_of_time_without_a_table_of_sessions(spark):
    # (device, first minute, last minute, readings): repeated, overlapping, contained and touching stretches.
    rows = [(1, 0, 50, 3), (1, 0, 10, 1), (1, 0, 10, 1), (1, 20, 25, 2), (1, 80, 80, 1), (1, 111, 120, 4), (1, 300, 300, 1),
            (2, 5, 5, 1), (3, 0, 29, 2), (3, 60, 61, 2), (None, 7, 7, 1), (None, 9, 9, 1)]
    stretches = spark.createDataFrame(rows, "device_id long, first long, last long, readings long").selectExpr(
        "device_id", "timestamp_seconds(60 * first) AS first", "timestamp_seconds(60 * last) AS last", "readings")
    joined = jobs.joined_stretches(stretches, "30 minutes")
    found = joined.selectExpr("device_id", "unix_seconds(session_start) / 60", "unix_seconds(session_end) / 60", "readings")
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, 110, 8), (1, 111, 150, 4), (1, 300, 330, 1), (2, 5, 35, 1), (3, 0, 59, 2), (3, 60, 91, 2), (None, 7, 39, 2)}
    assert found.count() == 7 and "Aggregate" not in plan(joined)
    assert jobs.joined_stretches(stretches.limit(0), "30 minutes").count() == 0


def test_restated_days_are_kept_as_sums(spark):
    ws = Workspace(spark, "restate_test")
    source, summary = ws.path("in"), ws.table("summary")
    arrive(spark, source, *[reading(at(1, h), h) for h in range(20)], reading(None, 3, arrived=at(1)))
    schema = spark.read.parquet(source).schema
    summary.create(daily_country_rows(spark.createDataFrame([], schema)))

    def run():
        jobs.late_restatement(spark, source, schema, ws.path("sums"), summary, ws.path("ck"))
        return {str(r.day): tuple(r)[2:5] for r in summary.read().collect()}

    assert run() == {"2026-05-01": (20, 1, 9.5), "None": (1, 1, 3.0)}
    assert spark.read.parquet(ws.path("sums/*")).count() == 2
    arrive(spark, source, reading(at(1), 51, 2, at(4)))
    assert run() == {"2026-05-01": (21, 2, 241 / 21), "None": (1, 1, 3.0)}
