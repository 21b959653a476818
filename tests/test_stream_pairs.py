"""Streams that stop and go on, with readings and service records in either order."""

import datetime as dt

from telemetra.schemas import ARCHIVE_COLUMNS
from telemetra.session import Workspace
from telemetra.sources.versioned import VersionedTable
from telemetra.streaming import evidence, lateness

READINGS = "device_id bigint, device_type string, ip string, cca3 string, cn string, temp bigint, signal bigint, " \
           "battery_level bigint, c02_level bigint, timestamp timestamp, source_file string, arrived_at timestamp"
EVENTS = "event_id bigint, device_id bigint, event_at timestamp, kind string"


def at(day, hour=0):
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)


def reading(when, temp=20, device=1, arrived=None):
    return (device, None, None, "ESP", None, temp, None, None, None, when, None, arrived or when)


def test_faults_and_readings_meet_in_any_order(spark):
    ws = Workspace(spark, "evidence_test")
    readings, events = ws.path("in_readings"), ws.path("in_events")

    def run(new_readings, new_events):
        spark.createDataFrame(new_readings, READINGS).write.mode("append").parquet(readings)
        spark.createDataFrame(new_events, EVENTS).write.mode("append").parquet(events)
        out = evidence.fault_evidence(spark, readings, spark.read.parquet(readings).schema, events,
                                      spark.read.parquet(events).schema, ws.path("out"), ws.path("ck"), 1, 1)
        return {r.event_id: tuple(r)[3:] for r in out.collect()}

    first = run([reading(at(2, 1), 10), reading(at(2, 1), 10), reading(at(3), 99)],
                [(1, 1, at(3), "sensor_fault"), (2, 2, at(3), "sensor_fault"), (3, 1, at(3), "recalibrated")])
    assert first == {1: (2, 0, 10, 10, 10.0), 2: (0, 0, None, None, None)}
    late = run([reading(at(2), 40), reading(at(2, 5), -127), reading(at(1, 23), 5), reading(at(2, 9), None, 2)],
               [(4, 1, at(3), "sensor_fault")])
    assert late == {1: (4, 1, 10, 40, 20.0), 4: (4, 1, 10, 40, 20.0), 2: (1, 0, None, None, None)}


def test_late_readings_are_kept_apart(spark):
    ws = Workspace(spark, "lateness_test")
    source = ws.path("in")

    def run(*rows):
        spark.createDataFrame(list(rows), READINGS).select(ARCHIVE_COLUMNS).write.mode("append").parquet(source)
        out = lateness.lateness_windows(spark, source, spark.read.parquet(source).schema, ws.path("out"), ws.path("ck"))
        return {r.window_start.hour: tuple(r)[3:] for r in out.result().collect()}

    # A clock in the future closes no other window; six hours after the window's end is still in time.
    assert run(reading(at(1, 5), 10, arrived=at(1, 12)), reading(dt.datetime(2036, 1, 1, 9), 7, arrived=at(1)),
               reading(None, arrived=at(1))) == {5: (1, 0, 10.0), 9: (1, 0, 7.0)}
    assert run(reading(at(1, 5), 90, arrived=at(1, 13)), reading(at(1, 6), 1, arrived=at(2))) == {
        5: (1, 1, 10.0), 9: (1, 0, 7.0), 6: (0, 1, None)}
    assert VersionedTable(spark, f"{ws.path('out')}/late").read().count() == 2
