"""Windows that close: readings of any date count, clocks in the future do not close them."""

import json
import os
from datetime import datetime, timezone

from telemetra.streaming import jobs


def test_any_date_counts_and_future_clocks_close_nothing(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = [("2031-06-10T12:00:00", ["2031-06-10T10:05:00Z", "2036-01-01T00:00:00Z"]),
             ("2031-06-10T13:00:00", ["2031-06-10T10:50:00Z", "2031-06-10T12:10:00Z"]),
             ("2031-06-11T09:00:00", ["2031-06-11T08:30:00Z"]),
             ("2031-06-11T09:30:00", ["2031-06-11T08:40:00Z"]),
             ("2031-06-11T10:00:00", ["2031-06-10T10:55:00Z"])]  # too late
    for i, (arrived, stamps) in enumerate(files):
        path = landing / f"devices-{i}.json"
        path.write_text("".join(json.dumps({"device_id": 1, "cca3": "ESP", "temp": 20, "timestamp": t}) + "\n" for t in stamps))
        at = datetime.fromisoformat(arrived).replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (at, at))
    rows = jobs.late_drop_windows(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_batch=1)
    got = {(r.start, r.readings) for r in rows.selectExpr("string(window_start) AS start", "readings").collect()}
    assert got == {("2031-06-10 10:00:00", 2), ("2031-06-10 12:00:00", 1)}


def test_a_backlog_of_many_files_takes_few_micro_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(100):
        (landing / f"devices-{i:03d}.json").write_text(json.dumps({"device_id": i, "cca3": "ESP", "temp": i}) + "\n")
    gold = jobs.country_gold_stream(spark, str(landing), str(tmp_path / "gold"), str(tmp_path / "ck"), files_per_batch=1)
    assert gold.latest() <= 20 and [tuple(r) for r in gold.read().collect()] == [("ESP", 49.5, None)]


def test_hourly_windows_keep_a_small_state_and_leave_out_readings_without_time(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    readings = [("2031-06-10T10:05:00Z", 10), ("2031-06-10T10:59:59Z", 20), (None, 30), ("2031-06-10T11:00:00Z", 40)]
    (landing / "devices.json").write_text("".join(
        json.dumps({"device_id": 1, "cca3": "ESP", "temp": temp, "timestamp": t}) + "\n" for t, temp in readings))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        windows = jobs.hourly_country_windows(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    got = {tuple(r) for r in windows.read().selectExpr("string(window_start)", "string(window_end)", "readings", "temp_avg").collect()}
    assert got == {("2031-06-10 10:00:00", "2031-06-10 11:00:00", 2, 15.0), ("2031-06-10 11:00:00", "2031-06-10 12:00:00", 1, 40.0)}
    assert len([d for d in os.listdir(tmp_path / "ck/state/0") if d.isdigit()]) == jobs.FEW_GROUPS
