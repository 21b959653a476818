"""Landing JSON: parsing, quarantine reasons, file quality and extra fields,
each checked against a direct Python reading of the same lines."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from telemetra.plans import ingest, reports
from telemetra.schemas import BRONZE_COLUMNS
from telemetra.session import Workspace
from telemetra.sources.landing import parse_json_column, read_json_lines

INT_FIELDS = {"device_id", "temp", "signal", "battery_level", "c02_level"}
TEXT_FIELDS = {"device_type", "ip", "cca3", "cn"}


def _ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def parse_line(p):
    """The parse rule, read directly: None for a blank line, else a row."""
    if p is None or not p.strip():
        return None
    try:
        obj = json.loads(p)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * 10)
    out = []
    for f in BRONZE_COLUMNS:
        v = obj.get(f)
        if f in INT_FIELDS:
            out.append(v if isinstance(v, int) and not isinstance(v, bool) else None)
        elif f in TEXT_FIELDS:
            out.append(v if isinstance(v, str) else None)
        else:
            out.append(_ts(v))
    return tuple(out)


def reason(p):
    if p is None or not p.strip():
        return "empty"
    try:
        obj = json.loads(p)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for f in BRONZE_COLUMNS:
        v = obj.get(f)
        if v is None:
            continue
        if f in INT_FIELDS and (isinstance(v, bool) or not isinstance(v, int)):
            return "bad_type"
        if f in TEXT_FIELDS and not isinstance(v, str):
            return "bad_type"
        if f == "timestamp" and (isinstance(v, bool) or not isinstance(v, (int, str)) or
                                 (isinstance(v, str) and _ts(v) is None)):
            return "bad_type"
    if obj.get("device_id") is None:
        return "no_device_id"
    if obj.get("timestamp") is None:
        return "no_timestamp"
    return None


def lines_of(data_dir):
    return duckdb.sql(
        f"SELECT landing_path, line_no, payload FROM read_parquet('{data_dir}/reading_lines.parquet')").fetchall()


def test_parse_matches_the_rule_on_every_line(spark, odd_dir):
    expected = Counter(r for r in (parse_line(p) for _, _, p in lines_of(odd_dir)) if r is not None)
    got = parse_json_column(spark.read.parquet(f"{odd_dir}/reading_lines.parquet"))
    assert Counter(tuple(r) for r in got.collect()) == expected


# Hand-written lines covering both timestamp encodings, a missing and an
# extra field, a repeat, a NULL id, case, a mistyped field and a broken line.
EDGE_LINES = [
    '{"device_id":0,"device_type":"sensor-ipad","ip":"10.0.0.1","cca3":"USA","cn":"United States",'
    '"temp":20,"signal":11,"battery_level":8,"c02_level":900,"timestamp":1704067200}',
    '{"device_id":19,"device_type":"sensor-igauge","cca3":"USA","temp":25,"battery_level":3,'
    '"timestamp":"2024-01-01T00:00:01Z"}',
    '{"device_id":20,"device_type":"sensor-istick","cca3":"USA","battery_level":1,"extra":true}',
    '{"device_id":21,"device_type":"sensor-inest","cca3":"ESP","temp":-4,"battery_level":5}',
    '{"device_id":21,"device_type":"sensor-inest","cca3":"ESP","temp":-4,"battery_level":5}',
    '{"device_type":"sensor-ipad","cca3":"ESP","temp":11,"battery_level":2}',
    '{"device_id":-1,"device_type":"SENSOR-IPAD","temp":30,"battery_level":9}',
    '{"device_id":22,"device_type":"s-ip","cca3":"JPN","temp":"hot","battery_level":6}',
    "not json",
    "",
    "   ",
    '{"device_id":23,"timestamp":"2026-05-02T09:00:00+02:00","temp":21.5}',
    # Text fields holding a number and an object; content after an object;
    # two objects on one line.
    '{"device_id":30,"cca3":5,"cn":{"a":1},"ip":"10.0.0.9","temp":2}',
    '{"device_id":31,"temp":1} trailing',
    '{"device_id":32} {"device_id":33}',
]


def test_files_and_column_parse_alike(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/day01")
    with open(f"{root}/day01/devices-1.json", "w") as fh:
        fh.write("\n".join(EDGE_LINES) + "\n")
    from_files = read_json_lines(spark, root)
    from_col = parse_json_column(spark.createDataFrame([(x,) for x in EDGE_LINES], "payload string"))
    a = Counter(tuple(r) for r in from_files.collect())
    b = Counter(tuple(r) for r in from_col.collect())
    assert a == b
    assert sum(a.values()) == 13
    assert a[tuple([None] * 10)] == 3
    expected = Counter(r for r in map(parse_line, EDGE_LINES) if r is not None)
    assert b == expected


def test_empty_landing_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_json_lines(spark, tempfile.mkdtemp(prefix="landing-empty-"))


def test_quarantine_reasons_match_the_rule(spark, odd_dir):
    got = {(r.landing_path, r.line_no): r.reason for r in ingest.quarantine_bad_lines(spark, odd_dir).collect()}
    expected = {(lp, ln): reason(p) for lp, ln, p in lines_of(odd_dir) if reason(p) is not None}
    assert got == expected


def test_landing_file_quality_matches_the_rule(spark, odd_dir):
    by_file = {}
    for lp, ln, p in sorted(lines_of(odd_dir)):
        by_file.setdefault(lp, []).append((ln, p))
    expected = {}
    for lp, items in by_file.items():
        c = Counter(reason(p) for _, p in items)
        prev = dict(items)
        rep = sum(1 for ln, p in items if reason(p) != "empty" and prev.get(ln - 1) == p)
        expected[lp] = (len(items), c[None], c["empty"], c["not_json"], c["bad_type"],
                        c["no_device_id"] + c["no_timestamp"], rep)
    got = {r[0]: tuple(r[1:]) for r in ingest.landing_file_quality(spark, odd_dir).collect()}
    assert got == expected


def test_extra_fields_match_the_rule(spark, odd_dir):
    expected = {}
    for lp, _, p in lines_of(odd_dir):
        try:
            obj = json.loads(p)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            if k in BRONZE_COLUMNS:
                continue
            n, m = expected.get((lp, k), (0, 0))
            expected[(lp, k)] = (n + 1, max(m, len(json.dumps(v, ensure_ascii=False, separators=(",", ":")))))
    got = {(r.landing_path, r.field): (r.lines, r.max_chars) for r in ingest.landing_extra_fields(spark, odd_dir).collect()}
    assert got == expected


def test_json_export_round_trips_exactly(spark, odd_dir):
    lines = reports.bronze_json_export(spark, odd_dir)
    back = parse_json_column(lines, payload="value")
    src = spark.read.parquet(f"{odd_dir}/device_readings.parquet").select(BRONZE_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in src.collect())


def test_day_ingest_resumes_after_a_stop(spark, small_dir):
    from pyspark.sql import functions as F

    from telemetra.schemas import BRONZE_SCHEMA
    from telemetra.sources.versioned import VersionedTable

    lines = spark.read.parquet(f"{small_dir}/reading_lines.parquet")
    t = VersionedTable(spark, f"{tempfile.mkdtemp(prefix='days-')}/bronze")
    t.create(spark.createDataFrame([], BRONZE_SCHEMA))
    # A first run that stopped after the first five day folders.
    first = ingest.append_day_folders(spark, lines.where(F.col("landing_path") < "landing/day06/"), t)
    assert first == [1, 2, 3, 4, 5]
    rest = ingest.append_day_folders(spark, lines, t)
    assert ingest.append_day_folders(spark, lines, t) == []
    days = [t.record(v)["params"]["batch"] for v in first + rest]
    assert days == sorted(days) and len(days) == len(set(days))
    assert Counter(tuple(r) for r in t.read().collect()) == \
        Counter(tuple(r) for r in parse_json_column(lines).collect())


def test_lines_are_parsed_once_for_both_tables(spark, monkeypatch):
    plans = []
    store = ingest.layers.store_layer

    def stored(session, df, *names):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(session, df, *names)

    monkeypatch.setattr(ingest.layers, "store_layer", stored)
    # Made-up lines: a reading, one that was cut off, and text after an object.
    texts = ['{"device_id": 1, "timestamp": 1777600000}', '{"device_id": 1, "time', '{"device_id": 1} ]', ' ']
    lines = spark.createDataFrame([("landing/day01/a.json", n, t) for n, t in enumerate(texts, 1)],
                                  "landing_path string, line_no long, payload string")
    bronze, bad = ingest.quarantine(spark, lines, Workspace(spark, "parsed_once"))
    assert [r.device_id for r in bronze.read().collect()] == [1]
    assert sorted((r.line_no, r.reason, r.payload) for r in bad.read().collect()) == [
        (2, "not_json", texts[1]), (3, "not_json", texts[2]), (4, "empty", texts[3])]
    assert len(plans) == 2 and not any("parseJson" in p or "from_json" in p for p in plans)
