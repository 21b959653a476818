"""Device history, trusted readings and retention on small made-up readings."""

import datetime as dt
import unicodedata
from collections import Counter

import pytest

from telemetra.plans import device_state, retention
from telemetra.plans.ingest import landing_lines
from telemetra.schemas import BRONZE_SCHEMA
from telemetra.session import Workspace
from tests.oracle import assert_same


def at(day, hour=0, minute=0, month=5):
    return dt.datetime(2026, month, day, hour, minute, tzinfo=dt.timezone.utc)


def reading(device=1, kind="sensor-ipad", ip="192.0.2.1", code="ESP", name="Spain", temp=20, when=None):
    return (device, kind, ip, code, name, temp, 15, 9, 900, when)


def history(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    found = device_state.periods(device_state.attribute_changes(df)).orderBy("device_id", "version").collect()
    return [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.device_type, r.cca3, r.ip) for r in found]


def test_late_reading_corrects_an_earlier_period(spark):
    rows = [reading(kind=None, when=at(1)), reading(when=at(2)), reading(kind=" SENSOR_IPAD", ip="n/a", when=at(5))]
    assert history(spark, rows) == [(1, 1, 2, None, "ESP", "192.0.2.1"), (2, 2, None, "sensor-ipad", "ESP", "192.0.2.1")]
    late = history(spark, [*rows, reading(code="FRA", when=at(3)), reading(code="FRA", when=at(3))])
    assert [v[:3] + v[4:5] for v in late] == [(1, 1, 2, "ESP"), (2, 2, 3, "ESP"), (3, 3, 5, "FRA"), (4, 5, None, "ESP")]
    assert history(spark, []) == []


def test_unknown_attributes_are_one_period(spark):
    assert history(spark, [reading(kind=None, ip=None, code=None, when=at(d)) for d in (1, 2, 3)]) == [(1, 1, None, None, None, None)]


def test_readings_without_news_leave_the_history_as_it_is(spark):
    rows = [reading(device, kind, ip, code, when=at(day, hour, minute))
            for device in (1, 2, None) for day, hour, minute, kind, ip, code in [
                (1, 0, 0, None, None, None), (1, 0, 5, "a", "n/a", "ESP"), (1, 0, 5, "b", None, "ESP"), (1, 0, 9, "A ", None, " "),
                (1, 3, 0, None, None, "esp"), (1, 3, 1, "a", "192.0.2.1", None), (2, 0, 0, "a", "192.0.2.1", "FRA"),
                (2, 0, 1, "a", None, "ESP"), (2, 0, 2, "", "192.0.2.1", "ESP"), (2, 7, 0, "a", "192.0.2.1", "ESP")]]
    rows += [*rows, *[reading(1, "a", when=at(3, 0, m)) for m in range(50)], reading(when=None), reading(when=at(29)), (None,) * 10]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)

    def versions(readings):
        return sorted(map(str, device_state.periods(device_state.attribute_changes(readings)).collect()))

    for many, left in ((1_000, 10), (30, 13)):  # with 30, device 1 is busy: each of its hours is looked at alone
        news = device_state.readings_with_news(df, many=many)
        assert versions(news) == versions(df)
        assert news.count() == left


# ----- trusted readings ------------------------------------------------------------------
def cleaned(rows):
    """The trusted and the rejected rows, in plain Python."""
    def text(v):
        return (v.strip(" \t\n\x0b\f\r") or None) if v is not None else None

    out, names = [], {}
    for r in map(list, rows):
        r[1], r[2], r[3], r[4] = map(text, r[1:5])
        r[1] = r[1] and r[1].lower().replace("_", "-")
        r[3] = r[3] and r[3].upper()
        r[4] = r[4] and unicodedata.normalize("NFC", r[4])
        r[5] = None if r[5] == -127 else r[5]
        if r[3] and r[4]:
            names.setdefault(r[3], Counter())[r[4]] += 1
        out.append(r)
    for r in out:
        if r[3]:
            r[4] = min(names[r[3]].items(), key=lambda i: (-i[1], i[0]))[0] if r[3] in names else None
    good = [r[0] is not None and r[0] >= 0 and r[9] is not None and at(1) <= r[9].replace(tzinfo=dt.timezone.utc) < at(29) for r in out]
    return {tuple(r) for r, g in zip(out, good) if g}, Counter(tuple(r) for r, g in zip(out, good) if not g)


# ----- retention ---------------------------------------------------------------------------
def test_old_readings_become_hourly_totals(spark, odd_dir):
    assert_same(retention.age_out_readings(spark, odd_dir), retention.AGED_DAYS_SQL, odd_dir)


def test_stop_between_the_tables_and_repeated_dates(spark, monkeypatch):
    aged = retention.AgedReadings(Workspace(spark, "aged_test"))

    def add(date, *rows):
        aged.add(spark.createDataFrame(list(rows), BRONZE_SCHEMA), date)

    def kept():
        return {str(r.day): tuple(r)[1:] for r in aged.per_day().collect()}

    add("2026-05-01", reading(temp=10, when=at(1, 3)), reading(temp=None, when=at(1, 3, 30)), reading(when=None))
    before = kept()
    assert before == {"2026-05-01": (2, 0, 2, 10.0), "None": (1, 0, 1, 20.0)}
    write = aged._write

    def stopped(df, table, name):
        if table == "hourly":
            raise RuntimeError("stopped")
        write(df, table, name)

    late = reading(temp=40, when=at(1, 3, 5))
    monkeypatch.setattr(aged, "_write", stopped)
    with pytest.raises(RuntimeError):
        add("2026-05-16", late, reading(when=at(16)))
    assert kept() == before
    monkeypatch.setattr(aged, "_write", write)
    for _ in range(2):
        add("2026-05-16", late, reading(when=at(16)))
        assert kept() == {"2026-05-01": (0, 1, 3, 25.0), "2026-05-16": (1, 0, 1, 20.0), "None": (1, 0, 1, 20.0)}
    add("2026-05-17", reading(temp=None, when=at(1, 3)), reading(temp=25, when=at(1, 4)))
    assert kept()["2026-05-01"] == (0, 2, 5, 25.0)
    aged.bind()
    hourly = spark.table(f"{aged.ws.database}.{aged.ws.name('hourly')}")
    assert sorted(r.readings for r in hourly.collect()) == [1, 4]
    assert spark.table(f"{aged.ws.database}.{aged.ws.name('raw')}").count() == 2
    with pytest.raises(ValueError):
        add("2026-05-15", reading(when=at(15)))
