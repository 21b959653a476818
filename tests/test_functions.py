"""Column functions against direct Python definitions."""

import ipaddress

import duckdb

from telemetra.functions.columns import country_code, device_kind, utc_day, utc_hour, valid_ip


def _py_valid(s):
    if s != s.strip() or "%" in s:
        return False
    try:
        (ipaddress.IPv6Address if ":" in s else ipaddress.IPv4Address)(s)
        return True
    except ValueError:
        return False


def test_ip_validity_matches_python(spark, odd_dir):
    ips = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT ip FROM '{odd_dir}/device_readings.parquet' WHERE ip IS NOT NULL").fetchall()}
    # Hand-written edge addresses, made up for the test.
    ips |= {"010.1.1.1", "1.2.3", "::", "::1", "fe80::1%eth0", "::ffff:1.2.3.4", "1:2:3:4:5:6:7:8:9",
            " 1.2.3.4", "+1.2.3.4", "2001:DB8::1", "1::2::3", "0.0.0.0", "255.255.255.255", "256.1.1.1", ""}
    df = spark.createDataFrame([(i,) for i in sorted(ips)], "ip string").select("ip", valid_ip("ip").alias("ok"))
    for r in df.collect():
        assert bool(r.ok) == _py_valid(r.ip), r.ip


def test_normalizations(spark):
    df = spark.createDataFrame([(" usa ", " Sensor_IPAD "), ("", ""), (None, None)], "c string, t string")
    got = [tuple(r) for r in df.select(country_code("c"), device_kind("t")).collect()]
    assert got == [("USA", "sensor-ipad"), (None, None), (None, None)]


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_micros(1777593599999999) AS ts")
        r = df.select(utc_day("ts").alias("d"), utc_hour("ts").cast("long").alias("h")).first()
        assert str(r.d) == "2026-04-30" and r.h == 1777590000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
