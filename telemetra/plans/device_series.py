"""Per-device time-series jobs: rolling means, gap filling, silent periods,
sessions and before/after checks around maintenance events.

They use the skew-safe ordered operators (:mod:`telemetra.operators.ordered`),
so a device sending a large share of all readings is split by hour
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.columns import in_span, seconds_between
from telemetra.operators.ordered import HOUR_MICROS, asof, asof_many, micros_bucket, previous_values, trailing_stats
from telemetra.schemas import DEFAULT_SPAN
from telemetra.sources.tables import read_table, readings

# Ordered per-device work runs in (device, hour) partitions: a device sending
# a large share of all readings is still split into many small tasks.
BUCKET_MICROS = HOUR_MICROS


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())


def rolling_device_temp(spark: SparkSession, data_dir: str, width_micros: int = HOUR_MICROS) -> DataFrame:
    """Each reading with its device's mean temperature over the trailing hour
    (timestamp - 1h, timestamp], repeats and the reading itself included."""
    df = _keyed(readings(spark, data_dir)).select("device_id", "timestamp", "temp")
    s = trailing_stats(df, "device_id", "timestamp", "temp", width_micros)
    return s.select("device_id", "timestamp", "temp",
                    (F.col("__sum") / F.col("__cnt")).alias("temp_avg_1h"))


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """temp and battery_level filled from the device's latest strictly earlier
    reading (by timestamp, then arrival) that has a value; readings tied on
    both do not fill each other."""
    df = _keyed(readings(spark, data_dir)).select(
        "device_id", "timestamp", "arrived_at", "temp", "battery_level")
    bucket = micros_bucket(F.col("timestamp"), BUCKET_MICROS)
    j = previous_values(df, "device_id", ["timestamp", "arrived_at"], ["temp", "battery_level"], bucket)
    return j.select(
        "device_id", "timestamp", "arrived_at", "temp",
        F.coalesce("temp", "prev_temp").alias("temp_filled"),
        "battery_level",
        F.coalesce("battery_level", "prev_battery_level").alias("battery_filled"),
    )


def previous_distinct_time(df: DataFrame) -> DataFrame:
    """Distinct (device_id, timestamp) with the device's previous distinct timestamp."""
    d = df.select("device_id", "timestamp").distinct().withColumn("t", F.col("timestamp"))
    bucket = micros_bucket(F.col("timestamp"), BUCKET_MICROS)
    return previous_values(d, "device_id", ["timestamp"], ["t"], bucket).drop("t")


def device_gap_detection(spark: SparkSession, data_dir: str, min_gap_hours: float = 6.0,
                         span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Silences longer than min_gap_hours between a device's consecutive
    distinct in-span timestamps."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & in_span("timestamp", span))
    p = previous_distinct_time(df).where(F.col("prev_t").isNotNull())
    gap = seconds_between("timestamp", "prev_t")
    return p.select("device_id", F.col("prev_t").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    gap.alias("gap_seconds")).where(F.col("gap_seconds") > min_gap_hours * 3600.0)


def sessions(df: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Activity sessions per device: a new session starts when the silence
    since the previous reading exceeds gap_seconds. One row per session with
    session_start, session_end (last reading + gap) and readings."""
    prev = previous_distinct_time(df)
    starts = prev.where(F.col("prev_t").isNull()
                        | (seconds_between("timestamp", "prev_t") > gap_seconds)) \
        .select("device_id", F.col("timestamp").alias("start"))
    bucket = micros_bucket(F.col("timestamp"), BUCKET_MICROS)
    tagged = asof(df.select("device_id", "timestamp"), starts.withColumn("timestamp", F.col("start")),
                  "device_id", F.col("timestamp"), F.col("timestamp"), bucket, bucket, ["start"],
                  direction="backward", inclusive=True, prefix="session_")
    g = tagged.groupBy("device_id", "session_start").agg(
        F.max("timestamp").alias("__last"), F.count(F.lit(1)).cast("bigint").alias("readings"))
    return g.select("device_id", "session_start",
                    F.timestamp_micros(F.unix_micros("__last") + F.lit(int(gap_seconds * 1_000_000)))
                    .alias("session_end"),
                    "readings")


def device_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = 1800.0,
                    span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Batch sessions of in-span readings (repeats counted)."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & in_span("timestamp", span))
    return sessions(df, gap_seconds)


def battery_replacement_check(spark: SparkSession, data_dir: str,
                              span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Battery level just before and just after each battery replacement.

    Only readings of devices that had one are shuffled."""
    events = read_table(spark, data_dir, "maintenance_events").where(F.col("kind") == "battery_replaced") \
        .select("event_id", "device_id", "event_at")
    rd = readings(spark, data_dir).where(
        F.col("device_id").isNotNull() & in_span("timestamp", span) & F.col("battery_level").isNotNull()) \
        .join(events.select("device_id").distinct(), "device_id", "left_semi")
    # Ties on timestamp take the lower level: one row per (device, timestamp).
    levels = rd.groupBy("device_id", "timestamp").agg(F.min("battery_level").alias("level"))
    ebucket = micros_bucket(F.col("event_at"), BUCKET_MICROS)
    rbucket = micros_bucket(F.col("timestamp"), BUCKET_MICROS)
    both = asof_many(events, levels, "device_id", F.col("event_at"), F.col("timestamp"), ebucket, rbucket,
                     ["level"], [("backward", False, "before_"), ("forward", True, "after_")])
    return both.select(
        "event_id", "device_id", "event_at",
        F.col("before_level").alias("level_before"), F.col("after_level").alias("level_after"),
        (F.col("after_level") > F.col("before_level")).alias("raised"),
    )


def battery_curve_since_replacement(spark: SparkSession, data_dir: str,
                                    span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Mean battery level by full days since the device's last battery
    replacement, which shows how fast fresh batteries drain. Readings before a
    device's first replacement are left out."""
    swaps = read_table(spark, data_dir, "maintenance_events").where(F.col("kind") == "battery_replaced") \
        .select("device_id", F.col("event_at").alias("at")).distinct()
    rd = readings(spark, data_dir).where(
        F.col("device_id").isNotNull() & in_span("timestamp", span) & F.col("battery_level").isNotNull()) \
        .select("device_id", "timestamp", "battery_level") \
        .join(swaps.select("device_id").distinct(), "device_id", "left_semi")
    last = asof(rd, swaps, "device_id", F.col("timestamp"), F.col("at"),
                micros_bucket(F.col("timestamp"), BUCKET_MICROS), micros_bucket(F.col("at"), BUCKET_MICROS),
                ["at"], direction="backward", inclusive=True, prefix="last_").where(F.col("last_at").isNotNull())
    days = F.expr("(unix_micros(timestamp) - unix_micros(last_at)) div 86400000000").cast("int")
    return last.groupBy(days.alias("days_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.countDistinct("device_id").cast("bigint").alias("devices"),
        F.avg("battery_level").alias("battery_level_avg"))


# ----- reference SQL (DuckDB, session time zone UTC) for tests ----------------
_IN_SPAN = "(timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00')"

ROLLING_DEVICE_TEMP_SQL = """
SELECT device_id, timestamp, temp,
  avg(temp) OVER (PARTITION BY device_id ORDER BY epoch_us(timestamp)
                  RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS temp_avg_1h
FROM device_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL"""

FILL_MISSING_READINGS_SQL = """
WITH r AS (SELECT device_id, timestamp, arrived_at, temp, battery_level FROM device_readings
           WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT device_id, timestamp, arrived_at, temp,
  coalesce(temp, (SELECT max_by(x.temp, (x.timestamp, x.arrived_at)) FROM r x
                  WHERE x.device_id = r.device_id AND x.temp IS NOT NULL
                    AND (x.timestamp, x.arrived_at) < (r.timestamp, r.arrived_at))) AS temp_filled,
  battery_level,
  coalesce(battery_level, (SELECT max_by(x.battery_level, (x.timestamp, x.arrived_at)) FROM r x
                  WHERE x.device_id = r.device_id AND x.battery_level IS NOT NULL
                    AND (x.timestamp, x.arrived_at) < (r.timestamp, r.arrived_at))) AS battery_filled
FROM r"""

DEVICE_GAP_DETECTION_SQL = f"""
SELECT device_id, prev AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT device_id, timestamp, lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS prev
      FROM (SELECT DISTINCT device_id, timestamp FROM device_readings
            WHERE device_id IS NOT NULL AND {_IN_SPAN}))
WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 6 * 3600000000"""

DEVICE_SESSIONS_SQL = f"""
WITH r AS (SELECT device_id, timestamp FROM device_readings WHERE device_id IS NOT NULL AND {_IN_SPAN}),
d AS (SELECT device_id, timestamp,
        CASE WHEN lag(timestamp) OVER w IS NULL
               OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM (SELECT DISTINCT device_id, timestamp FROM r) WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)),
s AS (SELECT device_id, timestamp, sum(new) OVER (PARTITION BY device_id ORDER BY timestamp) AS sid FROM d)
SELECT r.device_id, min(r.timestamp) AS session_start, max(r.timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS readings
FROM r JOIN s USING (device_id, timestamp) GROUP BY r.device_id, s.sid"""

BATTERY_REPLACEMENT_CHECK_SQL = f"""
WITH lv AS (SELECT device_id, timestamp, min(battery_level) AS level FROM device_readings
            WHERE device_id IS NOT NULL AND battery_level IS NOT NULL AND {_IN_SPAN} GROUP BY 1, 2),
e AS (SELECT event_id, device_id, event_at FROM maintenance_events WHERE kind = 'battery_replaced'),
x AS (SELECT e.*,
        (SELECT max_by(level, timestamp) FROM lv WHERE lv.device_id = e.device_id AND lv.timestamp < e.event_at) AS level_before,
        (SELECT min_by(level, timestamp) FROM lv WHERE lv.device_id = e.device_id AND lv.timestamp >= e.event_at) AS level_after
      FROM e)
SELECT event_id, device_id, event_at, level_before, level_after, level_after > level_before AS raised FROM x"""

BATTERY_CURVE_SINCE_REPLACEMENT_SQL = f"""
WITH r AS (SELECT device_id, battery_level, epoch_us(timestamp) AS t,
             (SELECT max(epoch_us(e.event_at)) FROM maintenance_events e
              WHERE e.kind = 'battery_replaced' AND e.device_id = d.device_id AND e.event_at <= d.timestamp) AS swapped
           FROM device_readings d WHERE device_id IS NOT NULL AND battery_level IS NOT NULL AND {_IN_SPAN})
SELECT CAST((t - swapped) // 86400000000 AS INTEGER) AS days_since, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(battery_level) AS battery_level_avg
FROM r WHERE swapped IS NOT NULL GROUP BY 1"""
