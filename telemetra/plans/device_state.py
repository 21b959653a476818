"""What devices were and how they are: the history of their attributes, and those that need a technician."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetra.functions.columns import IPV4_PATTERN, IPV6_PATTERN, country_code, device_kind, in_span, utc_instant, valid_ip
from telemetra.operators.ordered import HOUR_MICROS, micros_bucket
from telemetra.schemas import DEFAULT_SPAN
from telemetra.session import Workspace
from telemetra.sources.generations import publish
from telemetra.sources.tables import read_table, readings

ATTRIBUTES = ["device_type", "cca3", "ip"]


def attribute_readings(df: DataFrame, span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """device_id, timestamp and the cleaned attributes of each reading in the span."""
    return df.where(F.col("device_id").isNotNull() & in_span("timestamp", span)).select(
        "device_id", "timestamp", device_kind("device_type").alias("device_type"), country_code("cca3").alias("cca3"),
        F.when(valid_ip("ip"), F.col("ip")).alias("ip"))


def readings_with_news(df: DataFrame, span: tuple[str, str] = DEFAULT_SPAN, many: int = 10_000) -> DataFrame:
    """Few readings with the same attribute changes as all of df.

    A reading is left out if the readings before it tell the same. Those are all earlier ones of its device, or for
    the busiest devices (of more than ``many`` readings) those of the same hour, so no device is too much for a task.
    At most 10,000 devices count as busy, so their list stays small; any other has under a ten-thousandth of all readings."""
    rows = attribute_readings(df, span)
    busy = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > many) \
        .orderBy(F.desc("n")).limit(10_000)
    hour = F.when(F.col("n").isNotNull(), micros_bucket(F.col("timestamp"), HOUR_MICROS))
    dealt = rows.join(busy, "device_id", "left").withColumn("busy_hour", hour).drop("n").repartition("device_id", "busy_hour")
    moments = dealt.groupBy("device_id", "busy_hour", "timestamp").agg(*[F.min(a).alias(a) for a in ATTRIBUTES])
    in_order = Window.partitionBy("device_id", "busy_hour").orderBy("timestamp")
    known = moments.select("device_id", "busy_hour", "timestamp", F.struct(
        *[F.last(a, ignorenulls=True).over(in_order).alias(a) for a in ATTRIBUTES]).alias("known"))
    return known.withColumn("before", F.lag("known").over(in_order)).where(
        "before IS NULL OR NOT (before <=> known)").select("device_id", "timestamp", "known.*")


def attribute_changes(df: DataFrame, span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """device_id, hour, timestamp and the attributes of each reading at which a device's known attributes change.

    A NULL attribute is no news: the last known value goes on. Readings are ordered within an hour of a device, so a
    device with very many readings is spread over tasks; what was known before an hour comes from one row per hour."""
    rows = attribute_readings(df, span).withColumn("hour", micros_bucket(F.col("timestamp"), HOUR_MICROS))
    moments = rows.groupBy("device_id", "hour", "timestamp").agg(*[F.min(a).alias(a) for a in ATTRIBUTES])

    hours = moments.groupBy("device_id", "hour").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("timestamp"))).alias(a) for a in ATTRIBUTES])
    earlier = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.select("device_id", "hour", F.count(F.lit(1)).over(earlier).alias("earlier_hours"),
                         *[F.last(a, ignorenulls=True).over(earlier).alias(f"known_{a}") for a in ATTRIBUTES])

    within = Window.partitionBy("device_id", "hour").orderBy("timestamp")
    filled = moments.select("device_id", "hour", "timestamp",
                            *[F.last(a, ignorenulls=True).over(within).alias(a) for a in ATTRIBUTES])
    now = F.struct(*[F.coalesce(a, f"known_{a}").alias(a) for a in ATTRIBUTES])
    handed_on = F.when(F.col("earlier_hours") > 0, F.struct(*[F.col(f"known_{a}").alias(a) for a in ATTRIBUTES]))
    states = filled.join(known, ["device_id", "hour"]).select("device_id", "hour", "timestamp", now.alias("now"),
                                                              handed_on.alias("handed_on"))
    before = F.coalesce(F.lag("now").over(within), F.col("handed_on"))
    return states.withColumn("before", before).where("before IS NULL OR NOT (before <=> now)").select(
        "device_id", "hour", "timestamp", "now.*")


def periods(changes: DataFrame) -> DataFrame:
    """Numbered versions with the period each held, from a device's changes."""
    hours = changes.groupBy("device_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    around = hours.select("device_id", "hour", F.lead("first").over(by_hour).alias("next_hour"),
                          (F.sum("n").over(by_hour) - F.col("n")).alias("versions_before"))
    within = Window.partitionBy("device_id", "hour").orderBy("timestamp")
    numbered = changes.withColumns({"number": F.row_number().over(within), "next": F.lead("timestamp").over(within)})
    return numbered.join(around, ["device_id", "hour"]).select(
        "device_id", (F.col("versions_before") + F.col("number")).cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"), F.coalesce("next", "next_hour").alias("valid_to"), *ATTRIBUTES)


def device_history(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Each device's type, country and address with the period they held, stored as table ``history``.

    Periods follow the readings' own times. A run over an archive that has got late readings
    replaces the table, earlier periods included."""
    ws = ws or Workspace(spark, "device_history")
    news = publish(readings_with_news(readings(spark, data_dir)), ws, "news")
    return publish(periods(publish(attribute_changes(news), ws, "changes")), ws, "history")


def needing_service(archive: DataFrame, events: DataFrame, requests: DataFrame, span: tuple[str, str] = DEFAULT_SPAN,
                    silent_hours: int = 48, low_level: int = 1) -> DataFrame:
    """Devices that fell silent, run low on battery or have an open fault at the end of the span.

    Devices named in the removal requests are left out. A battery replaced after its last reported
    level is not low; a fault is closed by any later service record of another kind."""
    at = utc_instant(span[1])
    inside = in_span("timestamp", span)
    level = F.when(inside & F.col("battery_level").isNotNull(),
                   F.struct(F.col("timestamp").alias("at"), (-F.col("battery_level")).alias("minus")))
    by_code = archive.where(F.col("device_id") >= 0).groupBy("device_id", F.upper(F.trim("cca3")).alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(inside, F.col("timestamp"))).alias("last_seen"), F.max(level).alias("level"))
    devices = by_code.groupBy("device_id").agg(
        F.min(F.when(F.col("code").isNotNull(), F.struct(-F.col("n"), "code")))["code"].alias("cca3"),
        F.max("last_seen").alias("last_seen"), F.max("level").alias("level")).where("last_seen IS NOT NULL")

    def latest(condition):
        return F.max(F.when(condition, F.col("event_at")))

    serviced = events.where(F.col("event_at") < at).groupBy("device_id").agg(
        latest(F.col("kind") == "battery_replaced").alias("replaced"), latest(F.col("kind") == "sensor_fault").alias("fault"),
        latest(F.col("kind") != "sensor_fault").alias("other"))
    kept = devices.join(requests.select("device_id"), "device_id", "left_anti").join(serviced, "device_id", "left")
    never = F.lit(False)
    states = kept.select(
        "device_id", "cca3", "last_seen", (-F.col("level.minus")).alias("battery_level"),
        (F.col("last_seen") < at - F.expr(f"INTERVAL {silent_hours} HOURS")).alias("silent"),
        (F.coalesce(-F.col("level.minus") <= low_level, never)
         & ~F.coalesce(F.col("replaced") > F.col("level.at"), never)).alias("low_battery"),
        (F.col("fault").isNotNull() & ~F.coalesce(F.col("other") > F.col("fault"), never)).alias("open_fault"))
    return states.where("silent OR low_battery OR open_fault")


def device_service_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The devices that need a technician at the end of the observed span."""
    return needing_service(readings(spark, data_dir), read_table(spark, data_dir, "maintenance_events"),
                           read_table(spark, data_dir, "delete_requests"))


# ----- reference SQL (DuckDB, session time zone UTC) for tests ----------------
_IN_SPAN = "timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00'"

DEVICE_HISTORY_SQL = f"""
WITH moments AS (
  SELECT device_id, timestamp,
    min(nullif(replace(lower(trim(device_type, ' \t\n\r')), '_', '-'), '')) AS device_type,
    min(nullif(upper(trim(cca3, ' \t\n\r')), '')) AS cca3,
    min(CASE WHEN regexp_matches(ip, '{IPV4_PATTERN}') OR regexp_matches(ip, '{IPV6_PATTERN}') THEN ip END) AS ip
  FROM device_readings WHERE device_id IS NOT NULL AND {_IN_SPAN} GROUP BY ALL),
filled AS (
  SELECT device_id, timestamp, last_value(device_type IGNORE NULLS) OVER w AS device_type,
    last_value(cca3 IGNORE NULLS) OVER w AS cca3, last_value(ip IGNORE NULLS) OVER w AS ip
  FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING)),
changes AS (
  SELECT * FROM filled WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
  QUALIFY row_number() OVER w = 1 OR device_type IS DISTINCT FROM lag(device_type) OVER w
    OR cca3 IS DISTINCT FROM lag(cca3) OVER w OR ip IS DISTINCT FROM lag(ip) OVER w)
SELECT device_id, CAST(row_number() OVER w AS INTEGER) AS version, timestamp AS valid_from,
  lead(timestamp) OVER w AS valid_to, device_type, cca3, ip
FROM changes WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)"""

DEVICE_SERVICE_SQL = f"""
WITH r AS (SELECT * FROM device_readings WHERE device_id >= 0),
codes AS (
  SELECT device_id, upper(trim(cca3)) AS cca3 FROM r WHERE cca3 IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, upper(trim(cca3))) = 1),
seen AS (SELECT device_id, max(timestamp) AS last_seen FROM r WHERE {_IN_SPAN} GROUP BY 1),
levels AS (
  SELECT device_id, timestamp AS level_at, battery_level FROM r WHERE {_IN_SPAN} AND battery_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, battery_level) = 1),
e AS (SELECT * FROM maintenance_events WHERE event_at < TIMESTAMPTZ '2026-05-29 00:00:00+00'),
states AS (
  SELECT device_id, cca3, last_seen, battery_level, last_seen < TIMESTAMPTZ '2026-05-27 00:00:00+00' AS silent,
    coalesce(battery_level <= 1, false) AND NOT EXISTS (
      SELECT 1 FROM e WHERE e.device_id = seen.device_id AND kind = 'battery_replaced' AND event_at > level_at) AS low_battery,
    EXISTS (SELECT 1 FROM e WHERE e.device_id = seen.device_id AND kind = 'sensor_fault' AND NOT EXISTS (
      SELECT 1 FROM e AS o WHERE o.device_id = e.device_id AND o.kind <> 'sensor_fault' AND o.event_at > (
        SELECT max(event_at) FROM e AS f WHERE f.device_id = e.device_id AND f.kind = 'sensor_fault'))) AS open_fault
  FROM seen LEFT JOIN codes USING (device_id) LEFT JOIN levels USING (device_id))
SELECT * FROM states WHERE (silent OR low_battery OR open_fault)
  AND device_id NOT IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)"""
