"""Reports over the reading archive: summaries, data quality and per-device views.

All are single DataFrame plans over ``device_readings``. Grouped results use
hash aggregation with a partial (map-side) step, so a hot key such as a chatty
device or a big country costs one pre-aggregated row per task, not a skewed
task. Per-device picks use ``max_by`` aggregates rather than device-wide
window sorts for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetra.functions.columns import (
    country_code,
    device_kind,
    in_span,
    seconds_between,
    utc_day,
    utc_hour,
    utc_instant,
    valid_ip,
)
from telemetra.functions.columns import IPV4_PATTERN, IPV6_PATTERN
from telemetra.plans.layers import sort_nulls_first
from telemetra.schemas import ARCHIVE_COLUMNS, BRONZE_COLUMNS, DEFAULT_SPAN, TEMP_ERROR_CODE
from telemetra.sources.tables import readings, table_parts


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


# ----- summaries ---------------------------------------------------------------
def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per stored device_type value (NULL one group)."""
    return readings(spark, data_dir).groupBy("device_type").agg(_count().alias("readings"))


def gold_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean temperature and battery per stored device_type."""
    return readings(spark, data_dir).groupBy("device_type").agg(
        _count().alias("readings"), F.avg("temp").alias("temp_avg"),
        F.avg("battery_level").alias("battery_level_avg"))


def gold_normalized_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country means with codes trimmed and upper-cased; sorted, NULL first."""
    g = readings(spark, data_dir).groupBy(country_code("cca3").alias("cca3")).agg(
        _count().alias("readings"), F.avg("temp").alias("temp_avg"),
        F.avg("battery_level").alias("battery_level_avg"))
    return sort_nulls_first(g, ["cca3"])


def exact_devices_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting devices and readings per normalized country code."""
    return readings(spark, data_dir).groupBy(country_code("cca3").alias("cca3")).agg(
        F.countDistinct("device_id").cast("bigint").alias("devices"), _count().alias("readings"))


def daily_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the reading and normalized country: counts and means."""
    return daily_country_rows(readings(spark, data_dir))


def daily_country_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(utc_day("timestamp").alias("day"), country_code("cca3").alias("cca3")).agg(
        _count().alias("readings"),
        F.countDistinct("device_id").cast("bigint").alias("devices"),
        F.avg("temp").alias("temp_avg"),
        F.avg("battery_level").alias("battery_level_avg"),
        F.avg("c02_level").alias("c02_avg"),
    )


def daily_device_sums(df: DataFrame) -> DataFrame:
    """What :func:`daily_country_totals` needs of the readings: counts and sums per day, country and device.

    Sums of several sets of readings may be put together."""
    return df.groupBy(utc_day("timestamp").alias("day"), country_code("cca3").alias("cca3"), "device_id").agg(
        _count().alias("readings"), *[c for m in _DAILY_MEANS for c in (
            F.sum(F.col(m).cast("double")).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n"))])


def daily_country_totals(sums: DataFrame) -> DataFrame:
    """The rows of :func:`daily_country_rows`, from sums per device."""
    return sums.groupBy("day", "cca3").agg(
        F.sum("readings").alias("readings"), F.countDistinct("device_id").cast("bigint").alias("devices"),
        *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(name) for m, name in _DAILY_MEANS.items()])


_DAILY_MEANS = {"temp": "temp_avg", "battery_level": "battery_level_avg", "c02_level": "c02_avg"}


def readings_of_type(spark: SparkSession, data_dir: str, device_type: str = "sensor-ipad") -> DataFrame:
    """Archive readings whose device_type equals the value exactly."""
    return readings(spark, data_dir).where(F.col("device_type") == F.lit(device_type))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct archive row (all twelve columns, NULL equal to NULL).

    Rows are dealt out first, in more parts the larger the table is, so a task
    holds few of them; repeats are too rare for counting them before that."""
    rows = readings(spark, data_dir).select(ARCHIVE_COLUMNS)
    return rows.repartition(table_parts(spark, data_dir, "device_readings"), *ARCHIVE_COLUMNS).distinct()


def top_devices_by_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n devices with the most readings, ranked; ties to the smaller id."""
    counts = (readings(spark, data_dir).where(F.col("device_id").isNotNull())
              .groupBy("device_id").agg(_count().alias("readings")))
    top = counts.orderBy(F.col("readings").desc(), F.col("device_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("device_id").asc()))
    return top.select(rank.alias("rank"), "device_id", "readings")


def country_daily_top3(spark: SparkSession, data_dir: str, n: int = 3,
                       span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Per UTC day, the n countries with the highest mean temperature."""
    df = readings(spark, data_dir).where(in_span("timestamp", span) & F.col("temp").isNotNull())
    g = (df.withColumn("cca3", country_code("cca3")).where(F.col("cca3").isNotNull())
         .groupBy(utc_day("timestamp").alias("day"), "cca3").agg(F.avg("temp").alias("temp_avg")))
    # One window partition per day holds one row per country.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("temp_avg").desc(), F.col("cca3")))
    return g.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "rank", "cca3", "temp_avg")


def exact_temp_median_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and linearly interpolated 95th percentile of temperature
    per normalized country. Spark's exact percentile keeps a value->count map
    per group, merged across tasks, so its size is the number of distinct
    temperatures, not rows."""
    return readings(spark, data_dir).groupBy(country_code("cca3").alias("cca3")).agg(
        F.count("temp").cast("bigint").alias("readings"),
        F.percentile(F.col("temp"), F.lit(0.5)).alias("median_temp"),
        F.percentile(F.col("temp"), F.lit(0.95)).alias("p95_temp"),
    )


def hourly_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device and UTC hour of the reading."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    return df.groupBy("device_id", utc_hour("timestamp").alias("hour")).agg(
        _count().alias("readings"), F.avg("temp").alias("temp_avg"),
        F.min("battery_level").alias("battery_min"), F.max("c02_level").alias("c02_max"))


# ----- data quality ----------------------------------------------------------------
def device_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting more than one normalized type or country."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull())
    g = df.groupBy("device_id").agg(
        F.countDistinct(device_kind("device_type")).cast("bigint").alias("types"),
        F.countDistinct(country_code("cca3")).cast("bigint").alias("countries"))
    return g.where((F.col("types") > 1) | (F.col("countries") > 1))


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes seen with more than one normalized country name."""
    return name_conflicts(readings(spark, data_dir))


def name_conflicts(df: DataFrame) -> DataFrame:
    """(code, folded name, readings) for codes with more than one folded name.

    Rows are first counted per stored (cca3, cn) pair; only those distinct
    pairs go through the Python name folding."""
    from telemetra.functions.text import folded_name

    df = df.where(F.col("cca3").isNotNull() & F.col("cn").isNotNull())
    stored = df.groupBy("cca3", "cn").agg(_count().alias("n"))
    pairs = stored.groupBy(F.upper(F.trim("cca3")).alias("code"), folded_name("cn").alias("name")).agg(
        F.sum("n").cast("bigint").alias("readings"))
    # One window partition per code holds one row per name.
    names = F.count(F.lit(1)).over(Window.partitionBy("code"))
    return pairs.withColumn("__names", names).where("__names > 1").drop("__names")


def ip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per (device_id, ip) whose address is missing or invalid."""
    df = readings(spark, data_dir)
    bad = df.where(F.col("ip").isNull() | ~F.coalesce(valid_ip("ip"), F.lit(False)))
    return bad.groupBy("device_id", "ip").agg(_count().alias("readings"))


def timestamp_quality_report(spark: SparkSession, data_dir: str,
                             span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Per UTC arrival day: missing, out-of-span and late reading timestamps."""
    df = readings(spark, data_dir)
    ts = F.col("timestamp")
    start, end = utc_instant(span[0]), utc_instant(span[1])
    inside = in_span("timestamp", span)
    delay = seconds_between("arrived_at", "timestamp")
    return df.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        _count().alias("readings"),
        F.count(F.when(ts.isNull(), 1)).cast("bigint").alias("null_ts"),
        F.count(F.when(ts < start, 1)).cast("bigint").alias("before_span"),
        F.count(F.when(ts >= end, 1)).cast("bigint").alias("after_span"),
        F.count(F.when(inside & (delay > 3600.0), 1)).cast("bigint").alias("late"),
        F.max(F.when(inside, delay)).alias("max_delay_seconds"),
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str, span: tuple[str, str] = DEFAULT_SPAN,
                          accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival day, how late in-span readings land: the median, 95th
    and 99th percentile (from quantile summaries, rank error at most
    n / accuracy) and the maximum of arrived_at - timestamp, in seconds.
    This is what a stream's lateness limit (watermark) should be sized from."""
    df = readings(spark, data_dir).where(in_span("timestamp", span))
    delay = seconds_between("arrived_at", "timestamp")
    g = df.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        _count().alias("readings"),
        F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy).alias("__q"),
        F.max(delay).alias("max_seconds"))
    return g.select("arrival_day", "readings", F.col("__q")[0].alias("p50_seconds"),
                    F.col("__q")[1].alias("p95_seconds"), F.col("__q")[2].alias("p99_seconds"), "max_seconds")


def temp_outliers(spark: SparkSession, data_dir: str, min_temps: int = 10, k: float = 3.0) -> DataFrame:
    """Readings at the sensor error code, or more than k standard deviations
    from their device's mean (devices with at least min_temps temperatures)."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
    stats = df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("__n"), F.avg("temp").alias("device_mean"),
        F.stddev_pop("temp").alias("device_stddev"),
    ).where(F.col("__n") >= min_temps)
    # One stats row per device: small, joined by broadcast when AQE sees it so.
    j = df.join(stats, "device_id")
    err = F.col("temp") == F.lit(TEMP_ERROR_CODE)
    far = F.abs(F.col("temp") - F.col("device_mean")) > F.lit(k) * F.col("device_stddev")
    return j.where(err | far).select(
        "device_id", "timestamp", "arrived_at", "temp", "device_mean", "device_stddev",
        F.when(err, F.lit("error_code")).otherwise(F.lit("deviation")).alias("reason"))


# ----- per-device views ----------------------------------------------------------------
def device_profile(spark: SparkSession, data_dir: str, span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """One row per device: volume, active period, dominant type and country,
    and mean measures. Of equally frequent types or countries, the smaller wins.

    One chain of aggregations over one scan: per (device, normalized type,
    code), then per (device, type) and (device, code), then per device. Only
    the first result is shuffled by device; the later steps stay in place."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull())
    inside = in_span("timestamp", span)
    fine = df.groupBy("device_id", device_kind("device_type").alias("device_type"),
                      F.upper(F.trim("cca3")).alias("cca3")).agg(
        F.count(F.lit(1)).alias("__c"),
        F.min(F.when(inside, F.col("timestamp"))).alias("first_ts"),
        F.max(F.when(inside, F.col("timestamp"))).alias("last_ts"),
        F.sum("temp").alias("__ts"), F.count("temp").alias("__tn"),
        F.sum("battery_level").alias("__bs"), F.count("battery_level").alias("__bn"),
    )
    totals = ["__c", "__ts", "__tn", "__bs", "__bn"]
    named = fine.repartition("device_id").select("*", F.explode(F.array(
        F.struct(F.lit("type").alias("part"), F.col("device_type").alias("value")),
        F.struct(F.lit("code").alias("part"), F.col("cca3").alias("value")))).alias("by"))
    counts = named.groupBy("device_id", "by").agg(
        *[F.sum(c).alias(c) for c in totals], F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    def total(name):  # every reading counts once in each part
        return F.sum(F.when(F.col("by.part") == "type", F.col(name)))

    def most_frequent(part):
        # The least (-count, value) is the largest count, then the smaller value.
        value = F.col("by.value")
        return F.min_by(value, F.when((F.col("by.part") == part) & value.isNotNull(), F.struct(-F.col("__c"), value)))

    return counts.groupBy("device_id").agg(
        total("__c").cast("bigint").alias("readings"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        most_frequent("type").alias("device_type"), most_frequent("code").alias("cca3"),
        (total("__ts") / total("__tn")).alias("temp_avg"),
        (total("__bs") / total("__bn")).alias("battery_level_avg"))


def latest_reading_per_device(spark: SparkSession, data_dir: str,
                              span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Each device's in-span reading with the greatest (timestamp, arrived_at)."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & in_span("timestamp", span))
    order = F.struct("timestamp", "arrived_at")
    pick = F.max_by(F.struct("timestamp", "arrived_at", "temp", "battery_level", "c02_level"), order)
    return df.groupBy("device_id").agg(pick.alias("r")).select("device_id", "r.*")


def new_devices_per_day(spark: SparkSession, data_dir: str, span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Devices first seen (in span) per UTC day, and the running total."""
    df = readings(spark, data_dir).where(F.col("device_id").isNotNull() & in_span("timestamp", span))
    first = df.groupBy("device_id").agg(F.min("timestamp").alias("first_ts"))
    per_day = first.groupBy(utc_day("first_ts").alias("day")).agg(_count().alias("new_devices"))
    # One row per day: a running sum over a few hundred rows at most.
    running = F.sum("new_devices").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("cumulative_devices", running.cast("bigint"))


def bronze_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive's bronze columns as JSON lines (NULL fields left out,
    timestamps as ISO-8601 UTC with microseconds) and return the lines."""
    from telemetra.session import new_run_dir

    out_dir = out_dir or new_run_dir(spark, "bronze_json")
    export_json(readings(spark, data_dir).select(BRONZE_COLUMNS), out_dir)
    return spark.read.text(out_dir)


def export_json(df: DataFrame, path: str) -> None:
    (df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timeZone", "UTC").option("ignoreNullFields", "true").json(path))


# ----- reference SQL (DuckDB, session time zone UTC) for tests ----------------
_CODE = "CASE WHEN upper(trim(cca3)) = '' THEN NULL ELSE upper(trim(cca3)) END"
_KIND = "CASE WHEN replace(lower(trim(device_type)), '_', '-') = '' THEN NULL ELSE replace(lower(trim(device_type)), '_', '-') END"
_IN_SPAN = "(timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00')"

TYPE_COUNTS_SQL = "SELECT device_type, count(*) AS readings FROM device_readings GROUP BY device_type"

GOLD_PER_TYPE_SQL = """
SELECT device_type, count(*) AS readings, avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg
FROM device_readings GROUP BY device_type"""

GOLD_NORMALIZED_COUNTRY_SQL = f"""
SELECT {_CODE} AS cca3, count(*) AS readings, avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg
FROM device_readings GROUP BY 1 ORDER BY 1 NULLS FIRST"""

EXACT_DEVICES_PER_COUNTRY_SQL = f"""
SELECT {_CODE} AS cca3, count(DISTINCT device_id) AS devices, count(*) AS readings
FROM device_readings GROUP BY 1"""

DAILY_COUNTRY_SUMMARY_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, {_CODE} AS cca3, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(temp) AS temp_avg,
       avg(battery_level) AS battery_level_avg, avg(c02_level) AS c02_avg
FROM device_readings GROUP BY 1, 2""".replace("{v4}", IPV4_PATTERN).replace("{v6}", IPV6_PATTERN)

READINGS_OF_TYPE_SQL = "SELECT * FROM device_readings WHERE device_type = 'sensor-ipad'"

DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM device_readings"

TOP_DEVICES_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, device_id) AS INTEGER) AS rank, device_id, readings
FROM (SELECT device_id, count(*) AS readings FROM device_readings WHERE device_id IS NOT NULL GROUP BY 1)
ORDER BY readings DESC, device_id LIMIT 10"""

COUNTRY_DAILY_TOP3_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, cca3, temp_avg FROM (
  SELECT day, cca3, temp_avg, row_number() OVER (PARTITION BY day ORDER BY temp_avg DESC, cca3) AS rank
  FROM (SELECT CAST(timestamp AS DATE) AS day, {_CODE} AS cca3, avg(temp) AS temp_avg
        FROM device_readings WHERE {_IN_SPAN} AND temp IS NOT NULL AND {_CODE} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3"""

EXACT_TEMP_MEDIAN_PER_COUNTRY_SQL = f"""
SELECT {_CODE} AS cca3, count(temp) AS readings,
       quantile_cont(temp, 0.5) AS median_temp, quantile_cont(temp, 0.95) AS p95_temp
FROM device_readings GROUP BY 1"""

HOURLY_DEVICE_ROLLUP_SQL = """
SELECT device_id, date_trunc('hour', timestamp) AS hour, count(*) AS readings, avg(temp) AS temp_avg,
       min(battery_level) AS battery_min, max(c02_level) AS c02_max
FROM device_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2""".replace("{v4}", IPV4_PATTERN).replace("{v6}", IPV6_PATTERN)

DEVICE_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT device_id, count(DISTINCT {_KIND}) AS types, count(DISTINCT {_CODE}) AS countries
  FROM device_readings WHERE device_id IS NOT NULL GROUP BY 1)
WHERE types > 1 OR countries > 1"""

TIMESTAMP_QUALITY_REPORT_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS arrival_day, count(*) AS readings,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_ts,
  count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00') AS before_span,
  count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-05-29 00:00:00+00') AS after_span,
  count(*) FILTER (WHERE {_IN_SPAN} AND epoch_us(arrived_at) - epoch_us(timestamp) > 3600000000) AS late,
  max((epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6) FILTER (WHERE {_IN_SPAN}) AS max_delay_seconds
FROM device_readings GROUP BY 1"""

TEMP_OUTLIERS_SQL = """
WITH s AS (SELECT device_id, count(*) AS n, avg(temp) AS m, stddev_pop(temp) AS sd
           FROM device_readings WHERE device_id IS NOT NULL AND temp IS NOT NULL GROUP BY 1 HAVING count(*) >= 10)
SELECT r.device_id, r.timestamp, r.arrived_at, r.temp, s.m AS device_mean, s.sd AS device_stddev,
       CASE WHEN r.temp = -127 THEN 'error_code' ELSE 'deviation' END AS reason
FROM device_readings r JOIN s USING (device_id)
WHERE r.temp IS NOT NULL AND (r.temp = -127 OR abs(r.temp - s.m) > 3 * s.sd)"""

DEVICE_PROFILE_SQL = f"""
WITH base AS (
  SELECT device_id, count(*) AS readings,
         min(timestamp) FILTER (WHERE {_IN_SPAN}) AS first_ts, max(timestamp) FILTER (WHERE {_IN_SPAN}) AS last_ts,
         avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg
  FROM device_readings WHERE device_id IS NOT NULL GROUP BY 1),
kinds AS (
  SELECT device_id, k AS device_type FROM (
    SELECT device_id, k, row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, k) AS rn
    FROM (SELECT device_id, {_KIND} AS k FROM device_readings WHERE device_id IS NOT NULL)
    WHERE k IS NOT NULL GROUP BY device_id, k) WHERE rn = 1),
codes AS (
  SELECT device_id, c AS cca3 FROM (
    SELECT device_id, c, row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, c) AS rn
    FROM (SELECT device_id, upper(trim(cca3)) AS c FROM device_readings WHERE device_id IS NOT NULL)
    WHERE c IS NOT NULL GROUP BY device_id, c) WHERE rn = 1)
SELECT b.device_id, b.readings, b.first_ts, b.last_ts, k.device_type, c.cca3, b.temp_avg, b.battery_level_avg
FROM base b LEFT JOIN kinds k USING (device_id) LEFT JOIN codes c USING (device_id)"""

NEW_DEVICES_PER_DAY_SQL = f"""
SELECT day, new_devices, CAST(sum(new_devices) OVER (ORDER BY day) AS BIGINT) AS cumulative_devices FROM (
  SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_devices FROM (
    SELECT device_id, min(timestamp) AS first_ts FROM device_readings
    WHERE device_id IS NOT NULL AND {_IN_SPAN} GROUP BY 1) GROUP BY 1)"""

LATEST_READING_PER_DEVICE_SQL = f"""
SELECT device_id, timestamp, arrived_at, temp, battery_level, c02_level FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, arrived_at DESC) AS rn
  FROM device_readings WHERE device_id IS NOT NULL AND {_IN_SPAN}) WHERE rn = 1"""

IP_VALIDATION_REPORT_SQL = """
SELECT device_id, ip, count(*) AS readings FROM device_readings
WHERE ip IS NULL OR NOT (regexp_matches(ip, '{v4}') OR regexp_matches(ip, '{v6}'))
GROUP BY 1, 2""".replace("{v4}", IPV4_PATTERN).replace("{v6}", IPV6_PATTERN)
