"""What a device measured in the day before each of its sensor faults, from two streams.

Readings and service records arrive independently, either first. Each micro-batch stores what is
new of both, then matches new faults with all stored readings and earlier faults with the new
readings, so every pair meets exactly once, however late either side comes. The figures are kept as
partial sums per fault. A batch that is replayed after a stop adds nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.columns import utc_day
from telemetra.schemas import TEMP_ERROR_CODE
from telemetra.sources.versioned import VersionedTable
from telemetra.streaming.jobs import append_once, batch_files, ensure_table, parquet_stream, run_to_end, start

READINGS = T.StructType([T.StructField("device_id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                         T.StructField("temp", T.LongType())])
FAULTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("device_id", T.LongType()),
                       T.StructField("event_at", T.TimestampType())])
DAY = "INTERVAL 24 HOURS"

#: Up to so many faults are sent to every task, a few dozen bytes each, so that the readings stay where they are.
FEW_FAULTS = 500_000


def matched(faults: DataFrame, readings: DataFrame, fault_count: int = 0) -> DataFrame:
    """Partial figures per fault of the readings in the 24 hours before it.

    Those hours touch two calendar days, so device and day are the join key and a
    device with very many readings is spread over its days. Readings are shuffled
    only if there are more than FEW_FAULTS faults."""
    days = F.array(utc_day("event_at"), F.date_sub(utc_day("event_at"), 1))
    f = faults.select("event_id", F.col("device_id").alias("device"), "event_at", F.explode(days).alias("on_day"))
    f = F.broadcast(f) if fault_count <= FEW_FAULTS else f
    pairs = readings.withColumn("day", utc_day("timestamp")).join(
        f, (F.col("device_id") == F.col("device")) & (F.col("day") == F.col("on_day"))
        & (F.col("timestamp") >= F.col("event_at") - F.expr(DAY)) & (F.col("timestamp") < F.col("event_at")))
    measured = F.when(F.col("temp") != TEMP_ERROR_CODE, F.col("temp"))
    return pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("temp") == TEMP_ERROR_CODE).alias("error_codes"),
        F.min(measured).alias("temp_min"), F.max(measured).alias("temp_max"),
        F.sum(measured).alias("temp_sum"), F.count(measured).alias("temp_count"))


def _evidence(faults: DataFrame, readings: DataFrame) -> DataFrame | None:
    """The faults' figures from the readings in their overall time range, which the scan can skip files by; None without faults."""
    first, last, count = faults.agg(F.min(F.unix_micros("event_at")), F.max(F.unix_micros("event_at")), F.count("*")).first()
    if first is None:
        return None
    near = readings.where((F.col("timestamp") >= F.timestamp_micros(F.lit(first)) - F.expr(DAY))
                          & (F.col("timestamp") < F.timestamp_micros(F.lit(last))))
    return matched(faults, near, count)


def fault_evidence(spark: SparkSession, readings_root: str, readings_schema, events_root: str, events_schema,
                   out_root: str, checkpoint: str, reading_files: int = 4, event_files: int = 4) -> DataFrame:
    """Run both streams to the end of what has arrived; returns one row per sensor fault."""
    stored = ensure_table(VersionedTable(spark, f"{out_root}/readings"), READINGS)
    faults = ensure_table(VersionedTable(spark, f"{out_root}/faults"), FAULTS)
    figures = ensure_table(VersionedTable(spark, f"{out_root}/figures"), matched(
        spark.createDataFrame([], FAULTS), spark.createDataFrame([], READINGS)).schema)
    add_readings, add_faults, add_figures = (append_once(t, checkpoint) for t in (stored, faults, figures))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new_readings = batch.where("event_id IS NULL").select(*READINGS.fieldNames())
        new_faults = batch.where("event_id IS NOT NULL").select("event_id", "device_id", F.col("timestamp").alias("event_at"))
        add_readings(new_readings, batch_id)
        add_faults(new_faults, batch_id)
        earlier = faults.read().join(new_faults.select("event_id"), "event_id", "left_anti").select(*FAULTS.fieldNames())
        found = [f for f in (_evidence(earlier, new_readings), _evidence(new_faults, stored.read())) if f is not None]
        if found:
            add_figures(reduce(DataFrame.unionByName, found), batch_id)

    reading_files = batch_files(spark, readings_root, least=reading_files, batches=10)
    readings = parquet_stream(spark, readings_root, readings_schema, reading_files).where(
        "device_id IS NOT NULL AND timestamp IS NOT NULL").select(
        F.lit(None).cast("bigint").alias("event_id"), "device_id", "timestamp", "temp")
    events = parquet_stream(spark, events_root, events_schema, event_files).where("kind = 'sensor_fault'").select(
        "event_id", "device_id", F.col("event_at").alias("timestamp"), F.lit(None).cast("bigint").alias("temp"))
    run_to_end(start(readings.unionByName(events), checkpoint, sink))

    none = F.lit(0).cast("bigint")
    total = figures.read().groupBy("event_id").agg(
        *[F.sum(c).alias(c) for c in ("readings", "error_codes", "temp_sum", "temp_count")],
        F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"))
    return faults.read().join(total, "event_id", "left").select(
        "event_id", "device_id", "event_at", F.coalesce("readings", none).alias("readings"),
        F.coalesce("error_codes", none).alias("error_codes"), "temp_min", "temp_max",
        F.try_divide("temp_sum", "temp_count").alias("temp_avg"))
