"""Structured Streaming jobs over landing files and the reading archive.

Sources are file streams: landing JSON files (read with the declared bronze
schema, one or more files per micro-batch, oldest first) and archive or
insert-queue Parquet files. Every query keeps a checkpoint folder next to its
sink, so a stopped job restarts where it left off.

Sinks that are versioned tables are written from ``foreachBatch``; each
commit records the micro-batch id, and a batch that was already committed
(a replay after a failure between commit and checkpoint) is skipped. That
makes the file-to-table path exactly once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from telemetra.functions.columns import in_span, utc_hour
from telemetra.operators.changes import stamp_missing
from telemetra.plans.reports import daily_country_totals, daily_device_sums
from telemetra.schemas import ARCHIVE_COLUMNS, BRONZE_SCHEMA, DEFAULT_SPAN
from telemetra.sources.fs import HadoopFS
from telemetra.sources.landing import parse_json_column
from telemetra.sources.versioned import CommitConflict, VersionedTable


# ----- sources ------------------------------------------------------------------
def batch_files(spark: SparkSession, root: str, least: int, batches: int) -> int:
    """Files for each micro-batch, so that all files under root take about `batches` of them at most.

    A micro-batch costs seconds whatever it holds, for its commits and state; a
    backlog of very many files therefore gets larger ones, not more."""
    return max(least, -(-HadoopFS(spark, root).file_count(root) // batches))


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 8,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Landing JSON-lines files as a stream of bronze rows, parsed like the
    batch reader, files_per_batch or more at a time. keep=("arrived_at",) adds
    when the row's file was last written."""
    lines = (spark.readStream.format("text")
             .option("maxFilesPerTrigger", batch_files(spark, landing_root, files_per_batch, batches=20))
             .option("recursiveFileLookup", "true").load(landing_root))
    return parse_json_column(lines.select("value", F.col("_metadata.file_modification_time").alias("arrived_at")),
                             "value", keep=list(keep))


def parquet_stream(spark: SparkSession, root: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under root as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(root)


# ----- running queries --------------------------------------------------------------
def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


#: State partitions of a stream that keeps one row per country, or per hour and country.
FEW_GROUPS = 16


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
           mode: str = "append", path: str | None = None, state_parts: int | None = None) -> StreamingQuery:
    """Start a stream over what has arrived. Every state partition is committed at each
    micro-batch, whatever it holds; state_parts bounds their number for small states."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    if state_parts is not None:
        conf.set(key, str(min(int(usual), state_parts)))  # a stream takes the setting along as it starts
    try:
        if sink is not None:
            return w.foreachBatch(sink).start()
        return w.format("parquet").start(path)
    finally:
        conf.set(key, usual)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A micro-batch's name, unique over streams: the stream's id, as its checkpoint keeps it, and the number."""
    stream = json.loads(HadoopFS(spark, checkpoint).read_text(f"{checkpoint}/metadata"))["id"]
    return f"{stream}-{batch_id}"


def append_once(table: VersionedTable, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: append each micro-batch as one version, once, even
    if a stream that was just stopped is still committing the same one."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(table.spark, checkpoint, batch_id)
        if name not in table.committed_params("stream_batch"):
            try:
                table.append(batch, operation="stream_append", params={"stream_batch": name})
            except CommitConflict:
                if name not in table.committed_params("stream_batch"):
                    raise

    return sink


def replace_each_batch(table: VersionedTable, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode results: each batch's full result
    becomes the table's new version."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(table.spark, checkpoint, batch_id)
        if name not in table.committed_params("stream_batch"):
            table.overwrite(batch, operation="stream_result", params={"stream_batch": name})

    return sink


def ensure_table(table: VersionedTable, schema) -> VersionedTable:
    """The table, created without rows if it does not exist."""
    if not table.exists():
        table.create(table.spark.createDataFrame([], schema), operation="create")
    return table


# ----- landing to bronze -----------------------------------------------------------------
def landing_to_bronze(spark: SparkSession, landing_root: str, bronze_root: str, checkpoint: str,
                      files_per_batch: int = 8) -> VersionedTable:
    """Ingest landing files into a bronze table, one version per micro-batch."""
    table = ensure_table(VersionedTable(spark, bronze_root), BRONZE_SCHEMA)
    run_to_end(start(landing_stream(spark, landing_root, files_per_batch), checkpoint, append_once(table, checkpoint)))
    return table


def country_gold_stream(spark: SparkSession, landing_root: str, gold_root: str, checkpoint: str,
                        files_per_batch: int = 8) -> VersionedTable:
    """Per-country gold kept current from the landing stream (complete mode:
    the aggregation state is checkpointed, the whole result is rewritten)."""
    agg = landing_stream(spark, landing_root, files_per_batch).groupBy("cca3").agg(
        F.avg("temp").alias("temp_avg"), F.avg("battery_level").alias("battery_level_avg"))
    table = ensure_table(VersionedTable(spark, gold_root), agg.schema)
    run_to_end(start(agg, checkpoint, replace_each_batch(table, checkpoint), mode="complete", state_parts=FEW_GROUPS))
    return table


def hourly_country_windows(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                           files_per_batch: int = 8) -> VersionedTable:
    """Tumbling UTC-hour windows per country; no watermark, so no row is
    dropped however late it lands.

    Readings without a time form groups of their own, which are left out as a
    result is stored: a filter on the parsed lines would parse each line again."""
    s = landing_stream(spark, landing_root, files_per_batch)
    agg = s.groupBy(utc_hour("timestamp").alias("window_start"), "cca3").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("temp_avg"))
    flat = agg.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "cca3", "readings", "temp_avg")
    table = ensure_table(VersionedTable(spark, out_root), flat.schema)
    store = replace_each_batch(table, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store(batch.where("window_start IS NOT NULL"), batch_id)

    run_to_end(start(flat, checkpoint, sink, mode="complete", state_parts=FEW_GROUPS))
    return table


def late_drop_windows(spark: SparkSession, landing_root: str, out_path: str, checkpoint: str,
                      lateness: str = "6 hours", ahead: str = "1 hour", files_per_batch: int = 8) -> DataFrame:
    """Hourly per-country windows that close once the watermark (the latest
    reading time seen minus `lateness`) passes their end; rows for a closed
    window are dropped. Readings stamped more than `ahead` after their file
    arrived are left out first, so a clock in the future cannot close every
    window."""
    s = landing_stream(spark, landing_root, files_per_batch, keep=("arrived_at",)).where(
        F.col("timestamp") <= F.col("arrived_at") + F.expr(f"INTERVAL {ahead}"))
    agg = s.withWatermark("timestamp", lateness).groupBy(F.window("timestamp", "1 hour").alias("w"), "cca3").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("temp_avg"))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "cca3", "readings", "temp_avg")
    run_to_end(start(flat, checkpoint, mode="append", path=out_path, state_parts=FEW_GROUPS))
    return spark.read.parquet(out_path)


# ----- archive streams -----------------------------------------------------------------
def dedup_stream(spark: SparkSession, archive_root: str, schema, out_root: str, checkpoint: str) -> VersionedTable:
    """Readings without repeats of (device_id, timestamp): the first arrival
    of each key is kept (the stream is in arrival order); rows with a NULL key
    part all pass through.

    The stored readings are the state: each micro-batch leaves out the keys that
    they hold. So no key is kept in memory, and a stopped stream finds its state
    in the table's last version."""
    key = ["device_id", "timestamp"]
    s = parquet_stream(spark, archive_root, schema, batch_files(spark, archive_root, least=1, batches=10)).select(ARCHIVE_COLUMNS)
    table = ensure_table(VersionedTable(spark, out_root), s.schema)
    store = append_once(table, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        place = F.row_number().over(Window.partitionBy(*key).orderBy("arrived_at"))
        first = batch.dropna(subset=key).withColumn("place", place).where("place = 1").drop("place")
        new = first.join(table.read().select(*key), key, "left_anti").select(ARCHIVE_COLUMNS)
        store(new.unionByName(batch.where("device_id IS NULL OR timestamp IS NULL")), batch_id)

    run_to_end(start(s, checkpoint, sink))
    return table


ALERT_LIMITS = {"temp_min": 40, "battery_max": 1, "c02_min": 2000}


def alerts(df: DataFrame, limits: dict = ALERT_LIMITS) -> DataFrame:
    """One row per reading and limit crossed; NULLs and the sensor error code
    never alert."""
    kinds = F.array(
        F.when(F.col("temp") >= limits["temp_min"], F.struct(F.lit("temp").alias("kind"), F.col("temp").alias("value"))),
        F.when(F.col("battery_level") <= limits["battery_max"],
               F.struct(F.lit("battery").alias("kind"), F.col("battery_level").alias("value"))),
        F.when(F.col("c02_level") >= limits["c02_min"],
               F.struct(F.lit("c02").alias("kind"), F.col("c02_level").alias("value"))),
    )
    e = df.select("device_id", "timestamp", "arrived_at", F.explode(kinds).alias("a")).where(F.col("a").isNotNull())
    return e.select("device_id", "timestamp", "arrived_at", "a.kind", F.col("a.value").cast("bigint").alias("value"))


def alerts_stream(spark: SparkSession, archive_root: str, schema, out_path: str, checkpoint: str) -> DataFrame:
    s = parquet_stream(spark, archive_root, schema, batch_files(spark, archive_root, least=4, batches=10))
    run_to_end(start(alerts(s), checkpoint, mode="append", path=out_path))
    return spark.read.parquet(out_path)


def sessions_stream(spark: SparkSession, archive_root: str, schema, out_root: str, checkpoint: str,
                    gap: str = "30 minutes", span: tuple[str, str] = DEFAULT_SPAN) -> VersionedTable:
    """Per-device activity sessions (a silence longer than the gap starts a
    new one); no row is dropped, however late.

    Readings of a device less than a gap apart belong together, so a micro-batch
    adds one row for each device and stretch of that length. They are joined to
    sessions once, when all that has arrived is in."""
    s = parquet_stream(spark, archive_root, schema, batch_files(spark, archive_root, least=4, batches=10)).where(
        F.col("device_id").isNotNull() & in_span("timestamp", span)).select("device_id", "timestamp")

    def stretches(df: DataFrame) -> DataFrame:
        return df.groupBy("device_id", F.window("timestamp", gap)).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("readings")).drop("window")

    none = stretches(spark.createDataFrame([], s.schema))
    parts = ensure_table(VersionedTable(spark, f"{out_root}/stretches"), none.schema)
    store = append_once(parts, checkpoint)
    run_to_end(start(s, checkpoint, lambda batch, batch_id: store(stretches(batch), batch_id)))
    table = ensure_table(VersionedTable(spark, f"{out_root}/sessions"), joined_stretches(none, gap).schema)
    reached = parts.latest()
    if reached not in table.committed_params("reached"):
        table.overwrite(joined_stretches(parts.read(reached), gap), operation="stream_result", params={"reached": reached})
    return table


def joined_stretches(stretches: DataFrame, gap: str) -> DataFrame:
    """Stretches of activity as sessions: one that begins within the gap after all earlier ones goes on with them.

    A device has a bounded number of stretches, whatever it sends: one per gap of time and micro-batch. What was seen
    before the first stretch of a session is also where the session before it ended, so running values give each
    session's end and readings in the order of time, and no task holds its sessions in memory to add them up."""
    by_time = Window.partitionBy("device_id").orderBy("first")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    ever = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    silence = F.expr(f"INTERVAL {gap}")
    begins = stretches.select(
        "device_id", "first", F.max("last").over(before).alias("last_before"), F.sum("readings").over(before).alias("readings_before"),
        F.max("last").over(ever).alias("last_ever"), F.sum("readings").over(ever).alias("readings_ever")).where(
        F.col("last_before").isNull() | (F.col("first") > F.col("last_before") + silence))
    last = F.coalesce(F.lead("last_before").over(by_time), "last_ever")
    so_far = F.coalesce(F.lead("readings_before").over(by_time), "readings_ever")
    return begins.select("device_id", F.col("first").alias("session_start"), (last + silence).alias("session_end"),
                         (so_far - F.coalesce("readings_before", F.lit(0))).alias("readings"))


def apply_insert_batches(spark: SparkSession, queue_root: str, schema, table: VersionedTable,
                         checkpoint: str) -> VersionedTable:
    """Queued insert batches applied to a table as they arrive: each insert
    batch is one version, stamped with its commit time, applied once even
    across restarts. A batch that arrives in several files adds a version for
    each micro-batch that holds rows of it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.append_batches(stamp_missing(batch), "batch_id", operation="stream_insert",
                             delivery=batch_name(spark, checkpoint, batch_id))

    files = batch_files(spark, queue_root, least=1, batches=40)
    src = parquet_stream(spark, queue_root, schema, files).select(schema.fieldNames())
    run_to_end(start(src, checkpoint, sink))
    return table


def late_restatement(spark: SparkSession, archive_root: str, schema, accumulated_root: str,
                     summary: VersionedTable, checkpoint: str) -> VersionedTable:
    """Daily per-country summaries restated as readings arrive: for each
    arrival micro-batch, only the reading days it touches are recomputed from
    all readings so far; other days keep their stored rows.

    Each arrival batch keeps its readings, summed up per day, country and device,
    in a folder of its own, partitioned by reading day, and the commit names that
    folder. What a stopped attempt left behind is named by no commit and never read."""
    fs = HadoopFS(spark, accumulated_root)
    day_str = F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit(_NO_DAY))
    sums_schema = daily_device_sums(spark.createDataFrame([], schema)).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        if name in summary.committed_params("stream_batch"):
            return
        folder = f"{accumulated_root}/{name}-{uuid.uuid4().hex[:8]}"
        # Few files for each day, but a large day in several.
        daily_device_sums(batch).withColumn("rday", day_str).hint("rebalance", "rday").write.partitionBy("rday").parquet(folder)
        # The reading days this batch touched, from the folder names it wrote.
        touched = sorted(w.rstrip("/").rsplit("rday=", 1)[1] for w in fs.glob(f"{folder}/rday=*"))
        if not touched:
            return
        folders = [*summary.committed_params("readings"), folder]
        days = "{" + ",".join(touched) + "}"
        paths = [p for f in folders for p in fs.glob(f"{f}/rday={days}")]
        fresh = daily_country_totals(spark.read.schema(sums_schema).parquet(*paths))
        kept = summary.read().where(~day_str.isin(touched))
        summary.overwrite(kept.unionByName(fresh), operation="restate",
                          params={"stream_batch": name, "readings": folder, "days": len(touched)})

    run_to_end(start(parquet_stream(spark, archive_root, schema), checkpoint, sink))
    return summary


# Partition value for readings without a timestamp (no reading day).
_NO_DAY = "none"
