"""Hourly windows that close for good, with later readings set aside.

Whether a reading is late depends on its own arrival alone, not on a watermark that another
device's wrong clock could push forward. Each micro-batch adds its partial sums to one table and
its late readings to another; nothing stored is written again, and no state grows in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.columns import utc_hour
from telemetra.schemas import ARCHIVE_COLUMNS
from telemetra.sources.versioned import VersionedTable
from telemetra.streaming.jobs import append_once, batch_files, ensure_table, parquet_stream, run_to_end, start

WINDOW = ["window_start", "window_end", "cca3"]


def _windowed(df: DataFrame, lateness: str) -> DataFrame:
    """Readings with their window and whether they came more than `lateness` after its end."""
    start_of = utc_hour("timestamp")
    return df.where("timestamp IS NOT NULL").withColumns({
        "window_start": start_of, "window_end": start_of + F.expr("INTERVAL 1 HOUR"),
        "late": F.col("arrived_at") > start_of + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")})


def _sums(rows: DataFrame) -> DataFrame:
    in_time = F.when(~F.col("late"), F.col("temp"))
    return rows.groupBy(*WINDOW).agg(
        F.count_if(~F.col("late")).alias("readings"), F.count_if("late").alias("late_readings"),
        F.sum(in_time).alias("temp_sum"), F.count(in_time).alias("temp_count"))


@dataclass
class LatenessWindows:
    """The partial sums and the late readings of a stream, as tables."""

    sums: VersionedTable
    late: VersionedTable

    def result(self) -> DataFrame:
        """One row per window and country with readings in time and late ones."""
        merged = self.sums.read().groupBy(*WINDOW).agg(
            *[F.sum(c).alias(c) for c in ("readings", "late_readings", "temp_sum", "temp_count")])
        return merged.select(*WINDOW, "readings", "late_readings",
                             F.try_divide("temp_sum", "temp_count").alias("temp_avg"))


def lateness_windows(spark: SparkSession, archive_root: str, schema, out_root: str, checkpoint: str,
                     lateness: str = "6 HOURS", files_per_batch: int = 4) -> LatenessWindows:
    """Run the stream over all archive files that have arrived; a further call goes on from the checkpoint."""
    empty = _windowed(spark.createDataFrame([], schema).select(ARCHIVE_COLUMNS), lateness)
    tables = LatenessWindows(ensure_table(VersionedTable(spark, f"{out_root}/sums"), _sums(empty).schema),
                             ensure_table(VersionedTable(spark, f"{out_root}/late"), empty.drop("late").schema))
    add_late, add_sums = append_once(tables.late, checkpoint), append_once(tables.sums, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _windowed(batch.select(ARCHIVE_COLUMNS), lateness)
        add_late(rows.where("late").drop("late"), batch_id)
        add_sums(_sums(rows), batch_id)

    files = batch_files(spark, archive_root, least=files_per_batch, batches=10)
    run_to_end(start(parquet_stream(spark, archive_root, schema, files), checkpoint, sink))
    return tables
