"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.schemas import BRONZE_COLUMNS
from telemetra.sources.fs import HadoopFS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading archive: the bronze columns plus source_file and arrived_at."""
    return read_table(spark, data_dir, "device_readings")


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's ten bronze columns, every row, repeats kept."""
    return readings(spark, data_dir).select(BRONZE_COLUMNS)


def table_parts(spark: SparkSession, data_dir: str, name: str, stored_bytes: int = 4 * 1024 * 1024) -> int:
    """How many parts to deal a stored table's rows into, so that each holds about stored_bytes of its files.

    Readings take many times as much memory as in these files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return max(8, -(-HadoopFS(spark, path).total_size(path) // stored_bytes))
