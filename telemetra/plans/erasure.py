"""Erasing devices for good: from the tables, their history and their files.

A delete statement only hides rows from later versions. Here a table's remaining
rows are written to a new generation, and the old one is removed with all its
versions and files, so nothing stored holds an erased reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.plans import layers, table_jobs
from telemetra.schemas import GOLD_KEYS
from telemetra.session import Workspace
from telemetra.sources import catalog
from telemetra.sources.generations import fresh_table, retire_others
from telemetra.sources.versioned import VersionedTable


def stored_files_with(table: VersionedTable, column: str, keys: DataFrame) -> DataFrame:
    """(path, rows) of every data file of any version that holds rows with one of the keys."""
    kind = table.schema()[column].dataType
    files = table.spark.read.schema(T.StructType([T.StructField(column, kind)])).option("recursiveFileLookup", "true").parquet(
        f"{table.root}/data")
    return files.select(column, "_metadata.file_path").join(keys.toDF(column), column, "left_semi").groupBy("file_path").agg(
        F.count("*").alias("rows")).withColumnRenamed("file_path", "path")


def erase(table: VersionedTable, column: str, keys: DataFrame) -> VersionedTable:
    """The table without rows whose column is among keys; rows with NULL there stay.

    Where no stored file holds such a row, the table and its history stay as they
    are. Otherwise its versions start again at 0. A table that another process
    wrote cannot be removed, so erasing from it is refused before anything is written."""
    if stored_files_with(table, column, keys).isEmpty():
        return table
    if not table.made_here():
        raise PermissionError(f"{table.root} was not created by this process, so its files cannot be erased")
    remaining = table.read().join(keys.toDF("__key"), F.col(column) == F.col("__key"), "left_anti")
    new = fresh_table(table.spark, table.root.rpartition("/")[0])
    new.create(remaining, operation="erase")
    retire_others(new)
    return new


def erase_requested_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after all readings of requested devices are erased from bronze and silver."""
    ws = Workspace(spark, "erasure")
    bronze = table_jobs.seed_bronze(spark, data_dir, ws)
    table_jobs.apply_type_updates(bronze)
    silver = layers.build_silver(spark, bronze, ws.path("silver"), ws.name("silver"), ws.database)
    layers.build_gold(spark, silver, ws.path("gold"), ws.name("gold"), ws.database)
    erase_everywhere(spark, ws, bronze, silver, table_jobs.delete_requests(spark, data_dir))
    return layers.sort_nulls_first(catalog.read_name(spark, f"{ws.database}.{ws.name('gold')}"), GOLD_KEYS)


def erase_everywhere(spark: SparkSession, ws: Workspace, bronze: VersionedTable, silver: VersionedTable,
                     requests: DataFrame) -> tuple[VersionedTable, VersionedTable]:
    """Erase the devices of the requests from both tables and compute gold from what is left."""
    keys = requests.where("device_id IS NOT NULL").select("device_id").distinct()
    erased = erase(bronze, "device_id", keys), erase(silver, "id", keys)
    for table, name in zip(erased, ("bronze", "silver")):
        catalog.bind(spark, table, ws.name(name), ws.database)
    if erased[1] is not silver:
        layers.build_gold(spark, erased[1], ws.path("gold"), ws.name("gold"), ws.database)
    return erased


GOLD_AFTER_ERASURE_SQL = """
SELECT cca3, avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg FROM device_readings
WHERE device_id IS NULL OR device_id NOT IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)
GROUP BY cca3"""
