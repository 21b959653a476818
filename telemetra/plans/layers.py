"""Bronze, silver and gold: the layer transforms and the stored pipeline.

* bronze: readings exactly as parsed, ten columns, nothing cleaned;
* silver: the same rows, eight typed columns (``device_id`` becomes ``id``);
* gold: unrounded mean temperature and battery level per country code.

Each layer is written as a versioned table, bound to a catalog name and read
back from storage before the next one is built, so a layer can be rebuilt or
audited on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.columns import to_int32
from telemetra.schemas import BRONZE_COLUMNS, GOLD_KEYS, GOLD_MEASURES, SILVER_SPEC
from telemetra.sources import catalog
from telemetra.sources.generations import fresh_table, retire_others
from telemetra.sources.runlog import timed_run
from telemetra.sources.versioned import VersionedTable


# ----- transforms --------------------------------------------------------
def to_silver(bronze: DataFrame, on_overflow: str = "raise", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project bronze to the eight silver columns with their silver types, and
    those named in keep as they are. No row is filtered or merged, so silver has
    bronze's row count."""
    cols = []
    for src, dst, dtype in SILVER_SPEC:
        if dtype.typeName() == "integer":
            cols.append(to_int32(src, on_overflow).alias(dst))
        else:
            cols.append(F.col(src).cast(dtype).alias(dst))
    return bronze.select(*cols, *keep)


def group_means(df: DataFrame, keys: list[str], measures: list[str], count_as: str | None = None) -> DataFrame:
    """Unrounded mean of each measure per key, named <measure>_avg. NULL
    measures are skipped, a NULL key is its own group, and a group with no
    values gets NULL. Aggregated partially before the shuffle."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(F.col(m)).alias(f"{m}_avg") for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def sort_nulls_first(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def to_gold(silver: DataFrame) -> DataFrame:
    """Mean temperature and battery level per cca3, taken as stored. Stored
    unsorted: a table read has no order, so readers sort (see run_medallion)."""
    return group_means(silver, GOLD_KEYS, GOLD_MEASURES)


# ----- stored layers ------------------------------------------------------
def store_layer(spark: SparkSession, df: DataFrame, root: str, name: str,
                database: str | None = None) -> VersionedTable:
    """Write df as version 0 of a new table, which takes the place of any at root, and bind it to name."""
    table = fresh_table(spark, root)
    table.create(df)
    catalog.bind(spark, table, name, database)
    retire_others(table)
    return table


def load_bronze(spark: SparkSession, readings: DataFrame, root: str, name: str,
                database: str | None = None) -> VersionedTable:
    """A repeatable full load: reset, write the parsed readings, register."""
    return store_layer(spark, readings.select(BRONZE_COLUMNS), root, name, database)


def build_silver(spark: SparkSession, bronze: VersionedTable, root: str, name: str,
                 database: str | None = None, on_overflow: str = "raise") -> VersionedTable:
    return store_layer(spark, to_silver(bronze.read(), on_overflow), root, name, database)


def build_gold(spark: SparkSession, silver: VersionedTable, root: str, name: str,
               database: str | None = None) -> VersionedTable:
    return store_layer(spark, to_gold(silver.read()), root, name, database)


def run_medallion(spark: SparkSession, readings: DataFrame, root: str, database: str,
                  run_log: str, prefix: str = "devices") -> DataFrame:
    """Bronze, silver and gold stored under root and registered in database;
    returns gold, read back by its catalog name and sorted by country."""
    with timed_run(spark, run_log, "LDM01",
                   "Raw, typed and summary layers from landing JSON"):
        bronze = load_bronze(spark, readings, f"{root}/bronze", f"{prefix}_bronze", database)
        silver = build_silver(spark, bronze, f"{root}/silver", f"{prefix}_silver", database)
        build_gold(spark, silver, f"{root}/gold", f"{prefix}_gold", database)
    gold = catalog.read_name(spark, f"{database}.{prefix}_gold")
    return sort_nulls_first(gold, GOLD_KEYS)
