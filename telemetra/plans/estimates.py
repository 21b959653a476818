"""Bounded-memory estimates and sampling over the reading archive.

* distinct devices: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy devices: a frequent-items sketch (``approx_top_k``);
* stratified sample: the smallest hashes of each stratum's rows, cut before the
  shuffle, so a stratum holding a third of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetra.functions.columns import country_code, in_span, utc_day
from telemetra.schemas import ARCHIVE_COLUMNS, DEFAULT_SPAN
from telemetra.sources.tables import readings

def approx_distinct_devices_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices (HyperLogLog++, relative error ~rsd) and
    exact readings per normalized country."""
    return readings(spark, data_dir).groupBy(country_code("cca3").alias("cca3")).agg(
        F.approx_count_distinct("device_id", rsd).cast("bigint").alias("devices_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("readings"))


def approx_daily_active_devices(spark: SparkSession, data_dir: str, rsd: float = 0.02,
                                span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Estimated distinct devices and exact readings per UTC day in the span."""
    df = readings(spark, data_dir).where(in_span("timestamp", span))
    return df.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("bigint").alias("devices_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("readings"))


def approx_temp_quantiles_per_country(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of temperature per normalized country from
    a quantile summary; rank error at most n / accuracy."""
    g = readings(spark, data_dir).groupBy(country_code("cca3").alias("cca3")).agg(
        F.count("temp").cast("bigint").alias("readings"),
        F.percentile_approx("temp", [0.5, 0.95], accuracy).alias("__q"))
    return g.select("cca3", "readings", F.col("__q")[0].cast("bigint").alias("median_temp"),
                    F.col("__q")[1].cast("bigint").alias("p95_temp"))


# ----- heavy hitters --------------------------------------------------------------
def approx_heavy_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least `share` of all readings, from one pass with a
    frequent-items sketch. It tracks far more items than can reach the share,
    so counts err by much less than half of it, which is where the cut lies."""
    ids = readings(spark, data_dir).select("device_id").where("device_id IS NOT NULL")
    most = int(2 / share)
    sketch = ids.agg(F.expr(f"approx_top_k(device_id, {most}, {100 * most})").alias("top"), F.count("*").alias("total"))
    return sketch.select("total", F.explode("top").alias("t")).where(
        F.col("t.count") >= 0.75 * share * F.col("total")).select(
        F.col("t.item").alias("device_id"), F.col("t.count").cast("bigint").alias("readings_estimate"))


# ----- stratified sample ------------------------------------------------------------
def stratified_sample(df: DataFrame, stratum: F.Column, row_id: list[F.Column], per_stratum: int = 100,
                      seed: int = 7) -> DataFrame:
    """Exactly min(per_stratum, n) rows of each stratum, drawn uniformly without
    replacement: those with the smallest hashes of the seed and row_id, which
    must tell rows apart and not depend on how the input is split into tasks.

    Hashes are first counted in equal ranges per stratum. Only rows up to the
    range that holds the last one wanted are then sorted, so no task sorts its input."""
    keyed = df.withColumn("stratum", stratum).withColumn("__key", F.xxhash64(F.lit(seed), *row_id))
    keyed = keyed.withColumn("__range", F.shiftright("__key", 52))
    so_far = Window.partitionBy("stratum").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    last = (keyed.groupBy("stratum", "__range").agg(F.count("*").alias("__n"))
            .withColumn("__before", F.coalesce(F.sum("__n").over(so_far), F.lit(0)))
            .where(F.col("__before") < per_stratum)
            .groupBy(F.col("stratum").alias("__stratum")).agg(F.max("__range").alias("__last")))
    keyed = keyed.join(F.broadcast(last), F.col("stratum").eqNullSafe(F.col("__stratum"))
                       & (F.col("__range") <= F.col("__last"))).drop("__range", "__stratum", "__last")
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("__key"))
    return keyed.withColumn("__rank", rank).where(F.col("__rank") <= per_stratum).drop("__key", "__rank")


def stratified_sample_readings(spark: SparkSession, data_dir: str, per_stratum: int = 100,
                               seed: int = 7) -> DataFrame:
    """Up to per_stratum readings per normalized country, uniformly drawn."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    df = readings(spark, data_dir).select(*ARCHIVE_COLUMNS, *[c.alias(f"__at{i}") for i, c in enumerate(place)])
    drawn = stratified_sample(df, country_code("cca3"), [F.col("__at0"), F.col("__at1")], per_stratum, seed)
    return drawn.select(*ARCHIVE_COLUMNS, "stratum")
