"""Models over per-device summaries: clustering, fault scoring, battery
depletion fits and robust country means.

Every job first reduces the readings to one row per device (or per country
and temperature value) with partial aggregation, so the model work is on a
table whose size is the number of devices, not the number of readings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.columns import country_code, in_span, utc_instant
from telemetra.functions.shipping import ship_by_value
from telemetra.schemas import DEFAULT_SPAN, TEMP_ERROR_CODE
from telemetra.session import new_run_dir
from telemetra.sources.tables import read_table, readings

ship_by_value(__name__)


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a small intermediate table to the shared folder and read it back,
    cutting the lineage before an iterative algorithm."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ----- k-means --------------------------------------------------------------
FEATURES = ["temp", "battery", "c02"]


def device_means(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.avg("temp").alias("temp"), F.avg("battery_level").alias("battery"),
        F.avg("c02_level").alias("c02"),
    ).dropna(subset=FEATURES)


def standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns minus their mean, over their population standard deviation
    (a zero deviation leaves the centred value)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        scale = s if s else 1.0
        out = out.withColumn(c, (F.col(c) - F.lit(m)) / F.lit(scale))
    return out


def _sq_dists(centers: list[list[float]]) -> list:
    return [
        sum(((F.col(c) - F.lit(float(ctr[i]))) ** 2 for i, c in enumerate(FEATURES)), F.lit(0.0))
        for ctr in centers
    ]


def _assign(df: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre per row (ties to the lower number), as plain column
    expressions over the k centres."""
    dists = _sq_dists(centers)
    best_d, best_k = dists[0], F.lit(0)
    for k in range(1, len(centers)):
        closer = dists[k] < best_d
        best_k = F.when(closer, F.lit(k)).otherwise(best_k)
        best_d = F.when(closer, dists[k]).otherwise(best_d)
    return df.withColumn("cluster", best_k.cast("int")).withColumn("__d", best_d)


def lloyd(df: DataFrame, centers: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd iterations until no centre moves: each row then sits in the
    cluster of its nearest centre and each centre is its members' mean. An
    emptied cluster takes the row farthest from its nearest centre."""
    k = len(centers)
    while True:
        assigned = _assign(df, centers)
        means = {r["cluster"]: [r[c] for c in FEATURES]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()}
        new = []
        for i in range(k):
            if i in means:
                new.append(means[i])
            else:
                far = assigned.orderBy(F.col("__d").desc(), F.col("device_id")).first()
                new.append([far[c] for c in FEATURES])
        moved = any(abs(a - b) > 1e-12 for cn, co in zip(new, centers) for a, b in zip(cn, co))
        centers = new
        if not moved:
            break
    return _assign(df, centers).drop("__d"), centers


def kmeans_device_profiles(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Five clusters of devices by standardized mean temperature, battery and
    CO2. Spark ML's k-means|| seeds the centres; Lloyd steps then run to a
    fixed point, so the assignment and centres agree exactly."""
    feats = _stored(spark, standardized(device_means(readings(spark, data_dir)), FEATURES), "kmeans_features")
    n = feats.count()
    if n == 0:
        return spark.createDataFrame([], "device_id bigint, cluster int, center_temp double, "
                                         "center_battery double, center_c02 double")
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    model = KMeans(k=min(k, n), seed=seed, maxIter=50, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned, centers = lloyd(feats, centers)
    ctr = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centers)],
        "cluster int, center_temp double, center_battery double, center_c02 double")
    return assigned.join(F.broadcast(ctr), "cluster").select(
        "device_id", "cluster", "center_temp", "center_battery", "center_c02")


# ----- fault scoring ------------------------------------------------------------
def device_features(df: DataFrame) -> DataFrame:
    """Reading-behaviour features per device."""
    t = F.col("temp")
    return df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.log1p(F.count(F.lit(1))).alias("f_volume"),
        F.avg(F.when(t == TEMP_ERROR_CODE, 1.0).otherwise(0.0)).alias("f_error_code"),
        F.avg(F.when(t.isNull(), 1.0).otherwise(0.0)).alias("f_temp_missing"),
        F.coalesce(F.stddev_pop(F.when(t != TEMP_ERROR_CODE, t)), F.lit(0.0)).alias("f_temp_sd"),
        F.coalesce(F.avg(F.when(t != TEMP_ERROR_CODE, t)), F.lit(0.0)).alias("f_temp_mean"),
        F.coalesce(F.max(F.abs(t - F.lit(20))), F.lit(0.0)).alias("f_temp_extreme"),
        F.coalesce(F.avg("battery_level"), F.lit(0.0)).alias("f_battery"),
        F.coalesce(F.avg("c02_level"), F.lit(0.0)).alias("f_c02"),
        F.coalesce(F.stddev_pop("c02_level"), F.lit(0.0)).alias("f_c02_sd"),
        F.coalesce(F.avg("signal"), F.lit(0.0)).alias("f_signal"),
        F.avg(F.when(F.col("timestamp").isNull(), 1.0).otherwise(0.0)).alias("f_ts_missing"),
    )


def fault_prediction_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Score every device's chance of a sensor fault from its readings.

    Labels: any 'sensor_fault' maintenance event. A standardized logistic
    regression is trained on devices whose id is not divisible by
    holdout_mod and applied to all devices."""
    feats = device_features(readings(spark, data_dir))
    faults = (read_table(spark, data_dir, "maintenance_events").where(F.col("kind") == "sensor_fault")
              .select("device_id").distinct().withColumn("label", F.lit(1.0)))
    data = feats.join(faults, "device_id", "left").fillna(0.0, subset=["label"])
    data = _stored(spark, data, "fault_features")
    cols = [c for c in data.columns if c.startswith("f_")]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(data)
    train = vec.where(F.pmod(F.col("device_id"), F.lit(holdout_mod)) != 0)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0, maxIter=100)
    model = lr.fit(scaler.transform(train))
    scored = model.transform(scaler.transform(vec))
    return scored.select("device_id", vector_to_array("probability")[1].alias("fault_score"))


# ----- battery depletion -------------------------------------------------------------
def battery_depletion_forecast(spark: SparkSession, data_dir: str,
                               span: tuple[str, str] = DEFAULT_SPAN) -> DataFrame:
    """Least-squares line of battery level against hours since the span start,
    per device, and when it reaches zero if falling. Pure aggregation: the
    fit needs only per-device moments."""
    origin = utc_instant(span[0])
    df = readings(spark, data_dir).where(
        F.col("device_id").isNotNull() & in_span("timestamp", span) & F.col("battery_level").isNotNull())
    x = (F.unix_micros("timestamp") - F.unix_micros(origin)) / F.lit(3_600_000_000.0)
    pts = df.select("device_id", x.alias("x"), F.col("battery_level").cast("double").alias("y"))
    fit = pts.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        (F.min("x") < F.max("x")).alias("__spread"),
        F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope_per_hour"),
        F.avg("x").alias("__mx"), F.avg("y").alias("__my"),
    ).where("__spread")
    fit = fit.withColumn("intercept", F.col("__my") - F.col("slope_per_hour") * F.col("__mx"))
    hours_to_empty = F.try_divide(-F.col("intercept"), F.col("slope_per_hour"))
    empty_at = F.when(F.col("slope_per_hour") < 0, F.timestamp_micros(
        (F.unix_micros(origin) + hours_to_empty * F.lit(3_600_000_000.0)).cast("long")))
    return fit.select("device_id", "points", "slope_per_hour", "intercept", empty_at.alias("empty_at"))


# ----- iterative trimmed mean ----------------------------------------------------------
def _trim_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Iterative 3-sigma trimming on one group's (temp, count) histogram."""
    vals = pdf["temp"].astype("float64").to_numpy()
    cnts = pdf["n"].astype("float64").to_numpy()
    keep = cnts > 0
    rounds = 0
    while True:
        rounds += 1
        w = cnts * keep
        total = w.sum()
        m = (vals * w).sum() / total
        s = (((vals - m) ** 2) * w).sum() / total
        s = s ** 0.5
        drop = keep & (abs(vals - m) > 3.0 * s)
        if not drop.any():
            break
        keep = keep & ~drop
    return pd.DataFrame({"cca3": [pdf["cca3"].iloc[0]], "rounds": [rounds],
                         "kept": [int((cnts * keep).sum())], "trimmed_mean": [m]})


def iterative_trimmed_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized country, the mean temperature after repeatedly removing
    values more than 3 standard deviations from the mean.

    Temperatures are first counted per (country, value); the trimming loop
    then runs on each country's histogram, whose size is the number of
    distinct temperatures, however many readings the country has."""
    df = readings(spark, data_dir).where(F.col("temp").isNotNull())
    hist = df.groupBy(country_code("cca3").alias("cca3"), "temp").agg(F.count(F.lit(1)).alias("n"))
    return hist.groupBy("cca3").applyInPandas(
        _trim_group, "cca3 string, rounds int, kept bigint, trimmed_mean double")
