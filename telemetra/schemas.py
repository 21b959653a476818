"""Schemas and fixed values of the sensor-reading data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a landed JSON reading, in order. This is also the bronze
# table's schema. Note the digit zero in c02_level.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("cca3", T.StringType(), True),
        T.StructField("cn", T.StringType(), True),
        T.StructField("temp", T.LongType(), True),
        T.StructField("signal", T.LongType(), True),
        T.StructField("battery_level", T.LongType(), True),
        T.StructField("c02_level", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The reading archive adds where each record came from and when it landed.
ARCHIVE_COLUMNS = BRONZE_COLUMNS + ["source_file", "arrived_at"]

# Silver: bronze column -> (silver name, target type). ip and signal are dropped.
SILVER_SPEC: list[tuple[str, str, T.DataType]] = [
    ("device_id", "id", T.IntegerType()),
    ("device_type", "device_type", T.StringType()),
    ("cca3", "cca3", T.StringType()),
    ("cn", "cn", T.StringType()),
    ("temp", "temp", T.IntegerType()),
    ("battery_level", "battery_level", T.IntegerType()),
    ("c02_level", "c02_level", T.IntegerType()),
    ("timestamp", "timestamp", T.TimestampType()),
]

# Gold: per-country means of these silver measures, named <measure>_avg.
GOLD_KEYS = ["cca3"]
GOLD_MEASURES = ["temp", "battery_level"]

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("execution", T.StringType(), True),
        T.StructField("executed_in", T.StringType(), True),
        T.StructField("ex_time", T.DoubleType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("ex_date", T.TimestampType(), True),
    ]
)

# Long device type names and the short names the update jobs give them.
TYPE_SHORT_NAMES = {
    "sensor-ipad": "s-ip",
    "sensor-igauge": "s-ig",
    "sensor-istick": "s-is",
    "sensor-inest": "s-in",
}

# Temperature value a sensor reports when it cannot read.
TEMP_ERROR_CODE = -127

# Default observation window of the archive, UTC, end exclusive. Readings
# stamped outside it come from reset or drifting clocks.
DEFAULT_SPAN = ("2026-05-01 00:00:00", "2026-05-29 00:00:00")
