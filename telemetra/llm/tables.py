"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import new_run_dir

#: Bytes that separate words: the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to the cluster's shared folder and read it back.

    Later steps then start from the files instead of repeating the work, and a
    lost executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value, use):
    """Evaluate a column expression once per row and hand it to ``use``.

    A value used inside a lambda would otherwise be computed for every element.
    """
    return F.transform(F.array(value), use)[0]
