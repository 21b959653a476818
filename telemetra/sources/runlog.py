"""The shared audit log of job runs: an append-only JSON-lines dataset."""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schemas import RUN_LOG_SCHEMA


def log_run(spark: SparkSession, path: str, execution: str, executed_in: str | None,
            ex_time: float | None, description: str | None) -> None:
    """Append one row, stamped with the time of the append.

    One row needs no distributed job: it is written as its own small
    JSON-lines file in the log folder, which Spark reads like any other part
    file. Existing files are never touched."""
    from telemetra.sources.fs import HadoopFS

    now = _dt.datetime.now(_dt.timezone.utc)
    row = {
        "execution": execution,
        "executed_in": executed_in,
        "ex_time": None if ex_time is None else float(ex_time),
        "description": description,
        "ex_date": now.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
    }
    fs = HadoopFS(spark, path)
    fs.mkdirs(path)
    fs.write_new(f"{path}/part-{now.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}.json",
                 json.dumps(row, ensure_ascii=False) + "\n")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every row appended so far, repeats included."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append existing audit rows (already in the log's schema) to the log."""
    (df.select([F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields]).write.mode("append")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("timeZone", "UTC").json(path))


@contextmanager
def timed_run(spark: SparkSession, path: str, execution: str, description: str,
              executed_in: str = "spark"):
    """Time the body and append one run-log row when it finishes."""
    start = time.time()
    yield
    log_run(spark, path, execution, executed_in, time.time() - start, description)
