"""Raw readings for two weeks, hourly totals for everything older.

Readings come one arrival date at a time. A step first stores the date's readings,
then writes, in one job, the hourly totals of every reading day that is now too old.
That second write decides: until it is complete, both tables read as they did before
the step, and from then on as after it. So a stop in between loses or doubles nothing,
and a date that was done is skipped.

Both tables have one folder per step and reading day. Of an old day, the newest
totals count; of the raw readings, the days that are young enough.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.columns import utc_day, utc_hour, utc_instant
from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from telemetra.session import Workspace
from telemetra.sources.fs import HadoopFS
from telemetra.sources.tables import readings

RAW_DAYS = 14
HOURLY_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("readings", T.LongType()), T.StructField("temp_sum", T.LongType()), T.StructField("temp_count", T.LongType()),
])
_FOLDERS = [T.StructField("step", T.StringType()), T.StructField("day", T.DateType())]


class AgedReadings:
    """The raw and the hourly table of a workspace."""

    def __init__(self, ws: Workspace, raw_days: int = RAW_DAYS):
        self.ws, self.spark, self.raw_days = ws, ws.spark, raw_days
        self.fs = HadoopFS(ws.spark, ws.root)
        self._written: set[str] = set()
        for table in ("raw", "hourly"):
            self.fs.mkdirs(ws.path(table))

    def steps(self) -> dict[str, str]:
        """The folder name of each arrival date that is done, in order of the dates."""
        done = self.fs.glob(f"{self.ws.path('hourly')}/step=*/_SUCCESS")
        return {name[:10]: name for name in sorted(path.split("/step=")[1].split("/")[0] for path in done)}

    def _first_raw_day(self, date: str) -> str:
        return (dt.date.fromisoformat(date) - dt.timedelta(days=self.raw_days)).isoformat()

    def _stored(self, table: str, schema: T.StructType, where: str) -> DataFrame:
        return self.spark.read.schema(T.StructType(schema.fields + _FOLDERS)).parquet(self.ws.path(table)).where(where)

    def _raw_where(self, steps: dict[str, str]) -> str:
        if not steps:
            return "false"
        return f"step IN ({_listed(steps.values())}) AND (day IS NULL OR day >= DATE'{self._first_raw_day(max(steps))}')"

    def _hourly_where(self, steps: dict[str, str]) -> str:
        newest = {}
        for name in steps.values():
            for folder, is_dir, _ in self.fs.list(f"{self.ws.path('hourly')}/step={name}"):
                if is_dir and folder.startswith("day="):
                    newest[folder[4:]] = f"{name}/{folder[4:]}"
        return f"concat(step, '/', day) IN ({_listed(newest.values())})" if newest else "false"

    def raw(self) -> DataFrame:
        return self._stored("raw", BRONZE_SCHEMA, self._raw_where(self.steps())).drop("step")

    def hourly(self) -> DataFrame:
        return self._stored("hourly", HOURLY_SCHEMA, self._hourly_where(self.steps())).drop("step")

    def add(self, arrived: DataFrame, date: str) -> None:
        """Take in the readings that arrived on a date (YYYY-MM-DD), later than those before; a date done is skipped."""
        steps = self.steps()
        if date in steps:
            return
        if steps and date < max(steps):
            raise ValueError(f"{date} comes before {max(steps)}, which is done")
        name, first_raw = f"{date}-{uuid.uuid4().hex[:8]}", self._first_raw_day(date)
        self._written.add(name)
        self._write(arrived.select(*BRONZE_COLUMNS, utc_day("timestamp").alias("day")), "raw", name)
        leaving = self._stored("raw", BRONZE_SCHEMA, f"day < DATE'{first_raw}' AND (step = '{name}' OR {self._raw_where(steps)})")
        moved = leaving.groupBy("day", "device_id", utc_hour("timestamp").alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("temp_sum"), F.count("temp").alias("temp_count"))
        # Days that late readings fall on may have totals already, which are written anew with the late ones.
        late = [day for day in self._days("raw", name) if day < first_raw]
        earlier = self._stored("hourly", HOURLY_SCHEMA, self._hourly_where(steps)).where(F.col("day").cast("string").isin(late))
        totals = moved.unionByName(earlier.drop("step")).groupBy("day", "device_id", "hour").agg(
            *[F.sum(c).alias(c) for c in ("readings", "temp_sum", "temp_count")])
        self._write(totals, "hourly", name)
        self._remove_old(first_raw)

    def _write(self, df: DataFrame, table: str, name: str) -> None:
        # Few files per day; adaptive execution splits the largest days over tasks.
        df.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.ws.path(table)}/step={name}")

    def _days(self, table: str, name: str) -> list[str]:
        """The reading days of one step, from its folder names; readings without a time are on none."""
        found = [folder[4:] for folder, _, _ in self.fs.list(f"{self.ws.path(table)}/step={name}") if folder.startswith("day=")]
        return [day for day in found if day[0] != "_"]

    def _remove_old(self, first_raw: str) -> None:
        """Delete the raw files of days now kept as totals, as far as this object wrote them; none of them is read any more."""
        for name in self._written:
            for day in self._days("raw", name):
                if day < first_raw:
                    self.fs.delete(f"{self.ws.path('raw')}/step={name}/day={day}")

    def bind(self) -> None:
        """Point the two catalog names at the present state."""
        steps = self.steps()
        for table, schema, where in (("raw", BRONZE_SCHEMA, self._raw_where(steps)), ("hourly", HOURLY_SCHEMA, self._hourly_where(steps))):
            columns = ", ".join(f"`{f.name}`" for f in schema.fields)
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
            stored = any(self._days(table, name) for name in steps.values())
            query = f"SELECT {columns} FROM parquet.`{self.ws.path(table)}` WHERE {where}" if stored else f"SELECT {empty} WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.ws.database}`.`{self.ws.name(table)}` AS {query}")

    def per_day(self) -> DataFrame:
        """Per reading day, the rows in each table, the readings they stand for and their mean temperature."""
        none = F.lit(0).cast("bigint")
        one = F.lit(1).cast("bigint")
        rows = self.raw().select("day", one.alias("raw"), none.alias("hourly"), one.alias("readings"),
                                 F.col("temp").alias("temp_sum"), F.when(F.col("temp").isNotNull(), one).otherwise(none).alias("temp_count"))
        totals = self.hourly().select("day", none.alias("raw"), one.alias("hourly"), "readings", "temp_sum", "temp_count")
        return rows.unionByName(totals).groupBy("day").agg(
            F.sum("raw").alias("raw_rows"), F.sum("hourly").alias("hourly_rows"), F.sum("readings").alias("readings"),
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("temp_avg"))


def _listed(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def age_out_readings(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The archive taken in by arrival date, as a daily job would; returns what is kept of each reading day."""
    archive = readings(spark, data_dir)
    aged = AgedReadings(ws or Workspace(spark, "aged"))
    for date in sorted(str(row[0]) for row in archive.select(utc_day("arrived_at")).distinct().collect()):  # calendar days
        after = dt.date.fromisoformat(date) + dt.timedelta(days=1)
        on_date = (F.col("arrived_at") >= utc_instant(date)) & (F.col("arrived_at") < utc_instant(after.isoformat()))
        aged.add(archive.where(on_date), date)
    aged.bind()
    return aged.per_day()


# Reference SQL (DuckDB, session time zone UTC) for tests. A day is kept as totals if it is over two
# weeks before the last arrival date.
AGED_DAYS_SQL = """
WITH r AS (SELECT *, CAST(timestamp AS DATE) AS day,
             coalesce(CAST(timestamp AS DATE) < (SELECT max(CAST(arrived_at AS DATE)) - 14 FROM device_readings), false) AS old
           FROM device_readings)
SELECT day, count(*) FILTER (NOT old) AS raw_rows,
  count(DISTINCT (device_id, date_trunc('hour', timestamp))) FILTER (old) AS hourly_rows,
  count(*) AS readings, avg(temp) AS temp_avg
FROM r GROUP BY day"""
