"""Bronze, silver and gold tables that all landing days share, one folder per day.

A day can be loaded again at any time, for example after a corrected file: its
rows in the three tables are replaced, and other days' files stay as they are.
Days do not depend on each other, so several are loaded at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.plans import layers
from telemetra.plans.ingest import landing_lines
from telemetra.schemas import GOLD_KEYS, GOLD_MEASURES
from telemetra.session import Workspace
from telemetra.sources.generations import newest, replace_rows
from telemetra.sources.landing import day_of, lines_of_day, parse_json_column
from telemetra.sources.runlog import timed_run

LAYERS = ("bronze", "silver", "gold")
DAY = "landing_day"
#: Days loaded at the same time.
AT_ONCE = 4


def load_day(spark: SparkSession, lines: DataFrame, ws: Workspace, day: str) -> None:
    """Replace one day in the three tables, each read back before the next is built."""

    def replaced(df: DataFrame, layer: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(replace_rows(df, ws.path(f"{layer}/{day}")))

    with timed_run(spark, ws.run_log, "LDM01", f"Raw, typed and summary layers of {day}"):
        bronze = replaced(parse_json_column(lines_of_day(lines, day)).withColumn(DAY, F.lit(day)), "bronze")
        silver = replaced(layers.to_silver(bronze, keep=(DAY,)), "silver")
        replaced(layers.group_means(silver, [DAY, *GOLD_KEYS], GOLD_MEASURES).coalesce(1), "gold")


def layer(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """All days of a layer."""
    return spark.read.parquet(*newest(spark, ws.path(f"{name}/*")))


def bind_layers(spark: SparkSession, ws: Workspace) -> None:
    """Point the three catalog names at the newest load of every day."""
    for name in LAYERS:
        root = ws.path(name)
        days = ",".join(path.split(f"{root}/")[1] for path in newest(spark, f"{root}/*"))
        spark.sql(f"CREATE OR REPLACE VIEW `{ws.database}`.`{ws.name(name)}` AS SELECT * FROM parquet.`{root}/{{{days}}}`")


def load_days(spark: SparkSession, lines: DataFrame, ws: Workspace, days: list[str]) -> None:
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(lambda day: load_day(spark, lines, ws, day), days))
    bind_layers(spark, ws)


def medallion_backfill(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Every landing day folder to the shared tables; returns gold by name."""
    ws = ws or Workspace(spark, "backfill")
    lines = landing_lines(spark, data_dir)
    days = sorted(row[0] for row in lines.select(day_of(F.col("landing_path"))).distinct().collect())  # folder names
    load_days(spark, lines, ws, days)
    return layers.sort_nulls_first(spark.table(f"`{ws.database}`.`{ws.name('gold')}`"), [DAY, *GOLD_KEYS])


GOLD_BY_DAY_SQL = """
WITH p AS (SELECT regexp_extract(landing_path, 'landing/(day[0-9]+)/', 1) AS landing_day, payload
           FROM reading_lines WHERE trim(payload) <> ''),
o AS (SELECT landing_day, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM p)
SELECT landing_day, CASE WHEN json_type(j, '$.cca3') = 'VARCHAR' THEN j->>'$.cca3' END AS cca3,
  avg(CASE WHEN json_type(j, '$.temp') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.temp' AS BIGINT) END) AS temp_avg,
  avg(CASE WHEN json_type(j, '$.battery_level') IN ('BIGINT', 'UBIGINT')
      THEN CAST(j->>'$.battery_level' AS BIGINT) END) AS battery_level_avg
FROM o GROUP BY 1, 2"""
