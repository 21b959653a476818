"""Bulk insert, update, delete, restore and history jobs on the bronze table.

Each job seeds version 0 of a bronze table from the reading archive's ten
bronze columns (every row, repeats kept), applies its change, appends one row
to the run log, and returns the resulting table. Given a workspace with a fixed
folder and prefix, a job replaces the table of its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.columns import row_digest
from telemetra.operators import changes
from telemetra.operators.row_changes import row_changes
from telemetra.plans import layers
from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, TYPE_SHORT_NAMES
from telemetra.session import Workspace
from telemetra.sources import catalog
from telemetra.sources.landing import parse_json_column
from telemetra.sources.runlog import timed_run
from telemetra.sources.tables import bronze_rows, read_table, readings
from telemetra.sources.versioned import SchemaMismatch, VersionedTable


def seed_bronze(spark: SparkSession, data_dir: str, ws: Workspace) -> VersionedTable:
    """Version 0: the archive's ten bronze columns, stored and registered by name.

    It takes the place of the table that an earlier run left there."""
    return layers.store_layer(spark, bronze_rows(spark, data_dir), ws.path("bronze"), ws.name("bronze"), ws.database)


def queued_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_inserts")


def delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delete_requests")


def _rebind(spark: SparkSession, ws: Workspace, table: VersionedTable) -> DataFrame:
    catalog.bind(spark, table, ws.name("bronze"), ws.database)
    return table.read()


# ----- plain writes and reads -----------------------------------------------------
def stored_bronze_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive written as version 0 of a table, then read back by path."""
    ws = Workspace(spark, "write_read")
    return VersionedTable(spark, seed_bronze(spark, data_dir, ws).root).read()


def stored_bronze_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive written as a table, bound to a name and read by that name."""
    ws = Workspace(spark, "write_read_name")
    seed_bronze(spark, data_dir, ws)
    return spark.sql(f"SELECT * FROM `{ws.database}`.`{ws.name('bronze')}`")


# ----- inserts -------------------------------------------------------------
def bulk_insert_statements(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Each queued batch appended by column name as its own version, in batch
    order; NULL timestamps get the insert time."""
    ws = ws or Workspace(spark, "insert_statements")
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "APS01", "Bulk append of readings, one statement per batch"):
        table.append_batches(changes.stamp_missing(queued_inserts(spark, data_dir)), "batch_id")
    return _rebind(spark, ws, table)


def bulk_insert_rewrite(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """All queued rows unioned by position onto the table, written once."""
    ws = ws or Workspace(spark, "insert_rewrite")
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "APF01", "Bulk append of readings as one rewrite"):
        q = queued_inserts(spark, data_dir)
        rows = changes.stamp_missing(q.select(q.columns[1:]))
        changes.insert_union_rewrite(table, rows)
    return _rebind(spark, ws, table)


def bronze_add_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing readings appended with their firmware version, a column the table did not have.

    Earlier rows have no firmware, and the version before reads with its own ten columns."""
    ws = Workspace(spark, "firmware")
    table = seed_bronze(spark, data_dir, ws)
    rows = parse_json_column(read_table(spark, data_dir, "reading_lines"),
                             schema=T.StructType(BRONZE_SCHEMA.fields + [T.StructField("fw", T.StringType())]))
    table.append(rows, new_columns=("fw",))
    return _rebind(spark, ws, table)


def insert_refused(table: VersionedTable, rows: DataFrame) -> bool:
    """Try a by-name insert; True when it was refused for mismatched columns
    (and nothing was written)."""
    before = table.latest()
    try:
        changes.insert_rows(table, rows)
    except SchemaMismatch:
        if table.latest() != before:
            raise RuntimeError("a refused insert left a new version") from None
        return True
    return False


# ----- updates ---------------------------------------------------------------
def apply_type_updates(table: VersionedTable, mapping: dict = TYPE_SHORT_NAMES) -> list[int]:
    """One UPDATE per long name, in order: exact matches get the short name.
    The statements do not interact, so their changed rows are found in one
    pass and each statement still commits its own version."""
    return changes.update_equal_steps(table, "device_type", list(mapping.items()))


def type_update_statements(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace(spark, "type_updates")
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "TYS01", "Shorten device type names with update statements"):
        apply_type_updates(table)
    return _rebind(spark, ws, table)


def type_recode_rewrite(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace(spark, "type_recode")
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "TYF01", "Shorten device type names in one rewrite"):
        changes.recode_rewrite(table, "device_type", TYPE_SHORT_NAMES)
    return _rebind(spark, ws, table)


# ----- deletes -----------------------------------------------------------------
def run_delete_statements(spark: SparkSession, data_dir: str, ws: Workspace) -> VersionedTable:
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "RMS01", "Remove readings of listed devices, one statement per device"):
        changes.delete_keys(table, delete_requests(spark, data_dir), "device_id", "device_id")
    catalog.bind(spark, table, ws.name("bronze"), ws.database)
    return table


def delete_statements(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace(spark, "delete_statements")
    return run_delete_statements(spark, data_dir, ws).read()


def delete_filter_rewrite(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace(spark, "delete_rewrite")
    table = seed_bronze(spark, data_dir, ws)
    with timed_run(spark, ws.run_log, "RMF01", "Remove readings of listed devices in one rewrite"):
        changes.exclude_rewrite(table, "device_id", delete_requests(spark, data_dir), "device_id")
    return _rebind(spark, ws, table)


# ----- time travel -----------------------------------------------------------------
def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and a sum of row hashes: equal for tables with the same rows in any order."""
    row = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(
        F.count("*").alias("n"), F.sum("h").alias("h")).first()
    return row["n"], int(row["h"] or 0)


def restore_first_version(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Recode (version 1), read version 0, restore it as version 2."""
    ws = ws or Workspace(spark, "restore")
    table = seed_bronze(spark, data_dir, ws)
    changes.recode_rewrite(table, "device_type", TYPE_SHORT_NAMES)
    catalog.bind(spark, table, ws.name("bronze"), ws.database)
    first = fingerprint(table.read(0))  # all of version 0, while version 1 is current
    with timed_run(spark, ws.run_log, "RST01", "Restore the readings table to its first version"):
        table.restore(0)
    if fingerprint(table.read()) != first:
        raise AssertionError("the restored table differs from its first version")
    catalog.bind(spark, table, ws.name("bronze"), ws.database)
    return catalog.read_name(spark, f"{ws.database}.{ws.name('bronze')}")


def read_table_version(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Version 2 after the four type updates; reading changes nothing."""
    ws = Workspace(spark, "read_version")
    table = seed_bronze(spark, data_dir, ws)
    apply_type_updates(table)
    return table.read(version)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions 0-5: the load, four updates and a restore to version 0."""
    ws = Workspace(spark, "history")
    table = seed_bronze(spark, data_dir, ws)
    apply_type_updates(table)
    table.restore(0)
    return table.history()


def version_changes(table: VersionedTable) -> DataFrame:
    """Per version: operation, rows, and rows added and removed against the
    version before (as bags; version 0 adds all its rows). Only rows that a version
    deleted, wrote or brought back are compared."""
    from functools import reduce

    from pyspark.sql import DataFrame as _DF

    frames = []
    zero = F.lit(0).cast("bigint")
    for v in table.versions():
        # Row count and moved rows as one union and one aggregation.
        parts = table.read(v).select(F.lit(1).cast("bigint").alias("r"),
                                     (F.lit(1) if v == 0 else F.lit(0)).cast("bigint").alias("a"),
                                     zero.alias("m"))
        if v > 0:
            d = changes.net_diff(row_changes(table, v - 1, v))
            parts = parts.unionByName(d.select(
                zero.alias("r"),
                F.when(F.col("change") == "added", F.col("copies")).otherwise(0).cast("bigint").alias("a"),
                F.when(F.col("change") == "removed", F.col("copies")).otherwise(0).cast("bigint").alias("m")))
        frames.append(parts.agg(
            F.lit(v).cast("bigint").alias("version"), F.lit(table.record(v)["operation"]).alias("operation"),
            F.coalesce(F.sum("r"), zero).alias("rows"), F.coalesce(F.sum("a"), zero).alias("rows_added"),
            F.coalesce(F.sum("m"), zero).alias("rows_removed")))
    return reduce(_DF.unionAll, frames)


def version_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load, four type updates and a restore, audited version by version."""
    ws = Workspace(spark, "history_audit")
    table = seed_bronze(spark, data_dir, ws)
    apply_type_updates(table)
    table.restore(0)
    return version_changes(table)


def table_purge_reload(spark: SparkSession, data_dir: str, times: int = 2) -> DataFrame:
    """Purge the table (name, data and history) and reload it as version 0."""
    ws = Workspace(spark, "purge_reload")
    table = seed_bronze(spark, data_dir, ws)
    apply_type_updates(table)
    for _ in range(times):
        catalog.drop(spark, f"{ws.database}.{ws.name('bronze')}", table, purge=True)
        table = seed_bronze(spark, data_dir, ws)
    return catalog.read_name(spark, f"{ws.database}.{ws.name('bronze')}")


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert queued rows keyed by (device_id, timestamp); rejected rows are
    stored next to the table."""
    ws = Workspace(spark, "merge")
    table = seed_bronze(spark, data_dir, ws)
    _, rejected = changes.merge_upsert(table, queued_inserts(spark, data_dir),
                                       ["device_id", "timestamp"], "batch_id")
    rejected.write.parquet(ws.path("merge_rejected"))
    return _rebind(spark, ws, table)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference between version 0 and the table after the delete statements."""
    ws = Workspace(spark, "version_diff")
    table = run_delete_statements(spark, data_dir, ws)
    return changes.net_diff(row_changes(table, 0, table.latest()))


def variant_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the statement form and the rewrite form of each change leave the same table.

    Tables are compared as bags of rows, each row by a 128-bit digest of its
    values. Times that a job stamped while it ran differ between any two runs
    and count as NULL."""
    from functools import reduce

    pairs = [("APS01", bulk_insert_statements, "APF01", bulk_insert_rewrite),
             ("TYS01", type_update_statements, "TYF01", type_recode_rewrite),
             ("RMS01", delete_statements, "RMF01", delete_filter_rewrite)]
    results = []
    for statement_job, by_statement, rewrite_job, by_rewrite in pairs:
        started = spark.sql("SELECT current_timestamp()").first()[0]
        tables = by_statement(spark, data_dir), by_rewrite(spark, data_dir)
        ended = spark.sql("SELECT current_timestamp()").first()[0]
        given = F.when(~F.col("timestamp").between(F.lit(started), F.lit(ended)), F.col("timestamp"))
        tagged = [t.select(*BRONZE_COLUMNS).withColumn("timestamp", given).withColumn("rewritten", F.lit(i))
                  for i, t in enumerate(tables)]
        copies = tagged[0].unionByName(tagged[1]).groupBy(*row_digest(BRONZE_COLUMNS)).agg(
            F.count(F.when(F.col("rewritten") == 0, 1)).alias("s"), F.count(F.when(F.col("rewritten") == 1, 1)).alias("r"))
        sums = {"statement_rows": F.col("s"), "rewrite_rows": F.col("r"),
                "only_statement": F.greatest(F.col("s") - F.col("r"), F.lit(0)),
                "only_rewrite": F.greatest(F.col("r") - F.col("s"), F.lit(0))}
        results.append(copies.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in sums.items()])
                       .select(F.lit(statement_job).alias("statement_job"), F.lit(rewrite_job).alias("rewrite_job"), *sums))
    return reduce(DataFrame.unionAll, results)


# ----- audits of the change inputs --------------------------------------------------
def gold_delta_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored cca3: rows and mean temperature before and after the deletes."""
    ws = Workspace(spark, "gold_delta")
    table = run_delete_statements(spark, data_dir, ws)
    before = table.read(0).groupBy("cca3").agg(
        F.count(F.lit(1)).alias("rows_before"), F.avg("temp").alias("temp_avg_before"))
    after = table.read().groupBy("cca3").agg(
        F.count(F.lit(1)).alias("rows_after"), F.avg("temp").alias("temp_avg_after"))
    joined = before.join(after, before["cca3"].eqNullSafe(after["cca3"]), "left")
    return joined.select(
        before["cca3"], "rows_before",
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
        "temp_avg_before", "temp_avg_after",
    )


def delete_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each delete request removed: the first request of a device (by
    requested_at, request_id) removes all its readings, later ones none."""
    from pyspark.sql.window import Window

    req = delete_requests(spark, data_dir)
    ids = req.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    counts = (readings(spark, data_dir).select("device_id")
              .join(ids, "device_id", "left_semi")
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("n")))
    first = F.row_number().over(Window.partitionBy("device_id").orderBy("requested_at", "request_id"))
    ranked = req.withColumn("__first", first == 1)
    out = ranked.join(counts, "device_id", "left")
    return out.select(
        "request_id", "device_id",
        F.when(F.col("__first") & F.col("device_id").isNotNull(), F.coalesce(F.col("n"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("rows_removed"),
    )


def insert_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queued batch: rows, distinct rows, rows to stamp, devices new to the archive."""
    q = queued_inserts(spark, data_dir)
    base = q.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("stamped_rows"),
    )
    distinct_rows = q.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    known = readings(spark, data_dir).select("device_id").where(F.col("device_id").isNotNull()).distinct()
    new = (q.select("batch_id", "device_id").where(F.col("device_id").isNotNull()).distinct()
           .join(known, "device_id", "left_anti")
           .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_devices")))
    out = base.join(distinct_rows, "batch_id", "left").join(new, "batch_id", "left")
    return out.select(
        "batch_id", F.col("rows").cast("bigint"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("stamped_rows").cast("bigint"),
        F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices"),
    )


# ----- reference SQL (DuckDB) for tests --------------------------------------------
_BRONZE = "device_id, device_type, ip, cca3, cn, temp, signal, battery_level, c02_level, timestamp"

TYPE_UPDATES_SQL = f"""
SELECT device_id,
  CASE device_type WHEN 'sensor-ipad' THEN 's-ip' WHEN 'sensor-igauge' THEN 's-ig'
                   WHEN 'sensor-istick' THEN 's-is' WHEN 'sensor-inest' THEN 's-in'
                   ELSE device_type END AS device_type,
  ip, cca3, cn, temp, signal, battery_level, c02_level, timestamp
FROM device_readings"""

TYPE_RECODE_SQL = f"""
SELECT device_id,
  CASE device_type WHEN 'sensor-ipad' THEN 's-ip' WHEN 'sensor-igauge' THEN 's-ig'
                   WHEN 'sensor-istick' THEN 's-is' WHEN 'sensor-inest' THEN 's-in' END AS device_type,
  ip, cca3, cn, temp, signal, battery_level, c02_level, timestamp
FROM device_readings"""

VERSION_TWO_AFTER_UPDATES_SQL = f"""
SELECT device_id,
  CASE device_type WHEN 'sensor-ipad' THEN 's-ip' WHEN 'sensor-igauge' THEN 's-ig' ELSE device_type END AS device_type,
  ip, cca3, cn, temp, signal, battery_level, c02_level, timestamp
FROM device_readings"""

BRONZE_SQL = f"SELECT {_BRONZE} FROM device_readings"

DELETE_STATEMENTS_SQL = f"""
SELECT {_BRONZE} FROM device_readings
WHERE device_id IS NULL OR device_id NOT IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)"""

DELETE_FILTER_REWRITE_SQL = f"""
SELECT {_BRONZE} FROM device_readings
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)"""

TABLE_HISTORY_SQL = """
SELECT v AS version, NULL AS operation, (SELECT count(*) FROM device_readings) AS rows FROM range(0, 6) t(v)"""

MERGE_NEW_READINGS_SQL = f"""
WITH src AS (
  SELECT {_BRONZE} FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, timestamp ORDER BY batch_id DESC,
      device_type DESC NULLS LAST, ip DESC NULLS LAST, cca3 DESC NULLS LAST, cn DESC NULLS LAST,
      temp DESC NULLS LAST, signal DESC NULLS LAST, battery_level DESC NULLS LAST,
      c02_level DESC NULLS LAST) AS rn
    FROM reading_inserts WHERE device_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1)
SELECT {_BRONZE} FROM device_readings t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.device_id = t.device_id AND s.timestamp = t.timestamp)
UNION ALL SELECT * FROM src"""

GOLD_DELTA_AFTER_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT device_id FROM delete_requests WHERE device_id IS NOT NULL),
r AS (SELECT cca3, temp, device_id IS NOT NULL AND device_id IN (SELECT device_id FROM gone) AS removed
      FROM device_readings)
SELECT cca3, count(*) AS rows_before, count(*) FILTER (WHERE NOT removed) AS rows_after,
       avg(temp) AS temp_avg_before, avg(temp) FILTER (WHERE NOT removed) AS temp_avg_after
FROM r GROUP BY cca3"""

DELETE_REQUEST_AUDIT_SQL = """
WITH c AS (SELECT device_id, count(*) AS n FROM device_readings WHERE device_id IS NOT NULL GROUP BY 1),
q AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY requested_at, request_id) AS rn FROM delete_requests)
SELECT q.request_id, q.device_id,
       CASE WHEN q.device_id IS NOT NULL AND q.rn = 1 THEN coalesce(c.n, 0) ELSE 0 END AS rows_removed
FROM q LEFT JOIN c ON q.device_id = c.device_id"""

INSERT_BATCH_AUDIT_SQL = """
WITH b AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS stamped_rows
           FROM reading_inserts GROUP BY 1),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reading_inserts) GROUP BY 1),
n AS (SELECT batch_id, count(*) AS new_devices FROM (
        SELECT DISTINCT batch_id, device_id FROM reading_inserts
        WHERE device_id IS NOT NULL AND device_id NOT IN
          (SELECT device_id FROM device_readings WHERE device_id IS NOT NULL)) GROUP BY 1)
SELECT b.batch_id, b.rows, coalesce(d.distinct_rows, 0) AS distinct_rows, b.stamped_rows,
       coalesce(n.new_devices, 0) AS new_devices
FROM b LEFT JOIN d USING (batch_id) LEFT JOIN n USING (batch_id)"""

VERSION_DIFF_SQL = f"""
SELECT {_BRONZE}, 'removed' AS change, count(*) AS copies FROM device_readings
WHERE device_id IN (SELECT device_id FROM delete_requests WHERE device_id IS NOT NULL)
GROUP BY ALL"""

# Inserted rows with a NULL timestamp get a clock value; tests compare the
# other columns.
BULK_INSERT_SQL = f"""
SELECT {_BRONZE} FROM device_readings
UNION ALL SELECT {_BRONZE} FROM reading_inserts"""
