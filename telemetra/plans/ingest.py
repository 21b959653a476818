"""Loading landing JSON into bronze, and the layers built on it.

Jobs here take the folder of input tables (``data_dir``) and keep what they
store in a fresh run folder under the session's shared checkpoint folder.
Landing lines come from the ``reading_lines`` table (landing_path, line_no,
payload); :func:`read_landing_tree` reads the same lines as JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from telemetra.functions.columns import in_span, utc_day
from telemetra.functions.json_checks import field_kinds, refusal_reason
from telemetra.functions.json_kinds import dated, single_object
from telemetra.plans import layers
from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_KEYS
from telemetra.session import Workspace, unique_name
from telemetra.sources import catalog
from telemetra.sources.fs import HadoopFS
from telemetra.sources.landing import day_of, lines_of_day, parse_json_column, read_json_lines
from telemetra.sources.runlog import timed_run
from telemetra.sources.tables import bronze_rows, read_table
from telemetra.sources.versioned import VersionedTable, natural_key


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def parsed_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The readings of one landing day folder, parsed with the bronze schema."""
    return parse_json_column(lines_of_day(landing_lines(spark, data_dir), day))


def read_landing_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON-lines file under a landing root, all day folders, parsed with
    the declared bronze schema; an empty tree is an error, not 0 rows."""
    return read_json_lines(spark, root, BRONZE_SCHEMA, recursive=True).select(BRONZE_COLUMNS)


# ----- first loads -------------------------------------------------------
def bronze_initial_load(spark: SparkSession, data_dir: str, day: str = "day03", ws: Workspace | None = None) -> DataFrame:
    """One landing day folder into a fresh bronze table (version 0), registered."""
    ws = ws or Workspace(spark, "bronze_initial_load")
    with timed_run(spark, ws.run_log, "LDI01", "First load of raw readings into the bronze table"):
        layers.load_bronze(spark, parsed_day(spark, data_dir, day), ws.path("bronze"),
                           ws.name("bronze"), ws.database)
    return catalog.read_name(spark, f"{ws.database}.{ws.name('bronze')}")


def medallion_ingest(spark: SparkSession, data_dir: str, day: str = "day03", ws: Workspace | None = None) -> DataFrame:
    """One landing day folder to bronze, silver and gold; returns gold by name."""
    ws = ws or Workspace(spark, "medallion")
    return layers.run_medallion(spark, parsed_day(spark, data_dir, day), ws.root,
                                ws.database, ws.run_log, prefix=ws.prefix)


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's bronze columns to the typed eight-column silver table."""
    ws = Workspace(spark, "silver")
    bronze = layers.load_bronze(spark, bronze_rows(spark, data_dir), ws.path("bronze"),
                                ws.name("bronze"), ws.database)
    silver = layers.build_silver(spark, bronze, ws.path("silver"), ws.name("silver"), ws.database)
    return silver.read()


def gold_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold over the whole archive: silver stored first, gold from stored silver."""
    ws = Workspace(spark, "gold")
    silver = layers.store_layer(spark, layers.to_silver(bronze_rows(spark, data_dir)),
                                ws.path("silver"), ws.name("silver"), ws.database)
    layers.build_gold(spark, silver, ws.path("gold"), ws.name("gold"), ws.database)
    gold = catalog.read_name(spark, f"{ws.database}.{ws.name('gold')}")
    return layers.sort_nulls_first(gold, GOLD_KEYS)


# ----- day-by-day loads ----------------------------------------------------
def append_day_folders(spark: SparkSession, lines: DataFrame, table: VersionedTable) -> list[int]:
    """Append each landing day folder as one version, in ascending day order.

    Folders already committed (recorded with their commit) are skipped, so a
    rerun after a stop continues with the first folder not committed."""
    parsed = parse_json_column(lines.withColumn("__day", day_of(F.col("landing_path"))),
                               keep=["__day"])
    return table.append_batches(parsed, "__day", operation="append_day")


def ingest_days(spark: SparkSession, data_dir: str, ws: Workspace) -> VersionedTable:
    table = ws.table("bronze")
    if not table.exists():
        table.create(spark.createDataFrame([], BRONZE_SCHEMA), operation="create")
    append_day_folders(spark, landing_lines(spark, data_dir), table)
    catalog.bind(spark, table, ws.name("bronze"), ws.database)
    return table


def incremental_day_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "incremental")
    return ingest_days(spark, data_dir, ws).read()


def compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day bronze compacted into one new version of fewer files."""
    ws = Workspace(spark, "compact")
    table = ingest_days(spark, data_dir, ws)
    table.compact()
    return table.read()


# ----- landing line quality --------------------------------------------------
def classify_lines(lines: DataFrame) -> DataFrame:
    """Each landing line with its refusal reason (NULL when good) and its
    readings parsed with the bronze schema."""
    parsed = F.from_json(F.col("payload"), BRONZE_SCHEMA, {"mode": "PERMISSIVE"})
    staged = lines.withColumns({"__r": parsed, "__o": single_object(F.col("payload"))}).withColumns({
        "__k": field_kinds(F.col("__o")),
        "__r": F.col("__r").withField("timestamp", F.when(dated(F.col("__o"), "timestamp"), F.col("__r.timestamp")))})
    reason = refusal_reason(F.col("payload"), F.col("__o"), F.col("__k"), F.col("__r"))
    return staged.withColumn("reason", reason).drop("__o", "__k")


def quarantine(spark: SparkSession, lines: DataFrame, ws: Workspace) -> tuple[VersionedTable, VersionedTable]:
    """Good lines to bronze, bad lines with their reason to a quarantine table.

    Lines are checked and parsed once and stored; both tables are written from that."""
    text = F.when(F.col("reason").isNotNull(), F.col("payload"))
    checked = f"{ws.root}/{unique_name('checked_lines')}"
    classify_lines(lines).withColumn("payload", text).write.parquet(checked)
    classified = spark.read.parquet(checked)
    good = classified.where(F.col("reason").isNull()).select(
        [F.col("__r").getField(c).alias(c) for c in BRONZE_COLUMNS]
    )
    bad = classified.where(F.col("reason").isNotNull()).select(
        "landing_path", "line_no", "reason", "payload"
    )
    q = layers.store_layer(spark, bad, ws.path("quarantine"), ws.name("quarantine"), ws.database)
    b = layers.store_layer(spark, good, ws.path("bronze"), ws.name("bronze"), ws.database)
    HadoopFS(spark, checked).delete(checked)
    return b, q


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "quarantine")
    _, q = quarantine(spark, landing_lines(spark, data_dir), ws)
    return q.read()


def landing_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines by refusal reason, and lines repeating the one before."""
    lines = landing_lines(spark, data_dir)
    # The line before is found by a join on the unique (file, line number)
    # key, so a very large file is spread over many tasks.
    prev = lines.select(F.col("landing_path").alias("__p"), (F.col("line_no") + 1).alias("__n"),
                        F.col("payload").alias("__prev"))
    c = classify_lines(lines).join(
        prev, (F.col("landing_path") == F.col("__p")) & (F.col("line_no") == F.col("__n")), "left")
    c = c.withColumn("repeat", (F.col("reason").isNull() | (F.col("reason") != "empty"))
                     & (F.col("__prev") == F.col("payload")))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    r = F.col("reason")
    return c.groupBy("landing_path").agg(
        F.count(F.lit(1)).alias("lines"),
        n(r.isNull()).alias("good_lines"),
        n(r == "empty").alias("empty_lines"),
        n(r == "not_json").alias("broken_lines"),
        n(r == "bad_type").alias("bad_type_lines"),
        n(r.isin("no_device_id", "no_timestamp")).alias("no_key_lines"),
        n(F.col("repeat")).alias("repeated_lines"),
    )


def delay_quantiles(delays: DataFrame, key: str, shares: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of the column ``delay`` (microseconds) per key, in seconds.

    Delays are first counted per whole second. Only the seconds that hold a
    wanted position are then looked at again, so no task sorts a whole key."""
    known = delays.where("delay IS NOT NULL").withColumn("second", F.floor(F.col("delay") / 1_000_000))
    so_far = Window.partitionBy(key).orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    per_second = known.groupBy(key, "second").agg(F.count("*").alias("n")).select(
        key, "second", "n", (F.sum("n").over(so_far) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total"))
    places = {name: F.lit(share) * (F.col("total") - 1) for name, share in shares.items()}
    holds = F.lit(False)
    for place in places.values():
        for at in (F.floor(place), F.ceil(place)):
            holds |= (F.col("before") <= at) & (at < F.col("before") + F.col("n"))
    wanted = per_second.where(holds).drop("n")
    inside = Window.partitionBy(key, "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = known.join(wanted, [key, "second"]).groupBy(key, "second", "before", "total", "delay").agg(
        F.count("*").alias("n")).withColumn("upto", F.col("before") + F.sum("n").over(inside))
    picks = []
    for name, place in places.items():
        low = F.min(F.when(F.col("upto") > F.floor(place), F.col("delay")))
        high = F.min(F.when(F.col("upto") > F.ceil(place), F.col("delay")))
        part = F.first(place - F.floor(place))
        picks.append(((low + (high - low) * part) / 1_000_000).alias(name))
    return values.groupBy(key).agg(*picks)


def landing_day_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day folder, how long after being taken its readings became available.

    A reading is available once its file is complete. Readings without a time
    in the expected span, or from a file of unknown arrival, have no delay."""
    ws = Workspace(spark, "landing_lag")
    files = read_table(spark, data_dir, "landing_files")
    taken = parse_json_column(landing_lines(spark, data_dir), schema=T.StructType([BRONZE_SCHEMA["timestamp"]]),
                              keep=["landing_path"])
    delay = F.when(in_span("timestamp"), F.unix_micros("landed_at") - F.unix_micros("timestamp"))
    taken.join(files, "landing_path", "left").select(
        day_of(F.col("landing_path")).alias("landing_day"), delay.alias("delay")).write.parquet(ws.path("delays"))
    delays = spark.read.parquet(ws.path("delays"))
    counts = delays.groupBy("landing_day").agg(
        F.count("delay").alias("readings"), (F.count("*") - F.count("delay")).alias("no_delay"),
        (F.max("delay") / 1_000_000).alias("max_seconds"))
    arrival = files.groupBy(day_of(F.col("landing_path")).alias("landing_day")).agg(
        utc_day(F.min("landed_at")).alias("arrival_day"))
    quantiles = delay_quantiles(delays, "landing_day",
                                {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99})
    return counts.join(arrival, "landing_day", "left").join(quantiles, "landing_day", "left").select(
        "landing_day", "arrival_day", "readings", "no_delay", "median_seconds", "p95_seconds", "p99_seconds", "max_seconds")


def landing_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields outside the bronze schema, per landing file: how many
    lines carry each, and the longest value as serialized JSON text."""
    lines = landing_lines(spark, data_dir)
    fields = F.from_json(F.col("payload"), "map<string,variant>")
    objects = lines.where(single_object(F.col("payload")).isNotNull())
    exploded = objects.select("landing_path", "line_no", F.explode(fields).alias("field", "value"))
    extra = exploded.where(~F.col("field").isin(BRONZE_COLUMNS))
    return extra.groupBy("landing_path", "field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.length(F.to_json(F.col("value")))).cast("bigint").alias("max_chars"),
    )


# ----- incremental gold ------------------------------------------------------------
_STATE_SCHEMA = "cca3 string, temp_sum bigint, temp_n bigint, battery_sum bigint, battery_n bigint"


def day_deltas(lines: DataFrame) -> DataFrame:
    """Per (day folder, country): sums and counts of temperature and battery."""
    rows = parse_json_column(lines.withColumn("__day", day_of(F.col("landing_path"))), keep=["__day"])
    return rows.groupBy(F.col("__day").alias("day"), "cca3").agg(
        F.sum("temp").alias("d_ts"), F.count("temp").alias("d_tn"),
        F.sum("battery_level").alias("d_bs"), F.count("battery_level").alias("d_bn"))


def fold_into_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add one day's per-country sums and counts to the stored state. Only
    countries present in the delta change; the others are carried over."""
    j = state.join(delta, state["cca3"].eqNullSafe(delta["cca3"]), "full_outer")
    z = F.lit(0)
    return j.select(
        F.when(F.col("temp_n").isNull(), delta["cca3"]).otherwise(state["cca3"]).alias("cca3"),
        (F.coalesce("temp_sum", z) + F.coalesce("d_ts", z)).cast("bigint").alias("temp_sum"),
        (F.coalesce("temp_n", z) + F.coalesce("d_tn", z)).cast("bigint").alias("temp_n"),
        (F.coalesce("battery_sum", z) + F.coalesce("d_bs", z)).cast("bigint").alias("battery_sum"),
        (F.coalesce("battery_n", z) + F.coalesce("d_bn", z)).cast("bigint").alias("battery_n"),
    )


def gold_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "cca3",
        (F.col("temp_sum") / F.when(F.col("temp_n") > 0, F.col("temp_n"))).alias("temp_avg"),
        (F.col("battery_sum") / F.when(F.col("battery_n") > 0, F.col("battery_n"))).alias("battery_level_avg"),
    )


def update_gold_by_day(spark: SparkSession, lines: DataFrame, state: VersionedTable,
                       work_dir: str) -> list[int]:
    """Fold each landing day folder, in ascending order, into the gold state;
    one version per folder, and a folder already folded in is skipped.

    The per-(day, country) sums of all pending folders come from one pass
    over the lines and are stored (a few rows per day); each fold then
    touches only that small table and the state."""
    if not state.exists():
        state.create(spark.createDataFrame([], _STATE_SCHEMA), operation="create")
    done = state.committed_params("day")
    pending = lines.where(~day_of(F.col("landing_path")).isin(list(done))) if done else lines
    deltas_path = f"{work_dir}/{unique_name('day_deltas')}"
    day_deltas(pending).write.parquet(deltas_path)
    deltas = spark.read.parquet(deltas_path)
    # The day folder names: one short list.
    days = sorted((r[0] for r in deltas.select("day").distinct().collect()), key=natural_key)
    versions = []
    for day in days:
        delta = deltas.where(F.col("day") == day).drop("day")
        # The state holds one row per country: one output file is enough.
        versions.append(state.overwrite(fold_into_state(state.read(), delta).coalesce(1), operation="fold_day",
                                        params={"day": day}))
    return versions


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country gold kept current as landing day folders append."""
    ws = Workspace(spark, "gold_incremental")
    state = ws.table("gold_state")
    lines = landing_lines(spark, data_dir)
    update_gold_by_day(spark, lines, state, ws.root)
    update_gold_by_day(spark, lines, state, ws.root)  # a rerun folds nothing in
    return layers.sort_nulls_first(gold_from_state(state.read()), GOLD_KEYS)


def json_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line, all day folders, parsed with the bronze schema."""
    return parse_json_column(landing_lines(spark, data_dir))


# ----- reference SQL (DuckDB) for tests ---------------------------------------------
SILVER_SQL = """
SELECT CAST(device_id AS INTEGER) AS id, device_type, cca3, cn, CAST(temp AS INTEGER) AS temp,
       CAST(battery_level AS INTEGER) AS battery_level, CAST(c02_level AS INTEGER) AS c02_level, timestamp
FROM device_readings"""

GOLD_SQL = """
SELECT cca3, avg(temp) AS temp_avg, avg(battery_level) AS battery_level_avg
FROM device_readings GROUP BY cca3 ORDER BY cca3 NULLS FIRST"""

# Gold straight from landing lines, with the JSON rules in DuckDB's own JSON
# functions: one JSON object per line, integers only in integer fields,
# strings only in text fields.
_GOLD_FROM_LINES = """
WITH p AS (SELECT landing_path, payload FROM reading_lines WHERE trim(payload) <> '' {where}),
o AS (SELECT CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM p)
SELECT CASE WHEN json_type(j, '$.cca3') = 'VARCHAR' THEN j->>'$.cca3' END AS cca3,
  avg(CASE WHEN json_type(j, '$.temp') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.temp' AS BIGINT) END) AS temp_avg,
  avg(CASE WHEN json_type(j, '$.battery_level') IN ('BIGINT', 'UBIGINT')
      THEN CAST(j->>'$.battery_level' AS BIGINT) END) AS battery_level_avg
FROM o GROUP BY 1 ORDER BY 1 NULLS FIRST"""

GOLD_FROM_LANDING_SQL = _GOLD_FROM_LINES.format(where="")
GOLD_FROM_DAY03_SQL = _GOLD_FROM_LINES.format(where="AND landing_path LIKE 'landing/day03/%'")
