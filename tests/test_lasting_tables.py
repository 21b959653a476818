"""Tables that outlive a run: replaced loads, followed changes, erased rows, added columns."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetra.operators import changes
from telemetra.operators.row_changes import net_rows, row_changes
from telemetra.plans import backfill, erasure, layers, schedule, table_jobs
from telemetra.plans.followed import FollowedLayers
from telemetra.plans.ingest import medallion_ingest
from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from telemetra.session import Workspace, new_run_dir
from telemetra.sources import generations, versioned
from telemetra.sources.fs import HadoopFS
from telemetra.sources.landing import parse_json_column
from telemetra.sources.runlog import read_log


def bag(df):
    return Counter(map(tuple, df.collect()))


def another_process(monkeypatch):
    """Forget what this process wrote, as a new one would not know it."""
    monkeypatch.setattr(versioned, "_MADE_HERE", set())
    monkeypatch.setattr(generations, "_WRITTEN_HERE", set())


def test_jobs_replace_their_tables_and_share_a_log(spark, small_dir, monkeypatch):
    root = new_run_dir(spark, "suite_test")
    first = {r.execution: r for r in schedule.job_suite_run(spark, small_dir, rounds=1, root=root).collect()}
    another_process(monkeypatch)
    second = {r.execution: r for r in schedule.job_suite_run(spark, small_dir, rounds=1, root=root).collect()}
    assert len(first) == len(schedule.JOBS) == 9
    for code, row in first.items():
        assert second[code][:3] == row[:3] and second[code].log_rows == row.log_rows + 1
    stored = spark.read.parquet(f"{small_dir}/run_log.parquet").count()
    assert read_log(spark, f"{root}/run_log").count() == stored + 18
    for code, _, name in schedule.JOBS:
        ws = schedule.job_workspace(spark, root, code)
        assert spark.table(f"{ws.database}.{ws.name(name)}").count() == second[code].table_rows


def test_a_failed_load_changes_nothing(spark):
    place = new_run_dir(spark, "failed_load")
    good = generations.fresh_table(spark, place)
    good.create(spark.range(3))
    failing = spark.range(3).select(F.when(F.col("id") < 9, F.raise_error(F.lit("no"))).cast("long").alias("id"))
    with pytest.raises(Exception):
        generations.fresh_table(spark, place).create(failing)
    assert generations.current_table(spark, place).root == good.root
    next_table = generations.fresh_table(spark, place)
    next_table.create(spark.range(5))
    generations.retire_others(next_table)
    assert generations.current_table(spark, place).read().count() == 5 and not good.fs.exists(good.root)


def test_followed_layers_equal_fresh_ones(spark, odd_dir):
    ws = Workspace(spark, "follow_test")
    bronze = table_jobs.seed_bronze(spark, odd_dir, ws)
    followed = FollowedLayers(bronze, ws.root)
    queued = changes.stamp_missing(table_jobs.queued_inserts(spark, odd_dir).drop("batch_id"))
    steps = [lambda: None, lambda: changes.insert_rows(bronze, queued), lambda: table_jobs.apply_type_updates(bronze),
             lambda: changes.delete_keys(bronze, table_jobs.delete_requests(spark, odd_dir), "device_id", "device_id"),
             lambda: changes.delete_where(bronze, F.col("cca3") == "ESP"), lambda: bronze.restore(1)]
    for step in steps:
        step()
        assert followed.follow() == (True, True) and followed.follow() == (False, False)
        fresh = layers.to_silver(bronze.read())
        assert bag(followed.silver()) == bag(fresh)
        expected = {r.cca3: r for r in layers.to_gold(fresh).collect()}
        got = followed.gold().collect()
        assert len(got) == len(expected)
        for r in got:
            assert r.temp_avg == pytest.approx(expected[r.cca3].temp_avg)
            assert r.battery_level_avg == pytest.approx(expected[r.cca3].battery_level_avg)


def test_silver_stores_no_removed_rows(spark):
    bronze = versioned.VersionedTable(spark, new_run_dir(spark, "followed_bronze"))
    rows = [(i, "sensor-ipad" if i % 2 else "other", f"10.0.0.{i % 3}") for i in range(30)] + [(None, None, None)]
    bronze.create(spark.createDataFrame([], BRONZE_SCHEMA).unionByName(
        spark.createDataFrame(rows, "device_id long, device_type string, ip string"), allowMissingColumns=True))
    for i in range(3):
        bronze.append(bronze.read(0).where(F.col("device_id") == i))
    followed = FollowedLayers(bronze, new_run_dir(spark, "followed_layers"))

    def stored_after(change):
        change()
        followed.follow()
        assert bag(followed.silver()) == bag(layers.to_silver(bronze.read()))
        files = spark.read.schema("id int").option("recursiveFileLookup", "true").parquet(f"{followed.typed.root}/data")
        return files.where("id IS NOT NULL").count()

    assert stored_after(lambda: None) == 33 and len(followed.typed.record()["parts"]) == 1
    changed = bronze.read().where("device_type = 'sensor-ipad'").count()
    assert stored_after(lambda: table_jobs.apply_type_updates(bronze)) == 33 + changed
    assert stored_after(lambda: changes.delete_keys(bronze, spark.range(9), "device_id", "id")) == 33 + changed
    stored_after(lambda: changes.update_equal(bronze, "ip", "10.0.0.1", {"temp": F.lit(7).cast("long")}))  # silver has no ip
    stored_after(lambda: bronze.restore(2))


def test_changes_are_read_from_changed_folders_only(spark):
    table = versioned.VersionedTable(spark, new_run_dir(spark, "changed"))
    table.create(spark.range(100).withColumn("kind", F.lit("a")))
    table.append(spark.createDataFrame([(1, "b"), (1, "b")], "id long, kind string"))
    added = row_changes(table, 0, 1)
    assert bag(added) == {(1, "b", 1): 2}
    assert len(added.inputFiles()) < len(table.read().inputFiles())
    table.delete_keys(spark.createDataFrame([(1,), (5,)], "key long"), "id")
    assert bag(row_changes(table, 1, 3)) == {(1, "a", -1): 1, (5, "a", -1): 1, (1, "b", -1): 2}
    assert row_changes(table, 3, 3).collect() == []


def test_net_rows_keep_copies(spark):
    signed = [(1, 1)] * 25_000 + [(1, -1)] * 2 + [(2, 1), (2, -1), (None, 1), (None, 1), (None, -1), (3, 1), (3, 1)]
    assert bag(net_rows(spark.createDataFrame(signed, "v int, change int"))) == {(1,): 24_998, (None,): 1, (3,): 2}


def test_a_day_is_replaced_alone(spark, small_dir, monkeypatch):
    ws = Workspace(spark, "days_test")
    gold = bag(backfill.medallion_backfill(spark, small_dir, ws))
    day03 = {r[1:]: n for r, n in gold.items() if r[0] == "day03"}
    assert day03 == bag(medallion_ingest(spark, small_dir))
    days = len({r[0] for r in gold})
    assert read_log(spark, ws.run_log).count() == days
    before = {name: set(generations.newest(spark, ws.path(f"{name}/*"))) for name in backfill.LAYERS}

    another_process(monkeypatch)
    line = spark.createDataFrame([("landing/day03/a.json", json.dumps({"cca3": "XYZ", "temp": 5}))], "landing_path string, payload string")
    backfill.load_days(spark, line, ws, ["day03"])
    for name in backfill.LAYERS:
        assert len(before[name] - set(generations.newest(spark, ws.path(f"{name}/*")))) == 1
    after = bag(spark.table(f"{ws.database}.{ws.name('gold')}"))
    assert after == {**{r: n for r, n in gold.items() if r[0] != "day03"}, ("day03", "XYZ", 5.0, None): 1}
    assert read_log(spark, ws.run_log).count() == days + 1


def test_no_stored_file_holds_an_erased_device(spark, odd_dir, monkeypatch):
    ws = Workspace(spark, "erase_test")
    bronze = table_jobs.seed_bronze(spark, odd_dir, ws)
    table_jobs.apply_type_updates(bronze)
    silver = layers.build_silver(spark, bronze, ws.path("silver"), ws.name("silver"), ws.database)
    requests = table_jobs.delete_requests(spark, odd_dir)
    asked = {r.device_id for r in requests.collect()} - {None}
    expected = Counter({r: n for r, n in bag(bronze.read()).items() if r[0] not in asked})
    erased = erasure.erase_everywhere(spark, ws, bronze, silver, requests)
    assert bag(erased[0].read()) == expected
    for name, column in (("bronze", "device_id"), ("silver", "id")):
        files = [f for f in HadoopFS(spark, ws.root).data_files(ws.path(name)) if f.endswith(".parquet")]
        assert files and not {r[0] for r in spark.read.parquet(*files).select(column).distinct().collect()} & asked
    again = erasure.erase_everywhere(spark, ws, *erased, requests)
    assert [t.root for t in again] == [t.root for t in erased]
    another_process(monkeypatch)
    with pytest.raises(PermissionError):
        erasure.erase(erased[0], "device_id", erased[0].read().select("device_id").where("device_id > 0").limit(1))


def test_a_column_is_added_from_one_version_on(spark, odd_dir):
    out = table_jobs.bronze_add_firmware(spark, odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/reading_lines.parquet")
    archive = spark.read.parquet(f"{odd_dir}/device_readings.parquet").select(BRONZE_COLUMNS)
    assert out.columns == [*BRONZE_COLUMNS, "fw"]
    assert bag(out.drop("fw")) == bag(archive) + bag(parse_json_column(lines))
    firmware = Counter()
    for (payload,) in lines.select("payload").collect():
        try:
            value = json.loads(payload).get("fw")
        except (ValueError, AttributeError):
            continue
        firmware[value] += isinstance(value, str)
    assert +firmware == Counter(r.fw for r in out.where("fw IS NOT NULL").collect())

    ws = Workspace(spark, "widen_test")
    table = table_jobs.seed_bronze(spark, odd_dir, ws)
    wide = archive.limit(2).withColumn("fw", F.lit("1.2"))
    with pytest.raises(versioned.SchemaMismatch):
        table.append(wide)
    assert table.append(wide, new_columns=("fw",)) == 1
    assert table.read(0).columns == BRONZE_COLUMNS
    name = table_jobs.catalog.bind(spark, table, ws.name("bronze"), ws.database)
    assert bag(spark.table(name)) == bag(table.read())


@pytest.mark.parametrize("payload, device", [
    ('{"device_id":1}', 1), (' {"device_id":1} ', 1), ('{"device_id":1}]x', None), ('{"device_id":3}],[1', None),
    ('{"device_id":3}}x', None), ('{"device_id":3},"b":1', None), ('{"device_id":3},null', None), ('[{"device_id":3}]', None)])
def test_a_line_is_exactly_one_object(spark, payload, device):
    rows = parse_json_column(spark.createDataFrame([(payload,)], "payload string")).collect()
    assert [r.device_id for r in rows] == [device]


def test_text_times_need_a_date(spark):
    lines = [json.dumps({"timestamp": t}) for t in ("12:30", "2026-05-01T12:30:00Z", 60)]
    rows = parse_json_column(spark.createDataFrame([(x,) for x in lines], "payload string")).select(F.unix_seconds("timestamp"))
    assert [r[0] for r in rows.collect()] == [None, 1777638600, 60]


def test_tuples_become_rows_of_a_table(spark):
    table = versioned.VersionedTable(spark, new_run_dir(spark, "literals"))
    table.create(spark.createDataFrame([(1, "a", 2.5)], "id long, name string, size double"))
    changes.insert_rows(table, changes.literal_rows(table, ["name", "id"], [("b", 2), (None, 3)]))
    assert bag(table.read()) == {(1, "a", 2.5): 1, (2, "b", None): 1, (3, None, None): 1}
