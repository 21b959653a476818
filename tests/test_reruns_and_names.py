"""Names, stored versions, deliveries and reruns keep every row."""

import json
from collections import Counter

from pyspark.sql import functions as F

from telemetra.functions.columns import country_code, valid_ip
from telemetra.plans import estimates, ingest, table_jobs
from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from telemetra.session import Workspace
from telemetra.sources import catalog
from telemetra.sources.versioned import VersionedTable
from telemetra.streaming import jobs


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_name_follows_updates_and_deletes(spark, small_dir):
    ws = Workspace(spark, "names")
    table = table_jobs.seed_bronze(spark, small_dir, ws)
    for change in (lambda: table_jobs.apply_type_updates(table),
                   lambda: table.delete_keys(spark.createDataFrame([(7,), (3,), (None,)], "key long"), "device_id"),
                   lambda: table.restore(0)):
        change()
        name = catalog.bind(spark, table, ws.name("bronze"), ws.database)
        assert name.startswith(ws.database)
        assert bag(spark.table(name)) == bag(table.read())


def test_cloned_version_is_frozen(spark):
    ws = Workspace(spark, "frozen")
    row = [None] * len(BRONZE_COLUMNS)
    spark.createDataFrame([row], BRONZE_SCHEMA).write.parquet(ws.path("source"))
    table = VersionedTable(spark, ws.path("table"))
    table.clone_files([ws.path("source")], BRONZE_SCHEMA)
    spark.createDataFrame([row], BRONZE_SCHEMA).write.mode("append").parquet(ws.path("source"))
    assert table.read(0).count() == 1


def test_split_batches_and_second_streams_keep_rows(spark):
    ws = Workspace(spark, "deliveries")
    schema = "batch_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA)
    queue = spark.createDataFrame([[1, i] + [None] * (len(BRONZE_COLUMNS) - 1) for i in (10, 11)], schema)
    for i in (10, 11):  # one batch in two files
        queue.where(F.col("device_id") == i).coalesce(1).write.mode("append").parquet(ws.path("queue"))
    table = ws.table("bronze")
    table.create(spark.createDataFrame([], BRONZE_SCHEMA))
    for _ in range(2):
        jobs.apply_insert_batches(spark, ws.path("queue"), queue.schema, table, ws.path("first"))
        assert sorted(r.device_id for r in table.read().collect()) == [10, 11]

    spark.createDataFrame([(json.dumps({"device_id": 1}),)], "value string").write.text(ws.path("landing_a"))
    spark.createDataFrame([(json.dumps({"device_id": 2}),)], "value string").write.text(ws.path("landing_b"))
    for source in ("a", "b", "a"):
        bronze = jobs.landing_to_bronze(spark, ws.path(f"landing_{source}"), ws.path("streamed"), ws.path(f"ck_{source}"))
    assert sorted(r.device_id for r in bronze.read().collect()) == [1, 2]


def test_gold_update_reruns(spark, small_dir):
    ws = Workspace(spark, "gold_reruns")
    state, lines = ws.table("state"), ingest.landing_lines(spark, small_dir)
    folded = [len(ingest.update_gold_by_day(spark, lines, state, ws.root)) for _ in range(4)]
    assert folded[0] > 0 and folded[1:] == [0, 0, 0]


def test_sample_does_not_depend_on_splits(spark, small_dir):
    first = bag(estimates.stratified_sample_readings(spark, small_dir))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert bag(estimates.stratified_sample_readings(spark, small_dir)) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_addresses_and_white_space(spark):
    good = ["::FFFF:1.2.3.4", "2001:db8::5:192.0.2.1", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:1.2.3.4",
            "fe80::1:2", "10.0.0.1", "1::3:4:5:6:7:8"]
    bad = ["10.0.0.1\n", "1.2.3", "01.2.3.4", ":::", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "g::1", "1:2:3:4:5:6:7:1.2.3.4", ""]
    df = spark.createDataFrame([(x,) for x in good + bad], "ip string")
    assert [r.ok for r in df.select(valid_ip("ip").alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)
    assert spark.createDataFrame([("\tusa \n",)], "cca3 string").select(country_code("cca3")).first()[0] == "USA"
