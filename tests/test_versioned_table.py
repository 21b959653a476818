"""Versioned tables: versions, row-level changes, time travel and their laws."""

import tempfile
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.functions.columns import recode, row_digest
from telemetra.operators import changes
from telemetra.operators.row_changes import row_changes
from telemetra.sources import catalog, versioned
from telemetra.sources.versioned import SchemaMismatch, VersionedTable, VersionNotFound

SCHEMA = "k bigint, v string"


def fresh(spark):
    return VersionedTable(spark, f"{tempfile.mkdtemp(prefix='vt-')}/t")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_are_kept_and_restore_is_a_new_version(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    changes.recode_rewrite(t, "v", {"a": "x"})
    assert rows(t.read()) == [(1, "x"), (2, None)]
    assert rows(t.read(0)) == [(1, "a"), (2, "b")]
    assert t.restore(0) == 2
    assert rows(t.read()) == rows(t.read(0))
    assert rows(t.read(1)) == [(1, "x"), (2, None)]
    with pytest.raises(VersionNotFound):
        t.read(7)


def test_statement_update_and_recode_differ_on_unmapped_and_null(spark):
    data = [(1, "sensor-ipad"), (2, "sensor-other"), (3, None), (4, "SENSOR-IPAD")]
    a, b = fresh(spark), fresh(spark)
    for t in (a, b):
        t.create(spark.createDataFrame(data, SCHEMA))
    changes.update_where(a, F.col("v") == "sensor-ipad", {"v": F.lit("s-ip")})
    changes.recode_rewrite(b, "v", {"sensor-ipad": "s-ip"})
    assert rows(a.read()) == [(1, "s-ip"), (2, "sensor-other"), (3, None), (4, "SENSOR-IPAD")]
    assert rows(b.read()) == [(1, "s-ip"), (2, None), (3, None), (4, None)]


def test_key_deletes_keep_null_keys_and_filter_rewrite_drops_them(spark):
    data = [(0, "a"), (1, "b"), (1, "b"), (None, "c"), (5, "d")]
    keys = spark.createDataFrame([(1,), (1,), (None,), (9,)], "k bigint")
    a, b = fresh(spark), fresh(spark)
    for t in (a, b):
        t.create(spark.createDataFrame(data, SCHEMA))
    versions = changes.delete_keys(a, keys, "k", "k")
    assert versions == [1, 2]  # one per distinct non-NULL key, even when nothing matches
    changes.exclude_rewrite(b, "k", keys, "k")
    assert rows(a.read()) == sorted([(0, "a"), (None, "c"), (5, "d")], key=repr)
    assert rows(b.read()) == [(0, "a"), (5, "d")]
    assert rows(a.read(0)) == rows(spark.createDataFrame(data, SCHEMA))


def test_rows_appended_after_a_delete_are_not_deleted(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "old"), (2, "x")], SCHEMA))
    changes.delete_keys(t, spark.createDataFrame([(1,)], "k bigint"), "k", "k")
    changes.insert_rows(t, spark.createDataFrame([(1, "new")], SCHEMA))
    assert rows(t.read()) == [(1, "new"), (2, "x")]


def test_mismatched_insert_is_refused_without_a_version(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.createDataFrame([(2, "b")], "k bigint, `v,w` string")
    with pytest.raises(SchemaMismatch):
        changes.insert_rows(t, bad)
    wrong_type = spark.createDataFrame([(2, 3)], "k bigint, v int")
    with pytest.raises(SchemaMismatch):
        changes.insert_rows(t, wrong_type)
    assert t.versions() == [0]


def test_batches_commit_in_order_and_a_rerun_adds_nothing(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([], SCHEMA))
    q = spark.createDataFrame([(3, 30, "c"), (1, 10, "a"), (1, 11, "a"), (2, 20, "b")], "b bigint, k bigint, v string")
    assert t.append_batches(q, "b") == [1, 2, 3]
    assert [t.record(v)["params"]["batch"] for v in (1, 2, 3)] == [1, 2, 3]
    assert rows(t.read(1)) == [(10, "a"), (11, "a")]
    assert t.append_batches(q, "b") == []
    assert len(rows(t.read())) == 4


def test_a_failed_write_leaves_the_current_version(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a")], SCHEMA))
    boom = spark.createDataFrame([(1, "a")], SCHEMA).withColumn(
        "v", F.when(F.col("k") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        t.overwrite(boom)
    assert t.latest() == 0 and rows(t.read()) == [(1, "a")]


def test_deleting_every_row_keeps_a_readable_empty_table(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a")], SCHEMA))
    changes.delete_where(t, F.lit(True))
    assert t.read().count() == 0 and t.read().columns == ["k", "v"]


def test_purge_only_what_this_process_made(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a")], SCHEMA))
    t.purge()
    assert not t.exists()
    other = VersionedTable(spark, t.root)
    other.create(spark.createDataFrame([(1, "a")], SCHEMA))
    other.fs.mkdirs(f"{other.root}/stranger")
    with pytest.raises(PermissionError):
        other.purge()


def test_catalog_name_follows_the_current_version(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a")], SCHEMA))
    name = f"t_{uuid.uuid4().hex[:8]}"
    full = catalog.bind(spark, t, name, "telemetra_tests")
    changes.insert_rows(t, spark.createDataFrame([(2, "b")], SCHEMA))
    catalog.bind(spark, t, name, "telemetra_tests")
    assert rows(spark.table(full)) == [(1, "a"), (2, "b")]


def test_compaction_keeps_rows_and_reduces_files(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(0, "z")], SCHEMA))
    for i in range(1, 6):
        changes.insert_rows(t, spark.createDataFrame([(i, "r")], SCHEMA).repartition(2))
    before, files = rows(t.read()), t.file_count()
    t.compact()
    assert rows(t.read()) == before and t.file_count() < files


OPS = st.lists(
    st.one_of(
        st.tuples(st.just("insert"), st.lists(st.integers(0, 5), max_size=3)),
        st.tuples(st.just("delete"), st.integers(0, 5)),
        st.tuples(st.just("update"), st.integers(0, 5)),
        st.tuples(st.just("restore"), st.integers(0, 10)),
    ),
    max_size=5,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(OPS)
def test_any_change_sequence_matches_a_list_model(spark, ops):
    t = fresh(spark)
    model = [[(1, "a"), (2, "b"), (None, "n")]]
    t.create(spark.createDataFrame(model[0], SCHEMA))
    for op, arg in ops:
        cur = model[-1]
        if op == "insert":
            new = [(k, "i") for k in arg]
            changes.insert_rows(t, spark.createDataFrame(new, SCHEMA))
            model.append(cur + new)
        elif op == "delete":
            changes.delete_keys(t, spark.createDataFrame([(arg,)], "k bigint"), "k", "k")
            model.append([r for r in cur if r[0] != arg])
        elif op == "update":
            changes.update_where(t, F.col("k") == arg, {"v": F.lit("u")})
            model.append([(k, "u") if k == arg else (k, v) for k, v in cur])
        else:
            target = arg % len(model)
            t.restore(target)
            model.append(model[target])
    for v, expected in enumerate(model):
        assert rows(t.read(v)) == sorted(expected, key=repr)


def test_recode_column_expression():
    expr = recode("v", {"a": "x"})
    assert "CASE" in str(expr).upper()


def test_update_of_matching_rows_writes_only_them(spark):
    data = [(1, "a"), (2, "b"), (3, None), (1, "a")]
    t = fresh(spark)
    t.create(spark.createDataFrame(data, SCHEMA))
    changes.update_equal(t, "v", "a", {"v": F.lit("z")})
    assert rows(t.read()) == sorted([(1, "z"), (1, "z"), (2, "b"), (3, None)], key=repr)
    changes.update_equal(t, "v", "z", {"v": F.lit("y")})
    changes.insert_rows(t, spark.createDataFrame([(9, "a")], SCHEMA))
    assert rows(t.read()) == sorted([(1, "y"), (1, "y"), (2, "b"), (3, None), (9, "a")], key=repr)
    assert rows(t.read(0)) == sorted(data, key=repr)
    t.compact()
    assert rows(t.read()) == sorted([(1, "y"), (1, "y"), (2, "b"), (3, None), (9, "a")], key=repr)


def test_merge_twice_equals_once(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], SCHEMA))
    src = spark.createDataFrame([(1, 1, "x"), (2, 1, "old"), (1, 2, "new"), (None, 3, "r")], "k bigint, b int, v string")
    _, rejected = changes.merge_upsert(t, src, ["k"], "b")
    once = rows(t.read())
    assert once == sorted([(1, "new"), (2, "old"), (None, "n")], key=repr)
    assert rows(rejected) == [(None, 3, "r")]
    changes.merge_upsert(t, src, ["k"], "b")
    assert rows(t.read()) == once


def test_clone_reads_only_table_columns_and_never_touches_the_source(spark, small_dir):
    from telemetra.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

    src = f"{small_dir}/device_readings.parquet"
    t = fresh(spark)
    t.clone_files([src], BRONZE_SCHEMA)
    assert t.read().columns == BRONZE_COLUMNS
    assert t.read().count() == spark.read.parquet(src).count()
    changes.update_equal(t, "device_type", "sensor-ipad", {"device_type": F.lit("s-ip")})
    assert t.read().where("device_type = 'sensor-ipad'").count() == 0
    t.purge()
    assert spark.read.parquet(src).count() > 0


def test_text_batches_commit_in_natural_order(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([], SCHEMA))
    q = spark.createDataFrame([("day100", 3, "c"), ("day9", 1, "a"), ("day11", 2, "b")], "d string, k bigint, v string")
    t.append_batches(q, "d")
    assert [t.record(v)["params"]["batch"] for v in (1, 2, 3)] == ["day9", "day11", "day100"]
    assert rows(t.read(2)) == [(1, "a"), (2, "b")]
    name = f"t_{uuid.uuid4().hex[:8]}"
    full = catalog.bind(spark, t, name, "telemetra_tests")
    assert rows(spark.table(full)) == [(1, "a"), (2, "b"), (3, "c")]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("abcdxy")), min_size=1, max_size=4))
def test_stepped_updates_match_one_by_one_updates(spark, steps):
    data = [(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "d"), (6, "a")]
    a, b = fresh(spark), fresh(spark)
    for t in (a, b):
        t.create(spark.createDataFrame(data, SCHEMA))
    changes.update_equal_steps(a, "v", steps)
    for old, new in steps:
        changes.update_equal(b, "v", old, {"v": F.lit(new)})
    assert a.latest() == b.latest() == len(steps)
    for v in range(len(steps) + 1):
        assert rows(a.read(v)) == rows(b.read(v))


def test_many_one_key_deletes_and_batches_take_few_commit_records(spark, monkeypatch):
    monkeypatch.setattr(versioned, "_RUN", 100)
    t = fresh(spark)
    t.create(spark.range(300).selectExpr("id AS k", "'x' AS v"))
    assert changes.delete_keys(t, spark.range(250).selectExpr("id AS k"), "k", "k") == list(range(1, 251))
    named = spark.range(120).selectExpr("concat('day', id) AS b", "id + 1000 AS k", "'y' AS v")
    assert t.append_batches(named, "b") == list(range(251, 371))
    assert len(t.fs.list(f"{t.root}/_log")) == 1 + 3 + 2
    again = VersionedTable(spark, t.root)
    assert again.latest() == 370
    for version, rows_left in ((0, 300), (1, 299), (101, 199), (250, 50), (251, 51), (360, 160), (370, 170)):
        assert again.read(version).count() == rows_left
    assert again.record(101)["params"] == {"key": 100} and again.record(360)["params"] == {"batch": "day109"}
    assert again.append_batches(named, "b") == []
    with pytest.raises(VersionNotFound):
        again.record(371)


def test_changes_between_any_two_versions_are_exact_and_read_only_what_changed(spark):
    t = fresh(spark)
    t.create(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "a")], SCHEMA))
    changes.update_equal_steps(t, "v", [("a", "x"), ("b", "y"), ("c", "z")])
    changes.delete_keys(t, spark.createDataFrame([(1,), (4,)], "k bigint"), "k", "k")
    t.restore(0)
    for before, after in ((0, 3), (1, 2), (3, 1), (2, 5), (0, 5), (5, 6), (4, 5)):
        got = changes.net_diff(row_changes(t, before, after))
        assert rows(got) == rows(changes.bag_diff(t.read(before), t.read(after), ["k", "v"])), (before, after)
    # The second update meets only the rows it changes: one deleted, one written.
    assert row_changes(t, 1, 2).count() == 2 and row_changes(t, 3, 0).count() == 10


def test_row_digests_tell_apart_where_nulls_stand(spark):
    df = spark.createDataFrame([(None, 5), (5, None), (5, None)], "a bigint, b bigint")
    assert df.select(*row_digest(["a", "b"])).distinct().count() == 2
