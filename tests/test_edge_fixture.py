"""A nine-line landing file through the stored pipeline and both change styles."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.operators import changes
from telemetra.plans import layers
from telemetra.schemas import BRONZE_SCHEMA, TYPE_SHORT_NAMES
from telemetra.sources.landing import read_json_lines
from telemetra.sources.runlog import read_log
from telemetra.sources.generations import current_table
from telemetra.sources.versioned import VersionedTable

# Made-up landing lines: both timestamp encodings, the delete boundaries, a
# missing and an extra field, a repeat, a NULL id, a NULL country, upper case,
# an already short type, a mistyped field and a broken line.
LINES = [
    '{"device_id":0,"device_type":"sensor-ipad","ip":"10.0.0.1","cca3":"USA","cn":"United States",'
    '"temp":20,"signal":11,"battery_level":8,"c02_level":900,"timestamp":1704067200}',
    '{"device_id":19,"device_type":"sensor-igauge","cca3":"USA","temp":25,"battery_level":3,'
    '"timestamp":"2024-01-01T00:00:01Z"}',
    '{"device_id":20,"device_type":"sensor-istick","cca3":"USA","battery_level":1,"extra":true}',
    '{"device_id":21,"device_type":"sensor-inest","cca3":"ESP","temp":-4,"battery_level":5}',
    '{"device_id":21,"device_type":"sensor-inest","cca3":"ESP","temp":-4,"battery_level":5}',
    '{"device_type":"sensor-ipad","cca3":"ESP","temp":11,"battery_level":2}',
    '{"device_id":-1,"device_type":"SENSOR-IPAD","temp":30,"battery_level":9}',
    '{"device_id":22,"device_type":"s-ip","cca3":"JPN","temp":"hot","battery_level":6}',
    "not json",
]


def _landing():
    root = tempfile.mkdtemp(prefix="edge-")
    os.makedirs(f"{root}/day01")
    with open(f"{root}/day01/devices-1.json", "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    return root


def test_medallion_on_the_edge_lines(spark):
    readings = read_json_lines(spark, _landing())
    rows = readings.collect()
    assert len(rows) == 9 and all(v is None for v in rows[-1] or [None])
    by_id = {r.device_id: r for r in rows if r.device_id is not None}
    assert by_id[22].temp is None
    assert str(by_id[0].timestamp) == "2024-01-01 00:00:00"
    root = tempfile.mkdtemp(prefix="medallion-")
    gold = layers.run_medallion(spark, readings, root, "telemetra_tests", f"{root}/log", prefix="edge")
    assert [tuple(r) for r in gold.collect()] == [
        (None, 30.0, 9.0), ("ESP", 1.0, 4.0), ("JPN", None, 6.0), ("USA", 22.5, 4.0)]
    assert current_table(spark, f"{root}/silver").read().count() == 9
    assert read_log(spark, f"{root}/log").count() == 1


def test_two_change_styles_on_the_edge_lines(spark):
    readings = read_json_lines(spark, _landing())
    ids = spark.range(20).withColumnRenamed("id", "device_id")
    t = {}
    for name in ("update", "recode", "delete", "exclude"):
        t[name] = VersionedTable(spark, f"{tempfile.mkdtemp(prefix=name + '-')}/t")
        t[name].create(readings)
    for long, short in TYPE_SHORT_NAMES.items():
        changes.update_equal(t["update"], "device_type", long, {"device_type": F.lit(short)})
    changes.recode_rewrite(t["recode"], "device_type", TYPE_SHORT_NAMES)
    changes.delete_keys(t["delete"], ids, "device_id", "device_id")
    changes.exclude_rewrite(t["exclude"], "device_id", ids, "device_id")
    short = list(TYPE_SHORT_NAMES.values())
    # Both shorten the six mapped types; the update also keeps the line that
    # already said 's-ip', which the recode turns to NULL with the others.
    for name, short_rows, nulls in (("update", 7, 1), ("recode", 6, 3)):
        df = t[name].read()
        assert df.where(F.col("device_type").isin(short)).count() == short_rows
        assert df.where("device_type IS NULL").count() == nulls
    assert t["delete"].read().count() == 7
    assert t["exclude"].read().count() == 5
    assert len(t["delete"].versions()) == 21  # version 0 and one per id, matched or not


ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)),
                          st.sampled_from(list(TYPE_SHORT_NAMES) + ["other", "SENSOR-IPAD"])),
                min_size=0, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.lists(st.integers(0, 6), max_size=4))
def test_styles_agree_when_nothing_is_null_or_unmapped(spark, rows, keys):
    mapped = [(i, d) for i, d in rows if i is not None and d in TYPE_SHORT_NAMES]
    df = spark.createDataFrame([(i, d) + (None,) * 8 for i, d in mapped], BRONZE_SCHEMA)
    k = spark.createDataFrame([(x,) for x in keys], "device_id bigint")
    a, b, c, d = (VersionedTable(spark, f"{tempfile.mkdtemp(prefix='p-')}/t") for _ in range(4))
    for t in (a, b, c, d):
        t.create(df)
    for long, short in TYPE_SHORT_NAMES.items():
        changes.update_equal(a, "device_type", long, {"device_type": F.lit(short)})
    changes.recode_rewrite(b, "device_type", TYPE_SHORT_NAMES)
    changes.delete_keys(c, k, "device_id", "device_id")
    changes.exclude_rewrite(d, "device_id", k, "device_id")

    def bag(t):
        return sorted((tuple(r) for r in t.read().collect()), key=repr)

    assert bag(a) == bag(b)
    assert bag(c) == bag(d)
