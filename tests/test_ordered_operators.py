"""As-of lookups, forward fill and trailing windows against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.operators.ordered import asof_many, previous_values, trailing_stats

KEYS = st.integers(0, 2)
TIMES = st.integers(0, 40)


def _bucket(col):
    # Buckets of 10 time units, so matches often lie in an earlier bucket.
    return (F.col(col) - F.pmod(F.col(col), F.lit(10))).cast("long")


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(KEYS, TIMES), max_size=8),
       st.dictionaries(st.tuples(KEYS, TIMES), st.one_of(st.none(), st.integers(0, 9)), max_size=12))
def test_asof_matches_brute_force(spark, left_rows, right_map):
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left_rows)], "id int, k int, t long")
    right = spark.createDataFrame([(k, t, v) for (k, t), v in right_map.items()], "k int, rt long, v int")
    lookups = [("backward", False, "bs_"), ("backward", True, "bi_"), ("forward", False, "fs_"), ("forward", True, "fi_")]
    out = asof_many(left, right, "k", F.col("t"), F.col("rt"), _bucket("t"), _bucket("rt"), ["v"], lookups)
    got = {r.id: (r.bs_v, r.bi_v, r.fs_v, r.fi_v) for r in out.collect()}
    for i, (k, t) in enumerate(left_rows):
        cand = sorted((rt, v) for (rk, rt), v in right_map.items() if rk == k and v is not None)
        bs = [v for rt, v in cand if rt < t]
        bi = [v for rt, v in cand if rt <= t]
        fs = [v for rt, v in cand if rt > t]
        fi = [v for rt, v in cand if rt >= t]
        assert got[i] == (bs[-1] if bs else None, bi[-1] if bi else None,
                          fs[0] if fs else None, fi[0] if fi else None)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(KEYS, TIMES, st.integers(0, 2), st.one_of(st.none(), st.integers(0, 9))), max_size=12))
def test_previous_values_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, t, a, v) for i, (k, t, a, v) in enumerate(rows)],
                               "id int, k int, t long, a int, v int")
    out = previous_values(df, "k", ["t", "a"], ["v"], _bucket("t"))
    got = {r.id: r.prev_v for r in out.collect()}
    for i, (k, t, a, _) in enumerate(rows):
        earlier = sorted(((t2, a2), v2) for k2, t2, a2, v2 in rows if k2 == k and (t2, a2) < (t, a) and v2 is not None)
        # Rows tied on the latest earlier position are interchangeable.
        ok = {v for pos, v in earlier if pos == earlier[-1][0]} if earlier else {None}
        assert got[i] in ok


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(KEYS, st.integers(0, 50), st.one_of(st.none(), st.integers(0, 9))), max_size=12))
def test_trailing_window_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, t * 1_000_000, v) for i, (k, t, v) in enumerate(rows)],
                               "id int, k int, m long, v int").withColumn("ts", F.timestamp_micros("m"))
    out = trailing_stats(df, "k", "ts", "v", width_micros=7_000_000)
    got = {r["id"]: (r["__sum"], r["__cnt"]) for r in out.collect()}
    assert len(got) == len(rows)
    for i, (k, t, _) in enumerate(rows):
        inside = [v for k2, t2, v in rows if k2 == k and t - 7 < t2 <= t and v is not None]
        assert got[i] == ((sum(inside) if inside else None), len(inside))
