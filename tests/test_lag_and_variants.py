"""Delays of landed readings, and statement against rewrite forms of the table changes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.plans import ingest, table_jobs
from telemetra.sources.landing import day_of, parse_json_column


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_landing_lag_matches_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    landed = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/landing_files.parquet")
              .select("landing_path", F.unix_micros("landed_at")).collect()}
    low, high = 1777593600 * 10**6, 1780012800 * 10**6  # 2026-05-01 and 2026-05-29, UTC
    delays, rows = {}, Counter()
    parsed = parse_json_column(spark.read.parquet(f"{data_dir}/reading_lines.parquet"), keep=["landing_path"])
    for day, path, at in parsed.select(day_of(F.col("landing_path")), "landing_path", F.unix_micros("timestamp")).collect():
        rows[day] += 1
        if at is not None and low <= at < high and path in landed:
            delays.setdefault(day, []).append((landed[path] - at) / 1e6)
    out = {r["landing_day"]: r for r in ingest.landing_day_lag(spark, data_dir).collect()}
    assert out.keys() == rows.keys()
    for day, r in out.items():
        known = delays.get(day, [])
        assert (r["readings"], r["no_delay"]) == (len(known), rows[day] - len(known))
        got = [r["median_seconds"], r["p95_seconds"], r["p99_seconds"], r["max_seconds"]]
        assert got == (pytest.approx(np.quantile(known, [0.5, 0.95, 0.99, 1])) if known else [None] * 4)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_insert_forms_agree_and_the_others_differ_by_their_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = {r["statement_job"]: r for r in table_jobs.variant_result_check(spark, data_dir).collect()}
    assert list(sorted(out)) == ["APS01", "RMS01", "TYS01"]
    for r in out.values():
        assert r["statement_rows"] - r["only_statement"] == r["rewrite_rows"] - r["only_rewrite"]
    assert out["APS01"]["only_statement"] == out["APS01"]["only_rewrite"] == 0
    archive = spark.read.parquet(f"{data_dir}/device_readings.parquet")
    # Statements keep readings without a device; the chain of filters drops them.
    assert out["RMS01"]["only_statement"] == archive.where("device_id IS NULL").count()
    assert out["RMS01"]["only_rewrite"] == 0
