"""Estimates, sampling and models against exact or brute-force answers."""

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.functions.columns import to_int32
from telemetra.plans import estimates, models, reports


def _duck(sql):
    return duckdb.sql(sql).fetchall()


def test_distinct_device_estimates_are_close(spark, odd_dir):
    exact = {r.cca3: r.devices for r in reports.exact_devices_per_country(spark, odd_dir).collect()}
    for r in estimates.approx_distinct_devices_per_country(spark, odd_dir).collect():
        true = exact[r.cca3]
        assert abs(r.devices_estimate - true) <= (0.1 * true if true >= 100 else 10)


def test_quantile_estimates_have_small_rank_error(spark, odd_dir):
    temps = defaultdict(list)
    for c, t in _duck(f"SELECT upper(trim(cca3)), temp FROM '{odd_dir}/device_readings.parquet' WHERE temp IS NOT NULL"):
        temps[c if c else None].append(t)
    for r in estimates.approx_temp_quantiles_per_country(spark, odd_dir).collect():
        v = sorted(temps.get(r.cca3, []))
        n = len(v)
        assert r.readings == n
        if n == 0:
            assert r.median_temp is None
            continue
        for q, est in ((0.5, r.median_temp), (0.95, r.p95_temp)):
            assert est in v
            lo, hi = v.index(est) + 1, n - v[::-1].index(est)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n


def test_heavy_devices_meet_both_guarantees(spark, odd_dir):
    counts = dict(_duck(f"SELECT device_id, count(*) FROM '{odd_dir}/device_readings.parquet' "
                        "WHERE device_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.device_id: r.readings_estimate for r in estimates.approx_heavy_devices(spark, odd_dir).collect()}
    for d, c in counts.items():
        if c > 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.005 * n


def test_stratified_sample_sizes_and_membership(spark, odd_dir):
    s1 = estimates.stratified_sample_readings(spark, odd_dir, seed=3)
    s2 = estimates.stratified_sample_readings(spark, odd_dir, seed=3)
    a = Counter(tuple(r) for r in s1.collect())
    assert a == Counter(tuple(r) for r in s2.collect())
    sizes = Counter(r[-1] for r in a.elements())
    strata = dict(_duck(f"SELECT CASE WHEN upper(trim(cca3)) = '' THEN NULL ELSE upper(trim(cca3)) END, count(*) "
                        f"FROM '{odd_dir}/device_readings.parquet' GROUP BY 1"))
    assert sizes == Counter({k: min(100, n) for k, n in strata.items()})
    src = Counter(tuple(r) for r in spark.read.parquet(f"{odd_dir}/device_readings.parquet").collect())
    for row, k in a.items():
        assert src[row[:-1]] >= k


def test_kmeans_laws(spark, small_dir):
    out = models.kmeans_device_profiles(spark, small_dir).collect()
    feats = {r.device_id: (r.temp, r.battery, r.c02) for r in
             models.standardized(models.device_means(spark.read.parquet(f"{small_dir}/device_readings.parquet")),
                                 models.FEATURES).collect()}
    centers = {r.cluster: (r.center_temp, r.center_battery, r.center_c02) for r in out}
    assert set(centers) == set(range(5))
    for r in out:
        d = [sum((a - b) ** 2 for a, b in zip(feats[r.device_id], centers[k])) for k in range(5)]
        assert r.cluster == int(np.argmin(d))
    for k, c in centers.items():
        members = np.array([feats[r.device_id] for r in out if r.cluster == k])
        assert np.allclose(members.mean(axis=0), c, atol=1e-6)


def test_trimmed_mean_matches_direct_loop(spark, odd_dir):
    temps = defaultdict(list)
    for c, t in _duck(f"SELECT upper(trim(cca3)), temp FROM '{odd_dir}/device_readings.parquet' WHERE temp IS NOT NULL"):
        temps[c if c else None].append(float(t))
    got = {r.cca3: r for r in models.iterative_trimmed_country_mean(spark, odd_dir).collect()}
    assert set(got) == set(temps)
    for c, vals in temps.items():
        v = np.array(vals)
        rounds = 0
        while True:
            rounds += 1
            m, s = v.mean(), v.std()
            keep = np.abs(v - m) <= 3 * s
            if keep.all():
                break
            v = v[keep]
        assert got[c].rounds == rounds and got[c].kept == len(v)
        assert got[c].trimmed_mean == pytest.approx(m, rel=1e-12)


def test_battery_fit_matches_least_squares(spark, small_dir):
    rows = _duck(f"""SELECT device_id, (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00')) / 3.6e9,
                     battery_level FROM '{small_dir}/device_readings.parquet'
                     WHERE device_id IS NOT NULL AND battery_level IS NOT NULL
                       AND timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
                       AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00'""")
    pts = defaultdict(list)
    for d, x, y in rows:
        pts[d].append((x, y))
    got = {r.device_id: r for r in models.battery_depletion_forecast(spark, small_dir).collect()}
    for d, p in pts.items():
        xs = np.array([a for a, _ in p])
        if len(set(xs)) < 2:
            assert d not in got
            continue
        slope, intercept = np.polyfit(xs, np.array([b for _, b in p], dtype=float), 1)
        assert got[d].points == len(p)
        assert got[d].slope_per_hour == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got[d].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)


def test_cast_policies(spark):
    df = spark.createDataFrame([(3_000_000_001,), (-5,), (None,)], "x bigint")
    got = df.select(to_int32("x", "null").alias("n"), to_int32("x", "wrap").alias("w")).collect()
    assert [tuple(r) for r in got] == [(None, -1_294_967_295), (-5, -5), (None, None)]
    with pytest.raises(Exception):
        df.select(to_int32("x", "raise")).collect()


def test_fault_scores_are_probabilities(spark, small_dir):
    out = models.fault_prediction_model(spark, small_dir)
    assert out.where((F.col("fault_score") < 0) | (F.col("fault_score") > 1)).count() == 0
    n = spark.read.parquet(f"{small_dir}/device_readings.parquet").where("device_id IS NOT NULL") \
        .select("device_id").distinct().count()
    assert out.count() == n


def test_daily_active_estimates_are_close(spark, odd_dir):
    exact = dict(_duck(f"""SELECT CAST(timestamp AS DATE), count(DISTINCT device_id) FROM '{odd_dir}/device_readings.parquet'
        WHERE timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00'
        GROUP BY 1"""))
    got = estimates.approx_daily_active_devices(spark, odd_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        true = exact[r.day]
        assert abs(r.devices_estimate - true) <= (0.1 * true if true >= 100 else 10)


def test_name_conflicts_fold_case_space_and_unicode_form(spark):
    # Made-up rows: one name in composed, decomposed, upper-case and padded
    # forms, plus a real second name for the same code.
    rows = [("TUR", "T\u00fcrkiye"), ("tur ", "Tu\u0308rkiye"), ("TUR", "T\u00dcRKIYE  "), ("TUR", "Turkey"),
            ("DEU", "Germany"), ("DEU", "GERMANY"), (None, "x"), ("ESP", None)]
    df = spark.createDataFrame(rows, "cca3 string, cn string")
    got = sorted(tuple(r) for r in reports.name_conflicts(df).collect())
    assert got == [("TUR", "turkey", 1), ("TUR", "t\u00fcrkiye", 3)]


def test_fault_model_separates_held_out_devices(spark):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = models.fault_prediction_model(spark, d)
    labels = (spark.read.parquet(f"{d}/maintenance_events.parquet").where("kind = 'sensor_fault'")
              .select("device_id").distinct().withColumn("label", F.lit(1.0)))
    held = scores.join(labels, "device_id", "left").fillna(0.0, subset=["label"]) \
        .where(F.pmod("device_id", F.lit(5)) == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="fault_score", labelCol="label").evaluate(held)
    assert auc >= 0.70


def test_arrival_lag_quantiles_have_small_rank_error(spark, odd_dir):
    rows = _duck(f"""SELECT CAST(arrived_at AS DATE), (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6
        FROM '{odd_dir}/device_readings.parquet'
        WHERE timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-05-29 00:00:00+00'""")
    lags = defaultdict(list)
    for d, x in rows:
        lags[d].append(x)
    got = reports.arrival_lag_quantiles(spark, odd_dir).collect()
    assert {r.arrival_day for r in got} == set(lags)
    for r in got:
        v = sorted(lags[r.arrival_day])
        n = len(v)
        assert r.readings == n and r.max_seconds == pytest.approx(v[-1])
        for q, est in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            rank = sum(1 for x in v if x <= est + 1e-9)
            assert abs(rank - q * n) <= 0.01 * n + 1
