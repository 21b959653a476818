"""Copy counts against the Poisson distribution, shares against their targets."""

import math
from collections import Counter

from pyspark.sql import functions as F

from telemetra.llm import source_mix


def test_steps_are_the_cumulative_distribution(spark):
    rates = [0.0, 0.05, 1.0, 3.7, 900.0]
    df = spark.createDataFrame([(r,) for r in rates], "rate double")
    for row in df.select("rate", source_mix.poisson_steps(F.col("rate")).alias("steps")).collect():
        total = 0.0
        for k, step in enumerate(row.steps):
            total += math.exp(-row.rate + (k * math.log(row.rate) if row.rate else 0) - math.lgamma(k + 1))
            assert abs(step - total) < 1e-9
        assert abs(row.steps[-1] - 1) < 1e-9


def test_mix_meets_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 10, "hot" if i % 3 else f"s{i % 4}", "a") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    weights = {"hot": 1.0, "s0": 2.0, "s1": 1.0}
    mix = source_mix.mixed(docs, weights)
    assert mix.columns == docs.columns
    got = Counter(r.source for r in mix.collect())
    assert set(got) == set(weights)
    for source, weight in weights.items():
        assert abs(got[source] / 6000 - weight / 4) < 0.05
    again = source_mix.mixed(docs.repartition(7), weights)
    assert Counter(r.doc_id for r in again.collect()) == Counter(r.doc_id for r in mix.collect())


def test_every_document_gets_the_count_that_its_number_draws(spark):
    rows = [(i, "x" * (1 + i % 9), "hot" if i % 3 else f"s{i % 6}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"hot": 1.0, "s0": 5.0, "s3": 0.5}
    chars = Counter()
    for _, text, source in rows:
        chars[source] += len(text)
    rate = {s: w / sum(weights.values()) * sum(chars.values()) / chars[s] for s, w in weights.items()}
    drawn = dict(docs.select("doc_id", source_mix.uniform(3, F.col("doc_id"))).collect())
    expected = Counter()
    for i, _, source in rows:
        below = term = math.exp(-rate[source])
        while below <= drawn[i]:
            expected[i] += 1
            term *= rate[source] / expected[i]
            below += term
    assert Counter(r.doc_id for r in source_mix.mixed(docs, weights, seed=3).collect()) == expected


def test_odd_rows(spark, odd_dir):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "a", 2), (2, "", "a", 2), (3, "text", None, 3)],
                                 "doc_id long, text string, source string, rate int")
    got = source_mix.mixed(docs)
    assert got.columns == docs.columns and set(got.collect()) <= set(docs.collect())
    assert source_mix.mixed(docs.limit(0)).count() == 0
    whole = source_mix.mixed_documents(spark, odd_dir)
    assert 700 < whole.count() < 1400
