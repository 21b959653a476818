import hashlib
import math

import numpy as np
import pytest

from telemetra.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds, size):
    """The same clustering with plain loops over Python's integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]

    def drawn(row):
        return hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]

    means = [v for _, v in sorted(kept, key=drawn)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(means))

    for _ in range(rounds):
        labels = [nearest(v)[1] for _, v in kept]
        for c in range(len(means)):
            own = [v for (_, v), label in zip(kept, labels) if label == c]
            if own:
                means[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    return sorted(found, key=str), means


@pytest.mark.parametrize("clusters", [1, 3, 8, 40])
def test_equals_plain_loops(spark, clusters):
    rng = np.random.default_rng(clusters)
    # Few different values, so many distances tie.
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 8]) for i in range(150)]
    rows += [(150, None), (151, [0.5]), (152, [0.1, None, 0.1, 0.1]), (153, [0.1, float("nan"), 0.0, 0.0]),
             (154, [float("inf"), 0.0, 0.0, 0.0]), (None, [0.25, 0.0, 0.0, 0.0]), (7, rows[7][1]), (7, [-0.3, 0.7, 0.1, 0.2])]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    members, means = centroids.clustered(table, clusters=clusters, rounds=5, size=4)
    expected, expected_means = brute_force(
        [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], clusters, 5, 4)
    assert means.tolist() == expected_means
    assert sorted((tuple(r) for r in members.collect()), key=str) == expected


def test_search_visits_ties_and_prunes_nothing_nearer():
    rng = np.random.default_rng(5)
    points = rng.integers(-3, 4, (60, 3))
    points[30:40] = points[:10]
    queries = rng.integers(-4, 5, (500, 3))
    number, distance = centroids.nearest(centroids.vantage_tree(points), queries)
    every = ((queries[:, None] - points[None]) ** 2).sum(axis=2)
    assert (distance == every.min(axis=1)).all() and (number == every.argmin(axis=1)).all()


def test_too_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [2.0 ** 17], "x")], SCHEMA)
    with pytest.raises(Exception, match="2\\*\\*17"):
        centroids.clustered(table, size=1)


def test_no_rows_and_whole_query(spark, small_dir, tmp_path):
    none, means = centroids.clustered(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and len(means) == 0
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroids.embedding_clusters(spark, str(tmp_path)).collect() == []

    out = centroids.embedding_clusters(spark, small_dir).collect()
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    expected, means = brute_force([(r.vec_id, r.embedding) for r in vectors], 8, 10, 64)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in out), key=str) == expected
    assert {r.inertia for r in out} == {sum(d for *_, d in expected)}
    for r in out:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
