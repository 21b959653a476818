"""Recall, scores and ties against brute force."""

import numpy as np

from telemetra.llm import vector_search


def brute(rows, step=50, answers=5):
    ok = {i: np.array(v, np.float64) for i, v in rows
          if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(ok))
    x = np.array([ok[i] for i in ids])
    out = {}
    for q in ids[ids % step == 0]:
        score = vector_search.cosines(x, ok[q][None])
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:answers]
        out[int(q)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def answers_of(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def recall(got, want):
    return sum(len({i for i, _ in want[q]} & {i for i, _ in got.get(q, [])}) for q in want) / sum(map(len, want.values()))


def test_given_vectors(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    got, want = answers_of(vector_search.embedding_neighbours(spark, odd_dir)), brute(rows)
    assert set(got) == set(want) and all(len(got[q]) == len(want[q]) for q in want)
    assert recall(got, want) >= 0.95
    exact = {q: dict(v) for q, v in brute(rows, answers=len(rows)).items()}
    assert all(abs(exact[q][i] - s) < 1e-12 for q, v in got.items() for i, s in v)


def test_recall_over_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 1500)
    x = np.random.default_rng(2).normal(size=(6000, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = answers_of(vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    assert recall(got, brute(rows)) >= 0.9


def test_equal_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(0, 400)]
    rows += [(1000, [1.0, 0.0, 0.0]), (1050, [0.0, 1.0, 0.0]), (1001, [-1.0, 0.0, 0.5]), (1100, None), (1150, [0.0, 0.0, 0.0]),
             (1200, [1.0, None, 0.0]), (1250, [float("nan"), 1.0, 1.0]), (1300, [float("inf"), 1.0, 1.0]), (1350, []), (1400, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = brute([r for r in rows if r[0] != 1400])
    got = answers_of(vector_search.nearest(df))
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert vector_search.nearest(df.limit(0)).count() == 0
    assert vector_search.nearest(df.where("vec_id = 1000")).count() == 0
