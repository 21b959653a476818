"""Components against brute force over all pairs of shingle sets."""

import random
from collections import Counter

from telemetra.llm import minmax_dedup


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[i:] for i in range(size)]))


def components(docs, size):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(spark, docs, size=4):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minmax_dedup.near_duplicates(df, size).collect()}
    assert got == components(docs, size)


def test_copies_of_one_hub(spark):
    """Copies that are each close to one text but not to each other, and chains."""
    rng = random.Random(3)
    docs = [(500, " ".join(f"w{rng.randrange(10**6)}" for _ in range(300)))]
    hub = docs[0][1].split()
    for i in range(60):
        words = list(hub)
        for at in rng.sample(range(0, 300, 5), 7):
            words[at] = f"x{i}"
        docs.append((i * 3 + 1, " ".join(words)))
    chain = [f"c{i}" for i in range(200)]
    for i in range(12):
        chain[i * 12] = f"n{i}"
        docs.append((900 - i, " ".join(chain)))
    docs += [(1000, None), (1001, ""), (1002, " \n "), (1003, "Two Words"), (1004, "two\twords"), (1005, "two words more"),
             (1006, "a b c d e"), (1007, "é É"), (1008, "é é"), (1009, "long " * 30000), (1010, "LONG " * 20000)]
    check(spark, docs)


def test_pairs_among_texts_with_a_common_passage(spark):
    """Texts that share most of their words, among them pairs that share nearly all."""
    passage = " ".join(f"p{i}" for i in range(120))
    docs = []
    for i in range(150):
        own = [f"o{i}x{j}" for j in range(60)]
        docs.append((2 * i, f"{passage} {' '.join(own)}"))
        if i % 3 == 0:
            own[20] = own[40] = "other"
            docs.append((2 * i + 1, f"{passage} {' '.join(own)}"))
    check(spark, docs)


def test_large_family_near_the_threshold(spark, monkeypatch):
    """Variants that each lack other parts of one text; few pairs lack enough of the same parts to be linked."""
    monkeypatch.setattr(minmax_dedup, "BLOCK", 60)
    rng = random.Random(2)
    parts = [" ".join(f"p{i}w{j}" for j in range(10)) for i in range(40)]
    docs = []
    for i in range(400):
        lacks = set(rng.sample(range(40), 6))
        docs.append((i, " ".join(part for at, part in enumerate(parts) if at not in lacks)))
    check(spark, docs)


def test_given_documents(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    check(spark, docs)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(5, text, "x"), (2, text, "y"), (2, text, "y"), (7, None, None)],
                               "doc_id long, text string, component string")
    kept = minmax_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7]
    assert minmax_dedup.near_duplicates(df.limit(0)).count() == 0


def test_rows_without_an_id_and_texts_that_share_one(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (None, text), (None, None), (1, text), (4, text), (3, "one text"), (3, "another text"), (3, "another text")]
    kept = minmax_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([*rows[:4], *rows[5:7]])
