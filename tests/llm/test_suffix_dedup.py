"""Removed bytes against a table of every 50-byte string."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from telemetra.llm import suffix_dedup


def expected(docs):
    first = {}
    data = {i: (t or "").encode() for i, t in docs}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = suffix_dedup.measured_repeats(df).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == expected(docs)


def passages():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    shared = [" ".join(word() for _ in range(n)) for n in (9, 10, 12, 14, 20, 60, 400)]
    docs = []
    for i in range(150):
        parts = [rng.choice([" ".join(word() for _ in range(rng.randint(0, 60))), rng.choice(shared),
                             rng.choice(shared)[rng.randint(0, 30):]]) for _ in range(rng.randint(1, 5))]
        docs.append((i * 7 % 1000, " ".join(parts)))
    docs += [(2001, None), (2002, ""), (2003, "x" * 49), (2004, "y" * 50), (2005, "y" * 51), (2006, "y" * 500),
             (2007, "ab" * 300), (2008, "ba" * 40), (2009, shared[6]), (-5, shared[6][1:]), (2010, "\0" * 70), (2011, "\0" * 60)]
    return docs


def test_passages_in_one_group(spark):
    check(spark, passages())


def test_passages_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "SLICE", 1000)
    monkeypatch.setattr(suffix_dedup, "SORTED", 200)
    check(spark, passages())


def phrases():
    """Short phrases in most documents, each time with other text around them, and a few longer shared ones."""
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common = ["a phrase of thirty bytes or so.", "all rights reserved", "forty nine bytes that stand in a great many texts"]
    tails = [noise(12) for _ in range(6)]
    docs = [(i * 13 % 997, noise(rng.randint(0, 40)) + rng.choice(tails) + rng.choice(common) + rng.choice(tails)
             + noise(rng.randint(0, 40))) for i in range(400)]
    return docs + [(998, docs[3][1]), (-1, docs[200][1])]


@pytest.mark.parametrize("group_bytes", [2000, 8 << 20])
def test_common_phrases_with_other_text_around(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(suffix_dedup, "CROWDED", 5)
    check(spark, phrases())
    check(spark, passages())


def test_texts_around_a_crowded_anchor_spread_over_shards(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", 100)
    documents = pa.table({"doc_id": range(300), "text": [f"{i:040d} the very same phrase {i:040d}".encode() for i in range(300)]})
    sent = suffix_dedup._send_texts(16)((pa.scalar(0),), documents, suffix_dedup.ANCHORS.empty_table())
    crowded = sent.filter(pc.is_valid(sent["crowded"]))
    sizes = [len(x) for x in crowded["docs"].to_pylist()]
    assert len(sizes) == 16 and max(sizes) < 2 * min(sizes)


def test_given_documents(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 300_000)
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").limit(400).collect()])


def test_repeated_ids_and_empty_table(spark):
    text = "the same passage, long enough to be found again in another text " * 3
    df = spark.createDataFrame([(3, text, 1), (3, text, 1), (9, text + "é", None), (10, None, 4)],
                               "doc_id long, text string, row int")
    got = sorted((r.doc_id, r.n_removed) for r in suffix_dedup.measured_repeats(df).collect())
    assert got == [(3, 0), (3, 0), (9, len(text)), (10, 0)]
    short = suffix_dedup.without_repeats(df)
    assert short.columns == df.columns
    assert sorted(map(tuple, short.collect()), key=str) == [(10, "", 4), (3, text, 1), (3, text, 1), (9, "é", None)]
    assert suffix_dedup.measured_repeats(df.limit(0)).count() == suffix_dedup.without_repeats(df.limit(0)).count() == 0
