"""Token ids against the tokenizer library; plans for gapless, near-minimal sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from telemetra.llm import packing


def test_plan_is_complete_and_tight():
    rng = random.Random(5)
    cases = [{}, {1: 1}, {1024: 5}, {513: 7}, {1: 5000}, {600: 10, 424: 10, 1: 3},
             Counter(min(1024, max(1, int(rng.lognormvariate(6, 1)))) for _ in range(30000)),
             Counter(rng.randint(1, 1024) for _ in range(500))]
    for counts in cases:
        layouts = packing.plan(dict(counts))
        got = Counter()
        for times, lengths in layouts:
            assert times > 0 and 0 < sum(lengths) <= 1024
            for length in lengths:
                got[length] += times
        assert got == Counter(counts)
        used, least = sum(t for t, _ in layouts), -(-sum(k * v for k, v in counts.items()) // 1024)
        over_half = sum(v for k, v in counts.items() if k > 512)
        assert used <= max(least, over_half) * 1.01 + 3, (used, least, over_half)


def check(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == {i for i, _ in docs}
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for i, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (r.length == 1024 or i == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_given_documents(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    rows = packing.packed_documents(spark, odd_dir).collect()
    check(docs, rows)
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET", 3)
    docs = [(1, None), (2, ""), (3, "  \n\n x  y\t"), (4, "it's <|endoftext|> 12345 ...  é😀"), (5, "word " * 1023),
            (6, "word " * 1022), (7, "long text " * 20000), (8, " "), (9, "\r\n \r\n"),
            (10, "a \n \n b  c   d e "), (11, " lead"), (12, "x\n y\u3000 z\x1c w 's 'll it 's"),
            (13, "a <|endoftext|> b"), (14, "<|endoftext|>"), (15, "one<|endoftext|><|endoftext|>  two <|endoftext|")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, length string")
    check(docs, packing.packed(df).collect())
    assert packing.packed(df.limit(0)).count() == 0
