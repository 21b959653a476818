"""Archives read back to the same payloads, as a whole and by URL."""

import hashlib
from collections import defaultdict

from telemetra.llm import warc
from telemetra.session import new_run_dir


def expected(pages):
    data = {i: (h or "").encode() for i, h in pages}
    same = defaultdict(list)
    for i, b in data.items():
        same[b].append(i)
    out = {}
    for i, b in data.items():
        first = min(same[b])
        again = len(b) >= 100 and first != i
        out[i] = (len(b), hashlib.sha256(b).hexdigest(), "revisit" if again else "response", first if again else None)
    return out


def test_given_pages(spark, odd_dir):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    rows = warc.archived_pages(spark, odd_dir).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in rows} == expected(pages)


def test_round_trip_of_odd_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 3)
    # Made up for the test: payloads that look like record ends and headers.
    trap = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 4
    pages = [(7, "http://A.example.org/x?y=1", trap, "e"), (3, "http://a.example.org/x?y=1", trap, "e"), (5, None, None, None),
             (6, "", "", "e"), (8, "http://b.example.org/\nnext", "x" * 99, "e"), (9, "http://c.org", "x" * 99, "e"),
             (10, "https://long.org/é", "ß\0" * 300000, "e"), (11, "http://z.org/", "é" * 50, "e"), (12, "http://z.org/", "é" * 50, "e")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, first string")
    folder = new_run_dir(spark, "test")
    warc.write_archives(df, f"{folder}/a")
    warc.index_archives(spark, f"{folder}/a", f"{folder}/i")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.captures(spark, f"{folder}/i").collect()}
    assert got == expected([(p[0], p[2]) for p in pages])
    hits = warc.find(spark, f"{folder}/i", "http://a.example.org/x?y=1")
    assert sorted(h["page_id"] for h in hits) == [3, 7]
    assert warc.fetch(spark, next(h for h in hits if h["page_id"] == 3)) == trap.encode()
    assert warc.fetch(spark, warc.find(spark, f"{folder}/i", "https://long.org/é")[0]) == ("ß\0" * 300000).encode()
    assert warc.find(spark, f"{folder}/i", "http://none.org/") == []


def test_empty_table(spark):
    folder = new_run_dir(spark, "test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/a")
    warc.index_archives(spark, f"{folder}/a", f"{folder}/i")
    assert warc.captures(spark, f"{folder}/i").count() == 0
