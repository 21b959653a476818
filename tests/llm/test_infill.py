import hashlib
import random

from telemetra.llm import infill

SCHEMA = "doc_id long, text string, form string"


def brute_force(doc_id, text):
    """(n, form, prefix, middle, output) by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def odd_texts():
    rng = random.Random(3)
    shared = "".join(rng.choice("añß漢😀 \n<PSM>") for _ in range(4000)).replace("<P>", "").replace("<S>", "").replace("<M>", "")
    texts = [None, "", "a", "😀", "<", "<<", "P>", "<P", "text <M> here", "x" * 50_000, "漢" * 20_000]
    texts += ["".join(rng.choice("añ漢😀<PSM>") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [shared[:k] + shared for k in range(0, 60, 3)]
    # A marker at every distance from chunk ends.
    texts += ["y" * (infill.LONGEST + k) + "<S>" + "y" * 20 for k in range(-5, 3)]
    return texts


def test_equals_plain_slicing_and_is_restored(spark):
    rows = [(i, t, "a column of the input") for i, t in enumerate(odd_texts())]
    rows += [(None, "no number", None), (3, "same number again", None)]
    made = infill.rearranged(spark.createDataFrame(rows, SCHEMA))
    out = made.withColumn("back", infill.restored(made["output"], made["form"])).collect()
    assert sorted(map(str, [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out])) == sorted(
        map(str, [(i, *brute_force(i, t)) for i, t, _ in rows]))
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert sorted(r.back for r in out) == sorted(t or "" for _, t, _ in rows)


def test_equal_passages_share_chunks():
    rng = random.Random(9)
    passage = bytes(rng.randrange(32, 127) for _ in range(100_000))
    seen: dict[bytes, int] = {}

    def counting(chunk):
        seen[chunk] = seen.get(chunk, 0) + 1
        return infill.summarized(chunk)

    for lead in (b"", b"one", b"another start"):
        known = infill.Text(lead + passage, counting)
        assert known.points == len(lead + passage)
        assert known.byte_of(5000) == 5000 and known.byte_of(known.points) == known.points
    assert sum(len(c) for c, n in seen.items() if n == 3) > 90_000


def test_no_rows_and_whole_query(spark, small_dir):
    assert infill.rearranged(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    out = infill.infill_digests(spark, small_dir).collect()
    assert len(out) == len(docs)
    for r in out:
        *expected, output = brute_force(r.doc_id, docs[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == expected
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()
