"""Text measures against a plain Python reading of them; the verdict on labelled documents."""

import re
from collections import Counter

from telemetra.llm import quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORDS.findall(text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


ODD = [None, "", " \n\t ", "one", "a b a b a b", "x\x0by\x0cz\r\nx\x0by", "\n\nline\nline\n line\nline ", "a\x1fb\xa0c",
       "é|ß <b> # 😀 $$", "word " * 5000, "a b c d a b c e b c d", "the of " + " ".join(f"w{i}" for i in range(60))]


def test_measures_equal_a_plain_reading(spark, odd_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judged(docs).select("doc_id", "quality.*", "verdict.*").collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text
        assert not (r.base_failed and r.kept)


def test_verdict_follows_labels(spark, odd_dir):
    rows = quality_rules.document_quality(spark, odd_dir).join(
        spark.read.parquet(f"{odd_dir}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(poor) <= 0.05 * len(poor)


def test_keep_good_keeps_columns_and_repeats(spark):
    good = "the " + " ".join(f"word{i}" for i in range(80)) + " of"
    docs = spark.createDataFrame([(1, good, "q"), (1, good, "q"), (2, None, "q"), (3, "short", None)],
                                 "doc_id long, text string, quality string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
