"""Document quality rules: one table of thresholds, one Spark projection.

Each rule bounds a ratio of two text measures. The rules are compiled into
column expressions, so the whole filter runs inside one projection without
user functions, shuffles or state: a hot source or a very long text costs only
its own length.

A null or empty text has no words; every measure is 0, it fails the base test
and is not kept. Repeated rows each get the same answer; columns other than the
text column are passed through untouched by ``keep_good``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import let, read


class Rule(NamedTuple):
    """low <= part / whole <= high; a whole of None counts as 1."""

    name: str
    part: str
    whole: str | None
    low: float
    high: float


#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by", "this",
    "are", "at", "from",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "eine", "ein",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "pour", "est", "dans", "qui", "par", "au", "sur",
    "el", "y", "los", "se", "las", "del", "por", "con", "no", "una", "su", "para", "al", "es", "lo",
)

RULES = (
    Rule("word_length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", None, 2, float("inf")),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def _repeat_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice.

    Windows are compared by a 64-bit hash. Only texts that repeat a window are
    sorted; equal windows are then neighbours.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(order: Column) -> Column:
        def repeated(j: Column) -> Column:
            own = F.get(order, j)["h"]
            return (F.coalesce(F.get(order, j - 1)["h"] == own, F.lit(False))
                    | F.coalesce(F.get(order, j + 1)["h"] == own, F.lit(False)))

        hits = F.filter(F.sequence(F.lit(0), F.size(order) - 1), repeated)
        at = F.transform(hits, lambda j: F.get(order, j)["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    def count(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(order, covered))

    return F.when(F.size(words) < 3, 0).otherwise(let(windows, count))


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``quality`` holding the text measures as longs."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column, rows: Column) -> Column:
        values = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")),
            "n_lines": F.size(rows),
            "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)),
            "n_repeat_words": _repeat_words(w),
            "n_stop_words": F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))),
        }
        return F.struct(*[values[name].cast("long").alias(name) for name in MEASURES])

    return df.withColumn("quality", let(words, lambda w: let(lines, lambda rows: measures(w, rows))))


def base_failed(q: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])


def passes(q: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression."""
    verdict = F.lit(True)
    for rule in rules:
        whole = F.lit(1) if rule.whole is None else q[rule.whole]
        verdict = verdict & (q[rule.part] >= rule.low * whole)
        if rule.high != float("inf"):
            verdict = verdict & (q[rule.part] <= rule.high * whole)
    return verdict


def judged(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """df with ``quality`` and a struct ``verdict`` of base_failed and kept."""
    q = F.col("quality")
    return with_measures(df, text).withColumn("verdict", F.struct(
        base_failed(q).alias("base_failed"), (~base_failed(q) & passes(q, rules)).alias("kept")))


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with the columns of df."""
    kept = df.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    return judged(kept, "body").where("verdict.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = judged(read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                       "quality.n_repeat_words", "verdict.base_failed", "verdict.kept")
