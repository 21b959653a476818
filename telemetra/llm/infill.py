"""Fill-in-the-middle training texts: two cuts per document, parts put in another order.

Finding a cut needs the place of the n-th code point, and a text that already
holds a marker must stay as it is. Both are answered from summaries of chunks.
A rolling hash of the last 32 bytes ends chunks, so a passage that documents
share falls into equal chunks wherever it stands. A chunk's summary (how many
code points start in it, whether it holds a marker, its first and last bytes) is
made once and kept under the chunk's content, which every lookup compares in
full. A document adds up its chunks' counts, sees in which chunk a cut lies and
looks for the code point only there; the bytes at the edges tell of markers that
span chunks.

The cuts and the form depend on the doc_id and the seed alone, so a retried task
or another cluster gives the same texts. A null text counts as empty, and an
empty text, or one that holds a marker, stays plain. A null doc_id draws as an
empty one; rows that repeat a doc_id share its draws. An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from telemetra.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = re.compile(b"<[PSM]>")
SEED = 1
#: Documents in 100 that are rearranged, and how many of those in 100 start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Chunks have 1 to LONGEST bytes; all but a text's last one have SHORTEST at least.
SHORTEST, LONGEST = 512, 8192
#: A chunk ends where so many leading bits of the hash are zero.
END_BITS = 11
#: Chunk summaries kept in a task: 64 MB of text at most.
KEPT = 8192

_BYTES = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks, each chosen by the 32 bytes before it."""
    hashes = _BYTES[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        earlier = hashes[:-step] << np.uint32(step)
        hashes[step:] += earlier
    marks = np.flatnonzero(hashes >> np.uint32(32 - END_BITS) == 0) + 1
    ends, start = [], 0
    while start < len(text):
        at = np.searchsorted(marks, start + SHORTEST)
        stop = min(int(marks[at]) if at < len(marks) else len(text), start + LONGEST)
        ends.append(stop)
        start = stop
    return ends


class Summary(NamedTuple):
    """What a stretch of bytes holds; two neighbours' summaries add up to that of both."""

    points: int
    marked: bool
    head: bytes
    tail: bytes

    def __add__(self, after: Summary) -> Summary:
        marked = self.marked or after.marked or bool(MARKER.search(self.tail + after.head))
        return Summary(self.points + after.points, marked, (self.head + after.head)[:2], (self.tail + after.tail)[-2:])


def _starts(chunk: bytes) -> np.ndarray:
    """Whether a code point starts at each byte of UTF-8."""
    return np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80


def summarized(chunk: bytes) -> Summary:
    return Summary(int(np.count_nonzero(_starts(chunk))), bool(MARKER.search(chunk)), chunk[:2], chunk[-2:])


class Text:
    """A text as a row of chunks with known summaries."""

    def __init__(self, text: bytes, summary=summarized):
        self.text = text
        self.ends = chunk_ends(text)
        summaries = [summary(text[a:b]) for a, b in zip([0, *self.ends], self.ends)]
        self.before = np.cumsum([0, *(s.points for s in summaries)])
        whole = reduce(Summary.__add__, summaries, Summary(0, False, b"", b""))
        self.points, self.marked = whole.points, whole.marked

    def byte_of(self, point: int) -> int:
        """Where the code point with this number starts; the text's end for one past the last."""
        if point == self.points:
            return len(self.text)
        at = int(np.searchsorted(self.before, point, "right")) - 1
        start = self.ends[at - 1] if at else 0
        inside = np.flatnonzero(_starts(self.text[start:self.ends[at]]))
        return start + int(inside[point - self.before[at]])


RESULT = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                       T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                       T.StructField("output", T.StringType())])


@arrow_udf(RESULT)
def _rearranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    summary = lru_cache(KEPT)(summarized)  # lasts for the task
    for text, first, second, form in batches:
        rows = []
        for value, a, b, wanted in zip(text.cast(pa.binary()), first.to_pylist(), second.to_pylist(), form.to_pylist()):
            known = Text(value.as_py() or b"", summary)
            rows.append(_made(known, a, b, wanted))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], RESULT.names)


def _made(known: Text, first: int, second: int, form: str) -> tuple:
    if form == "plain" or not known.points or known.marked:
        return known.points, "plain", None, None, known.text
    low, high = sorted((first % (known.points + 1), second % (known.points + 1)))
    start, stop = known.byte_of(low), known.byte_of(high)
    outer = [(PREFIX, known.text[:start]), (SUFFIX, known.text[stop:])]
    parts = (outer if form == "psm" else outer[::-1]) + [(MIDDLE, known.text[start:stop])]
    return known.points, form, low, high - low, b"".join(mark.encode() + part for mark, part in parts)


def rearranged(docs: DataFrame, seed: int = SEED, share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of (doc_id, text).

    n is the text's code points. form is plain (output is the text), psm (prefix,
    suffix, middle) or spm (suffix, prefix, middle).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(draws[2] % 100 >= share, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    return docs.select("doc_id", _rearranged("text", draws[0], draws[1], form).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "<[PSM]>", 4)  # nothing, two outer parts, the middle
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's cuts, and digests of its output and of the text rebuilt from that."""
    made = rearranged(read(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
