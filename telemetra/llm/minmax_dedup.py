"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Every hash function is
evaluated once per shingle and gives two signature values, its minimum and its
maximum, so 100 functions give 200 values. Documents whose signatures agree on
a whole band are candidates; a link is confirmed on the full shingle sets.

Large groups do not need all their pairs. Documents with equal sets are one
class. In each bucket of a band every class is first compared with the bucket's
hubs: of the classes of about one size, the one that shares the most buckets
overall. Most buckets then lie in one component. In those that do not, such as
buckets of texts with a common passage or of distant variants of one text, all
classes are compared with each other on their full sets. Large buckets are split
into blocks and every two blocks meet in one cell, so memory is bounded while all
pairs are covered. A cell counts common shingles by matrix products and returns
fewer links than it has classes, so pairs never become rows.

A null or blank text has no shingles and is linked with nothing. A text with
fewer words than a shingle is one shingle of all its words. Rows that repeat a
doc_id count as copies of it. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.tables import read, stored

HASHES = 100
BAND_ROWS = 5
BANDS = 2 * HASHES // BAND_ROWS
#: Classes and shingles in one block of a large bucket, about.
BLOCK = 512
BLOCK_SHINGLES = 1 << 19
#: Shingles in one matrix product.
WIDTH = 2048
#: Longest run of shingles hashed at once.
CHUNK = 1 << 18
#: Word hashes kept per task before the table starts anew.
WORDS_KEPT = 1 << 19

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None, size: int, words: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; A-Z count as a-z."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(size, len(found))
    shingles = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = _scrambled(shingles + hashes[i:len(found) - width + 1 + i])
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum and maximum of every hash function over each non-empty set, one row per set."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((2 * HASHES, len(sets)), np.uint32)
    for i in range(HASHES):
        values = shingles * _FACTORS[i] + _SHIFTS[i]
        out[2 * i] = np.minimum.reduceat(values, starts)
        out[2 * i + 1] = np.maximum.reduceat(values, starts)
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row of signatures."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = _scrambled(keys + bands[:, :, i])
    return keys.view(np.int64)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()

        def rows(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(signatures(full))) if full else iter(())
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "bands"])

        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                sets.append(shingle_hashes(text.as_py(), size, words))
                held += len(sets[-1])
                if held >= CHUNK:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(ids, sets)

    return sketch


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, band keys) of every row."""
    return docs.select("doc_id", "text").mapInArrow(
        _sketch(size), "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            found = [shingle_hashes(text.as_py(), size, words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["class", "shingles"])

    return sets


def spanning_links(component: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) between similar sets of different components, enough to connect all that are linked."""
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    again = values[1:] == values[:-1]
    shared = np.append(again, False) | np.insert(again, 0, False)
    first = ~np.insert(again, 0, False)[shared]
    column, owner = np.cumsum(first) - 1, owner[shared]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(first.sum()), WIDTH):
        part = slice(*np.searchsorted(column, [start, start + WIDTH]))
        grid = np.zeros((len(sets), column[part][-1] - start + 1), np.float32)
        grid[owner[part], column[part] - start] = 1
        common += (grid @ grid.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    linked &= component[:, None] != component
    links, reached = [], np.zeros(len(sets), bool)
    for root in np.flatnonzero(linked.any(axis=1)):
        todo = [] if reached[root] else [root]
        reached[root] = True
        while todo:
            i = todo.pop()
            new = np.flatnonzero(linked[i] & ~reached)
            reached[new] = True
            todo.extend(new)
            links.extend((int(i), int(j)) for j in new)
    return links


def _linked_cells(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            cell = pa.Table.from_batches(parts)
            ids = cell.column("class").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            found = np.array(spanning_links(cell.column("component").to_numpy(), sets, percent), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ids[found].min(axis=1)), pa.array(ids[found].max(axis=1))], ["a", "b"])

        last, parts = None, []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
            for start, stop in zip(starts, [*starts[1:], len(cells)]):
                if parts and cells[start] != last:
                    yield links(parts)
                    parts = []
                last = cells[start]
                parts.append(batch.slice(start, stop - start))
        if parts:
            yield links(parts)

    return link


def _similar(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, own = _WordHashes(), None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i in range(batch.num_rows):
                if a[i] != last:
                    last, own = a[i], shingle_hashes(batch.column(2)[i].as_py(), size, words)
                other = shingle_hashes(batch.column(3)[i].as_py(), size, words)
                both = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                             ["a", "b", "linked"])

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    joined = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
              .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a"))
    checked = joined.select("a", "b", "a_text", "b_text").mapInArrow(
        _similar(size, percent), "a long, b long, linked boolean")
    return checked.where("linked").select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): component_id is the smallest doc_id linked through any chain."""
    sketch = stored(sketches(docs, size), "sketches")
    classes = sketch.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("class"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    banded = classes.select("class", "n", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")

    popular = members.groupBy("class").agg(F.sum("members").alias("popularity"))
    ranked = members.join(popular, "class")
    # Sizes within the threshold of each other are at most two steps apart.
    step = F.floor(F.log("n") / (math.log(101 / percent) / 2))
    hubs = ranked.groupBy("bucket", step.alias("step")).agg(
        F.max(F.struct("popularity", -F.col("class"), "n")).alias("hub")).select(
        "bucket", F.explode(F.sequence(F.col("step") - 2, F.col("step") + 2)).alias("step"),
        (-F.col("hub.col2")).alias("a"), F.col("hub.n").alias("a_n"))
    near_size = f"100 * least(n, a_n) >= {percent} * greatest(n, a_n)"
    first = members.withColumn("step", step).join(hubs, ["bucket", "step"]).where(near_size).where("a <> class").select(
        F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b")).distinct()
    first = stored(first, "candidates")

    candidates = members.select("class").distinct()
    texts = stored(docs.select("doc_id", "text").join(candidates, F.col("doc_id") == F.col("class"), "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    links = stored(_confirmed(first, texts, size, percent), "links")
    grouped = connected_components(links)

    labelled = stored(members.join(grouped, F.col("class") == F.col("id"), "left").select(
        "bucket", "class", "n", F.coalesce("component", "class").alias("component")), "buckets")
    # Two classes alone in a bucket have met, one as the other's hub. Buckets of the same classes count once.
    split = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.sum("n").alias("shingles"), F.bit_xor(F.xxhash64("class")).alias("who")).where("low < high AND members > 2")
    split = split.groupBy("members", "shingles", "who").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    own, other = F.pmod(F.xxhash64("class"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (labelled.join(split, "bucket").select("bucket", "class", "component", "blocks", own.alias("own"), other.alias("other"))
             .where("own <> other OR blocks = 1")
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "class", "component"))
    cells = stored(cells, "cells")
    sets = texts.join(cells.select("class").distinct(), F.col("doc_id") == F.col("class"), "left_semi").select(
        "doc_id", "text").mapInArrow(_sets(size), "class long, shingles binary")
    more = stored(cells.join(sets, "class").select("cell", "class", "component", "shingles").repartition("cell")
                  .sortWithinPartitions("cell").mapInArrow(_linked_cells(percent), "a long, b long"), "links")
    component = connected_components(links.union(more))

    ids = sketch.join(classes.select("digest", "class"), "digest", "left").join(
        component, F.col("class") == F.col("id"), "left")
    return ids.select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; columns as in docs.

    Rows that share a doc_id are one document and stay or go together, each different text once.
    Rows without a doc_id cannot be told apart by it, so they all stay."""
    groups = near_duplicates(docs, size, percent).where("doc_id = component_id").select(
        F.col("doc_id").alias("kept_id")).distinct()
    # Dealt by doc_id alone, so that the join below needs no further shuffle of the texts.
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")) \
        .repartition("doc_id").dropDuplicates(["doc_id", "text_hash"])
    kept = rows.join(groups, F.col("doc_id") == F.col("kept_id"), "left_semi").select("row.*")
    return kept.union(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on 4-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), size=4).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
