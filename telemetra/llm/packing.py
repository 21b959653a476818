"""Pack tokenized documents into sequences of fixed length.

The number of pieces of each length, at most ``capacity`` numbers however large
the corpus, is all that the plan needs. Large lengths are split into groups of
equal cardinality and rounded up to their group's longest; with so few sizes,
full sequences are found by exact subset sums and each layout is repeated as
often as the groups last. The actual lengths then take their places, and the
small pieces go, longest first, to the sequences whose free space they fit best.
Ranks of the pieces within their length map them to the plan's places.

Every document becomes its token ids and an end id; a null or empty text is the
end id alone. Only documents over the capacity are cut. Equal rows are packed
once each. Pieces of one length are ranked in many buckets, so a very common
length is no hot spot. An empty table gives an empty plan and result.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import read, stored

CAPACITY = 1024
END_ID = 2
#: Pieces up to this length fill gaps; longer ones are planned by groups.
SMALL = 256
GROUPS = 512
#: Pieces in one ranking bucket, about.
BUCKET = 20_000
#: Words whose ids a task keeps before it starts anew.
WORDS_KEPT = 1 << 19
RANKS = "byte_bpe_50k.tiktoken"
#: Names the texts that are one token wherever they stand.
TOKENIZER = "byte_bpe_50k.json"
#: How the vocabulary's texts are split into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that other white space, or the start of the text, precedes.
WIDE_GAP = re.compile(r"\s |\A ")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of a space and a word, as little-endian 32-bit numbers.

    Merges never cross a space that follows a character other than white space,
    so texts are encoded word by word and frequent words only once. Texts that
    hold an added token, such as an end mark, are encoded as a whole.
    """

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encoded(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode(text, allowed_special="all"))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids = self.encoded(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        if WIDE_GAP.search(text) or self.added.search(text):
            return self.encoded(text)
        first, *words = text.split(" ")
        return self.encoded(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(folder: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(folder)


def cut(n_ids: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than the capacity."""
    first = n_ids % capacity or capacity
    if n_ids <= capacity:
        return [(0, n_ids)]
    return [(0, first)] + [(start, capacity) for start in range(first, n_ids, capacity)]


def tokenized(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every row's text: (doc_id, piece, start, length, ids_crc32)."""
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.ids(text.as_py() or "") + end
                for i, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, i, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [part.split()[0] for part in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def grouped_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, int, list[list[int]]]]:
    """Equal-cardinality groups of lengths, longest first: (rounded size, pieces, [[length, count], ...])."""
    share = max(1, -(-sum(counts.values()) // groups))
    out: list[tuple[int, int, list[list[int]]]] = []
    runs, held = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            take = min(left, share - held)
            runs.append([length, take])
            held, left = held + take, left - take
            if held == share:
                out.append((runs[0][0], held, runs))
                runs, held = [], 0
    if held:
        out.append((runs[0][0], held, runs))
    return out


def fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The fullest sequence that holds group ``first``: pieces per group, by exact subset sums."""
    room = capacity - sizes[first]
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            wider = (reach | reach << sizes[g]) & mask
            if wider == reach:
                break
            steps.append((g, reach))
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {first: 1}
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen[g] = chosen.get(g, 0) + 1
            total -= sizes[g]
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY, small: int = SMALL, groups: int = GROUPS) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, lengths in each), for so many pieces of each length."""
    out: list[tuple[int, tuple[int, ...]]] = []
    grouped = grouped_sizes({k: v for k, v in counts.items() if k > small}, groups)
    sizes, left, runs = [g[0] for g in grouped], [g[1] for g in grouped], [g[2] for g in grouped]
    for first in range(len(sizes)):
        while left[first]:
            layout = fullest(sizes, left, first, capacity)
            times = min(left[g] // m for g, m in layout.items())
            slots = []  # one run of actual lengths for each place of the layout
            for g, m in layout.items():
                left[g] -= times * m
                for _ in range(m):
                    need, slot = times, []
                    while need:
                        run = runs[g][-1]
                        take = min(need, run[1])
                        slot.append([run[0], take])
                        run[1] -= take
                        need -= take
                        if not run[1]:
                            runs[g].pop()
                    slots.append(slot)
            while slots[0]:
                same = min(slot[-1][1] for slot in slots)
                out.append((same, tuple(slot[-1][0] for slot in slots)))
                for slot in slots:
                    slot[-1][1] -= same
                    if not slot[-1][1]:
                        slot.pop()
    free: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for times, lengths in out:
        free.setdefault(capacity - sum(lengths), []).append((times, lengths))
    rooms = sorted(free)

    def put(room: int, times: int, lengths: tuple[int, ...]) -> None:
        if times:
            if room not in free:
                insort(rooms, room)
                free[room] = []
            free[room].append((times, lengths))

    for length in sorted((k for k in counts if k <= small), reverse=True):
        need = counts[length]
        while need:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(capacity, -(-need // (capacity // length)), ())
                continue
            room = rooms[at]
            times, lengths = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            each = min(room // length, need)
            used = min(times, need // each)
            put(room, times - used, lengths)
            put(room - each * length, used, lengths + (length,) * each)
            need -= used * each
    return [(times, lengths) for room in rooms for times, lengths in free[room] if lengths]


def places(layouts: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Where pieces go by length and rank: arrays sorted by (length, first rank)."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in layouts:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def packed(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its sequence_id and offset.

    tokenizer_dir holds the vocabulary's rank file and its description on every
    executor; it defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = stored(tokenized(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    table = places(plan(counts, capacity))
    buckets = 1 + sum(counts.values()) // BUCKET

    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = (spread.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).drop("n"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = spread.withColumn("own", F.row_number().over(own)).join(before, ["length", "bucket"]).select(
        *[part.split()[0] for part in PIECES.split(", ")], (F.col("before") + F.col("own") - 1).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(table["key"], (length << 48) + rank, side="right") - 1
            sequence = table["sequence"][at] + rank - table["rank"][at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(table["offset"][at])],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(placed, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(read(spark, data_dir, "documents"))
