"""Removal of passages that an earlier document already holds.

Every byte covered by a 50-byte string that also starts in a document with a
smaller doc_id is removed; all strings are judged on the input.

Equal strings are found by sorting suffixes. Documents are dealt to groups by
id, and the smallest hash of the 16-byte strings inside a 50-byte window names
the window's anchor. Equal windows have equal anchors, so windows only have to
be compared where an anchor occurs in several documents:

1. each group sends the distinct anchors it has to shards by hash;
2. each shard returns the anchors that several groups sent;
3. each group sends the text around repeated anchors, distinct texts once;
4. each shard sorts the suffixes at each anchor by merging runs. Two suffixes
   are compared by the length of their common start, found by binary search
   over prefix polynomial hashes. Neighbours that agree for 50 bytes are
   verified byte by byte;
5. each group removes what the shards found in smaller documents.

A copy in the same group is settled there, so a passage that very many
documents share is sent once per group. A short phrase may stand in very many
documents with different text around it. Where an anchor has more than
``CROWDED`` different texts around it, each 50-byte string there goes to the
shard that its own hash names, so only equal strings meet. Memory is bounded by
the group size and the longest document.

A null or empty text has no bytes and keeps none; texts under 50 bytes stay
whole. Rows that repeat a doc_id are not earlier than each other, so they keep
their text. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read

LENGTH = 50
GRAM = 16
#: Text bytes in one group of documents, about.
GROUP_BYTES = 8 << 20
#: Text bytes whose windows are hashed at once, and suffixes sorted at once.
SLICE = 1 << 17
SORTED = 1 << 17
#: Different texts around one anchor that a shard compares by sorting their suffixes.
CROWDED = 10_000

U64 = np.uint64
Key = tuple[pa.Scalar, ...]
_BASE = U64(0x2545F4914F6CDD1D)
_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U64)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base to the power 0, 1, ..., n - 1, modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE + 1), base, U64)
        factors[0] = 1
        have = _powers[int(base)] = np.cumprod(factors)
    return have


def scrambled(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> U64(31))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(29)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(32)
    return x


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text; any substring's hash follows in constant time."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.sums = np.zeros(len(text) + 1, U64)
        np.cumsum(_BYTES[text] * _power(_BASE, len(text))[:len(text)], out=self.sums[1:])
        self.shift = _power(_INVERSE, len(text) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        out = self.sums[length:] - self.sums[:-length]
        out *= self.shift[:len(out)]
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at a and b, up to LENGTH."""
        before_a, before_b, shift_a, shift_b = self.sums[a], self.sums[b], self.shift[a], self.shift[b]
        known = np.zeros(len(a), np.int64)
        step = 1 << LENGTH.bit_length() - 1
        while step:
            longer = np.minimum(known + step, LENGTH)
            same = (self.sums[a + longer] - before_a) * shift_a == (self.sums[b + longer] - before_b) * shift_b
            known = np.where(same, longer, known)
            step //= 2
        return known

    def less(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at a sorts before that at b; equal ones where ties is true."""
        known = self.common(a, b)
        at = np.minimum(known, LENGTH - 1)
        return np.where(known == LENGTH, ties, self.text[a + at] < self.text[b + at])


def merge_sorted(hashes: PrefixHashes, suffixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of the suffixes, sorted within each group (start, size) by bottom-up mergesort.

    All runs of one width are merged together: a suffix's place is its place in
    its own run plus its rank in the neighbouring run, found by binary search.
    """
    order = np.arange(len(suffixes))
    base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        act = np.flatnonzero(size > width)
        local, first = act - base[act], base[act]
        pair = local // (2 * width) * (2 * width)
        left = local - pair < width
        other = np.where(left, pair + width, pair)
        low, high = np.zeros(len(act), np.int64), np.clip(size[act] - other, 0, width)
        own = suffixes[order[act]]
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            there = suffixes[order[first[todo] + other[todo] + middle]]
            before = hashes.less(there, own[todo], ~left[todo])
            low[todo] = np.where(before, middle + 1, low[todo])
            high[todo] = np.where(before, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        new = order.copy()
        new[first + pair + (local - pair) % width + low] = order[act]
        order = new
        width *= 2
    return order


class Blocks:
    """Runs of windows with a common anchor in a group's documents, ordered by doc_id.

    start and stop bound the run's text; anchor is the hash at position ``at``.
    """

    def __init__(self, documents: pa.Table):
        order = pc.sort_indices(documents.column("doc_id"))
        self.table = documents.drop_columns("text").take(order)
        self.ids = self.table.column("doc_id").to_numpy()
        texts = [b"" if t is None else t for t in documents.column("text").take(order).to_pylist()]
        self.edges = np.cumsum([0, *map(len, texts)])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        n = len(texts)
        del texts
        # Rows that repeat a doc_id count as one document.
        self.rank = np.unique(self.ids, return_inverse=True)[1]
        parts, first = [], 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(self.edges, self.edges[first] + SLICE, "right")) - 1)
            parts.append(self._slice(first, min(last, n)))
            first = min(last, n)
        names = ("anchor", "key", "start", "stop", "at", "row")
        empty = [np.empty(0, U64)] * 2 + [np.empty(0, np.int64)] * 4
        for name, values in zip(names, map(np.concatenate, zip(empty, *parts))):
            setattr(self, name, values)
        self.doc = self.rank[self.row] if len(self.row) else self.row

    def strings(self, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(key, start, block) of every 50-byte string in the blocks ``among``, part by part."""
        for i in range(0, len(among), SLICE // 64):
            part = among[i:i + SLICE // 64]
            size = self.stop[part] - self.start[part]
            local = np.cumsum(size) - size
            hashes = PrefixHashes(self.text[np.arange(size.sum()) + np.repeat(self.start[part] - local, size)])
            n = size - LENGTH + 1
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield (scrambled(hashes.of(np.repeat(local, n) + inside, LENGTH)), np.repeat(self.start[part], n) + inside,
                   np.repeat(part, n))

    def _slice(self, first: int, last: int) -> tuple[np.ndarray, ...]:
        low, high = self.edges[first], self.edges[last]
        text = self.text[low:high]
        if len(text) < LENGTH:
            return (np.empty(0, U64),) * 2 + (np.empty(0, np.int64),) * 4
        hashes = PrefixHashes(text)
        grams = scrambled(hashes.all_of(GRAM))
        bits = U64(len(text).bit_length())
        least = grams >> bits
        least <<= bits
        least |= np.arange(len(grams), dtype=U64)  # of equal strings, the first is the anchor
        span, width = 1, LENGTH - GRAM + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        at = (least & ((U64(1) << bits) - U64(1))).astype(np.int64)
        sizes = np.diff(self.edges[first:last + 1])
        whole = np.repeat(self.edges[first + 1:last + 1] - low, sizes)[:len(at)] - np.arange(len(at)) >= LENGTH
        new = whole.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
        end = whole.copy()
        end[:-1] &= new[1:] | ~whole[1:]
        start, stop = np.flatnonzero(new), np.flatnonzero(end) + LENGTH
        rows = np.searchsorted(self.edges, start + low, "right") - 1
        return (grams[at[start]], scrambled(hashes.of(start, stop - start)), start + low, stop + low, at[start] + low, rows)


def _dealt(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(shard, order of its rows, columns of its rows) for each shard present."""
    order = np.argsort(shard, kind="stable")
    ends = np.flatnonzero(np.diff(shard[order], append=-1))
    for a, b in zip([0, *(ends[:-1] + 1)], ends + 1):
        yield int(shard[order[a]]), order[a:b], *[c[order[a:b]] for c in columns]


def _shard_of(anchor: np.ndarray, shards: int) -> np.ndarray:
    return ((anchor >> U64(32)) % U64(shards)).astype(np.int64)


def _numbers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


# Half of each anchor's hash: in the few cases where two of a shard agree, a few texts more are compared.
# "around" counts the different texts around each.
ANCHORS = pa.schema([("grp", pa.int64()), ("shard", pa.int64()), ("anchors", pa.binary()), ("around", pa.binary())])
# "crowded" is null for the texts around anchors. For single strings it holds their
# anchors; each string is then an anchor of its own.
TEXTS = pa.schema([("grp", pa.int64()), ("shard", pa.int64()), ("anchors", pa.binary()), ("docs", pa.binary()),
                   ("shape", pa.binary()), ("texts", pa.binary()), ("crowded", pa.binary())])
# For single strings, "windows" holds the smallest document of the group in which the string is a repeat.
FOUND = pa.schema([("grp", pa.int64()), ("keys", pa.binary()), ("windows", pa.binary()), ("crowded", pa.binary())])


def _counted_anchors(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors in order, and how many different texts are around each."""
    order = np.lexsort((blocks.key, blocks.anchor))
    anchor, key = blocks.anchor[order], blocks.key[order]
    first = np.diff(anchor, prepend=~anchor[:1]) != 0
    different = first | (np.diff(key, prepend=~key[:1]) != 0)
    starts = np.flatnonzero(first)
    return anchor[starts], np.add.reduceat(different, starts, dtype=np.int32) if len(starts) else np.empty(0, np.int32)


def _send_anchors(shards: int):
    def send(key: Key, documents: pa.Table) -> pa.Table:
        anchors, around = _counted_anchors(Blocks(documents))
        return _table([(key[0].as_py(), s, a.astype(np.uint32).tobytes(), n.tobytes())
                       for s, _, a, n in _dealt(_shard_of(anchors, shards), anchors, around)], ANCHORS)

    return send


def _repeated_anchors(key: Key, sent: pa.Table) -> pa.Table:
    groups, anchors = sent.column("grp").to_pylist(), _numbers(sent.column("anchors"), np.uint32)
    values, of, counts = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
    around = np.bincount(of, np.concatenate(_numbers(sent.column("around"), np.int32)), len(values))
    around = np.minimum(around, np.iinfo(np.int32).max).astype(np.int32)
    rows, first = [], 0
    for g, a in zip(groups, anchors):
        own = of[first:first + len(a)]
        first += len(a)
        own = own[counts[own] > 1]
        if len(own):
            rows.append((g, key[0].as_py(), values[own].tobytes(), around[own].tobytes()))
    return _table(rows, ANCHORS)


def _distinct(blocks: Blocks, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the blocks ``among``: the first of each distinct text, and for each block the document that is first."""
    order = among[np.lexsort((blocks.doc[among], blocks.key[among]))]
    new = np.diff(blocks.key[order], prepend=~blocks.key[order[:1]]) != 0
    firsts = order[new]
    owner = np.empty(len(blocks.key), np.int64)
    owner[order] = blocks.doc[firsts][np.cumsum(new) - 1]
    return firsts, owner


def _crowded_strings(blocks: Blocks, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, block) of each distinct string in the blocks ``among``, in the two smallest documents that hold it.

    Where the first of the two is no repeat, the second and all later ones are.
    """
    parts = [tuple(x[_two_smallest(part[0], blocks.doc[part[2]])] for x in part) for part in blocks.strings(among)]
    key, start, block = (np.concatenate(x) for x in zip(*parts))
    kept = _two_smallest(key, blocks.doc[block])
    return key[kept], start[kept], block[kept]


def _two_smallest(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    order = np.lexsort((doc, key))
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    order = order[new | (np.diff(doc[order], prepend=-1) != 0)]  # one row for each string and document
    new = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
    return order[np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order))) < 2]


def _send_texts(shards: int):
    def send(key: Key, documents: pa.Table, repeated: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return TEXTS.empty_table()
        blocks = Blocks(documents)
        elsewhere = np.concatenate([np.empty(0, U64), *[
            (U64(s) << U64(32)) | a for s, a in zip(repeated.column("shard").to_pylist(), _numbers(repeated.column("anchors"), np.uint32))]])
        around = np.concatenate([np.empty(0, np.int32), *_numbers(repeated.column("around"), np.int32)])
        order = np.lexsort((blocks.doc, blocks.anchor))
        anchor, doc = blocks.anchor[order], blocks.doc[order]
        several = anchor[1:][(anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])]
        sent = (_shard_of(blocks.anchor, shards).astype(U64) << U64(32)) | blocks.anchor.astype(np.uint32)
        among = np.flatnonzero(np.isin(sent, elsewhere) | np.isin(blocks.anchor, several))
        firsts, _ = _distinct(blocks, among)
        here, n = _counted_anchors(blocks)
        crowded = np.isin(sent[firsts], elsewhere[around > CROWDED]) | np.isin(blocks.anchor[firsts], here[n > CROWDED])
        rows = []

        def add(shard, anchors, block, start, stop, at, crowd):
            for s, _, a, i, start, stop, at in _dealt(shard, anchors, block, start, stop, at):
                shape = np.stack([at - start, stop - start]).astype(np.uint8)
                sizes = shape[1].astype(np.int64)
                inside = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
                rows.append((key[0].as_py(), s, a.tobytes(), blocks.ids[blocks.row[i]].tobytes(), shape.tobytes(),
                             blocks.text[inside].tobytes(), blocks.anchor[i].tobytes() if crowd else None))

        i = firsts[~crowded]
        add(_shard_of(blocks.anchor[i], shards), blocks.anchor[i], i, blocks.start[i], blocks.stop[i], blocks.at[i], False)
        if crowded.any():
            keys, start, i = _crowded_strings(blocks, firsts[crowded])
            add(_shard_of(keys, shards), keys, i, start, start + LENGTH, start, True)
        return _table(rows, TEXTS)

    return send


def _check_equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> None:
    """Compare the bytes of strings that have equal hashes."""
    for i in range(0, len(a), SLICE // 16):
        part = slice(i, i + SLICE // 16)
        inside = np.minimum(np.arange(size[part].max()), size[part, None] - 1)
        if not (text[a[part, None] + inside] == text[b[part, None] + inside]).all():
            raise ArithmeticError("two different strings have the same hash")


def earlier_windows(anchor: np.ndarray, doc: np.ndarray, ahead: np.ndarray, size: np.ndarray, text: np.ndarray):
    """(key, windows) of each text: bit t of windows tells that its string at t starts in a smaller document.

    Texts lie one after another; ``ahead`` bytes of each lie before its anchor.
    Equal texts are settled at once; suffixes are sorted only at anchors that
    have different texts around them.
    """
    offset = np.cumsum(size) - size
    keys, windows = np.zeros(len(doc), U64), np.zeros(len(doc), U64)
    for i in range(0, len(doc), SLICE // 64):
        part = slice(i, i + SLICE // 64)
        first = offset[part][0]
        hashes = PrefixHashes(text[first:offset[part][-1] + size[part][-1]])
        keys[part] = scrambled(hashes.of(offset[part] - first, size[part]))
    order = np.lexsort((doc, keys, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    again = np.flatnonzero(~new)
    _check_equal(text, offset[order[again - 1]], offset[order[again]], size[order[again]])
    firsts = order[new]  # of each distinct text, the row with the smallest document
    of = np.cumsum(new) - 1
    every = (U64(1) << (size - LENGTH + 1).astype(U64)) - U64(1)
    copies = doc[order] > doc[firsts][of]
    windows[order[copies]] = every[order[copies]]

    name = anchor[firsts]
    alone = np.ones(len(name), bool)
    alone[1:] &= name[1:] != name[:-1]
    alone[:-1] &= name[1:] != name[:-1]
    mixed = np.flatnonzero(~alone)
    found = np.zeros(len(firsts), U64)
    count = np.cumsum((size - LENGTH + 1)[firsts[mixed]])
    ends = np.flatnonzero(np.diff(name[mixed], append=~name[mixed[-1:]]) != 0) + 1
    done = 0
    while done < len(mixed):
        # As many whole anchors as SORTED suffixes hold, but one at least.
        fit = np.searchsorted(count, (count[done - 1] if done else 0) + SORTED, "right")
        at = max(np.searchsorted(ends, fit, "right") - 1, np.searchsorted(ends, done, "right"))
        part = mixed[done:ends[at]]
        done = int(ends[at])
        rows = firsts[part]
        found[part] = _sorted_windows(anchor[rows], doc[rows], ahead[rows], offset[rows], size[rows], text)
    own = ~copies
    windows[order[own]] = found[of[own]]
    return keys, windows


def _sorted_windows(anchor, doc, ahead, offset, size, text) -> np.ndarray:
    """The windows of distinct texts whose strings start in a smaller document, by sorting suffixes."""
    local = np.cumsum(size) - size
    hashes = PrefixHashes(text[np.arange(size.sum()) + np.repeat(offset - local, size)])
    n = size - LENGTH + 1
    owner = np.repeat(np.arange(len(size)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    # Equal windows lie at the same distance from equal anchors.
    place = inside - ahead[owner]
    order = np.lexsort((place, anchor[owner]))
    owner, inside, place = owner[order], inside[order], place[order]
    suffix, name = local[owner] + inside, anchor[owner]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1])
    starts = np.flatnonzero(new)
    order = merge_sorted(hashes, suffix, starts, np.diff(starts, append=len(new)))
    owner, inside, suffix = owner[order], inside[order], suffix[order]
    near = np.flatnonzero(~new)
    same = near[hashes.of(suffix[near - 1], LENGTH) == hashes.of(suffix[near], LENGTH)]
    _check_equal(hashes.text, suffix[same - 1], suffix[same], np.full(len(same), LENGTH))
    new[:] = True
    new[same] = False
    runs = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(doc[owner], runs), np.diff(runs, append=len(new)))
    hit = least < doc[owner]
    windows = np.zeros(len(size), U64)
    np.bitwise_or.at(windows, owner[hit], U64(1) << inside[hit].astype(U64))
    return windows


def _sort_suffixes(key: Key, sent: pa.Table) -> pa.Table:
    groups, crowded = sent.column("grp").to_pylist(), sent.column("crowded").to_pylist()
    anchors, docs = _numbers(sent.column("anchors"), U64), _numbers(sent.column("docs"), np.int64)
    shape = np.concatenate([s.reshape(2, -1) for s in _numbers(sent.column("shape"), np.uint8)], axis=1).astype(np.int64)
    keys, windows = earlier_windows(np.concatenate(anchors), np.concatenate(docs), shape[0], shape[1],
                                    np.concatenate(_numbers(sent.column("texts"), np.uint8)))
    rows, first = [], 0
    for g, d, c in zip(groups, docs, crowded):
        hit = np.flatnonzero(windows[first:first + len(d)])
        if len(hit):
            found = keys[first + hit].tobytes()
            if c is None:
                rows.append((g, found, windows[first + hit].tobytes(), None))
            else:
                rows.append((g, found, d[hit].tobytes(), np.frombuffer(c, U64)[hit].tobytes()))
        first += len(d)
    return _table(rows, FOUND)


def _cover_crowded(blocks: Blocks, found: pa.Table, covered: np.ndarray) -> None:
    """Count the single strings found in smaller documents into ``covered``."""
    keys, since = (np.concatenate(_numbers(found.column(c), k)) for c, k in (("keys", U64), ("windows", np.int64)))
    order = np.lexsort((since, keys))
    order = order[np.diff(keys[order], prepend=~keys[order[:1]]) != 0]
    keys, since = keys[order], since[order]
    anchors = np.unique(np.concatenate(_numbers(found.column("crowded"), U64)))
    for key, start, block in blocks.strings(np.flatnonzero(np.isin(blocks.anchor, anchors))):
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = start[(keys[at] == key) & (blocks.ids[blocks.row[block]] >= since[at])]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + LENGTH, -1)


def removed_bytes(blocks: Blocks, found: pa.Table) -> np.ndarray:
    """For each byte of the group's text, whether it is removed."""
    single = found.filter(pc.is_valid(found.column("crowded")))
    found = found.filter(pc.is_null(found.column("crowded")))
    found_keys, found_windows = (np.concatenate([np.empty(0, U64), *_numbers(found.column(c), U64)]) for c in ("keys", "windows"))
    covered = np.zeros(len(blocks.text) + 1, np.int32)
    if len(blocks.key):
        _, owner = _distinct(blocks, np.arange(len(blocks.key)))
        own = owner == blocks.doc
        copies = np.flatnonzero(~own)  # their text is in a smaller document of the group
        np.add.at(covered, blocks.start[copies], 1)
        np.add.at(covered, blocks.stop[copies], -1)
        if len(found_keys):
            order = np.argsort(found_keys)
            at = np.minimum(np.searchsorted(found_keys[order], blocks.key), len(order) - 1)
            hit = np.flatnonzero(own & (found_keys[order][at] == blocks.key))
            windows = found_windows[order][at[hit]]
            for t in range(LENGTH - GRAM + 1):
                starts = blocks.start[hit[(windows >> U64(t)) & U64(1) == 1]] + t
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + LENGTH, -1)
        if single.num_rows:
            _cover_crowded(blocks, single, covered)
    return np.cumsum(covered[:-1], out=covered[:-1]) > 0


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string())])


def _kept(documents: pa.Table, found: pa.Table) -> Iterator[tuple[Blocks, int, np.ndarray, bytes]]:
    """Of each document: its row in the blocks' table, which bytes are removed, and those that stay."""
    if documents.num_rows:
        blocks = Blocks(documents)
        removed = removed_bytes(blocks, found)
        for i in range(len(blocks.ids)):
            part = slice(blocks.edges[i], blocks.edges[i + 1])
            yield blocks, i, removed[part], blocks.text[part][~removed[part]].tobytes()


def _measure(key: Key, documents: pa.Table, found: pa.Table) -> pa.Table:
    rows = []
    for blocks, i, gone, kept in _kept(documents, found):
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) and gone[0])
        rows.append((int(blocks.ids[i]), len(gone), len(gone) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return _table(rows, RESULT)


def _shorten(key: Key, documents: pa.Table, found: pa.Table) -> pa.Table:
    rows, texts = documents.select(["row"]).slice(0, 0), []
    for blocks, _, _, kept in _kept(documents, found):
        rows = blocks.table.select(["row"])
        texts.append(kept.decode("utf-8", "ignore"))
    return rows.append_column("text", pa.array(texts, pa.string()))


def _with_findings(docs: DataFrame, *columns):
    """The documents in groups, beside what the shards found for each group."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    groups = 1 + size // GROUP_BYTES
    by_group = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("grp"), "doc_id",
                           F.col("text").cast("binary").alias("text"), *columns).groupBy("grp")
    anchors = by_group.applyInArrow(_send_anchors(groups), "grp long, shard long, anchors binary, around binary")
    repeated = anchors.groupBy("shard").applyInArrow(_repeated_anchors, "grp long, shard long, anchors binary, around binary")
    texts = by_group.cogroup(repeated.groupBy("grp")).applyInArrow(
        _send_texts(groups), "grp long, shard long, anchors binary, docs binary, shape binary, texts binary, crowded binary")
    found = texts.groupBy("shard").applyInArrow(_sort_suffixes, "grp long, keys binary, windows binary, crowded binary")
    return by_group.cogroup(found.groupBy("grp"))


def measured_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row."""
    return _with_findings(docs).applyInArrow(
        _measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows and columns of docs with shortened texts; a character that loses a byte goes as a whole."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    kind = docs.select(others).schema["row"].dataType.simpleString()
    short = _with_findings(docs, others).applyInArrow(_shorten, f"row {kind}, text string")
    return short.select(*["text" if c == "text" else f"row.{c}" for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and the digest of what stays."""
    return measured_repeats(read(spark, data_dir, "documents"))
