"""Approximate nearest neighbours with robustly pruned graphs.

Distinct vectors are dealt to shards by hash. Each shard builds a directed graph
in growing batches: a greedy beam search over the graph so far proposes a
vector's neighbours, and pruning drops a candidate when a kept one is closer to
it, by a relaxation factor, than the vector itself. What is kept points in
diverse directions, so a beam search reaches any region in few steps. Every
query searches every shard; scores are computed anew in double precision.

Equal vectors are one graph node that carries its smallest ids, as many as an
answer can hold, so a very common vector costs one node. Vectors that are null,
zero, or hold null or non-finite components take no part, nor do vectors of
another length than most. A table without such vectors gives an empty result.
Rows that repeat a vec_id count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import read, stored

NEIGHBOURS = 5
QUERY_STEP = 50
#: Distinct vectors in one shard, about.
SHARD_ROWS = 8192
DEGREE = 28
BEAM = 56
RELAX = 1.2
BATCH = 512


class Graph:
    """Neighbour lists over unit vectors; distances are 1 - cosine."""

    def __init__(self, vectors: np.ndarray):
        self.x = vectors
        self.links = np.full((len(vectors), DEGREE), -1, np.int32)
        centre = vectors.mean(axis=0)
        self.entry = int(np.argmax(vectors @ centre))
        rest = np.random.default_rng(1).permutation(len(vectors))
        rest = rest[rest != self.entry]
        done = 0
        while done < len(rest):  # batches grow with the graph
            batch = rest[done:done + min(BATCH, max(1, done))]
            done += len(batch)
            found, far = self.search(vectors[batch], BEAM)
            self._set(batch, found, far)
            self._link_back(batch)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that a beam search from the entry reaches: ids (-1: none) and distances, sorted."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int32)
        far = np.full((len(queries), beam), np.inf, np.float32)
        fresh = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.x) + 1), bool)  # the last column stands for no node
        ids[:, 0], far[:, 0], fresh[:, 0] = self.entry, 1 - queries @ self.x[self.entry], True
        seen[:, self.entry] = seen[:, -1] = True
        while True:
            going = np.flatnonzero(fresh.any(axis=1))
            if not len(going):
                break
            at = np.where(fresh[going], far[going], np.inf).argmin(axis=1)
            fresh[going, at] = False
            near = self.links[ids[going, at]]
            new = ~seen[going[:, None], near]
            seen[going[:, None], near] = True
            distance = 1 - np.matmul(self.x[near], queries[going][:, :, None])[:, :, 0]
            all_far = np.concatenate([far[going], np.where(new, distance, np.inf)], axis=1)
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            own = rows[:len(going)]
            ids[going] = np.concatenate([ids[going], near], axis=1)[own, best]
            fresh[going] = np.concatenate([fresh[going], new], axis=1)[own, best]
            far[going] = all_far[own, best]
        order = np.argsort(far, axis=1)
        ids, far = ids[rows, order], far[rows, order]
        return np.where(np.isfinite(far), ids, -1), far

    def _set(self, nodes: np.ndarray, found: np.ndarray, far: np.ndarray) -> None:
        """Give nodes the candidates that robust pruning keeps."""
        far = np.where((found < 0) | (found == nodes[:, None]), np.inf, far)
        between = self.x[found]
        between = 1 - np.matmul(between, between.transpose(0, 2, 1))
        rows = np.arange(len(nodes))
        self.links[nodes] = -1
        for i in range(DEGREE):
            nearest = far.argmin(axis=1)
            alive = np.isfinite(far[rows, nearest])
            if not alive.any():
                break
            self.links[nodes[alive], i] = found[rows, nearest][alive]
            far[(RELAX * between[rows, nearest] <= far) & alive[:, None]] = np.inf
            far[rows, nearest] = np.inf

    def _link_back(self, nodes: np.ndarray) -> None:
        """Add the reverse of the nodes' links; lists that overflow are pruned."""
        to = self.links[nodes].ravel()
        source = np.repeat(nodes, DEGREE)[to >= 0]
        to = to[to >= 0]
        order = np.argsort(to, kind="stable")
        targets, first, count = np.unique(to[order], return_index=True, return_counts=True)
        for part in range(0, len(targets), BATCH):
            t, width = targets[part:part + BATCH], int(min(count[part:part + BATCH].max(), 2 * DEGREE))
            place = first[part:part + BATCH, None] + np.arange(width)
            inside = np.arange(width) < count[part:part + BATCH, None]
            incoming = np.where(inside, source[order][np.minimum(place, len(order) - 1)], -1)
            known = (incoming[:, :, None] == self.links[t][:, None, :]).any(axis=2)
            both = np.concatenate([self.links[t], np.where(known, -1, incoming)], axis=1)
            both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            fits = (both >= 0).sum(axis=1) <= DEGREE
            self.links[t[fits]] = both[fits, :DEGREE]
            if not fits.all():
                over, wide = t[~fits], both[~fits]
                self._set(over, wide, 1 - np.matmul(self.x[wide], self.x[over][:, :, None])[:, :, 0])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=-1) / (np.sqrt((a * a).sum(axis=-1)) * np.sqrt((b * b).sum(axis=-1)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


HITS = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64())])


def _search_shard(answers: int):
    def search(key: tuple[pa.Scalar, ...], nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not nodes.num_rows or not queries.num_rows:
            return HITS.empty_table()
        nodes = nodes.sort_by("node")
        ids, vectors = nodes.column("node").to_numpy(), _matrix(nodes.column("vector"))
        graph = Graph(_unit(vectors))
        asked, given = queries.column("query").to_numpy(), _matrix(queries.column("vector"))
        out = []
        for i in range(0, len(asked), BATCH):
            found = graph.search(_unit(given[i:i + BATCH]), BEAM)[0][:, :2 * answers]
            row, place = np.nonzero(found >= 0)
            hit = found[row, place]
            out.append(pa.table([asked[i + row], ids[hit], cosines(given[i + row], vectors[hit])], schema=HITS))
        return pa.concat_tables(out)

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).dropDuplicates(["vec_id"])
    length = rows.agg(F.mode(F.size("vector"), True).alias("length"))
    return rows.join(F.broadcast(length), F.size("vector") == F.col("length")).select("vec_id", "vector")


def nearest(vectors: DataFrame, step: int = QUERY_STEP, answers: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest other rows of each row whose vec_id is divisible by step."""
    rows = stored(usable(vectors), "vectors")
    # An answer holds the query's own vector at most once, so answers + 1 ids of equal vectors are enough.
    ranked = rows.withColumn("i", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    nodes = stored(ranked.where(F.col("i") <= answers + 1).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = 1 + nodes.count() // SHARD_ROWS

    queries = rows.where(F.col("vec_id") % step == 0).join(nodes.select("vector", "node"), "vector").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("query"), "vector")
    asked = queries.select("query", "vector").dropDuplicates(["query"]).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "vector")
    hits = dealt.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
        _search_shard(answers), "query long, node long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    top = hits.withColumn("i", F.row_number().over(best)).where(F.col("i") <= 2 * answers)
    listed = top.join(nodes.select("node", "ids"), "node").select("query", "score", "ids")
    lists = listed.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))
    flat = F.flatten(F.transform("near", lambda n: F.transform(
        n["ids"], lambda i: F.struct((-n["score"]).alias("far"), i.alias("vec_id")))))
    others = F.slice(F.array_sort(F.filter(flat, lambda n: n["vec_id"] != F.col("query_id"))), 1, answers)
    return (queries.select("query_id", "query").join(lists, "query")
            .select("query_id", F.posexplode(others).alias("place", "n"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(read(spark, data_dir, "embeddings"))
