"""Exact k-means clustering of vectors with a vantage-point tree over the centroids.

Vectors become integers once and are stored. Each round builds a tree over the
centroids and broadcasts it; tasks find every vector's nearest centroid and
return only sums per centroid, so a round shuffles a few rows per task however
many vectors one cluster holds.

In the tree a node holds one centroid, and how near and how far the centroids
below it on either side are. A search visits nodes in the order of the least
distance still possible there. It ends when that exceeds the best distance
found; a node that could tie is visited. Distances are exact integers, and of
equal ones the smaller centroid number wins.

Vectors of another length, null ones and those that hold a null or a number that
is not finite take no part. Rows that repeat a vec_id are vectors of their own;
a null vec_id counts as an empty one in the choice of the first centroids. With
fewer vectors than clusters every vector is a centroid. Components of 2**17 and
more are refused, as their distances exceed 64 bits. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read, stored

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Vectors times nodes whose least distances are held at once.
HELD = 1 << 20

Tree = dict[str, np.ndarray]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows, exact."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def vantage_tree(centroids: np.ndarray) -> Tree:
    """Nodes over the rows of centroids; node 0 is the root.

    number: the node's centroid; child: its inner and outer node or -1; near and
    far: least and greatest distance from the node's centroid to those of a child.
    """
    k = len(centroids)
    number = np.zeros(k, np.int64)
    child = np.full((k, 2), -1, np.int64)
    near, far = np.zeros((k, 2)), np.zeros((k, 2))
    free, todo = 1, [(0, np.arange(k))]
    while todo:
        node, members = todo.pop()
        # The member farthest from the first one splits the rest best.
        apart = int(_distance(centroids[members], centroids[members[:1]]).argmax())
        number[node] = members[apart]
        rest = np.delete(members, apart)
        distance = np.sqrt(_distance(centroids[rest], centroids[number[node]]).astype(float))
        order = np.argsort(distance, kind="stable")
        for side, part in enumerate(np.split(order, [(len(order) + 1) // 2])):
            if len(part):
                child[node, side] = free
                near[node, side], far[node, side] = distance[part[0]], distance[part[-1]]
                todo.append((free, rest[part]))
                free += 1
    return {"centroids": centroids, "number": number, "child": child, "near": near, "far": far}


def nearest(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid number, squared distance) of each vector's nearest centroid.

    Every vector has its own queue of nodes; all searches take a step at once.
    """
    number, least = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    step = max(1, HELD // len(tree["number"]))
    for first in range(0, len(vectors), step):
        part = slice(first, first + step)
        number[part], least[part] = _search(tree, vectors[part])
    return number, least


def _search(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(vectors))
    queue = np.full((len(vectors), len(tree["number"])), np.inf)
    queue[:, 0] = 0
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    label = np.full(len(vectors), len(tree["number"]))
    while len(rows):
        node = queue[rows].argmin(axis=1)
        bound = queue[rows, node]
        open_ = bound <= np.sqrt(best[rows].astype(float))
        rows, node, bound = rows[open_], node[open_], bound[open_]
        queue[rows, node] = np.inf
        number = tree["number"][node]
        exact = _distance(vectors[rows], tree["centroids"][number])
        closer = (exact < best[rows]) | ((exact == best[rows]) & (number < label[rows]))
        best[rows[closer]], label[rows[closer]] = exact[closer], number[closer]
        distance = np.sqrt(exact.astype(float))
        for side in (0, 1):
            child, near, far = tree["child"][node, side], tree["near"][node, side], tree["far"][node, side]
            least = np.maximum(np.maximum(near - distance, distance - far), bound)
            has = child >= 0
            # A little less than the bound, so rounding never hides a tie.
            queue[rows[has], child[has]] = np.maximum(least - 1e-12 * (distance + far), 0)[has]
    return label, best


def whole_numbers(vector: Column, size: int = SIZE, scale: int = SCALE) -> Column:
    """floor(scale * component) of a vector that takes part, else NULL."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    refused = F.raise_error(F.lit("a vector component is 2**17 or more")).cast("long")
    numbers = F.transform(vector, lambda x: F.when(F.abs(x) < 1 << 17, F.floor(x.cast("double") * scale)).otherwise(refused))
    return F.when((F.size(vector) == size) & usable, numbers)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; an empty cluster keeps its centroid."""
    tree = vectors.sparkSession.sparkContext.broadcast(vantage_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(centroids)
        count = np.zeros(len(centroids), np.int64)
        for batch in batches:
            values = _vectors(batch)
            number, _ = nearest(tree.value, values)
            count += np.bincount(number, minlength=len(count))
            np.add.at(total, number, values)
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(total.ravel()), pa.array(count[cluster])],
            ["cluster", "place", "total", "n"])

    found = vectors.select("vector").mapInArrow(sums, "cluster long, place long, total long, n long")
    # One row for each component of each centroid.
    means = found.groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
    tree.unpersist()
    moved = centroids.copy()
    for row in means:
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              size: int = SIZE, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of each row of (vec_id, embedding) that takes part, final centroids).

    The first centroids are the vectors with the smallest sha256 of ``seed:vec_id``.
    """
    spark = vectors.sparkSession
    kept = stored(vectors.select("vec_id", whole_numbers(F.col("embedding"), size, scale).alias("vector"))
                  .where("vector IS NOT NULL"), "vectors")
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    for _ in range(rounds):
        moved = _moved(kept, centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    tree = spark.sparkContext.broadcast(vantage_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(tree.value, _vectors(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return stored(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's cluster, with the inertia and the centroid's digest."""
    members, centroids = clustered(read(spark, data_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row for each cluster, so both sides joined here are small.
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    total = members.agg(F.sum("distance")).first()[0]
    return members.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
