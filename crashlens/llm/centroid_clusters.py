"""Grouping vectors around centroids in exact integer arithmetic.

Each vector keeps its dot products with all centroids. When centroids move, only the components that changed
are multiplied and added to the stored products; the squared distances follow from these and from
the lengths of vector and centroid. As centroids settle, fewer components change and a round costs less. All
numbers are integers, so the result depends neither on the order of rows nor on how they are divided among tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import dropped, stored

#: Integers per unit of a component.
SCALE = 256
#: Components are smaller than this in size, so that squared distances fit into 64 bits.
LIMIT = float(1 << 18)


def integer_vectors(vectors: DataFrame, size: int, key: str, vector: str) -> DataFrame:
    """(key, parts): the usable vectors, with every component x as floor(SCALE * x)."""
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].alias("vector"))
    # Spark orders NaN above every number, so this leaves out what isn't finite too.
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    parts = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return rows.where((F.size("vector") == size) & usable).select("key", parts.alias("parts"))


def first_centroids(rows: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes, in that order; a NULL key comes last."""
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    chosen = rows.orderBy(code.asc_nulls_last(), "parts").limit(count).select("parts").collect()
    return np.array([r.parts for r in chosen], np.int64)


def assigned(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` after its centroids have changed: new products, nearest centroid and squared distance."""
    lengths = (centroids * centroids).sum(axis=1)

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            products = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for c, moved in enumerate(change):
                changed = np.flatnonzero(moved)
                if len(changed):
                    products[:, c] += parts[:, changed] @ moved[changed]
            distances = (parts * parts).sum(axis=1)[:, None] + lengths - 2 * products
            nearest = distances.argmin(axis=1)
            starts = pa.array(np.arange(batch.num_rows + 1) * len(centroids), pa.int32())
            columns = [
                batch.column("key"), batch.column("parts"), pa.ListArray.from_arrays(starts, pa.array(products.ravel())),
                pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(nearest)), nearest]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "parts", "products", "cluster", "distance"])

    kind = state.schema["key"].dataType.simpleString()
    schema = f"key {kind}, parts array<int>, products array<bigint>, cluster int, distance bigint"
    return state.select("key", "parts", "products").mapInArrow(update, schema)


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of their vectors; those without vectors stay."""
    sums = [F.sum(F.col("parts")[i]).alias(f"sum_{i}") for i in range(centroids.shape[1])]
    found = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        found[row.cluster] = [total // row.n for total in row[2:]]
    return found


def cluster_vectors(
    vectors: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) for every usable vector, and the centroids.

    A vector is usable if it has exactly ``size`` components, all finite and smaller than 2^18 in size; others
    have no row. Components become integers, 256 to a unit. Centroids start at ``count`` vectors chosen by
    a hash of seed and key, or at all if there are fewer, and move ``rounds`` times to the mean of the vectors nearest
    to them; ``distance`` is the squared Euclidean distance in integer units. Of equally near centroids
    the one with the smaller number is taken. Repeated rows count as often as they occur, further columns are
    ignored, and without usable vectors there are no rows and no centroids.
    """
    rows = integer_vectors(vectors, size, key, vector)
    centroids = first_centroids(rows, count, seed)
    products = F.array_repeat(F.lit(0).cast("bigint"), len(centroids)).alias("products")
    state, change = rows.select("key", "parts", products), centroids
    if not len(centroids):
        return state.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    state = stored(assigned(state, centroids, change), "cluster-state")
    for _ in range(rounds):
        target = moved(state, centroids)
        centroids, change = target, target - centroids
        if not change.any():
            break
        earlier, state = state, stored(assigned(state, centroids, change), "cluster-state")
        dropped(earlier)
    return state.select(F.col("key").alias(key), "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the distances summed over cluster and table and a digest of the centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = [(c, sums[c], sum(sums.values()), ",".join(map(str, centroids[c].tolist()))) for c in sorted(sums)]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    clusters = clusters.select("cluster", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    # One row for each of at most 40 centroids.
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
