"""Clustering vectors around centroids, in exact whole numbers.

Components are whole numbers in two's complement.  Bit plane j of a vector holds
bit j of its 64 components as one unsigned 64-bit number.  Two planes ANDed and
popcounted count the components that have both bits, so weighting these counts by
2**(i + j), the sign plane negative, and adding them up gives the exact dot product
of a vector and a centroid; the squared distance follows from it and the two squared
lengths.  Sums of a cluster are counts of bits too, weighted in the same way.

Vectors are packed once and written.  In each round every task adds up its own
vectors by cluster, so one small row per cluster and task is shuffled, however many
vectors a cluster has.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hirelake.llm.common import read, written
from hirelake.llm.vectors import finite, in_steps, matrix

COMPONENTS = 64
#: Components beyond this size could give a squared distance that no long holds.
LARGEST = 1 << 27


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the last one is the sign."""
    worth = np.int64(1) << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def to_planes(rows: np.ndarray) -> np.ndarray:
    """Rows of 64 whole numbers as bit planes, with as many planes as the largest number needs."""
    most = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1)
    if most >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} after scaling")
    bits = rows[:, None, :] >> np.arange(most.bit_length() + 1)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def dots(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Dot product of every vector with every centroid, both as bit planes."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for plane, worth in zip(vectors.T, weights(vectors.shape[1])):
        for other, other_worth in zip(centroids.T, weights(centroids.shape[1])):
            total += worth * other_worth * np.bitwise_count(plane[:, None] & other).astype(np.int64)
    return total


def _packed(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``planes`` of a batch; vectors with fewer planes repeat their sign."""
    column = batch.column("planes")
    sizes = np.diff(column.offsets.to_numpy())
    at = column.offsets.to_numpy()[:-1, None] + np.minimum(np.arange(sizes.max(initial=1)), sizes[:, None] - 1)
    return column.values.to_numpy().view(np.uint64)[at]


@dataclass
class Centroids:
    """Whole-number centroids, numbered by row."""

    rows: np.ndarray

    def nearest(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the first of equally near ones."""
        apart = (self.rows ** 2).sum(1) - 2 * dots(_packed(batch), to_planes(self.rows))
        own = apart.argmin(1)
        return own, apart[np.arange(len(own)), own] + batch.column("length").to_numpy()

    def digests(self) -> list[str]:
        return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in self.rows.tolist()]


def _totals(packed: DataFrame, centroids: Centroids) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distances and summed components of each cluster that has vectors."""

    def run(batches):
        k = len(centroids.rows)
        count, distance, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for batch in batches:
            own, apart = centroids.nearest(batch)
            planes = _packed(batch)
            worth = weights(planes.shape[1])
            for cluster in np.unique(own):
                members = own == cluster
                count[cluster] += members.sum()
                distance[cluster] += apart[members].sum()
                for plane, value in zip(planes[members].T, worth):
                    bits = np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    total[cluster] += value * bits.sum(0, dtype=np.int64)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(count[held]), pa.array(distance[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
            names=["cluster", "n", "distance", "total"])

    parts = packed.mapInArrow(run, "cluster long, n long, distance long, total array<long>")
    sums = [F.sum(F.col("total")[i]) for i in range(COMPONENTS)]
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), F.array(*sums)).collect()
    return {cluster: (n, distance, total) for cluster, n, distance, total in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector with its cluster.

    Vectors with other than 64 components, or with null or non-finite ones, are left
    out.  Components become floor(scale * x).  The first centroids are the vectors
    whose ids come first when hashed with the seed (of rows with one id, the smaller
    vector); with fewer vectors there are fewer clusters, and with none no rows.  An
    emptied cluster keeps its centroid.  A null id is hashed as the empty text.

    Returns ``id_col``, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.
    """
    rows = vectors.filter((F.size(vector_col) == COMPONENTS) & finite(vector_col)).select(
        F.col(id_col).alias("id"), in_steps(vector_col, scale).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = Centroids(np.array([row.vector for row in first], np.int64).reshape(-1, COMPONENTS))

    def pack(batches):
        for batch in batches:
            numbers = matrix(batch.column(1), COMPONENTS)
            planes = to_planes(numbers)
            offsets = np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(planes.ravel().view(np.int64))),
                 pa.array((numbers ** 2).sum(1))], names=["id", "planes", "length"])

    planes = rows.select("id").schema.add("planes", ArrayType(LongType())).add("length", "long")
    packed = written(rows.mapInArrow(pack, planes), "bit-planes")
    for _ in range(rounds if first else 0):
        for cluster, (n, _, total) in _totals(packed, centroids).items():
            centroids.rows[cluster] = [component // n for component in total]

    inertia = {cluster: distance for cluster, (_, distance, _) in _totals(packed, centroids).items()} if first else {}
    whole, digests = sum(inertia.values()), centroids.digests()
    schema = (vectors.select(id_col).schema.add("cluster", "integer").add("distance", "long").add("cluster_inertia", "long")
              .add("inertia", "long").add("centroid_sha256", "string"))

    def assign(batches):
        for batch in batches:
            own, apart = centroids.nearest(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.int32()), pa.array(apart), pa.array([inertia[c] for c in own.tolist()], pa.int64()),
                 pa.array([whole] * len(own), pa.int64()), pa.array([digests[c] for c in own.tolist()])], names=schema.names)

    return packed.mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All stored vectors in 16 clusters after three rounds."""
    return cluster_vectors(read(spark, folder, "embeddings"))
