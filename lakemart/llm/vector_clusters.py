"""Clusters of embedding vectors around centroids, in exact integers.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps
distances apart from a factor of their length. Its first coefficients describe
a vector coarsely, the last ones its details. The search for the nearest
centroid adds up squared differences from coarse to fine. As soon as a
centroid's partial sum exceeds the whole distance to another one, it is out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import saved

DIMENSIONS = 64
LEVELS = (0, 4, 12, 28, DIMENSIONS)  # Where each step of the search starts and ends.
MOST_ROWS = 10_000  # Vectors searched at a time.
# Larger components could make sums exceed 64 bits.
LARGEST = 1 << 24


def _transform() -> np.ndarray:
    """The Walsh-Hadamard matrix, its rows sorted by their number of sign changes."""
    matrix = np.ones((1, 1))
    while len(matrix) < DIMENSIONS:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (np.diff(matrix, axis=1) != 0).sum(axis=1)
    return matrix[np.argsort(changes)]


TRANSFORM = _transform()


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """The transform of integer vectors. Doubles hold all values exactly."""
    return (vectors.astype(np.float64) @ TRANSFORM.T).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller of equally
    near ones) and the squared distance to it."""
    fine, centres = coefficients(vectors), coefficients(centroids)
    sums = np.zeros((len(fine), len(centres)), np.int64)
    left = np.ones(sums.shape, bool)
    limit = None
    for low, high in zip(LEVELS, LEVELS[1:]):
        rows, numbers = np.nonzero(left)
        apart = fine[rows, low:high] - centres[numbers, low:high]
        sums[rows, numbers] += np.einsum("ij,ij->i", apart, apart)
        if limit is None:
            apart = fine - centres[sums.argmin(axis=1)]
            limit = np.einsum("ij,ij->i", apart, apart)[:, None]
        left &= sums <= limit
    sums[~left] = np.iinfo(np.int64).max
    found = sums.argmin(axis=1)
    return found, sums[np.arange(len(sums)), found] // DIMENSIONS


def _integer_vectors(batches: Iterator[pa.RecordBatch], scale: int
                     ) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and scaled integer vectors of the rows without a null or non-finite component."""
    for batch in batches:
        for start in range(0, batch.num_rows, MOST_ROWS):
            part = batch.slice(start, MOST_ROWS)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = values.astype(np.float64).reshape(-1, DIMENSIONS)
            finite = np.isfinite(values).all(axis=1)  # A null component is read as NaN.
            vectors = np.floor(values[finite] * scale)
            if len(vectors):
                if np.abs(vectors).max() > LARGEST:
                    raise ValueError(f"a scaled component exceeds {LARGEST}")
                yield part.column("vec_id").filter(pa.array(finite)), vectors.astype(np.int64)


def _map_vectors(vectors: DataFrame, scale: int, schema: str,
                 convert: Callable[[Iterator[tuple[pa.Array, np.ndarray]]], Iterator[dict]]
                 ) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(_integer_vectors(batches, scale)):
            yield pa.RecordBatch.from_pydict(columns)

    whole = vectors.where(F.size("embedding") == DIMENSIONS)
    return whole.select("vec_id", F.col("embedding").alias("vector")).mapInArrow(run, schema)


def _first_centroids(vectors: DataFrame, id_type: str, clusters: int, scale: int, seed: int
                     ) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    def rows(found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[dict]:
        for ids, whole in found:
            yield {"vec_id": ids, "vector": pa.array(list(whole), pa.list_(pa.int64()))}

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (_map_vectors(vectors, scale, f"vec_id {id_type}, vector array<bigint>", rows)
             .orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect())
    return np.array([r.vector for r in first], np.int64).reshape(-1, DIMENSIONS)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down."""
    def sums(found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[dict]:
        total = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for _, whole in found:
            numbers, _ = nearest(whole, centroids)
            member = (numbers == np.arange(len(centroids))[:, None]).astype(np.float64)
            total[:, 1:] += (member @ whole).astype(np.int64)
            total[:, 0] += np.bincount(numbers, minlength=len(centroids))
        yield {"cluster": np.arange(len(centroids), dtype=np.int32),
               **{f"s{k}": total[:, k] for k in range(DIMENSIONS + 1)}}

    # One row for each cluster and task; the totals are one row for each cluster.
    names = [f"s{k}" for k in range(DIMENSIONS + 1)]
    schema = ", ".join(["cluster int", *(f"{n} bigint" for n in names)])
    totals = _map_vectors(vectors, scale, schema, sums).groupBy("cluster").agg(
        *(F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names)).collect()
    moved = centroids.copy()
    for row in totals:
        size, *whole = (int(row[n]) for n in names)
        if size:
            moved[row.cluster] = [value // size for value in whole]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign each of ``vectors`` (``vec_id, embedding``) to a centroid.

    Components are multiplied by ``scale`` and rounded down. The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``;
    in each round they move to the mean of their vectors, and one without
    vectors stays. Returns ``vec_id, cluster, distance`` (squared) of each
    vector and the final centroids.

    Vectors that are null, have a null or non-finite component or another
    length than 64 are left out. Repeated rows count each time. If there are
    fewer vectors than ``clusters``, each starts a cluster; without any, the
    result is empty. A scaled component over 2^24 is an error. Other columns
    are ignored.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    centroids = _first_centroids(vectors, id_type, clusters, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)

    def assign(found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[dict]:
        for ids, whole in found:
            numbers, distances = nearest(whole, centroids)
            yield {"vec_id": ids, "cluster": numbers.astype(np.int32), "distance": distances}

    return (_map_vectors(vectors, scale, f"vec_id {id_type}, cluster int, distance bigint", assign),
            centroids.tolist())


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """The rows of :func:`cluster_vectors` with the distances summed over each
    cluster and over all, and a digest of each cluster's centroid."""
    assigned = saved(assigned)
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    # One row for each cluster.
    about = assigned.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
