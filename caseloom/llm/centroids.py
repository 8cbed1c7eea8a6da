"""Centroid clustering of vectors in exact integer arithmetic.

Vectors are stored once in a lossless dictionary form: each batch cuts its dimensions into
blocks, lists the distinct subvectors of a block and keeps a code per vector.  A round
measures every distinct subvector against every centroid once; the distance of a vector is
the sum of what its codes say.  Only sums per centroid leave a batch, so the driver sees a few
numbers however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.storage import stage

_CODED = "ids binary, known binary, widths binary, sizes binary, subvectors binary, codes binary"
#: Components beyond this would overflow the 64-bit distance of a vector of a few hundred dimensions.
_LARGEST = 1 << 26


def encode_blocks(vectors: np.ndarray, share: float = 0.25) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of dimensions as (distinct subvectors, code of every vector), in order.

    Neighbouring blocks are joined as long as the distinct subvectors of the joined block are
    at most ``share`` of the vectors: repeated vectors end in few wide blocks, scattered ones
    in single dimensions.
    """
    blocks = []
    for column in vectors.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    joined = True
    while joined:
        joined, old, blocks = False, blocks, []
        while old:
            (left, a), *old = old
            if old and max(len(left), len(old[0][0])) <= share * len(vectors):
                right, b = old[0]
                pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
                if len(pairs) <= share * len(vectors):
                    left, a = np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes
                    old, joined = old[1:], True
            blocks.append((left, a))
    return blocks


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller one of a tie, and the squared distance."""
    total, start = 0, 0
    for subvectors, codes in blocks:
        part = centroids[:, start : start + subvectors.shape[1]]
        start += subvectors.shape[1]
        total = total + ((subvectors[:, None, :] - part[None, :, :]) ** 2).sum(2)[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _encode(scale: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1 << 16) for b in batches for at in range(0, len(b), 1 << 16)):
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            vectors = np.floor(scale * flat.reshape(len(batch), -1))
            if np.abs(vectors).max() > _LARGEST:
                raise ValueError(f"a component is beyond {_LARGEST / scale:g}, so distances would overflow")
            blocks = encode_blocks(vectors.astype(np.int64))
            ids = batch["vec_id"]
            yield pa.record_batch(
                {
                    "ids": [ids.fill_null(0).to_numpy().tobytes()],
                    "known": [ids.is_valid().to_numpy(zero_copy_only=False).tobytes()],
                    "widths": [np.array([x.shape[1] for x, _ in blocks], np.int32).tobytes()],
                    "sizes": [np.array([len(x) for x, _ in blocks], np.int32).tobytes()],
                    "subvectors": [b"".join(x.astype(np.int32).tobytes() for x, _ in blocks)],
                    "codes": [b"".join(c.astype(np.uint16).tobytes() for _, c in blocks)],
                }
            )

    return encode


def _decode(batch: pa.RecordBatch, row: int) -> list[tuple[np.ndarray, np.ndarray]]:
    widths, sizes = (np.frombuffer(batch[x][row].as_py(), np.int32) for x in ("widths", "sizes"))
    codes = np.frombuffer(batch["codes"][row].as_py(), np.uint16).reshape(len(widths), -1)
    values = np.split(np.frombuffer(batch["subvectors"][row].as_py(), np.int32), np.cumsum(widths * sizes)[:-1])
    return [(v.reshape(n, w).astype(np.int64), c) for v, n, w, c in zip(values, sizes, widths, codes)]


def _sum_clusters(centroids: np.ndarray):
    """Per batch and cluster: vectors, their summed distance (dimension -1) and sum of each dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        for batch in batches:
            for row in range(len(batch)):
                blocks = _decode(batch, row)
                cluster, distance = nearest(blocks, centroids)
                sums, start = np.zeros((k, width + 1), np.int64), 1
                np.add.at(sums[:, 0], cluster, distance)
                for subvectors, codes in blocks:
                    times = np.zeros((k, len(subvectors)), np.int64)
                    np.add.at(times, (cluster, codes), 1)
                    sums[:, start : start + subvectors.shape[1]] = times @ subvectors
                    start += subvectors.shape[1]
                yield pa.record_batch(
                    {
                        "cluster": np.repeat(np.arange(k), width + 1),
                        "dimension": np.tile(np.arange(-1, width), k),
                        "n": np.repeat(np.bincount(cluster, minlength=k), width + 1),
                        "total": sums.ravel(),
                    }
                )

    return add_up


def _totals(coded: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    parts = coded.mapInArrow(_sum_clusters(centroids), "cluster long, dimension long, n long, total long")
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    return {
        (r.cluster, r.dimension): (r.n, int(r.total))
        for r in parts.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), exact).collect()
    }


def _assign(centroids: np.ndarray, inertia: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    own = np.array(inertia, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cluster, distance = nearest(_decode(batch, row), centroids)
                ids = np.frombuffer(batch["ids"][row].as_py(), np.int64)
                yield pa.record_batch(
                    {
                        "vec_id": pa.array(ids, mask=~np.frombuffer(batch["known"][row].as_py(), bool)),
                        "cluster": cluster.astype(np.int32),
                        "distance": distance,
                        "cluster_inertia": own[cluster],
                        "inertia": np.full(len(ids), own.sum()),
                        "centroid_sha256": pa.array(digests[cluster].tolist(), pa.string()),
                    }
                )

    return assign


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Clusters of the vectors (vec_id, embedding) that have ``width`` finite components.

    A component x counts as the integer floor(scale * x).  The first centroids are the vectors
    whose ``<seed>:<vec_id>`` has the smallest SHA-256; each round assigns every vector to its
    nearest centroid and moves the centroid to the floor of its vectors' mean.  All arithmetic
    is exact, so results depend neither on partitions nor on the order of rows.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256.  Other vectors (null, of another length,
    with a null or non-finite component) are left out.  A repeated row counts each time, and of
    rows with one id the smaller vector is the earlier centroid; a row without an id is clustered
    too but seeds last.  With fewer vectors than clusters each one seeds; an empty table gives
    an empty result.  A component beyond 2**26 / scale is an error, since distances would overflow.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("vector") == width) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(scale * np.array([r.vector for r in first]).reshape(-1, width)).astype(np.int64)
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result)

    coded = stage(rows.mapInArrow(_encode(scale), _CODED), "coded-vectors")
    for _ in range(rounds):
        moved = centroids.copy()
        for (cluster, dimension), (n, total) in _totals(coded, centroids).items():
            if n and dimension >= 0:
                moved[cluster, dimension] = total // n
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved
    totals = _totals(coded, centroids)
    return coded.mapInArrow(_assign(centroids, [totals[c, -1][1] for c in range(len(centroids))]), result)
