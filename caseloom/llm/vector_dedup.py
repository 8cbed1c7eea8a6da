"""Near-duplicate vectors by exact cosine, in tiles ordered along the principal axis.

Unit vectors are turned to their principal axes, so the first few coordinates carry most of
a vector.  Vectors are cut into tiles along the first axis; tiles too far apart on it cannot
hold a pair.  Within a pair of tiles, leading coordinates are multiplied first.  The rest of
a product is at most the product of the remaining lengths, so most pairs are ruled out
early and only survivors are multiplied on, in double precision.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.components import connected_components
from caseloom.llm.storage import stage

_TILE = "tile long, lo double, hi double, ids binary, weights binary, axes binary"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            unit = _matrix(batch["vector"])
            total = total + unit.T @ unit
    if not np.isscalar(total):
        yield pa.record_batch({"products": pa.array([total.tobytes()], pa.binary())})


def _cut_tiles(axes: np.ndarray, size: int):
    """Turn vectors to the principal axes and pack neighbours on the first into tiles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), size):
                part = batch.slice(a, size)
                turned = _matrix(part["vector"]) @ axes
                yield pa.record_batch(
                    {
                        "tile": [secrets.randbits(62)],
                        "lo": [turned[:, 0].min()],
                        "hi": [turned[:, 0].max()],
                        "ids": [part["vec_id"].to_numpy().tobytes()],
                        "weights": [part["weight"].to_numpy().tobytes()],
                        "axes": [turned.tobytes()],
                    }
                )

    return pack


def _near_pairs(a: np.ndarray, b: np.ndarray, threshold: float, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine reaches the threshold."""
    slack = 1e-4  # covers single precision in the first product
    done = min(step, a.shape[1])
    # With the length of the rest as one more coordinate, the product is the bound itself.
    lead_a, lead_b = (np.c_[x[:, :done], np.linalg.norm(x[:, done:], axis=1)].astype(np.float32) for x in (a, b))
    i, j = np.divmod(np.flatnonzero(lead_a @ lead_b.T >= threshold - slack), len(b))
    while done < a.shape[1] and len(i):
        done += step
        found = []
        for k in range(0, len(i), 1 << 18):
            p, q = i[k : k + (1 << 18)], j[k : k + (1 << 18)]
            dot = np.einsum("ij,ij->i", a[p, :done], b[q, :done])
            rest = np.linalg.norm(a[p, done:], axis=1) * np.linalg.norm(b[q, done:], axis=1)
            found.append(dot + rest >= threshold - 1e-12 * (done < a.shape[1]))
        keep = np.concatenate(found)
        i, j = i[keep], j[keep]
    if done == min(step, a.shape[1]):
        keep = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        i, j = i[keep], j[keep]
    return i, j


def _roots(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each node reaches by the links (i, j)."""
    root = np.arange(nodes)
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    return root


def _compare_tiles(threshold: float, step: int):
    """Per vector of two tiles: how many vectors of the other it links with, and a link to pass on."""

    def unpack(pair: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, weights = (np.frombuffer(pair[f"{x}_{side}"].as_buffer(), np.int64) for x in ("ids", "weights"))
        return ids, weights, np.frombuffer(pair[f"axes_{side}"].as_buffer(), np.float64).reshape(len(ids), -1)

    def compare(pair: dict) -> pa.RecordBatch:
        (ids_a, weights_a, a), (ids_b, weights_b, b) = unpack(pair, "a"), unpack(pair, "b")
        same = pair["tile_a"].as_py() == pair["tile_b"].as_py()
        pairs = []
        for start in range(0, len(a), 1024):
            i, j = _near_pairs(a[start : start + 1024], b, threshold, step)
            i += start
            pairs.append((i[i != j], j[i != j]) if same else (i, j))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        links = np.bincount(i, weights_b[j], len(a)), np.bincount(j, weights_a[i], len(b)) * (not same)
        ids = np.r_[ids_a, ids_b]
        root = _roots(i, j + (0 if same else len(a)), len(ids))
        links = np.concatenate(links).astype(np.int64)
        own = np.flatnonzero(links)
        return pa.record_batch({"vec_id": ids[own], "links": links[own], "other": ids[root[own]]})

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield compare({name: batch[name][row] for name in batch.schema.names})

    return compare_all


def _tiles_in_reach(tiles: DataFrame, reach: float) -> DataFrame:
    """Every pair of tiles, each with itself too, that are within ``reach`` on the first axis.

    Tasks read the tiles that they pair where they are stored.  To shuffle them by pair would
    put a copy of each tile on disk for every other tile.
    """
    one, other = (tiles.toDF(*(f"{x}_{side}" for x in tiles.columns)) for side in "ab")
    in_order = F.struct("lo_a", "tile_a") <= F.struct("lo_b", "tile_b")
    pairs = one.join(other.hint("shuffle_replicate_nl"), in_order & (F.col("lo_b") <= F.col("hi_a") + reach))
    return pairs.drop("lo_a", "hi_a", "lo_b", "hi_b")


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = 4096, step: int = 32) -> DataFrame:
    """Links between vectors (vec_id, embedding) whose cosine is ``threshold`` or more.

    Returns for each vector n_links (other vectors linked directly), component_id (the
    smallest id reachable by links, its own included) and kept (whether that is its own).
    A vector that is null, empty, zero, or holds a null or non-finite component links with
    nothing; others link with vectors of their length.  Rows without an id are left out; a
    repeated row counts as another vector of equal id.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("length", F.when(finite & F.exists("vector", lambda x: x != 0), F.size("vector")))
    found = rows.where("length is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for (length,) in rows.where("length is not null").select("length").distinct().orderBy("length").collect():
        sound = rows.where(F.col("length") == length).drop("length")
        found = found.unionByName(_links_of_one_length(sound, threshold, tile, step))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links_of_one_length(sound: DataFrame, threshold: float, tile: int, step: int) -> DataFrame:
    # Equal vectors are compared once and counted by their number.
    keyed = sound.withColumn("key", F.struct(F.xxhash64("vector"), F.hash("vector")))
    first = stage(keyed.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "first")
    members = keyed.select("vec_id", "key").join(first, "key").drop("key")
    distinct = stage(
        keyed.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")), "vectors"
    )
    products = distinct.select("vector").mapInArrow(_scatter, "products binary").toArrow()["products"].to_pylist()
    if products:
        scatter = sum(np.frombuffer(x) for x in products)
        width = int(np.sqrt(len(scatter)))
        axes = np.linalg.eigh(scatter.reshape(width, width))[1][:, ::-1].copy()
    else:
        axes = np.eye(1)
    lead = axes[:, 0].tolist()
    weighted = F.zip_with("vector", F.array(*map(F.lit, lead)), lambda x, y: x * y)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    along = F.aggregate(weighted, F.lit(0.0), lambda s, x: s + x) / length
    ordered = distinct.withColumn("along", along).repartitionByRange("along").sortWithinPartitions("along")
    tiles = stage(ordered.select("vec_id", "weight", "vector").mapInArrow(_cut_tiles(axes, tile), _TILE), "tiles")

    pairs = _tiles_in_reach(tiles, reach=float(np.sqrt(2 - 2 * threshold)) + 1e-9)
    found = stage(pairs.mapInArrow(_compare_tiles(threshold, step), "vec_id long, links long, other long"), "links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = linked.join(components.withColumnRenamed("node", "vec_id"), "vec_id")
    linked = stage(linked.withColumnRenamed("vec_id", "first_id"), "linked")
    return members.join(linked, "first_id", "left").select(
        "vec_id",
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
