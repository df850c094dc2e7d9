"""K-means on integer vectors, sharded by columns.

Vectors are cut into tiles of rows and each tile into blocks of columns.  A task holds some columns of some vectors and
needs only that slice of the centroids, so neither wide vectors nor many centroids have to fit one task.  Partial
distances of the blocks are added up by tile, which gives the nearest centroid; then each block of columns averages its
own slice.  All sums are whole numbers, so results don't depend on how the work was divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.session import cut_lineage, discard

#: Most rows in a tile, and the size that no component may reach, so that distances fit 64 bits.
TILE, LIMIT = 4096, 1 << 26
BLOCKS = "tile long, shard int, ids array<long>, kind string, cells binary"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, width: int, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``cells``, the vector's components times ``scale`` rounded down, of vectors with ``width`` finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size(column) == width) & finite).select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("cells"))


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    low, high = (values.min(), values.max()) if values.size else (0, 0)
    return next(values.astype(kind) for kind in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)


def cut_blocks(points: DataFrame, width: int, columns: int) -> DataFrame:
    """Store vectors as blocks: up to TILE rows by ``columns`` columns; the first shard's blocks also hold the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                cells = part.column("cells").flatten().to_numpy().reshape(-1, width)
                if np.abs(cells).max() >= LIMIT:
                    raise ValueError(f"a scaled component is {LIMIT} or more in size")
                for shard, first in enumerate(range(0, width, columns)):
                    own = _small(cells[:, first : first + columns])
                    ids = None if shard else part.column("vec_id").to_pylist()
                    row = {"tile": tile, "shard": shard, "ids": ids, "kind": own.dtype.str, "cells": own.tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema)
                tile += 1

    schema = pa.schema([("tile", pa.int64()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("kind", pa.string()), ("cells", pa.binary())])
    return cut_lineage(points.mapInArrow(run, BLOCKS))


def _cells(block: Row, columns: int) -> np.ndarray:
    return np.frombuffer(block["cells"], block["kind"]).reshape(-1, columns).astype(np.int64)


def nearest(blocks: DataFrame, slices: dict[int, np.ndarray]) -> DataFrame:
    """The number of each vector's nearest centroid and the squared distance, as arrays by tile.

    ``slices`` has each shard's columns of the centroids.
    """
    known = blocks.sparkSession.sparkContext.broadcast(slices)

    def partial(block: Row) -> tuple[int, np.ndarray]:
        own = known.value[block["shard"]]
        cells = _cells(block, own.shape[1])
        return block["tile"], _small((cells**2).sum(1)[:, None] - 2 * (cells @ own.T) + (own**2).sum(1))

    def settle(total: tuple[int, np.ndarray]) -> tuple[int, bytes, bytes]:
        tile, distances = total
        return tile, distances.argmin(1).astype(np.int32).tobytes(), distances.min(1).astype(np.int64).tobytes()

    sums = blocks.rdd.map(partial).reduceByKey(lambda a, b: _small(a.astype(np.int64) + b))
    return cut_lineage(blocks.sparkSession.createDataFrame(sums.map(settle), "tile long, near binary, distance binary"))


def average(blocks: DataFrame, near: DataFrame, slices: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Each shard's slice of the new centroids: means rounded down, and the old values where a centroid has no vector."""
    count, sizes = len(slices[0]), {shard: own.shape[1] for shard, own in slices.items()}

    def gather(block: Row) -> tuple[int, np.ndarray]:
        member = (np.frombuffer(block["near"], np.int32) == np.arange(count)[:, None]).astype(np.int64)
        return block["shard"], np.column_stack([member @ _cells(block, sizes[block["shard"]]), member.sum(1)])

    sums = blocks.join(near, "tile").rdd.map(gather).reduceByKey(np.add).collectAsMap()  # as large as the centroids
    return {shard: np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), slices[shard]) for shard, own in sums.items()}


def cluster_vectors(points: DataFrame, width: int, clusters: int = 16, rounds: int = 3, columns: int = 16) -> DataFrame:
    """Cluster the rows of ``points`` (vec_id, cells) by ``rounds`` rounds of Lloyd's method.

    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of ``1:<vec_id>``; of equal distances the
    smaller centroid number wins.  Returns RESULT, a row for each row of ``points``: repeated rows count each time, and
    rows without an id are clustered but never are first centroids.  With fewer vectors than clusters there are as many
    clusters as vectors; without any id, no rows.  ``columns`` is the width of a shard.
    """
    spark = points.sparkSession
    drawn = points.where("vec_id IS NOT NULL").orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "cells").limit(clusters).collect()
    if not drawn:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r["cells"] for r in drawn], np.int64)
    slices = {shard: centroids[:, first : first + columns] for shard, first in enumerate(range(0, width, columns))}
    blocks = cut_blocks(points, width, columns)
    near = nearest(blocks, slices)
    for _ in range(rounds):
        slices = average(blocks, near, slices)
        discard(near)
        near = nearest(blocks, slices)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(tile["ids"], pa.int64()), pa.array(np.frombuffer(tile["near"], np.int32)), pa.array(np.frombuffer(tile["distance"], np.int64))], ["vec_id", "cluster", "distance"])

    placed = blocks.where("shard = 0").select("tile", "ids").join(near, "tile").mapInArrow(name, "vec_id long, cluster int, distance long")
    inertia = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}  # one row a cluster
    final = np.hstack([slices[shard] for shard in sorted(slices)]).tolist()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in final]
    summary = spark.createDataFrame([(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the ``embeddings`` table's vectors of 64 components, in steps of 1/64, into 16 clusters."""
    return cluster_vectors(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64, 64), 64)
