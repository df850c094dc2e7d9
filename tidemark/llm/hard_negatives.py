"""Hard negatives for contrastive training, found through angles to reference directions.

Every vector is stored with its norm and its angle to the nearest of a few reference directions, in order of direction
and angle.  If an anchor lies at angle a from a direction and a vector at angle v, the angle between the two is at least
|a - v| and at most a + v.  Times both norms, this bounds their inner product.  So the vectors of a direction that may
score within a wanted range are one stretch of its sorted angles, and only that stretch is scored, in whole numbers.

Anchors are searched in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage, discard

#: Widens angle ranges by more than floating-point angles can be off.
SLACK = 1e-6
#: Beyond every score.
FAR = 1 << 62
PLACED = "vec_id long, label int, cells array<int>, lot double, direction int, angle double, norm double"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Vectors:
    """Rows as arrays; ``angles`` has each row's angle to every direction, or to its own in a stretch of stored rows."""

    ids: np.ndarray
    labels: np.ndarray
    cells: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def measure(cells: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to unit vectors; a zero vector is at a right angle to all."""
    norms = np.sqrt((cells.astype(np.float64) ** 2).sum(1))
    return norms, np.arccos(np.clip(cells @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


def place_vectors(points: DataFrame, width: int, directions: int) -> tuple[DataFrame, np.ndarray]:
    """Store ``points`` by nearest direction and angle; directions are vectors drawn by a hash of their ids."""
    drawn = points.where(F.exists("cells", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id", "cells").limit(directions).collect()
    units = np.array([r["cells"] for r in drawn], np.float64).reshape(-1, width) if drawn else np.eye(1, width)
    units /= np.sqrt((units**2).sum(1))[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = measure(batch.column("cells").flatten().to_numpy().reshape(-1, width), units)
            own = angles.argmin(1)
            added = pa.array(own.astype(np.int32)), pa.array(angles[np.arange(len(own)), own]), pa.array(norms)
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "direction", "angle", "norm"])

    order = ["direction", "angle", "vec_id"]
    placed = points.withColumn("lot", F.rand(7)).mapInArrow(run, PLACED)
    return cut_lineage(placed.repartitionByRange(*order).sortWithinPartitions(*order)), units


def _stretches(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, Vectors]]:
    """Cut stored rows where the direction changes or, between files, the angles start anew."""
    direction, angle, norm, ids, labels = (batch.column(c).to_numpy() for c in ("direction", "angle", "norm", "vec_id", "label"))
    cells = batch.column("cells").flatten().to_numpy().reshape(-1, width).astype(np.int64)
    cuts = np.flatnonzero((np.diff(direction) != 0) | (np.diff(angle) < 0)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if a < b:
            yield direction[a], Vectors(ids[a:b], labels[a:b], cells[a:b], norm[a:b], angle[a:b])


def windows(rows: Vectors, norms: np.ndarray, angles: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows begin and end that may score from ``least`` to ``most`` with anchors of given norms and angles.

    All arrays have a row for each anchor and a column for each range.
    """
    short, long = norms * rows.norms.min(), norms * rows.norms.max()
    product = np.where(least > 0, long, short)
    cosine = np.where(product > 0, least / np.maximum(product, 1), np.where(least > 0, 1, -1))
    reach = np.arccos(np.clip(cosine, -1, 1)) + SLACK
    apart = np.arccos(np.clip(np.where(short > 0, most / np.maximum(short, 1), 1), -1, 1)) - SLACK
    low, high = np.maximum(angles - reach, apart - angles), np.minimum(angles + reach, 2 * np.pi - apart - angles)
    return np.searchsorted(rows.angles, low, "left"), np.searchsorted(rows.angles, high, "right")


def best_in_ranges(placed: DataFrame, anchors: Vectors, least: np.ndarray, most: np.ndarray, same_label: bool, count: int) -> DataFrame:
    """For each anchor and range of scores the ``count`` best rows of the same, or of another label, the anchor left out.

    Returns anchor and wanted (places in ``least``), rank from 1, vec_id and score.
    """
    width, known = anchors.cells.shape[1], placed.sparkSession.sparkContext.broadcast((anchors, least, most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, low, high = known.value
        scores, ids = np.full((*low.shape, count), -FAR), np.zeros((*low.shape, count), np.int64)
        for batch in batches:
            for direction, rows in _stretches(batch, width):
                floor = np.maximum(low, scores[:, :, -1])  # lower scores would not be among the best
                first, last = windows(rows, own.norms[:, None], own.angles[:, direction, None], floor, high)
                first[floor > high] = last[floor > high] = 0
                for i in np.flatnonzero((first < last).any(1)):
                    open_ = np.flatnonzero(first[i] < last[i])
                    a, b = first[i, open_].min(), last[i, open_].max()
                    fit = a + np.flatnonzero(((rows.labels[a:b] == own.labels[i]) == same_label) & (rows.ids[a:b] != own.ids[i]))
                    value = rows.cells[fit] @ own.cells[i]
                    for k in open_:
                        inside = (value >= floor[i, k]) & (value <= high[i, k])
                        if inside.any():
                            s, n = np.append(scores[i, k], value[inside]), np.append(ids[i, k], rows.ids[fit[inside]])
                            order = np.lexsort((n, -s))[:count]
                            scores[i, k], ids[i, k] = s[order], n[order]
        found = np.nonzero(scores > -FAR)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(ids[found]), pa.array(scores[found])], ["anchor", "wanted", "vec_id", "score"])

    best = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "vec_id")
    found = placed.mapInArrow(run, "anchor long, wanted long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, width: int = 64, scale: int = 256, count: int = 5, share: int = 80, directions: int = 16, block: int = 20_000) -> DataFrame:
    """Different-label rows that score nearly as high with an anchor as its positives do.

    ``vectors`` has vec_id, label and embedding; rows match by the inner product of their components times ``scale``,
    rounded down; these must be below 2**25 in size.  An anchor's positives are its ``count`` best rows of its own
    label.  For each, the ``count`` best rows of other labels follow that score at least ``share`` percent of the
    positive's score, and no more than it.  Equal scores are ordered by id.

    Rows take no part if their id, label or vector is null or the vector hasn't ``width`` finite components.  A row with
    the anchor's id is never its match; other repeated rows count each time.  About ``block`` anchors are held in
    memory at once.  Returns RESULT.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") == width) & finite)
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    placed, units = place_vectors(usable.select("vec_id", F.col("label").cast("int").alias("label"), cells.alias("cells")), width, directions)
    blocks = max(1, -(-placed.where(is_anchor).count() // block))
    found = [_mine(placed, placed.where(is_anchor & (F.floor(F.col("lot") * blocks) == k)), units, count, share) for k in range(blocks)]
    discard(placed)
    return reduce(DataFrame.unionByName, found)


def _mine(placed: DataFrame, block: DataFrame, units: np.ndarray, count: int, share: int) -> DataFrame:
    """Negatives of one block of anchors, stored."""
    rows = block.select("vec_id", "label", "cells").toArrow()
    cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(-1, units.shape[1]).astype(np.int64)
    anchors = Vectors(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), cells, *measure(cells, units))
    anywhere = np.full((len(cells), 1), FAR)
    positives = best_in_ranges(placed, anchors, -anywhere, anywhere, True, count).toPandas()  # at most count rows an anchor
    score = np.full((len(cells), count), -1)  # no row fits a negative score's range
    at = positives["anchor"], positives["rank"] - 1
    score[at] = positives["score"]
    negatives = best_in_ranges(placed, anchors, -(-share * score // 100), score, False, count)
    positives["anchor_id"] = anchors.ids[positives["anchor"]]
    names = placed.sparkSession.createDataFrame(
        positives.assign(wanted=positives["rank"] - 1)[["anchor", "wanted", "anchor_id", "vec_id", "score"]], "anchor long, wanted long, anchor_id long, positive_id long, positive_score long"
    )
    matched = negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(names), ["anchor", "wanted"])
    return cut_lineage(matched.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
