"""Clustering and hard negatives against brute force over small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import clusters, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(count, width, seed=0):
    """Vectors around a few centres, with repeated, zero, null and unfinished ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, width))
    rows = []
    for k in range(count):
        vector = centres[k % 5] + draw.normal(size=width) * 0.6
        rows.append((k, (vector / np.linalg.norm(vector)).tolist(), int(draw.integers(4))))
    rows += [(count, [0.0] * width, 1), (count + 1, rows[3][1], 2), (count + 2, rows[3][1], rows[3][2]), rows[7], rows[20]]
    return rows + [(count + 3, None, 1), (count + 4, [0.5] * (width - 1) + [None], 1), (count + 5, [math.nan] * width, 1), (count + 6, [math.inf] * width, 1), (count + 7, [0.1], 1)]


def usable(rows, width, scale):
    kept = [r for r in rows if r[1] and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(float(np.float32(x)) * scale) for x in r[1]], r[2]) for r in kept]


def plain_clusters(points, count, rounds):
    order = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in order[:count]]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(p[1], c, strict=True)), k) for k, c in enumerate(centroids)) for p in points]

    for _ in range(rounds):
        found = place()
        for k in range(len(centroids)):
            own = [p[1] for p, (_, c) in zip(points, found, strict=True) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = place()
    each = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((p[0], c, d, each[c], sum(each), digest[c]) for p, (d, c) in zip(points, found, strict=True))


@pytest.mark.parametrize("columns", [4, 5, 16])
def test_clusters_equal_plain_rounds_however_columns_are_sharded(spark, columns, monkeypatch):
    monkeypatch.setattr(clusters, "TILE", 50)
    rows = made_up(300, 12)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"cluster": F.lit("x"), "cells": F.lit(1), "tile": F.lit(2)})
    found = clusters.cluster_vectors(clusters.whole_vectors(table, 12, 64), 12, clusters=6, rounds=3, columns=columns)
    assert sorted(map(tuple, found.collect())) == plain_clusters(usable(rows, 12, 64), 6, 3)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, -0.5], 0), (None, [0.5, -0.4], 0)], SCHEMA)
    found = clusters.cluster_vectors(clusters.whole_vectors(few, 2, 64), 2, clusters=6).collect()
    assert {(r["vec_id"], r["distance"] == 0) for r in found} >= {(1, True)} and len(found) == 3
    assert clusters.cluster_vectors(clusters.whole_vectors(few.limit(0), 2, 64), 2).count() == 0
    assert clusters.cluster_vectors(clusters.whole_vectors(few, 3, 64), 3).count() == 0


def plain_negatives(points, is_anchor, count, share):
    found = []
    for anchor in (p for p in points if is_anchor(p[0])):
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], p[1], strict=True)), p[0], p[2]) for p in points if p[0] != anchor[0])
        for minus, positive, _ in [s for s in scored if s[2] == anchor[2]][:count]:
            fit = [s for s in scored if s[2] != anchor[2] and share * -minus <= 100 * -s[0] <= 100 * -minus][:count]
            found += [(anchor[0], positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [20_000, 9])
def test_hard_negatives_equal_all_pairs(spark, block):
    rows = made_up(400, 8, seed=5) + [(None, [0.3] * 8, 1), (900, [0.3] * 8, None)]
    points = [p for p in usable(rows, 8, 256) if p[0] is not None and p[2] is not None]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"rank": F.lit("x"), "angle": F.lit(1), "norm": F.lit(2)})
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, width=8, directions=6, block=block)
    assert sorted(map(tuple, found.collect())) == plain_negatives(points, lambda k: k % 10 == 0, 5, 80)


def test_hard_negatives_without_anchors_or_rows(spark):
    table = spark.createDataFrame(made_up(30, 8), SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0, width=8).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") >= 0, width=8).count() == 0


def test_only_stretches_that_can_score_are_kept():
    draw = np.random.default_rng(3)
    cells = draw.integers(-200, 200, (500, 8))
    units = np.eye(1, 8)
    norms, angles = hard_negatives.measure(cells, units)
    order = np.argsort(angles[:, 0])
    rows = hard_negatives.Vectors(order, order, cells[order], norms[order], angles[order, 0])
    for anchor in cells[:20]:
        norm, angle = hard_negatives.measure(anchor[None], units)
        for low, high in [(1000, 5000), (-3000, -100), (0, 0), (60_000, 90_000)]:
            first, last = hard_negatives.windows(rows, norm[:, None], angle, np.array([[low]]), np.array([[high]]))
            scores = rows.cells @ anchor
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            assert not len(inside) or (first[0, 0] <= inside[0] and inside[-1] < last[0, 0])
