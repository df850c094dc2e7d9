"""Shards of nearly equal size by sampled splitters.

Keys are sampled with a probability in proportion to their rows' sizes.
Quantiles of the sample cut the key space into ranges of about equal size.
Ranges that turn out overfull are subdivided by the row id.  Ranges then fill
the shards, largest first.  Rows with equal keys share a shard unless they
alone exceed a shard's share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents
from tidemark.session import cut_lineage

#: Ranges for each shard at least, the bytes that a range holds at most before more ranges are made, and their limit.
RANGES_PER_SHARD, RANGE_BYTES, MOST_RANGES = 32, 256 << 20, 16384
#: Sampled keys for each range.
SAMPLES = 20
_LAST = (1 << 63) - 1


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' for v in values)})")


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Upper ends of the ranges, from a size-weighted sample of about
    ``SAMPLES * ranges`` keys."""
    step = total / (SAMPLES * ranges)
    draw = F.pmod(F.xxhash64("key", "id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw * step < F.col("size")).groupBy("key").agg(F.sum(F.greatest(F.col("size"), F.lit(step))).alias("weight"))
    share = SAMPLES * step
    before = F.sum("weight").over(Window.orderBy("key"))
    cuts = (
        drawn.select("key", "weight", F.floor(before / share).alias("range"), F.floor((before - F.col("weight")) / share).alias("was"))
        .where((F.col("range") > F.col("was")) | (F.col("weight") * 2 >= share))
        .collect()
    )
    ends = {r["key"] for r in cuts} | {r["key"] - 1 for r in cuts if r["weight"] * 2 >= share and r["key"] > -_LAST}
    return sorted(ends)


def _range_of(key: Column, ends: list[int]) -> Column:
    """Binary search: the number of range ends below the key."""
    bits = max(1, len(ends).bit_length())
    padded = _longs(ends + [_LAST] * ((1 << bits) - 1 - len(ends)))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(padded, at + step - 1) < key, at + step).otherwise(at))


def shard_by_splitters(rows: DataFrame, key: str, row_id: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` and ``size`` are long columns without nulls and sizes are positive; ``row_id`` tells rows of a
    key apart.  ``rows`` is read four times, so pass a narrow or stored table.  Repeated rows each get a slot.
    An empty table gives an empty result.
    """
    total, count = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    if not count:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = min(max(RANGES_PER_SHARD * shards, total // RANGE_BYTES), MOST_RANGES)
    keyed = rows.select(F.col(key).alias("key"), F.col(row_id).alias("id"), F.col(size).alias("size"))
    ends = _splitters(keyed, total, ranges)
    at = _range_of(F.col("key"), ends)
    sizes = {r["range"]: r for r in keyed.groupBy(at.alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    # An overfull range gets as many parts as it holds shares of a range, in bytes or rows.
    parts = [max(1, round(max(r["bytes"] * ranges / total, r["rows"] * ranges / count))) if (r := sizes.get(k)) else 1 for k in range(len(ends) + 1)]
    first = [0]
    for n in parts:
        first.append(first[-1] + n)

    def piece(range_of: Column, id_: Column) -> Column:
        return F.get(_longs(first), range_of) + F.pmod(F.xxhash64(id_), F.get(_longs(parts), range_of))

    filled = {r["piece"]: r for r in keyed.groupBy(piece(at, F.col("id")).alias("piece")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    units = []
    for k, n in enumerate(parts):
        own = [p for p in range(first[k], first[k] + n) if p in filled]
        whole = k in sizes and sizes[k]["bytes"] * shards <= total
        units += [own] if whole else [[p] for p in own]
    loads = [(0, s) for s in range(shards)]
    shard_of, slot_of, next_slot = [0] * first[-1], [0] * first[-1], [0] * shards
    for unit in sorted(units, key=lambda u: -sum(filled[p]["bytes"] for p in u)):
        load, s = heapq.heappop(loads)
        for p in unit:
            shard_of[p], slot_of[p] = s, next_slot[s]
            next_slot[s] += filled[p]["rows"]
            load += filled[p]["bytes"]
        heapq.heappush(loads, (load, s))
    order = Window.partitionBy("__piece").orderBy(key, row_id)
    return (
        rows.withColumn("__piece", piece(_range_of(F.col(key), ends), F.col(row_id)))
        .withColumns({"shard": F.get(_longs(shard_of), F.col("__piece")).cast("int"), "slot": F.get(_longs(slot_of), F.col("__piece")) + F.row_number().over(order) - 1})
        .drop("__piece")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes (a null text has none) plus 16.  Equal texts share a shard
    unless they alone exceed a shard's share.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    )
    placed = shard_by_splitters(cut_lineage(rows), "text_key", "doc_id", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
