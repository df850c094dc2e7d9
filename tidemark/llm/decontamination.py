"""Find benchmark items in documents by SimHash over item-sized windows.

A window of as many words as an item slides over every document.  Windows get
64-bit SimHash fingerprints of their words.  Fingerprints are cut into blocks,
and tables of the items' blocks, also with one bit flipped, find every window
within the radius.  What they find is verified by the exact similarity of the
word shingles, weighted by their counts.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents
from tidemark.llm.text import Words, buffers, find_words, shingles, slices

#: Blocks of a fingerprint. With one flipped bit in a block allowed, they find all within RADIUS bits.
BLOCKS, BITS = 4, 16
RADIUS = 2 * BLOCKS - 1
#: Items told to all tasks at once; more items take more passes over the documents.
ITEMS_PER_PASS = 20_000
#: Windows have one of a few sizes, each so much larger than the one before.
GROWTH = 1.2


def bit_sums(hashes: np.ndarray, lane: int) -> list[np.ndarray]:
    """Running counts of the 64 bits, packed as ``lane``-bit counters.  Sums overflow into the next counter, but the
    difference of two sums less than ``2**lane`` words apart is exact."""
    ones = np.uint64(sum(1 << k for k in range(0, 64, lane)))
    return [np.append(np.zeros(1, np.uint64), np.cumsum(hashes >> np.uint64(k) & ones)) for k in range(lane)]


def fingerprints(sums: list[np.ndarray], width: int) -> np.ndarray:
    """SimHash of the ``width`` words from each place on: the bits that more than half of them have."""
    lane = len(sums)
    ones = np.uint64(sum(1 << k for k in range(0, 64, lane)))
    lift = ones * np.uint64((1 << lane - 1) - width // 2 - 1)  # brings a majority to the counter's highest bit
    out = np.zeros(len(sums[0]) - width, np.uint64)
    for k, own in enumerate(sums):
        count = own[width:] - own[:-width]
        count += lift
        count >>= np.uint64(lane - 1)
        count &= ones
        count <<= np.uint64(k)
        out |= count
    return out


def lane_bits(width: int) -> int:
    """Counter size for windows of up to ``width`` words."""
    return next(lane for lane in (8, 16, 32, 64) if width < 1 << lane - 1)


@dataclass
class SizeClass:
    """Items whose windows have ``width`` words: each gives the fingerprints of its first and last ``width`` words,
    which begin ``skip`` words into item ``item``.  ``tables[b]`` tells whether a block value is near one of them."""

    width: int
    prints: np.ndarray
    skip: np.ndarray
    item: np.ndarray
    tables: np.ndarray


def size_classes(items: Words) -> list[SizeClass]:
    lengths = np.diff(items.first)
    widths, width = [], 1.0
    while width <= max(lengths, default=0):
        widths.append(int(width))
        width = max(width * GROWTH, int(width) + 1)
    found = []
    for low, high in itertools.pairwise([*widths, 1 << 62]):
        own = np.flatnonzero((lengths >= low) & (lengths < high))
        if len(own):
            item, skip = np.concatenate([own, own]), np.concatenate([np.zeros(len(own), int), lengths[own] - low])
            prints = np.concatenate([fingerprints(bit_sums(items.hashes[a : a + low], lane_bits(low)), low) for a in items.first[item] + skip])
            tables = np.zeros((BLOCKS, 1 << BITS), bool)
            for b in range(BLOCKS):
                value = (prints >> np.uint64(b * BITS)).astype(np.uint16)
                for flip in (0, *(1 << k for k in range(BITS))):
                    tables[b, value ^ np.uint16(flip)] = True
            found.append(SizeClass(low, prints, skip, item, tables))
    return found


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all, each weighted by its count."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def _item_shingles(words: Words, begin: int, end: int, size: int) -> np.ndarray:
    part = Words(words.hashes[begin:end], words.starts[begin:end], words.ends[begin:end], np.array([0, end - begin]))
    value, whole = shingles(part, min(size, end - begin))
    return value[whole]


def find_items(docs: Words, items: Words, classes: list[SizeClass], size: int, least: float) -> list[tuple[int, int, int, float]]:
    """(document, item, first word, similarity) of the best window for each item in each document."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    if not classes or not len(docs.hashes):
        return []
    sums: list[np.ndarray] = []
    owner = docs.texts()
    # How many shingles up to each place are an item's: too few in a window rule out that it is one.
    seen = np.append(0, np.cumsum(np.isin(shingles(docs, size)[0], shingles(items, size)[0])))
    for own in classes:
        if len(docs.hashes) < own.width:
            continue
        if len(sums) != lane_bits(own.width):
            sums = bit_sums(docs.hashes, lane_bits(own.width))
        prints = fingerprints(sums, own.width)
        near = np.zeros(len(prints), bool)
        for b in range(BLOCKS):
            near |= own.tables[b][prints.view("<u2")[b::BLOCKS]]
        near &= owner[: len(prints)] == owner[own.width - 1 :]
        places = np.flatnonzero(near)
        candidates = prints[places]
        for k, fingerprint in enumerate(own.prints):
            length = int(items.first[own.item[k] + 1] - items.first[own.item[k]])
            close = places[np.bitwise_count(candidates ^ fingerprint) <= RADIUS]
            if length >= size:
                begin = np.maximum(close - own.skip[k], 0)
                close = close[seen[np.minimum(begin + length - size + 1, len(seen) - 1)] - seen[begin] >= least * (length - size + 1)]
            for place in close.tolist():
                doc, item = int(owner[place]), int(own.item[k])
                begin = max(place - int(own.skip[k]), int(docs.first[doc]))
                end = min(begin + length, int(docs.first[doc + 1]))
                if best.get((doc, item), (0.0, 0))[0] < 1:
                    alike = _similarity(_item_shingles(docs, begin, end, size), _item_shingles(items, int(items.first[item]), int(items.first[item + 1]), size))
                    if alike >= least and alike > best.get((doc, item), (0.0, 0))[0]:
                        best[doc, item] = alike, begin - int(docs.first[doc])
    return [(doc, item, begin, alike) for (doc, item), (alike, begin) in best.items()]


def contaminated(docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.  Returns doc_id, item_id,
    first_word, n_words and similarity, a row for each item in each document.  Null and empty texts match nothing;
    items with fewer than ``size`` words are compared as one shingle.
    """
    passes = 1 + items.count() // ITEMS_PER_PASS
    found = [_search(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k), size, least) for k in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, items: DataFrame, size: int, least: float) -> DataFrame:
    known = items.select("item_id", "text").orderBy("item_id", "text").toPandas()
    words = find_words(*buffers(pa.array(known["text"], pa.string(), from_pandas=True)), lower=True)
    ids, classes, lengths = known["item_id"].tolist(), size_classes(words), np.diff(words.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hits = find_items(find_words(*buffers(batch.column("text")), lower=True), words, classes, size, least)
            doc = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
            columns = [pa.array([ids[h[1]] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int64()), pa.array([int(lengths[h[1]]) for h in hits], pa.int64()), pa.array([h[3] for h in hits], pa.float64())]
            yield pa.RecordBatch.from_arrays([doc, *columns], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, similarity double")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of the ``benchmark`` table found in ``documents``."""
    return contaminated(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
