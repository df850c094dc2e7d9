"""Exact Jaccard join of word n-gram sets that uses relations between sets.

Sets are compared only if they share one of their rarest shingles.  Sets that
share such a shingle form a group around its smallest set, its leader.  First
each set is compared with one leader, which connects most copies.  Groups that
are then still in several pieces are compared whole, but for sets whose counts
rule out a link between pieces.  There, sets lie in order of size, so that the lists of an inverted index are entered at the first set
large enough, and the overlaps of a set are derived from those of a similar set
by the few shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.documents import read_documents
from tidemark.llm.text import buffers, find_words, free_memory, mix, slices
from tidemark.session import cut_lineage, discard

#: About the bytes of text that are compared at once.
PART_BYTES = 8 << 20
#: A shingle in one of so many documents is frequent; so many of them are told to all tasks. Both only decide the order in which shingles are looked at.
FREQUENT, MOST_FREQUENT = 1000, 200_000


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and where each text's begin.

    The long shingles of a text, which are rare, come first.  Fewer words than ``size`` make one shingle.
    """
    words = find_words(*buffers(column), lower=True)
    counts = np.diff(words.first)
    n = len(words.hashes)
    value, length = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    inside = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the text's end
    for k in range(min(size, n)):
        there = inside[: n - k] > k
        value[: n - k] += there * mix(words.hashes[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
        length[: n - k] += there * (words.ends - words.starts)[k:]
    value = (255 - np.minimum(length, 255)).astype(np.uint64) << np.uint64(56) | mix(value) >> np.uint64(8)
    sets = [np.unique(value[a : max(b - size + 1, min(a + 1, b))]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64))


def _keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set's content; 0 for empty sets."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(values)))
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)), 0).view(np.int64)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """For each document its set's key and size; besides, shingles that a task sees often, with a null key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), size)
            common, counts = np.unique(values, return_counts=True)
            often = counts >= max(3, batch.num_rows // FREQUENT)
            common, counts = common[often].view(np.int64), counts[often]
            none = pa.nulls(len(common), pa.int64())
            _, bounds = buffers(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_keys(values, first)), pa.array(np.diff(first)), pa.array(np.diff(bounds)), pa.array(_sketches(values, first)), pa.nulls(batch.num_rows, pa.int64())], names)
            yield pa.RecordBatch.from_arrays([none, none, pa.array(counts), none, pa.nulls(len(common), pa.binary()), pa.array(common)], names)

    names = ["doc_id", "key", "n", "bytes", "sketch", "shingle"]
    return docs.mapInArrow(run, "doc_id long, key long, n long, bytes long, sketch binary, shingle long")


def _prefixes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """The rarest shingles of every set, one of which any set within the threshold must share."""
    ascending = np.argsort(frequent)
    known = frequent[ascending]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), size)
            keys, counts = _keys(values, first), np.diff(first)
            # Frequent shingles come last, the most frequent one at the end; `frequent` lists them that way round.
            rank = np.full(len(values), -1)
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                rank = np.where(known[at] == values, len(known) - ascending[at], -1)
            owner = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((rank, owner))
            place = np.arange(len(values)) - first[owner]
            chosen = place < counts[owner] - -(-counts[owner] * percent // 100) + 1
            new = np.zeros(len(counts), bool)
            new[np.unique(keys, return_index=True)[1]] = True
            chosen &= new[owner]
            yield pa.RecordBatch.from_arrays([pa.array(values[order][chosen].view(np.int64)), pa.array(keys[owner][chosen])], ["shingle", "key"])

    return docs.select("text").mapInArrow(run, "shingle long, key long")


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes of several ranges, joined."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets of the list.

    Two sets are similar if 100 * intersection >= percent * union.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    cuts = np.flatnonzero(sizes[1:] * percent > sizes[:-1] * 100) + 1
    found = []
    for block in np.split(np.array(order), cuts):
        if len(block) > 1:
            found += [(int(block[a]), int(block[b])) for a, b in _linked_block([sets[k] for k in block], percent)]
    return found


def _linked_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    m, sizes = len(sets), np.array([len(s) for s in sets])
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.append(0, np.cumsum(sizes))
    members = np.repeat(np.arange(m), sizes)[np.argsort(which, kind="stable")]
    ends = np.cumsum(np.bincount(which))
    places = np.sort(which) * m + members
    large_enough = np.searchsorted(sizes * 100, sizes * percent)
    group, found = np.arange(m), []
    base, overlaps = np.zeros(0, np.int64), np.zeros(m, np.int64)

    def counted(shingles: np.ndarray) -> np.ndarray:
        """Overlaps with sets from ``least`` on; each list is entered at its first such set."""
        begin = np.searchsorted(places, shingles * m + least)
        return np.bincount(members[_ranges(begin, ends[shingles] - begin)], minlength=m)

    for x in range(m):
        own, least = which[first[x] : first[x + 1]], large_enough[x]
        gone, new = np.setdiff1d(base, own, assume_unique=True), np.setdiff1d(own, base, assume_unique=True)
        if len(gone) + len(new) < len(own):
            now = overlaps - counted(gone) + counted(new)
        else:
            now = counted(own)
        near = least + np.flatnonzero(now[least:] * (100 + percent) >= percent * (sizes[least:] + sizes[x]))
        if not len(base) or len(near) > 1 and len(gone) + len(new) >= len(own):
            base, overlaps = own, now
        labels, at = np.unique(group[near], return_index=True)
        for label, y in zip(labels, near[at], strict=True):
            if label != group[x]:
                found.append((x, int(y)))
                group[group == label] = group[x]
        if (group == group[0]).all():
            break
    return found


def _to_leaders(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents and the leaders that they are similar to.

    ``texts`` has leader, key, doc_id and text; in its partitions each leader comes before those compared with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_id, against = None, None, np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), size)
            # A document id may stand for several texts; only the set that was chosen counts.
            right = _keys(values, first) == batch.column("key").to_numpy()
            links = []
            for k, (group, key, doc_id) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("leader", "key", "doc_id")), strict=True)):
                own = values[first[k] : first[k + 1]]
                if right[k] and group == key:
                    leader, leader_id, against = group, doc_id, own
                elif right[k] and group == leader:
                    common = np.count_nonzero(against[np.minimum(np.searchsorted(against, own), len(against) - 1)] == own)
                    if 100 * common >= percent * (len(own) + len(against) - common):
                        links.append((leader_id, doc_id))
            yield pa.RecordBatch.from_arrays([pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["a", "b"])

    return texts.select("leader", "key", "doc_id", "text").mapInArrow(run, "a long, b long")


def _sketches(values: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, how many of its shingles fall in each of about a quarter as many buckets."""
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        buckets = 1 << max(4, int(b - a).bit_length() - 2)
        out.append(np.minimum(np.bincount((values[a:b] & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets), 255).astype(np.uint8).tobytes())
    return out


def may_link(sizes: np.ndarray, pieces: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to one of another piece; ``sizes`` ascend.

    Two sets differ in at least as many shingles as their counts in buckets differ by, so no similar pair is missed.
    """
    levels: dict[int, np.ndarray] = {}
    widths = np.array([len(s) for s in sketches])
    open_, large_enough = np.zeros(len(sizes), bool), np.searchsorted(sizes * 100, sizes * percent)
    for x in range(1, len(sizes)):
        low = large_enough[x]
        others = low + np.flatnonzero(pieces[low:x] != pieces[x])
        if len(others):
            width = widths[others[0]]
            if width not in levels:  # wider sketches are folded to this width
                levels[width] = np.stack([np.frombuffer(s, np.uint8).reshape(-1, width).sum(0, dtype=np.int32) if len(s) >= width else np.zeros(width, np.int32) for s in sketches])
            apart = np.abs(levels[width][others] - levels[width][x]).sum(1)
            near = others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[x])]
            open_[near] = True
            open_[x] |= len(near) > 0
    return open_


def _promising(groups: DataFrame, percent: int) -> DataFrame:
    """Rows of ``groups`` (task, leader, part, key, n, piece, sketch) that may gain a link to another piece."""

    def run(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values(["leader", "part", "n", "key"], ignore_index=True)
        kept = [rows.index[may_link(rows["n"].to_numpy(), rows["piece"].to_numpy(), rows["sketch"].tolist(), percent)] for _, rows in frame.groupby(["leader", "part"], sort=False)]
        chosen = frame.loc[np.concatenate([np.zeros(0, np.int64), *kept]), ["leader", "part", "key"]]
        return pa.Table.from_pandas(chosen, pa.schema([("leader", pa.int64()), ("part", pa.int32()), ("key", pa.int64())]), preserve_index=False)

    return groups.groupBy("task").applyInArrow(run, "leader long, part int, key long")


def _within_groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Similar pairs in each part of a group as links between documents."""

    def run(table: pa.Table) -> pa.Table:
        # Slices bound the memory of the word arrays; what stays of them is the sets.
        parts = [shingle_sets(batch.column("text"), size) for batch in slices(table.select(["text"]).to_batches(), "text")]
        values = np.concatenate([np.zeros(0, np.uint64), *(v for v, _ in parts)])
        first = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(f) for _, f in parts)]), dtype=np.int64))
        frame = table.drop(["text", "task"]).to_pandas()
        frame = frame[_keys(values, first) == frame["key"].to_numpy()].drop_duplicates(["leader", "part", "key"])
        links = []
        for _, rows in frame.groupby(["leader", "part"], sort=False):
            if len(rows) > 1:
                ids = rows["doc_id"].to_numpy()
                links += [(ids[a], ids[b]) for a, b in linked_sets([values[first[k] : first[k + 1]] for k in rows.index], percent)]
        free_memory()
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return texts.select("task", "leader", "part", "key", "doc_id", "text").groupBy("task").applyInArrow(run, "a long, b long")


def _tasks(groups: DataFrame, size: str) -> DataFrame:
    """Deal the parts of groups to tasks of about PART_BYTES, as told by the column ``size``."""
    tasks = (groups.agg(F.sum(size)).first()[0] or 0) // PART_BYTES + 1
    return groups.withColumn("task", F.pmod(F.xxhash64("leader", "part"), F.lit(tasks)))


def _link_to_leaders(docs: DataFrame, shared: DataFrame, chosen: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare each set with the leader that it shares most rare shingles with, so that each text is sent once.

    Many sets may have one leader; they are dealt to parts of about PART_BYTES, each with its own copy of the leader.
    """
    leader = chosen.select(F.col("key").alias("leader"), F.col("n").alias("leader_n"))
    pairs = shared.where("leader != key").join(chosen, "key").join(leader, "leader")
    fits = (F.least("n", "leader_n") * 100 >= F.greatest("n", "leader_n") * percent)
    best = pairs.where(fits).groupBy("key").agg(F.max(F.struct("common", "leader"))["leader"].alias("leader"), F.first("doc_id").alias("doc_id"), F.first("bytes").alias("bytes"))
    best = cut_lineage(best)
    parts = best.groupBy("leader").agg(F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias("parts"))
    members = best.join(parts, "leader").select("leader", "key", "doc_id", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part"))
    copies = parts.withColumn("key", F.col("leader")).join(chosen, "key").select("leader", "key", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    texts = docs.join(members.unionByName(copies), "doc_id").repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("leader") != F.col("key"))
    links = cut_lineage(_to_leaders(texts, size, percent))
    discard(best)
    return links


def _link_the_rest(docs: DataFrame, shared: DataFrame, chosen: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare all sets of the groups that ``links`` leave in several pieces."""
    placed = chosen.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("piece", F.coalesce("component", "doc_id"))
    groups = shared.select("leader", "key").join(placed.select("key", "n", "bytes", "sketch", "piece"), "key")
    open_ = groups.groupBy("leader").agg(F.min("piece").alias("low"), F.max("piece").alias("high"), F.sum("bytes").alias("total")).where("low != high")
    parts = open_.select("leader", F.when(F.col("total") > PART_BYTES, F.ceil(F.col("total") * 2 / PART_BYTES)).otherwise(1).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    # The parts of a large group meet in pairs; a small group is one part.
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own)))
    groups = groups.join(parts, "leader").select("leader", "key", "n", "piece", "sketch", pair.alias("part"))
    # Texts are fetched only for sets whose sketches allow a link between pieces.
    promising = cut_lineage(_promising(_tasks(groups, "n"), percent).join(chosen.select("key", "doc_id", "bytes"), "key"))
    found = cut_lineage(_within_groups(docs.join(_tasks(promising, "bytes"), "doc_id"), size, percent))
    discard(promising)
    return found


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` %.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id reachable over such links, for each row.  Texts that are null or have no words have no
    shingles and stay alone, as do rows without a doc_id.
    """
    docs = docs.select("doc_id", "text")
    facts = cut_lineage(_describe(docs, size))
    often = facts.where("key is null").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = np.array([r["shingle"] for r in often.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).collect()], np.int64).view(np.uint64)
    facts = facts.where("key is not null")
    chosen = cut_lineage(facts.where("n > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.max("bytes").alias("bytes"), F.first("sketch").alias("sketch")))

    entries = _prefixes(docs, size, percent, frequent).repartition("shingle")
    leaders = entries.groupBy("shingle").agg(F.min("key").alias("leader"), F.max("key").alias("other")).where("leader != other").drop("other")
    shared = cut_lineage(entries.distinct().join(leaders, "shingle").groupBy("leader", "key").agg(F.count("*").alias("common")))
    links = _link_to_leaders(docs, shared, chosen, size, percent)
    rest = _link_the_rest(docs, shared, chosen, links, size, percent)
    connected = components(links.unionByName(rest))
    discard(shared)

    found = chosen.join(connected, chosen["doc_id"] == connected["node"], "left").select("key", F.coalesce("component", "doc_id").alias("component_id"))
    return facts.join(found, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct 4-word shingles with another one of the group."""
    return similar_groups(read_documents(spark, folder), size=4, percent=85)
