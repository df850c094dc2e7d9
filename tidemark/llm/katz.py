"""Katz backoff model of word sequences, learned and applied through partitioned tables.

The corpus is stored as blocks: the words of a few thousand documents as
indexes into the block's own word list.  A block looks up each of its distinct
words, then each of its distinct word pairs, triples and so on, once in a table
that is partitioned by history; the tables count over all blocks and answer each
block in the order in which it asked.  So no shuffle carries a row for each
token, and frequent words weigh no more than others.

The model: a sequence seen c times in training has the Good-Turing discounted
relative frequency d(c) * c / (c(history) + 1); the one more keeps something
back where all followers are frequent.  Unseen sequences share what is left, in
proportion to the probabilities that the history without its first word gives,
and so on down to single words.  These are discounted the same way and leave
their rest to the class of all unknown words.  For each history the
probabilities of all words and the unknown class add up to 1.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents, remainder
from tidemark.llm.text import buffers, find_words, mix, slices
from tidemark.session import cut_lineage, ensure_checkpoint_dir

#: Counts up to this one are discounted.
LARGEST_DISCOUNTED = 5
#: Distinct words or sequences in a partition of a table, about.
PER_PARTITION = 2_000_000
END = np.uint64(0)  # the hash of the token that ends a text
_PACK = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane, which suits small values in wide types."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + _PACK.compress(np.ascontiguousarray(planes).tobytes(), asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(_PACK.decompress(data[8:], count * width, asbytes=True), np.uint8) if count else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def split_by(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``part`` and the places that have it, ascending."""
    order = np.argsort(part, kind="stable")
    values, first = np.unique(part[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, first[1:]), strict=True)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Katz's factors d(0..k) from how many events occurred 1, 2, ... k+1 times; d(0) is 0 and 1 stands for no
    discount.  Where the counts are too few or odd for Good-Turing estimates, absolute discounting by a half stands in."""
    k = len(counts_of_counts) - 1
    n = np.append(0.0, counts_of_counts)
    r = np.arange(1, k + 1)
    out = np.append(0.0, (r - 0.5) / r)
    if n[1:].all():
        beyond = (k + 1) * n[k + 1] / n[1]
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond != 1 else np.zeros(k)
        if ((ratio > 0) & (ratio < 1)).all():
            out[1:] = ratio
    return out


def _blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Documents as blocks of tokens; every text ends with the end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", 6 << 20):
            words = find_words(*buffers(batch.column("text")), lower=True)
            hashes = np.insert(words.hashes, words.first[1:], END)
            vocabulary, tokens = np.unique(hashes, return_inverse=True)
            doc_ids = batch.column("doc_id")
            sizes = np.diff(words.first) + 1
            learn = np.asarray(batch.column("training").fill_null(False))
            known = np.asarray(doc_ids.is_valid())
            row = [block, *map(pack, (np.asarray(doc_ids.fill_null(0)), known, learn, sizes, tokens.astype(np.uint32), vocabulary))]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["block", "doc_ids", "has_id", "training", "sizes", "tokens", "vocabulary"])
            block += 1

    kinds = "block long, doc_ids binary, has_id binary, training binary, sizes binary, tokens binary, vocabulary binary"
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), training.alias("training")).mapInArrow(run, kinds)
    # Stored in buckets, blocks are joined to the tables' answers where they lie.
    spark, name = docs.sparkSession, f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "block").option("path", f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged/{name}").saveAsTable(name)
    return spark.table(name)


@dataclass
class Grams:
    """The distinct word sequences of one length in a block, and what their table says of them.

    They are ordered by history and word.  Once numbered by their table, words and sequences are put in the order of their
    numbers, so that longer sequences come in the order of their own table without another sort.
    """

    of_token: np.ndarray  # the sequence that ends with each token; -1 near the start of a text
    history: np.ndarray  # its sequence without the last word, as a place among the shorter ones
    shorter: np.ndarray  # its sequence without the first word
    word: np.ndarray
    ids: np.ndarray | None = None
    counts: np.ndarray | None = None
    followers: np.ndarray | None = None  # of each history; see _count_grams


class Block:
    """One block's tokens and, by length, their distinct sequences."""

    def __init__(self, row: dict):
        self.doc_ids, self.has_id, self.training = unpack(row["doc_ids"], np.int64), unpack(row["has_id"], np.bool_), unpack(row["training"], np.bool_)
        self.sizes, self.tokens, self.vocabulary = unpack(row["sizes"], np.int64), unpack(row["tokens"], np.uint32), unpack(row["vocabulary"], np.uint64)
        self.learned = np.repeat(self.training, self.sizes)
        every = np.arange(len(self.vocabulary))
        self.grams = [Grams(self.tokens.astype(np.int64), every, every, every)]

    def ask_words(self, partitions: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Partition, word hashes and their training counts here."""
        counts = self.count(self.grams[0])
        for p, own in split_by(mix(self.vocabulary) % np.uint64(partitions)):
            yield p, self.vocabulary[own], counts[own]

    def take_words(self, answers: dict[int, dict], partitions: int) -> None:
        """Global number and training count of each word."""
        words = self.grams[0]
        words.ids, words.counts = np.zeros(len(self.vocabulary), np.int64), np.zeros(len(self.vocabulary), np.int64)
        for p, own in split_by(mix(self.vocabulary) % np.uint64(partitions)):
            words.ids[own], words.counts[own] = unpack(answers[p]["a"], np.int64), unpack(answers[p]["b"], np.int64)
        order = np.argsort(words.ids)
        self.vocabulary, words.ids, words.counts = self.vocabulary[order], words.ids[order], words.counts[order]
        self.tokens = words.of_token = np.argsort(order)[words.of_token]

    def count(self, grams: Grams) -> np.ndarray:
        """How often each sequence occurs in the training texts here."""
        return np.bincount(grams.of_token[self.learned & (grams.of_token >= 0)], minlength=len(grams.word))

    def lengthen(self) -> None:
        """Add the sequences that are one word longer.  A text begins after one end token."""
        shorter, length = self.grams[-1], len(self.grams) + 1
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        at = np.flatnonzero(place >= length - 2)
        history = shorter.of_token[at - 1]
        if length == 2:
            history = np.where(place == 0, np.flatnonzero(self.vocabulary == END), history)
        both, which = np.unique(history << 32 | self.tokens[at], return_inverse=True)
        of_token, without_first = np.full(len(self.tokens), -1), np.empty(len(both), np.int64)
        of_token[at], without_first[which] = which, shorter.of_token[at]
        self.grams.append(Grams(of_token, both >> 32, without_first, both & 0xFFFFFFFF))

    def spread(self, partitions: int, total: int) -> np.ndarray:
        """Over how many partitions the followers of each history of the longest sequences lie: several if it has more than
        its share of all tokens.  So no more histories are spread than there are partitions."""
        return self.grams[-2].counts * partitions // max(1, total) + 1

    def placed(self, partitions: int, total: int) -> Iterator[tuple[int, np.ndarray]]:
        """The longest sequences by partition of their table: that of the history or, where this is spread, by word.

        Those of a partition are ordered as their table numbers them, which keeps the steps between numbers small and lets
        the table merge them quickly.  Those with a history that training texts lack are left out, as nothing can be known
        of them.
        """
        grams, histories = self.grams[-1], self.grams[-2]
        known = np.flatnonzero(histories.counts[grams.history] > 0)
        history, spread = grams.history[known], self.spread(partitions, total).astype(np.uint64)
        part = mix(histories.ids[history].astype(np.uint64)) + mix(self.grams[0].ids[grams.word[known]].astype(np.uint64)) % spread[history]
        for p, own in split_by((part % np.uint64(partitions)).astype(np.min_scalar_type(partitions))):  # small types sort faster
            yield p, known[own]

    def ask(self, partitions: int, total: int) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Partition and what _count_grams needs of the longest sequences."""
        grams, histories, words = self.grams[-1], self.grams[-2], self.grams[0]
        counts, spread = self.count(grams), self.spread(partitions, total)
        above = np.full(len(grams.word), total) if len(self.grams) == 2 else self.grams[-3].counts[histories.history[grams.shorter]]
        for p, own in self.placed(partitions, total):
            history, learned = grams.history[own], counts[own] > 0
            wide = np.unique(histories.ids[history[spread[history] > 1]])
            yield p, [np.diff(histories.ids[history], prepend=0), words.ids[grams.word[own]], counts[own], histories.counts[grams.shorter[own]] * learned, above[own] * learned, wide]

    def take(self, answers: dict[int, dict], partitions: int, total: int, wide: np.ndarray) -> None:
        """Number and count of each of the longest sequences, and the sums over the followers of their histories."""
        grams, histories = self.grams[-1], self.grams[-2]
        grams.ids, grams.counts = np.zeros(len(grams.word), np.int64), np.zeros(len(grams.word), np.int64)
        grams.followers = np.zeros((len(histories.word), LARGEST_DISCOUNTED + 1))
        for p, own in self.placed(partitions, total):
            grams.counts[own] = unpack(answers[p]["b"], np.int64)
            if answers[p]["a"] is not None:
                grams.ids[own] = np.cumsum(unpack(answers[p]["a"], np.int64)) * partitions + p
            unseen = grams.history[own][grams.counts[own] == 0]
            ids, at = np.unique(histories.ids[unseen], return_index=True)
            grams.followers[unseen[at]] = unpack(answers[p]["c"], np.float64).reshape(len(ids), LARGEST_DISCOUNTED + 1)
        spread = np.flatnonzero(self.spread(partitions, total) > 1)
        spread = spread[np.isin(histories.ids[spread], wide[:, 0])]
        grams.followers[spread] = wide[np.searchsorted(wide[:, 0], histories.ids[spread]), 1:]
        if grams.ids.any():  # numbered, as longer ones follow
            order = np.argsort(grams.ids)
            grams.of_token = np.append(np.argsort(order), -1)[grams.of_token]
            grams.history, grams.shorter, grams.word, grams.ids, grams.counts = (x[order] for x in (grams.history, grams.shorter, grams.word, grams.ids, grams.counts))


def discounted(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    return counts * np.where(counts <= LARGEST_DISCOUNTED, np.array(factors)[np.minimum(counts, LARGEST_DISCOUNTED)], 1.0)


def word_probability(counts: np.ndarray, model: dict) -> np.ndarray:
    """Of single words; count 0 means the class of unknown words."""
    return np.where(counts > 0, discounted(counts, model["discounts"][0]) / (model["tokens"] + 1), model["unknown"])


def gram_probability(grams: Grams, history_counts: np.ndarray, shorter: np.ndarray, factors: list[float]) -> np.ndarray:
    """Of the last word of each sequence after its history; ``shorter`` has those after the history without its first word."""
    freed = (1 + grams.followers[:, :-1] @ (np.arange(1, LARGEST_DISCOUNTED + 1) * (1 - np.array(factors[1:])))) / (history_counts + 1)
    backoff = np.where(history_counts > 0, freed / np.maximum(1e-12, 1 - grams.followers[:, -1]), 1.0)
    direct = discounted(grams.counts, factors) / (history_counts[grams.history] + 1)
    return np.where(grams.counts > 0, direct, backoff[grams.history] * shorter[grams.shorter])


def _answered(blocks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Blocks with each table's answers as a list."""
    for k, table in enumerate(answers):
        blocks = blocks.join(table.groupBy("block").agg(F.collect_list(F.struct("part", "a", "b", "c")).alias(f"answers{k}")), "block", "left")
    return blocks


def _restored(row: dict, partitions: list[int], model: dict) -> Block:
    """A block with the answers of all tables so far."""
    answers = [{x["part"]: x for x in row[f"answers{k}"] or []} for k in range(len(partitions))]
    block = Block(row)
    block.take_words(answers[0], partitions[0])
    for known, count, wide in zip(answers[1:], partitions[1:], model["wide"], strict=True):
        block.lengthen()
        block.take(known, count, model["tokens"], wide)
    return block


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[1 : LARGEST_DISCOUNTED + 2].tolist()


_ANSWER = "part long, block long, a binary, b binary, c binary, stats array<double>, wide array<struct<history: long, followers: array<double>>>"


def _answers(rows: list[dict]) -> pa.Table:
    wide = pa.list_(pa.struct([("history", pa.int64()), ("followers", pa.list_(pa.float64()))]))
    kinds = [("part", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in "abc"), ("stats", pa.list_(pa.float64())), ("wide", wide)]
    return pa.Table.from_pylist(rows, pa.schema(kinds))


def _count_words(table: pa.Table) -> pa.Table:
    """Number a partition's words, frequent ones first, and count them over all blocks."""
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    part, partitions = rows[0]["part"], rows[0]["partitions"]
    hashes, counts = [unpack(r["a"], np.uint64) for r in rows], np.concatenate([unpack(r["b"], np.int64) for r in rows])
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.int64)
    place = np.argsort(np.argsort(-total, kind="stable"))
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    stats = [float(total.sum()), float((total > 0).sum()), *map(float, _counts_of_counts(total))]
    return _answers([{"part": part, "block": r["block"], "a": pack(place[own] * partitions + part), "b": pack(total[own]), "stats": stats if k == 0 else None} for k, (r, own) in enumerate(zip(rows, np.split(which, cuts), strict=True))])


def _count_grams(table: pa.Table, factors: list[float], numbered: bool) -> pa.Table:
    """Count a partition's sequences over all blocks, and number them if longer ones are to follow.

    Answers each block with the counts and, for each of its histories here that unseen words follow, how many followers
    occurred 1, 2, ... times and the sum of all followers' probabilities after the shorter history.  ``factors`` are the
    discounts of the shorter sequences.  These sums are whole for histories that lie in one partition; those of spread
    histories are given in ``wide``, to be added up.
    """
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    column = lambda c: np.concatenate([unpack(r[c], np.int64) for r in rows])
    # Each block's rows are in order.  With return_index, np.unique sorts stably, which merges such runs.
    owners, _, owner_of = np.unique(np.concatenate([np.cumsum(unpack(r["a"], np.int64)) for r in rows]), return_index=True, return_inverse=True)
    word = column("b")
    span = word.max(initial=0) + 1
    word += owner_of * span
    distinct, _, which = np.unique(word, return_index=True, return_inverse=True)
    owner = distinct // span
    del word, distinct
    counts, shorter, above, wide = map(column, "cdef")
    total = np.bincount(which, counts, len(owner)).astype(np.int64)
    learned, weight = counts > 0, np.zeros(len(total))
    weight[which[learned]] = discounted(shorter[learned], factors) / (above[learned] + 1)
    followers = [np.bincount(owner[total == c], minlength=len(owners)) for c in range(1, LARGEST_DISCOUNTED + 1)]
    followers = np.stack([*followers, np.bincount(owner, weight, len(owners))], 1).astype(np.float64)
    wide = np.searchsorted(owners, np.unique(wide))
    spread = [{"history": h, "followers": f} for h, f in zip(owners[wide].tolist(), followers[wide].tolist(), strict=True)]
    out = []
    cuts = np.append(0, np.cumsum([int.from_bytes(r["a"][:8], "little") for r in rows]))
    for k, r in enumerate(rows):
        own = slice(cuts[k], cuts[k + 1])
        mine = np.unique(owner_of[own][total[which[own]] == 0])
        ids = pack(np.diff(which[own], prepend=0)) if numbered else None
        first = {"stats": list(map(float, _counts_of_counts(total))), "wide": spread} if k == 0 else {}
        out.append({"part": r["part"], "block": r["block"], "a": ids, "b": pack(total[which[own]]), "c": pack(followers[mine].ravel())} | first)
    return _answers(out)


def score_texts(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Score every text by a model learned from the rows where ``training`` is true.

    ``docs`` has doc_id and text; other columns may serve ``training``.  Words are compared in lower case (A-Z).  A word's
    probability depends on up to ``order`` - 1 words before it (at least one).
    Returns, for each row, doc_id, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability of independent words with add-one smoothing) and score (the model's).  A null
    text counts as empty: it has the end token alone.
    """
    blocks = _blocks(docs, training)
    sizes = blocks.agg(*[F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in ("vocabulary", "tokens")]).first()
    partitions = [int(1 + sizes[0] // 8 // PER_PARTITION)]

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for part, hashes, counts in Block(row).ask_words(partitions[0]):
                yield pa.RecordBatch.from_pydict({"part": [part], "partitions": [partitions[0]], "block": [row["block"]], "a": [pack(hashes)], "b": [pack(counts)]})

    asked = blocks.mapInArrow(ask_words, "part long, partitions long, block long, a binary, b binary")
    tables = [cut_lineage(asked.groupBy("part").applyInArrow(_count_words, _ANSWER))]
    stats = _added(tables[0], LARGEST_DISCOUNTED + 3)
    factors = discounts(stats[2:])
    left = 1 + (np.arange(1, LARGEST_DISCOUNTED + 1) * stats[2:-1] * (1 - factors[1:])).sum()
    model = {"tokens": int(stats[0]), "types": int(stats[1]), "discounts": [factors.tolist()], "unknown": float(left / (stats[0] + 1)), "wide": []}
    for length in range(2, order + 1):
        count = int(1 + sizes[1] * (length - 1) // PER_PARTITION)
        tables.append(_gram_table(blocks, tables, partitions, model, count, length < order))
        partitions = [*partitions, count]
        sums = [F.sum(F.get("w.followers", F.lit(k))) for k in range(LARGEST_DISCOUNTED + 1)]
        wide = tables[-1].select(F.explode("wide").alias("w")).groupBy("w.history").agg(*sums).collect()  # fewer than partitions
        wide = np.array(sorted(map(tuple, wide)), np.float64).reshape(-1, LARGEST_DISCOUNTED + 2)
        model = model | {"discounts": [*model["discounts"], discounts(_added(tables[-1], LARGEST_DISCOUNTED + 1)).tolist()], "wide": [*model["wide"], wide]}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _scores(_restored(row, partitions, model), model)

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _answered(blocks, *tables).mapInArrow(score, kinds)


def _gram_table(blocks: DataFrame, tables: list[DataFrame], partitions: list[int], model: dict, count: int, numbered: bool) -> DataFrame:
    """Look up the sequences that are one word longer than those of the last of ``tables``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _restored(row, partitions, model)
            block.lengthen()
            for part, columns in block.ask(count, model["tokens"]):
                yield pa.RecordBatch.from_pydict({"part": [part], "block": [row["block"]]} | {c: [pack(x)] for c, x in zip("abcdef", columns, strict=True)})

    factors = model["discounts"][-1]
    asked = _answered(blocks, *tables).mapInArrow(ask, "part long, block long, " + ", ".join(f"{c} binary" for c in "abcdef"))
    return cut_lineage(asked.groupBy("part").applyInArrow(lambda table: _count_grams(table, factors, numbered), _ANSWER))


def _added(answers: DataFrame, size: int) -> np.ndarray:
    """The sum of the partitions' statistics."""
    sums = answers.where("stats is not null").agg(*[F.coalesce(F.sum(F.get("stats", F.lit(k))), F.lit(0.0)) for k in range(size)]).first()
    return np.array(sums, np.float64)


def _scores(block: Block, model: dict) -> pa.RecordBatch:
    """Evaluate each token by its longest sequence, falling back to shorter ones, and add up each text."""
    words = block.grams[0]
    chance = word_probability(words.counts, model)
    of_token = chance[words.of_token]
    for histories, grams, factors in zip(block.grams, block.grams[1:], model["discounts"][1:], strict=False):
        chance = gram_probability(grams, histories.counts, chance, factors)
        has = grams.of_token >= 0
        of_token[has] = chance[grams.of_token[has]]
    first = np.cumsum(block.sizes) - block.sizes
    added = lambda values: np.add.reduceat(values, first)
    known = words.counts[block.tokens]
    base = np.log10((known + 1) / (model["tokens"] + model["types"] + 1))
    columns = [pa.array(block.doc_ids, mask=~block.has_id), *map(pa.array, (block.sizes, added((known > 0).astype(np.int64)), np.full(len(first), model["tokens"]), added(base), added(np.log10(np.maximum(of_token, 1e-300)))))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model learned from six sevenths of them; the others are held out."""
    scored = score_texts(read_documents(spark, folder), remainder(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (remainder(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
