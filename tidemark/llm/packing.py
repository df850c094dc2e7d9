"""Pack documents into training sequences by bounded-space best fit.

Each task keeps a fixed number of open windows.  A piece goes to the open
window that it fills best; when it fits none, the fullest window is emitted
and a new one opened.  Windows still open at the end of all tasks are merged
in groups of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents
from tidemark.llm.text import free_memory, slices
from tidemark.llm.tokens import encoder, tokenizer_path
from tidemark.session import cut_lineage

#: Open windows of a task, and leftover windows merged together.
OPEN_WINDOWS, MERGED_WINDOWS = 256, 4096
#: Pieces that a task places before it hands on full windows.
ROWS = 1000


def _cutter(tokenizer: str, length: int, end_id: int, checksums: bool) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]:
    """A function that cuts batches of documents into pieces, as ``token_pieces`` tells, and the pieces' columns.

    With ``checksums``, pieces have the crc32 of their ids in place of the ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, keeps_space=True)
        for batch in slices(batches, "text", 2 << 20):
            ids, first = own.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            tokens = np.diff(first)
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            sizes = np.minimum(length, tokens[doc] - start)
            raw, begin = ids.astype("<u4").tobytes(), (first[doc] + start) * 4
            cut = (raw[a:b] for a, b in zip(begin, begin + sizes * 4, strict=True))
            content = pa.array([crc32(x) for x in cut], pa.int64()) if checksums else pa.array(list(cut), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, sizes, tokens[doc])), content], names)

    columns = "doc_id long, start long, length long, doc_tokens long, " + ("ids_crc32 long" if checksums else "ids binary")
    names = [c.split()[0] for c in columns.split(", ")]
    return encode, columns


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Cut each document's ids, ``end_id`` after them, into pieces of at most ``length``.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens and ids (little-endian
    unsigned 32-bit, as binary).  A null or empty text is one piece that holds ``end_id`` alone.
    """
    return docs.select("doc_id", "text").mapInArrow(*_cutter(tokenizer, length, end_id, checksums=False))


def _placer(capacity: int, windows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds ``sequence_id``, ``offset`` and ``open`` (the window may take more) to batches of pieces."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        free: list[tuple[int, int]] = []  # room left and window, in order
        held: dict[int, list[tuple]] = {}
        fields: list[pa.Field] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=pa.schema(fields))

        for batch in batches:
            fields = [*batch.schema, pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64()), pa.field("open", pa.bool_())]
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                done: list[tuple] = []
                for row, length in zip(zip(*(c.to_pylist() for c in part.columns), strict=True), part.column("length").to_pylist(), strict=True):
                    at = bisect_left(free, (length, -1))
                    if at < len(free):
                        room, window = free.pop(at)
                    else:
                        if len(free) == windows:
                            done += held.pop(free.pop(0)[1])
                        room, window = capacity, made
                        made += 1
                    held.setdefault(window, []).append((*row, window, capacity - room, False))
                    if room > length:
                        insort(free, (room - length, window))
                    else:
                        done += held.pop(window)
                yield table(done)
        if held:
            yield table([(*row[:-1], True) for rows in held.values() for row in rows])
        free_memory()

    return place


def pack(pieces: DataFrame, capacity: int, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of a sequence fill it without gaps from offset 0.  Any other columns are kept.  An empty table stays
    empty.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _merge_open(pieces.mapInArrow(_placer(capacity, windows), f"{kinds}, sequence_id long, offset long, open boolean"), capacity)


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, checksums: bool = False) -> DataFrame:
    """Cut documents into pieces and pack these, like ``pack`` of ``token_pieces``.

    One Python worker does both for a task, a few texts at a time, so that ids don't wait in large batches between two.
    With ``checksums``, rows have ``ids_crc32`` in place of ``ids``.
    """
    cut, kinds = _cutter(tokenizer, capacity, end_id, checksums)
    place = _placer(capacity, OPEN_WINDOWS)
    return _merge_open(docs.select("doc_id", "text").mapInArrow(lambda batches: place(cut(batches)), f"{kinds}, sequence_id long, offset long, open boolean"), capacity)


def _merge_open(rows: DataFrame, capacity: int) -> DataFrame:
    """Store placed pieces and put the windows that are still open together."""

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        """Best fit of whole windows, fullest first."""
        filled = (frame["offset"] + frame["length"]).groupby(frame["sequence_id"]).max().sort_values(ascending=False, kind="stable")
        free: list[tuple[int, int]] = []
        host, shift = {}, {}
        for window, size in filled.items():
            at = bisect_left(free, (size, -1))
            room, into = free.pop(at) if at < len(free) else (capacity, window)
            host[window], shift[window] = into, capacity - room
            if room > size:
                insort(free, (room - size, into))
        frame["offset"] += frame["sequence_id"].map(shift)
        frame["sequence_id"] = frame["sequence_id"].map(host)
        return frame.drop(columns="group")

    placed = cut_lineage(rows)
    left = placed.where("open").drop("open")
    groups = 1 + left.select("sequence_id").distinct().count() // MERGED_WINDOWS
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
    merged = left.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).groupBy("group").applyInPandas(merge, kinds)
    return placed.where("not open").drop("open").unionByName(merged)


def pack_documents(spark: SparkSession, folder: str, capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack every document, as byte-level BPE ids ended by id 0, into sequences of ``capacity`` tokens.

    Returns a row for each piece with the crc32 of its ids in place of the ids.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    packed = pack_texts(read_documents(spark, folder), path, capacity, end_id=0, checksums=True)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
