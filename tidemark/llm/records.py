"""Token ids in length-delimited binary record files.

A file begins with ``TMR`` and the bytes of an id (2 or 4).  A record is the
payload's length (unsigned 64-bit), the masked checksum of that length, the
payload and its masked checksum (unsigned 32-bit each).  The payload is a flag
for a null document id, the id (signed 64-bit) and the token ids; all numbers
are little-endian.  Beside each file lies an index, ``.idx``, with every
record's byte offset as unsigned 64-bit numbers, by which records can be read
in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents
from tidemark.llm.text import slices
from tidemark.llm.tokens import encoder, tokenizer_path
from tidemark.session import cut_lineage, ensure_checkpoint_dir

MAGIC = b"TMR"


def masked_checksum(data: bytes) -> int:
    """crc32, rotated and shifted so that a checksum of data that holds
    checksums stays meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def read_frame(file: pa.NativeFile) -> bytes | None:
    """The next payload, or None at the end of the file."""
    head = file.read(12)
    if not head:
        return None
    (length,), (check,) = struct.unpack("<Q", head[:8]), struct.unpack("<I", head[8:])
    if check != masked_checksum(head[:8]):
        raise ValueError("a record's length is damaged")
    payload, check = file.read(length), file.read(4)
    if len(payload) < length or struct.unpack("<I", check) != (masked_checksum(payload),):
        raise ValueError("a record's payload is damaged")
    return payload


def read_records(path: str, order: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of one file; ``order`` picks records by
    position through the index."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        head = file.read(4)
        if head[:3] != MAGIC:
            raise ValueError(f"{path} is no record file")
        kind = f"<u{head[3]}"
        offsets = None
        if order is not None:
            with store.open_input_file(f"{name}.idx") as index:
                offsets = np.frombuffer(index.read(), "<u8")
        places = iter(order) if order is not None else iter(int, 1)
        for place in places:
            if offsets is not None:
                file.seek(int(offsets[place]))
            if (payload := read_frame(file)) is None:
                return
            missing, doc_id = struct.unpack("<?q", payload[:9])
            yield None if missing else doc_id, np.frombuffer(payload, kind, offset=9)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text``, add ``end_id`` and write record files in ascending ``doc_id`` order (nulls first).

    Each task writes one file under a name of its own attempt, so a repeated task leaves files that no row of the
    result names.  Returns part (ascending with doc_id), path, records and tokens of each file, stored.
    """
    size = 2 if encoder(tokenizer, keeps_space=False).tokenizer.get_vocab_size() <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, keeps_space=False)
        part, path = TaskContext.get().partitionId(), ""
        at, offsets, tokens = 4, [], 0
        store = file = None
        for batch in slices(batches, "text", 2 << 20):
            if file is None:
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.rec"
                store, name = fs.FileSystem.from_uri(path)
                store.create_dir(name.rpartition("/")[0])
                file = store.open_output_stream(name)
                file.write(MAGIC + bytes([size]))
            ids, first = own.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id).astype(f"<u{size}").tobytes()
            first = (first + np.arange(len(first))) * size
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                record = frame(struct.pack("<?q", doc_id is None, doc_id or 0) + ids[first[k] : first[k + 1]])
                offsets.append(at)
                at += file.write(record)
            tokens += int(first[-1]) // size
        if file is not None:
            file.close()
            with store.open_output_stream(f"{name}.idx") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "records": [len(offsets)], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, "part long, path string, records long, tokens long"))


def read_documents_back(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit, as binary) of every record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, start, held = [], file["start"], 0
                for doc_id, ids in read_records(file["path"]):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    started = files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
    # One task a file: without a number, so few and short rows would be merged into one task.
    return started.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))


def write_token_files(spark: SparkSession, folder: str, target: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to record files below ``target`` and return what the files hold.

    Without a target, the files go to a new folder in the session's checkpoint folder.
    """
    target = target or f"{ensure_checkpoint_dir(spark).rstrip('/')}/records/{uuid.uuid4().hex}"
    if "://" not in target and not target.startswith("file:"):
        target = f"file://{target}"
    files = write_records(read_documents(spark, folder), target, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_documents_back(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
