"""Text quality from a small convolutional network over bytes.

Filters of four bytes slide over the whole text in steps of two.  Each filter
also sees whether its four bytes occurred shortly before, which tells repeated
words.  Activations are averaged over chunks of 64 bytes that overlap by half,
max-pooled over the chunks of the text and combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents, remainder
from tidemark.llm.text import buffers, slices

FILTERS, WIDTH, STEP, HALF, ECHO = 8, 4, 2, 32, 32


@dataclass
class Layout:
    """Texts as filter inputs: pairs of bytes at each position, the pairs after them and the echo flag;
    ``first`` has each text's first half chunk (plus the end)."""

    left: np.ndarray
    right: np.ndarray
    echo: np.ndarray
    first: np.ndarray


def lay_out(column: pa.Array) -> Layout:
    """Pad each text with zeros to whole half chunks, two at least."""
    data, offsets = buffers(column)
    sizes = np.diff(offsets)
    halves = np.maximum(2, -(-sizes // HALF))
    first = np.append(0, np.cumsum(halves))
    padded = np.zeros(ECHO + first[-1] * HALF + WIDTH, np.uint8)
    padded[np.repeat(ECHO + first[:-1] * HALF - offsets[:-1], sizes) + np.arange(len(data))] = data
    quads = padded[:-3].astype(np.uint32)
    for k in range(1, WIDTH):
        quads |= padded[k : len(padded) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    count = first[-1] * HALF // STEP
    now = quads[ECHO :: STEP][:count].copy()
    echo = np.zeros(count, bool)
    for lag in range(2, ECHO + 1):
        echo |= now == quads[ECHO - lag :: STEP][:count]
    echo &= now != 0
    return Layout((now & np.uint32(0xFFFF)).astype(np.uint16), (now >> np.uint32(16)).astype(np.uint16), echo, first)


@dataclass
class Network:
    """``bytes``: filter weights by place, byte and filter; ``echo``, ``bias``: by filter; ``out``: weight of each pooled filter, then the constant."""

    bytes: np.ndarray
    echo: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def pooled(self, texts: Layout) -> tuple[np.ndarray, np.ndarray]:
        """The largest chunk mean of each filter in each text, and all chunk means."""
        pair = (self.bytes[0::2, None, :, :] + self.bytes[1::2, :, None, :]).reshape(2, 1 << 16, FILTERS)  # the second byte is the high one
        total = pair[0][texts.left]
        total += pair[1][texts.right]
        total += texts.echo[:, None] * self.echo + self.bias
        np.maximum(total, 0, out=total)
        halves = total.reshape(-1, HALF // STEP, FILTERS).mean(1)
        chunks = halves.copy()
        chunks[:-1] += halves[1:]
        chunks[texts.first[1:] - 1] = 0  # a chunk doesn't reach into the next text
        return np.maximum.reduceat(chunks, texts.first[:-1]), chunks

    def score(self, column: pa.Array) -> np.ndarray:
        pooled, _ = self.pooled(lay_out(column))
        return 1 / (1 + np.exp(-np.clip(pooled @ self.out[:-1] + self.out[-1], -30, 30)))


def _gradients(net: Network, texts: Layout, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss; only the winning chunk of each filter passes it on."""
    pooled, chunks = net.pooled(texts)
    odds = np.clip(pooled @ net.out[:-1] + net.out[-1], -30, 30)
    wrong = (1 / (1 + np.exp(-odds)) - labels) / len(labels)
    grads = [np.zeros_like(net.bytes), np.zeros_like(net.echo), np.zeros_like(net.bias), np.append(wrong @ pooled, wrong.sum())]
    span = np.arange(2 * HALF // STEP)
    for t, (a, b) in enumerate(zip(texts.first[:-1], texts.first[1:], strict=True)):
        at = (a + chunks[a:b].argmax(0))[:, None] * (HALF // STEP) + span
        left, right, echo = texts.left[at], texts.right[at], texts.echo[at]
        for f in range(FILTERS):
            parts = left[f] & 255, left[f] >> 8, right[f] & 255, right[f] >> 8
            active = sum(net.bytes[k, part, f] for k, part in enumerate(parts)) + echo[f] * net.echo[f] + net.bias[f] > 0
            push = active * (wrong[t] * net.out[f] / (HALF // STEP))
            for k, part in enumerate(parts):
                np.add.at(grads[0][k, :, f], part, push)
            grads[1][f] += push @ echo[f]
            grads[2][f] += push.sum()
    return grads


def train(texts: list[str], labels: np.ndarray, steps: int = 560, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network by Adam on texts and 0/1 labels.  Without both labels it scores every text with the share of ones."""
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    net = Network(small(WIDTH, 256, FILTERS), small(FILTERS), np.full(FILTERS, 0.1, np.float32), np.append(small(FILTERS) * 5, np.log(share / (1 - share))).astype(np.float32))
    if len(np.unique(labels)) < 2:
        net.out[:-1] = 0
        return net
    weights = [net.bytes, net.echo, net.bias, net.out]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, epochs = 0, max(1, round(steps * batch / len(texts)))
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), batch):
            own = order[i : i + batch]
            step += 1
            for w, g, m, s in zip(weights, _gradients(net, lay_out(pa.array([texts[k] for k in own], pa.string())), labels[own]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, longest: int) -> pd.DataFrame:
    """Text and label of at most ``most`` rows of each label, of texts up to ``longest`` bytes, drawn by a hash of doc_id."""
    drawn = [labels.where(F.col(label) == value).select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    found = docs.select("doc_id", "text").where(F.octet_length("text") <= longest).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    return found.orderBy("doc_id", "text").toPandas()


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 1500, longest: int = 16_384) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text's ``label`` is 1.

    The network learns on the driver from at most ``2 * most`` rows of ``labels`` (doc_id, label) with texts up to
    ``longest`` bytes; every text is scored whole.  Null texts are scored as empty ones.  A column of ``docs``
    called score is replaced.
    """
    sample = labelled_sample(docs, labels, label, most, longest)
    net = train(sample["text"].tolist(), sample[label].to_numpy(np.float32))
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield batch.append_column("score", pa.array(net.score(batch.column("text")).astype(np.float64)))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, score double")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the four fifths of documents that models may learn from."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(remainder(F.col("doc_id"), 5) != 0)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text for quality; at 0.3 or more it is predicted to be good."""
    scored = score_quality(read_documents(spark, folder).select("doc_id", "text"), read_training_labels(spark, folder))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
