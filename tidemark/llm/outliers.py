"""Reject texts whose statistics are outliers of their language and source.

Each text gets a vector of transformed statistics.  For every language and
source a minimum-covariance-determinant estimate of centre and covariance is
found by concentration steps over all rows, from two robust starts; texts far
from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents
from tidemark.llm.text import Words, buffers, find_words, mix, shingles, slices
from tidemark.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
#: Names of the transformed statistics: logarithm of the words, mean word length, share of distinct words, words that end a sentence or clause.
VECTOR = ["log_words", "word_length", "distinct", "stops"]
#: Ratios are drawn towards a usual value as if the text had so many more words, as ratios of short texts vary more.
PRIOR_WORDS = 50
#: Share of rows that the estimates rest on, and concentration steps.
SUPPORT, STEPS = 0.75, 6
#: Smallest standard deviation of each statistic, so that equal texts don't make all others outliers.
LEAST_DEVIATION = 0.02


def chi_square_quantile(p: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(p) * a**0.5) ** 3


def _repeated(words: Words, size: int) -> np.ndarray:
    """Words of each text in windows of ``size`` words that the text has twice or more."""
    value, whole = shingles(words, size)
    value = mix(value + words.texts().astype(np.uint64))[whole]
    _, which, counts = np.unique(value, return_inverse=True, return_counts=True)
    begins = np.flatnonzero(whole)[counts[which] > 1]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + size, -1)
    return np.diff(np.append(0, np.cumsum(np.cumsum(change)[:-1] > 0))[words.first])


def _distinct(words: Words) -> np.ndarray:
    """Distinct words of each text."""
    return np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)], np.int64)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text and its vector, beside doc_id, lang and source.  Null texts count as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = buffers(batch.column("text"))
            words = find_words(data, offsets, lower=False)
            n = np.diff(words.first)
            added = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
            space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
            chars = added(~space & (data & 0xC0 != 0x80))
            last = np.isin(data[words.ends - 1], np.frombuffer(b".,;:!?", np.uint8))
            stops = np.diff(np.append(0, np.cumsum(last))[words.first])
            drawn = lambda total, usual: (total + PRIOR_WORDS * usual) / (n + PRIOR_WORDS)
            distinct = np.log((_distinct(words) + PRIOR_WORDS) / (n + PRIOR_WORDS) ** 0.9)
            vector = [np.log(n + PRIOR_WORDS), np.log(drawn(chars, 5)), distinct, np.sqrt(drawn(stops, 0.12))]
            counts = [n, chars, added(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))), np.array([_repeated_lines(t) for t in batch.column("text").to_pylist()], np.int64), _repeated(words, 5)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, counts), *map(pa.array, vector)],
                ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *VECTOR],
            )

    kinds = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " + ", ".join(f"{v} double" for v in VECTOR)
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(run, f"doc_id long, lang string, source string, {kinds}")


def _distance(values: list[str]) -> Column:
    """Squared Mahalanobis distance by the columns ``centre`` and ``inverse`` (row by row)."""
    away = [F.col(v) - F.get("centre", F.lit(i)) for i, v in enumerate(values)]
    size = len(values)
    terms = [a * b * F.get("inverse", F.lit(i * size + j)) for i, a in enumerate(away) for j, b in enumerate(away)]
    return sum(terms[1:], terms[0])


def _estimates(moments: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Centre, inverse covariance and its log determinant from the sums of rows, values and products."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame[[*keys, "start"]].copy()
            found = []
            for n, sums, products in zip(frame["n"], frame["sums"], frame["products"], strict=True):
                centre = np.array(sums) / n
                spread = np.array(products).reshape(size, size) / n - np.outer(centre, centre) + np.eye(size) * LEAST_DEVIATION**2
                found.append((centre, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            out["centre"], out["inverse"], out["size"] = [f[0] for f in found], [f[1] for f in found], [f[2] for f in found]
            yield out

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moments.schema if f.name in [*keys, "start"])
    return cut_lineage(moments.mapInPandas(run, f"{kinds}, centre array<double>, inverse array<double>, size double"))


def mark_outliers(rows: DataFrame, keys: list[str], values: list[str], confidence: float = 0.99999) -> DataFrame:
    """Add ``distance``, squared, from the robust centre of the rows with equal ``keys``, and ``outlier``.

    ``keys`` are strings, in which nulls count as empty, and ``values`` doubles without nulls.  ``rows`` is read
    about ten times, so pass a narrow stored table.  Distances are scaled so that their median is that of a normal
    distribution.
    """
    filled = rows.withColumns({k: F.coalesce(k, F.lit("")) for k in keys})
    size = len(values)
    middle = filled.groupBy(*keys).agg(*[F.percentile_approx(v, F.lit(0.5)).alias(f"m_{v}") for v in values])
    away = filled.join(middle, keys).groupBy(*keys).agg(*[F.first(f"m_{v}").alias(f"m_{v}") for v in values], *[F.percentile_approx(F.abs(F.col(v) - F.col(f"m_{v}")), F.lit(0.5)).alias(f"d_{v}") for v in values])
    scale = [F.pow(F.col(f"d_{v}") * 1.4826, 2) + LEAST_DEVIATION**2 for v in values]
    zero = F.lit(0.0)
    diagonal = away.select(*keys, F.lit("median").alias("start"), F.array(*[f"m_{v}" for v in values]).alias("centre"), F.array(*[1 / scale[i] if i == j else zero for i in range(size) for j in range(size)]).alias("inverse"), zero.alias("size"))

    def moments(kept: DataFrame) -> DataFrame:
        products = [F.sum(F.col(a) * F.col(b)) for a in values for b in values]
        return kept.groupBy(*keys, "start").agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in values]).alias("sums"), F.array(*products).alias("products"))

    model = diagonal.unionByName(_estimates(moments(filled.withColumn("start", F.lit("mean"))), keys, size))
    for _ in range(STEPS):
        measured = filled.join(model, keys).withColumn("distance", _distance(values))
        limits = measured.groupBy(*keys, "start").agg(F.percentile_approx("distance", F.lit(SUPPORT)).alias("limit"))
        model = _estimates(moments(measured.join(limits, [*keys, "start"]).where("distance <= limit")), keys, size)
    best = model.groupBy(*keys).agg(F.min_by(F.struct("centre", "inverse"), F.struct("size", "start")).alias("best")).select(*keys, "best.*")
    half = filled.join(best, keys).withColumn("distance", _distance(values)).groupBy(*keys).agg(F.percentile_approx("distance", F.lit(0.5)).alias("half"))
    scaled = F.col("distance") * chi_square_quantile(0.5, size) / F.greatest("half", F.lit(1e-9))
    marked = filled.join(best.join(half, keys), keys).withColumn("distance", _distance(values)).withColumn("distance", scaled)
    return marked.withColumn("outlier", F.col("distance") > chi_square_quantile(confidence, size)).drop("centre", "inverse", "half")


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept.

    Documents with fewer than 10 words or more than a fifth of their words in repeated windows fail at once.  The
    others are kept unless they are outliers of their language and source.
    """
    facts = cut_lineage(text_statistics(read_documents(spark, folder)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    facts = facts.withColumn("base_failed", failed)
    passed = mark_outliers(facts.where("not base_failed"), ["lang", "source"], VECTOR)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return passed.select(*columns, (~F.col("outlier")).alias("kept")).unionByName(facts.where("base_failed").select(*columns, F.lit(False).alias("kept")))
