"""Language of texts by compression.

Each language has a zstandard dictionary of sample text.  A text is compressed with every dictionary, in pieces so that
its end counts as much as its start, and the smallest result names the language.  When the runner-up is hardly larger,
the text is left undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import read_documents, remainder
from tidemark.llm.text import buffers, slices

#: Bytes of a text that are compressed at once, and zstandard's effort.
PIECE, LEVEL = 4096, 6
RESULT = "lang_guess string, lang_score double, lang_margin double"


def learn_dictionaries(docs: DataFrame, size: int = 65_536, most: int = 400) -> dict[str, bytes]:
    """Sample text of each value of ``lang``, most frequent language first.

    Takes up to ``size`` bytes from at most ``most`` texts of a language, drawn by a hash of ``doc_id``, with an equal
    share for each text.  Rows without a language or a letter teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row a language
    if not sizes:
        return {}
    # Twice the texts needed are drawn where they lie, so that only they are shuffled.
    share = F.create_map(*(F.lit(v) for lang, count in sizes.items() for v in (lang, 2 * most / count)))[F.col("lang")]
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < share * (1 << 32))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), F.length("text"), F.xxhash64("text"))
    drawn = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    parts: dict[str, list[bytes]] = {lang: [] for lang in sorted(sizes, key=lambda lang: (-sizes[lang], lang))}
    for row in drawn.select("lang", F.lower(F.substring("text", 1, size)).alias("text")).orderBy("lang", "place").collect():
        parts[row["lang"]].append(row["text"].encode())
    return {lang: b"\n".join(text[: -(-size // len(own))] for text in own)[:size] for lang, own in parts.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.values():
        shape = zstandard.ZstdCompressionParameters.from_level(LEVEL, dict_size=len(content), source_size=PIECE, write_content_size=0, write_dict_id=0)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=shape))
    return made


def guess_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Add a language to every row of ``docs`` from its whole ``text``.

    * ``lang_guess``: the language whose dictionary compresses the text best; of equal ones the first in
      ``dictionaries``.  NULL for texts that are null or have no letter, and without dictionaries.
    * ``lang_score``: from 0 to 1, how clearly it beats the others; 0 without a guess.
    * ``lang_margin``: by what share of the runner-up's size it is smaller; 1 when there is no other language.
    * ``lang_found``: the guess, or NULL if the margin is below ``least_margin``.

    Columns of ``docs`` with these names are replaced.
    """
    names = list(dictionaries)
    docs = docs.drop("lang_guess", "lang_score", "lang_margin", "lang_found").withColumn("lang_guess", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in slices(batches, "text"):
            data, bounds = buffers(pc.utf8_lower(batch.column("text").cast(pa.large_string())))
            raw, readable = data.tobytes(), batch.column("lang_guess").to_numpy(zero_copy_only=False)
            sizes = np.zeros((batch.num_rows, max(len(names), 2)))
            sizes[:, len(names) :] = np.inf
            for i in np.flatnonzero(readable):
                pieces = [raw[k : min(k + PIECE, bounds[i + 1])] for k in range(bounds[i], bounds[i + 1], PIECE)]
                for j, compressor in enumerate(compressors):
                    sizes[i, j] = sum(len(compressor.compress(piece)) for piece in pieces)
            best, rest = sizes.argmin(1), np.sort(sizes, 1)
            decided = readable & bool(names)
            score = np.where(decided, 1 / np.exp2(np.maximum(rest[:, :1] - sizes, -60)).sum(1), 0)
            margin = np.where(decided, 1 - rest[:, 0] / np.maximum(rest[:, 1], 1), 0)
            guess = [names[j] if sure else None for j, sure in zip(best, decided, strict=True)]
            added = [pa.array(guess, pa.string()), pa.array(score), pa.array(margin)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names, "lang_score", "lang_margin"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema[:-1])
    return docs.mapInArrow(run, kinds + RESULT).withColumn("lang_found", F.when(F.col("lang_margin") >= least_margin, F.col("lang_guess")))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them; ``und`` where the text has no letter.

    ``certain`` is false where the two best languages are too close to tell.
    """
    docs = read_documents(spark, folder)
    dictionaries = learn_dictionaries(docs.where(remainder(F.col("doc_id"), 5) != 0))
    found = guess_language(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id",
        (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.coalesce("lang_guess", F.lit("und")).alias("lang_pred"),
        F.col("lang_score").alias("score"),
        F.col("lang_found").isNotNull().alias("certain"),
    )
