"""Drop boilerplate lines by the templates of a fixed-depth parse tree.

Lines are told apart by their number of tokens and their leading tokens, where
tokens with digits count as variable fields.  Lines of one leaf that agree in
most places share a template whose other places are variable.  A template is
boilerplate if it recurs in many documents between lines of differing lengths,
or with differing amounts of text before and after it.  The latter holds for
all lines of a shared block alike, however long the block is.  Lines of copied
documents keep their neighbours and their place in the text and stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.documents import read_documents
from tidemark.llm.text import buffers, find_words, slices
from tidemark.session import cut_lineage, discard

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: Distinct lines, and bytes of hashed tokens, that are merged at once, about.
LEAF_LINES, LEAF_BYTES = 2000, 16 << 20
#: Share of equal places from which lines share a template.
ALIKE = 0.7
#: Texts that a boilerplate template occurs in at least, and the effective number (inverse Simpson index) of pairs of
#: lengths that the lines around it have there. Copies with changed words keep the lengths of their lines.
LEAST_TEXTS, LEAST_CONTEXTS = 5, 4.0
#: Share of a text's tokens that must be in lines of its own for the place of its other lines to count.  With less, it
#: is a copy to which something was added or in which lines were changed.
LEAST_OWN = 0.2
#: Stands for every token with a digit.
VARIABLE = np.uint64(1)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word of every text: text_key, place, tokens, the numbers of tokens of the lines with words
    before and after it (0: none), and of all the text above and below it.

    ``tokens`` holds a 32-bit hash for each token, so that lines keep their places but not their words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = buffers(batch.column("text"))
            words = find_words(data, offsets, lower=False)
            if not len(words.hashes):
                continue
            digits, breaks = np.flatnonzero((data >= 48) & (data <= 57)), np.flatnonzero(data == 10)
            hashes = np.where(np.searchsorted(digits, words.ends) > np.searchsorted(digits, words.starts), VARIABLE, words.hashes)
            owner, line = words.texts(), np.searchsorted(breaks, words.starts)
            first = np.flatnonzero(np.append(True, (np.diff(line) > 0) | (np.diff(owner) > 0)))
            text, size = owner[first], np.diff(np.append(first, len(hashes)))
            same = np.append(np.diff(text) == 0, False)  # the next line belongs to the same text
            tokens = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.append(first, len(hashes)) * 4).astype(np.int32)), pa.py_buffer((hashes >> np.uint64(32) ^ hashes).astype(np.uint32))])
            places, after, before = line[first] - np.searchsorted(breaks, offsets[text]), np.where(same, np.roll(size, -1), 0), np.where(np.roll(same, 1), np.roll(size, 1), 0)
            above, below = first - words.first[text], words.first[text + 1] - first - size
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (places, before, after, above, below)), tokens], ["text_key", *numbers, "tokens"])

    numbers = ["place", "before", "after", "above", "below"]
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(run, f"text_key long, {', '.join(f'{n} int' for n in numbers)}, tokens binary")


def _leaf(tokens: Column) -> Column:
    return F.xxhash64(F.length(tokens), F.substring(tokens, 1, 4 * DEPTH))


def merge_templates(lines: np.ndarray) -> tuple[list[int], np.ndarray]:
    """For each row of numbers the row that began its template, and the templates; -1 stands for a variable place.

    A line joins the most similar template if at least ALIKE of its places agree; places that differ become
    variable.  So that share of a template's places always stays fixed, and equal templates can be merged like lines.
    """
    lines = np.where(lines < 0, -2, lines)  # a variable place agrees with none
    made, begun, found = np.empty_like(lines), [], []
    for k, line in enumerate(lines):
        if begun:
            share = (made[: len(begun)] == line).mean(1)
            best = int(share.argmax())
            if share[best] >= ALIKE:
                made[best][made[best] != line] = -1
                found.append(begun[best])
                continue
        made[len(begun)] = np.maximum(line, -1)
        begun.append(k)
        found.append(k)
    return found, made[: len(begun)]


def merge_lines(rows: list) -> list[int]:
    """The template of each line of a leaf, as the index of the line that began it."""
    return merge_templates(np.unique(np.array(rows), return_inverse=True)[1].reshape(len(rows), -1))[0]


def _templates(lines: DataFrame) -> DataFrame:
    """line_key and template of every line whose leaf has enough lines for boilerplate."""
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).select("leaf")
    known = cut_lineage(lines.join(leaves, "leaf").groupBy("line_key").agg(F.first("tokens").alias("tokens"), F.first("leaf").alias("leaf")))
    size = F.sum(F.length("tokens"))
    loads = known.groupBy("leaf").agg(F.greatest(F.count("*") / LEAF_LINES, size / LEAF_BYTES).alias("load"), size.alias("bytes"))
    most, total = loads.agg(F.coalesce(F.max("load"), F.lit(0.0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()

    def merge(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values("line_key")
        keys, template = frame["line_key"].to_numpy(), frame["line_key"].to_numpy(copy=True)
        for at in frame.reset_index(drop=True).groupby("leaf", sort=False).indices.values():
            rows = [np.frombuffer(frame["tokens"].iloc[k], np.uint32) for k in at]
            if len(at) > 1 and len({len(r) for r in rows}) == 1:
                template[at] = keys[at][merge_lines(rows)]
        return pa.table({"line_key": pa.array(keys), "template": pa.array(template)})

    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, total // LEAF_BYTES)
    merged = lambda rows: rows.select("line_key", "tokens", "leaf", F.pmod(F.xxhash64("leaf"), F.lit(tasks)).alias("task")).groupBy("task").applyInArrow(merge, "line_key long, template long")
    if most <= 1:
        return merged(known)
    crowded = cut_lineage(loads.where("load > 1").select("leaf", (2 * F.ceil("load")).alias("parts")))
    return merged(known.join(crowded, "leaf", "left_anti")).unionByName(_crowded_templates(known.join(crowded, "leaf"), 2 * math.ceil(most)))


def _crowded_templates(known: DataFrame, most: int) -> DataFrame:
    """line_key and template of lines whose leaves are too large to merge at once.

    Each leaf is dealt into an even number of ``parts``, ``most`` at the most.  In every round each part is merged with
    another one, as in a round-robin tournament, and only templates go on to the next; so all of them meet.
    """

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("line_key")
        rows = [np.frombuffer(t, np.uint32) for t in table.column("tokens").to_pylist()]
        if len({len(r) for r in rows}) > 1:
            return table.append_column("template", table.column("line_key")).select(names)
        lines = np.stack(rows).astype(np.int64)
        found, made = merge_templates(np.where(lines == 0, -1, lines))
        tokens: list = [None] * len(rows)
        for k, template in zip(sorted(set(found)), np.maximum(made, 0).astype(np.uint32), strict=True):
            tokens[k] = template.tobytes()
        table = table.set_column(table.schema.get_field_index("tokens"), "tokens", pa.array(tokens, pa.binary()))
        return table.append_column("template", table.column("line_key").take(pa.array(found))).select(names)

    names = ["leaf", "parts", "part", "line_key", "tokens", "template"]
    rest = known.withColumn("part", F.pmod(F.xxhash64("line_key"), "parts"))
    last, links, stored = F.col("parts") - 1, None, None
    for k in range(most - 1):
        pair = F.when(F.col("part") == last, F.lit(k)).otherwise(F.least("part", F.pmod(2 * k - F.col("part"), last)))
        met = rest.where(last > k).groupBy("leaf", pair.alias("pair"))
        new = cut_lineage(met.applyInArrow(lambda key, table: merge(table), "leaf long, parts long, part long, line_key long, tokens binary, template long"))
        joined = new.where("template != line_key").select(F.col("line_key").alias("a"), F.col("template").alias("b"))
        both = cut_lineage(joined if links is None else links.unionByName(joined))
        if links is not None:
            discard(links, stored)
        links, stored, rest = both, new, new.where("template = line_key").drop("template")
    found = components(links)
    return known.join(found, known["line_key"] == found["node"], "left").select("line_key", F.coalesce("component", "line_key").alias("template"))


def _varied(contexts: DataFrame) -> DataFrame:
    """The templates whose contexts, given as template, x and y, have an effective number of at least LEAST_CONTEXTS."""
    counts = contexts.groupBy("template", "x", "y").agg(F.count("*").cast("double").alias("n"))
    sums = counts.groupBy("template").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    return sums.where(F.col("n") * F.col("n") >= LEAST_CONTEXTS * F.col("squares")).select("template")


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """text_key and places (from 0) of the boilerplate lines of each distinct text that has some."""
    lines = cut_lineage(_lines(docs).withColumns({"leaf": _leaf(F.col("tokens")), "line_key": F.xxhash64("tokens")}))
    templates = cut_lineage(_templates(lines))
    size = (F.length("tokens") / 4).cast("int").alias("size")
    around = cut_lineage(lines.select("text_key", "place", "before", "after", "above", "below", size, "line_key").join(templates, "line_key").drop("line_key").distinct())
    discard(lines, templates)
    # Each template once for each text, at its first line from above and from below.
    total = F.first(F.col("above") + F.col("size") + F.col("below")).alias("total")
    once = cut_lineage(around.groupBy("template", "text_key").agg(F.min("above").alias("x"), F.min("below").alias("y"), F.sum("size").alias("size"), total))
    recurring = once.groupBy("template").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).select("template")
    shared = once.join(recurring, "template")
    copies = shared.groupBy("text_key").agg(F.sum("size").alias("size"), F.first("total").alias("total")).where(F.col("size") > (1 - LEAST_OWN) * F.col("total"))
    blocks = _varied(shared.join(copies.select("text_key"), "text_key", "left_anti"))
    single = _varied(around.select("template", F.col("before").alias("x"), F.col("after").alias("y")))
    dropped = cut_lineage(single.union(blocks).distinct().join(recurring, "template"))
    discard(once)
    return around.join(dropped, "template").groupBy("text_key").agg(F.collect_set("place").alias("places"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``; ``dropped_lines`` counts them.

    Other columns and all rows are kept; null and empty texts stay as they are.
    """
    lines = boilerplate_lines(docs).withColumnRenamed("text_key", "__key").withColumnRenamed("places", "__places")
    joined = docs.drop("dropped_lines").join(lines, F.xxhash64(docs["text"]) == F.col("__key"), "left")
    rest = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__places", k))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return joined.withColumns({"text": text, "dropped_lines": F.coalesce(F.size("__places"), F.lit(0))}).drop("__key", "__places")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines it lost."""
    return drop_boilerplate(read_documents(spark, folder)).select("doc_id", "text", "dropped_lines")
