"""Small document tables made up for the tests."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tik von wub xen".split()]


def prose(seed, words, per_line=9):
    draw = random.Random(seed)
    made = [draw.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(made[k : k + per_line]) + "." for k in range(0, words, per_line))


def odd_rows():
    """Nulls in every column, empty and blank texts, unusual white space, a long text, ties and repeated rows."""
    rows = [(k, prose(k, 20 + 7 * k), "en", "a", 1) for k in range(12)]
    rows += [(20, None, None, None, None), (None, prose(90, 40), "en", "a", 5), (21, "", "en", "b", 0), (22, " \n\t ", "en", "b", 4)]
    rows += [(23, "One  word  and\r\n　two   'S", "fr", "a", 9), (24, "x" * 50_000, "en", "a", 9), (25, prose(91, 30_000), "en", "a", 9)]
    rows += [(3, prose(3, 41), "en", "a", 1)] * 2 + [(30, prose(5, 55), "en", "a", 1), (31, prose(5, 55).upper(), "en", "a", 1)]
    return rows


def table(spark, rows, extra=True):
    """The rows as a table, with columns whose names an operator could use itself."""
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({"key": F.lit("k"), "shard": F.lit(9), "score": F.lit("s"), "size": F.lit(1.5)}) if extra else docs
