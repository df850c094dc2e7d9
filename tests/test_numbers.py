"""Lenient number parsing takes decimal notation only; white space is any that Unicode knows."""

from pyspark.sql import functions as F

from tidemark.functions.numbers import parse_double
from tidemark.functions.text import clean_symbol, strip_ws


def test_decimal_notation_only(spark):
    texts = ["1.5", " 2 ", "1e3", "-.5", "12f", "12d", "0x1p3", "n/a", ".", "", "NaN", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(parse_double("t")).collect()] == [1.5, 2.0, 1000.0, -0.5] + [None] * 8


def test_white_space_and_exponents_around_numbers(spark):
    texts = ["1e3 ", "\u00a012\t", "1200", "-7.25\n", "1E-2", "Infinity", "12e", "e0", "5 f", "0x1", "0x", "1e5f", "12.f", "1 2"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(parse_double("t")).collect()] == [1000.0, 12.0, 1200.0, -7.25, 0.01] + [None] * 9


def test_every_unicode_white_space_is_stripped(spark):
    letters = spark.range(1, 0xD800).select(F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    texts = letters.select(F.explode(F.array(F.concat("c", F.lit(" a "), "c", F.lit("b"), "c"), F.concat("c", "c"))).alias("t"))
    assert texts.where(~strip_ws("t").eqNullSafe(F.regexp_replace("t", r"(?U)^\s+|\s+$", ""))).count() == 0


def test_landed_columns_are_cleaned_without_regular_expressions(spark):
    """They take longer than all else that a load does to a row."""
    rows = spark.createDataFrame([(" abc\u00a0", "1.5")], "symbol string, close string").select(clean_symbol("symbol"), parse_double("close"))
    assert tuple(rows.first()) == ("ABC", 1.5)
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
