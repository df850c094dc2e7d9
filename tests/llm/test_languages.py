"""Language identification on small made-up languages."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows, table
from tidemark.llm import languages

SYLLABLES = {"aa": "kor vem tul ska bri dno".split(), "bb": "lia ueo sai noa mie tua".split(), "cc": "xoc tzi qua hui pec atl".split()}


def speech(lang, words, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rows = [(k, speech(lang, 30 + k % 50, k), lang, "a", 0) for k, lang in enumerate(["aa", "aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = languages.learn_dictionaries(docs.where("doc_id % 3 > 0"), size=8000)
    assert list(known) == ["aa", "bb", "cc"]
    found = languages.guess_language(docs.where("doc_id % 3 = 0"), known).collect()
    assert len(found) == 80
    assert all(r["lang_guess"] == r["lang"] == r["lang_found"] and 0.9 < r["lang_score"] <= 1 for r in found)


def test_the_end_of_a_long_text_counts(spark):
    known = {lang: speech(lang, 2000, 0).encode() for lang in ("aa", "bb")}
    docs = spark.createDataFrame([(1, speech("aa", 1000, 1) + " " + speech("bb", 9000, 2), None, None, 0)], SCHEMA)
    assert languages.guess_language(docs, known).first()["lang_guess"] == "bb"


def test_narrow_margins_stay_undecided(spark):
    content = speech("aa", 2000, 0).encode()
    docs = spark.createDataFrame([(1, speech("aa", 50, 1), None, None, 0)], SCHEMA)
    found = languages.guess_language(docs, {"x": content, "y": content}).first()
    assert (found["lang_guess"], found["lang_found"], found["lang_score"], found["lang_margin"]) == ("x", None, 0.5, 0)


def test_odd_rows_and_clashing_names(spark):
    docs = table(spark, odd_rows()).withColumns({"lang_guess": F.lit(1), "lang_margin": F.lit("m")})
    found = languages.guess_language(docs, languages.learn_dictionaries(docs))
    assert found.count() == len(odd_rows())
    unread = {r["doc_id"] for r in found.where("lang_guess IS NULL").collect()}
    assert unread == {20, 21, 22}
    assert {"key", "shard", "score", "size", "lang_found"} < set(found.columns)
    assert languages.learn_dictionaries(docs.limit(0)) == {}
    alone = languages.guess_language(docs, {}).agg(F.count("lang_guess"), F.max("lang_score")).first()
    assert tuple(alone) == (0, 0)
    assert languages.guess_language(docs.limit(0), {"aa": b"kor"}).count() == 0
