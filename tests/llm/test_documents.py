"""Operators on documents against brute-force versions over small rows."""

import functools
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import WORDS, odd_rows, prose, table
from tests.llm.test_texts import plain_words
from tidemark.llm import byte_classifier, components, decontamination, katz, line_templates, outliers, set_join, shards


def shingles(value, size):
    words = plain_words(value)
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def changed(value, every, seed=0):
    """The text with one word of ``every`` replaced."""
    draw, words = random.Random(seed), value.split(" ")
    for k in range(draw.randrange(every), len(words), every):
        words[k] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_shards_are_even_and_keep_equal_keys(spark):
    rows = [(k, k % 97, 20 + k * 37 % 400) for k in range(3000)] + [(5000 + k, 1000, 100) for k in range(4000)]
    placed = shards.shard_by_splitters(spark.createDataFrame(rows, "id long, k long, bytes long"), "k", "id", "bytes", 5).toPandas()
    assert len(placed) == 7000
    loads = placed.groupby("shard")["bytes"].sum()
    assert loads.max() - loads.min() < 0.1 * loads.mean()
    assert placed[placed["k"] < 97].groupby("k")["shard"].nunique().max() == 1
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert shards.shard_by_splitters(spark.createDataFrame([], "id long, k long, bytes long"), "k", "id", "bytes", 5).count() == 0


@pytest.mark.parametrize("size,percent", [(5, 80), (4, 85)])
def test_similar_groups_equal_all_pairs(spark, size, percent):
    rows = odd_rows() + [(100 + k, changed(prose(7, 150), 40, k), "en", "a", 1) for k in range(40)] + [(200, prose(7, 150), "en", "b", 1)]
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows, strict=True):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    expected = sorted((r[0] or 0, len(s), least.get(g) or 0) for r, s, g in zip(rows, sets, group, strict=True))
    found = set_join.similar_groups(table(spark, rows), size, percent).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == expected
    assert set_join.similar_groups(table(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_contaminated_finds_whole_and_near_items(spark):
    items = [(k, prose(500 + k, 15 + 6 * k, 99)) for k in range(8)] + [(50, None), (51, "")]
    rows = odd_rows() + [(100 + k, f"{prose(600 + k, 80)} {items[k][1].upper()} {prose(700 + k, 30)}", "en", "a", 1) for k in range(8)]
    rows += [(150, f"{prose(800, 80)} {changed(items[7][1], 60)} end", "en", "a", 1)]
    found = decontamination.contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + k, k) for k in range(8)} | {(150, 7)}
    assert decontamination.contaminated(table(spark, rows), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_fingerprints_within_the_radius_are_found():
    draw = np.random.default_rng(1)
    words = decontamination.find_words(*decontamination.buffers(decontamination.pa.array([prose(1, 30)])), lower=True)
    (own,) = decontamination.size_classes(words)
    for _ in range(2000):
        flips = sum(1 << int(k) for k in draw.choice(64, decontamination.RADIUS, replace=False))
        value = int(own.prints[0]) ^ flips
        assert any(own.tables[b, value >> 16 * b & 0xFFFF] for b in range(decontamination.BLOCKS))


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(k, f"Page {k} of 90 all rights reserved here\n{prose(k, 30 + 5 * k, 6 + k)}", "en", "a", 1) for k in range(12)]
    rows += [(50 + k, prose(77, 60) + f"\nnote{k}", "en", "a", 1) for k in range(12)] + [(80, None, None, None, None), (81, "", "en", "a", 0)]
    found = {r["doc_id"]: r for r in line_templates.drop_boilerplate(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for k in range(12):
        assert found[k]["text"] == prose(k, 30 + 5 * k, 6 + k)
        assert found[50 + k]["text"].startswith(prose(77, 60))
    assert found[80]["text"] is None and found[81]["text"] == ""


def test_all_lines_of_a_shared_block_go(spark):
    """Inner lines of a block have the same neighbours everywhere; copies with new lines around or in them stay."""
    block, article = prose(300, 45), prose(301, 270).split("\n")
    own = {k: prose(310 + k, 40 + 7 * k, 5 + k % 7) for k in range(24)}
    texts = {k: f"{block}\n{own[k]}" if k % 3 == 0 else f"{own[k]}\n{block}" if k % 3 == 1 else f"{own[k]}\n{block}\n{own[k][::-1]}" for k in own}
    for k in range(12):
        copy = [*article, " ".join(f"seen{k}" for _ in range(k + 1))]
        copy[2 * k + 1] = prose(400 + k, 9)
        texts[100 + k] = "\n".join(copy)
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(table(spark, [(k, t, "en", "a", 1) for k, t in texts.items()])).collect()}
    for k, t in own.items():
        assert found[k] == (t if k % 3 < 2 else f"{t}\n{t[::-1]}")
    for k in range(100, 112):
        assert len(found[k].split("\n")) >= len(article)


def test_templates_of_many_lines_are_found(spark, monkeypatch):
    """More lines begin alike than are merged at once; they differ in an early word, and each is in one text."""
    monkeypatch.setattr(line_templates, "LEAF_LINES", 12)
    own = {k: prose(k, 30 + 5 * k, 6 + k % 9) for k in range(60)}
    rows = [(k, f"Sent to you by {WORDS[k]} for all who read this\n{t}", "en", "a", 1) for k, t in own.items()]
    rows += [(100 + k, f"Sent to you {prose(500 + k, 8, 8)}\n{prose(600 + k, 40)}", "en", "a", 1) for k in range(30)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(table(spark, rows)).collect()}
    assert found == own | {r[0]: r[1] for r in rows[60:]}


def test_lines_share_a_template():
    lines = [line.split() for line in ("user <*> logged in from home", "user <*> logged in from work", "the cat sat on a mat")]
    assert line_templates.merge_lines(lines) == [0, 0, 2]


@pytest.mark.parametrize("order,per_partition", [(2, katz.PER_PARTITION), (2, 60), (3, katz.PER_PARTITION), (3, 60), (4, 200)])
def test_scores_equal_a_model_in_plain_python(spark, monkeypatch, order, per_partition):
    """Also where the followers of frequent histories lie in several partitions."""
    monkeypatch.setattr(katz, "PER_PARTITION", per_partition)
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choices(WORDS[:12], range(1, 13), k=30)), "train" if k % 4 else "test", "a", 1) for k in range(60)]
    rows += [(100, "Unheard bran", "test", "a", 1), (101, None, "test", "a", 1), (102, "", None, None, None), (1, rows[1][1], "train", "a", 1)]
    rows += [(110 + k, f"{word} unheard", "test", "a", 1) for k, word in enumerate(WORDS[6:12])]
    texts = [plain_words(r[1]) + ["</s>"] for r in rows]
    learned = [t for t, r in zip(texts, rows, strict=True) if r[2] == "train"]
    seen = [Counter((w,) for t in learned for w in t)]
    for size in range(2, order + 1):
        seen.append(Counter(tuple(p) for t in learned for p in zip(*(["</s>", *t][k:] for k in range(size)), strict=False)))
    total, after = seen[0].total(), defaultdict(list)
    for gram in itertools.chain(*seen[1:]):
        after[gram[:-1]].append(gram[-1])
    factors = [katz.discounts(np.array([sum(c == k for c in counts.values()) for k in range(1, 7)])) for counts in seen]
    discounted = lambda gram: (factors[len(gram) - 1][c] if (c := seen[len(gram) - 1][gram]) <= 5 else 1) * c

    @functools.cache
    def chance(gram):
        *history, word = gram
        history = tuple(history)
        if not history:
            return (discounted(gram) if gram in seen[0] else 1 + total - sum(map(discounted, seen[0]))) / (total + 1)
        if history not in seen[len(history) - 1]:
            return chance(gram[1:])
        times = seen[len(history) - 1][history] + 1
        if gram in seen[len(history)]:
            return discounted(gram) / times
        followers = after[history]
        return (1 - sum(discounted((*history, v)) for v in followers) / times) * chance(gram[1:]) / (1 - sum(chance((*history[1:], v)) for v in followers))

    base = lambda t: sum(math.log10((seen[0][w,] + 1) / (total + len(seen[0]) + 1)) for w in t)
    model = lambda t: sum(math.log10(chance(tuple(["</s>", *t][max(0, k + 2 - order) : k + 2]))) for k in range(len(t)))
    expected = sorted((r[0], len(t), sum((w,) in seen[0] for w in t), total, base(t), model(t)) for r, t in zip(rows, texts, strict=True))
    found = sorted(map(tuple, katz.score_texts(table(spark, rows), F.col("lang") == "train", order).collect()))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert np.array([r[4:] for r in found]) == pytest.approx(np.array([r[4:] for r in expected]))


def test_sequences_are_kept_in_the_order_of_their_table():
    texts = [[3, 1, 2, 0], [2, 3, 1, 0], [0]]  # places in the vocabulary; 0 is the end
    vocabulary, sizes = np.array([0, 70, 80, 90], np.uint64), np.array([len(t) for t in texts])
    values = {"doc_ids": np.arange(3), "has_id": np.ones(3, bool), "training": np.ones(3, bool), "sizes": sizes, "tokens": np.concatenate(texts).astype(np.uint32), "vocabulary": vocabulary}
    block = katz.Block({name: katz.pack(x) for name, x in values.items()})
    block.take_words({0: {"a": katz.pack(np.array([5, 9, 2, 4])), "b": katz.pack(np.array([3, 2, 2, 2]))}}, 1)
    assert block.grams[0].ids.tolist() == [2, 4, 5, 9]
    assert block.vocabulary[block.tokens].tolist() == vocabulary[np.concatenate(texts)].tolist()

    block.lengthen()
    pairs = block.grams[1]
    asked = dict(block.ask(1, 9))[0]
    history, word = np.cumsum(asked[0]), asked[1]
    assert list(zip(history, word)) == sorted(zip(history, word))
    spelled = lambda: [(block.grams[0].ids[pairs.history[k]], block.grams[0].ids[pairs.word[k]]) for k in pairs.of_token]
    before, ids = spelled(), np.arange(len(pairs.word))[::-1]
    followers = katz.pack(np.zeros(0))
    block.take({0: {"a": katz.pack(np.diff(ids, prepend=0)), "b": katz.pack(np.ones(len(ids), np.int64)), "c": followers}}, 1, 9, np.zeros((0, 7)))
    assert (np.diff(pairs.ids) > 0).all() and spelled() == before


def test_discounts_and_backoff_sum_to_one():
    """The evaluation of one history over all words and the unknown class."""
    model = {"tokens": 100, "discounts": [[0, 0.5, 0.7, 0.8, 0.9, 0.95]]}
    counts = np.array([60, 30, 8, 2])
    known = katz.word_probability(counts, model | {"unknown": 0.0})
    model["unknown"] = 1 - known.sum()
    for pair in ([50, 9, 1, 0], [60, 0, 0, 0], [1, 2, 3, 54]):
        grams = katz.Grams(np.arange(5), np.zeros(5, int), np.arange(5), np.arange(5), counts=np.append(pair, 0), followers=np.zeros((5, 6)))
        grams.followers[0] = [*(np.sum(grams.counts == c) for c in range(1, 6)), known[np.array(pair) > 0].sum()]
        words = np.append(counts, 0)
        assert katz.gram_probability(grams, words, katz.word_probability(words, model), [0, 0.4, 0.6, 0.7, 0.8, 0.9]).sum() == pytest.approx(1)


def test_outliers_of_each_group(spark):
    draw = np.random.default_rng(2)
    usual = [(k, "en" if k % 2 else None, "a", float(x), float(x + y / 3)) for k, (x, y) in enumerate(draw.normal(0, 1, (800, 2)))]
    far = [(900 + k, "en", "a", 3.0, -9.0 - k) for k in range(60)]
    rows = spark.createDataFrame([*usual, *far], "id long, lang string, source string, x double, y double")
    found = {r["id"] for r in outliers.mark_outliers(rows, ["lang", "source"], ["x", "y"]).where("outlier").collect()}
    assert {900 + k for k in range(60)} <= found and len(found) <= 62
    counts = outliers.text_statistics(table(spark, [(1, "a b c d e f a b c d e\nx $#\nx $#\n", None, None, None), (2, None, "en", "a", 1)])).orderBy("doc_id").collect()
    assert [tuple(r[3:8]) for r in counts] == [(15, 17, 4, 1, 10), (0, 0, 0, 0, 0)]


def test_classifier_on_held_out_rows(spark):
    rows = [(k, prose(k, 60) if k % 2 else " ".join(f"{w.upper()}!!" for w in prose(k, 60).split()), "en", "a", 1) for k in range(300)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in byte_classifier.score_quality(table(spark, rows + odd_rows()[12:16]), labels).collect()}
    assert np.mean([(scored[k] >= 0.5) == k % 2 for k in range(200, 300)]) >= 0.95
    assert all(0 <= s <= 1 for s in scored.values())


def test_sketches_never_rule_out_a_similar_set_of_another_piece():
    draw = np.random.default_rng(4)
    sets = []
    for size in [3, 20, 40, 200, 230, 900, 1100]:
        whole = draw.integers(0, 1 << 60, size, dtype=np.uint64)
        sets += [np.unique(np.append(whole[: size - cut], draw.integers(0, 1 << 60, cut // 2, dtype=np.uint64))) for cut in (0, size // 12, size // 8, size // 2)]
    sets.sort(key=len)
    first = np.append(0, np.cumsum([len(s) for s in sets]))
    pieces = np.arange(len(sets)) // 2 % 5
    open_ = set_join.may_link(np.diff(first), pieces, set_join._sketches(np.concatenate(sets), first), 85)
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if pieces[a] != pieces[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            assert open_[a] and open_[b]
    assert 0 < open_.sum() < len(sets)
