"""Word arrays, token ids, record files and packing against plain Python."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_rows, table
from tidemark.llm import packing, records, text, tokens


def plain_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def test_words_and_hashes():
    texts = [r[1] for r in odd_rows()]
    data, offsets = text.buffers(pa.array(texts))
    found = text.find_words(data, offsets, lower=True)
    expected = [w for t in texts for w in plain_words(t)]
    assert np.diff(found.first).tolist() == [len(plain_words(t)) for t in texts]
    assert len({*zip(expected, found.hashes.tolist(), strict=True)}) == len({*expected}) == len({*found.hashes.tolist()})


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_the_tokenizer(name, keeps_space):
    own = tokens.encoder(tokens.tokenizer_path(name), keeps_space)
    texts = [r[1] for r in odd_rows()] + ["a\n\n b", "\n", "x\x01y", "It's  12!!\n\nThe\tend ", "“q”."]
    ids, first = own.encode(pa.array(texts))
    for k, value in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == own.tokenizer.encode(value or "", add_special_tokens=False).ids


def test_packing_places_every_id_once(spark):
    docs = table(spark, odd_rows())
    pieces = packing.token_pieces(docs, tokens.tokenizer_path("byte_bpe_50k.json"), 64, end_id=0)
    packed = packing.pack(pieces, 64, windows=4).toPandas()
    assert len(packed) == pieces.count()
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() <= 64
    assert packed["length"].sum() / (64 * packed["sequence_id"].nunique()) > 0.95
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_texts_are_cut_and_packed_by_one_worker(spark, monkeypatch):
    """The plan has one Python step before rows are stored, and its pieces are those of the two steps."""
    stored, keep = [], packing.cut_lineage
    monkeypatch.setattr(packing, "cut_lineage", lambda df: stored.append(df) or keep(df))
    docs, path = table(spark, odd_rows()), tokens.tokenizer_path("byte_bpe_50k.json")
    packed = packing.pack_texts(docs, path, 1024, end_id=0)
    assert len(re.findall("MapIn(?:Arrow|Pandas)", stored[0]._jdf.queryExecution().optimizedPlan().toString())) == 1
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    expected = packing.token_pieces(docs, path, 1024, end_id=0)
    assert Counter(map(tuple, packed.select(names).collect())) == Counter(map(tuple, expected.select(names).collect()))


def test_record_files_round_trip(spark, tmp_path):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    files = records.write_records(table(spark, odd_rows()), f"file://{tmp_path}", path, end_id=1)
    back = records.read_documents_back(files).orderBy("start").toPandas()
    own = tokens.encoder(path, False).tokenizer
    expected = sorted((-1 if r[0] is None else r[0], zlib.crc32(np.array([*own.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for r in odd_rows())
    ids = back["doc_id"].fillna(-1).astype(int)
    assert ids.is_monotonic_increasing
    assert sorted(zip(ids, map(zlib.crc32, back["ids"]), strict=True)) == expected
    assert back["start"].tolist() == (back["n_tokens"].cumsum() - back["n_tokens"]).tolist()


def test_records_in_any_order_and_damage(spark, tmp_path):
    docs = table(spark, odd_rows()[:5]).coalesce(1)
    path = records.write_records(docs, f"file://{tmp_path}", tokens.tokenizer_path("word_bpe_49k.json"), end_id=1).where(F.col("records") > 1).first()
    if path is None:
        pytest.skip("each record has its own file")
    inorder = list(records.read_records(path["path"]))
    assert [r[0] for r in records.read_records(path["path"], order=[1, 0])] == [inorder[1][0], inorder[0][0]]
    name = path["path"].removeprefix("file://")
    data = bytearray(open(name, "rb").read())
    data[30] ^= 1
    (tmp_path / "damaged").write_bytes(data)
    with pytest.raises(ValueError):
        list(records.read_records(f"file://{tmp_path}/damaged"))
