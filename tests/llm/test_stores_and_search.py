"""Token store round trip, nearest neighbours against brute force, and the whole pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatcast.llm import token_store, vector_search


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_store_round_trip(spark, definition):
    texts = {9: "It's a Test, isn't it?", 2: None, 4: "", 5: "Ünïcode 🙂 ﬁne space x\x1cy", 7: "a" * 3000,
             1: "words and words " * 20_000, 8: "\n\n  ", 3: "1234 56.78"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    store, dictionary = token_store.write_store(docs, definition)
    encoder = token_store.WordEncoder(definition)
    got = sorted(map(tuple, token_store.describe_store(store, dictionary, encoder.width).collect()))
    plain, start, expected = Tokenizer.from_str(definition), 0, []
    for doc_id in sorted(texts):
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    shard = next(r for r in store.collect() if 3 in r["doc_ids"])
    one = token_store.read_frame(shard["payload"], shard["ends"], shard["doc_ids"].index(3), dictionary, encoder.width)
    assert one.tolist() == [*plain.encode(texts[3], add_special_tokens=False).ids, 2]
    empty, dictionary = token_store.write_store(docs.limit(0), definition)
    assert token_store.describe_store(empty, dictionary, encoder.width).count() == 0


def test_words_are_encoded_by_pieces_as_the_tokenizer_does(definition):
    """Most of these invented words differ only in capitals and punctuation, so few pieces need the model."""
    words = [f"{a}{b}{c}" for a in ("", "(", "'S") for b in ("Seat", "sEAT", "Été", "straße", "route's", "x1y22", "e\u0301t", "H\u0331a", "\u212A")
             for c in ("", ".", "!?", "'ll", "_", "<|endoftext|>", "<|EndOfText|>", "²")]
    encoder = token_store.WordEncoder(definition)
    texts = [*words, " ".join(words), "\t".join(w for w in words if "<" not in w)]
    got = encoder.encode([text.encode() for text in texts], 2)
    plain = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in got] == [[*found.ids, 2] for found in plain]
    assert 0 < sum(unit[0] != " " for unit in encoder.known) < len(words) / 4


def plain_nearest(ids, vectors, query, count):
    gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    gaps[ids == ids[query]] = np.inf
    return [(int(ids[i]), gaps[i]) for i in np.lexsort((ids, gaps))[:count] if np.isfinite(gaps[i])]


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (0.7, 0.9)])
def test_nearest_against_brute_force(spark, monkeypatch, relax, least):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 4)
    monkeypatch.setattr(vector_search, "ASKED_TOGETHER", 3)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1000, 6)).round(1)
    vectors[100:400] = vectors[100]  # many ties
    odd = [(5000, None), (5001, [0.0] * 6), (5002, [float("nan")] * 6), (5003, [None] * 6), (None, [1.0] * 6), (5100, [1.0, 2.0])]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(table, table.filter("vec_id % 100 = 0"), 10, relax).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], pytest.approx(r["score"])))
    ids = np.arange(1000)
    expected = {q: plain_nearest(ids, vectors, q, 10) for q in range(0, 1000, 100)}
    assert set(got) == set(expected)
    if relax == 1.0:
        assert all(expected[q] == got[q] for q in expected)
    found = sum(len({v for v, _ in expected[q]} & {v for v, _ in got[q]}) for q in expected)
    assert found >= least * 100


def test_search_in_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in vector_search.nearest(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "exact copies", "near copies", "source mix", "packing"]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == len(set(texts)) and len(texts) >= 0.8 * docs.select("text").distinct().count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"batch_id", "padded_length", *docs.columns} <= set(packed.columns)
    assert packed.count() > 0
