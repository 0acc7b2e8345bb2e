"""Source mixing, length buckets and language identification."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import language_id, length_buckets, source_mix

SCHEMA = "doc_id long, text string, source string, replica string, batch_id double"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "mine", 0.5) for r in rows], SCHEMA)


def test_mixing_reaches_target_weights_and_repeats_itself(spark):
    rows = [(i, "word " * 5, "large" if i % 10 else "small") for i in range(4000)]
    docs = documents(spark, rows)
    mixed = source_mix.mix_sources(docs, weights={"large": 1.0, "small": 1.0})
    assert mixed.columns == ["doc_id", "text", "source", "batch_id", "replica"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 400 documents repeated 5 times on average: the sum has a standard deviation of 45.
    assert abs(counts["small"] - 2000) < 200 and abs(counts["large"] - 2000) < 200
    again = source_mix.mix_sources(docs.repartition(7), weights={"large": 1.0, "small": 1.0})
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    order = [r["doc_id"] for r in mixed.collect()]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.1


def test_distribution_of_a_draw(spark):
    found = spark.range(1).select(source_mix._distribution(F.lit(2.5)).alias("p")).first()["p"]
    expected = list(itertools.accumulate(math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(61)))
    assert found == pytest.approx(expected)


def test_mixing_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "a b", None), (3, "", "s")]
    mixed = source_mix.mix_sources(documents(spark, rows)).collect()
    repeats = [r["replica"] for r in mixed if r["doc_id"] == 1]
    assert len(repeats) % 2 == 0  # equal rows are repeated equally often
    assert source_mix.mix_sources(documents(spark, [])).count() == 0


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_bucket_bounds_waste_the_least_padding():
    rng = np.random.default_rng(2)
    for buckets in (1, 2, 3, 12):
        lengths = np.sort(rng.choice(200, 9, replace=False))
        counts = rng.integers(1, 50, 9)
        bounds = length_buckets.bucket_bounds(lengths, counts, buckets)
        best = min(padding(lengths, counts, [*some, lengths[-1]])
                   for some in itertools.combinations(lengths[:-1], min(buckets, 9) - 1))
        assert len(bounds) <= buckets and padding(lengths, counts, bounds) == best


def test_batches_hold_every_document_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "GROUP_TOKENS", 500)
    texts = [None, "", "a", "a\tb\nc"] + ["w " * (i % 40) for i in range(300)] + ["w " * 5000]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(1, "", "s")])
    packed = length_buckets.pack_batches(docs, buckets=4, batch_tokens=100)
    rows = packed.collect()
    assert packed.columns == ["doc_id", "text", "source", "replica", "n_tokens", "padded_length", "batch_id", "batch_row"]
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(texts)), 1])
    assert all(r["n_tokens"] == len((r["text"] or "").split()) <= r["padded_length"] for r in rows)
    for _, batch in itertools.groupby(sorted(rows, key=lambda r: r["batch_id"]), key=lambda r: r["batch_id"]):
        batch = list(batch)
        assert len({r["padded_length"] for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0]["padded_length"] <= 100
        assert sorted(r["batch_row"] for r in batch) == list(range(len(batch)))
    assert length_buckets.pack_batches(documents(spark, [])).count() == 0


def test_copies_of_a_document_are_in_different_batches(spark):
    docs = documents(spark, [(i % 50, f"{'w ' * 20}{i % 50}", "s") for i in range(200)])
    rows = length_buckets.pack_batches(docs, buckets=2, batch_tokens=210).collect()
    assert len({(r["doc_id"], r["batch_id"]) for r in rows}) == len(rows) == 200


def test_lengths_of_unbroken_texts_and_of_a_column(spark):
    docs = documents(spark, [(1, "x" * 160, "s"), (2, "a b", "s"), (3, None, "s")])
    assert {r["doc_id"]: r["n_tokens"] for r in length_buckets.pack_batches(docs).collect()} == {1: 10, 2: 2, 3: 0}
    counted = docs.withColumn("n_tokens", F.when(F.col("doc_id") < 3, F.col("doc_id") * 7))
    packed = length_buckets.pack_batches(counted, length="n_tokens")
    assert {r["doc_id"]: r["n_tokens"] for r in packed.collect()} == {1: 7, 2: 14, 3: 0}


def test_languages_of_held_out_documents(spark, small_dir):
    found = language_id.language_query(spark, small_dir)
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 30
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    """Invented sentences in two made-up languages, and texts without letters."""
    rows = [(i, "baba dudu " * 9 if i % 2 else "xixi zozo " * 9, "b" if i % 2 else "x") for i in range(60)]
    rows += [(100, None, None), (101, "", "b"), (102, "12 !?", "x"), (103, "baba dudu " * 90_000, None), (None, "xixi", None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, score int")
    found = {r["doc_id"]: r for r in language_id.with_language(docs).collect()}
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "b", "x"]
    assert found[100]["score"] == 0.0
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 62
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.with_language(unlabelled).collect()} == {"und"}
    assert language_id.with_language(docs.limit(0)).count() == 0
