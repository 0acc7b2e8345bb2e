"""Word runs, byte-pair encoding and ranked search against plain versions of each."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from seatcast.llm import byte_pairs, ranked_search, word_runs

ODD_TEXTS = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "Ünï 🙂　x\x1cy  <|endoftext|> it's",
             "na " * 3000, "x" * 50_000, "long words here " * 4000]


def docs_of(spark, texts):
    """Rows with a repeated row, a repeated doc_id, a null doc_id, and columns that share names with results."""
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    rows += [rows[-1], (0, "of the same id", "mine", 7), (None, texts[-1], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score int"), rows


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts(seed, count):
    """Made-up texts of few words, with stretches that repeat with any period."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [str(rng.randrange(rng.choice([1, 2, 40]))) for _ in range(rng.randrange(300))]
        for _ in range(rng.randrange(3) if words else 0):
            start, end = sorted(rng.choices(range(len(words)), k=2))
            period = rng.randint(1, 1 + (end - start) // 3)
            for i in range(start + period, end):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("steps, least", [(16, 256), (4, 4)])
def test_runs_against_every_period(spark, monkeypatch, steps, least):
    monkeypatch.setattr(word_runs, "TILE_STEPS", steps)
    monkeypatch.setattr(word_runs, "TILE_WORDS", least)
    docs, rows = docs_of(spark, [*ODD_TEXTS[:-2], *repetitive_texts(steps, 150)])
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words)
        expected.append((doc_id, tuple(runs), plain_collapse(words, runs)))
    got = [(r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in word_runs.collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_run_with_most_repeats(spark):
    texts = ["a b a b a b a b . c c c c c c", "a a a a a a b b b b b b", "no runs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = word_runs.describe_runs(word_runs.collapse_runs(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 9, 6, 1, 6000), (2, 0, 6, 1, 6000), (0, None, None, None, None)]
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pairs_equal_the_tokenizer(spark, definition):
    plain, rng = Tokenizer.from_str(definition), random.Random(5)
    parts = ["the", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "\xa0", "é", "🙂", "'s", "'", "12", "²", "ing", "!",
             "<|endoftext|>", "<|end", "՘", "\r\n", "\x00"]
    texts = [*ODD_TEXTS, *["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(2000)]]
    docs, rows = docs_of(spark, texts)
    back = byte_pairs.decode(byte_pairs.encode(docs, definition), definition)
    assert back.columns == ["doc_id", "text", "score", "ids", "decoded"]
    expected = [(d, plain.encode(t or "", add_special_tokens=False).ids, t or "") for d, t, *_ in rows]
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in back.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert byte_pairs.encode(docs.limit(0), definition).count() == 0


def test_decoding_any_ids(spark, definition):
    """Ids in any order may form bytes that are no characters."""
    plain, rng = Tokenizer.from_str(definition), random.Random(6)
    ids = [[rng.randrange(plain.get_vocab_size()) for _ in range(8)] for _ in range(500)]
    rows = spark.createDataFrame([(i,) for i in [*ids, None]], "ids array<int>")
    got = {str(r["ids"]): r["decoded"] for r in byte_pairs.decode(rows, definition).collect()}
    assert got == {str(i): plain.decode(i, skip_special_tokens=False) for i in ids} | {"None": ""}


def plain_ranking(rows, items, count):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))

    held = [(d, Counter(terms(t))) for d, t, *_ in rows if terms(t)]
    total, holding = sum(h.total() for _, h in held), Counter(t for _, h in held for t in h)
    ranked = set()
    for item_id in {i for i, _ in items}:
        scores = []
        query = {t for i, text in items if i == item_id for t in terms(text)}
        for doc_id, h in held:
            m = 50 + 50 * h.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * h[t] // (1000 * h[t] + 20 * m)) for t in query if t in h)
            if score:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        ranked |= {(item_id, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scores)[:count])}
    return ranked


@pytest.mark.parametrize("places", [2048, 5])
def test_ranking_against_all_scores(spark, monkeypatch, places):
    monkeypatch.setattr(ranked_search, "SKETCH_PLACES", places)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    rng = random.Random(places)
    words = ["Ünï", "A", "a", "b2", "long", *map(str, range(60))]
    texts = [*ODD_TEXTS, *["-".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(400)]]
    docs, rows = docs_of(spark, texts)
    items = [(1, "a b2 7 8 9"), (1, "10"), (2, None), (3, "nowhere"), (4, "ünï ÜNÏ x"), (None, "long 5 A"),
             *[(i, " ".join(rng.choices(words, k=12))) for i in range(5, 20)]]
    ranked = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), count=20)
    got = list(map(tuple, ranked.collect()))
    assert len(got) == len(set(got)) and set(got) == plain_ranking(rows, items, 20)
    assert ranked_search.rank_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
