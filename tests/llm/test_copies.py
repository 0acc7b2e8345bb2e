"""Exact and near copies, the quotient filter and connected components against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from seatcast.llm import exact_copies, near_copies, quotient_filter
from seatcast.llm.components import components
from seatcast.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "a", None) for i, t in zip(ids, texts)], SCHEMA)


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain_components(texts):
    sets, group = [plain_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_filters_merge_without_loss():
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << quotient_filter.SLAB_BITS, 400, dtype=np.uint64) for _ in range(3)]
    parts.append(np.concatenate([parts[0][:50], parts[0][:50], np.array([0, (1 << quotient_filter.SLAB_BITS) - 1],
                                                                        dtype=np.uint64)]))
    packed = [quotient_filter.encode(*quotient_filter.add_up(p, np.ones(len(p), dtype=np.uint64))) for p in parts]
    keys, counts = quotient_filter.merge(packed)
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (keys == expected[0]).all() and (counts == expected[1]).all()


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["same text", "other", "same text", None, "", "Same text", "same text ", "x" * 200_000, "x" * 200_000]
    got = {r["doc_id"]: r for r in exact_copies.exact_copies(documents(spark, texts)).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6, 7: 8, 8: 8}
    assert [got[i]["group_size"] for i in range(9)] == [2, 1, 2, 2, 2, 1, 1, 2, 2]
    assert {i for i, r in got.items() if r["kept"]} == {1, 2, 4, 5, 6, 8}
    assert got[3]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = exact_copies.drop_copies(documents(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 5, 6, 8]


def test_exact_copies_of_empty_and_repeated_rows(spark):
    assert exact_copies.exact_copies(documents(spark, [])).count() == 0
    kept = exact_copies.drop_copies(documents(spark, ["a", "a", "b", "a"], [1, 2, 1, None])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, "b"), (2, "a")]
    got = exact_copies.exact_copies(documents(spark, ["a", "a", "a"], [1, 1, None])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["kept"]) for r in got) == [(0, 1, False), (1, 1, True), (1, 1, True)]


def made_up_copies(seed, groups=12):
    """Invented word sequences with edited copies, a shared passage and texts on both sides of the limit."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([4, 6, 9, 14, 40, 120, 400]))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (f" {passage}" if rng.random() < 0.3 else ""))
    return texts + [None, "", " \n\t", "One", "one", "one two", "w1 w2 w3", "é" * 5]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_match_every_pair(spark, seed, monkeypatch):
    monkeypatch.setattr(near_copies, "LONG_LIST", 3)
    texts = made_up_copies(seed)
    got = near_copies.near_copies(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == plain_components(texts)
    kept = near_copies.keep_first(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in kept} == {i for i, _, g in plain_components(texts) if g == i}


def test_compared_pairs_grow_with_the_group_not_its_square(spark, monkeypatch):
    """Invented copies of one text: many differ too much from each other to link, yet all belong together."""
    rng, compared, confirm = random.Random(5), [], near_copies.confirm
    words = [f"w{i}" for i in range(5000)]
    base, texts = rng.choices(words, k=170), []
    for _ in range(400):
        copy = list(base)
        for at in rng.sample(range(170), rng.randint(1, 5)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirm(pairs, *others)

    monkeypatch.setattr(near_copies, "confirm", counted)
    got = near_copies.near_copies(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == plain_components(texts)
    assert max(compared) < 20 * len(texts), compared


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_shingles_do_not_cross_texts_or_depend_on_case():
    texts = ["A b c d e f", None, "a B c\td e", "", "f g", "a b c d e"]
    sets = shingle_sets(pa.array(texts))
    assert [len(s) for s in sets] == [2, 0, 1, 0, 1, 1]
    assert sets[2].tolist() == sets[5].tolist()
    assert sets[5][0] in sets[0]


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    for size in (5, 63, 64, 700):
        base = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
        part = base[:int(np.ceil(len(base) * 0.8))]
        assert near_copies.could_link(len(base), near_copies.sketch(base), len(part), near_copies.sketch(part), 80)
    other = np.unique(rng.integers(0, 2 ** 63, 700, dtype=np.uint64))
    assert not near_copies.could_link(len(base), near_copies.sketch(base), len(other), near_copies.sketch(other), 80)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = components(spark.createDataFrame(path + star, "a long, b long")).collect()
    expected = {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 120)}
    assert {r["node"]: r["component"] for r in found} == expected
