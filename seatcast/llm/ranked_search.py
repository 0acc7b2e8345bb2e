"""Rank all documents for text queries by rare terms that they share.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z lose their case.
A term's weight grows with its rarity, its impact on a document with how often it occurs
there, damped by the document's length.  A document's score adds up weight times impact over
the query's terms, once each, in integers.

Every document's impacts are folded into a short sketch: each term has a place by its hash,
and a place keeps the largest impact.  Looking up the terms of all queries in the sketches of
a slice of documents gives bounds that no score exceeds.  Documents are then scored exactly
in the order of their bounds, until the bound falls below the last score that still counts.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm.tables import read, stored, text_slices

SKETCH_PLACES = 2048
# Bytes of query text that one pass over the documents answers.
QUERY_BYTES = 1 << 20

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_TERMS = bytes.maketrans(SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; none for null."""
    return text.translate(TO_TERMS).split() if text else []


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def length_factor(length: int, n_docs: int, n_terms: int) -> int:
    """About 100 for a document of mean length, 50 for a very short one."""
    return 50 + (50 * length * n_docs) // n_terms


def impact(times, factor):
    """What a term that occurs ``times`` adds per unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 20 * factor)


def term_statistics(texts: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, list[int]]:
    """Documents with a term, terms of all documents, and how many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = set(vocabulary), {t: i for i, t in enumerate(vocabulary)}
        sums, holding = np.zeros(2, dtype=np.int64), np.zeros(len(vocabulary), dtype=np.int64)
        for rows in text_slices(batches):
            lists = [terms_of(t.as_py()) for t in rows.column("text").cast(pa.binary())]
            sums += [sum(map(bool, lists)), sum(map(len, lists))]
            found = chain.from_iterable(map(known.intersection, lists))
            holding += np.bincount(np.fromiter(map(place.__getitem__, found), np.int64), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([[*sums.tolist(), *holding.tolist()]], pa.list_(pa.int64()))], ["counts"])

    counts = texts.select("text").mapInArrow(count, "counts array<long>").select(F.posexplode("counts"))
    totals = {r["pos"]: r["n"] for r in counts.groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    return totals.get(0, 0), totals.get(1, 0), [totals.get(i + 2, 0) for i in range(len(vocabulary))]


class SliceRanking:
    """The best documents of each query among the slices of documents seen so far."""

    def __init__(self, queries: list[list[tuple[bytes, int]]], n_docs: int, n_terms: int, count: int):
        self.queries, self.n_docs, self.n_terms, self.count = queries, n_docs, n_terms, count
        self.best: list[list[tuple[int, float]]] = [[] for _ in queries]  # (-score, doc_id), best first
        self.weights = np.zeros((SKETCH_PLACES, len(queries)))
        for i, query in enumerate(queries):
            for term, weight in query:
                self.weights[crc32(term) % SKETCH_PLACES, i] += weight

    def bounds(self, held: list[Counter], factors: list[int]) -> np.ndarray:
        """For each document and query, a number that the score does not exceed."""
        sizes = np.array([len(h) for h in held])
        places = np.fromiter(map(crc32, chain.from_iterable(held)), np.int64) % SKETCH_PLACES
        times = np.fromiter(chain.from_iterable(h.values() for h in held), np.int64)
        impacts = impact(times, np.repeat(np.array(factors, dtype=np.int64), sizes))
        sketches = np.zeros(len(held) * SKETCH_PLACES)
        np.maximum.at(sketches, np.repeat(np.arange(len(held)), sizes) * SKETCH_PLACES + places, impacts.astype(float))
        return sketches.reshape(len(held), SKETCH_PLACES) @ self.weights

    def add(self, doc_ids: list[int | None], texts: list[bytes | None]) -> None:
        held = [Counter(terms_of(text)) for text in texts]
        doc_ids = [math.inf if d is None else d for d, h in zip(doc_ids, held) if h]
        held = [h for h in held if h]
        if not held:
            return
        factors = [length_factor(h.total(), self.n_docs, self.n_terms) for h in held]
        bounds = self.bounds(held, factors)
        for query, best, column in zip(self.queries, self.best, bounds.T):
            least = -best[-1][0] if len(best) == self.count else 1
            open_docs = np.flatnonzero(column >= least)
            for i in open_docs[np.argsort(-column[open_docs], kind="stable")].tolist():
                if len(best) == self.count and column[i] < -best[-1][0]:
                    break
                times, factor = held[i], factors[i]
                score = sum(weight * impact(times[term], factor) for term, weight in query if term in times)
                if score > 0:
                    insort(best, (-score, doc_ids[i]))
                    del best[self.count:]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for i, best in enumerate(self.best):
            for score, doc_id in best:
                yield i, None if doc_id == math.inf else doc_id, -score


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Each item with its terms, in blocks of bounded size; rows that share an item_id are one item."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id").toLocalIterator()
    block, size = [], 0
    for item_id, same in groupby(rows, key=lambda r: r["item_id"]):
        texts = [(r["text"] or "").encode() for r in same]
        block.append((item_id, set(chain.from_iterable(map(terms_of, texts)))))
        size += sum(map(len, texts))
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rank_block(texts: DataFrame, block: list[tuple[int | None, set[bytes]]], count: int) -> DataFrame:
    vocabulary = sorted(set().union(*[terms for _, terms in block]))
    n_docs, n_terms, holding = term_statistics(texts, vocabulary)
    weights = {term: term_weight(n_docs, n) for term, n in zip(vocabulary, holding) if n}
    queries = [[(t, weights[t]) for t in sorted(terms) if t in weights] for _, terms in block]
    item_ids = [item_id for item_id, _ in block]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = SliceRanking(queries, n_docs, n_terms, count)
        for rows in text_slices(batches):
            ranking.add(rows.column("doc_id").to_pylist(), [t.as_py() for t in rows.column("text").cast(pa.binary())])
        found = list(ranking.rows())
        if found:
            item, doc_id, score = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_ids[i] for i in item], pa.int64()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
                ["item_id", "doc_id", "score"])

    return stored(texts.mapInArrow(rank, "item_id long, doc_id long, score long"), "ranked-documents")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``count`` best documents with a score above 0.

    ``items`` has ``item_id`` and ``text``.  Equal scores rank by ascending doc_id, rows
    without one last.  Repeated rows of ``docs`` count and rank each; rows of ``items`` that
    share an item_id are one item.  Null and empty texts have no terms: such a document ranks
    nowhere and such an item has no rows.  Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(items):
        found = found.union(_rank_block(texts, block, count))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score")


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents of every benchmark item."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
