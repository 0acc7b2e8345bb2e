"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm.tables import read, stored

SHARD_ROWS = 4_096
# Queries broadcast at a time: 8 MB for vectors of 64 components.
BLOCK_ROWS = 16_384
# Queries that go down a tree together.
ASKED_TOGETHER = 512
LEAF_ROWS = 64


class VantageTree:
    """Vectors split again and again by their distance to a vantage point.

    A node's inner half lies within ``radius`` of its vantage point, the outer half
    beyond.  ``relax`` scales the distance that a better neighbour may lie away: at 1 the
    triangle inequality proves that a skipped half holds none, below 1 more is skipped
    and a few neighbours can be missed.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors
        self.rng = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = int(self.rng.choice(rows))
        distances = np.linalg.norm(self.vectors[rows] - self.vectors[vantage], axis=1)
        radius = float(np.median(distances))
        inner = distances <= radius
        if inner.all():  # repeated vectors cannot be told apart
            return rows
        return vantage, radius, self._split(rows[inner]), self._split(rows[~inner])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, best: np.ndarray, found: np.ndarray,
               relax: float) -> None:
        """Put nearer vectors with another id into ``best`` (distances) and ``found`` (ids), ties to the smaller id.

        Both have a row per query, nearest first, with infinite distances where none is
        known yet.  What earlier trees found prunes this one.
        """
        self.ids, self.stretch = ids, 1.0 / relax
        for at in range(0, len(queries), ASKED_TOGETHER):
            part = slice(at, at + ASKED_TOGETHER)
            self.queries, self.query_ids, self.best, self.found = queries[part], query_ids[part], best[part], found[part]
            self._visit(self.root, np.arange(len(self.queries)))

    def _visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if not isinstance(node, tuple):
            self._compare(node, asking)
            return
        vantage, radius, inner, outer = node
        margin = np.linalg.norm(self.queries[asking] - self.vectors[vantage], axis=1) - radius
        inside = margin <= 0
        self._visit(inner, asking[inside])
        self._visit(outer, asking[~inside])
        # The tolerance keeps rounding from skipping a neighbour that lies just on the border.
        near = np.abs(margin) * self.stretch <= self.best[asking, -1] + 1e-9 * (1 + radius)
        self._visit(outer, asking[inside & near])
        self._visit(inner, asking[~inside & near])

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        for at in range(0, len(rows), 4 * LEAF_ROWS):
            part = rows[at:at + 4 * LEAF_ROWS]
            gaps = self.queries[asking][:, None, :] - self.vectors[part][None, :, :]
            distances = np.sqrt(np.einsum("qrd,qrd->qr", gaps, gaps))
            distances[self.query_ids[asking][:, None] == self.ids[part][None, :]] = np.inf
            distances = np.concatenate([self.best[asking], distances], axis=1)
            found = np.concatenate([self.found[asking], np.broadcast_to(self.ids[part], (len(asking), len(part)))], axis=1)
            order = np.lexsort((found, distances), axis=1)[:, :self.best.shape[1]]
            self.best[asking] = np.take_along_axis(distances, order, axis=1)
            self.found[asking] = np.take_along_axis(found, order, axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are rows without an id and vectors that are null, empty, all zero or hold a
    null, NaN or infinite component.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                           & F.exists(vector, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")))


def _grouped(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Rows gathered into groups of about ``size`` vectors of equal length, dealt by a hash of id and values."""
    groups = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).alias(group))
            .agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values")))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, relax: float = 1.0) -> DataFrame:
    """The ``count`` nearest vectors of every query by Euclidean distance, nearest first.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Queries are broadcast in
    blocks of bounded size, so the vectors stay where they are.  A task takes a block
    through the trees of all its shards and returns one list per query; the tasks' lists
    merge by distance, ties going to the smaller id.  ``relax`` = 1 is exact; smaller values prune more.  Rows whose
    vector cannot be compared take no part (see ``usable_vectors``), nor do vectors of
    another length than the query's.  Rows that repeat a vector's id and values count once.
    """
    if not 0 < relax <= 1:
        raise ValueError("relax must be above 0 and at most 1")
    rows = stored(usable_vectors(vectors).distinct(), "vectors")
    asked = stored(usable_vectors(queries).distinct(), "query-vectors")
    shards = stored(_grouped(rows, "shard", SHARD_ROWS), "vector-shards")
    blocks = stored(_grouped(asked, "block", BLOCK_ROWS), "query-blocks")
    blocks = blocks.select("dimensions", "block", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {}  # by vector length, of which a block has one set of queries each
        for batch in batches:
            for row in batch.itertuples():
                ids = np.asarray(row.ids, dtype=np.int64)
                if row.dimensions not in known:
                    query_ids = np.array(row.query_ids, dtype=np.int64)
                    known[row.dimensions] = (np.array(row.query_values, dtype=np.float64).reshape(len(query_ids), -1),
                                             query_ids, np.full((len(query_ids), count), np.inf),
                                             np.zeros((len(query_ids), count), dtype=np.int64))
                queries, query_ids, best, found = known[row.dimensions]
                tree = VantageTree(np.asarray(row.values, dtype=np.float64).reshape(len(ids), -1))
                tree.search(queries, query_ids, ids, best, found, relax)
        for _, query_ids, best, found in known.values():
            hit = np.isfinite(best)
            yield pd.DataFrame({"query_id": np.repeat(query_ids, hit.sum(axis=1)), "vec_id": found[hit],
                                "score": best[hit]})

    def answers(block: int) -> DataFrame:
        asking = F.broadcast(blocks.filter(F.col("block") == block))
        return shards.join(asking, "dimensions").mapInPandas(search, "query_id long, vec_id long, score double")

    last = blocks.agg(F.max("block")).first()[0] or 0
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (reduce(DataFrame.union, [answers(block) for block in range(last + 1)])
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), relax=1.0)
