"""Pack documents into padded batches, with length buckets that waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from seatcast.llm.tables import read, stored

# Lengths up to 2 * 256 are exact; beyond, they are rounded up by less than 1/256 of their
# value, so that the histogram stays at a few thousand bars however long texts get.
EXACT_BITS = 8
# Padded words whose rows number their batches together; a larger bucket is split by a hash.
GROUP_TOKENS = 8_000_000
# Letters that count as one more word in a text without white space.
WORD_LETTERS = 16


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    Dynamic programme over a histogram sorted by length: the best split of the first
    bars into k buckets extends the best split of fewer bars into k - 1.  Among equal
    splits the shortest last bucket start wins.
    """
    lengths, counts = lengths.astype(np.float64), counts.astype(np.float64)
    n = len(lengths)
    rows = np.append(0.0, np.cumsum(counts))
    tokens = np.append(0.0, np.cumsum(counts * lengths))
    best = np.append(0.0, np.full(n, np.inf))
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        new[0] = 0.0
        for end in range(1, n + 1):
            padding = best[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            choice[end] = int(np.argmin(padding))
            new[end] = padding[choice[end]]
        choices.append(choice)
        best = new
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end])
    return np.array(bounds[::-1], dtype=np.int64)


def rounded_length(length):
    """Round a length up to ``EXACT_BITS`` + 1 significant bits."""
    bits = F.length(F.bin(F.greatest(length, F.lit(1)))) - (EXACT_BITS + 1)
    unit = F.pow(F.lit(2.0), F.greatest(bits, F.lit(0))).cast("long")
    return (F.ceil(length / unit) * unit).cast("long")


def pack_batches(docs: DataFrame, buckets: int = 16, batch_tokens: int = 65_536,
                 length: str | None = None) -> DataFrame:
    """Documents with the padded batch they go to.

    A document's length is the column ``length``, such as a tokenizer's count, with null
    as 0.  Without one it is the number of white-space separated words, where a longer
    word counts once for every ``WORD_LETTERS`` letters begun (0 if null or empty).  A batch holds rows of one bucket, padded to ``padded_length``, and at most
    ``batch_tokens`` of length with padding; a longer document is a batch of its own.
    Repeated rows go to different batches as far as their bucket has enough.
    Nothing is cut or dropped.  The result has the columns of ``docs`` and
    ``n_tokens``, ``padded_length``, ``batch_id`` (string) and ``batch_row`` (from 0),
    which replace input columns of those names.  Equal rows get places of their own; an
    empty table gives an empty result.
    """
    words = F.regexp_count(F.coalesce("doc.text", F.lit("")), F.lit(rf"\S{{1,{WORD_LETTERS}}}"))
    size = words if length is None else F.coalesce(F.col("doc")[length], F.lit(0))
    rows = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("n_tokens", size.cast("long"))
    histogram = (stored(rows.groupBy(rounded_length(F.col("n_tokens")).alias("length")).count(), "lengths")
                 .orderBy("length").toPandas())
    bounds = bucket_bounds(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    ends = np.searchsorted(histogram["length"].to_numpy(), bounds, side="right")
    sizes = np.diff(np.append(0, np.cumsum(histogram["count"].to_numpy())[ends - 1])) if len(bounds) else []

    bucket, groups = F.lit(0).cast("long"), F.lit(1).cast("long")
    for bound, size in reversed(list(zip(bounds.tolist(), sizes))):
        inside = F.col("n_tokens") <= bound
        bucket = F.when(inside, F.lit(bound)).otherwise(bucket)
        groups = F.when(inside, F.lit(int(size) * bound // GROUP_TOKENS + 1)).otherwise(groups)
    place = F.xxhash64("doc.doc_id", "doc.text")
    rows = (rows.withColumn("padded_length", bucket).withColumn("place", place)
            .withColumn("group", F.pmod(F.col("place"), groups)))
    group = Window.partitionBy("padded_length", "group")
    number = F.row_number().over(group.orderBy("place")) - 1
    capacity = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    added = ("n_tokens", "padded_length", "batch_id", "batch_row")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    # Neighbours are dealt to different batches, since equal rows are neighbours.
    batches = F.ceil(F.count(F.lit(1)).over(group) / capacity)
    return (rows.withColumn("number", number).withColumn("batches", batches)
            .select(*kept, "n_tokens", "padded_length",
                    F.concat_ws("-", "padded_length", "group", F.col("number") % F.col("batches")).alias("batch_id"),
                    F.floor(F.col("number") / F.col("batches")).cast("int").alias("batch_row")))


def length_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its bucket and batch for padded training."""
    return pack_batches(read(spark, data_dir, "documents"))
