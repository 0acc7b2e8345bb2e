"""Exact copies: quotient filters find repeated fingerprints, bytes confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import quotient_filter as qf
from seatcast.llm.tables import broadcast_checked, read, stored

FILTER_SCHEMA = ("slab long, occupied binary, run_ends binary, remainders binary, "
                 "repeated binary, repeat_counts binary")

# DuckDB statement of what exact_copies_query returns.
REFERENCE_SQL = """
WITH hashed AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM hashed
WINDOW same AS (PARTITION BY body)
"""


def repeated_fingerprints(fingerprints: DataFrame, slab_bits: int) -> DataFrame:
    """Fingerprints that occur more than once, from one merged filter per slab.

    ``fingerprints`` has one long column ``fingerprint`` of ``slab_bits`` plus
    ``quotient_filter.SLAB_BITS`` bits.  Every task sends one filter per slab, in which
    a text repeated any number of times is a single entry.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.array([], dtype=np.uint64), np.array([], dtype=np.uint64)
        for batch in batches:
            new = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(np.uint64)
            keys, counts = qf.add_up(np.concatenate([keys, new]),
                                     np.concatenate([counts, np.ones(len(new), dtype=np.uint64)]))
        slabs = (keys >> np.uint64(qf.SLAB_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, slabs[1:] != slabs[:-1])) if len(slabs) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            inside = keys[start:end] & np.uint64((1 << qf.SLAB_BITS) - 1)
            yield pa.RecordBatch.from_pylist([{"slab": int(slabs[start]), **qf.encode(inside, counts[start:end])}])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = qf.merge(group.drop(columns="slab").to_dict("records"))
        slab = np.uint64(int(group["slab"].iloc[0]) << qf.SLAB_BITS)
        return pd.DataFrame({"fingerprint": (keys[counts > 1] | slab).astype(np.int64)})

    return (fingerprints.mapInArrow(build, FILTER_SCHEMA)
            .groupBy("slab").applyInPandas(merge, "fingerprint long"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the copy that stays for its text.

    Texts are equal when their bytes are; null counts as empty.  The largest doc_id of
    a group stays.  Rows that share both text and doc_id are kept or dropped together,
    and a null doc_id stays only if no row of its group has an id.  An empty table
    gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # About one fingerprint per quotient: the slabs grow in number with the table, not in size.
    slab_bits = min(64 - qf.SLAB_BITS, max(0, math.ceil(math.log2(max(1, docs.count())) - qf.QUOTIENT_BITS)))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - qf.SLAB_BITS - slab_bits)
    repeated = stored(repeated_fingerprints(texts.select(fingerprint.alias("fingerprint")), slab_bits), "repeated")

    routed = texts.withColumn("fingerprint", fingerprint).join(broadcast_checked(repeated), "fingerprint", "left_semi")
    groups = stored(
        routed.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "copies")

    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
            .join(broadcast_checked(groups), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Another text under the same doc_id is a document of its own; rows that repeat both are
    kept or dropped together.
    """
    dropped = stored(exact_copies(docs).filter(~F.col("kept"))
                     .select(F.col("doc_id").alias("dropped_id"), "text_sha256").distinct(), "dropped-copies")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("dropped_id"))
            & (F.sha2(F.coalesce("doc.text", F.lit("")), 256) == F.col("text_sha256")))
    return rows.join(broadcast_checked(dropped), same, "left_anti").select("doc.*")


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return exact_copies(read(spark, data_dir, "documents"))
