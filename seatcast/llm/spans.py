"""Gather the spans found in texts, one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.tables import stored


def gather(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` of every document with its sorted array of ``spans``.

    Both tables have ``doc_id`` and ``body_hash``, which together stand for a document, so
    repeated rows each get the spans once.  ``span`` is a struct whose fields sort it.
    """
    held = stored(spans.groupBy(F.col("doc_id").alias("of"), F.col("body_hash").alias("of_body"))
                  .agg(F.array_sort(F.collect_set("span")).alias("spans")), "gathered-spans")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("body_hash") == F.col("of_body"))
    none = F.array().cast(held.schema["spans"].dataType)
    return documents.select("doc_id", "body_hash").join(held, same, "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_where(spans: Column, test) -> Column:
    return F.size(F.filter(spans, test)).cast("long")


def count_kind(spans: Column, kind: str, test=lambda s: F.lit(True)) -> Column:
    return count_where(spans, lambda s: (s["kind"] == kind) & test(s)).alias(f"n_{kind}")
