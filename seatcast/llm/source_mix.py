"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.tables import broadcast_checked, read, stored, unit_hash

# A source's mean is split into draws of at most this mean, whose counts add up.
DRAW_MEAN = 8.0
# P(X > 60) is below 1e-30 at a mean of 8, less than a uniform double can resolve.
LARGEST_DRAW = 60


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """Mean number of repetitions per source, and the distribution function of one draw.

    A source's share of all characters becomes its weight's share of all weights.
    Without ``weights``, a source weighs its number of characters to the power
    ``temperature``.  A source that ``weights`` leaves out gets weight 0.  Documents
    without a source form a source of their own.  If no text has a character, every
    document is repeated once on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    if weights is None:
        weight = F.pow(F.coalesce("size", F.lit(0.0)), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if weights is not None and not total["weight"]:
        raise ValueError("no source of the documents has a weight above 0")
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    mean = F.when(F.col("size") > 0, share * F.lit(total["size"] or 0.0) / F.col("size")).otherwise(F.lit(1.0))
    draws = F.greatest(F.ceil(F.col("mean") / DRAW_MEAN), F.lit(1)).cast("int")
    return (sizes.select("source", mean.alias("mean"))
            .withColumn("draws", draws)
            .withColumn("distribution", _distribution(F.col("mean") / F.col("draws"))))


def _distribution(mean):
    """P(X <= k) of a Poisson variable for k = 0, 1, ... as an array."""
    def step(state, k):
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"),
                        F.array_append(state["values"], state["total"] + term).alias("values"))

    first = F.exp(-mean)
    start = F.struct(first.alias("term"), first.alias("total"), F.array(first).alias("values"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_DRAW)), start, step, lambda state: state["values"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Documents repeated towards the target weights, in globally shuffled order.

    Each document's count inverts its source's Poisson distribution at a number that a
    hash of (seed, doc_id, text) gives, so a rerun or a retried task repeats it equally
    often, and equal rows get equal counts.  The result has the columns of ``docs`` and
    ``replica`` (1, 2, ...), which replaces an input column of that name.  Nulls and
    empty texts are documents like any other; an empty table gives an empty result.
    """
    rates = broadcast_checked(stored(source_rates(docs, weights, temperature), "source-rates"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.join(rates, F.col("doc.source").eqNullSafe(rates["source"]))
    key = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")

    def draw(total, i):
        at = unit_hash(F.col("key"), i)
        return total + F.size(F.filter("distribution", lambda p: p <= at))

    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), draw)
    copies = (rows.withColumn("key", key).withColumn("count", count).filter("count > 0")
              .select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
              .withColumn("place", F.xxhash64("key", "copy", F.lit("place"))))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "replica"]
    # The place is a uniform hash: dealing and sorting by it is a global shuffle.
    return copies.repartition("place").sortWithinPartitions("place").select(*kept, F.col("copy").alias("replica"))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus remixed so that large sources weigh less and small ones more."""
    return mix_sources(read(spark, data_dir, "documents"))
