"""Exact Jaccard join of documents on five-word shingles, and the groups its links form.

Every document's shingles follow one global order, common ones last.  Two documents that
share enough shingles share one of their first few (their prefix), and at least two if
each prefix is one longer.  Small sets are keyed by every pair of that longer prefix,
which few unrelated documents share; large sets, whose pairs would be too many, by the
single shingles, that is by inverted lists.

A list of k documents would give k * k pairs.  Each document is first compared with the
list's smallest and largest id only, and the links found join most copies into
components.  Documents outside a list's main component are then compared with a few of
its members, other ones in each list, since copies of one text need not link with each
other.  At last only pairs that no link has joined yet are compared, so no link that could
join two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.components import components
from seatcast.llm.shingles import shingle_sets
from seatcast.llm.tables import broadcast_checked, read, stored, text_slices

SIMILARITY = 80  # percent of the union that two linked documents share
# Shingles in at least this share of the documents go last in the order.
COMMON_SHARE = 0.001
# So do shingles that more documents than this hold in their prefix, or more than this share.
LONG_LIST = 20
LONG_LIST_SHARE = 0.0001
# Sets above this size are always keyed by single shingles.
LARGEST_LIGHT = 64
# Rows of three longs that may be broadcast.
BROADCAST_LISTS = 2_000_000
# Shingles before a shared one that a list entry shows, to tell whether two sets share an earlier one.
SHOWN_BEFORE = 8
# Times that documents outside a list's main component meet a few of its members before all pairs are compared.
MEETINGS = 2
# Bytes of text, and hashes, that a task works on at a time.
TEXT_BYTES = 1 << 20
HASHES = 2_000_000

# A bitmap of 64 bits per column with a bit set for each shingle: narrow enough to sit in every list entry.
DIGEST = ["bits_0", "bits_1", "bits_2", "bits_3"]

FEATURES = ("doc_id long, n_shingles int, low long, high long, tokens array<long>, sketch binary, "
            + ", ".join(f"{c} long" for c in DIGEST))


def common_shingles(texts: DataFrame, share: float = COMMON_SHARE) -> np.ndarray:
    """Shingles in at least ``share`` of the documents, rarest first.

    A shingle this common is as common in some part of the table, so each task reports
    only what is common in its part.  At most 2 / ``share`` times the mean set size can
    pass, whatever the table's size.  The list only orders shingles: any other list gives
    the same links, with more or less work.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, max_bytes=TEXT_BYTES):
            held += shingle_sets(part.column("text"))
            size += sum(len(s) for s in held[-part.num_rows:])
            if size > HASHES:
                yield tally(held)
                held, size = [], 0
        if held:
            yield tally(held)

    def tally(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(3, share / 2 * len(sets))
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                          ["shingle", "docs"])

    found = (texts.select("text").mapInArrow(report, "shingle long, docs long")
             .groupBy("shingle").agg(F.sum("docs").alias("docs"))
             .filter(F.col("docs") >= share / 2 * texts.count()).toPandas())
    return found.sort_values(["docs", "shingle"])["shingle"].to_numpy().view(np.uint64)


def long_lists(texts: DataFrame, common: np.ndarray, percent: int) -> np.ndarray:
    """``common`` with the shingles put first whose inverted lists would still be long.

    Lists then keep their length as the table grows.  At most 1 / ``LONG_LIST_SHARE``
    times the mean prefix length can pass.
    """
    least = max(LONG_LIST, LONG_LIST_SHARE * texts.count())
    found = (texts.mapInArrow(_features(common, percent), FEATURES).select(F.explode("tokens").alias("shingle"))
             .groupBy("shingle").count().filter(F.col("count") > least).toPandas())
    ordered = found.sort_values(["count", "shingle"])["shingle"].to_numpy().view(np.uint64)
    return np.concatenate([ordered[~np.isin(ordered, common)], common])


def needed(size, percent: int):
    """Shingles that a set of this size shares with any set it links to, at least."""
    return (size * percent + 99) // 100


def _features(common: np.ndarray, percent: int):
    by_value = np.argsort(common)
    values = common[by_value]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=TEXT_BYTES):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets])
            low, high, tokens, sketches = [], [], [], []
            for found in sets:
                low.append(int(found.sum(dtype=np.uint64)))
                high.append(int(np.bitwise_xor.reduce(found * (found | np.uint64(1)))) if len(found) else 0)
                tokens.append(prefix(found))
                sketches.append(sketch(found))
            digests = np.stack([digest(found) for found in sets])
            ends = np.append(0, np.cumsum([len(t) for t in tokens])).astype(np.int32)
            flat = np.concatenate(tokens).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes.astype(np.int32)),
                pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(sketches, pa.binary()),
                *[pa.array(column) for column in digests.T]],
                ["doc_id", "n_shingles", "low", "high", "tokens", "sketch", *DIGEST])

    def prefix(found: np.ndarray) -> np.ndarray:
        """The first shingles in the global order: rare ones by hash, then common ones by count."""
        length = min(len(found), len(found) - needed(len(found), percent) + 2)
        if not len(values) or not length:
            return found[:length]
        at = np.minimum(np.searchsorted(values, found), len(values) - 1)
        is_common = values[at] == found
        rare = found[~is_common][:length]
        rest = np.sort(by_value[at[is_common]])[:length - len(rare)]
        return np.concatenate([rare, common[rest]])

    return describe


def sketch(found: np.ndarray) -> bytes:
    """A bitmap of two to four bits per shingle, with one bit set for each."""
    bits = np.zeros(max(64, 1 << int(2 * len(found)).bit_length()), dtype=bool)
    bits[(found & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def digest(found: np.ndarray) -> np.ndarray:
    """The bitmap of the ``DIGEST`` columns."""
    bits = np.zeros(64 * len(DIGEST), dtype=bool)
    bits[((found >> np.uint64(32)) & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def could_link(size_a: int, sketch_a: bytes, size_b: int, sketch_b: bytes, percent: int) -> bool:
    """False only if the bitmaps prove that too few shingles are shared."""
    a, b = np.frombuffer(sketch_a, dtype=np.uint8), np.frombuffer(sketch_b, dtype=np.uint8)
    width = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    only_a, only_b = (int(np.bitwise_count(x).sum()) for x in (a & ~b, b & ~a))
    shared = min(size_a - only_a, size_b - only_b)
    return shared * (100 + percent) >= percent * (size_a + size_b)


def light_limit(features: DataFrame, percent: int) -> int:
    """The largest set size for which keys of two shingles cost less than inverted lists.

    A prefix of p shingles gives p * (p + 1) / 2 keys of two, or p list entries, each read
    against the whole list.  The mean list length that an entry meets comes from the
    lists of the small sets.
    """
    lists = (features.filter(F.col("n_shingles") <= LARGEST_LIGHT)
             .select(F.explode("tokens").alias("token")).groupBy("token").count())
    met = lists.agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("length")).first()["length"] or 1
    return max([n for n in range(1, LARGEST_LIGHT + 1) if (n - needed(n, percent) + 2) / 2 <= met], default=0)


def list_entries(features: DataFrame, percent: int) -> DataFrame:
    """``key``, ``doc``, ``size`` and ``place`` (of the key's first shingle in the order)."""
    limit = light_limit(features, percent)
    base = features.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "tokens")
    # A set this much smaller than the limit links to light sets only; between, both keys apply.
    heavy = base.filter(F.col("size") * 100 > limit * percent)
    singles = (heavy.select("doc", "size", F.posexplode("tokens").alias("place", "key"))
               .filter(F.col("place") <= F.col("size") - needed_column(percent)))
    firsts = base.filter(F.col("size") <= limit).select("doc", "size", "tokens",
                                                        F.posexplode("tokens").alias("place", "one"))
    pairs = (firsts.select("doc", "size", "place", "one", F.posexplode("tokens").alias("next", "two"))
             .filter("next > place").withColumn("key", F.xxhash64("one", "two")))
    columns = ["key", "doc", "size", "place"]
    return singles.select(*columns).union(pairs.select(*columns))


def needed_column(percent: int):
    return F.floor((F.col("size") * percent + 99) / 100)


def confirm(pairs: DataFrame, features: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link: bitmaps rule most others out, whole texts decide."""

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "sketch_a", "size_b", "sketch_b")))
            yield batch.select(["a", "b"]).filter(pa.array([could_link(*r, percent) for r in rows], pa.bool_()))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a", TEXT_BYTES):
            found = []
            for a, b in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                found.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{new}_{name}") for c, new in columns])

    sketches = [("n_shingles", "size"), ("sketch", "sketch")]
    sizes_fit = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    likely = stored(pairs.join(side(features, "a", *sketches), "a").join(side(features, "b", *sketches), "b")
                    .filter(sizes_fit).mapInArrow(plausible, "a long, b long"), "likely-pairs")
    wanted = stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "wanted")
    bodies = stored(texts.join(broadcast_checked(wanted), "doc_id", "left_semi"), "pair-texts")
    return stored(likely.join(side(bodies, "a", ("text", "text")), "a").join(side(bodies, "b", ("text", "text")), "b")
                  .mapInArrow(linked, "a long, b long").distinct(), "confirmed-links")


def _mixed_members(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Entries of the lists that hold several components, with their own and the list's ``main`` one."""
    members = members.select("key", "doc", "size", "place").join(
        broadcast_checked(joined.withColumnRenamed("node", "doc")), "doc", "left")
    members = members.withColumn("component", F.coalesce("component", "doc"))
    mixed = (members.groupBy("key", "component").count().groupBy("key")
             .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
             .filter("components > 1").drop("components"))
    return members.join(broadcast_checked(stored(mixed, "mixed-lists"), BROADCAST_LISTS), "key")


def _meetings(mixed: DataFrame, turn: int) -> DataFrame:
    """Pairs of each document outside a list's main component with two members of that component.

    The members differ from list to list and from turn to turn, so a document meets many
    of them, and the number of pairs grows with the lists' entries only.
    """
    order = F.xxhash64("doc", "key", F.lit(turn))
    chosen = mixed.filter("component = main").groupBy("key").agg(
        F.min_by("doc", order).alias("least"), F.max_by("doc", order).alias("most"))
    met = mixed.filter("component <> main").join(chosen, "key").select("doc", F.explode(F.array("least", "most")).alias("other"))
    return met.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def _open_pairs(mixed: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components that share a list and may link.

    A list's documents outside its main component meet the list's other components, so
    documents of one component are never compared with each other.  Two bounds on the
    number of shared shingles apply inside the join: at the first one they share, no more
    can follow than either set has left, and a shingle whose bit the other set lacks is
    not shared.  Similar texts share many lists; a pair is left out where both sets show
    the same earlier shingle, as that one's list has the pair too.
    """
    sets = features.select(F.col("doc_id").alias("doc"), *DIGEST, "tokens")
    before = F.slice("tokens", F.greatest(F.col("place") - SHOWN_BEFORE, F.lit(0)) + 1, F.least("place", F.lit(SHOWN_BEFORE)))
    members = stored(mixed.join(sets, "doc").withColumn("before", before).drop("tokens"), "mixed-members")
    strays = members.filter("component <> main").alias("a")

    def only(one: str, two: str):
        return sum(F.bit_count(F.col(f"{one}.{c}").bitwiseAND(F.bitwise_not(f"{two}.{c}"))) for c in DIGEST)

    def enough(left_a, left_b):
        return F.least(left_a, left_b) * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent

    may_link = ((F.col("a.key") == F.col("b.key"))
                & ((F.col("b.component") == F.col("b.main")) | (F.col("a.component") < F.col("b.component")))
                & enough(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
                & enough(F.col("a.size") - only("a", "b"), F.col("b.size") - only("b", "a"))
                & ~F.arrays_overlap("a.before", "b.before"))
    return strays.join(members.alias("b"), may_link).select(
        F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct()


def near_copies(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link if they share at least ``percent`` percent of the union of their
    five-word shingles; the component is the smallest doc_id that links reach.  A text
    that is null or has no words has no shingles and stands alone.  Rows that repeat a
    doc_id count as one document, with the links of each of them; a row without doc_id
    takes the component of documents with the same shingles, else null, and never links
    others.  An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    describe = _features(long_lists(texts, common_shingles(texts), percent), percent)
    features = stored(texts.mapInArrow(describe, FEATURES), "shingle-features")

    # Documents with equal sets are one from here on, the smallest doc_id standing for all.
    same = ["n_shingles", "low", "high"]
    classes = stored(features.filter("n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
                     .filter("rows > 1").drop("rows"), "equal-sets")
    grouped = features.join(broadcast_checked(classes), same, "left").withColumn("first", F.coalesce("first", "doc_id"))
    distinct = grouped.filter("n_shingles > 0 AND doc_id = first").drop("first")

    entries = list_entries(distinct, percent)
    lists = stored(entries.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
                   .filter("least < most"), "shared-lists")
    members = stored(entries.join(broadcast_checked(lists, BROADCAST_LISTS), "key"), "list-members")
    stars = members.select(F.explode(F.array("least", "most")).alias("a"), F.col("doc").alias("b")).filter("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    joined = components(confirm(stars, distinct, texts, percent))
    for turn in range(MEETINGS):
        late = confirm(_meetings(_mixed_members(members, joined), turn), distinct, texts, percent)
        if not late.count():
            break
        joined = components(joined.toDF("a", "b").union(late))
    late = confirm(_open_pairs(_mixed_members(members, joined), distinct, percent), distinct, texts, percent)
    if late.count():
        joined = components(joined.toDF("a", "b").union(late))

    joined = broadcast_checked(joined.withColumnRenamed("node", "first"))
    return grouped.join(joined, "first", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"))


def keep_first(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, the smallest doc_id, with all its columns."""
    found = near_copies(docs, percent)
    dropped = stored(found.filter("doc_id <> component_id").select("doc_id").distinct(), "dropped-near-copies")
    return docs.join(broadcast_checked(dropped), "doc_id", "left_anti").select(*docs.columns)


def near_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read(spark, data_dir, "documents"))
