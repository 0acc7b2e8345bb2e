"""Find credentials in texts, and tell live-looking ones from widely copied examples.

Patterns give the spans.  A credential that many owners or many repositories hold is an
example or a test value that was copied around; one that only a few of its owner's
repositories hold, and that looks random, may be live.  All of it runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.spans import count_kind, count_where, gather, written
from seatcast.llm.tables import read, stored

# Kind: pattern, group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
    "loose": (r"[A-Za-z0-9+/_-]{20,}+", 0, 20),
}
# A free-standing random string counts only if its ownership makes it look live.
LOOSE_KIND = "loose"
BASE_KINDS = ("assign", "access", "hex")
# Every text with a span matches this; the others are read once only.
ANY_PATTERN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}"""
               r"""|[A-Za-z0-9+/_-]{20}""")
# A value that more owners than this hold is an example.
MAX_OWNERS = 2
# So is one in more repositories than this, even of a single owner.
MAX_REPOSITORIES = 10
# A random value has at least this many different characters.
MIN_DISTINCT = 10
BLOCK = 500


def running_totals(values: Column) -> Column:
    """Running totals of an array, built block by block so that long arrays stay cheap."""

    def scan(array: Column, start: Column) -> Column:
        return F.aggregate(
            array, F.struct(start.cast("long").alias("total"), F.array().cast("array<long>").alias("all")),
            lambda s, x: F.struct((s["total"] + x).alias("total"), F.array_append(s["all"], s["total"] + x).alias("all")),
            lambda s: s["all"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x))
    starts = F.zip_with(scan(sums, F.lit(0)), sums, lambda after, own: after - own)
    return F.flatten(F.zip_with(blocks, starts, scan))


def find_spans(texts: DataFrame) -> DataFrame:
    """One row per match of each pattern in ``body``, with its span and value.

    Matches are the leftmost ones that do not overlap, per kind, and positions count code
    points.  A match whose value is too short is dropped, and the text under it is not
    searched again.
    """
    kinds = [F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"),
                      F.lit(group).alias("group"), F.lit(least).alias("least"))
             for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())]
    found = (texts.withColumn("find", F.explode(F.array(*kinds)))
             .withColumn("matches", F.regexp_extract_all("body", F.col("find.pattern"), F.lit(0)))
             .filter(F.size("matches") > 0)
             .withColumn("values", F.regexp_extract_all("body", F.col("find.pattern"), F.col("find.group")))
             .withColumn("gaps", F.split("body", F.col("find.pattern"), F.lit(-1))).drop("body"))
    # The text between matches and the matches themselves add up to each match's start.
    before = F.concat(F.array(F.lit(0)), F.transform("matches", lambda m: F.length(m)))
    steps = F.zip_with(F.transform("gaps", lambda gap: F.length(gap)), before, lambda gap, match: gap + match)
    found = found.withColumn("steps", steps).withColumn("starts", running_totals(F.col("steps")))
    one = F.explode(F.arrays_zip("matches", "values", F.slice("starts", F.lit(1), F.size("matches")).alias("starts")))
    return (found.withColumn("one", one).filter(F.length("one.values") >= F.col("find.least"))
            .withColumn("span", F.struct(
                F.col("one.starts").alias("start"), "find.rank",
                (F.col("one.starts") + F.length("one.matches")).alias("end"), "find.kind"))
            .select("doc_id", "body_hash", "repository", "owner", "span", F.col("one.values").alias("value")))


def looks_random(value: Column) -> Column:
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT))


def ownership(found: DataFrame) -> DataFrame:
    """Texts, distinct repositories and distinct owners of each value hash of the corpus."""
    return found.groupBy("value_hash").agg(
        F.count("*").alias("n_spans"), F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Secrets of every text, one row per document.

    ``spans`` lists kind:start:end of the base patterns' spans and of free-standing
    random strings that at most ``max_owners`` owners and ``max_repositories`` repositories
    hold.  ``n_live`` counts the spans whose value looks random and is as closely held,
    ``n_copied`` those whose value is held more widely.  ``repositories`` and ``owners`` give
    how many hold the value of each of ``spans``, in the same order.  A null text is empty; a null repository or owner is not counted; rows
    that repeat a document get equal results; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(
        "doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).alias("owner"),
        F.xxhash64(text).alias("body_hash"), F.when(text.rlike(ANY_PATTERN), text).alias("body")), "scanned")
    found = (find_spans(scanned.filter("body IS NOT NULL"))
             .withColumn("random", looks_random(F.col("value"))).withColumn("value_hash", F.sha2("value", 256))
             .filter((F.col("span.kind") != LOOSE_KIND) | F.col("random")).drop("value"))
    found = stored(found, "candidates")
    held = stored(ownership(found), "ownership")
    copied = (F.col("n_owners") > max_owners) | (F.col("n_repositories") > max_repositories)
    judged = (found.join(held, "value_hash").filter((F.col("span.kind") != LOOSE_KIND) | ~copied)
              .select("doc_id", "body_hash", F.struct(
                  "span.*", copied.alias("copied"), (F.col("random") & ~copied).alias("live"),
                  "n_repositories", "n_owners").alias("span")))

    rows = gather(scanned, judged).withColumn("base", F.filter("spans", lambda s: s["kind"] != LOOSE_KIND))
    # A loose string that a base span covers is no span of its own.
    apart = F.filter("spans", lambda s: (s["kind"] != LOOSE_KIND) | ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rows = rows.withColumn("spans", apart)
    return rows.select(
        "doc_id", *[count_kind(F.col("base"), kind) for kind in BASE_KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        count_where(F.col("spans"), lambda s: s["live"]).alias("n_live"),
        count_where(F.col("spans"), lambda s: s["copied"]).alias("n_copied"),
        F.col("spans.n_repositories").alias("repositories"), F.col("spans.n_owners").alias("owners"))


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are copied examples."""
    return scan_secrets(read(spark, data_dir, "documents"))
