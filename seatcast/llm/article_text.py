"""Main text of web pages, taken from the container that a host's pages agree on."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm.html_blocks import PAGE, Block, blocks
from seatcast.llm.tables import read, stored, text_slices

# A page votes for its best containers; a host keeps its strongest paths in this order.
PATHS_PER_HOST = 8
SEPARATOR = " > "


def score_containers(found: list[Block]) -> dict[tuple[str, ...], float]:
    """How much each container looks like the article: its unlinked text, halved for every level above it.

    A container's text counts in full for itself and half as much for the one around it,
    so the innermost container that holds most of the text wins.  An article or main tag
    says itself what it is and counts double.
    """
    levels: dict[int, dict[tuple[str, ...], float]] = defaultdict(lambda: defaultdict(float))
    for block in found:
        levels[len(block.path)][block.path] += max(len(block.text) - 2 * block.linked, 0)
    scores = {}
    # Each container hands its sum on once, whatever the number of blocks inside.
    for depth in range(max(levels, default=0), 0, -1):
        for path, weight in levels[depth].items():
            scores[path] = weight * (2 if path[-1].split(".")[0] in ("article", "main") else 1)
            if depth > 1:
                levels[depth - 1][path[:-1]] += weight / 2
    return scores


def whole_article(found: list[Block], best: tuple[str, ...]) -> tuple[str, ...]:
    """The container around ``best`` that also holds the article's other parts, such as its headline.

    An enclosing article or main tag is taken as it stands; main also around an article
    whose headline lies beside it.  Otherwise each level outwards that adds unlinked text is
    taken.  The page itself is taken only for text that lies directly in it, since its other
    containers are the site's.
    """
    tags = [step.split(".")[0] for step in best]
    own = {block.path for block in found if len(block.text) > 2 * block.linked}
    outer = tags.index("main") if "main" in tags else None
    if "article" in tags:
        inner = tags.index("article")
        return best[:outer + 1] if outer is not None and best[:outer + 1] in own else best[:inner + 1]
    if outer is not None:
        return best[:outer + 1]
    # The depths at which containers with text of their own leave the way to the best one.
    leaves = {next((i for i, (a, b) in enumerate(zip(path, best)) if a != b), min(len(path), len(best))) for path in own}
    taken = len(best)
    for depth in range(len(best) - 1, 0, -1):
        if best[:depth] in own if tags[depth - 1] in (PAGE, "body") else any(depth <= at < taken for at in leaves):
            taken = depth
    return best[:taken]


def votes(pages: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``score`` of each page's article: the share of the page's scores that its best container has."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            hosts, paths, shares = [], [], []
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                found = blocks(page or "")
                scores = score_containers(found)
                if scores:
                    best = max(scores, key=lambda path: (scores[path], path))
                    hosts.append(host)
                    paths.append(SEPARATOR.join(whole_article(found, best)))
                    shares.append(scores[best] / (sum(scores.values()) or 1.0))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                              pa.array(shares, pa.float64())], ["host", "path", "score"])

    return pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")


def host_paths(pages: DataFrame) -> DataFrame:
    """Each host's container paths, those with the most votes first."""
    # Only the strongest few paths of a host are gathered, whatever its number of pages.
    totals = votes(pages).groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    ranked = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    return (totals.withColumn("rank", ranked).filter(F.col("rank") <= PATHS_PER_HOST)
            .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("rank", "path"))).alias("ranked"))
            .select(F.col("host").alias("voted_host"), F.col("ranked.path").alias("paths")))


def article(found: list[Block], paths: list[str]) -> str:
    """Text of all blocks under the first of ``paths`` that the page has, else under its own best container."""
    own = score_containers(found)
    if not own:
        return ""
    wanted = next((p for p in (tuple(path.split(SEPARATOR)) for path in paths) if p in own), None)
    if wanted is None:
        wanted = whole_article(found, max(own, key=lambda path: (own[path], path)))
    return "\n".join(b.text for b in found if b.path[:len(wanted)] == wanted)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The pages of a host vote on the path of tags and classes that holds the article, and
    each page's text is then taken from there.  A page without any of the host's paths
    uses its own best container.  A null or empty page has an empty text; pages without a
    readable host vote together; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = stored(host_paths(pages), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [article(blocks(page or ""), found or []) for page, found in
                     zip(part.column("html").to_pylist(), part.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.join(paths, F.col("host") == F.col("voted_host"), "left")
            .select("page_id", "url", "html", "paths")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def article_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_articles(read(spark, data_dir, "pages"))
