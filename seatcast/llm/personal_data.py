"""Find personal data: wide patterns propose spans, boosted trees choose among them.

Four checked formats are always reported.  Beyond them, looser patterns propose spans that
may overlap, such as an address with a blank before the @ or a number with letters in it.
Gradient-boosted trees score every proposal by its form, its surroundings and whether it
passes its kind's check once written in the usual notation.  A threshold per kind,
calibrated on proposals that training did not see, decides which of those that pass to add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.spans import count_kind, gather, written
from seatcast.llm.tables import read, stored, text_slices, unit_hash

KINDS = ("email", "ip", "card", "phone")
# The checked formats; a match that fails its check is dropped and not searched again.
# No match of an ip can start inside a run of digits, so long runs are read once.
STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# The two sides of an e-mail address; the first is matched from the @ backwards.
NAME = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# What may be of a kind in another notation.
# A dot with a blank only after it ends a sentence, not a part of an e-mail address.
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{2,63}(?:(?:\x20\.\x20|\x20?\.)[A-Za-z0-9-]{2,63})+"),
    "ip": re.compile(r"[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{4}(?:[\x20./_-]{0,2}[0-9]{3,4}){2,4}"),
    "phone": re.compile(r"(?:\+|00|\()[0-9][\x20()./0-9-]{6,20}[0-9]"),
}
WORDS = {
    "email": ("mail", "contact", "@"), "ip": ("ip", "host", "server", "addr"),
    "card": ("card", "visa", "credit", "pay"), "phone": ("phone", "tel", "call", "fax", "mobile"),
}
CONTEXT = 24  # characters looked at on either side
# The trees learn from about this many proposals, picked by a hash, and at most half of all.
SAMPLE_SPANS = 20_000
# An added span is of its kind at least this often among the calibration proposals.
PRECISION = 0.95

PROPOSALS = "array<struct<rank:int,start:long,end:long,kind:string,checked:boolean,valid:boolean,features:array<double>>>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes(kind: str, match: str) -> bool:
    """The check of a strict match beyond its pattern."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.split(".")))
    digits = re.sub(r"[^0-9]", "", match)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def strict_spans(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the leftmost matches of a checked format, in time that grows with the text alone."""
    if kind != "email":
        yield from (m.span() for m in STRICT[kind].finditer(text))
        return
    free, at = 0, text.find("@")
    while at >= 0:
        name, domain = NAME.match(text[free:at][::-1]), DOMAIN.match(text, at)
        free = at + 1
        if name and domain:
            yield at - name.end(), domain.end()
            free = domain.end()
        at = text.find("@", free)


def valid(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a looser spelling stands alone and passes its kind's check once written in the usual notation."""
    span = text[start:end]
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
        return False
    if kind == "email":
        plain = re.sub(r"[(\[]at[)\]]", "@", span).replace(" ", "")
        return STRICT[kind].fullmatch(plain) is not None and re.search(r"\.[A-Za-z]{2,}$", plain) is not None
    if kind == "ip":
        return passes(kind, span.replace(" ", "")) and not re.match(r"\x20?\.\x20?[0-9]", text[end:end + 4])
    if kind == "phone":
        return span.count("(") == span.count(")") and passes(kind, re.sub("^00", "+", span))
    return passes(kind, span)


def form(kind: str, text: str, start: int, end: int, right: bool) -> list[float]:
    """Numbers that describe a span and its surroundings, and whether it is ``right`` by its kind's check."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = sum(c.isdigit() for c in span)
    runs = [len(r) for r in re.findall(r"[0-9]+", span)] or [0]
    around = (before + after).lower()
    return [
        *[float(kind == k) for k in KINDS], float(len(span)), float(digits), float(len(runs)), float(max(runs)),
        float(min(runs)), float(span.count(" ")), float(span.count(".")), float(span.count("-")), float("@" in span),
        float(span[0] == "+"), float("(" in span), float(before[-1:].isalnum()), float(after[:1].isalnum()),
        float(sum(c.isdigit() for c in around)), float(any(w in around for w in WORDS[kind])), float(right),
    ]


def propose(text: str) -> list[dict]:
    """Checked spans of every kind, and looser proposals that no checked span of the kind touches."""
    found = []
    has_digit = re.search("[0-9]", text) is not None
    for rank, kind in enumerate(KINDS):
        # Most texts lack the characters that every match of a kind holds.
        if not ("@" in text or re.search(r"[(\[]at[)\]]", text) if kind == "email" else has_digit):
            continue
        if kind == "phone" and not re.search(r"[+(]|00", text):
            continue
        strict = [(start, end) for start, end in strict_spans(kind, text) if passes(kind, text[start:end])]
        at = 0
        for start, end in (m.span() for m in LOOSE[kind].finditer(text)):
            while at < len(strict) and strict[at][1] <= start:
                at += 1
            if at == len(strict) or strict[at][0] >= end:
                found.append((rank, start, end, kind, False))
        found += [(rank, start, end, kind, True) for start, end in strict]
    judged = [(*span, span[4] or valid(span[3], text, span[1], span[2])) for span in sorted(found)]
    return [{"rank": r, "start": s, "end": e, "kind": k, "checked": c, "valid": v, "features": form(k, text, s, e, v)}
            for r, s, e, k, c, v in judged]


def fit_trees(proposals: DataFrame, learn: Column) -> PipelineModel | None:
    """Boosted trees that tell valid spans from other proposals, from the rows to ``learn``; none if these are all alike."""
    sample = stored(proposals.filter(learn).select(
        "kind", F.col("valid").cast("double").alias("label"), array_to_vector("features").alias("features")), "tree-sample")
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=11, cacheNodeIds=False).fit(sample.coalesce(4))
    return PipelineModel([trees])


def threshold(rows: pd.DataFrame) -> float | None:
    """The lowest score above which labels are 1 often enough; equal scores stay together.

    A row is one proposal, or ``count`` proposals of which ``label`` are valid.
    """
    by_score = (rows.assign(count=rows.get("count", 1)).groupby("score")[["label", "count"]].sum()
                .sort_index(ascending=False).cumsum())
    good = by_score.index[by_score["label"] >= PRECISION * by_score["count"]]
    return float(good.min()) if len(good) else None


def thresholds(scored: DataFrame) -> dict[str, float]:
    """Each kind's threshold from all proposals that training did not see.

    A kind so rare that those give none is calibrated on all its proposals.
    """
    counts = scored.groupBy("kind", "learn", "score").agg(
        F.sum(F.col("valid").cast("long")).alias("label"), F.count(F.lit(1)).alias("count")).toPandas()
    found = {}
    for kind, rows in counts.groupby("kind"):
        least = threshold(rows[~rows["learn"]])
        found[kind] = threshold(rows) if least is None else least
    return {kind: least for kind, least in found.items() if least is not None}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text, one row per document.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the checked spans and
    ``base_sha256`` identifies them; ``spans`` also lists the added ones, all as
    kind:start:end in code points.  A null text is empty; rows that repeat a document get
    equal results; an empty table gives an empty result; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            spans = [propose(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("body_hash"), pa.array(spans, kind)],
                                             ["doc_id", "body_hash", "spans"])

    kind = pa.list_(pa.struct([("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                               ("checked", pa.bool_()), ("valid", pa.bool_()),
                               ("features", pa.list_(pa.float64()))]))
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("body_hash"),
                                 text.alias("text"))
                     .mapInArrow(scan, f"doc_id long, body_hash long, spans {PROPOSALS}"), "proposals")
    proposals = scanned.select("doc_id", "body_hash", F.inline("spans"))
    share = min(0.5, SAMPLE_SPANS / max(1, proposals.count()))
    learn = unit_hash("doc_id", "body_hash", "kind", "start", F.lit("trees")) < share
    model = fit_trees(proposals, learn)
    # Without trees the check alone decides.
    chosen = F.col("checked") if model is not None else F.col("valid")
    if model is not None:
        # Rounding bounds the number of distinct scores that are counted.
        score = F.round(vector_to_array("probability")[1], 4)
        proposals = stored(model.transform(proposals.withColumn("learn", learn).withColumn(
            "features", array_to_vector("features"))).select(
            "doc_id", "body_hash", "rank", "start", "end", "kind", "checked", "valid", "learn", score.alias("score")),
            "scored-proposals")
        for name, least in thresholds(proposals).items():
            chosen = chosen | ((F.col("kind") == name) & F.col("valid") & (F.col("score") >= least))
    spans = proposals.filter(chosen).select(
        "doc_id", "body_hash", F.struct("rank", "start", "end", "kind", "checked").alias("span"))

    def checked(span: Column) -> Column:
        return span["checked"]

    rows = gather(scanned, spans)
    return rows.select(
        "doc_id", *[count_kind(F.col("spans"), name, checked) for name in KINDS],
        F.sha2(written(F.filter("spans", checked)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, ready for redaction."""
    return find_personal_data(read(spark, data_dir, "documents"))
