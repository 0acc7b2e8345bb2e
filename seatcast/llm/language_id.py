"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.tables import read, unit_hash

WINDOW = 256  # bytes that the network sees at a time
WIDTHS = (2, 3, 4)  # bytes that a filter spans
FILTERS = 8  # filters of each width
UNKNOWN = "und"
# Training reads about this many labelled documents, picked by a hash of doc_id.
TRAINING_ROWS = 4_000


@dataclass
class ByteNet:
    """Filters of several widths over bytes, their maxima over a window, and a softmax layer.

    A filter of width w adds one table value per byte it spans, so ``tables[w]`` has the
    shape (w, 256, FILTERS).
    """

    labels: list[str]
    tables: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def convolved(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Each filter's value at each place of each window."""
        spans = windows.shape[1] - width + 1
        values = self.tables[width][0].take(windows[:, :spans], axis=0)
        for k in range(1, width):
            values += self.tables[width][k].take(windows[:, k:k + spans], axis=0)
        return values

    def features(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.convolved(windows, w).max(axis=1) for w in WIDTHS], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.features(windows) @ self.dense + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fixed-length windows of a byte array; what lies beyond a window's end is 0."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], data[np.minimum(at, max(len(data) - 1, 0))], 0).astype(np.intp)


def train(texts: list[str], langs: list[str], epochs: int = 5, batch: int = 32, rate: float = 0.01,
          seed: int = 5) -> ByteNet | None:
    """Fit the network with Adam on one window per text; None without a labelled text."""
    labels = sorted(set(langs))
    if not labels:
        return None
    rng = np.random.default_rng(seed)
    encoded = [t.encode()[:WINDOW] for t in texts]
    data = np.frombuffer(b"".join(encoded) or b"\0", dtype=np.uint8)
    ends = np.cumsum([len(e) for e in encoded])
    windows = cut_windows(data, np.append(0, ends[:-1]), ends)
    wanted = np.searchsorted(labels, langs)
    weights = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = ByteNet(labels, weights, rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32),
                  np.zeros(len(labels), dtype=np.float32))
    params = [*net.tables.values(), net.dense, net.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            grads = _gradients(net, windows[picked], wanted[picked])
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _gradients(net: ByteNet, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    rows = np.arange(len(windows))
    peaks, features = {}, []
    for width in WIDTHS:
        values = net.convolved(windows, width)
        peaks[width] = values.argmax(axis=1)
        features.append(np.take_along_axis(values, peaks[width][:, None, :], axis=1)[:, 0, :])
    features = np.concatenate(features, axis=1)
    error = softmax(features @ net.dense + net.bias)
    error[rows, wanted] -= 1
    error /= len(rows)
    back = error @ net.dense.T
    grads = []
    for i, width in enumerate(WIDTHS):
        part = back[:, i * FILTERS:(i + 1) * FILTERS]
        grad = np.zeros_like(net.tables[width])
        for k in range(width):  # only the bytes under a filter's maximum learn
            np.add.at(grad[k], (windows[rows[:, None], peaks[width] + k], np.arange(FILTERS)), part)
        grads.append(grad)
    return [*grads, features.T @ error, error.sum(axis=0)]


def fit(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> ByteNet | None:
    """Train on a hash sample of about ``max_rows`` rows that have a text and a ``lang``.

    Each sampled text gives four windows at hashed places, two of them short, so that the
    network also learns short texts.
    """
    usable = labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    share = min(1.0, max_rows / max(1, usable.count()))
    sample = usable.filter(unit_hash("doc_id", F.lit("sample")) < share)
    cuts = []
    for i, size in enumerate((WINDOW, WINDOW, WINDOW // 4, WINDOW // 10)):
        room = F.greatest(F.length("text") - size, F.lit(0)) + 1
        start = F.floor(unit_hash("doc_id", F.lit(i)) * room).cast("int") + 1
        cuts.append(F.substring("text", start, F.lit(size)))
    rows = sample.select("lang", F.explode(F.array(*cuts)).alias("text")).orderBy("lang", "text").toPandas()
    return train(rows["text"].tolist(), rows["lang"].tolist())


def _identify(net: ByteNet, texts: pa.Array, block: int = 64) -> tuple[list[str], np.ndarray]:
    """Language and score of each text: the mean of its windows' probabilities, weighted by bytes."""
    texts = texts.fill_null("").cast(pa.binary())
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()) or b"\0", dtype=np.uint8)
    ends = np.cumsum(lengths)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (ends - lengths)[owner] + number * WINDOW
    total = np.zeros((len(texts), len(net.labels)))
    for at in range(0, len(owner), block):
        part = slice(at, at + block)
        end = np.minimum(starts[part] + WINDOW, ends[owner[part]])
        share = (end - starts[part])[:, None] * net.probabilities(cut_windows(data, starts[part], end))
        np.add.at(total, owner[part], share)
    total /= np.maximum(lengths, 1)[:, None]
    return [net.labels[i] for i in total.argmax(axis=1)], np.clip(total.max(axis=1), 0.0, 1.0)


def identify(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``docs`` with ``lang_pred`` (a learned language) and ``score`` from 0 to 1.

    Every window of a text counts.  A text that is null or has no letter, and every text
    if nothing was learned, is ``und`` with score 0.  Columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = _identify(net, texts)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = F.struct(*docs.columns).alias("doc")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    if net is None:
        guess = unknown
    else:
        readable = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
        guess = F.when(readable, F.col("guess")).otherwise(unknown)
    rows = docs.select(found)
    rows = rows if net is None else rows.withColumn("guess", predict(F.col("doc.text")))
    return rows.withColumn("guess", guess).select(*kept, F.col("guess.lang").alias("lang_pred"), "guess.score")


def held_out():
    """True for the third of the documents that training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that are not held out, then identify every row."""
    return identify(docs, fit(docs.filter(~held_out())))


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Documents whose language is known with at least ``min_score``, with all their columns."""
    named = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    kept = identify(named, fit(docs.filter(~held_out()))).filter(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return kept.select("row.*")


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told from its bytes alone."""
    docs = read(spark, data_dir, "documents")
    net = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
