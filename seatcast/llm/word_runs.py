"""Find stretches of text that repeat the same words over and over, and keep each repeat once.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical) of at least ``max(6, 4 q)`` words, as long as it can get.  Words are what ASCII
white space separates, numbered from 0.

Periods are searched by octave, 2^k to 2^(k+1) - 1.  A document is cut into overlapping
tiles whose size grows with the octave, so a tile can be solved on its own wherever Spark
places it and the work grows with the length of a text times its logarithm.  Only tiles
that hold a repeat of 2^k words are shuffled.  In a tile, Z-functions taken from evenly
spaced boundaries say how far words match for every period of the octave.  The pieces of a
run that tiles found are joined by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.tables import broadcast_checked, stored, text_slices

LEAST_WORDS, LEAST_REPEATS = 6, 4
# Words of a tile without its margins: this many times 2^k, and at least so many.
TILE_STEPS, TILE_WORDS = 16, 256

TILE_SCHEMA = "doc_id long, body_hash long, octave int, start long, words array<int>"
PIECE_SCHEMA = "doc_id long, body_hash long, period long, low long, high long"
RUNS = "array<struct<start:long,length:long,period:long>>"


def word_codes(text: bytes) -> np.ndarray:
    """One number per word of a UTF-8 text, equal for equal words."""
    words, seen = text.split(), {}
    return np.fromiter(map(seen.setdefault, words, count()), np.int32, len(words))


def block_marks(codes: np.ndarray, octave: int) -> np.ndarray:
    """A mark for the 2^octave words from each place on; equal blocks have equal marks."""
    marks = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(octave):
        marks = longer_marks(marks, k)
    return marks


def longer_marks(marks: np.ndarray, octave: int) -> np.ndarray:
    """Marks of blocks of twice the length, 2^(octave + 1), from those of 2^octave words."""
    marks = marks ^ (marks >> np.uint64(29))
    step = 1 << octave
    return marks[:-step] * np.uint64(0xBF58476D1CE4E5B9) + marks[step:]


def boundary_repeats(marks: np.ndarray, octave: int) -> np.ndarray:
    """For each boundary c = 0, 2^k, 2 * 2^k ...: whether its block comes again 2^k + i words later."""
    step = 1 << octave
    rows = -(-len(marks) // step)
    table = np.zeros(rows * step, dtype=np.uint64)
    table[:len(marks)] = marks
    table = table.reshape(rows, step)
    return table[1:] == table[:-1, :1]


def tiles(codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The (octave, first word, words) of all tiles that may hold part of a run.

    In a run at least ``max(6, 4 * 2^k) - 2^k`` words in a row equal those a period later, so
    several boundaries in a row repeat.  The margins reach the ends beyond those boundaries.
    """
    octave, marks = 0, block_marks(codes, 0)
    while LEAST_REPEATS << octave <= len(codes):
        step = 1 << octave
        in_a_row = (max(LEAST_WORDS, LEAST_REPEATS * step) - 2 * step + 1) // step
        repeats = boundary_repeats(marks, octave)
        if repeats.any():
            lasting = repeats
            for later in range(1, in_a_row):
                lasting = lasting[:-1] & repeats[later:]
            size = max(TILE_STEPS * step, TILE_WORDS)
            for tile in np.unique(np.flatnonzero(lasting.any(axis=1)) * step // size).tolist():
                start = max(0, tile * size - step)
                yield octave, start, codes[start:(tile + 1) * size + (in_a_row + 3) * step]
        marks = longer_marks(marks, octave)
        octave += 1


def z_values(words: list[int], upto: int) -> list[int]:
    """For each place before ``upto``, how many words from there on equal those at the beginning."""
    size = len(words)
    z, left, right = [0] * upto, 0, 0
    for i in range(1, upto):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < size and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def tile_pieces(words: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """(period, low, high) for each period of the octave: words low to high - 1 equal those a period later.

    Lists the longest such stretches that hold the whole block of a boundary.
    """
    step, plain = 1 << octave, words.tolist()
    repeats = boundary_repeats(block_marks(words, octave), octave)
    reached = np.zeros(step, dtype=np.int64)  # by period, the end of the last stretch found
    found = []
    for row in np.flatnonzero(repeats.any(axis=1)):
        at = int(row) * step
        open_periods = np.flatnonzero(repeats[row] & (reached <= at))
        if not len(open_periods):
            continue
        ahead = z_values(plain[at:], min(2 * step, len(plain) - at))
        top = min(at + 2 * step - 1, len(plain))
        before = plain[:at][::-1]
        behind = z_values([*before, -1, *plain[:top][::-1]], at + 1 + step)
        for i in open_periods.tolist():
            period = step + i
            if at + period < len(plain) and ahead[period] >= step:
                low = at - behind[at + 1 + top - (at + period)]
                found.append((period, low, at + ahead[period]))
                reached[i] = at + ahead[period]
    return found


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body_hash``, ``start``, ``length`` and ``period`` of every run.

    ``body_hash`` is the hash of the text: repeated rows share one set of runs, and rows with
    the same doc_id but other texts keep their own.  Null, empty and short texts have no runs.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            keys = zip(rows.column("doc_id").to_pylist(), rows.column("body_hash").to_pylist())
            out = [(*key, octave, start, words) for key, text in zip(keys, rows.column("text").cast(pa.binary()))
                   for octave, start, words in tiles(word_codes(text.as_py()))]
            if out:
                columns = [pa.array(list(c), kind) for c, kind in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "body_hash", "octave", "start", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            keys = [rows.column(c).to_pylist() for c in ("doc_id", "body_hash", "octave", "start")]
            for doc_id, body_hash, octave, start, words in zip(*keys, rows.column("words")):
                codes = words.values.to_numpy(zero_copy_only=False)
                for period, low, high in tile_pieces(codes, octave):
                    cut = low == 0 or high + period >= len(codes)
                    if cut or high - low + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
                        out.append((doc_id, body_hash, period, start + low, start + high))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*out)],
                                                 ["doc_id", "body_hash", "period", "low", "high"])

    spread = _keyed(docs).mapInArrow(explode, TILE_SCHEMA).repartition("doc_id", "octave", "start")
    return joined_pieces(spread.mapInArrow(solve, PIECE_SCHEMA).distinct())


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """Runs from the overlapping pieces that tiles found."""
    document = ["doc_id", "body_hash"]
    in_order = Window.partitionBy(*document, "period").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("low") > reached).cast("long"), F.lit(0))
    whole = (pieces.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(in_order))
             .groupBy(*document, "period", "stretch").agg(F.min("low").alias("start"), F.max("high").alias("high"))
             .withColumn("length", F.col("high") - F.col("start") + F.col("period")))
    long_enough = F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period"))
    # A run also repeats at multiples of its period.
    return whole.filter(long_enough).groupBy(*document, "start", "length").agg(F.min("period").alias("period"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("body_hash"),
                       text.alias("text"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs`` by start and period, and ``collapsed``.

    ``collapsed`` joins the words that stay by one space.  A word goes if it lies in a run
    behind the run's first period.  Null and empty texts have no runs and collapse to ''.
    Other columns of ``docs`` are left out.
    """
    run = F.struct("start", "length", "period")
    held = stored(find_runs(docs).groupBy(F.col("doc_id").alias("of"), F.col("body_hash").alias("of_body"))
                  .agg(F.array_sort(F.collect_list(run)).cast(RUNS).alias("runs")), "word-runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = [kept_words(text.as_py(), runs.as_py()) for text, runs in
                     zip(rows.column("text").cast(pa.binary()), rows.column("runs"))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("runs"), pa.array(texts).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("body_hash") == F.col("of_body"))
    both = _keyed(docs).join(broadcast_checked(held), same, "left")
    return both.select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")).mapInArrow(
        collapse, f"doc_id long, runs {RUNS}, collapsed string")


def kept_words(text: bytes, runs: list[dict]) -> bytes:
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repeats, and digests of runs and kept words.

    Ties go to the smaller start, then the smaller period.  Without runs the run's columns are null.
    """
    repeats = F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("least"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    best = F.array_min(repeats)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.floor(F.expr("(1000 * best.length) div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
