"""Byte-pair encoding and decoding of whole texts with a byte-level tokenizer definition.

A piece of text starts as one symbol per byte in a doubly linked list.  A priority queue
holds the merges that neighbouring symbols allow, lowest rank first; an entry whose symbols
have merged with others since is skipped.  Time grows with the length of a piece times its
logarithm, so a text that is one endless word is no special case.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from seatcast.llm.tables import read, text_slices

# Pieces of text whose ids a worker remembers, and the longest worth remembering.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64
# Bytes of text encoded together, and rows decoded together.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 500

# How byte-level tokenizers split a text: contractions, words, numbers and other signs, each
# with a space before it, and white space.
PIECE = regex.compile(r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that every version of Unicode in use puts in the same class.  The tokenizers
# library itself splits texts with others.
UNFAMILIAR = regex.compile(r"[^\x00-\u0557\u2010-\u205e\u3000-\u3029\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\U0001f300-\U0001f64f]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others take the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairEncoder(dict):
    """Encodes and decodes texts by the merges and the vocabulary of a tokenizer definition.

    As a dictionary it holds the ids of the pieces that it remembers, and finds those of others.
    """

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)["model"]
        vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # A merge by rank: its two symbols and what they become; and the rank of each pair.
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(self.merges)))}
        tokenizer = Tokenizer.from_str(definition)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") \
            if added else None
        self.byte_ids = [vocabulary[c] for _, c in sorted(byte_characters().items())]
        bytes_of = {c: b for b, c in byte_characters().items()}
        self.pieces = [b""] * tokenizer.get_vocab_size()
        for token, i in (vocabulary | added).items():
            known = all(c in bytes_of for c in token)
            self.pieces[i] = bytes(bytes_of[c] for c in token) if known else token.encode()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        symbols, ranks, merges = [self.byte_ids[b] for b in piece], self.ranks, self.merges
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is a rank and a place in one number: equal ranks merge from left to right.
        queue = [rank * size + i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), size)
            left, right, joined = merges[rank]
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((joined, symbols[k]))) is not None:
                    heappush(queue, rank * size + i)
            h = before[i]
            if h >= 0 and (rank := ranks.get((symbols[h], joined))) is not None:
                heappush(queue, rank * size + h)
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens, as 32-bit integers."""
        if UNFAMILIAR.search(text):
            pieces = [text[start:end] for _, (start, end) in self.split(text)]
        else:
            pieces = PIECE.findall(text)
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        return np.frombuffer(b"".join(
            array("i", [self.added[part]]).tobytes() if i % 2 else self.encode_plain(part)
            for i, part in enumerate(parts)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings one after the other; bytes that form no character are replaced."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> PairEncoder:
    """The encoder that all tasks of a Python worker share."""
    return PairEncoder(definition)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replaced(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in rows.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], values], [*kept, name])


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """All columns of ``docs`` and ``ids``, the token ids of the whole text.

    A null or empty text has no ids.  A column that is already called ``ids`` is replaced.
    Repeated rows are encoded each, and an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition)
        for rows in text_slices(batches, text, SLICE_BYTES):
            found = [encoder.encode(t or "") for t in rows.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate(found) if found else np.array([], dtype=np.int32)
            yield _replaced(rows, ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32())))

    return docs.mapInArrow(run, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the text that the ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                texts = [encoder.decode(found.values.to_numpy().tolist() if found.is_valid else [])
                         for found in rows.column(ids)]
                yield _replaced(rows, text, pa.array(texts, pa.string()))

    return docs.mapInArrow(run, _with_column(docs, text, T.StringType()))


def byte_pairs_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of ids, and digests of ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    back = decode(encode(docs, definition).drop("text"), definition)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
