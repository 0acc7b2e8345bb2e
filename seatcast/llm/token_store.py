"""Token ids as small compressed frames, one per document, with a shared dictionary.

The store is a Parquet table.  A row is a shard of documents in ascending doc_id order:
``payload`` holds their zstandard frames one after the other, ``ends`` where each ends, and
``dictionary`` the SHA-256 of the dictionary that all frames need.  One document is read by
finding its shard by ``doc_ids`` and decompressing its frame alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatcast.llm.tables import broadcast_checked, read, stored, text_slices, unit_hash

# The dictionary is trained on the ids of about this many texts, cut to this many characters.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 2_000
DICTIONARY_BYTES = 64 << 10
# Words and pieces of words whose ids a task remembers, and words given to the tokenizer at a time.
REMEMBERED_UNITS = 500_000
WORD_BATCH = 10_000
# Printable ASCII and Latin-1 letters: each has one form and one small letter.
PLAIN = "!-~À-ÖØ-öø-ÿ"
PLAIN_LETTERS, PLAIN_DIGITS = "a-zß-öø-ÿ", "0-9"
# A word, between ASCII white space, that holds any other character.
ODD_WORD = re.compile(rf"(?<![^ \t-\r])[{PLAIN}]*+[^{PLAIN} \t-\r][^ \t-\r]*")
SMALL_LETTERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
# Bytes of text encoded together, which make one shard.
SHARD_BYTES = 1 << 20

STORE_SCHEMA = ("part int, shard int, dictionary string, n_ids long, doc_ids array<long>, ends array<long>, "
                "payload binary")


def piece_pattern(definition: str) -> re.Pattern | None:
    """The pattern by which a tokenizer cuts plain words, in small letters, into the pieces that it encodes.

    None for a tokenizer that prepares words in another way.
    """
    parts = json.loads(definition)
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if ((parts["normalizer"] or {}).get("normalizers") != SMALL_LETTERS or [s["type"] for s in steps] != ["Split", "ByteLevel"]
            or steps[0]["behavior"] != "Removed" or not steps[0]["invert"] or "Regex" not in steps[0]["pattern"]
            or steps[1]["add_prefix_space"] or steps[1]["use_regex"] or parts["model"].get("dropout")):
        return None
    pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", PLAIN_LETTERS).replace(r"\p{N}", PLAIN_DIGITS)
    return None if r"\p" in pattern or "(" in pattern else re.compile(pattern)


class WordEncoder:
    """Encodes texts unit by unit, each distinct unit once.

    A unit is a piece of plain text (letters without capitals, a digit, punctuation) or, after
    a space, a whole word that the tokenizer has to prepare itself.  Many words occur once,
    but few of their pieces do.  Right for tokenizers that never join characters across
    ASCII white space and drop it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        self.pattern = piece_pattern(definition)
        self.added = [t["content"].lower() for t in json.loads(definition)["added_tokens"]]
        self.model = self.tokenizer.model
        if self.pattern:  # how the model's vocabulary writes each character
            self.written = {ord(c): "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
                            for c in re.findall(f"[{PLAIN}]", "".join(map(chr, range(256))))}

    def _units(self, data: bytes) -> list[str]:
        text = data.decode()
        small = text.lower()
        if not self.pattern or any(content in small for content in self.added):
            return [" " + word.decode() for word in data.split()]
        units, at = [], 0
        for odd in ODD_WORD.finditer(text):
            units += self.pattern.findall(text[at:odd.start()].lower())
            units.append(" " + odd.group())
            at = odd.end()
        return units + self.pattern.findall(text[at:].lower()) if at else self.pattern.findall(small)

    def _learn(self, units: list[str]) -> None:
        """Remember the ids of new units."""
        words = [unit for unit in units if unit[0] == " "]
        for at in range(0, len(words), WORD_BATCH):
            part = words[at:at + WORD_BATCH]
            for word, found in zip(part, self.tokenizer.encode_batch_fast([w[1:] for w in part], add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype=self.width).tobytes()
        letter = "H" if self.width == "<u2" else "I"
        for unit in units:
            if unit[0] != " ":
                ids = [token.id for token in self.model.tokenize(unit.translate(self.written))]
                self.known[unit] = struct.pack(f"<{len(ids)}{letter}", *ids)

    def encode(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        """The ids of each UTF-8 text, and ``end_id`` after them."""
        units = [self._units(text) for text in texts]
        flat = np.empty(sum(map(len, units)), dtype=object)
        flat[:] = [unit for text in units for unit in text]
        codes, distinct = pd.factorize(flat)
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        self._learn([unit for unit in distinct if unit not in self.known])
        pieces = [self.known[unit] for unit in distinct]
        table = np.frombuffer(b"".join(pieces), dtype=self.width)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64) // table.itemsize
        starts = np.cumsum(lengths) - lengths
        each = lengths[codes]
        ends = np.cumsum(each)
        ids = table[np.repeat(starts[codes] - (ends - each), each) + np.arange(int(each.sum()))]
        bounds = np.append(0, ends)[np.append(0, np.cumsum([len(u) for u in units], dtype=np.int64))]
        end = np.array([end_id], dtype=self.width)
        return [np.concatenate([ids[a:b], end]) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share; it runs on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def train_dictionary(texts: DataFrame, definition: str, end_id: int) -> bytes:
    """A zstandard dictionary from the ids of a hash sample of the texts."""
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    sample = (texts.filter(unit_hash("doc_id", F.lit("dictionary")) < share)
              .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).orderBy("text").toPandas())
    ids = [i.tobytes() for i in WordEncoder(definition).encode([t.encode() for t in sample["text"]], end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too few or too similar samples: they serve as they are
        return b"".join(ids)[:DICTIONARY_BYTES]


def write_store(docs: DataFrame, definition: str, end_id: int = 2) -> tuple[DataFrame, bytes]:
    """Encode every whole text and write the store; returns its table and dictionary.

    A null text is empty and has only the end id.  Rows that repeat a doc_id are stored
    one after the other; rows without doc_id come first; an empty table gives an empty store.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(texts, definition, end_id)
    name = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part = TaskContext.get().partitionId()
        for shard, rows in enumerate(text_slices(batches, max_bytes=SHARD_BYTES)):
            ids = encoder.encode(rows.column("text").cast(pa.binary()).to_pylist(), end_id)
            frames = [compressor.compress(i.tobytes()) for i in ids]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "dictionary": name, "n_ids": sum(map(len, ids)),
                "doc_ids": rows.column("doc_id").to_pylist(), "ends": np.cumsum([len(f) for f in frames]).tolist(),
                "payload": b"".join(frames)}], schema=_store_arrow())

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(encode, STORE_SCHEMA), "token-store"), dictionary


def _store_arrow() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("dictionary", pa.string()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_frame(payload: bytes, ends: list[int], index: int, dictionary: bytes, width: str) -> np.ndarray:
    """The ids of one document of a shard."""
    frame = payload[ends[index - 1] if index else 0:ends[index]]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(reader.decompress(frame), dtype=width)


def describe_store(store: DataFrame, dictionary: bytes, width: str) -> DataFrame:
    """Read every document back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit integers.
    """
    name = hashlib.sha256(dictionary).hexdigest()
    totals = store.select("part", "shard", "n_ids")
    # Totals per part add up first, so that only one row per part meets in one task.
    parts = totals.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    starts = stored(totals.withColumn("inside", inside).join(parts.withColumn("before", before), "part")
                    .select("part", "shard", (F.col("before") + F.col("inside")).alias("first")), "shard-starts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("dictionary", "doc_ids", "ends", "payload", "first")}
                if row["dictionary"] != name:
                    raise ValueError("the store was written with another dictionary")
                sizes, sums, at = [], [], 0
                for end in row["ends"]:
                    ids = np.frombuffer(reader.decompress(row["payload"][at:end]), dtype=width)
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    at = end
                start = row["first"] + np.cumsum(sizes) - np.array(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(start, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.join(broadcast_checked(starts), ["part", "shard"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids written to a store and read back, as places and checksums."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    store, dictionary = write_store(read(spark, data_dir, "documents"), definition)
    return describe_store(store, dictionary, WordEncoder(definition).width)
