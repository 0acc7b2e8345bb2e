"""Sets of word shingles as sorted 64-bit hashes, computed on whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5  # words in a shingle
CHUNK = 1 << 18  # bytes hashed at a time

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random value per byte; capital letters A-Z share the value of their small letter.
_VALUE = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every white-space separated word; no word crosses a text bound."""
    starts, hashes, at = [np.array([], dtype=np.int64)], [np.array([], dtype=np.uint64)], 0
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[bounds] = True
    while at < len(data):
        size = CHUNK
        while at + size < len(data) and not _SPACE[data[at:at + size]].any():
            size *= 2
        end = len(data) if at + size >= len(data) else at + int(np.flatnonzero(_SPACE[data[at:at + size]])[-1]) + 1
        piece = data[at:end]
        inside = ~_SPACE[piece]
        begins = inside & (edges[at:end] | ~np.append(False, inside[:-1]))
        first = np.flatnonzero(begins)
        if len(first):
            letters = np.flatnonzero(inside)
            place = letters - first[np.cumsum(begins)[letters] - 1]
            powers = np.cumprod(np.full(int(place.max()) + 1, _STEP, dtype=np.uint64))
            values = _VALUE[piece[letters]] * powers[place]
            starts.append(first + at)
            hashes.append(_scramble(np.add.reduceat(values, np.searchsorted(letters, first))))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _join(hashes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """One hash for each run of ``width`` word hashes."""
    joined = np.full(len(hashes) - width + 1, seed, dtype=np.uint64)
    for k in range(width):
        joined = (joined ^ (joined >> _SHIFT)) * _STEP + hashes[k:len(joined) + k]
    return _scramble(joined)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of one to four words has one shingle, the whole sequence; one without words,
    or null, has none.
    """
    binary = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return [np.array([], dtype=np.uint64) for _ in range(len(texts))]
    data = np.frombuffer(binary.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    starts, words = word_hashes(data, bounds)
    edges = np.searchsorted(starts, bounds)
    full = _join(words, WORDS, WORDS) if len(words) >= WORDS else np.array([], dtype=np.uint64)
    sets = []
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if last - first >= WORDS:
            found = np.sort(full[first:last - WORDS + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif last > first:
            sets.append(_join(words[first:last], last - first, last - first))
        else:
            sets.append(np.array([], dtype=np.uint64))
    return sets
