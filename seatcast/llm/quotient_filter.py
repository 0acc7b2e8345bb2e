"""A counting quotient filter over one slab of a fingerprint space.

A fingerprint inside a slab has ``QUOTIENT_BITS + REMAINDER_BITS`` bits.  Its high
bits (the quotient) are not stored: one bit per quotient says whether it occurs, and
one bit per slot marks the last remainder of each quotient's run.  Remainders are
sorted within a run, so two filters merge like sorted lists and nothing is lost.
A count above one takes an entry of its own; single fingerprints take none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

QUOTIENT_BITS = 14
REMAINDER_BITS = 32
SLAB_BITS = QUOTIENT_BITS + REMAINDER_BITS


def encode(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pack sorted distinct fingerprints of one slab and their counts."""
    quotients = (keys >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    occupied = np.zeros(1 << QUOTIENT_BITS, dtype=bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)[:len(keys)]
    repeated = np.flatnonzero(counts > 1)
    return {
        "occupied": np.packbits(occupied).tobytes(),
        "run_ends": np.packbits(run_ends).tobytes(),
        "remainders": (keys & np.uint64((1 << REMAINDER_BITS) - 1)).astype("<u4").tobytes(),
        "repeated": repeated.astype("<u4").tobytes(),
        "repeat_counts": counts[repeated].astype("<u8").tobytes(),
    }


def decode(packed: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that ``encode`` packed."""
    remainders = np.frombuffer(packed["remainders"], dtype="<u4").astype(np.uint64)
    occupied = np.flatnonzero(np.unpackbits(np.frombuffer(packed["occupied"], dtype=np.uint8)))
    run_ends = np.unpackbits(np.frombuffer(packed["run_ends"], dtype=np.uint8))[:len(remainders)].astype(np.int64)
    run = np.cumsum(run_ends) - run_ends  # runs that ended before this slot
    keys = (occupied[run].astype(np.uint64) << np.uint64(REMAINDER_BITS)) | remainders
    counts = np.ones(len(keys), dtype=np.uint64)
    counts[np.frombuffer(packed["repeated"], dtype="<u4")] = np.frombuffer(packed["repeat_counts"], dtype="<u8")
    return keys, counts


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints and add the counts of equal ones."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def merge(filters: Iterable[dict[str, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of several filters of the same slab."""
    parts = [decode(f) for f in filters]
    return add_up(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
