"""Words of UTF-8 text found in whole blocks of bytes: where each begins and ends, and a hash of each.

Separators are ASCII bytes, so no character is ever cut.  A word's hash sums its bytes' values times powers of
an odd number; running sums over a block and the inverse powers give all hashes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def byte_table(characters: bytes) -> np.ndarray:
    """True for each of these bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """Powers 0, 1, ... of the base, or of its inverse, modulo 2 to the 64th."""
    name = "inverse" if inverse else "base"
    if len(_powers.get(name, ())) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), pow(BASE, -1, 1 << 64) if inverse else BASE, np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors)
    return _powers[name][:count]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with all bits stirred."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def joined(texts: pa.Array) -> np.ndarray:
    """Bytes of all texts, each followed by a line feed; null counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint8)
    texts, end, nothing = (x.cast(pa.large_string()) for x in (texts, pa.scalar("\n"), pa.scalar("")))
    lines = pc.binary_join_element_wise(texts.fill_null(""), end, nothing)
    offsets = np.frombuffer(lines.buffers()[1], np.int64)
    return np.frombuffer(lines.buffers()[2], np.uint8)[offsets[lines.offset]:offsets[lines.offset + len(lines)]]


def blocks(data: np.ndarray, ends: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The bytes in blocks of up to ``most``, each ending behind a byte of ``ends``; a stretch without one stays whole."""
    start = 0
    while start < len(data):
        stop = start + most
        while stop < len(data) and not ends[data[stop - most:stop]].any():
            stop += most
        if stop < len(data):
            stop -= int(np.argmax(ends[data[stop - most:stop]][::-1]))
        yield data[start:stop]
        start = stop


def find_words(data: np.ndarray, separators: np.ndarray, values: np.ndarray = VALUES,
               kinds: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that are not separators; bytes with equal ``values`` count as equal in hashes.

    With ``kinds``, a word also ends between a byte of kind 1 and one of kind 2, in either order.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    first, last = inside[1:-1] > inside[:-2], inside[1:-1] > inside[2:]
    if kinds is not None:
        kind = kinds[data]
        parted = kind[1:] ^ kind[:-1] == 3
        first[1:] |= parted
        last[:-1] |= parted
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=sums[1:])
    return Words(starts, ends, mixed((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts]))
