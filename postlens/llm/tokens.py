"""Vectorised hashes of words and bytes, computed for many documents at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
#: A random odd number for each byte value. The fixed seed makes hashes agree between tasks.
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Buffers are worked through in parts of about this many bytes.
PART = 1 << 18


@lru_cache(maxsize=4)
def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The multiplier, or its inverse modulo 2**64, to the powers 0, 1, 2 and so on."""
    base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all of its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_codes(buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, begin and end of every word of a buffer, in bytes."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = at + PART
        while end < len(data):  # cut only at white space
            gaps = np.flatnonzero(_SPACE[data[end:end + PART]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += PART
        part = data[at:end]
        inside = np.concatenate(([False], ~_SPACE[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, stop = edges[::2], edges[1::2]
        if len(begin):
            letters = np.flatnonzero(inside[1:-1])
            lengths = stop - begin
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            terms = BYTE_CODES[part[letters]] * powers(1 << 12)[place & 4095]
            if lengths.max() > 4096:
                terms += (place >> 12).astype(np.uint64)
            found.append((scramble(np.add.reduceat(terms, first)), begin + at, stop + at))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def shingle_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words."""
    count = max(0, len(codes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(powers(width)):
        total += codes[place:place + count] * factor
    return scramble(total)
