"""Anchors: content-defined positions that equal passages share.

Of all short grams inside a window the one with the smallest hash is the
window's anchor. Two equal windows have the same anchor at the same place,
wherever they stand, so passages can be matched through a few anchors instead
of every position. Consecutive window starts with the same anchor form a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

POSITION_BITS = np.uint64(24)
SEGMENT = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(29)


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from every position on; ``length`` is a power of two."""
    grams, width = symbols * MIX, 1
    while width < length:
        grams = (grams[:-width] ^ (grams[:-width] >> FOLD)) * MIX + grams[width:]
        width *= 2
    return grams ^ (grams >> FOLD)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_blocks(symbols: np.ndarray, window: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """(first start, last start, anchor position) of every block of windows in a sequence.

    A very long sequence is worked through in segments; a block that crosses a
    segment's end comes in two parts.
    """
    for at in range(0, max(0, len(symbols) - window + 1), SEGMENT):
        part = symbols[at : at + SEGMENT + window - 1]
        yield from zip(*((column + at).tolist() for column in _segment_blocks(part, window, gram)), strict=True)


def _segment_blocks(symbols: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    position = np.arange(len(symbols) - gram + 1, dtype=np.uint64)
    ranked = (gram_hashes(symbols, gram) >> POSITION_BITS << POSITION_BITS) | position
    anchor = (sliding_minimum(ranked, window - gram + 1) & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    return first, np.concatenate([first[1:], [len(anchor)]]) - 1, anchor[first]


def digest(symbols: np.ndarray) -> int:
    """64-bit hash of a stretch of symbols, as a signed integer."""
    value = xxhash.xxh3_64_intdigest(symbols)
    return value - (1 << 64) if value >> 63 else value
