"""Periodic runs: stretches of words that repeat with one period at least four times.

Short periods are found by comparing every word with the one a period later.
For longer ones the search keeps few positions. At each dyadic scale a position
is selected if, among the hashes of the windows that start up to one window
length after it, the least stands at either end. So equal contexts select equal
positions, and every stretch of some length holds one, unless a much shorter
period fills it. Two neighbouring selected positions with equal contexts propose
their distance as a period. Windows filled by a short period are left out of the
selection; the runs found at smaller scales already cover them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import FOLD, MIX, gram_hashes, sliding_minimum
from tidewater.llm.words import unused_name, whole_text

#: Periods below this are looked for directly; also the first scale. A power of two.
FIRST_SCALE = 8
MIN_REPEATS = 4
MIN_WORDS = 6
#: Words that are searched together; a longer text is searched alone.
CHUNK_WORDS = 500_000
LEFT_OUT = np.uint64((1 << 64) - 1)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _equal_ranges(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return edges[::2], edges[1::2]


def _short_periods(symbols: np.ndarray) -> np.ndarray:
    found = np.zeros((0, 3), np.int64)
    for period in range(1, min(FIRST_SCALE, len(symbols))):
        start, end = _equal_ranges(symbols[period:] == symbols[:-period])
        runs = np.stack([start, end - start + period, np.full(len(start), period)], axis=1)
        runs = runs[runs[:, 1] >= MIN_REPEATS * period]
        # A run of a divisor of the period covers exactly the same words.
        known = {(s, n) for s, n, _ in found.tolist()}
        found = np.concatenate([found, runs[[(s, n) not in known for s, n, _ in runs.tolist()]].reshape(-1, 3)])
    return found


def selected_positions(grams: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The string synchronising set of one scale, given the hashes of its windows and all shorter runs."""
    filled = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] >= scale)]
    depth = np.zeros(len(grams) + 1, np.int64)
    np.add.at(depth, filled[:, 0], 1)
    np.add.at(depth, filled[:, 0] + filled[:, 1] - scale + 1, -1)
    names = np.where(np.cumsum(depth[:-1]) > 0, LEFT_OUT, grams)
    least = sliding_minimum(names, scale + 1)
    at_end = (names[: len(least)] == least) | (names[scale:] == least)
    return np.flatnonzero(at_end & (least != LEFT_OUT))


def _proposed(positions: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """(first, end, period) of the stretches whose words equal those a period later, by equal contexts."""
    order = np.argsort(contexts[positions], kind="stable")
    place, name = positions[order], contexts[positions[order]]
    period = place[1:] - place[:-1]
    near = (name[1:] == name[:-1]) & (period >= scale) & (period < 2 * scale)
    first, period = place[:-1][near], period[near]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    if len(first):
        cut = np.flatnonzero((period[1:] != period[:-1]) | (first[1:] > first[:-1] + 2 * scale)) + 1
        begin, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(first)]]) - 1
        yield from zip(first[begin].tolist(), (first[last] + 2 * scale).tolist(), period[begin].tolist(), strict=True)


def _equal_steps(same: np.ndarray) -> int:
    return int(np.argmin(same)) if not same.all() else len(same)


def periodic_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs of at least four periods.

    ``symbols`` may hold several texts, each followed by a symbol that occurs
    nowhere else; ``longest`` is the length of the longest one.
    """
    found, scale = _short_periods(symbols), FIRST_SCALE
    if longest >= MIN_REPEATS * scale:
        grams = gram_hashes(symbols.astype(np.uint64) + np.uint64(1), scale)
    while longest >= MIN_REPEATS * scale:
        contexts = (grams[:-scale] ^ (grams[:-scale] >> FOLD)) * MIX + grams[scale:]
        runs = []
        for first, end, period in _proposed(selected_positions(grams, scale, found), contexts, scale):
            low, high = max(0, first - scale), end + scale
            first -= _equal_steps((symbols[low:first] == symbols[low + period : first + period])[::-1])
            later = symbols[end + period : high + period]
            end += _equal_steps(symbols[end : end + len(later)] == later)
            if end - first + period >= MIN_REPEATS * period:
                runs.append((first, end - first + period, period))
        found = np.concatenate([found, np.array(runs, np.int64).reshape(-1, 3)])
        grams, scale = contexts, 2 * scale
    return found


def _described(texts: list[list[bytes]]) -> Iterator[dict]:
    """Runs and collapsed text of every list of words."""
    names = defaultdict(count().__next__)
    parts = [np.fromiter(map(names.__getitem__, words), np.int64, len(words)) for words in texts]
    ends = len(names) + np.arange(len(parts))
    symbols = np.concatenate([part for own, end in zip(parts, ends, strict=True) for part in (own, [end])]).astype(np.int64)
    runs = periodic_runs(symbols, max(map(len, texts)))
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    offsets = np.cumsum([0] + [len(words) + 1 for words in texts])
    bounds = np.searchsorted(runs[:, 0], offsets)
    for i, words in enumerate(texts):
        own = runs[bounds[i] : bounds[i + 1]] - [offsets[i], 0, 0]
        if len(own):
            stays = np.ones(len(words), bool)
            for start, length, period in own.tolist():
                stays[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(stays).tolist()]
        rows = [dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()]
        yield {"runs": rows, "collapsed": b" ".join(words).decode("utf-8")}


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        words = text.as_py().encode("utf-8").split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists all stretches of at least six words that repeat their first
    ``period`` words at least four times and cannot be extended: ``start`` (word number),
    ``length`` and ``period`` (the smallest), by start and period. ``collapsed``
    is the text with each run cut to its first period and words joined by one space.
    A null or empty text has no runs and collapses to an empty one. Repeated rows
    and all other columns are kept, those with one of the new names replaced. No
    row moves between partitions.
    """

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def describe(texts: pa.Array) -> pa.Array:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        rows = [row for chunk in _chunks(texts) for row in _described(chunk)]
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    found = unused_name(docs, "found")
    described = docs.withColumn(found, describe(whole_text(text)))
    return described.withColumns({n: F.col(found)[n] for n in ("runs", "collapsed")}).drop(found)
