"""Removal of long byte strings that occur more than once in a corpus.

Repeated passages are narrowed down by anchors first (see ``passages``). At
their edges, a shard's candidate texts are compared through a Burrows-Wheeler
transform. Its symbols are cells of 16 bytes counted from the anchor, which
equal strings cut alike. Common prefixes are derived by increasing length:
the boundaries between suffixes that differ early are extended backward
through the transform, level by level, and the search stops at the length that
a string of the minimum size must share. Suffixes still undivided then are
repeats; their exact bytes are checked last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import gram_hashes
from tidewater.llm.passages import covered_spans, repeated_starts, starts_of, window_hashes, with_identity, with_ranges
from tidewater.llm.words import whole_text

MIN_BYTES = 400
GRAM_BYTES = 32
CELL = 16


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols, by doubling the sorted length."""
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if width >= depth:
            return order
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        pair = rank * (len(rank) + 1) + after
        rank = np.unique(pair, return_inverse=True)[1].astype(np.int64)
        width *= 2


def shared_prefixes(symbols: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix shares its first ``least`` symbols with another one.

    The transform's rows hold the symbol before each suffix. Two neighbours
    among the suffixes that start with one symbol share one symbol more than
    the closest boundary between the rows they come from. So the boundaries of
    length 0 give those of length 1, and so on up to ``least``.
    """
    order = suffix_order(symbols, least + 1)
    transform = symbols[order - 1]
    source = np.argsort(transform, kind="stable")  # row that each suffix is a backward extension of
    boundary = np.ones(len(symbols), bool)
    boundary[1:] = transform[source[1:]] != transform[source[:-1]]
    undecided = np.flatnonzero(~boundary)
    for _ in range(1, least):
        if not len(undecided):
            break
        before = np.cumsum(boundary)
        split = before[source[undecided]] > before[source[undecided - 1]]
        boundary[undecided[split]] = True
        undecided = undecided[~split]
    shared = np.zeros(len(symbols), bool)
    shared[order[undecided]] = shared[order[undecided - 1]] = True
    return shared


def repeated_byte_strings(
    joined: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, docs: np.ndarray, counts: np.ndarray,
    size: int = MIN_BYTES,
) -> list[np.ndarray]:
    """For each block, the starts among its first ``counts`` whose ``size`` bytes occur again in the shard."""
    offsets = np.cumsum(lengths) - lengths
    cells = (lengths - anchors % CELL) // CELL
    at, block = starts_of(lengths, cells)
    at = offsets[block] + anchors[block] % CELL + (at - offsets[block]) * CELL
    wide = np.lib.stride_tricks.sliding_window_view(joined, CELL)[at] if len(at) else np.zeros((0, CELL), np.uint8)
    halves = np.ascontiguousarray(wide).view(np.uint64)
    names = np.unique(gram_hashes(halves[:, 0], 1) * np.uint64(5) ^ gram_hashes(halves[:, 1], 1), return_inverse=True)[1]
    # Each block ends with a symbol of its own, so nothing shared reaches across.
    ends = np.cumsum(cells)
    text = np.insert(names.astype(np.int64), ends, len(names) + np.arange(len(ends)))
    shared = np.delete(shared_prefixes(text, (size - CELL + 1) // CELL), ends + np.arange(len(ends)))
    likely = np.zeros(len(joined) + CELL, bool)
    for back in range(CELL):
        likely[at[shared] - back] = True  # a string starts up to a cell before its first whole one
    position, owner = starts_of(lengths, counts)
    chosen = likely[position]
    position, owner = position[chosen], owner[chosen]
    hashes = window_hashes(lambda n: gram_hashes(joined.astype(np.uint64) + np.uint64(1), n), size)[position]
    _, same, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    again = copies[same] > 1
    return np.split(position[again] - offsets[owner[again]], np.searchsorted(owner[again], np.arange(1, len(counts))))


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), np.uint8)


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte inside a string of 400 bytes that also starts anywhere else.

    Texts are taken as UTF-8 (null: empty) and strings never cross documents;
    overlapping occurrences and those in the same document count, and all are
    judged on the input. Adds ``kept`` (binary, the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Repeated rows are copies of
    each other, so both lose what they share; null keys are allowed; other
    columns are kept, those with one of the new names replaced.
    """
    named = with_identity(docs, key, text)
    starts = repeated_starts(named, text, text_bytes, MIN_BYTES, GRAM_BYTES, repeated_byte_strings, earlier_only=False)

    @F.arrow_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, ranges, strict=True):
            body, spans = value.as_py().encode("utf-8"), covered_spans(found.as_py(), MIN_BYTES)
            edges = [0, *(e for span in spans for e in span), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append({"kept": kept, "n_bytes": len(body), "n_removed": len(body) - len(kept), "n_spans": len(spans)})
        kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.array(rows, kind)

    cleaned = with_ranges(named, starts).withColumn("_result", remove(whole_text(text), F.col("_ranges")))
    return cleaned.withColumns({n: F.col(f"_result.{n}") for n in ("kept", "n_bytes", "n_removed", "n_spans")}).drop(
        "_doc", "_text", "_ranges", "_result"
    )
