"""Removal of word passages that an earlier document already has.

Repeated passages are narrowed down by anchors first (see ``passages``). At
their edges, windows are compared level by level: those that an earlier
document has at one length alone are extended to twice that length, up to the
full window, so most are settled by short comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import gram_hashes
from tidewater.llm.passages import covered_spans, repeated_starts, starts_of, window_hashes, with_identity, with_ranges
from tidewater.llm.words import whole_text

WINDOW_WORDS = 50
GRAM_WORDS = 8
CACHED_WORDS = 1_000_000


class _WordHashes(dict):
    """Hashes of words met so far, emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def text_words(text: str) -> np.ndarray:
    """Hash of every word of a text."""
    return np.fromiter(map(_hashes.__getitem__, text.encode("utf-8").split()), np.uint64)


def words_of_earlier_documents(
    joined: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, docs: np.ndarray, counts: np.ndarray,
    size: int = WINDOW_WORDS,
) -> list[np.ndarray]:
    """For each block, the starts among its first ``counts`` whose ``size`` words an earlier document has."""
    position, owner = starts_of(lengths, counts)
    length = GRAM_WORDS
    while len(position):
        length = min(length, size)
        hashes = window_hashes(lambda n: gram_hashes(joined, n), length)[position]
        _, same = np.unique(hashes, return_inverse=True)
        first, last = np.full(same.max() + 1, np.iinfo(np.int64).max), np.full(same.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(first, same, docs[owner])
        np.maximum.at(last, same, docs[owner])
        # Short windows stay if two documents have them; full ones go from all but the first document.
        stays = docs[owner] > first[same] if length == size else first[same] < last[same]
        position, owner = position[stays], owner[stays]
        if length == size:
            break
        length *= 2
    offsets = np.cumsum(lengths) - lengths
    return np.split(position - offsets[owner], np.searchsorted(owner, np.arange(1, len(counts))))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a window of 50 words that also starts in a document with a smaller key.

    Words are compared unchanged; a null text has none. Windows are judged on
    the input. Adds ``kept`` (the remaining words joined by one space),
    ``n_words`` and ``n_removed``. Rows with equal keys do not count against each
    other, and a null key comes after all others. Other columns are kept, those
    with one of the new names replaced.
    """
    named = with_identity(docs, key, text)
    starts = repeated_starts(named, text, text_words, WINDOW_WORDS, GRAM_WORDS, words_of_earlier_documents, earlier_only=True)

    @F.arrow_udf("kept string, n_words bigint, n_removed bigint")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, ranges, strict=True):
            words = value.as_py().encode("utf-8").split()
            edges = [0, *(e for span in covered_spans(found.as_py(), WINDOW_WORDS) for e in span), len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
            rows.append({"kept": b" ".join(kept).decode("utf-8"), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return pa.array(rows, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    cleaned = with_ranges(named, starts).withColumn("_result", remove(whole_text(text), F.col("_ranges")))
    return cleaned.withColumns({n: F.col(f"_result.{n}") for n in ("kept", "n_words", "n_removed")}).drop(
        "_doc", "_text", "_ranges", "_result"
    )
