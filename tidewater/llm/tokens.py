"""Token counts of whole documents under a byte-level BPE vocabulary.

The vocabulary is a JSON file of the ``tokenizers`` library. Encoding runs on
``tiktoken``, which reads the same vocabulary and merge order and is several
times faster; strings of special tokens inside a text become those tokens, as
``tokenizers`` does by default.

A huge document is never encoded in one piece. It is cut into overlapping
chunks; each chunk is encoded with byte offsets, and neighbours are spliced at
a boundary that both share and that no context can move. The split pattern always
ends a piece where letters, digits or other signs end, in every script; only an
apostrophe may stay with the letters after it. An overlap is widened until it holds such
a boundary. A chunk without one, such as an endless run of letters, is encoded
again together with three times as much text, so the time grows with the length.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import whole_text

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The encoder's pattern search fails on very long white space, so such a run is encoded as the one piece that it is.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


def _byte_of_letter() -> dict[str, int]:
    """Printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for one vocabulary file; ``encode`` gives an array of token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        model = spec["model"]
        if (
            split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space")
            or spec.get("normalizer") or model.get("type") != "BPE"
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_of_letter()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special
        }
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError(f"{path}: token ids do not follow the order of merges")
        self._bpe = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.longest_special = max(map(len, special), default=0)
        self.byte_lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for table in (ranks, {s.encode(): i for s, i in special.items()}):
            for token, i in table.items():
                self.byte_lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        done, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # Only the last blank of a run can belong to the next piece.
            end = run.end() - (run.end() < len(text))
            done += [self._encode(text[at : run.start()]), np.array(self._bpe._encode_single_piece(text[run.start() : end]), np.uint32)]
            at = end
        return np.concatenate([*done, self._encode(text[at:])]) if done else self._encode(text)

    def _encode(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> ByteBpe:
    """The encoder for a vocabulary file, kept for the life of the worker process."""
    return ByteBpe(path)


#: Where a piece of the split pattern ends whatever comes before or after, searched from the end.
PIECE_END = regex.compile(
    r"(?r)(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])|(?<=[^\p{White_Space}\p{L}\p{N}'])(?=[\p{White_Space}\p{L}\p{N}])"
)


def _splice_point(bpe: ByteBpe, left: np.ndarray, right: np.ndarray, text: str, begin: int, end: int):
    """(tokens of left kept, tokens of right skipped, position) of the last stable boundary that both share."""
    from_end = np.cumsum(bpe.byte_lengths[left[::-1]])  # bytes from each token's start to the end, last token first
    total = len(text[begin:end].encode("utf-8"))
    right_starts = np.cumsum(bpe.byte_lengths[right]) - bpe.byte_lengths[right]
    # A special token's string that reaches over the boundary is seen whole from the right.
    for found in PIECE_END.finditer(text, begin + max(1, bpe.longest_special), end):
        at = found.start()
        behind = len(text[at:end].encode("utf-8"))
        dropped, skipped = int(np.searchsorted(from_end, behind)), int(np.searchsorted(right_starts, total - behind))
        if behind in from_end[dropped : dropped + 1] and total - behind in right_starts[skipped : skipped + 1]:
            return len(left) - 1 - dropped, skipped, at
    return None


def encode_document(
    bpe: ByteBpe, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> np.ndarray:
    """Token ids of a whole text, the same as encoding it in one piece."""
    if len(text) <= chunk + overlap:
        return bpe.encode(text)
    done = []
    start, end = 0, chunk
    left = bpe.encode(text[start:end])
    while end < len(text):
        boundary = PIECE_END.search(text, start + 1, end)
        width = end - boundary.start() + max(overlap, bpe.longest_special) if boundary else end - start
        while True:
            begin = max(start, end - width)
            # What nothing divides is joined with three times as much text.
            stop = min(len(text), end + (chunk if begin > start else max(chunk, 3 * (end - start))))
            right = bpe.encode(text[begin:stop])
            if begin == start:  # the overlap covers the earlier chunk: nothing to splice
                left = right
                break
            if found := _splice_point(bpe, left, right, text, begin, end):
                kept, skipped, at = found
                done.append(left[:kept])
                left, start = right[skipped:], at
                break
            width *= 2
        end = stop
    return np.concatenate([*done, left])


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text as column ``name``.

    ``vocabulary`` is a path that every executor can open. A null or empty text
    has 0 tokens. All other columns and repeated rows are kept; an existing
    column called ``name`` is replaced. No row moves between partitions.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        bpe = load_vocabulary(vocabulary)
        return pa.array([len(encode_document(bpe, t.as_py())) for t in texts], pa.int64())

    return docs.withColumn(name, count(whole_text(text)))
