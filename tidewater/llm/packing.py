"""Packing tokenized documents into training sequences of several lengths.

Documents are routed by length to context-size tiers. Whole windows of the
longest tier are cut off long documents first; what is left over waits in a
pool. Each tier is packed from the longest down: a window starts with the
longest piece of its tier, its gap is filled with the best fitting pieces of
the same or shorter tiers, and the last gap is closed by cutting a piece. So
every window is full, and only what remains at the very end of a partition is
padded. Full windows are dealt to step groups that hold the same number of
tokens and mix the tiers.

A task packs the documents of its own partition while it reads them: nothing
is shuffled, memory holds one pool, and a lost task is simply run again.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import encode_document, load_vocabulary
from tidewater.llm.words import whole_text

TIERS = (256, 512, 1024)
POOL_PIECES = 4096
STEP_TOKENS = 65_536
END_OF_DOCUMENT = 0

PIECE_COLUMNS = (
    "start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, window bigint, step_id bigint"
)


class _Steps:
    """Deals windows to a few open step groups, the emptiest first."""

    def __init__(self, first_id: int, tokens: int, open_steps: int = 4):
        self.next_id, self.tokens = first_id, tokens
        self.open = [[0, self._new()] for _ in range(open_steps)]

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def deal(self, window: int) -> int:
        step = min(self.open)
        if step[0] + window > self.tokens:
            step[:] = [0, self._new()]
        step[0] += window
        chosen = step[1]
        if step[0] == self.tokens:
            step[:] = [0, self._new()]
        return chosen


class _Packer:
    """Packs pieces (length, number, document, start) of one partition."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, partition: int):
        self.tiers = tuple(sorted(tiers))
        self.pool: list[tuple] = []  # by length
        self.sequence = partition << 33
        self.steps = _Steps(partition << 33, step_tokens)
        self.made, self.rows = 0, []

    def add(self, doc: tuple) -> None:
        """``doc``: its key and token ids; whole windows are placed at once, the rest waits."""
        longest, size = self.tiers[-1], len(doc[1])
        whole = size - size % longest
        for start in range(0, whole, longest):
            self.place([(longest, 0, doc, start)], longest)
        if size > whole:
            self.wait(size - whole, doc, whole)

    def wait(self, length: int, doc: tuple, start: int) -> None:
        self.made += 1
        insort(self.pool, (length, self.made, doc, start), key=lambda p: p[:2])

    def place(self, pieces: list[tuple], window: int) -> None:
        step, offset = self.steps.deal(window), 0
        for length, _, (key, ids), start in pieces:
            self.rows.append(
                (key, start, length, ids[start : start + length].tobytes(), len(ids), self.sequence, offset, window, step)
            )
            offset += length
        self.sequence += 1

    def fill(self, gap: int) -> list[tuple]:
        """Pieces that close a gap exactly, or all that the pool still has."""
        chosen = []
        while gap and self.pool:
            at = bisect_right(self.pool, gap, key=lambda p: p[0])
            if at:
                piece = self.pool.pop(at - 1)
            else:  # all are longer: cut the longest and put the rest back
                length, number, doc, start = self.pool.pop()
                piece = (gap, number, doc, start)
                self.wait(length - gap, doc, start + gap)
            chosen.append(piece)
            gap -= piece[0]
        return chosen

    def flush(self, final: bool = False) -> None:
        """Pack the pool tier by tier while it fills windows; ``final`` pads what is left to one more."""
        waiting = sum(p[0] for p in self.pool)
        for shorter, window in reversed(list(zip((0, *self.tiers), self.tiers, strict=False))):
            # A longer piece fits no window of this tier: it waits for more pieces or for the padded window.
            while waiting >= window and self.pool and shorter < self.pool[-1][0] <= window:
                self.place([first := self.pool.pop(), *self.fill(window - first[0])], window)
                waiting -= window
        if final and self.pool:
            self.place(self.fill(waiting), self.tiers[-1])


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack every document into sequences; one row per piece of a document.

    A document is the token ids of its whole text followed by one end token
    (id 0), so a null or empty text is the end token alone. Each id lies in
    exactly one piece. Columns: the document's key, ``start`` and ``length`` of
    the piece within the document, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``window`` (the length that the
    sequence is padded to) and ``step_id`` (its step group). ``tiers`` are powers
    of two that divide ``step_tokens``. Rows with equal or null keys are packed
    as separate documents; an empty table gives no rows; other columns are not
    read.
    """
    if any(t & (t - 1) or step_tokens % t for t in tiers):
        raise ValueError("tiers must be powers of two that divide step_tokens")
    rows = docs.select(F.col(key), whole_text(text).alias("_text"))
    key_field = rows.schema[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(vocabulary)
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId())
        key_type = None

        def taken() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

        for batch in batches:
            key_type = batch.schema[0].type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode_document(bpe, t.as_py())
                packer.add((k, np.append(ids, END_OF_DOCUMENT).astype("<u4")))
                if len(packer.pool) >= POOL_PIECES:
                    packer.flush()
                if len(packer.rows) >= POOL_PIECES:
                    yield taken()
        packer.flush(final=True)
        if packer.rows:
            yield taken()

    names = [key, *(c.split()[0] for c in PIECE_COLUMNS.split(", "))]
    schema = f"`{key}` {key_field.dataType.simpleString()}, {PIECE_COLUMNS}"
    return rows.mapInArrow(pack, schema)
