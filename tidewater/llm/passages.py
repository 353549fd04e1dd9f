"""Passages that occur again elsewhere in a corpus.

A document is a sequence of symbols (bytes or words). A window of a fixed
length counts as repeated if the same window starts somewhere else, or, with
``earlier_only``, in a document with a smaller key. The search moves texts only
where it must:

1. Every document is cut into blocks of windows that share an anchor. A block
   is one small row: hashes of its anchor and of its whole content.
2. Blocks whose anchor occurs once are done with. Blocks whose whole content
   occurs again are repeated throughout. These are counts per hash, summed
   before the shuffle, so a passage in a third of all documents is no hot spot.
3. Only for the blocks in between, those at the edges of repeated passages, are
   the symbols fetched, together with one copy of each different block that has
   the same anchor. ``resolve`` compares their windows, shard by shard.
4. A very frequent passage can have more edges than one shard should hold. The
   windows of such an anchor are hashed one by one instead and counted like the
   blocks before, so no task ever needs all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import anchor_blocks, digest, gram_hashes
from tidewater.llm.words import whole_text
from tidewater.workspace import new_run_dir

#: Blocks whose symbols one shard compares, on average.
SHARD_BLOCKS = 4000
#: Blocks of one anchor that are still compared in a shard.
FREQUENT_BLOCKS = 10_000
#: Blocks whose windows are hashed at a time.
HASHED_BLOCKS = 1000
LAST_KEY = (1 << 63) - 1

Symbols = Callable[[str], np.ndarray]
#: (symbols of all blocks, their lengths, anchor offsets, documents, number of window starts) -> repeated starts
Resolve = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def with_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add the columns that tell documents apart: rows with equal key and text share a result."""
    return docs.withColumns({
        "_doc": F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY)),
        "_text": F.xxhash64(whole_text(text)),
    })


def _blocks(docs: DataFrame, text: str, symbols: Symbols, window: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, name, value in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2), strict=True):
                own = symbols(value.as_py())
                rows += [
                    (digest(own[at : at + gram]), digest(own[first : last + window]), doc, name, first, last, at)
                    for first, last, at in anchor_blocks(own, window, gram)
                ]
            if rows:
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["anchor", "content", "_doc", "_text", "first", "last", "at"]
    return docs.select("_doc", "_text", whole_text(text)).mapInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def _windows(edges: DataFrame, kind: np.dtype, window: int) -> DataFrame:
    """One row per window of the given blocks: its hash, document, start, and whether its block is open."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HASHED_BLOCKS):
                doc, name, first, last, is_open, symbols = batch.slice(at, HASHED_BLOCKS).columns
                first, last = first.to_numpy(), last.to_numpy()
                counts = last - first + 1
                joined = np.frombuffer(b"".join(symbols.to_pylist()), kind).astype(np.uint64) + np.uint64(1)
                position, block = starts_of(counts + window - 1, counts)
                offsets = np.cumsum(counts + window - 1) - (counts + window - 1)
                hashes = window_hashes(lambda n: gram_hashes(joined, n), window)[position]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), doc.take(pa.array(block)), name.take(pa.array(block)),
                     pa.array(first[block] + position - offsets[block]), is_open.take(pa.array(block))],
                    names=["hash", "_doc", "_text", "start", "open"],
                )

    return edges.select("_doc", "_text", "first", "last", "open", "symbols").mapInArrow(
        cut, "hash bigint, _doc bigint, _text bigint, start bigint, open boolean"
    )


def repeated_starts(
    docs: DataFrame, text: str, symbols: Symbols, window: int, gram: int, resolve: Resolve, earlier_only: bool
) -> DataFrame:
    """Ranges ``(_doc, _text, first, last)`` of window starts that are repeated; ``docs`` carries the identity."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")

    def written(rows: DataFrame, name: str) -> DataFrame:
        # Joins of written tables shuffle both sides by themselves, so a hot key can be split.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = written(_blocks(docs, text, symbols, window, gram), "blocks")

    anchors = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("_doc").alias("lo"), F.max("_doc").alias("hi"))
    anchors = written(anchors.where("lo < hi" if earlier_only else "n > 1").select("anchor", "lo"), "anchors")
    shared = blocks.join(anchors, "anchor")
    # Equal contents have equal anchors, so the content alone is the key.
    contents = shared.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_doc", "_text", "first")).alias("copy")
    )
    again = F.col("_doc") > F.col("copy._doc") if earlier_only else F.col("copies") > 1
    open_block = ~again & (F.col("_doc") > F.col("lo") if earlier_only else F.lit(True))
    shared = written(shared.join(written(contents, "contents"), "content").select(
        *blocks.columns, again.alias("again"), open_block.alias("open"),
        (F.struct("_doc", "_text", "first") == F.col("copy")).alias("sample"),
    ), "shared")

    compared = shared.where("open OR sample")
    unsure = compared.groupBy("anchor").agg(F.count_if("open").alias("n_open"), F.count(F.lit(1)).alias("n"))
    unsure = unsure.where("n_open > 0").select("anchor", (F.col("n") > FREQUENT_BLOCKS).alias("frequent"))
    compared = compared.join(written(unsure, "unsure"), "anchor").select(
        "_doc", "_text", F.struct("anchor", "first", "last", "at", "open", "frequent").alias("block")
    )
    wanted = compared.groupBy("_doc", "_text").agg(F.collect_set("block").alias("blocks"))
    texts = docs.select("_doc", "_text", whole_text(text).alias("text")).join(wanted, ["_doc", "_text"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, name, value, found in zip(*(batch.column(i) for i in range(4)), strict=True):
                own = symbols(value.as_py())
                rows += [
                    (b["anchor"], doc.as_py(), name.as_py(), b["first"], b["last"], b["at"], b["open"], b["frequent"],
                     own[b["first"] : b["last"] + window].tobytes())
                    for b in found.as_py()
                ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields
                )

    whole = ["anchor", "_doc", "_text", "first", "last", "at"]
    fields = pa.schema([*((n, pa.int64()) for n in whole), ("open", pa.bool_()), ("frequent", pa.bool_()), ("symbols", pa.binary())])
    schema = ", ".join(f"{n} bigint" for n in whole) + ", open boolean, frequent boolean, symbols binary"
    fetched = written(texts.mapInArrow(fetch, schema), "edges")
    edges = fetched.where("NOT frequent").drop("frequent")
    shards = max(1, edges.count() // SHARD_BLOCKS)
    kind = symbols("").dtype

    def compare(table: pa.Table) -> pa.Table:
        column = {n: table.column(n).to_numpy() for n in (*whole, "open")}
        joined = np.frombuffer(b"".join(table.column("symbols").to_pylist()), kind)
        starts = column["last"] - column["first"] + 1
        found = resolve(joined, starts + window - 1, column["at"] - column["first"], column["_doc"], starts)
        rows = []
        for i in np.flatnonzero(column["open"]).tolist():
            if len(own := found[i]):
                ends = np.flatnonzero(np.diff(own) > 1)
                for lo, hi in zip(own[np.r_[0, ends + 1]].tolist(), own[np.r_[ends, len(own) - 1]].tolist(), strict=True):
                    rows.append((column["_doc"][i], column["_text"][i], column["first"][i] + lo, column["first"][i] + hi))
        values = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.table(dict(zip(["_doc", "_text", "first", "last"], map(pa.array, values), strict=True)))

    resolved = edges.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        compare, "_doc bigint, _text bigint, first bigint, last bigint"
    )
    windows = written(_windows(fetched.where("frequent"), kind, window), "windows")
    counts = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("_doc").alias("lo"), F.max("_doc").alias("hi"))
    counts = written(counts.where("lo < hi" if earlier_only else "n > 1").select("hash", "lo"), "counts")
    counted = windows.where("open").join(counts, "hash").where(F.col("_doc") > F.col("lo") if earlier_only else F.lit(True))
    counted = counted.select("_doc", "_text", F.col("start").alias("first"), F.col("start").alias("last"))
    return shared.where("again").select("_doc", "_text", "first", "last").union(resolved).union(counted)


def with_ranges(docs: DataFrame, starts: DataFrame) -> DataFrame:
    """Add ``_ranges``, the repeated starts of every document in order (null where it has none)."""
    ranges = starts.groupBy("_doc", "_text").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_ranges"))
    return docs.join(ranges, ["_doc", "_text"], "left")


def covered_spans(ranges: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal spans of symbols inside repeated windows, ends exclusive."""
    spans: list[tuple[int, int]] = []
    for r in ranges or ():
        first, end = r["first"], r["last"] + window
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def window_hashes(grams: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hashes of windows of any length from two overlapping grams of a power of two."""
    width = 1 << (length.bit_length() - 1)
    own = grams(width)
    return own if width == length else own[: width - length] * np.uint64(3) ^ own[length - width :]


def starts_of(lengths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in the joined symbols, number of the block) of the first ``counts`` positions of each block."""
    block = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.cumsum(lengths) - lengths)[block] + within, block
