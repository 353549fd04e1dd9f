"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is four segments of 16 bits, each indexed by value. Two codes
within distance ``4r + 3`` agree in some segment up to ``r`` bits. So the search
radius of all segments grows, every code met is verified, and a query is done
once its k-th distance is covered by that bound: nothing closer, nor any tie,
can be missing.

The index is shared by all queries. Its shards hold the codes whose segment
starts with the same bits, and a query visits only the shards that can hold
values within its current radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.workspace import new_run_dir

SEGMENTS, SEGMENT_BITS = 4, 16
SHARD_CODES = 50_000
MAX_PREFIX = 12
BATCH = 64

#: Radii after which the queries that are not covered yet are told from the others.
RADII = (2, 4, 6, 9, 16)


def sign_code(embedding: Column) -> Column:
    """64-bit code of a vector: one bit for each number above 0. Vectors of more than 64 numbers are refused."""
    bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(0)
    code = F.aggregate(F.transform(embedding, bit), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    too_long = F.raise_error(F.lit("a sign code holds vectors of at most 64 numbers"))
    return F.when(F.size(embedding) > 64, too_long.cast("bigint")).otherwise(code)


def _segments(codes: np.ndarray) -> np.ndarray:
    shifts = np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(SEGMENT_BITS)
    return ((codes[:, None] >> shifts) & np.uint64(0xFFFF)).astype(np.int64)


class SegmentIndex:
    """Codes listed by the value of one segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, segment: int):
        self.segment, parts = segment, _segments(codes)
        order = np.argsort(parts[:, segment], kind="stable")
        self.codes, self.ids, self.parts = codes[order], ids[order], parts[order]
        self.starts = np.searchsorted(self.parts[:, segment], np.arange((1 << SEGMENT_BITS) + 1))

    def _ring(self, parts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) pairs whose closest segment is this one, ``radius`` bits apart."""
        masks = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), radius)], np.int64)
        values = (parts[:, self.segment, None] ^ masks).ravel()
        first, count = self.starts[values], self.starts[values + 1] - self.starts[values]
        query = np.repeat(np.repeat(np.arange(len(parts)), len(masks)), count)
        row = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(query))
        apart = np.bitwise_count(parts[query] ^ self.parts[row])
        new = (apart.min(axis=1) == radius) & (apart.argmin(axis=1) == self.segment)
        return query[new], row[new]

    def nearest(self, codes: np.ndarray, own: np.ndarray, k: int, low: int, high: int) -> np.ndarray:
        """Rows query, id, distance: the k nearest codes met from radius ``low`` to ``high``, without a query's own id."""
        parts, counts = _segments(codes), np.zeros((len(codes), 65), np.int64)
        active, met = np.arange(len(codes)), []
        for radius in range(low, high + 1):
            query, row = self._ring(parts[active], radius)
            query = active[query]
            other = self.ids[row] != own[query]
            query, row = query[other], row[other]
            apart = np.bitwise_count(codes[query] ^ self.codes[row]).astype(np.int64)
            np.add.at(counts, (query, apart), 1)
            met.append(np.stack([query, self.ids[row], apart]))
            covered = SEGMENTS * (radius + 1) - 1
            active = active[counts[active, : covered + 1].sum(axis=1) < k]
            if not len(active):
                break
        found = np.concatenate(met, axis=1)
        found = found[:, np.lexsort((found[1], found[2], found[0]))]
        return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest codes of every query: ``query_id, rank, id, distance``.

    Both tables have ``id`` (bigint) and ``code`` (bigint, 64 bits). A query finds
    every code but those with its own id; ties are broken by the smaller id. Of
    rows repeated with one id the smallest code counts. Rows with a null id or code take no
    part. An empty table gives no rows.
    """
    spark = codes.sparkSession
    one_each = lambda df: df.select("id", "code").dropna().groupBy("id").agg(F.min("code").alias("code"))
    # More than k + 1 copies of one code cannot be among anyone's nearest.
    copy = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    folder = new_run_dir(spark, "nearest_codes")
    one_each(codes).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").write.parquet(f"{folder}/codes")
    one_each(queries).write.parquet(f"{folder}/queries")
    codes, queries = spark.read.parquet(f"{folder}/codes"), spark.read.parquet(f"{folder}/queries")

    # Shards by the first bits of a segment; where many codes share them, in slices of about SHARD_CODES.
    bits = min(MAX_PREFIX, max(0, (codes.count() // SHARD_CODES).bit_length()))
    segments = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.expr(
        f"CAST(shiftrightunsigned(code, {SEGMENT_BITS * (s + 1) - bits}) & {(1 << bits) - 1} AS INT)").alias("prefix"))
        for s in range(SEGMENTS)]))
    keyed = lambda df: df.select("id", "code", segments.alias("s")).select("id", "code", "s.*")
    slices = keyed(codes).groupBy("segment", "prefix").agg(F.ceil(F.count(F.lit(1)) / SHARD_CODES).cast("int").alias("slices"))
    slices = F.broadcast(spark.createDataFrame(slices.collect(), slices.schema))  # at most SEGMENTS * 2 ** MAX_PREFIX rows
    shard = ["segment", "prefix", "slice"]
    left = keyed(codes).join(slices, ["segment", "prefix"]).withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")).drop("slices")

    def search(low: int, high: int):
        def shard_search(own: pa.Table, asked: pa.Table) -> pa.Table:
            found = [np.zeros((3, 0), np.int64)]
            if own.num_rows and asked.num_rows:
                column = lambda t, n: t.column(n).to_numpy()
                index = SegmentIndex(column(own, "code").view(np.uint64), column(own, "id"), own.column("segment")[0].as_py())
                names, wanted = column(asked, "id"), column(asked, "code").view(np.uint64)
                for at in range(0, len(names), BATCH):
                    near = index.nearest(wanted[at : at + BATCH], names[at : at + BATCH], k, low, high)
                    found.append(np.stack([names[at + near[0]], near[1], near[2]]))
            return pa.table(dict(zip(["query_id", "id", "distance"], np.concatenate(found, axis=1), strict=True)))

        return shard_search

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    active, low, rounds = queries, 0, []
    for high in RADII:
        near = F.filter(F.sequence(F.lit(0), F.lit((1 << bits) - 1)), lambda p: F.bit_count(p.bitwiseXOR(F.col("prefix"))) <= high)
        visits = keyed(active).withColumn("prefix", F.explode(near)).join(slices, ["segment", "prefix"])
        right = visits.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
        met = left.groupBy(*shard).cogroup(right.groupBy(*shard)).applyInArrow(
            search(low, high), "query_id bigint, id bigint, distance bigint")
        rounds.append(f"{folder}/met-{high}")
        met.write.parquet(rounds[-1])
        found = spark.read.schema(met.schema).parquet(*rounds).withColumn("rank", rank).where(F.col("rank") <= k)
        done = found.where((F.col("rank") == k) & (F.col("distance") < SEGMENTS * (high + 1))).select(F.col("query_id").alias("id"))
        active, low = queries.join(done, "id", "left_anti"), high + 1
        if active.isEmpty():
            break
    return found.select("query_id", "rank", "id", "distance")
