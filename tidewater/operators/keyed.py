"""Keyed aggregates: group by a key expression, final sums and counts, and
running totals that stay correct when one key holds a large share of rows.

Null keys form one group everywhere, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key are cut into segments of this many consecutive order values
# (for example 4096 sequence numbers), and segments into blocks, so neither a
# hot key's rows nor its segments ever meet in one task. Results do not depend
# on either number.
SEGMENT_WIDTH = 4096
BLOCK_SEGMENTS = 1024
BEFORE_ALL = -(1 << 63)


def key_by(df: DataFrame, key: Column, name: str = "k") -> DataFrame:
    """Count rows per value of a key expression."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("cnt"))


def truncated_mod(c: Column, m: int) -> Column:
    """Remainder that takes the sign of the dividend (-1 mod 10 is -1)."""
    # Spark's % follows the dividend's sign; pmod would not.
    return c % F.lit(m)


def keyed_sum(df: DataFrame, key: str, value: Column, name: str = "total") -> DataFrame:
    """Final sum of a value per key; null values are skipped, all-null gives null."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def count_per(df: DataFrame, key: str) -> DataFrame:
    """Number of rows per key value, duplicates counted every time."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def running_total(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column | None = None,
    name: str = "total",
    segment_by: str | None = None,
    segment_width: int = SEGMENT_WIDTH,
    start: DataFrame | None = None,
) -> DataFrame:
    """Running sum of ``value`` per key in the given order (a count when value is None).

    Every input row gets the key's total up to and including itself. Ties in
    the order are broken arbitrarily, each row still adding once (a ROWS frame,
    not RANGE); rows without an order value come first. ``start`` optionally
    gives totals carried in from earlier input, as rows (key, ``_start``); keys
    absent from it start at 0.

    Skew: a plain window sends all rows of a key to one task. Here rows are
    cut into segments of ``segment_width`` consecutive values of ``segment_by``
    (default: the first order column, an integer). The segments' sums, and the
    sums of blocks of segments, give every segment its starting offset, and the
    per-row window runs within (key, segment) only. A stray order value far from
    the others adds one segment and changes nothing else. The rows themselves
    are shuffled once: the join with the offsets and the window share one
    partitioning, by a key column in which null equals null.
    """
    seg_col = segment_by or order[0]
    weight = F.lit(1).cast("bigint") if value is None else F.coalesce(value.cast("bigint"), F.lit(0))
    segment = F.coalesce(F.floor(F.col(seg_col) / segment_width).cast("bigint"), F.lit(BEFORE_ALL))
    null_safe = F.struct(F.col(key).alias("key")).alias("_key")
    base = df.select("*", null_safe, segment.alias("_seg"), weight.alias("_w"))

    def before(partition: list[str], by: str, summed: str) -> Column:
        earlier = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(summed).over(earlier), F.lit(0))

    segments = base.groupBy("_key", "_seg").agg(F.sum("_w").alias("_sum")).withColumn(
        "_block", F.floor(F.col("_seg") / BLOCK_SEGMENTS).cast("bigint")
    )
    blocks = segments.groupBy("_key", "_block").agg(F.sum("_sum").alias("_block_sum")).select(
        "_key", "_block", before(["_key"], "_block", "_block_sum").alias("_before_block")
    )
    offset = F.col("_before_block") + F.col("_before_segment")
    offsets = segments.withColumn("_before_segment", before(["_key", "_block"], "_seg", "_sum")).join(
        blocks, ["_key", "_block"]
    )
    if start is not None:
        # Only the small per-(key, segment) table meets the carried totals.
        offsets = offsets.join(start.select(null_safe, "_start"), "_key", "left")
        offset = offset + F.coalesce(F.col("_start"), F.lit(0))
    # Every row has an offset. As a left join it can broadcast the offsets but never the rows, so
    # rows end up partitioned by segment and not by however the offsets were.
    joined = base.join(offsets.select("_key", "_seg", offset.alias("_offset")), ["_key", "_seg"], "left")
    within = Window.partitionBy("_key", "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_offset") + F.sum("_w").over(within)
    return joined.withColumn(name, total).drop("_key", "_seg", "_w", "_offset")
