"""Approximate counting with bounded summaries.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Per-item counts use a count-min sketch built as an ordinary aggregate: every
  item is hashed into one bucket of each of ``depth`` rows, and the sketch is
  the count per (row, bucket). Its size is ``depth * width`` cells whatever
  the input size, so it is safe to broadcast. An item's estimate is the
  minimum over its cells: never below the true count, and above it by at most
  ``eps * N`` with probability ``1 - delta`` (Cormode and Muthukrishnan, 2005).
* Heavy hitters come from Spark's mergeable frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error for distinct counts; 5% is five standard errors.
DISTINCT_RSD = 0.01

DEFAULT_EPS = 0.001
DEFAULT_DELTA = 0.01


def sketch_shape(eps: float = DEFAULT_EPS, delta: float = DEFAULT_DELTA) -> tuple[int, int]:
    """(depth, width) of a count-min sketch for error ``eps * N`` with probability 1 - delta."""
    return int(math.ceil(math.log(1.0 / delta))), int(math.ceil(math.e / eps))


def item_counts(items: DataFrame, key: str) -> DataFrame:
    """One row per distinct item with its occurrences ``n``, summed before the shuffle."""
    return items.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _cells(counts: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """One row per (item, sketch row) with its bucket."""
    return counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("r")).withColumn(
        "b", F.pmod(F.xxhash64(F.col(key), F.col("r")), F.lit(width))
    )


def count_min_sketch(counts: DataFrame, key: str, eps: float = DEFAULT_EPS,
                     delta: float = DEFAULT_DELTA) -> DataFrame:
    """The sketch as a small table (r, b, c), built from item counts."""
    return _cells(counts, key, *sketch_shape(eps, delta)).groupBy("r", "b").agg(F.sum("n").alias("c"))


def count_min_estimates(items: DataFrame, key: str, name: str = "est", eps: float = DEFAULT_EPS,
                        delta: float = DEFAULT_DELTA) -> DataFrame:
    """Estimated count of every distinct item, read from the sketch."""
    counts = item_counts(items, key)
    sketch = count_min_sketch(counts, key, eps, delta)
    return (
        _cells(counts, key, *sketch_shape(eps, delta))
        .join(F.broadcast(sketch), ["r", "b"])
        .groupBy(key)
        .agg(F.min("c").cast("bigint").alias(name))
    )


def heavy_hitters(items: DataFrame, key: str, name: str = "est", share: float = 0.01,
                  eps: float = DEFAULT_EPS) -> DataFrame:
    """Items whose estimated count exceeds ``share`` of all occurrences, with these estimates.

    Every task sums its items up in a frequent-items summary of a fixed size, and
    only summaries are shuffled and merged, however many different items there
    are. An estimate is never below the true count and at most ``eps * N`` above,
    so every item above the share is reported. Nulls are not counted.
    """
    # The summary errs by at most 3.5 / size. Fewer than 1 / share items can be above the share.
    tracked, most = math.ceil(3.5 / eps), math.ceil(2 / share)
    summary = items.agg(
        F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(tracked)).alias("top"), F.count(key).alias("n")
    )
    return summary.select("n", F.inline("top")).where(F.col("count") > F.lit(share) * F.col("n")).select(
        F.col("item").alias(key), F.col("count").alias(name)
    )
