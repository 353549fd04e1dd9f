"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(left: DataFrame, right: DataFrame, n_left: str = "n_left", n_right: str = "n_right") -> DataFrame:
    """Distinct rows that the two tables hold a different number of times, with both numbers.

    Both have the same columns. Null equals null only. One aggregate over both tables, combined before
    the shuffle, so a row repeated many times is no hot key.
    """
    count = lambda df, l, r: df.select("*", F.lit(l).alias(n_left), F.lit(r).alias(n_right))
    both = count(left, 1, 0).unionByName(count(right, 0, 1))
    return both.groupBy(*left.columns).agg(F.sum(n_left).alias(n_left), F.sum(n_right).alias(n_right)).where(
        F.col(n_left) != F.col(n_right))
