"""Row-producing text transforms: split, filter, tokenize, pair and count.

Each takes a DataFrame with a text column and returns a DataFrame; they work on
batch and streaming input alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import lower_text, split_text, token_length, tokens


def lower_lines(df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per line with its text lower-cased."""
    return df.select(*keep, lower_text(text).alias(text))


def split_lines(
    df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",), piece: str = "piece"
) -> DataFrame:
    """One row per piece of the split text, with its 0-based position."""
    return df.select(*keep, F.posexplode(split_text(text)).alias("pos", piece))


def non_empty_pieces(df: DataFrame, piece: str = "piece") -> DataFrame:
    """Keep only pieces of positive length; positions are left as they were."""
    return df.where(F.length(piece) > 0)


def tokenize(
    df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",), word: str = "word"
) -> DataFrame:
    """One row per token occurrence: the kept columns, ``pos`` and the word."""
    return df.select(*keep, F.posexplode(tokens(text)).alias("pos", word))


def words(df: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Token occurrences without positions (the cheapest form for counting)."""
    return df.select(*keep, F.explode(tokens(text)).alias("word"))


def word_pairs(df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every token occurrence paired with the constant weight 1."""
    return tokenize(df, text, keep).withColumn("n", F.lit(1))


def token_lengths(df: DataFrame, text: str = "value") -> DataFrame:
    """One row per distinct token with its length."""
    return words(df, text).distinct().select("word", token_length("word").cast("int").alias("n"))


def line_token_counts(df: DataFrame, text: str = "value", key: str = "line_id") -> DataFrame:
    """Number of tokens of every line; null or separator-only lines give 0."""
    return df.select(key, F.coalesce(F.size(tokens(text)), F.lit(0)).cast("bigint").alias("n_tokens"))


def count_words(df: DataFrame, text: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Final count of every word (optionally per group), 64-bit.

    The aggregate is partial on the map side, so a very frequent word never
    sends more than one row per task and word through the shuffle.
    """
    return words(df, text, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def pieces_non_empty(df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Split pieces with the empty ones removed, positions from the split kept."""
    return non_empty_pieces(split_lines(df, text, keep))


__all__ = [
    "count_words",
    "line_token_counts",
    "lower_lines",
    "non_empty_pieces",
    "pieces_non_empty",
    "split_lines",
    "token_lengths",
    "tokenize",
    "word_pairs",
    "words",
]
