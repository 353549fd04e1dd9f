"""Batch word-counting jobs over a table of text lines.

Each function takes a session and the folder of input tables and returns a
DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import records as R
from tidewater.operators import sketches
from tidewater.operators import text as T
from tidewater.operators.keyed import running_total
from tidewater.plans.inputs import table_file
from tidewater.sources.tables import read_record_feed, read_text_lines, spread


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines, spread over the cores for the tokenizing that follows."""
    return spread(read_text_lines(spark, table_file(folder, "text_lines")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every word over all lines (the flagship job)."""
    return T.count_words(lines(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word per landed file."""
    return T.count_words(lines(spark, folder), by=["file_name"])


def data_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over record payloads, redelivered rows counted each time."""
    feed = read_record_feed(spark, table_file(folder, "record_feed"))
    return T.count_words(feed, text="data")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's lower-cased tokens with their positions."""
    return T.tokenize(lines(spark, folder))


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user table function applied to every line; the function given is the
    tokenizer, so the result equals ``tokenize``."""
    return R.flat_map_lines(lines(spark, folder).select("line_id", "value"), R.LineTokens, R.LINE_TOKENS_SCHEMA)


def text_lower(spark: SparkSession, folder: str) -> DataFrame:
    return T.lower_lines(read_text_lines(spark, table_file(folder, "text_lines")))


def text_split(spark: SparkSession, folder: str) -> DataFrame:
    return T.split_lines(lines(spark, folder))


def filter_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return T.pieces_non_empty(lines(spark, folder))


def token_length(spark: SparkSession, folder: str) -> DataFrame:
    return T.token_lengths(lines(spark, folder))


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return T.word_pairs(lines(spark, folder))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.line_token_counts(lines(spark, folder))


def word_count_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """One updated count per token occurrence, in stream order (line, then position).

    The running count is spread over (word, line range) segments, so a word
    with a large share of all tokens is not counted in a single task.
    """
    toks = T.tokenize(lines(spark, folder))
    return running_total(toks, key="word", order=["line_id", "pos"], name="cnt").select(
        "line_id", "pos", "word", "cnt"
    )


def word_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals that must agree: lines, tokens, distinct words, sum and max count."""
    df = lines(spark, folder)
    per_line = df.select(
        F.col("value").isNotNull().cast("bigint").alias("n_lines"),
        F.coalesce(F.size(T.tokens("value")), F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    counts = T.count_words(df).select(
        F.lit(1).cast("bigint").alias("n_words"), F.col("cnt").alias("sum_cnt"), F.col("cnt").alias("max_cnt")
    )
    # Both sides are reduced in one final aggregate over their union; the
    # partial aggregates keep the single-row result cheap.
    return per_line.unionByName(counts, allowMissingColumns=True).agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum("sum_cnt"), F.lit(0)).cast("bigint").alias("sum_cnt"),
        F.coalesce(F.max("max_cnt"), F.lit(0)).cast("bigint").alias("max_cnt"),
    )


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 1% standard error)."""
    return T.words(lines(spark, folder)).agg(
        F.approx_count_distinct("word", sketches.DISTINCT_RSD).cast("double").alias("est_words")
    )


def approx_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words in every file that has tokens."""
    return (
        T.words(lines(spark, folder), keep=["file_name"])
        .groupBy("file_name")
        .agg(F.approx_count_distinct("word", sketches.DISTINCT_RSD).cast("double").alias("est_words"))
    )


def approx_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word's count estimated from a count-min sketch; never under-counts."""
    return sketches.count_min_estimates(T.words(lines(spark, folder)), "word", "est")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words above one percent of all tokens, with sketch-estimated counts."""
    return sketches.heavy_hitters(T.words(lines(spark, folder)), "word", "est", share=0.01)
