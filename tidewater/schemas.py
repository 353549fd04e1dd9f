"""Declared schemas. Sources are always read with these; nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The record feed as delivered: one row per delivery, redeliveries included.
RECORD_FEED = StructType(
    [
        StructField("seq", LongType()),
        StructField("shard", IntegerType()),
        StructField("id", LongType()),
        StructField("data", StringType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# The named record every ingestion job produces.
RECORD = StructType([StructField("id", LongType()), StructField("data", StringType())])

# DDL of the destination table for records; the comment on id is part of the
# declaration even though ids repeat.
RECORD_TABLE_COLUMNS = "id BIGINT COMMENT 'unique id', data STRING"

# Lines of landed text files.
TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

# Lines of a log with the times they were written and landed.
TIMED_LINES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("written_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("value", StringType()),
    ]
)

# One string per line, as read from text files.
LINE = StructType([StructField("value", StringType())])

BATCH_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("checkpoint", StringType()),
        StructField("batch_no", LongType()),
        StructField("attempt", IntegerType()),
        StructField("seq_lo", LongType()),
        StructField("seq_hi", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("committed", BooleanType()),
    ]
)

TABLE_DECLS = StructType(
    [
        StructField("table_ref", StringType()),
        StructField("version", IntegerType()),
        StructField("col_pos", IntegerType()),
        StructField("col_name", StringType()),
        StructField("col_type", StringType()),
        StructField("col_comment", StringType()),
    ]
)

CATALOG_OPTIONS = StructType(
    [
        StructField("catalog_name", StringType()),
        StructField("set_order", IntegerType()),
        StructField("option_key", StringType()),
        StructField("option_value", StringType()),
    ]
)

# Word counts as stored and printed; counts are 64-bit.
WORD_COUNT = StructType([StructField("word", StringType()), StructField("cnt", LongType())])
WORD_COUNT_COLUMNS = "word STRING, cnt BIGINT"

# One micro-batch of the feed as landed for replay: the feed's columns plus
# the checkpoint the batch belongs to and its number within it.
FEED_BATCH = StructType(
    RECORD_FEED.fields
    + [StructField("checkpoint", StringType()), StructField("batch_no", LongType())]
)

# Rows of a batch load log: which batch of which checkpoint delivered a record.
BATCH_LOG_COLUMNS = "checkpoint STRING, batch_no BIGINT, seq BIGINT, id BIGINT, data STRING"
