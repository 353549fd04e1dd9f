"""Batch jobs over the record feed: reading, reshaping, views, keyed counts
and sums, and running totals. Every feed row counts, redeliveries included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import records as R
from tidewater.operators import sketches
from tidewater.operators.keyed import count_per, key_by as key_by_op, keyed_sum as keyed_sum_op
from tidewater.operators.keyed import running_total, truncated_mod
from tidewater.plans.inputs import table_file
from tidewater.sources.tables import read_record_feed
from tidewater.workspace import unique_name


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_record_feed(spark, table_file(folder, "record_feed"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The feed mapped to named records (id, data)."""
    return R.map_record(feed(spark, folder), "id", "data")


def source_records(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as a bounded source with its declared schema, every row kept."""
    return feed(spark, folder)


def map_record(spark: SparkSession, folder: str) -> DataFrame:
    """Positional pairs (first field id, second data) mapped one-to-one to named records."""
    pairs = feed(spark, folder).select(F.col("id").alias("_1"), F.col("data").alias("_2"))
    return R.map_record(pairs, "_1", "_2")


def project_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """id and data picked by name out of all feed columns in a shuffled order."""
    wide = feed(spark, folder).select("received_at", "data", "shard", "sent_at", "id", "seq")
    return R.project_by_name(wide, ["id", "data"])


def project_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Two unrelated column names replaced by id and data, left to right."""
    pairs = feed(spark, folder).select(F.col("id").alias("f0"), F.col("data").alias("payload_text"))
    return R.project_by_position(pairs, ["id", "data"])


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user record function applied to Arrow batches; it builds the named record."""
    pairs = feed(spark, folder).select("id", "data")
    return R.map_records(pairs, R.named_record, schemas.RECORD)


def view_select_star(spark: SparkSession, folder: str) -> DataFrame:
    """The records under a fresh session view name, selected with SQL."""
    return R.register_view(records(spark, folder), unique_name("records"))


def key_by(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key for the key expression id modulo 10 (sign of id kept)."""
    return key_by_op(records(spark, folder), truncated_mod(F.col("id"), 10), "k")


def keyed_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total payload length (code points) per id."""
    return keyed_sum_op(records(spark, folder), "id", F.length("data"), "total")


def records_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return count_per(records(spark, folder), "id")


def records_per_data(spark: SparkSession, folder: str) -> DataFrame:
    return count_per(records(spark, folder), "data")


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Payload length per id accumulated in arrival (seq) order, one row per feed row."""
    df = feed(spark, folder).select("seq", "id", "data")
    return running_total(df, key="id", order=["seq"], value=F.length("data"), name="total").select(
        "seq", "id", "total"
    )


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-null ids (HyperLogLog++)."""
    return feed(spark, folder).agg(
        F.approx_count_distinct("id", sketches.DISTINCT_RSD).cast("double").alias("est_ids")
    )


# A delivery counts as late when it arrives more than this long after it was sent.
LATE_AFTER_US = 60_000_000


def feed_lateness_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """How late the feed arrives, per shard: the input for sizing a watermark.

    Per shard: rows, rows that arrived more than a minute after they were
    sent, rows stamped after their arrival (the producer clock ahead), and
    the largest delay in microseconds. Timestamps carry no time zone, so the
    delay is their plain difference. Every delivery counts, copies included.
    """
    # Subtracting the columns never converts them, so the session's time zone plays no part.
    seconds = (F.col("received_at") - F.col("sent_at")).cast("interval second").cast("decimal(18,6)")
    delay = (seconds * 1_000_000).cast("bigint")
    return (
        feed(spark, folder)
        .select("shard", delay.alias("_d"))
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_d") > LATE_AFTER_US, True)).alias("n_late"),
            F.count(F.when(F.col("_d") < 0, True)).alias("n_ahead"),
            F.max("_d").alias("max_delay_us"),
        )
    )
