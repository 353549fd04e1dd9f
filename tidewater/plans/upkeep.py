"""Jobs that look after loaded tables: erase records, add columns, check loads
before readers see them, find missing records, and tell what a load changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import records as R
from tidewater.operators.compare import count_differences
from tidewater.plans.inputs import table_file
from tidewater.plans.loads import new_record_table
from tidewater.plans.records import records as feed_records
from tidewater.sinks.erasure import erase_keys
from tidewater.sinks.publishing import publish_checked
from tidewater.sinks.tables import add_columns
from tidewater.sources.tables import read_record_feed, read_record_feed_stream
from tidewater.streaming.append import stream_append, stream_append_replay_safe
from tidewater.streaming.changes import count_newest_words, merge_with_changes
from tidewater.streaming.merge import NewestRows
from tidewater.workspace import new_run_dir

LATEST_COLUMNS = "id BIGINT, seq BIGINT, data STRING, part INT"


def erase_records(spark: SparkSession, folder: str, ids: Sequence[int] = range(1, 10)) -> DataFrame:
    """Stream the feed into a table, then erase the records of some ids from it and its files.

    The stream's restart afterwards brings nothing back.
    """
    name, checkpoint = new_record_table(spark, "erased", "id BIGINT, data STRING, load_id STRING"), new_run_dir(spark, "checkpoint")

    def load() -> None:
        feed = read_record_feed_stream(spark, table_file(folder, "record_feed"))
        stream_append_replay_safe(R.map_record(feed, "id", "data"), name, checkpoint)

    load()
    erase_keys(spark, name, "id", ids)
    load()
    return spark.table(name).drop("load_id")


def append_with_added_column(spark: SparkSession, landing_dir: str, arrive: Sequence[Callable[[], None]]) -> DataFrame:
    """Stream records into a table, add the column ``shard``, and go on with records that have it.

    ``arrive`` lands the feed files before and after the change. Rows stored before it keep a null shard.
    """
    name, checkpoint = new_record_table(spark, "widened"), new_run_dir(spark, "checkpoint")

    def load(*columns: str) -> None:
        stream_append(read_record_feed_stream(spark, landing_dir).select(*columns), name, checkpoint)

    earlier, later = arrive
    earlier()
    load("id", "data")
    add_columns(spark, name, {"shard": "INT"})
    later()
    for _ in range(2):
        load("id", "data", "shard")
    return spark.table(name)


def publish_checked_loads(spark: SparkSession, folder: str, max_null_share: Decimal = Decimal("0.01")) -> DataFrame:
    """Load the feed by hour of arrival; hours with too many null payloads are kept apart.

    A second run publishes nothing twice.
    """
    columns = "load_hour TIMESTAMP_NTZ, id BIGINT, data STRING, load_id STRING"
    table, rejected = new_record_table(spark, "published", columns), new_record_table(spark, "rejected", columns)
    # As text, the hour does not depend on the session's time zone.
    hour = F.substring(F.col("received_at").cast("string"), 1, 13)
    rows = read_record_feed(spark, table_file(folder, "record_feed")).select(
        F.concat(hour, F.lit(":00:00")).cast("timestamp_ntz").alias("load_hour"), "id", "data",
        F.translate(hour, " ", "T").alias("load_id"))
    passes = F.count_if(F.col("data").isNull()) <= F.count(F.lit(1)) * F.lit(max_null_share)
    for _ in range(2):
        publish_checked(rows, table, rejected, passes)
    return spark.table(table).drop("load_id")


def reconcile_load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Records that a loaded table lacks or holds too often, compared with the feed."""
    return count_differences(feed_records(spark, folder), spark.table(table).select("id", "data"), "n_feed", "n_table")


def table_changes_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed day by day into a table of newest records; returns what each day changed."""
    newest = NewestRows(new_record_table(spark, "latest", LATEST_COLUMNS), "id", "seq")
    changes = new_record_table(spark, "changes", "id BIGINT, change STRING, old_data STRING, new_data STRING, load_id STRING")
    feed = read_record_feed(spark, table_file(folder, "record_feed"))
    day = F.col("received_at").cast("date")
    for (load_day,) in feed.select(day).distinct().sort(day).collect():
        start = F.lit(load_day).cast("timestamp_ntz")
        rows = feed.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
        merge_with_changes(rows.select("id", "seq", "data"), newest, changes, load_day.isoformat(), "data")
    spark.catalog.refreshTable(changes)
    return spark.table(changes).select(F.col("load_id").cast("date").alias("load_day"), "id", "change", "old_data", "new_data")


def stream_word_count_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the newest payload of every id, updated after every micro-batch of the feed."""
    return newest_word_count(spark, table_file(folder, "record_feed"))


def newest_word_count(spark: SparkSession, feed: str, files: int | None = None) -> DataFrame:
    """As above over any feed file or folder, with at most ``files`` files per micro-batch."""
    newest = NewestRows(new_record_table(spark, "latest", LATEST_COLUMNS), "id", "seq")
    added = new_record_table(spark, "added_words", "word STRING, n BIGINT, load_id STRING")
    counts, checkpoint = new_record_table(spark, "newest_words", "word STRING, batch BIGINT, cnt BIGINT, part INT"), new_run_dir(spark, "checkpoint")
    for _ in range(2):
        rows = read_record_feed_stream(spark, feed, files).select("id", "seq", "data")
        count_newest_words(rows, newest, "data", added, counts, checkpoint)
    return spark.table(counts).where("cnt > 0").select("word", "cnt")
