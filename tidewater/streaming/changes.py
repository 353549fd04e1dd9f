"""What loads change in a table of newest rows, stored for those who follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import tokens
from tidewater.sinks.writers import overwrite_partition
from tidewater.streaming.append import run_to_completion
from tidewater.streaming.merge import NewestRows


def loads_of(spark: SparkSession, table: str) -> set[str]:
    """The ``load_id`` partitions that a table lists."""
    return {r.partition.removeprefix("load_id=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _store_once(rows: DataFrame, table: str, load_id: str) -> None:
    """Store a load's rows unless an earlier attempt did, which then saw all of them."""
    if load_id not in loads_of(rows.sparkSession, table):
        overwrite_partition(rows, table, {"load_id": load_id})


def merge_with_changes(rows: DataFrame, newest: NewestRows, changes: str, load_id: str, value: str) -> None:
    """Merge a load into a table of newest rows and store what it changes.

    ``changes`` has the columns key, ``change``, ``old_<value>``, ``new_<value>`` and
    ``load_id``, the last as partition column. New keys are an 'insert'; others an
    'update' if their ``value`` differs, null being equal to null only. Changes are stored before the
    table is touched, so a load repeated after a failure keeps all of them.
    """
    added, old = F.col("old").isNull(), F.col(f"old.{value}")

    def record(newer: DataFrame) -> None:
        changed = newer.where(added | ~F.col(value).eqNullSafe(old))
        _store_once(changed.select(newest.key, F.when(added, "insert").otherwise("update"), old, value), changes, load_id)

    newest.merge(rows, record)


def count_newest_words(df: DataFrame, newest: NewestRows, text: str, added: str, counts: str, checkpoint: str) -> None:
    """Keep word counts over the newest ``text`` of every key of a stream.

    Each micro-batch stores in ``added (word, n, load_id)`` how often its newer rows hold a
    word more than the rows they replace, then adds that to ``counts (word, batch, cnt,
    part)``. Only words that changed are looked up and only their parts rewritten. Both
    tables and ``newest`` belong to this checkpoint. A replayed micro-batch finds its
    additions stored, and counts that carry its number stay as they are. Words
    that no newest text holds any longer have a count of 0.
    """
    totals = NewestRows(counts, "word", "batch")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, load_id = batch.sparkSession, str(batch_id)

        def record(newer: DataFrame) -> None:
            sides = F.explode(F.array(
                F.struct(F.lit(1).alias("n"), F.col(text).alias("text")), F.struct(F.lit(-1).alias("n"), F.col(f"old.{text}").alias("text"))))
            words = newer.select(sides.alias("s")).select("s.n", F.explode(tokens("s.text")).alias("word"))
            _store_once(words.groupBy("word").agg(F.sum("n").alias("n")).where("n <> 0"), added, load_id)

        newest.merge(batch, record)
        spark.catalog.refreshTable(added)
        spark.catalog.refreshTable(counts)
        new = spark.table(added).where(F.col("load_id") == load_id).select("word", "n")
        before = spark.table(counts).select("word", "cnt")
        totals.merge(new.join(before, "word", "left").select(
            "word", F.lit(batch_id).cast("bigint").alias("batch"), (F.coalesce("cnt", F.lit(0)) + F.col("n")).alias("cnt")))

    run_to_completion(df.writeStream.foreachBatch(write_batch), checkpoint)
    df.sparkSession.catalog.refreshTable(counts)
