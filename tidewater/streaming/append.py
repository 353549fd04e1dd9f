"""Checkpointed stream appends into catalog tables.

Spark's file sink keeps its own commit log inside the table folder, so a
second stream, or a batch insert, into the same folder is silently ignored by
readers of that log. Appends therefore go through ``foreachBatch`` and a
catalog ``INSERT``: the checkpoint decides which input is new, the catalog
table decides what is visible, and batch and stream loads mix freely.

Two modes:

* ``at_least_once`` (default): ``insertInto``. A batch that fails after
  writing and is retried may leave its partial output behind.
* ``replay_safe``: the table carries a partition column holding a load id
  (``<run>-<batch>``); every attempt overwrites its own partition, so a retry
  replaces partial output. The run id is stored beside the checkpoint, so it
  stays the same across restarts of one checkpoint and differs between
  checkpoints.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.tables import check_columns
from tidewater.sinks.writers import insert_batch, overwrite_partitions


#: State partitions of streams whose micro-batches hold a single landed file. Each one costs
#: a task and a file per micro-batch, which takes longer than counting the file.
SMALL_BATCH_PARTITIONS = 4

# Spark's default manager starts external processes for every checkpoint file on a local or mounted
# disk, where this one renames files itself; both write the same checkpoints. The file system of such a disk keeps a
# checksum of every file, so Spark's own one, a further file each time, is left out.
_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
}

_starting = threading.Lock()


def _start(writer, settings: dict[str, str]):
    """Start a stream under session settings, which it keeps; the caller's session gets its own ones back.

    A stream opens the logs of its sources in the caller's session after ``start`` has returned, so the
    settings stay until it says that it has.
    """
    conf = SparkSession.active().conf
    with _starting:
        previous = {key: conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                conf.set(key, value)
            query = writer.start()
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(0.005)
            return query
        finally:
            for key, value in previous.items():
                conf.unset(key) if value is None else conf.set(key, value)


def run_to_completion(writer, checkpoint: str, name: str | None = None, state_partitions: int | None = None):
    """Start a stream that processes the input present now, then stops; await it.

    ``state_partitions`` holds for a new checkpoint; an existing one keeps its own number.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    settings = dict(_LOCAL_CHECKPOINTS) if checkpoint.startswith(("file:", "/")) else {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    q = _start(w, settings)
    q.awaitTermination()
    return q


def stream_append(
    df: DataFrame,
    table: str,
    checkpoint: str,
    check: bool = True,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Append a streaming DataFrame to a table until its present input is consumed.

    Columns are matched by position. A restart on the same checkpoint adds only
    input that arrived since; a new checkpoint loads everything again.
    """
    spark = df.sparkSession
    if check:
        check_columns(spark, table, df)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.insertInto(table)

    run_to_completion(df.writeStream.foreachBatch(write_batch), checkpoint)
    spark.catalog.refreshTable(table)


def checkpoint_run_id(spark, checkpoint: str) -> str:
    """A run id kept next to the checkpoint: stable across restarts of it,
    different for every new checkpoint."""
    marker = f"{checkpoint.rstrip('/')}-run-id"
    try:
        rows = spark.read.text(marker).collect()
        if rows:
            return rows[0][0]
    except AnalysisException:  # the marker does not exist yet
        pass
    rid = uuid.uuid4().hex[:12]
    spark.createDataFrame([(rid,)], "value string").coalesce(1).write.mode("errorifexists").text(marker)
    return spark.read.text(marker).collect()[0][0]


def overwrite_load(batch: DataFrame, table: str, load_id: str) -> None:
    """Write one micro-batch as the partition ``load_id`` of a table, replacing earlier output.

    A micro-batch belongs to its stream's own session, so the write needs no other one.
    """
    overwrite_partitions(batch.withColumn("load_id", F.lit(load_id)), table)


BatchWriter = Callable[[DataFrame, int], None]


def at_least_once_writer(table: str) -> BatchWriter:
    """Per-batch writer that appends by position; a retried batch may leave
    the partial output of its failed attempt behind."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        insert_batch(batch, table)

    return write_batch


def replay_safe_writer(table: str, run_id: str) -> BatchWriter:
    """Per-batch writer that replaces the batch's own ``load_id`` partition,
    so a retried or replayed batch lands exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_load(batch, table, f"{run_id}-{batch_id}")

    return write_batch


def run_batches(
    df: DataFrame,
    checkpoint: str,
    write_batch: BatchWriter,
    max_restarts: int = 0,
) -> int:
    """Run ``write_batch`` on every micro-batch until the present input is consumed.

    A failed micro-batch stops the query; it is restarted on the same
    checkpoint, which re-runs the failed batch over the same input, up to
    ``max_restarts`` times. Returns the number of restarts used.
    """
    restarts = 0
    while True:
        try:
            run_to_completion(df.writeStream.foreachBatch(write_batch), checkpoint)
            return restarts
        except StreamingQueryException:
            if restarts >= max_restarts:
                raise
            restarts += 1


def stream_append_replay_safe(
    df: DataFrame,
    table: str,
    checkpoint: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Append a stream so that every micro-batch lands exactly once.

    ``table`` must be partitioned by a final ``load_id STRING`` column.
    """
    spark = df.sparkSession
    write = replay_safe_writer(table, checkpoint_run_id(spark, checkpoint))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(transform(batch, batch_id) if transform else batch, batch_id)

    run_to_completion(df.writeStream.foreachBatch(write_batch), checkpoint)
    spark.catalog.refreshTable(table)
