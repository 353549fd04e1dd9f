"""Streams that merge into a table instead of only adding to it: each message
once, or the newest record of every key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.streaming.append import checkpoint_run_id, overwrite_load, run_to_completion
from tidewater.workspace import new_run_dir, remove_run_dir


def append_each_once(df: DataFrame, table: str, checkpoint: str, key: str) -> None:
    """Append a stream's rows whose ``key`` the table does not hold yet.

    Rows with equal keys are copies of one message, and one of them is stored,
    however far apart they arrive; a second load with a new checkpoint adds
    nothing. A null key counts as a value. ``table`` ends in a ``load_id STRING``
    partition column: a retried micro-batch replaces its own partition and is
    compared with the others only. Of the table, only the key is read, in the
    range of the micro-batch's keys, so Parquet statistics skip older files of a
    rising key. Loads into one table must run one after another.
    """
    run_id = checkpoint_run_id(df.sparkSession, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, load_id = batch.sparkSession, f"{run_id}-{batch_id}"
        low, high = batch.agg(F.min(key), F.max(key)).first()
        spark.catalog.refreshTable(table)
        known = F.col(key).isNull() if low is None else F.col(key).isNull() | F.col(key).between(low, high)
        stored = spark.table(table).where((F.col("load_id") != load_id) & known).select(F.col(key).alias("_stored"))
        new = batch.dropDuplicates([key]).join(stored, F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
        overwrite_load(new, table, load_id)

    run_to_completion(df.writeStream.foreachBatch(write_batch), checkpoint)
    df.sparkSession.catalog.refreshTable(table)


#: Parts of a keyed table; a micro-batch rewrites those that hold its keys.
KEY_PARTS = 64


class NewestRows:
    """A table that keeps the row with the largest ``version`` of every ``key``.

    ``table`` ends in a ``part INT`` partition column, which holds a hash of the key
    modulo ``parts``; the number must stay the same for one table. A null key is a key
    of its own; rows with equal key and version are copies.
    """

    def __init__(self, table: str, key: str, version: str, parts: int = KEY_PARTS):
        self.table, self.key, self.version, self.parts = table, key, version, parts
        self._made: dict[str, set[int]] = {}

    def merge(self, batch: DataFrame, record: Callable[[DataFrame], None] | None = None) -> None:
        """Bring the table up to date with a batch of rows.

        Only rows newer than the stored ones count, and only the parts that these belong
        to are merged. They are written to a new folder before the catalog points the
        parts there, so a reader sees each part before or after the merge, and a failed
        merge can be repeated at any point. Folders of which this object replaced all
        parts are removed once a later merge is done.

        ``record`` gets the newer rows before the table changes, with the struct ``old``
        of what they replace, null for a new key. A merge repeated after a failure may
        pass it fewer rows, as some parts are up to date by then.
        """
        spark, table, key, version = batch.sparkSession, self.table, self.key, self.version
        spark.catalog.refreshTable(table)
        stored = spark.table(table)
        rest = [c for c in stored.columns if c not in (key, version, "part")]
        newest = lambda rows: rows.groupBy("part", key).agg(F.max(F.struct(version, *rest)).alias("_row"))
        part = F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")
        new = newest(batch.withColumn("part", part)).select("part", key, "_row.*").persist()
        try:
            touched = [r.part for r in new.select("part").distinct().collect()]  # at most ``parts`` numbers
            replaced = F.struct(version, *(rest if record else []))
            known = stored.where(F.col("part").isin(touched)).select(F.struct(key).alias("_key"), replaced.alias("old"))
            newer = new.withColumn("_key", F.struct(key)).join(known, "_key", "left").where(
                F.col("old").isNull() | (F.col(version) > F.col(f"old.{version}"))).drop("_key")
            touched = [r.part for r in newer.select("part").distinct().collect()]
            if not touched:
                return
            if record:
                record(newer.drop("part"))
            rows = stored.where(F.col("part").isin(touched)).unionByName(new.where(F.col("part").isin(touched)))
            folder = new_run_dir(spark, "parts")
            merged = newest(rows).select(key, "_row.*", "part").select(stored.columns)
            merged.repartition("part").write.partitionBy("part").parquet(folder)
        finally:
            new.unpersist()
        listed = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        place = {f"part={number}": f"PARTITION (part = {number})" for number in touched}
        added = " ".join(f"{spec} LOCATION '{folder}/{name}'" for name, spec in place.items() if name not in listed)
        if added:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
        for name in place.keys() & listed:
            spark.sql(f"ALTER TABLE {table} {place[name]} SET LOCATION '{folder}/{name}'")
        spark.catalog.refreshTable(table)
        unused = [path for path, own in self._made.items() if not own]
        for own in self._made.values():
            own.difference_update(touched)
        self._made[folder] = set(touched)
        for path in unused:
            remove_run_dir(spark, path)
            del self._made[path]


def upsert_latest(df: DataFrame, table: str, checkpoint: str, key: str, version: str, parts: int = KEY_PARTS) -> None:
    """Keep the newest row of every key of a stream in a table, as :class:`NewestRows` describes.

    A replayed micro-batch changes nothing more.
    """
    newest = NewestRows(table, key, version, parts)
    run_to_completion(df.writeStream.foreachBatch(lambda batch, _: newest.merge(batch)), checkpoint)
    df.sparkSession.catalog.refreshTable(table)
