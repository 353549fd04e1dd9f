"""Batch writers: positional appends and text output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.text import print_line
from tidewater.sinks.tables import check_columns, quote

#: Leaves out the empty file that marks a finished write: a further file for every micro-batch.
NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def append(df: DataFrame, table: str, check: bool = True) -> None:
    """INSERT INTO table, columns matched by position. Awaited; errors reach the caller.

    With ``check`` the column types must equal the destination's, so nothing is
    written when a load would mis-type a column.
    """
    if check:
        check_columns(df.sparkSession, table, df)
    df.write.insertInto(table)
    df.sparkSession.catalog.refreshTable(table)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one write; ``insertInto`` ignores writer options."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def insert_batch(df: DataFrame, table: str) -> None:
    """Append a micro-batch by position, unchecked and without a success marker, which readers of a table never use."""
    with _settings(df.sparkSession, NO_MARKER):
        df.write.insertInto(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of a partitioned table that ``df`` writes to.

    Positional, like :func:`append`.
    """
    with _settings(df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic", **NO_MARKER}):
        df.write.insertInto(table, overwrite=True)


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(v))


def overwrite_partition(df: DataFrame, table: str, spec: dict) -> None:
    """Replace one partition, named by ``spec``, with the rows of ``df``.

    ``df`` holds the table's other columns in order. The write runs as a
    dynamic partition overwrite in a session of its own: its files are staged
    in a folder unique to the job, so writers of other partitions of the same
    table can run at the same time. That session takes over the caller's settings,
    current catalog and database, and touches none of them. A new partition becomes visible to readers only once its files
    are committed and the catalog lists it.
    """
    spark = df.sparkSession
    view = f"load_{uuid.uuid4().hex[:12]}"
    df.createGlobalTempView(view)
    writer = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.catalog.") or spark.conf.isModifiable(key):
            writer.conf.set(key, value)
    writer.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    writer.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    writer.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    values = ", ".join(f"{_literal(v)} AS {quote(k)}" for k, v in spec.items())
    names = ", ".join(quote(k) for k in spec)
    try:
        writer.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({names}) SELECT *, {values} FROM global_temp.`{view}`")
    finally:
        spark.catalog.dropGlobalTempView(view)
    spark.catalog.refreshTable(table)


def write_lines(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one string column as UTF-8 text files, one line per row."""
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(folder)


def print_counts(df: DataFrame, folder: str, word: str = "word", cnt: str = "cnt") -> None:
    """Write counts as text lines '(word,n)' to a folder, in parallel."""
    write_lines(df.select(print_line(word, cnt).alias("value")), folder)
