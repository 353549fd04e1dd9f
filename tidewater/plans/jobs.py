"""The three end-to-end jobs, with every location and name a parameter.

* :func:`ingest_mapped_job` streams the record feed, mapped to named
  records, through a session view into ``catalog.database.table``, created
  on demand in a catalog registered from properties.
* :func:`ingest_positional_job` streams two-field records, named by
  position, into a table of a path warehouse (``<root>/<database>/<table>``).
* :func:`word_count_job` counts the words of text files and writes the
  counts as ``(word,n)`` lines: final counts by a batch job, or every
  micro-batch's changed counts by a checkpointed stream.

Restarting a stream job on the same checkpoint adds only input that landed
since; a new checkpoint loads everything again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import records as R
from tidewater.operators import text as T
from tidewater.sinks import tables as TB
from tidewater.sinks.writers import print_counts
from tidewater.sources.tables import read_lines, read_lines_stream, read_record_feed_stream
from tidewater.streaming import counts as C
from tidewater.streaming.append import stream_append
from tidewater.workspace import unique_name


def _append_through_view(spark: SparkSession, df, table: str, checkpoint: str) -> None:
    """Expose a stream as a session view and append ``SELECT *`` of it to a table."""
    view = unique_name("records")
    df.createTempView(view)
    try:
        stream_append(spark.sql(f"SELECT * FROM `{view}`"), table, checkpoint)
    finally:
        spark.catalog.dropTempView(view)


def ingest_mapped_job(
    spark: SparkSession,
    feed_path: str,
    catalog: str,
    database: str,
    table: str,
    checkpoint: str,
    options: Mapping[str, str] | None = None,
    plugin_class: str | None = None,
    provider: str | None = TB.DEFAULT_PROVIDER,
    database_location: str | None = None,
) -> str:
    """Stream the feed as (id, data) records into ``catalog.database.table``.

    The catalog is registered from ``plugin_class`` and ``options`` (passed
    through uninterpreted) and made current for the load; the session's catalog
    and settings are restored after. Database and table (id BIGINT COMMENT 'unique id',
    data STRING) are created only when absent. Returns the table's name.
    """
    records = R.map_record(read_record_feed_stream(spark, feed_path), "id", "data")
    with TB.registered_catalog(spark, catalog, plugin_class, options):
        TB.create_database(spark, database, location=database_location)
        TB.create_table(spark, database, table, schemas.RECORD_TABLE_COLUMNS, catalog=catalog, provider=provider)
        name = TB.qualified(catalog, database, table)
        _append_through_view(spark, records, name, checkpoint)
    return name


def ingest_positional_job(
    spark: SparkSession,
    feed_path: str,
    warehouse: str,
    database: str,
    table: str,
    checkpoint: str,
    provider: str = TB.DEFAULT_PROVIDER,
) -> str:
    """Stream the feed's (id, data) as two unnamed fields, named by position,
    into a path-warehouse table created if absent. Returns the table's directory,
    from which any later session can register it again."""
    pairs = read_record_feed_stream(spark, feed_path).select(F.col("id").alias("_1"), F.col("data").alias("_2"))
    name = TB.create_path_table(spark, warehouse, database, table, schemas.RECORD_TABLE_COLUMNS, provider)
    _append_through_view(spark, R.project_by_position(pairs, ["id", "data"]), name, checkpoint)
    return TB.table_path(warehouse, database, table)


def word_count_job(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    per_record: bool = False,
) -> None:
    """Count the words of the text files under ``lines_path`` into ``(word,n)`` lines.

    Without a checkpoint the final counts are written once to ``out_dir``.
    With one, the files are read as a stream and every micro-batch's changed
    counts are written to ``out_dir/batch=<id>``; a restart resumes. With
    ``per_record`` as well, every token occurrence writes its word's count so far.
    """
    if per_record and checkpoint is None:
        raise ValueError("counts per record need a checkpoint")
    if checkpoint is None:
        print_counts(T.count_words(read_lines(spark, lines_path)), out_dir)
        return
    lines = read_lines_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    if per_record:
        C.print_per_record_counts(T.words(lines), out_dir, checkpoint)
    else:
        C.print_updates(T.count_words(lines), out_dir, checkpoint)
