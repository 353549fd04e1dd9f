"""Loading jobs: records into destination tables created on demand, in a
path warehouse or a named catalog, by batch or checkpointed stream.

Each job returns the destination's rows as read back from storage. Tables,
databases and checkpoints get fresh names and folders under the session's
shared checkpoint folder, so runs never collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.operators import records as R
from tidewater.plans.inputs import table_file
from tidewater.plans.records import records as feed_records
from tidewater.sinks import tables as TB
from tidewater.sinks.compaction import compact_table
from tidewater.sinks.writers import append, overwrite_partition, print_counts
from tidewater.sources.tables import read_record_feed, read_record_feed_stream, read_table_stream
from tidewater.streaming.append import (
    BatchWriter,
    at_least_once_writer,
    checkpoint_run_id,
    replay_safe_writer,
    run_batches,
    stream_append,
)
from tidewater.streaming.merge import append_each_once, upsert_latest
from tidewater.workspace import new_run_dir, unique_name

# The catalog records are loaded into when none is named: the session's own.
SESSION_CATALOG = "spark_catalog"


def _record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_record_feed_stream(spark, table_file(folder, "record_feed"))


def _new_path_table(spark: SparkSession, label: str, columns: str = schemas.RECORD_TABLE_COLUMNS,
                    partitioned_by: str | None = None):
    """Create an empty table in a fresh path warehouse; returns (name, warehouse, db, table)."""
    warehouse = new_run_dir(spark, label) + "/warehouse"
    db, table = unique_name("db"), "table1"
    name = TB.create_path_table(spark, warehouse, db, table, columns, partitioned_by=partitioned_by)
    return name, warehouse, db, table


def sink_create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create database and table if absent, append the records, repeat the DDL harmlessly."""
    warehouse = new_run_dir(spark, "create_if_absent") + "/warehouse"
    db, table = unique_name("db"), "table1"
    name = TB.create_path_table(spark, warehouse, db, table, schemas.RECORD_TABLE_COLUMNS)
    append(feed_records(spark, folder), name)
    TB.create_path_table(spark, warehouse, db, table, schemas.RECORD_TABLE_COLUMNS)
    return spark.table(name)


def sink_append_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The same positional INSERT run twice: every row appears twice as often."""
    name, *_ = _new_path_table(spark, "append_twice", "id BIGINT, data STRING")
    view = unique_name("records")
    feed_records(spark, folder).createTempView(view)
    for _ in range(2):
        spark.sql(f"INSERT INTO {name} SELECT * FROM `{view}`")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def sink_path_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load into <root>/<db>/<table>, then register the table anew from its directory."""
    name, warehouse, db, table = _new_path_table(spark, "path_warehouse")
    append(feed_records(spark, folder), name)
    spark.sql(f"DROP TABLE {name}")  # forget the table; its external files stay
    return spark.table(TB.register_path_table(spark, warehouse, db, table))


def reopen_warehouse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load a path table, then reopen it from root, database and name in a new session.

    The new session has its own configuration and temporary state and is given
    only the warehouse root, database and table name; registering twice adds
    nothing.
    """
    name, warehouse, db, table = _new_path_table(spark, "reopen")
    append(feed_records(spark, folder), name)
    spark.sql(f"DROP TABLE {name}")  # forget the table; its external files stay
    other = spark.newSession()
    for _ in range(2):
        reopened = TB.register_path_table(other, warehouse, db, table)
    return other.table(reopened)


def _effective_options(spark: SparkSession, folder: str) -> DataFrame:
    from tidewater.plans.catalogs import catalog_options_effective

    return catalog_options_effective(spark, folder)


def _load_into_catalog(spark: SparkSession, df: DataFrame, catalog: str, options: dict[str, str]) -> str:
    """Register the catalog, switch to it, create db.table1 if absent and load; restore after."""
    db = unique_name("db")
    location = new_run_dir(spark, "catalog_load") + f"/{db}"
    with TB.registered_catalog(spark, catalog, None, options):
        TB.create_database(spark, db, location=location)
        name = TB.qualified(catalog, db, "table1")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schemas.RECORD_TABLE_COLUMNS}) USING parquet")
        view = unique_name("records")
        df.createTempView(view)
        TB.check_columns(spark, name, df)
        spark.sql(f"INSERT INTO {name} SELECT * FROM `{view}`")
        spark.catalog.dropTempView(view)
    return name


def sink_named_catalog(spark: SparkSession, folder: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Register a catalog from properties, make it current, load db.table1, restore the current catalog."""
    from tidewater.plans.catalogs import options_of

    options = options_of(_effective_options(spark, folder), "lake")
    return spark.table(_load_into_catalog(spark, feed_records(spark, folder), catalog, options))


def ingest_mapped_batch(spark: SparkSession, folder: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """The bounded feed, mapped to records, loaded once into a catalog table."""
    df = R.map_record(read_record_feed(spark, table_file(folder, "record_feed")), "id", "data")
    from tidewater.plans.catalogs import options_of

    options = options_of(_effective_options(spark, folder), "lake")
    return spark.table(_load_into_catalog(spark, df, catalog, options))


def ingest_mapped(spark: SparkSession, folder: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """The feed as a stream, mapped to records, appended through a view with a checkpoint
    into a new database of the catalog; a restart on the checkpoint adds nothing."""
    from tidewater.plans.catalogs import options_of
    from tidewater.plans.jobs import ingest_mapped_job

    options = options_of(_effective_options(spark, folder), "lake")
    db = unique_name("db")
    checkpoint = new_run_dir(spark, "checkpoint")
    location = new_run_dir(spark, "catalog_load") + f"/{db}"
    for _ in range(2):
        name = ingest_mapped_job(spark, table_file(folder, "record_feed"), catalog, db, "table1", checkpoint,
                                 options=options, database_location=location)
    return spark.table(name)


def ingest_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Two unnamed fields named by position, streamed into a path-warehouse table,
    then read by a new session that locates the table from its directory."""
    from tidewater.plans.jobs import ingest_positional_job

    warehouse = new_run_dir(spark, "positional") + "/warehouse"
    db = unique_name("db")
    ingest_positional_job(spark, table_file(folder, "record_feed"), warehouse, db, "table1", new_run_dir(spark, "checkpoint"))
    spark.sql(f"DROP TABLE {TB.qualified(db, 'table1')}")  # forget the table; its external files stay
    other = spark.newSession()
    return other.table(TB.register_path_table(other, warehouse, db, "table1"))


def sink_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into an existing empty table; a fresh session reads it back."""
    name, *_ = _new_path_table(spark, "stream_append", "id BIGINT, data STRING")
    records = R.map_record(_record_stream(spark, folder), "id", "data")
    stream_append(records, name, new_run_dir(spark, "checkpoint"))
    return spark.newSession().table(name)


def stream_restart_same_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed-to-table stream to the end, then again on the same checkpoint: no change."""
    name, *_ = _new_path_table(spark, "restart_same", "id BIGINT, data STRING")
    checkpoint = new_run_dir(spark, "checkpoint")
    for _ in range(2):
        stream_append(R.map_record(_record_stream(spark, folder), "id", "data"), name, checkpoint)
    return spark.table(name)


def stream_new_checkpoint_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Two streams over the whole feed with distinct checkpoints: every row twice."""
    name, *_ = _new_path_table(spark, "reload", "id BIGINT, data STRING")
    for _ in range(2):
        stream_append(R.map_record(_record_stream(spark, folder), "id", "data"), name,
                      new_run_dir(spark, "checkpoint"))
    return spark.table(name)


def ingest_full_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed, envelope columns included, streamed into a table with the feed's schema."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RECORD_FEED.fields)
    name, *_ = _new_path_table(spark, "full_feed", columns)
    stream_append(_record_stream(spark, folder), name, new_run_dir(spark, "checkpoint"))
    return spark.table(name)


def ingest_each_message_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a table that stores every message once, however often it is delivered.

    A second load with a new checkpoint adds nothing.
    """
    name = new_record_table(
        spark, "messages", "seq BIGINT, id BIGINT, data STRING, received_at TIMESTAMP_NTZ, load_id STRING"
    )
    for _ in range(2):
        feed = _record_stream(spark, folder).select("seq", "id", "data", "received_at")
        append_each_once(feed, name, new_run_dir(spark, "checkpoint"), key="seq")
    return spark.table(name).drop("load_id")


def upsert_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """A table with the newest record of every id, updated after every micro-batch of the feed."""
    name = new_record_table(spark, "latest", "id BIGINT, seq BIGINT, data STRING, part INT")
    feed = _record_stream(spark, folder).select("id", "seq", "data")
    upsert_latest(feed, name, new_run_dir(spark, "checkpoint"), key="id", version="seq")
    return spark.table(name).drop("part")


def compact_streamed_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream feed files into a table one by one, then rewrite its many small files into few.

    The stream goes on afterwards on its checkpoint; without new input it adds nothing.
    """
    name, checkpoint = new_record_table(spark, "compacted"), new_run_dir(spark, "checkpoint")

    def load() -> None:
        feed = read_record_feed_stream(spark, landing_dir, max_files_per_trigger=1)
        stream_append(R.map_record(feed, "id", "data"), name, checkpoint)

    load()
    compact_table(spark, name)
    load()
    return spark.table(name)


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines streamed into a one-column table created on demand."""
    name, *_ = _new_path_table(spark, "lines", "value STRING COMMENT 'one line of text'")
    lines = read_table_stream(spark, table_file(folder, "text_lines"), schemas.TEXT_LINES).select("value")
    stream_append(lines, name, new_run_dir(spark, "checkpoint"))
    return spark.table(name)


def source_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read as a stream until the present input is consumed, all micro-batches kept."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RECORD_FEED.fields)
    name, *_ = _new_path_table(spark, "stream_source", columns)
    stream_append(_record_stream(spark, folder), name, new_run_dir(spark, "checkpoint"))
    return spark.table(name)


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final word counts appended once to a (word STRING, cnt BIGINT) table created if absent."""
    from tidewater.plans.words import word_count

    name, *_ = _new_path_table(spark, "word_counts", schemas.WORD_COUNT_COLUMNS)
    append(word_count(spark, folder), name)
    return spark.table(name)


def sink_text(spark: SparkSession, folder: str) -> DataFrame:
    """Final word counts written as '(word,n)' text lines; the folder read back."""
    from tidewater.plans.words import word_count
    from tidewater.sources.tables import read_lines

    out = new_run_dir(spark, "printed")
    print_counts(word_count(spark, folder), out)
    return read_lines(spark, out)


def word_count_print_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-occurrence running counts written as '(word,n)' lines; the folder read back."""
    from tidewater.plans.words import word_count_per_record
    from tidewater.sources.tables import read_lines

    out = new_run_dir(spark, "printed_updates")
    print_counts(word_count_per_record(spark, folder), out)
    return read_lines(spark, out)


def new_record_table(spark: SparkSession, label: str, columns: str = "id BIGINT, data STRING") -> str:
    """An empty destination table in a fresh path warehouse; returns its name.

    A final ``load_id`` or ``part`` column, when given, is the table's partition column.
    """
    last = columns.rsplit(",", 1)[-1].split()[0]
    partitioned_by = last if last in ("load_id", "part") else None
    return _new_path_table(spark, label, columns, partitioned_by=partitioned_by)[0]


def append_arrivals(spark: SparkSession, landing_dir: str, arrivals: Iterable[Callable[[], None]]) -> DataFrame:
    """Stream feed files from a landing folder into a table, one run per arrival.

    Before each run, ``arrival()`` lands more files; the run consumes what is
    present and stops, and the next run resumes on the same checkpoint, so
    every landed row is appended exactly once.
    """
    name = new_record_table(spark, "arrivals")
    checkpoint = new_run_dir(spark, "checkpoint")
    for arrive in arrivals:
        arrive()
        feed = read_record_feed_stream(spark, landing_dir)
        stream_append(R.map_record(feed, "id", "data"), name, checkpoint)
    return spark.table(name)


def mixed_batch_stream_load(spark: SparkSession, earlier: DataFrame, landing_dir: str) -> DataFrame:
    """Batch-append ``earlier`` records, stream-append the feed files of
    ``landing_dir``, then batch-append ``earlier`` again; read the table back.

    Both writers go through the catalog table, so neither hides the other's rows.
    """
    name = new_record_table(spark, "mixed")
    records = R.map_record(earlier, "id", "data")
    append(records, name)
    stream_append(R.map_record(read_record_feed_stream(spark, landing_dir), "id", "data"), name,
                  new_run_dir(spark, "checkpoint"))
    append(records, name)
    return spark.table(name)


def new_batch_log_table(spark: SparkSession, replay_safe: bool) -> str:
    """Table logging which checkpoint and batch delivered each record.

    The replay-safe form adds a final ``load_id`` partition column.
    """
    if replay_safe:
        columns = schemas.BATCH_LOG_COLUMNS + ", load_id STRING"
        return _new_path_table(spark, "batch_log", columns, partitioned_by="load_id")[0]
    return _new_path_table(spark, "batch_log", schemas.BATCH_LOG_COLUMNS)[0]


BatchHook = Callable[[DataFrame, int, BatchWriter], None]


def load_batches(
    spark: SparkSession,
    batches_dir: str,
    table: str,
    checkpoint: str,
    replay_safe: bool = True,
    on_batch: BatchHook | None = None,
    max_restarts: int = 0,
) -> int:
    """Append landed feed batches (one file per micro-batch) to a batch log table.

    Files are consumed one per micro-batch in landing order. ``on_batch``
    receives each micro-batch, its id and the writer, and decides how to
    write it (by default it writes the whole batch). A failed micro-batch
    stops the query, which is restarted on the same checkpoint up to
    ``max_restarts`` times; with ``replay_safe`` the retried batch replaces
    the partial output of the failed attempt. Returns the restarts used.
    """
    stream = read_table_stream(spark, batches_dir, schemas.FEED_BATCH, max_files_per_trigger=1).select(
        "checkpoint", "batch_no", "seq", "id", "data"
    )
    write = (
        replay_safe_writer(table, checkpoint_run_id(spark, checkpoint))
        if replay_safe
        else at_least_once_writer(table)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if on_batch is None:
            write(batch, batch_id)
        else:
            on_batch(batch, batch_id, write)

    restarts = run_batches(stream, checkpoint, write_batch, max_restarts)
    spark.catalog.refreshTable(table)
    return restarts


def concurrent_load_isolation(spark: SparkSession, folder: str, writers: int = 2) -> DataFrame:
    """Several writers append the records to one table while a reader queries it.

    Each writer's load is its own ``load_id`` partition, made visible only when
    it is committed and listed in the catalog. The reader counts rows per load
    twice a second until every writer is done, then once more. Returns one row
    per load: its rows in the end, and whether every reader saw all of them or
    none. A writer's error reaches the caller.
    """
    records = feed_records(spark, folder)
    expected = records.count()
    name = new_record_table(spark, "concurrent", "id BIGINT, data STRING, load_id STRING")
    seen: dict[str, set[int]] = {}

    def read() -> None:
        spark.catalog.refreshTable(name)
        for r in spark.table(name).groupBy("load_id").count().collect():
            seen.setdefault(r["load_id"], set()).add(r["count"])

    with ThreadPoolExecutor(writers) as pool:
        loads = [pool.submit(overwrite_partition, records, name, {"load_id": f"load-{k}"}) for k in range(writers)]
        while wait(loads, timeout=0.5).not_done:
            read()
    for load in loads:
        load.result()
    read()
    return spark.createDataFrame(
        [(load, max(counts), counts == {expected}) for load, counts in sorted(seen.items())],
        "load_id STRING, n_rows BIGINT, whole BOOLEAN",
    )
