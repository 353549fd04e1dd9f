"""Results must not depend on how a table is stored, on the session's settings
or on values that some formats cannot hold."""

import datetime

import pytest

from tidewater import schemas
from tidewater.operators import records as R
from tidewater.plans import loads, records
from tidewater.sinks import tables as TB
from tidewater.sinks.writers import overwrite_partition
from tidewater.streaming.append import stream_append_replay_safe
from tidewater.workspace import new_run_dir, unique_name


@pytest.fixture(scope="module")
def as_folders(spark, sf0001):
    """The smallest tables rewritten by Spark, each a folder of several files."""
    folder = new_run_dir(spark, "tables")
    for name in ("record_feed", "text_lines", "catalog_options"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_user_function_passes_large_ids_beside_nulls(spark):
    # Made-up ids that a double cannot hold.
    rows = [(2**53 + 1, "a"), (None, "b"), (-(2**63), None)]
    df = spark.createDataFrame(rows, "_1 bigint, _2 string").coalesce(1)
    assert [tuple(r) for r in R.map_records(df, R.named_record, schemas.RECORD).collect()] == rows


def test_lateness_ignores_the_session_time_zone(spark):
    # Made-up delivery of 0.2 s across the hour that New York skips.
    sent = datetime.datetime(2026, 3, 8, 1, 59, 59, 900_000)
    row = (1, 0, 1, "x", sent, sent + datetime.timedelta(milliseconds=200))
    folder = new_run_dir(spark, "late")
    spark.createDataFrame([row], schemas.RECORD_FEED).write.parquet(f"{folder}/record_feed.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in records.feed_lateness_by_shard(spark, folder).collect()] == [(0, 1, 0, 0, 200_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_replay_safe_table_is_reopened_with_all_rows(spark):
    warehouse, db = new_run_dir(spark, "warehouse"), unique_name("db")
    name = TB.create_path_table(spark, warehouse, db, "t", "id BIGINT, load_id STRING", partitioned_by="load_id")
    landing = new_run_dir(spark, "landing")
    spark.range(5).write.parquet(landing)
    for _ in range(2):
        stream = spark.readStream.schema("id bigint").parquet(landing)
        stream_append_replay_safe(stream, name, f"{warehouse}/checkpoint")
    spark.sql(f"DROP TABLE {name}")
    assert spark.table(TB.register_path_table(spark, warehouse, db, "t")).count() == 5
    empty = TB.create_path_table(spark, warehouse, db, "empty", "id BIGINT")
    spark.sql(f"DROP TABLE {empty}")
    assert spark.table(TB.register_path_table(spark, warehouse, db, "empty", columns="id BIGINT")).columns == ["id"]


def test_partition_write_follows_the_callers_session(spark):
    warehouse, db = new_run_dir(spark, "warehouse"), unique_name("db")
    TB.create_path_table(spark, warehouse, db, "t", "id BIGINT, load_id STRING", partitioned_by="load_id")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        overwrite_partition(spark.range(3), "t", {"load_id": "a"})
        assert all(f.endswith(".gz.parquet") for f in spark.table("t").inputFiles())
        assert spark.table("t").count() == 3
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
        spark.catalog.setCurrentDatabase(before)


def test_catalog_settings_do_not_outlive_a_load(spark):
    left = lambda: {k for k in spark.conf.getAll if k.startswith("spark.sql.catalog.")}
    before = left()
    with pytest.raises(RuntimeError, match="made to fail"):
        with TB.registered_catalog(spark, "spark_catalog", None, {"secret": "invented"}):
            assert left() > before
            raise RuntimeError("made to fail")
    assert left() == before
    with pytest.raises(ValueError, match="dot"):
        TB.register_catalog(spark, "a.b", None, {})
