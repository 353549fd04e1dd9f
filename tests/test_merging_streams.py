"""Streams that merge into tables, compaction and hourly counts, over inputs
that the tests cut into several micro-batches."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from helpers import local_path

from tidewater import schemas
from tidewater.plans import loads
from tidewater.sinks import compaction
from tidewater.sources.tables import read_record_feed_stream
from tidewater.streaming import merge
from tidewater.streaming.merge import append_each_once, upsert_latest
from tidewater.workspace import new_run_dir

LATEST = "id BIGINT, seq BIGINT, data STRING, part INT"
NOON = datetime(2026, 3, 8, 12)

# Made-up deliveries (seq, id, data): copies far apart, a null id, a null payload and a late older record.
DELIVERIES = [
    [(1, 7, "a"), (2, 7, "b"), (2, 7, "b"), (3, None, "c")],
    [(6, 7, None), (2, 7, "b"), (5, 8, " ")],
    [(4, 7, "old"), (7, None, "é"), (1, 7, "a"), (6, 7, None)],
]


def _land(spark, rows, schema, folder, rank):
    part = new_run_dir(spark, "part")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    folder = local_path(folder)
    os.makedirs(folder, exist_ok=True)
    source = next(f for f in os.listdir(local_path(part)) if f.endswith(".parquet"))
    target = f"{folder}/{rank:04d}.parquet"
    os.rename(f"{local_path(part)}/{source}", target)
    os.utime(target, (1_700_000_000 + rank, 1_700_000_000 + rank))


@pytest.fixture()
def deliveries(spark):
    folder = new_run_dir(spark, "deliveries")
    for rank, rows in enumerate(DELIVERIES):
        _land(spark, [(s, 0, i, d, None, NOON) for s, i, d in rows], schemas.RECORD_FEED, folder, rank)
    return folder


@pytest.mark.parametrize("files", [1, 2, None])
def test_each_message_is_stored_once(spark, deliveries, files):
    table = loads.new_record_table(spark, "once", "seq BIGINT, id BIGINT, data STRING, load_id STRING")
    first = new_run_dir(spark, "checkpoint")
    for checkpoint in (first, first, new_run_dir(spark, "checkpoint")):
        feed = read_record_feed_stream(spark, deliveries, files).select("seq", "id", "data")
        append_each_once(feed, table, checkpoint, "seq")
    got = Counter(tuple(r) for r in spark.table(table).drop("load_id").collect())
    assert got == Counter({row for part in DELIVERIES for row in part})


@pytest.mark.parametrize("files", [1, 2, None])
def test_table_holds_the_newest_record_of_each_id(spark, deliveries, files):
    table, checkpoint = loads.new_record_table(spark, "latest", LATEST), new_run_dir(spark, "c")
    for _ in range(2):
        feed = read_record_feed_stream(spark, deliveries, files).select("id", "seq", "data")
        upsert_latest(feed, table, checkpoint, "id", "seq")
    rows = [tuple(r) for r in spark.table(table).drop("part").collect()]
    assert sorted(rows, key=str) == sorted([(7, 6, None), (8, 5, " "), (None, 7, "é")], key=str)


def test_a_micro_batch_rewrites_only_the_parts_of_newer_records(spark):
    # Made-up records: a large table, then two newer records, an older one and a copy.
    table, checkpoint, landing = loads.new_record_table(spark, "latest", LATEST), new_run_dir(spark, "c"), new_run_dir(spark, "feed")
    schema = "id bigint, seq bigint, data string"

    def load(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)
        before = set(spark.table(table).inputFiles())
        feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)
        upsert_latest(feed, table, checkpoint, "id", "seq")
        return set(spark.table(table).inputFiles()) - before

    first = spark.range(20_000).selectExpr("id", "id + 10 AS seq", "'old' AS data")
    assert len(load(first)) == merge.KEY_PARTS
    later = [(5, 90_000, "new"), (None, 1, "no id"), (6, 3, "late"), (8, 18, "old")]
    assert 1 <= len(load(spark.createDataFrame(later, schema))) <= 2
    assert not load(spark.createDataFrame(later, schema))
    assert spark.table(table).count() == 20_001
    changed = spark.table(table).where("data <> 'old'").select("id", "seq", "data").collect()
    assert sorted(map(tuple, changed), key=str) == [(5, 90_000, "new"), (None, 1, "no id")]


def _files(spark, table):
    return len(spark.table(table).inputFiles())


def test_compaction_keeps_rows_and_survives_failure(spark, deliveries, monkeypatch):
    table = loads.new_record_table(spark, "small_files")
    for _ in range(3):
        spark.createDataFrame([(1, "x"), (None, None)], schemas.RECORD).repartition(2).write.insertInto(table)
    rows, before = Counter(spark.table(table).collect()), _files(spark, table)

    def fail(*_):
        raise OSError("made-up failure before the table is switched")

    with monkeypatch.context() as broken:
        broken.setattr(compaction, "replace_contents", fail)
        with pytest.raises(OSError):
            compaction.compact_table(spark, table)
    assert Counter(spark.table(table).collect()) == rows
    for _ in range(2):
        compaction.compact_table(spark, table)
        assert Counter(spark.table(table).collect()) == rows
        assert _files(spark, table) == 1 < before
    compacted = loads.compact_streamed_table(spark, deliveries)
    assert Counter(tuple(r) for r in compacted.collect()) == Counter((i, d) for part in DELIVERIES for _, i, d in part)
