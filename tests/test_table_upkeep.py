"""Erasing, checked publishing, comparing and change lists, over small made-up loads."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import local_path
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.compare import count_differences
from tidewater.plans import upkeep
from tidewater.plans.loads import new_record_table
from tidewater.sinks import erasure
from tidewater.sinks.compaction import table_folder
from tidewater.sinks.publishing import publish_checked
from tidewater.sinks.writers import overwrite_partition
from tidewater.streaming import changes as changed
from tidewater.streaming.merge import NewestRows
from tidewater.workspace import new_run_dir

LOADS = {
    "a": [(1, "x"), (1, "x"), (2, None), (None, "no id")],
    "b": [(1, "only erased"), (1, None)],
    "c": [(2, "untouched")],
}


@pytest.fixture()
def loaded(spark):
    table = new_record_table(spark, "loaded", "id BIGINT, data STRING, load_id STRING")
    for load, rows in LOADS.items():
        overwrite_partition(spark.createDataFrame(rows, schemas.RECORD).repartition(2), table, {"load_id": load})
    return table


def _stored_ids(spark, table):
    files = Path(local_path(table_folder(spark, table))).rglob("*.parquet")
    return [i for f in files for i in pq.ParquetFile(f).read(columns=["id"])["id"].to_pylist()]


KEPT = Counter({(2, None): 1, (None, "no id"): 1, (2, "untouched"): 1})


def test_erased_rows_are_in_no_file(spark, loaded):
    untouched = {f for f in spark.table(loaded).inputFiles() if "load_id=c" in f}
    assert erasure.erase_keys(spark, loaded, "id", [1, 77]) == 2
    assert erasure.erase_keys(spark, loaded, "id", [1, 77]) == 0
    assert Counter(map(tuple, spark.table(loaded).drop("load_id").collect())) == KEPT
    assert Counter(_stored_ids(spark, loaded)) == Counter([2, None, 2])
    assert untouched <= set(spark.table(loaded).inputFiles())


def test_erasing_resumes_after_lost_files(spark, loaded, monkeypatch):
    def fail(rows, table):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (load_id = 'a')")
        raise OSError("made-up failure after a load's old files are gone")

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "overwrite_partitions", fail)
        with pytest.raises(OSError):
            erasure.erase_keys(spark, loaded, "id", [1])
    erasure.erase_keys(spark, loaded, "id", [1])
    assert Counter(map(tuple, spark.table(loaded).drop("load_id").collect())) == KEPT
    assert 1 not in _stored_ids(spark, loaded)


def test_loads_are_published_whole_or_kept_apart(spark):
    columns = "id BIGINT, data STRING, load_id STRING"
    table, rejected = new_record_table(spark, "good", columns), new_record_table(spark, "bad", columns)
    rows = spark.range(200).select(
        "id", F.when(~F.col("id").isin(0, 100, 101), F.lit("")).alias("data"),
        F.when(F.col("id") < 100, "at-limit").otherwise("above-limit").alias("load_id"))
    passes = F.count_if(F.col("data").isNull()) * 100 <= F.count(F.lit(1))
    publish_checked(rows.limit(0), table, rejected, passes)
    for _ in range(2):
        publish_checked(rows, table, rejected, passes)
    count = lambda t: {r.load_id: r["count"] for r in spark.table(t).groupBy("load_id").count().collect()}
    assert count(table) == {"at-limit": 100} and count(rejected) == {"above-limit": 100}


def test_differences_count_repeats_and_nulls(spark):
    rows = lambda *r: spark.createDataFrame(r, schemas.RECORD)
    left, right = rows((1, "a"), (1, "a"), (None, None), (2, "A")), rows((1, "a"), (None, None), (2, "a"))
    got = {tuple(r) for r in count_differences(left, right).collect()}
    assert got == {(1, "a", 2, 1), (2, "A", 1, 0), (2, "a", 0, 1)}
    assert count_differences(left, left).count() == 0


def test_changes_survive_a_failed_merge(spark, monkeypatch):
    newest = NewestRows(new_record_table(spark, "latest", upkeep.LATEST_COLUMNS), "id", "seq")
    table = new_record_table(spark, "changes", "id BIGINT, change STRING, old_data STRING, new_data STRING, load_id STRING")
    load = lambda name, *rows: changed.merge_with_changes(
        spark.createDataFrame(rows, "id bigint, seq bigint, data string"), newest, table, name, "data")
    load("1", (1, 1, "a"), (2, 2, None), (None, 3, "n"))
    second = [(1, 4, "a"), (2, 5, ""), (None, 6, None), (3, 7, "new"), (3, 0, "late")]
    store = changed._store_once

    def store_then_fail(*args):
        store(*args)
        raise OSError("made-up failure before the table is merged")

    with monkeypatch.context() as broken:
        broken.setattr(changed, "_store_once", store_then_fail)
        with pytest.raises(OSError):
            load("2", *second)
    load("2", *second[:2])  # part of the table is merged by now
    load("2", *second)
    got = {tuple(r) for r in spark.table(table).where("load_id = '2'").drop("load_id").collect()}
    assert got == {(2, "update", None, ""), (None, "update", "n", None), (3, "insert", None, "new")}


@pytest.mark.parametrize("files", [1, None])
def test_replaced_texts_stop_counting(spark, files):
    landing, at = new_run_dir(spark, "feed"), datetime(2026, 3, 8, 12)
    loads = [[(1, 7, "a b a"), (2, 8, "b")], [(4, 7, "b c"), (3, 7, "late")], [(5, 8, None), (6, None, "C İx")]]
    for rows in loads:
        feed = spark.createDataFrame([(s, 0, i, d, None, at) for s, i, d in rows], schemas.RECORD_FEED)
        feed.coalesce(1).write.mode("append").parquet(landing)
    got = {r.word: r.cnt for r in upkeep.newest_word_count(spark, landing, files).collect()}
    assert got == {"b": 1, "c": 2, "i": 1, "x": 1}
