"""Stream jobs over inputs that the tests land in several files: results
must not depend on how the input is cut into micro-batches, restarts on a
checkpoint must add nothing twice, and failed attempts must not leave rows
behind in the replay-safe mode."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from helpers import local_path

from tidewater import schemas
from tidewater.operators import text as T
from tidewater.plans import loads
from tidewater.streaming.append import _start
from tidewater.workspace import new_run_dir

# Made-up feed rows: id 1 is hot, id None and a redelivered copy (same seq) included.
FEED_ROWS = (
    [(s, 1 if s % 3 else (s % 7) - 1) for s in range(1, 61)]
    + [(61, None), (62, None), (63, 1), (63, 1), (64, 5)]
)


def _land(path, name, lines, rank):
    os.makedirs(path, exist_ok=True)
    f = os.path.join(path, name)
    with open(f, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    os.utime(f, (1_700_000_000 + rank, 1_700_000_000 + rank))


def _land_feed(spark, folder, rows, rank):
    part = spark.createDataFrame(
        [(s, 0, i, f"d{s}", None, None) for s, i in rows],
        schemas.RECORD_FEED,
    )
    part.coalesce(1).write.mode("append").parquet(folder)


def _expected_running(rows):
    seen, out = Counter(), []
    for s, i in sorted(rows, key=lambda r: r[0]):
        seen[i] += 1
        out.append((s, i, seen[i]))
    return Counter(out)


# Made-up text files; the last one has no words at all.
FILES = [
    ["The cat", "the HAT", ""],
    ["a cat's tale", "  the end"],
    ["---", "   "],
    ["the"],
]


def _land_files(spark, files):
    folder = local_path(new_run_dir(spark, "lines"))
    for rank, lines in enumerate(files):
        _land(folder, f"{rank:04d}.txt", lines, rank)
    return folder


def _batch_counts(spark, files):
    df = spark.createDataFrame([(v,) for f in files for v in f], "value string")
    return {r.word: r.cnt for r in T.count_words(df).collect()}


class _OpeningQuery:
    """A made-up query that opens its sources over three looks at its status."""

    isActive = True

    def __init__(self, conf, key):
        self.conf, self.key, self.seen = conf, key, []

    def start(self):
        return self

    @property
    def status(self):
        self.seen.append(self.conf.get(self.key, None))
        return {"message": "Initializing sources" if len(self.seen) < 3 else "Processing new data"}


def test_settings_hold_until_the_sources_are_open(spark):
    query = _OpeningQuery(spark.conf, "spark.sql.shuffle.partitions")
    before = spark.conf.getAll
    _start(query, {query.key: "3"})
    assert query.seen == ["3", "3", "3"]
    assert spark.conf.getAll == before


def _names(folder):
    return [name for _, _, names in os.walk(local_path(folder)) for name in names]


@pytest.mark.parametrize("replay_safe", [True, False])
def test_loaded_micro_batches_leave_data_files_only(spark, replay_safe):
    table = loads.new_batch_log_table(spark, replay_safe)
    before = spark.conf.getAll
    loads.load_batches(spark, _batches_dir(spark), table, new_run_dir(spark, "checkpoint"), replay_safe=replay_safe)
    assert spark.conf.getAll == before
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    names = [n for n in _names(place) if not n.startswith(".")]
    assert names and all(n.startswith("part-") for n in names)


class _Boom(RuntimeError):
    """A made-up failure after a batch has written its output."""


def _batches_dir(spark):
    folder = new_run_dir(spark, "batches")
    for b, chunk in enumerate([FEED_ROWS[:25], FEED_ROWS[25:45], FEED_ROWS[45:]]):
        spark.createDataFrame(
            [(s, 0, i, f"d{s}", None, None, "ckpt/main", b) for s, i in chunk], schemas.FEED_BATCH
        ).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _fail_once_after_writing(batch_to_fail):
    tries = Counter()

    def on_batch(batch, batch_id, write):
        write(batch, batch_id)
        tries[batch_id] += 1
        if batch_id == batch_to_fail and tries[batch_id] == 1:
            raise _Boom("fails after writing")

    return on_batch


@pytest.mark.parametrize("replay_safe", [True, False])
def test_failed_attempts(spark, replay_safe):
    folder = _batches_dir(spark)
    table = loads.new_batch_log_table(spark, replay_safe)
    checkpoint = new_run_dir(spark, "checkpoint")
    restarts = loads.load_batches(spark, folder, table, checkpoint, replay_safe=replay_safe,
                                  on_batch=_fail_once_after_writing(1), max_restarts=1)
    assert restarts == 1
    got = Counter(r.seq for r in spark.table(table).collect())
    want = Counter(s for s, _ in FEED_ROWS)
    if replay_safe:
        assert got == want
    else:
        # The failed attempt's rows stay next to its retry's.
        extra = Counter(s for s, _ in FEED_ROWS[25:45])
        assert got == want + extra


def test_failure_beyond_restarts_reaches_caller(spark):
    folder = _batches_dir(spark)
    table = loads.new_batch_log_table(spark, True)
    with pytest.raises(StreamingQueryException):
        loads.load_batches(spark, folder, table, new_run_dir(spark, "checkpoint"),
                           on_batch=_fail_once_after_writing(0), max_restarts=0)
