"""The command-line jobs on small made-up inputs."""

import os
from collections import Counter

from helpers import local_path

from tidewater import schemas
from tidewater.__main__ import main
from tidewater.sources.tables import read_lines
from tidewater.workspace import new_run_dir

# Made-up lines.
LINES = ["To be or not to be", "", "the end, THE END"]


def _lines_dir(spark):
    folder = local_path(new_run_dir(spark, "lines"))
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    return folder


WANT = Counter({"(to,2)": 1, "(be,2)": 1, "(or,1)": 1, "(not,1)": 1, "(the,2)": 1, "(end,2)": 1})


def test_word_count_final_and_stream(spark):
    lines = _lines_dir(spark)
    out = new_run_dir(spark, "out")
    main(["word-count", "--lines", lines, "--out", out])
    assert Counter(r.value for r in read_lines(spark, out).collect()) == WANT
    out2 = new_run_dir(spark, "out")
    main(["word-count", "--lines", lines, "--out", out2, "--checkpoint", new_run_dir(spark, "ck")])
    assert Counter(r.value for r in read_lines(spark, out2).collect()) == WANT


def test_word_count_per_record_goes_on_after_a_restart(spark):
    lines, out, checkpoint = _lines_dir(spark), new_run_dir(spark, "out"), new_run_dir(spark, "ck")
    args = ["word-count", "--lines", lines, "--out", out, "--checkpoint", checkpoint, "--per-record"]
    main(args)
    with open(os.path.join(lines, "b.txt"), "w", encoding="utf-8") as f:
        f.write("to THE end\n")
    for _ in range(2):  # the second restart finds nothing new
        main(args)
    want = {"to": 3, "be": 2, "or": 1, "not": 1, "the": 3, "end": 3}
    got = Counter(r.value for r in read_lines(spark, out).collect())
    assert got == Counter(f"({word},{n})" for word, total in want.items() for n in range(1, total + 1))


def test_ingest_positional_then_reopen(spark):
    feed = new_run_dir(spark, "feed")
    rows = [(1, 0, 1, "foo", None, None), (2, 0, 1, "bar", None, None), (3, 0, None, None, None, None)]
    spark.createDataFrame(rows, schemas.RECORD_FEED).write.parquet(feed)
    warehouse = new_run_dir(spark, "wh")
    checkpoint = new_run_dir(spark, "ck")
    args = ["ingest-positional", "--feed", feed, "--warehouse", warehouse, "--database", "db_cli",
            "--table", "t1", "--checkpoint", checkpoint]
    main(args)
    main(args)  # a restart on the same checkpoint adds nothing
    got = spark.read.parquet(f"{warehouse}/db_cli/t1").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "foo"), (1, "bar"), (None, None)], key=str)
