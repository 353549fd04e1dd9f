"""A warehouse table loaded here is reopened by a separate Python process
that knows only the warehouse root, database and table name."""

import json
import os
import subprocess
import sys

from helpers import local_path

from tidewater import schemas
from tidewater.sinks import tables as TB
from tidewater.sinks.writers import append
from tidewater.workspace import new_run_dir, unique_name

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

READER = """
import json, sys
from pyspark.sql import SparkSession
from tidewater.sinks import tables as TB
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
warehouse, db, table = sys.argv[1:4]
name = TB.register_path_table(spark, warehouse, db, table)
TB.register_path_table(spark, warehouse, db, table)
rows = sorted(((r.id, r.data) for r in spark.table(name).collect()), key=str)
print(json.dumps({"rows": rows, "columns": TB.describe(spark, name)}))
spark.stop()
"""


def test_reopen_in_new_process(spark):
    # Made-up records, a null and a repeat among them.
    records = spark.createDataFrame([(1, "foo"), (1, "foo"), (None, "x"), (2, None)], "id bigint, data string")
    warehouse = local_path(new_run_dir(spark, "warehouse"))
    db = unique_name("db")
    name = TB.create_path_table(spark, warehouse, db, "table1", schemas.RECORD_TABLE_COLUMNS)
    append(records, name)
    out = subprocess.run(
        [sys.executable, "-c", READER, warehouse, db, "table1"],
        capture_output=True, text=True, timeout=300, cwd=ROOT,
        env={**os.environ, "PYTHONPATH": ROOT},
    )
    assert out.returncode == 0, out.stderr[-2000:]
    got = json.loads(out.stdout.strip().splitlines()[-1])
    assert [tuple(r) for r in got["rows"]] == sorted([(1, "foo"), (1, "foo"), (None, "x"), (2, None)], key=str)
    assert [c[:2] for c in got["columns"]] == [["id", "bigint"], ["data", "string"]]
