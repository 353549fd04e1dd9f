"""Where jobs keep checkpoints, staged files and table directories.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir`` so that every executor and a restarted driver see the
same files. A session without that setting gets one only when it runs in local
mode; a cluster job must configure it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, setting one up only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


#: Folders named inside each open ``intermediate_run_dirs`` block.
_intermediate: list[list[str]] = []


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    folder = f"{shared_root(spark)}/tidewater/{safe}-{uuid.uuid4().hex[:12]}"
    for made in _intermediate:
        made.append(folder)
    return folder


@contextmanager
def intermediate_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove the run folders made inside the block when it ends.

    For a block that writes its result elsewhere; no other job of this process
    may start meanwhile.
    """
    _intermediate.append([])
    try:
        yield
    finally:
        for folder in _intermediate.pop():
            remove_run_dir(spark, folder)


def unique_name(prefix: str) -> str:
    """A table, view or query name that no other run uses."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", prefix)
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
