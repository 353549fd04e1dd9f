"""Bounded and streaming readers with declared schemas.

A Parquet table may be a single file; a stream over a single file is not
allowed by Spark, so the stream reads the file's folder and keeps only that
file through ``pathGlobFilter``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater import schemas


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table (file or folder) with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that leaves most of the cluster idle, before heavy work on its rows.

    A Parquet file is split at row-group boundaries, so a table stored as one
    row group is scanned by a single task, and everything fused into that stage
    (tokenizing, for one) runs on one core. A scan that uses less than a quarter
    of the cores is repartitioned round-robin; one with a healthy number of
    splits is left alone, whatever the size of the cluster.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names an existing folder of the file system it lies in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream with an explicit schema.

    ``path`` may be a folder of files, whatever its name, or one ``.parquet``
    file; new files that land in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return reader.parquet(path)


def read_record_feed(spark: SparkSession, path: str) -> DataFrame:
    """The record feed as a bounded source: every stored row, duplicates kept."""
    return read_table(spark, path, schemas.RECORD_FEED)


def read_record_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The record feed as a stream."""
    return read_table_stream(spark, path, schemas.RECORD_FEED, max_files_per_trigger)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table of landed text lines."""
    return read_table(spark, path, schemas.TEXT_LINES)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files as one string per line, those in folders below included.

    Only a line feed ends a line, so carriage returns and other control
    characters stay in the value; a UTF-8 byte-order mark at the very start of
    a file is dropped by the reader.
    """
    return spark.read.schema(schemas.LINE).option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)


def read_lines_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Text files landing in a folder or in folders below it, read as a stream of lines."""
    reader = spark.readStream.schema(schemas.LINE).option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)
