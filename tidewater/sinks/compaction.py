"""Rewriting whole Parquet tables without a moment in which rows are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.workspace import new_run_dir

TARGET_FILE_BYTES = 256 * 1024 * 1024


def replace_contents(df: DataFrame, table: str) -> str:
    """Make ``df`` the contents of an unpartitioned Parquet table; returns their folder.

    ``df`` may read the table. Its rows are written to a new folder, and only
    then is the table pointed there, in one catalog change: a failure before that leaves the
    table as it was. The earlier folder stays, for readers that still use it.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "contents")
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return folder


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the catalog says that a table's files are."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return rows.where("col_name = 'Location'").first()["data_type"]


def compact_table(spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite a table of many small files into files of about ``file_bytes``.

    Rows, columns and name stay. Whole files are read together and nothing is
    shuffled. No other writer may add rows meanwhile. Returns the new folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_folder(spark, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(path).getLength()
    spark.catalog.refreshTable(table)
    return replace_contents(spark.table(table).coalesce(max(1, -(-size // file_bytes))), table)
