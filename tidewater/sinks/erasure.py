"""Erasing the rows of given keys from a table and from all of its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.tables import quote
from tidewater.sinks.writers import overwrite_partitions
from tidewater.workspace import new_run_dir, remove_run_dir

#: Table property that names the copy of kept rows while files are being replaced.
PENDING = "tidewater.erasing"


def _put_back(spark: SparkSession, table: str, copy: str) -> None:
    kept = spark.read.schema(spark.table(table).schema).parquet(copy)
    overwrite_partitions(kept, table)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING}')")
    spark.catalog.refreshTable(table)


def erase_keys(spark: SparkSession, table: str, key: str, values: Sequence[int]) -> int:
    """Erase all rows whose ``key`` is one of ``values``; returns how many loads held any.

    ``table`` is partitioned by a final ``load_id STRING`` column. Only loads that hold
    such a row are rewritten, and no file with one is left. Rows with a null key stay.

    The rows to keep are copied first and the table notes where, so a run after a failure
    finishes the replacement from that copy. It holds no erased row; a copy left by a
    failed run is not removed. No other job may write the table meanwhile, and readers
    can miss rows of a load while its files are replaced.
    """
    pending = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(PENDING)
    if pending:
        _put_back(spark, table, pending)
    spark.catalog.refreshTable(table)
    erased = F.col(key).isin(list(values))

    def holding() -> list[str]:
        return [r.load_id for r in spark.table(table).where(erased).select("load_id").distinct().collect()]

    loads = holding()
    if not loads:
        return 0
    copy = new_run_dir(spark, "kept")
    kept = spark.table(table).where(F.col("load_id").isin(loads) & (F.col(key).isNull() | ~erased))
    kept.hint("rebalance", F.col("load_id")).write.partitionBy("load_id").parquet(copy)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PENDING}' = '{copy}')")
    _put_back(spark, table, copy)
    for load in holding():  # nothing is left of these, so no new file replaced the old ones
        _empty_load(spark.table(table).drop("load_id").limit(0), table, load)
    remove_run_dir(spark, copy)
    return len(loads)


def _empty_load(nothing: DataFrame, table: str, load: str) -> None:
    spark = nothing.sparkSession
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote(f.name)}" for f in nothing.schema)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = '{load}') SELECT {columns} WHERE false")
    spark.catalog.refreshTable(table)
