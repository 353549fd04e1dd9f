"""Loads that readers see only after a check, each whole or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.streaming.changes import loads_of
from tidewater.workspace import new_run_dir


def publish_checked(rows: DataFrame, table: str, rejected: str, passes: Column) -> None:
    """Add the loads that pass a check to ``table``, all others to ``rejected``.

    ``rows`` and both tables end in a ``load_id STRING`` column, by which the tables are
    partitioned; load ids hold letters, digits and hyphens. ``passes`` is an aggregate over the rows of one load.
    All rows are written to a folder that no table names and checked there. A load
    becomes visible when the catalog lists its folder as a partition, which moves no data.
    Loads that either table lists are skipped, so a repeated run adds nothing
    twice; rows that arrive for them later are not added.
    """
    spark = rows.sparkSession
    done = loads_of(spark, table) | loads_of(spark, rejected)
    folder = new_run_dir(spark, "staged_loads")
    new = rows.where(~F.col("load_id").isin(list(done))) if done else rows
    new.hint("rebalance", F.col("load_id")).write.partitionBy("load_id").parquet(folder)
    staged = spark.read.schema(rows.schema).parquet(folder)
    verdicts = staged.groupBy("load_id").agg(F.coalesce(passes, F.lit(False)).alias("passed")).collect()  # one row per load
    for target, passed in ((table, True), (rejected, False)):
        loads = [r.load_id for r in verdicts if r.passed == passed]
        if loads:
            places = " ".join(f"PARTITION (load_id = '{load}') LOCATION '{folder}/load_id={load}'" for load in loads)
            spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {places}")
        spark.catalog.refreshTable(target)
