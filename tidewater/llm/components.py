"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach.

    Returns ``(node, root)``. Each round takes the smallest label among a node's
    neighbours and then the label of that label, so long chains need few rounds.
    A node with very many links is no hot spot: minima are taken before rows are
    shuffled, and adaptive execution can split the joins. Every round is written
    to the shared folder, so a lost executor never repeats earlier rounds.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b")
    both.distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("root")
    )
    done, changed = 0, True
    while changed:
        labels.write.parquet(f"{folder}/labels-{done}")
        old = spark.read.parquet(f"{folder}/labels-{done}")
        near = (
            both.join(old, F.col("a") == F.col("node")).groupBy(F.col("b").alias("n")).agg(F.min("root").alias("near"))
        )
        nearer = old.join(near, F.col("node") == F.col("n")).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("root")
        )
        jump = old.select(F.col("node").alias("n"), F.col("root").alias("far"))
        labels = nearer.join(jump, F.col("root") == F.col("n"), "left").select(
            "node", "before", F.least("root", F.coalesce("far", "root")).alias("root")
        )
        done += 1
        labels.write.parquet(f"{folder}/step-{done}")
        labels = spark.read.parquet(f"{folder}/step-{done}")
        changed = not labels.where("root < before").isEmpty()
        labels = labels.select("node", "root")
    return labels
