"""Mixing sources to target weights by capped water-filling.

Every source has a size and a weight. The words to take are shared out by
weight; a source whose share exceeds ``max_epochs`` times its size is clamped
there, and what it leaves over is shared again by weight among the others,
until no share is too large. The documents of a source are then repeated as
often as its target needs: whole repetitions for all of them, one more for a
seeded selection, and a part of a repetition where the selection ends, so the
words taken meet the target almost exactly.

The selection never orders the documents of a source. Documents are hashed to
``SELECTION_BINS`` bins per source, the sizes of the bins are summed before
the shuffle, and the bins up to the target are taken. A source with a third of
all documents costs each task no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import SPACE_RUN, whole_text, word_count
from tidewater.workspace import new_run_dir

SELECTION_BINS = 4096
#: Plans of at most this many sources (a few dozen bytes each) are broadcast.
BROADCAST_SOURCES = 10_000


def cycled_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, repeating weights.

    ``sources`` has one row per source; the order needs them in one task.
    """
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(choices, F.pmod(rank, F.lit(len(weights)))))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows with ``source_size`` and ``weight``.

    Targets are proportional to the weights, at most ``max_epochs`` times the
    size, and add up to ``total`` (to all caps together where they are less).
    Sources of weight or size 0 get 0. Each round is one aggregate over the
    sources; the driver sees its two sums.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = (cap <= F.col("weight") * F.lit(level)) | (F.col("weight") == 0)
        row = sources.agg(
            F.count_if(full).alias("n"),
            F.sum(F.when(full & (F.col("weight") > 0), cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["n"] == clamped or not row["open"]:
            break
        clamped, level = row["n"], max(0.0, total - row["used"]) / row["open"]
    target = F.when(F.col("weight") == 0, 0.0).otherwise(F.least(cap, F.col("weight") * F.lit(level)))
    return sources.withColumn("target", target)


def _unit_bin(keys: list[str], seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(SELECTION_BINS))


def mix_sources(
    docs: DataFrame,
    share: float,
    max_epochs: float,
    weights: tuple[float, ...],
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 17,
    keep_rows: bool = False,
) -> DataFrame:
    """Decide how many words of every document a mix takes.

    The mix takes ``share`` times the words of all documents; weights repeat
    over the sources in code-point order, a null source being one of its own
    and last. Returns the key, source and ``size`` (words of the whole text, 0
    for null) of every row, the ``source_size`` and ``target`` of its source and
    ``taken``: at most ``max_epochs`` times the size, repetitions counted. The
    same rows and seed give the same result. Rows with equal keys are chosen
    together; an empty table gives no rows. ``keep_rows`` adds ``row``, a struct of
    all columns of ``docs``, so no join by key is needed to find the document again.
    """
    row = [F.struct(*docs.columns).alias("row")] if keep_rows else []
    sized = docs.select(F.col(key), F.col(source), word_count(whole_text(text)).alias("size"), *row)
    binned = sized.withColumn("_bin", _unit_bin([key], seed))
    folder = new_run_dir(docs.sparkSession, "mix")
    binned.groupBy(source, "_bin").agg(F.sum("size").alias("_words")).write.parquet(folder)
    bins = docs.sparkSession.read.parquet(folder)

    sources = bins.groupBy(source).agg(F.sum("_words").alias("source_size"))
    n_sources, total = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    targets = water_fill(cycled_weights(sources, source, weights), share * total, max_epochs)
    plan = (
        targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("_whole", F.floor("_epochs"))
        .withColumn("_extra", (F.col("_epochs") - F.col("_whole")) * F.col("source_size"))
        .select(F.col(source).alias("_source"), "source_size", "target", "_whole", "_extra")
    )
    # The bin in which the running size reaches the extra words, and the part of it that is taken.
    before = F.sum("_words").over(Window.partitionBy(source).orderBy("_bin")) - F.col("_words")
    last = (
        bins.withColumn("_before", before)
        .join(plan, F.col(source).eqNullSafe(F.col("_source")))
        .where((F.col("_before") <= F.col("_extra")) & (F.col("_extra") < F.col("_before") + F.col("_words")))
        .groupBy("_source", "source_size", "target", "_whole")
        .agg(F.max("_bin").alias("_last"), F.max((F.col("_extra") - F.col("_before")) / F.col("_words")).alias("_part"))
    )
    plan = plan.alias("p").join(
        last.select(F.col("_source").alias("_s"), "_last", "_part"), F.col("_source").eqNullSafe(F.col("_s")), "left"
    ).drop("_s")
    if n_sources <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    part = (
        F.when(F.col("_bin") < F.col("_last"), 1.0).when(F.col("_bin") == F.col("_last"), F.col("_part")).otherwise(0.0)
    )
    return (
        binned.join(plan, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("taken", (F.col("_whole") * F.col("size") + F.round(part * F.col("size"))).cast("bigint"))
        .select(key, source, "size", "source_size", "target", "taken", *(["row"] if keep_rows else []))
    )


def repeat_documents(docs: DataFrame, taken: Column, size: Column, text: str = "text") -> DataFrame:
    """Repeat every row as its ``taken`` words ask: whole texts, then the leading words left over.

    Rows that take nothing go. A document without words takes nothing and is
    kept once, as it weighs nothing in any mix.
    """
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(1).cast("int")
    rest = F.when(size > 0, taken % size).otherwise(0).cast("int")
    body = F.regexp_replace(whole_text(text), rf"\A{SPACE_RUN}", "")
    tail = F.element_at(F.split(body, SPACE_RUN, F.col("_rest") + 1), -1)
    leading = F.when(F.col("_copy") == 0, F.left(body, F.length(body) - F.length(tail))).otherwise(F.col(text))
    copies = F.sequence(F.when(rest > 0, 0).otherwise(1), whole)
    return (
        docs.withColumns({"_rest": rest, "_copy": F.explode(F.when((whole > 0) | (rest > 0), copies))})
        .withColumn(text, leading)
        .drop("_rest", "_copy")
    )
