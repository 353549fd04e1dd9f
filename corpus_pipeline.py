"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame that is written as Parquet before
the next stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import jobs
from tidewater.llm.mixing import mix_sources, repeat_documents
from tidewater.llm.packing import pack_documents
from tidewater.llm.private_data import find_private_data
from tidewater.llm.quality import passes, quality_ledger
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.spans import redact
from tidewater.llm.words import whole_text
from tidewater.workspace import intermediate_run_dirs, new_run_dir, remove_run_dir


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule; null and empty texts have too few words, repeated rows are judged alike."""
    return quality_ledger(docs).where(passes(2)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; of repeated rows, one.

    Ids may be missing or shared by different texts: a document is known by its id
    and text together, and one without an id is kept where no other in its group has one.
    """
    known = docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("digest")))
    groups = near_duplicates(known, shingle=3, max_bits=3, key="_key")
    first = groups.where("_key = component_id").select("_key")
    return known.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated rows too, personal data replaced by its kind; a null text stays null."""
    found = find_private_data(docs)
    redacted = F.when(F.col("text").isNotNull(), redact(whole_text("text"), F.col("spans")))
    return _as_documents(found.withColumn("text", redacted), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, or left out, so that their sources meet the target weights.

    Null and empty texts stay once; a null source is one source; repeated rows are documents of their own.
    """
    mixed = mix_sources(docs, jobs.MIX_SHARE, jobs.MIX_EPOCHS, jobs.MIX_WEIGHTS, keep_rows=True)
    rows = mixed.select("row.*", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    return _as_documents(repeat_documents(rows, F.col("_taken"), F.col("_size")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences.

    A null or empty text is one end token; repeated rows are packed separately.
    """
    return pack_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("private data", redact_private_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder.

    Only the last stage's table is left; others are removed once the next one is written.
    """
    docs, before = jobs.documents(spark, folder), None
    for _, stage in STAGES:
        out = new_run_dir(spark, "corpus")
        with intermediate_run_dirs(spark):
            stage(spark, docs, folder).write.parquet(out)
        if before:
            remove_run_dir(spark, before)
        docs, before = spark.read.parquet(out), out
    return docs
