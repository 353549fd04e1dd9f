"""Corpus jobs over a folder of Parquet tables.

Each job is a function ``(spark, folder)`` that applies one operator with its
production parameters to a whole table and returns digest columns, so two runs
can be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hamming_search import nearest_codes, sign_code
from tidewater.llm.jaccard import similar_documents
from tidewater.llm.mixing import mix_sources
from tidewater.llm.packing import pack_documents
from tidewater.llm.periodic import find_periodic_runs
from tidewater.llm.private_data import KINDS, find_private_data
from tidewater.llm.quality import passes, quality_ledger
from tidewater.llm.repeats import remove_repeated_passages
from tidewater.llm.secrets import find_secrets, fit_filter, sample_findings
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.spans import span_text
from tidewater.llm.substrings import remove_repeated_strings
from tidewater.llm.tokens import count_tokens
from tidewater.llm.words import whole_text

MIX_SHARE = 1.5
MIX_EPOCHS = 2.0
MIX_WEIGHTS = (3.0, 1.0, 2.0)
TOKEN_LIMIT = 512
NEIGHBOURS = 10
QUERY_STEP = 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def hex64(value: Column) -> Column:
    """A bigint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(documents(spark, folder))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), passes(2).alias("kept"), "failed_rules",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mix_sources(documents(spark, folder), MIX_SHARE, MIX_EPOCHS, MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = pack_documents(documents(spark, folder), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "step_id",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return groups.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = count_tokens(documents(spark, folder), vocabulary_file())
    return counted.select(
        "doc_id", F.octet_length(whole_text("text")).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = find_private_data(documents(spark, folder))
    kinds = F.transform("exact", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(F.col("exact")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    cleaned = remove_repeated_strings(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cleaned = remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of documents with nearly equal shingles, for every document."""
    return similar_documents(documents(spark, folder))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and hashes of all runs and of the collapsed text."""
    found = find_periodic_runs(docs)
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    one = F.when(F.size("runs") > 0, longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), *[one[n].alias(n) for n in ("start", "length", "period")],
        F.floor(1000 * one["length"] / one["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document by a filter trained on the table's own findings."""
    docs = documents(spark, folder)
    found = find_secrets(docs, fit_filter(sample_findings(docs)))
    return found.select(
        "doc_id", "n_candidates", F.size("secrets").cast("bigint").alias("n_secrets"), span_text(F.col("secrets")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest sign codes of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)
