"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.vantage import near_links
from tidewater.llm.words import whole_text
from tidewater.workspace import new_run_dir

SEED = 42
BLOCK_SHINGLES = 65_536


def text_fingerprint(text: str, shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 if more than half of the shingles' hashes have it."""
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK_SHINGLES):
        block = hashes[at : at + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprints of whole texts as signed bigints."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return prints(text)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Texts are lower-cased in A-Z and cut into shingles of ``shingle`` words,
    repeats included; a shorter text is one shingle, and a text without words
    (or null) has fingerprint 0, linked like any other. Returns the key,
    ``fingerprint`` (bigint) and ``component_id``, the smallest non-null key in
    the group (null if it has none), for every row, repeated rows included.

    Documents with equal fingerprints are reduced to one row before any are
    compared, so a large group of copies costs one comparison.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    docs.select(F.col(key), fingerprint(whole_text(text), shingle).alias("fingerprint")).write.parquet(f"{folder}/docs")
    own = spark.read.parquet(f"{folder}/docs")
    own.groupBy("fingerprint").agg(F.min(key).alias("first_key")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    grouped = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")
    )
    first = grouped.groupBy(F.col("root").alias("r")).agg(F.min("first_key").alias("component_id"))
    first.write.parquet(f"{folder}/first")  # the join below can then split a very large group
    first = spark.read.parquet(f"{folder}/first")
    ids = grouped.join(first, F.col("root") == F.col("r")).select(F.col("fingerprint").alias("f"), "component_id")
    return own.join(ids, F.col("fingerprint") == F.col("f")).select(key, "fingerprint", "component_id")
