"""The corpus pipeline, stage by stage, over tables with odd rows."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jobs
from tidewater.workspace import new_run_dir, shared_root


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages_hand_documents_on(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    docs = jobs.documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = new_run_dir(spark, "stage")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "near-duplicates":
            assert docs.select("doc_id").distinct().count() == counts[-1]
    raw, good, single, redacted, mixed, pieces = counts
    assert raw > good > single == redacted and mixed > single and pieces > 0


def test_documents_without_an_id_of_their_own_are_kept(spark):
    # Invented texts: two without an id, two that share one, a copy of a row and a copy without its id.
    texts = [" ".join(f"{name}{n * n}" for n in range(60)) for name in ("ash", "birch", "cedar", "elm")]
    distinct = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a")]
    docs = spark.createDataFrame([*distinct, distinct[2], (None, texts[3], "a")], "doc_id bigint, text string, source string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, single.collect()), key=str) == sorted(distinct, key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert {r.text for r in mixed} >= set(texts)
    assert abs(sum(len(r.text.split()) for r in mixed) - jobs.MIX_SHARE * 6 * 60) <= 6


def test_empty_table_goes_through(spark, data_dir):
    docs = jobs.documents(spark, os.path.join(data_dir, "sf0.001")).where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_only_the_result_is_left_on_disk(spark, data_dir):
    root = f"{shared_root(spark).removeprefix('file:')}/tidewater"
    left = lambda: set(os.listdir(root)) if os.path.isdir(root) else set()
    before = left()
    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert len(left() - before) == 1 and pieces.count() > 0
