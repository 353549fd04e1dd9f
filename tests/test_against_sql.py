"""Every batch job against DuckDB SQL that states its result, at sf0.01."""

import pytest
from helpers import assert_same_rows, duck

from tidewater.plans import statements as Q
from tidewater.plans import records, words

CASES = [
    ("word_count", words.word_count, Q.WORD_COUNT_SQL),
    ("word_count_by_file", words.word_count_by_file, Q.WORD_COUNT_BY_FILE_SQL),
    ("data_word_count", words.data_word_count, Q.DATA_WORD_COUNT_SQL),
    ("tokenize", words.tokenize, Q.TOKENIZE_SQL),
    ("word_pairs", words.word_pairs, Q.WORD_PAIRS_SQL),
    ("token_length", words.token_length, Q.TOKEN_LENGTH_SQL),
    ("line_token_counts", words.line_token_counts, Q.LINE_TOKEN_COUNTS_SQL),
    ("word_count_per_record", words.word_count_per_record, Q.WORD_COUNT_PER_RECORD_SQL),
    ("word_count_reconcile", words.word_count_reconcile, Q.WORD_COUNT_RECONCILE_SQL),
    ("text_split", words.text_split, Q.TEXT_SPLIT_SQL),
    ("filter_non_empty", words.filter_non_empty, Q.FILTER_NON_EMPTY_SQL),
    ("source_records", records.source_records, Q.SOURCE_RECORDS_SQL),
    ("map_record", records.map_record, Q.RECORDS_SQL),
    ("project_by_name", records.project_by_name, Q.RECORDS_SQL),
    ("project_by_position", records.project_by_position, Q.RECORDS_SQL),
    ("udf_map", records.udf_map, Q.RECORDS_SQL),
    ("view_select_star", records.view_select_star, Q.RECORDS_SQL),
    ("key_by", records.key_by, Q.KEY_BY_SQL),
    ("keyed_sum", records.keyed_sum, Q.KEYED_SUM_SQL),
    ("records_per_id", records.records_per_id, Q.RECORDS_PER_ID_SQL),
    ("records_per_data", records.records_per_data, Q.RECORDS_PER_DATA_SQL),
    ("feed_lateness_by_shard", records.feed_lateness_by_shard, Q.FEED_LATENESS_BY_SHARD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_sum_matches_sql(spark, data_dir, folder):
    # Copies of a redelivered row share a seq, so the pair of totals they
    # carry may come in either order; compare per (seq, id) as sorted lists.
    path = f"{data_dir}/{folder}"
    got = {}
    for r in records.running_sum(spark, path).collect():
        got.setdefault((r.seq, r.id), []).append(r.total)
    want = {}
    for seq, id_, total in duck(path, Q.RUNNING_SUM_SQL):
        want.setdefault((seq, id_), []).append(total)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
