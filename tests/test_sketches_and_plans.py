"""Approximate counts checked against exact ones, and the physical plans of
the counting jobs."""

import pytest
from helpers import duck

from tidewater.operators import sketches
from tidewater.plans import records, words
from tidewater.plans import statements as Q


@pytest.fixture(scope="module")
def exact(sf001):
    return {w: c for w, c in duck(sf001, Q.WORD_COUNT_SQL)}


def test_count_min_never_under_counts(spark, sf001, exact):
    est = {r.word: r.est for r in words.approx_word_count(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    total = sum(exact.values())
    eps, _ = sketches.DEFAULT_EPS, sketches.DEFAULT_DELTA
    over = [est[w] - exact[w] for w in exact]
    assert min(over) >= 0
    # The bound eps * N holds for each word with probability 1 - delta.
    assert sum(o > eps * total for o in over) <= sketches.DEFAULT_DELTA * len(over)


def test_heavy_hitters_cover_every_word_above_the_share(spark, sf001, exact):
    total = sum(exact.values())
    got = {r.word: r.est for r in words.approx_top_words(spark, sf001).collect()}
    heavy = {w for w, c in exact.items() if c > 0.01 * total}
    assert heavy <= got.keys()
    assert all(exact[w] <= got[w] <= exact[w] + sketches.DEFAULT_EPS * total for w in got)
    assert all(exact[w] > (0.01 - sketches.DEFAULT_EPS) * total for w in got)


def test_distinct_estimates(spark, sf001, exact):
    est = words.approx_distinct_words(spark, sf001).collect()[0].est_words
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    ids = duck(sf001, "SELECT count(DISTINCT id) FROM record_feed")[0][0]
    est_ids = records.approx_distinct_ids(spark, sf001).collect()[0].est_ids
    assert abs(est_ids - ids) <= 0.05 * ids
    per_file = {f: n for f, n in duck(sf001, Q.TOKENS_CTE + "SELECT file_name, count(DISTINCT word) FROM tok GROUP BY 1")}
    got = {r.file_name: r.est_words for r in words.approx_words_per_file(spark, sf001).collect()}
    assert got.keys() == per_file.keys()
    assert all(abs(got[f] - n) <= max(2, 0.05 * n) for f, n in per_file.items())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_one_partial_aggregate_exchange_without_python(spark, sf001):
    plan = _plan(words.word_count(spark, sf001))
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # One exchange on the word; the other (if any) only spreads a single-split scan.
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(hashed) == 1


def test_feed_scan_prunes_columns(spark, sf001):
    plan = _plan(records.keyed_sum(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,data:string>" in scan


def test_lower_casing_and_well_split_tables_are_not_shuffled(spark, sf001):
    from tidewater.sources.tables import spread

    assert "Exchange" not in _plan(words.text_lower(spark, sf001))
    assert "Exchange" not in _plan(spread(spark.range(0, 100, numPartitions=3)))
    assert "Exchange" in _plan(spread(spark.range(0, 100, numPartitions=1)))


@pytest.mark.parametrize("job", [words.text_split, words.filter_non_empty])
def test_a_line_is_matched_once_for_its_pieces(spark, sf001, job):
    [generate] = [line for line in _plan(job(spark, sf001)).splitlines() if "Generate posexplode" in line]
    assert generate.count("value#") == 1


def test_running_total_shuffles_its_rows_once(spark):
    from tidewater.operators.keyed import running_total

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(0, 1000).selectExpr("id AS seq", "id % 7 AS k", "concat(id, 'x') AS payload")
        plan = _plan(running_total(df, key="k", order=["seq"], name="cnt")).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan if "Exchange hashpartitioning" in line]
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert len(exchanges) >= 3 and sum("payload" in line for line in below) == 1


def test_running_total_with_stray_and_missing_order_values(spark):
    # Made-up rows: a hot key, one sequence number far from all others, and rows without one.
    from tidewater.operators.keyed import running_total

    df = spark.range(0, 50000).selectExpr("id AS seq", "1 AS k").unionByName(
        spark.createDataFrame([(10**15, 1), (None, 1), (None, None), (5, None)], "seq bigint, k int")
    )
    rows = running_total(df, key="k", order=["seq"], name="cnt")
    got = {(r.k, r.seq): r.cnt for r in rows.where("seq IS NULL OR seq IN (0, 5, 49999, 1000000000000000)").collect()}
    assert got == {(1, None): 1, (1, 0): 2, (1, 5): 7, (1, 49999): 50001, (1, 10**15): 50002, (None, None): 1, (None, 5): 2}
    assert rows.count() == 50004
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = rows.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(per_task) < 30000


def test_running_count_spreads_a_hot_key(spark):
    # Made-up rows: one key holds most of them.
    df = spark.range(0, 20000).selectExpr("id AS seq", "CASE WHEN id % 10 < 8 THEN 1 ELSE id END AS k")
    from tidewater.operators.keyed import running_total

    out = running_total(df, key="k", order=["seq"], name="cnt", segment_width=1000)
    hot = out.where("k = 1")
    assert hot.selectExpr("max(cnt)", "count(*)").collect()[0] == (16000, 16000)
    assert hot.selectExpr("count(DISTINCT cnt)").collect()[0][0] == 16000
    # With small-partition coalescing off, the hot key's rows are seen to
    # land in several tasks of the window stage.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = hot.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 16000 and max(per_task) < 16000
