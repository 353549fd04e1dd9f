"""Golden tests on small inputs built here: the six-line word count, the
three-record load and the tokenizer's edge cases."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tidewater import schemas
from tidewater.operators import records as R
from tidewater.operators import text as T
from tidewater.operators.keyed import running_total
from tidewater.sinks import tables as TB
from tidewater.sinks.writers import append
from tidewater.workspace import new_run_dir, unique_name

SIX_LINES = [
    "To be or not to be",
    "That is the question",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles",
    "And by opposing end them",
]

THREE_RECORDS = [(1, "foo"), (1, "bar"), (1, "baz")]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(SIX_LINES)], "line_id bigint, value string")


def test_final_counts(lines):
    got = {r.word: r.cnt for r in T.count_words(lines).collect()}
    assert len(got) == 30 and sum(got.values()) == 39
    assert got["to"] == 4 and got["the"] == 3
    assert {w for w, n in got.items() if n == 2} == {"and", "be", "of", "or"}


def test_per_record_counts(lines):
    toks = T.tokenize(lines)
    rows = running_total(toks, key="word", order=["line_id", "pos"], name="cnt", segment_width=2).collect()
    assert len(rows) == 39
    assert [r.cnt for r in sorted((r for r in rows if r.word == "to"), key=lambda r: (r.line_id, r.pos))] == [1, 2, 3, 4]
    last = Counter()
    for r in rows:
        last[r.word] = max(last[r.word], r.cnt)
    assert last == Counter({r.word: r.cnt for r in T.count_words(lines).collect()})


# Tokenizer edge cases, one line each. The Kelvin sign lower-cases to k.
EDGE = [
    ("", []),
    ("  ,; ", []),
    ("'tis don't", ["tis", "don", "t"]),
    ("a_b 3.14 x-y", ["a_b", "3", "14", "x", "y"]),
    ("a\tb\nc", ["a", "b", "c"]),
    ("Café naïve", ["caf", "na", "ve"]),
    ("日本語 abc", ["abc"]),
    ("\u212aelvin", ["kelvin"]),
    ("\u0130stanbul", ["i", "stanbul"]),
    (None, []),
]


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE)], "line_id bigint, value string")
    got = {}
    for r in T.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    for i, (_, want) in enumerate(EDGE):
        assert [w for _, w in sorted(got.get(i, []))] == want, EDGE[i]
    counts = {r.line_id: r.n_tokens for r in T.line_token_counts(df).collect()}
    assert counts == {i: len(w) for i, (_, w) in enumerate(EDGE)}


def test_user_table_function_matches_expressions(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE)], "line_id bigint, value string")
    udtf_rows = R.flat_map_lines(df, R.LineTokens, R.LINE_TOKENS_SCHEMA)
    assert sorted(udtf_rows.collect()) == sorted(T.tokenize(df).collect())


def test_split_keeps_leading_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([(0, ",a,,b,,"), (1, ""), (2, ",,"), (3, None)], "line_id bigint, value string")
    got = {}
    for r in T.split_lines(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.piece))
    assert [p for _, p in sorted(got[0])] == ["", "a", "b"]
    assert [p for _, p in sorted(got[1])] == [""]
    assert 2 not in got and 3 not in got


@pytest.fixture
def records(spark):
    return spark.createDataFrame(THREE_RECORDS, "id bigint, data string")


def _table(spark, columns=schemas.RECORD_TABLE_COLUMNS):
    warehouse = new_run_dir(spark, "fixture") + "/warehouse"
    db = unique_name("db")
    return TB.create_path_table(spark, warehouse, db, "table1", columns), warehouse, db


def test_loads_add_up_and_ddl_repeats(spark, records):
    name, warehouse, db = _table(spark)
    append(records, name)
    assert sorted(spark.table(name).collect()) == sorted(records.collect())
    TB.create_path_table(spark, warehouse, db, "table1", schemas.RECORD_TABLE_COLUMNS)
    append(records, name)
    assert Counter(map(tuple, spark.table(name).collect())) == Counter({r: 2 for r in THREE_RECORDS})
    assert TB.describe(spark, name) == [("id", "bigint", "unique id"), ("data", "string", None)]


def test_mismatched_columns_are_refused_before_writing(spark, records):
    name, *_ = _table(spark)
    with pytest.raises(ValueError):
        append(records.select("data", "id"), name)
    with pytest.raises(ValueError):
        append(records.select("id"), name)
    assert spark.table(name).count() == 0


def test_view_name_twice_is_an_error(spark, records):
    view = unique_name("records")
    R.register_view(records, view)
    with pytest.raises(AnalysisException):
        R.register_view(records, view)


def test_project_by_name_and_position(spark):
    wide = spark.createDataFrame([("x", 7, "y")], "data string, id bigint, extra string")
    assert R.project_by_name(wide).collect()[0].asDict() == {"id": 7, "data": "x"}
    with pytest.raises(AnalysisException):
        R.project_by_name(wide.drop("id")).collect()
    pair = spark.createDataFrame([(5, "z")], "f0 bigint, whatever string")
    assert R.project_by_position(pair).collect()[0].asDict() == {"id": 5, "data": "z"}
    with pytest.raises(ValueError):
        R.project_by_position(wide)
