"""Properties checked against brute-force Python versions: lower-casing,
tokenizing, counting and loading."""

import re
from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import text as T
from tidewater.operators.keyed import running_total
from tidewater.plans import words

WORD = re.compile(r"[A-Za-z0-9_]+")


def python_tokens(s):
    return [] if s is None else WORD.findall(s.lower())


def test_text_lower_is_the_full_unicode_mapping(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = f"{data_dir}/{folder}"
        src = dict(duckdb.sql(f"SELECT line_id, value FROM read_parquet('{path}/text_lines.parquet')").fetchall())
        got = {r.line_id: r.value for r in words.text_lower(spark, path).collect()}
        assert got == {k: (None if v is None else v.lower()) for k, v in src.items()}
        assert all(v is None or v == v.lower() for v in got.values())


# Text mixing ASCII, separators, accents, other scripts and case-changing
# letters (Kelvin sign, dotted capital I, final sigma); made up for the test.
ALPHABET = st.sampled_from(list("aZ_09 \t,.'-") + ["é", "ß", "Σ", "ς", "K", "İ", "日", "​", "Ａ"])
LINES = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokens_counts_and_running_counts(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    toks = [(i, p, w) for i, s in enumerate(lines) for p, w in enumerate(python_tokens(s))]
    assert sorted(map(tuple, T.tokenize(df).collect())) == sorted(toks)
    counts = Counter(w for _, _, w in toks)
    assert {r.word: r.cnt for r in T.count_words(df).collect()} == counts
    run = running_total(T.tokenize(df), key="word", order=["line_id", "pos"], name="cnt", segment_width=3)
    seen, want = Counter(), []
    for i, p, w in sorted(toks):
        seen[w] += 1
        want.append((i, p, w, seen[w]))
    assert sorted(map(tuple, run.select("line_id", "pos", "word", "cnt").collect())) == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_pieces_of_split_lines(spark, lines):
    lines = [*lines, None, "", " ", "\n", "\r\n", " \na", "a\n", "a", "a", "é😀b"]
    want = []
    for i, s in enumerate(lines):
        pieces = [] if s is None else re.split("[^A-Za-z0-9_]+", s)
        while s and pieces and not pieces[-1]:
            pieces.pop()
        want += [(i, p, w) for p, w in enumerate(pieces)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    assert sorted(map(tuple, T.split_lines(df).collect())) == want
    assert sorted(map(tuple, T.pieces_non_empty(df).collect())) == [r for r in want if r[2]]
