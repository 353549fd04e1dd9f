"""Periodic runs, against a comparison of all words at all distances."""

import random

import numpy as np
import pytest

from tidewater.llm import periodic


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= 3 * period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return {(*place, period) for place, period in found.items()}


def invented_words(rng):
    words, size = [], rng.randrange(300)
    while len(words) < size:
        piece = [rng.randrange(rng.choice([2, 4, 100])) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 13, 17, 31, 33, 40]))]
        words += (piece * rng.randrange(1, 9))[: rng.randrange(1, 300)]
        words += [rng.randrange(50) for _ in range(rng.randrange(20))]
        if rng.random() < 0.2:
            words += words[-rng.randrange(1, 60) :] * rng.randrange(6)
    return words


def test_runs_equal_those_of_all_comparisons():
    rng = random.Random(1)
    for _ in range(300):
        texts = [invented_words(rng) for _ in range(rng.randrange(1, 4))]
        symbols, wanted = [], set()
        for i, words in enumerate(texts):
            wanted |= {(start + len(symbols), length, period) for start, length, period in all_runs(words)}
            symbols += [*words, 1000 + i]
        found = periodic.periodic_runs(np.array(symbols), max(map(len, texts)))
        assert sorted(map(tuple, found.tolist())) == sorted(wanted)


def test_very_long_periods_are_found():
    words = np.random.default_rng(0).integers(0, 5000, 300_000)
    words[50_000:250_000] = np.resize(words[50_000:93_003], 200_000)
    words[49_999], words[250_000] = -1, -1
    assert periodic.periodic_runs(words, len(words)).tolist() == [[50_000, 200_000, 43_003]]


@pytest.mark.parametrize("chunk", [periodic.CHUNK_WORDS, 5])
def test_documents_get_runs_and_collapsed_text(spark, monkeypatch, chunk):
    monkeypatch.setattr(periodic, "CHUNK_WORDS", chunk)
    texts = [None, "", " \t", "a a a a a", "x é  é é\né é é y", "a b a b a b a b c a b a b a b a b", "one two", "one two"]
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, found string")
    got = {r.doc_id: r for r in periodic.find_periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r.runs] for i, r in got.items() if r.runs}
    assert runs == {4: [(1, 6, 1)], 5: [(0, 8, 2), (9, 8, 2)]}
    assert [got[i].collapsed for i in range(8)] == ["", "", "", "a a a a a", "x é y", "a b c a b", "one two", "one two"]
    assert {r.found for r in got.values()} == {"clash"}
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0
