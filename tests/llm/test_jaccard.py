"""Groups of similar documents, against all pairs of small invented texts."""

import random
import re

import numpy as np
import pytest

from tidewater.llm import jaccard


def invented(rng):
    """Texts with exact copies, near copies of several strengths, chains of them and shared passages."""
    words = lambda n: [rng.choice("ab Cde fghi É ü 日本 x9 The".split()) + str(rng.randrange(60)) for _ in range(n)]
    shared, texts = words(40), [None, "", " \n", "one", "One", "one two", "ONE  two\n", "É x y", "é x y"]
    for size in (12, 40, 90, 400):
        for _ in range(6):
            own = words(size)
            for _ in range(rng.randrange(1, 9)):
                texts.append(rng.choice([" ", "\t"]).join(own))
                own = list(own)
                for _ in range(rng.choice([0, 1, 1, 2, size // 40])):
                    own[rng.randrange(len(own))] = words(1)[0]
            texts.append(" ".join(own[: size // 2] + shared + own[size // 2 :]))
    return texts


def groups_of_all_pairs(texts):
    sets = []
    for text in texts:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("limit", [jaccard.REGION_SETS, 3], ids=["small regions", "divided regions"])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(jaccard, "REGION_SETS", limit)
    monkeypatch.setattr(jaccard, "PIVOTS", 3)
    texts = invented(random.Random(4))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, name string, n int").repartition(3)
    found = jaccard.similar_documents(docs)
    assert sorted(map(tuple, found.collect())) == groups_of_all_pairs(texts)


def test_rows_without_key_and_empty_tables(spark):
    text = "made up words that fill one small document"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (None, None), (7, "")], "doc_id bigint, text string")
    found = sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 6, 5), (5, 6, 5), (5, 6, 5), (None, 0, None), (7, 0, 7)], key=str)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_cells_around_pivots_lose_no_link(seed):
    rng = np.random.default_rng(seed)
    centres = [rng.integers(0, 2**63, rng.integers(20, 200), dtype=np.uint64) for _ in range(12)]
    sets = []
    for _ in range(300):
        own = centres[rng.integers(12)].copy()
        changed = rng.integers(0, 1 + len(own) // 9)
        own[rng.integers(0, len(own), changed)] = rng.integers(0, 2**63, changed, dtype=np.uint64)
        sets.append(np.unique(own))

    def groups(pairs):
        group = np.arange(len(sets))
        for a, b in pairs:
            group[group == group[b]] = group[a]
        return [int(np.flatnonzero(group == g)[0]) for g in group]

    apart = [(a, b) for b in range(300) for a in range(b)
             if 100 * (common := len(np.intersect1d(sets[a], sets[b]))) >= 90 * (len(sets[a]) + len(sets[b]) - common)]
    assert groups(jaccard.RegionSets(sets, 90).join()) == groups(apart)
