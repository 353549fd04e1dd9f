"""Operators that search texts and codes, against brute force on small made-up rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hamming_search, jobs, passages, private_data, repeats, secrets, spans, substrings, trees, vantage
from tidewater.llm.words import whole_text

SCHEMA = "doc_id bigint, text string, kept string, exact int"


@pytest.fixture(scope="module")
def texts():
    """Invented documents that share passages at odd places, with copies, periodic and multi-byte text."""
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("ab cde fghi jklmn é ü 日本 x9".split()) + str(rng.randrange(99)) for _ in range(n))
    passage, other = words(120), words(70)
    out = [None, "", "short", words(49), passage, passage, "a" * 900, "ab " * 400, "z" + "a" * 405]
    for cut in (0, 3, 40, 61):
        out += [words(30) + " " + passage[cut:] + " " + words(20), words(5) + "  " + passage[: 700 + cut], other + "\n" + passage]
    return [*out, other[:420] + words(9), words(9) + other[5:], words(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def covered(starts, size, total):
    inside = np.zeros(total + 1, bool)
    for s in starts:
        inside[s : s + size] = True
    return inside


@pytest.fixture(params=[passages.FREQUENT_BLOCKS, 2, 0], ids=["in shards", "mixed", "by counts"])
def frequent_blocks(request, monkeypatch):
    """Blocks of one anchor from which on windows are counted instead of compared in a shard."""
    monkeypatch.setattr(passages, "FREQUENT_BLOCKS", request.param)


def test_repeated_byte_strings_are_removed(spark, docs, texts, frequent_blocks):
    size, bodies = substrings.MIN_BYTES, [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + size] for b in bodies for i in range(len(b) - size + 1))
    for r in substrings.remove_repeated_strings(docs).collect():
        body = bodies[r.doc_id]
        inside = covered([i for i in range(len(body) - size + 1) if seen[body[i : i + size]] > 1], size, len(body))
        kept = bytes(b for b, gone in zip(body, inside) if not gone)
        runs = int((np.diff(np.r_[0, inside.astype(int)]) == 1).sum())
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == (kept, len(body), len(body) - len(kept), runs)
    assert substrings.remove_repeated_strings(docs.limit(0)).count() == 0


def test_passages_of_earlier_documents_are_removed(docs, texts, frequent_blocks):
    size, own = repeats.WINDOW_WORDS, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, words in enumerate(own):
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc)
    for r in repeats.remove_repeated_passages(docs).collect():
        words = own[r.doc_id]
        starts = [i for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < r.doc_id]
        inside = covered(starts, size, len(words))
        kept = " ".join(w for w, gone in zip(words, inside) if not gone)
        assert (r.kept, r.n_words, r.n_removed) == (kept, len(words), int(inside.sum()))
    assert repeats.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_of_one_document_lose_what_they_share(spark):
    # Made-up rows: one document stored twice, and rows without an id.
    text = " ".join(str(i * 7919) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end"), (None, None)], "doc_id bigint, text string")
    removed = lambda found: sorted((str(r.doc_id), r.n_removed) for r in found.collect())
    assert removed(substrings.remove_repeated_strings(docs)) == [("1", len(text)), ("1", len(text)), ("None", 0), ("None", len(text))]
    assert removed(repeats.remove_repeated_passages(docs)) == [("1", 0), ("1", 0), ("None", 0), ("None", 200)]


# Invented contacts and numbers; none belongs to anyone.
PRIVATE = [
    "a@b.c_d@e.fg 1.2.3.4.5.6.7.8 +1 (279) 555-0216", None, "", "é😀 4111 1111 1111 1111 and 4111-1111-1111-1112 256.1.1.1",
    "+12+3456789012 (+49) 30-1234567. x@y 0001.2.3.255", "@@ a@b..c a.b@c.d. 99999999999999999999.1.1.1 " * 300,
]


def test_exact_spans_follow_the_formats(spark):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20\-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    ]
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id int, text string")
    found = private_data.find_private_data(docs).withColumn("clean", spans.redact(whole_text("text"), F.col("spans")))
    for r in found.collect():
        want = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, holds) in enumerate(formats)
            for m in re.finditer(pattern, r.text or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))
        )
        assert [tuple(s) for s in r.exact] == want and set(r.exact) <= set(r.spans)
        assert all(r.text[s.start : s.end] not in r.clean for s in r.exact if s.kind == "card")
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_addresses_with_very_many_labels(spark):
    # An invented address whose domain has 200,000 parts.
    long = "a@b" + ".c" * 200_000
    docs = spark.createDataFrame([(f"x {long} y",)], "text string")
    (found,) = private_data.find_private_data(docs).collect()
    assert [(s.start, s.end, s.kind) for s in found.exact] == [(2, 2 + len(long), "email")]


def test_trees_find_broken_formats_in_held_out_documents(spark, data_dir):
    docs = jobs.documents(spark, os.path.join(data_dir, "sf0.1")).select("doc_id", "text").repartition(4, "doc_id")
    selection = private_data.fit_selection(docs.where("doc_id % 2 = 0"))
    # Addresses without the last dot and phone numbers without the plus: no exact format matches them.
    broken = F.regexp_replace(F.regexp_replace("text", r"(@[A-Za-z0-9-]+)\.([A-Za-z]+)(?![.A-Za-z0-9])", "$1$2"), r"\+(?=[0-9][ ().0-9-]{8,})", "")
    held_out = docs.where("doc_id % 2 = 1")
    counted = lambda rows, name: private_data.find_private_data(rows, selection=selection).select(
        "doc_id", F.size("exact").alias(f"exact_{name}"), (F.size("spans") - F.size("exact")).alias(f"added_{name}"))
    both = counted(held_out, "whole").join(counted(held_out.withColumn("text", broken), "broken"), "doc_id")
    hidden = F.col("exact_whole") - F.col("exact_broken")
    n_hidden, n_found, n_added = both.select(F.sum(hidden), F.sum(F.least(hidden, "added_broken")), F.sum("added_broken")).first()
    assert n_hidden > 50 and n_found >= 0.9 * n_hidden and n_found >= 0.9 * n_added

    # Invented addresses that go on before and after their exact part.
    odd = spark.createDataFrame([("Write to müller@example.org.",), ("mail jo@example.orgé, now",)], "text string")
    clean = private_data.find_private_data(odd, selection=selection).select(spans.redact(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in clean] == ["Write to <email>.", "mail <email>, now"]


def test_secret_filter_on_held_out_documents(spark, data_dir):
    docs = jobs.documents(spark, os.path.join(data_dir, "sf0.1")).repartition(4, "doc_id")
    labelled = secrets.sample_findings(docs.where("doc_id % 2 = 0")).withColumn(
        "label", secrets.issued_or_assigned(F.col("value"), F.col("before")))
    keep = secrets.fit_filter(labelled)
    held_out = docs.where("doc_id % 2 = 1")
    found = {(r.doc_id, s.start) for r in secrets.find_secrets(held_out, keep).collect() for s in r.secrets}
    truth = held_out.select("doc_id", F.explode(secrets.candidates(whole_text("text"))).alias("c"))
    truth = truth.where(secrets.issued_or_assigned(F.col("c.value"), F.col("c.before")) == 1)
    wanted = {(r.doc_id, r.start) for r in truth.select("doc_id", "c.start").collect()}
    assert wanted and len(found & wanted) >= 0.9 * len(wanted) and len(found & wanted) >= 0.9 * len(found)
    assert secrets.find_secrets(docs.limit(0), None).count() == 0


def test_rare_secrets_are_sampled_and_kept(spark, monkeypatch):
    # Invented keys, made up for this test: three assigned ones and one in an issued format.
    issued = "AKIA" + "Q7" * 8
    held = {n: f'token = "q{n}Zk8Rw2Lm5Xt9Bv"' for n in (700, 1900, 2800)} | {1200: f"see {issued} there"}
    docs = spark.createDataFrame([(n, held.get(n, f"part-number-{n:09d}")) for n in range(3000)], "doc_id int, text string")
    monkeypatch.setattr(secrets, "TRAINING_ROWS", 200)
    sample = secrets.sample_findings(docs).withColumn(
        "label", secrets.issued_or_assigned(F.col("value"), F.col("before"))).collect()
    assert sum(r.label for r in sample) == 4 and 20 < len(sample) < 200
    assert sum(r.weight for r in sample if not r.label) == pytest.approx(2996, rel=0.5)
    found = lambda keep: {r.doc_id for r in secrets.find_secrets(docs, keep).where(F.size("secrets") > 0).collect()}
    assert found(None) == set(held)
    assert found(trees.TreeScore((), secrets.FEATURES, 1.0)) == {1200}  # a filter that selects nothing


@pytest.mark.parametrize("shard_codes", [40, 50_000])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, shard_codes):
    rng = np.random.default_rng(2)
    codes = rng.integers(-(2**63), 2**63 - 1, 600)
    codes[:60] = codes[0]  # many ties
    codes[60:90] = codes[0] ^ 5
    table = spark.createDataFrame([*enumerate(codes.tolist()), (7, int(codes[7])), (None, 1), (999, None)], "id bigint, code bigint")
    monkeypatch.setattr(hamming_search, "SHARD_CODES", shard_codes)
    got = collections.defaultdict(list)
    for r in hamming_search.nearest_codes(table, table.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.id))
    assert len(got) == 60
    for query, found in got.items():
        apart = np.bitwise_count(codes.view(np.uint64) ^ codes.view(np.uint64)[query])
        assert found == sorted((int(d), i) for i, d in enumerate(apart) if i != query)[:5]
    assert hamming_search.nearest_codes(table.limit(0), table, 5).count() == 0
    few = hamming_search.nearest_codes(table.where("id < 3"), table.where("id = 1"), 5).collect()
    assert sorted(r.id for r in few) == [0, 2]


def test_sign_codes_refuse_long_vectors(spark):
    code = lambda n: spark.sql(f"SELECT array_repeat(1.0, {n}) AS v").select(hamming_search.sign_code(F.col("v"))).first()[0]
    assert code(3) == 7 and code(64) == -1
    with pytest.raises(Exception, match="at most 64"):
        code(65)


@pytest.mark.parametrize("depth", [0, 2, 5])
def test_vantage_tree_links_connect_all_close_pairs(depth):
    rng = np.random.default_rng(depth)
    base = rng.integers(0, 2**63, 500, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base[:200] ^ np.uint64(1 << 40), base[:200] ^ np.uint64(7), base[:9] ^ np.uint64(63)]))

    def groups(pairs):
        first = {int(p): int(p) for p in prints}

        def root(p):
            while first[p] != p:
                p = first[p]
            return p

        for a, b in pairs:
            first[root(int(a))] = root(int(b))
        return sorted(sorted(q for q in first if root(q) == r) for r in {root(p) for p in first})

    index, shard, home = vantage.route(prints, *vantage.fit_tree(prints[::3], depth), 3)
    assert home.sum() == len(prints)
    links = []
    for s in np.unique(shard):
        own = shard == s
        links += zip(*vantage.shard_links(prints[index[own & home]], prints[index[own & ~home]], 3), strict=True)
    assert all((int(a) ^ int(b)).bit_count() <= 3 for a, b in links)
    assert groups(links) == groups((a, b) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 3])


def _invented_prints(kind, n, rng):
    """Fingerprints at random, or in clusters that share most of their bits."""
    if kind == "random":
        return np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
    centres = rng.integers(0, 2**63, max(1, n // 2000), dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (6, n), dtype=np.uint64))
    return np.unique(centres[rng.integers(0, len(centres), n)] ^ flips)


@pytest.mark.parametrize("kind", ["random", "clustered"])
def test_groups_of_fingerprints_stay_small(kind):
    largest, visits = [], []
    for n in (20_000, 200_000):
        prints = _invented_prints(kind, n, np.random.default_rng(1))
        keys, _ = vantage.group_keys(prints, 3, np.zeros(0, np.uint64))
        values, sizes = np.unique(keys, return_counts=True)
        divided, _ = vantage.group_keys(prints, 3, values[sizes > 300])
        largest.append(np.unique(divided, return_counts=True)[1].max())
        visits.append((len(keys) / len(prints), len(divided) / len(prints)))
    assert all(once == 4 and twice <= 16 for once, twice in visits)
    assert max(largest) < 1500  # ten times the fingerprints, groups of the same size


@pytest.mark.parametrize("kind", ["random", "clustered"])
@pytest.mark.parametrize("limits", [(20_000, 400), (50, 20)], ids=["whole groups", "divided groups and trees"])
def test_near_fingerprints_are_connected(spark, monkeypatch, kind, limits):
    monkeypatch.setattr(vantage, "LARGE_GROUP", limits[0])
    monkeypatch.setattr(vantage, "LEAF", 10)
    rng = np.random.default_rng(3)
    prints = _invented_prints(kind, 1500, rng)
    prints = np.unique(np.concatenate([prints, prints[:300] ^ np.uint64(1 << 63), prints[:300] ^ np.uint64(0x10001), prints[:99] ^ np.uint64(7)]))
    keys = vantage.group_keys(prints, 3, np.zeros(0, np.uint64))[0]
    monkeypatch.setattr(vantage, "TREE_GROUP", limits[1])
    values, sizes = np.unique(keys, return_counts=True)
    found = vantage.group_links(*vantage.group_keys(prints, 3, values[sizes > limits[0]]), 3)
    a, b = (side.tolist() for side in found)
    assert all((x ^ y).bit_count() <= 3 for x, y in zip(a, b))

    def roots(pairs):
        first = {p: p for p in prints.tolist()}

        def root(p):
            while first[p] != p:
                first[p] = first[first[p]]
                p = first[p]
            return p

        for x, y in pairs:
            x, y = root(x), root(y)
            first[max(x, y)] = min(x, y)
        return [root(p) for p in first]

    near = [(x, y) for x in prints.tolist() for y in prints[np.bitwise_count(prints ^ np.uint64(x)) <= 3].tolist()]
    assert roots(zip(a, b)) == roots(near)
