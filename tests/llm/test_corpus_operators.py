"""Corpus operators against brute-force versions on small made-up rows."""

import collections
import os
import random
import re
import types

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import mixing, packing, quality, simhash, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size string, root string"


def made_up_texts():
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "γάμμα", "delta's", "42", "x", "été", "a|b", "#1", " wide", "<|endoftext|>"]
    texts = [None, "", " \n\t ", "one", "two words", "a b c d e f g h " * 6, "same line\nsame line\n\nsame line"]
    for n in (5, 19, 20, 60, 300, 3000):
        texts.append(" ".join(rng.choice(vocabulary) for _ in range(n)))
        texts.append("\n".join(rng.choice(vocabulary) + "  " + rng.choice(vocabulary) for _ in range(n)))
    base = " ".join(str(rng.randrange(10**6)) for _ in range(400))
    return [*texts, base, base, base.replace(base[:6], "changed", 1), "z" * 5000]


@pytest.fixture(scope="module")
def rows():
    # Invented documents: repeated and null keys, a null source, columns with names that operators use.
    texts = made_up_texts()
    sources = ["b", "a", None, "c", "é"]
    return [(i, t, sources[i % 5], "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[8], (None, "null key", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def measured(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_quality_measurements_and_policies(docs, empty):
    ledger = quality.quality_ledger(docs).withColumns({"v1": quality.passes(1), "v2": quality.passes(2)})
    for r in ledger.collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measured(r.text), r.text
        assert r.v1 == (r.n_words >= 20 and 100 * r.n_repeat_words <= 30 * r.n_words)
        assert r.v1 or not r.v2
    assert quality.quality_ledger(empty).count() == 0


def test_rule_ablation_counts_documents_failing_one_rule_alone(docs):
    ledger = quality.quality_ledger(docs)
    failed = [r.failed_rules for r in ledger.collect()]
    for r in quality.rule_ablation(ledger, 2).collect():
        bit = quality.policy_mask((r.rule,))
        assert r.n_failing == sum(bool(f & bit) for f in failed)
        assert r.n_only_this_rule == sum(f == bit for f in failed)


def test_quality_rules_separate_labelled_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    kept = quality.quality_ledger(labels.where("n_chars > 200")).where(quality.passes(2))
    good = {r["quality"]: r["count"] for r in kept.groupBy("quality").count().collect()}
    total = {r["quality"]: r["count"] for r in labels.where("n_chars > 200").groupBy("quality").count().collect()}
    assert good[1] > 0.98 * total[1] and good.get(0, 0) < 0.1 * total[0]


def test_token_counts_equal_the_library(docs, empty, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for r in tokens.count_tokens(docs, vocabulary).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    assert tokens.count_tokens(empty, vocabulary).count() == 0


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 4), (200, 16), (1000, 64)])
def test_spliced_chunks_equal_encoding_in_one_piece(vocabulary, chunk, overlap):
    bpe, library = tokens.load_vocabulary(vocabulary), Tokenizer.from_file(vocabulary)
    for text in filter(None, made_up_texts()):
        long = text[:4000] + "<|endoftext|>" + " " * 300 + "q" * 300 + text[:500]
        assert tokens.encode_document(bpe, long, chunk, overlap).tolist() == library.encode(long).ids


def test_texts_beyond_one_chunk_take_little_longer_than_one_piece(vocabulary):
    bpe, library, rng = tokens.load_vocabulary(vocabulary), Tokenizer.from_file(vocabulary), random.Random(2)
    n = 5 * tokens.CHUNK_CHARS
    # Invented long texts: Chinese with and without punctuation, one run of letters, and blanks.
    chinese = "".join(rng.choice("的一是在不了有和人这中大为上个国") + "，" * (rng.random() < 0.1) for _ in range(n))
    texts = [chinese, chinese.replace("，", ""), "".join(rng.choices("abcdefgh", k=n)), "a b" + " " * n + "c", " " * n]
    for text in texts:
        encoded = []
        counted = lambda own: encoded.append(len(own)) or tokens.ByteBpe.encode(bpe, own)
        spy = types.SimpleNamespace(encode=counted, byte_lengths=bpe.byte_lengths, longest_special=bpe.longest_special)
        assert tokens.encode_document(spy, text).tolist() == library.encode(text).ids
        assert sum(encoded) <= 3 * len(text)


def test_packing_places_every_token_once(docs, empty, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    wanted = collections.Counter(
        tuple([*library.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect()
    )
    pieces = packing.pack_documents(docs, vocabulary).collect()
    sequences, parts = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        parts[p.doc_id].append(p)
    padding = 0
    for placed in sequences.values():
        end = 0
        for p in sorted(placed, key=lambda p: p.offset):
            assert p.offset == end and len(p.ids) == 4 * p.length
            end += p.length
        assert end <= placed[0].window <= 1024
        padding += placed[0].window - end
    assert padding <= 3 * 1024  # at most one padded sequence for each partition
    repeated = {r.doc_id for r in docs.groupBy("doc_id").count().where("count > 1").collect()}
    for key, placed in parts.items():
        if key not in repeated:
            placed.sort(key=lambda p: p.start)
            ids = b"".join(p.ids for p in placed)
            assert wanted[tuple(memoryview(ids).cast("I"))] and placed[0].doc_tokens == len(ids) // 4
    assert sum(p.length for p in pieces) == sum(len(ids) * n for ids, n in wanted.items())
    assert packing.pack_documents(empty, vocabulary).count() == 0


@pytest.mark.parametrize("sizes", [(600, 300), (600, 600, 600), (700,), (300,), (300, 100), (1024, 513, 510)])
def test_last_pieces_of_a_partition_are_packed_whole(spark, vocabulary, sizes):
    # Invented texts of one token per letter pair, and the end token.
    rows = [(i, " a" * (n - 1)) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    ends, filled = collections.Counter(), collections.Counter()
    for p in sorted(packing.pack_documents(docs, vocabulary).collect(), key=lambda p: (p.doc_id, p.start)):
        assert p.doc_tokens == sizes[p.doc_id]
        assert p.start == ends[p.doc_id] and p.length > 0 and len(p.ids) == 4 * p.length
        ends[p.doc_id] += p.length
        filled[p.sequence_id, p.window] += p.length
    assert ends == dict(enumerate(sizes))
    assert all(n <= window for (_, window), n in filled.items())


def test_mix_meets_capped_targets(docs, empty):
    mixed = mixing.mix_sources(docs, 1.5, 2.0, (3.0, 1.0, 2.0))
    rows = mixed.collect()
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs, 1.5, 2.0, (3.0, 1.0, 2.0)).collect(), key=str)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    weights = dict(zip(["a", "b", "c", "é", None], (3.0, 1.0, 2.0, 3.0, 1.0), strict=True))
    total = 1.5 * sum(sizes.values())
    shares, left = {}, dict(weights)
    while left:  # clamp the sources whose share is too large, then share again
        level = (total - sum(shares.values())) / sum(left.values())
        if not (full := [s for s in left if level * left[s] >= 2 * sizes[s]]):
            shares |= {s: level * w for s, w in left.items()}
            break
        for s in full:
            shares[s] = 2.0 * sizes[s]
            del left[s]
    for s in weights:
        assert targets[s] == pytest.approx(shares[s]) and abs(taken[s] - targets[s]) <= 3
    assert mixing.mix_sources(empty, 1.5, 2.0, (1.0,)).count() == 0


def test_repeated_documents_hold_the_words_taken(spark):
    text = "  one two\nthree  four "
    docs = spark.createDataFrame([(n, text) for n in range(9)], "taken int, text string")
    out = mixing.repeat_documents(docs, F.col("taken"), F.lit(4)).groupBy("taken").agg(F.collect_list("text").alias("t"))
    for r in out.collect():
        assert sum(len(t.split()) for t in r.t) == r.taken
        assert r.t.count(text) == r.taken // 4


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    first = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            first[i] = min(first[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], first[r.doc_id])
    assert simhash.near_duplicates(empty).count() == 0
