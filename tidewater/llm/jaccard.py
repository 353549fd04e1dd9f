"""Documents that share most of their shingles, by an exact join in Jaccard distance.

Regions are Voronoi cells around pivots, and a document near a border is copied
to every cell in which a partner may lie. At the top, pivots are sets of one
shingle. A document is nearest to those it contains, and a fixed order with rare
shingles first breaks ties. A partner within the distance misses so few of
a document's shingles that both contain one of the document's first few, so the
document is copied to these regions. Regions with the same members are joined once.

Inside a region, a short sketch bounds the distance of two documents from below.
Those that have a possible partner left are joined exactly: some become pivots, all
others go to the cell of the nearest one and, by the triangle inequality, to each cell
whose pivot is at most twice the linking distance farther. Cells are joined in
the same way until their documents are linked or compared. Documents linked to
one pivot need no comparison with each other, so a large group of near copies
costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import FOLD, MIX
from tidewater.llm.components import connected_components
from tidewater.llm.grouping import connect_groups
from tidewater.llm.repeats import text_words
from tidewater.llm.words import whole_text
from tidewater.workspace import new_run_dir

#: Linked from this many per cent of common shingles on.
LEAST_PERCENT = 90
SHINGLE_WORDS = 3
#: Shingles are counted by hash in so many buckets, to tell rare from common ones.
BUCKETS = 1 << 18
COUNTED_TEXTS = 1000
SKETCH_BITS = 512
#: Members and shingles of a region that one task joins; larger regions are divided first.
REGION_SETS = 2000
REGION_SHINGLES = 4_000_000
#: Sketches and shingles that one task holds of small regions, on average.
SHARD_ROWS = 20_000
SHARD_SHINGLES = 1_000_000
PIVOTS = 8


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> FOLD)) * MIX


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles, A-Z in lower case; a shorter text is one shingle."""
    words = text_words(text.encode("utf-8").lower().decode("utf-8"))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        total = _mixed(total) + words[at : at + len(total)]
    return np.unique(_mixed(_mixed(total)))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    return (shingle_set(text.as_py()) for text in texts)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, COUNTED_TEXTS):
                joined = np.concatenate(list(_sets(batch.column(0).slice(at, COUNTED_TEXTS))))
                total += np.bincount((joined % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def first_shingles(own: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles, rare ones first, of which every linked partner has at least one."""
    count = len(own) - -(-percent * len(own) // 100) + 1
    if count >= len(own):
        return own
    order = (common[(own % np.uint64(BUCKETS)).astype(np.int64)] << np.uint64(56)) | (own >> np.uint64(8))
    return own[np.argsort(order, kind="stable")[:count]]


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles: whether their number is odd. Each shingle that two sets do not share flips one bit.

    Larger sets have more bits, always a power of two; two halves combined bit by bit are the sketch of half the size.
    """
    bits = max(SKETCH_BITS, 1 << (len(own) // 2).bit_length())
    odd = np.bincount((own >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def folded(sketch: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketch.reshape(-1, bits // 64), axis=0)


def _described(text: Column, common: np.ndarray, percent: int) -> Column:
    kind = pa.struct([("name", pa.int64()), ("n", pa.int64()), ("sketch", pa.binary()), ("long_sketch", pa.binary()), ("first", pa.list_(pa.int64()))])

    @F.arrow_udf("name bigint, n bigint, sketch binary, long_sketch binary, first array<bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for own in _sets(texts):
            name = int(np.bitwise_xor.reduce(_mixed(_mixed(own))).view(np.int64)) if len(own) else None
            first = first_shingles(own, common, percent).view(np.int64) if len(own) else []
            sketch = parity_sketch(own)
            rows.append({"name": name, "n": len(own), "sketch": folded(sketch, SKETCH_BITS).tobytes(),
                         "long_sketch": sketch.tobytes(), "first": first})
        return pa.array(rows, kind)

    return describe(text)


def _possible(sizes: np.ndarray, sketches: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and sketches of pairs allow a link."""
    both = sizes[a] + sizes[b]
    fits = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    at = np.flatnonzero(fits)
    apart = np.bitwise_count(sketches[a[at]] ^ sketches[b[at]]).sum(axis=1, dtype=np.int64)
    fits[at] = (100 + percent) * apart <= (100 - percent) * both[at]
    return fits


def _possible_groups(table: pa.Table, percent: int) -> pa.Table:
    """Members of small regions that may have a partner there.

    Those connected by possible links form a region of their own, named after its
    members, so that regions with equal groups give equal rows. Sketches are compared
    at ``bits``, one length for the whole table.
    """
    table = table.sort_by("region")
    region, sizes = table.column("region").to_numpy(), table.column("n").to_numpy()
    bits = table.column("bits")[0].as_py()
    sketches = np.stack([folded(np.frombuffer(sketch, np.uint64), bits) for sketch in table.column("sketch").to_pylist()])
    end = np.searchsorted(region, region, side="right")
    root, _ = connect_groups(end, lambda a, b: _possible(sizes, sketches, a, b, percent))
    name = table.column("name").to_numpy()
    label = np.zeros(len(root), np.uint64)
    np.bitwise_xor.at(label, root, _mixed(_mixed(name.view(np.uint64) + np.uint64(1))))
    grouped = np.bincount(root, minlength=len(root))[root] > 1
    return pa.table({"region": label[root[grouped]].view(np.int64), "name": name[grouped]})


class RegionSets:
    """Shingle sets of one region, with the component that each belongs to so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def distances(self, members: np.ndarray, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of members to a pivot, and whether they are linked."""
        joined = np.concatenate([self.sets[m] for m in members.tolist()])
        own = self.sets[pivot]
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        starts = np.concatenate([[0], np.cumsum(self.sizes[members])[:-1]])
        common = np.add.reduceat((own[at] == joined).astype(np.int64), starts)
        union = self.sizes[members] + len(own) - common
        return 1 - common / union, 100 * common >= self.percent * union

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all linked sets of the region."""
        reach, todo = 1 - self.percent / 100 + 1e-9, [np.arange(len(self.sets))]
        while todo:
            members = todo.pop()
            if len(members) < 2 or len(np.unique(self.group[members])) == 1:
                continue
            pivots = members[:PIVOTS]
            apart = np.empty((len(pivots), len(members)))
            for i, pivot in enumerate(pivots.tolist()):
                apart[i], linked = self.distances(members, pivot)
                for other in members[linked & (self.group[members] != self.group[pivot])].tolist():
                    self.links.append((pivot, other))
                    self.group[self.group == self.group[other]] = self.group[pivot]
            home = apart.min(axis=0)
            visits = apart <= home + 2 * reach
            visits[:, : len(pivots)] = False  # pivots have met everyone
            if visits.sum() > 2 * len(members):
                todo.append(members[len(pivots):])  # too close together or too far apart to be divided
                continue
            for i, pivot in enumerate(pivots.tolist()):
                cell, far = members[visits[i]], apart[i, visits[i]]
                others = self.group[cell] != self.group[pivot]
                if others.any():
                    near = (far >= far[others].min() - reach) & (far <= far[others].max() + reach)
                    todo.append(cell[near])
        return self.links


def _join_regions(table: pa.Table, percent: int) -> pa.Table:
    table = table.sort_by([("region", "ascending"), ("name", "ascending")])
    region, name = table.column("region").to_numpy(), table.column("name").to_numpy()
    words = [np.frombuffer(w, np.uint64) for w in table.column("shingles").to_pylist()]
    bounds = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]])).tolist()
    found = [(a + x, a + y) for a, b in zip(bounds[:-1], bounds[1:], strict=True) for x, y in RegionSets(words[a:b], percent).join()]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": name[pairs[:, 0]], "b": name[pairs[:, 1]]})


def _pivot_distances(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Distance of each member of a large region to its pivot."""
    for batch in batches:
        own, pivot = (batch.column(i).to_pylist() for i in (2, 4))
        found = [RegionSets([np.frombuffer(p, np.uint64), np.frombuffer(w, np.uint64)], percent).distances(np.array([1]), 0)
                 for w, p in zip(own, pivot, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(3), pa.array([float(d[0]) for d, _ in found], pa.float64()),
             pa.array([bool(near[0]) for _, near in found], pa.bool_())],
            names=["region", "name", "pivot", "apart", "linked"],
        )


def _shard(total: int, size: int) -> Column:
    return F.pmod(F.xxhash64("region"), F.lit(-(-total // size) or 1)).alias("shard")


class JaccardJoin:
    """The steps of one join over tables written to a folder that all executors share."""

    def __init__(self, docs: DataFrame, key: str, text: str, percent: int):
        self.spark, self.percent = docs.sparkSession, percent
        self.folder = new_run_dir(self.spark, "jaccard")
        self.texts = docs.select(whole_text(text).alias("text"))
        common = bucket_counts(self.texts)
        average = max(1.0, common.mean())
        tier = np.floor(2 * np.log2(np.maximum(common / average, 1))).astype(np.uint64)
        described = docs.select(F.col(key).alias("key"), F.xxhash64(whole_text(text)).alias("text_name"),
                                _described(whole_text(text), tier, percent).alias("own"))
        self.docs = self.written(described.select("key", "text_name", "own.*"), "docs")
        self.sets = self.written(self.docs.where("n > 0").drop("key").dropDuplicates(["name"]), "sets")

    def written(self, rows: DataFrame, name: str) -> DataFrame:
        # Joins of written tables shuffle both sides by themselves, so a hot key can be split.
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def regions(self) -> DataFrame:
        """Members ``(region, name, large)`` of every region of two or more; regions with equal members count once."""
        copies = self.sets.select("name", "n", F.explode("first").alias("region"))
        member = [F.bit_xor(F.xxhash64("name", F.lit(salt))).alias(f"members{salt}") for salt in range(2)]
        counted = copies.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"), *member)
        kept = counted.where("size > 1").groupBy("size", "members0", "members1").agg(
            F.min("region").alias("region"), F.max("shingles").alias("shingles"))
        kept = kept.select("region", ((F.col("size") > REGION_SETS) | (F.col("shingles") > REGION_SHINGLES)).alias("large"))
        return self.written(copies.join(self.written(kept, "kept"), "region").select("region", "name", "large"), "regions")

    def with_shingles(self, members: DataFrame, name: str) -> DataFrame:
        """Members with their shingle sets, each computed from one copy of its text."""
        kind = F.arrow_udf("binary")(lambda texts: pa.array([own.tobytes() for own in _sets(texts)], pa.binary()))
        wanted = self.written(self.sets.join(members.select("name").distinct(), "name", "left_semi").select("name", "text_name"), f"{name}-wanted")
        texts = self.texts.withColumn("text_name", F.xxhash64("text")).join(wanted, "text_name").groupBy("name").agg(F.first("text").alias("text"))
        sets = self.written(texts.select("name", kind("text").alias("shingles")), f"{name}-sets")
        return members.join(sets, "name").select("region", "name", "shingles")

    def divide(self, large: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links to pivots of large regions, and small regions ``(region, name)`` of what is left to compare.

        As long as a pivot settles half of the members, another one follows. Then the rest of
        each region is dealt to blocks, and every two blocks form a region.
        """
        reach, rows = 1 - self.percent / 100 + 1e-9, self.written(self.with_shingles(large, "large"), "large-members")
        links, before, step = None, rows.count(), 0
        while True:
            pivots = rows.groupBy("region").agg(F.min_by(F.struct("name", "shingles"), F.xxhash64("name", F.lit(step))).alias("p"))
            pivots = self.written(pivots.select("region", "p.*").toDF("region", "pivot", "pivot_shingles"), f"pivots-{step}")
            percent = self.percent
            apart = self.written(rows.join(pivots, "region").mapInArrow(
                lambda batches: _pivot_distances(batches, percent),
                "region bigint, name bigint, pivot bigint, apart double, linked boolean"), f"apart-{step}")
            found = apart.where("linked AND name <> pivot").select(F.col("pivot").alias("a"), F.col("name").alias("b"))
            links = found if links is None else links.union(found)
            others = apart.where("NOT linked").groupBy("region").agg(F.min("apart").alias("low"), F.max("apart").alias("high"))
            near = F.col("apart").between(F.col("low") - reach, F.col("high") + reach) & (F.col("name") != F.col("pivot"))
            left = apart.join(others, "region").where(near).select("region", "name")
            rows = self.written(rows.join(left, ["region", "name"]), f"left-{step}")
            after, step = rows.count(), step + 1
            if 2 * after > before or not after:
                break
            before = after
        sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.sum(F.length("shingles") / 8).alias("shingles"))
        blocks = F.ceil(F.greatest(2 * F.col("size") / REGION_SETS, 2 * F.col("shingles") / REGION_SHINGLES)).cast("int")
        own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
        dealt = rows.select("region", "name").join(sizes.select("region", blocks.alias("blocks")), "region").select(
            "region", "name", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        pair = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
        return links, self.written(dealt.select(pair.alias("region"), "name"), "blocks")

    def possible_groups(self, rows: DataFrame, name: str) -> DataFrame:
        rows, percent = self.written(rows, f"{name}-sketches"), self.percent
        found = rows.groupBy(_shard(rows.count(), SHARD_ROWS), "bits").applyInArrow(
            lambda table: _possible_groups(table, percent), "region bigint, name bigint")
        return self.written(found.distinct(), f"{name}-groups")

    def links(self) -> DataFrame:
        """Links ``(a, b)`` between sets, enough to connect all that are linked."""
        percent, regions = self.percent, self.regions()
        small, large = regions.where("NOT large").select("region", "name"), regions.where("large").select("region", "name")
        direct = None
        if not large.isEmpty():
            direct, blocks = self.divide(large)
            small = small.union(blocks)
        short = small.join(self.sets.select("name", "n", "sketch", F.lit(SKETCH_BITS).alias("bits")), "name")
        open_rows = self.possible_groups(short, "short")
        # Long texts need longer sketches. A set just above a length also meets those just below it.
        bits, smallest = F.length("long_sketch") * 8, F.lit(SKETCH_BITS)
        lower = F.when((bits > smallest) & (F.col("n") * percent <= 100 * bits), F.array(bits, (bits / 2).cast("int")))
        long = self.sets.select("name", "n", F.col("long_sketch").alias("sketch"), F.explode(F.coalesce(lower, F.array(bits))).alias("bits"))
        open_rows = self.possible_groups(open_rows.join(long, "name"), "long")
        members = self.with_shingles(open_rows, "open")
        total = open_rows.join(self.sets.select("name", "n"), "name").agg(F.sum("n")).first()[0] or 0
        found = members.groupBy(_shard(total, SHARD_SHINGLES)).applyInArrow(
            lambda table: _join_regions(table, percent), "a bigint, b bigint")
        return found if direct is None else found.union(direct)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` per cent of common shingles.

    A document's set holds its distinct shingles of three words, A-Z in lower case;
    with fewer words, the whole text is one. Two documents are linked if the
    intersection of their sets has that share of the union. Returns the key,
    ``n_shingles`` and ``component_id``, the smallest non-null key in the group, for
    every row, repeated rows included. Null and empty texts have no shingles and are
    linked with nothing. Sets are compared by 64-bit hashes of their shingles.

    Equal sets are reduced to one before any are compared.
    """
    join = JaccardJoin(docs, key, text, percent)
    roots = connected_components(join.links())
    first = join.docs.where("n > 0").groupBy("name").agg(F.min("key").alias("first_key")).join(
        roots, F.col("name") == F.col("node"), "left").select("name", "first_key", F.coalesce("root", "name").alias("root"))
    least = join.written(first.groupBy("root").agg(F.min("first_key").alias("component_id")), "least")
    ids = join.written(first.join(least, "root").select("name", "component_id"), "ids")
    found = join.docs.join(ids, "name", "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
