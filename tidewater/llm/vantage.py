"""Pairs of 64-bit fingerprints within a small Hamming distance.

Two fingerprints that differ in at most three bits agree in at least one of four
pieces, so every fingerprint is sent to four groups, one per piece and value, and
groups shrink as pieces have more values than there are fingerprints in a task. A
group that is still large is divided once more in the same way, by pieces
of the remaining bits.

Inside a group of some size, a vantage-point tree splits the fingerprints into shards:
each node holds one fingerprint and a radius, and sends what lies within the radius
to one side. By the triangle inequality a partner can only lie across a
node's boundary if the distance to the vantage point is within the maximum
distance of the radius, so only fingerprints in that band also visit the other
side, and a pair is looked for from one of its two sides only. In a shard, a
vantage point of its own prunes the comparisons in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.grouping import connect_groups

#: Fingerprints of one group from which on it is divided by the remaining bits.
LARGE_GROUP = 20_000
#: Fingerprints of one group from which on a tree is built, and of one leaf of the tree, on average.
TREE_GROUP = 400
LEAF = 200
#: Fingerprints that one task compares, on average, all groups together.
TASK_ROWS = 200_000
BLOCK_CELLS = 4_000_000


def distance(a: np.ndarray, b) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b)


def fit_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete tree, node ``i`` having children ``2i + 1`` and ``2i + 2``."""
    nodes = 2**depth - 1
    points, radii = np.zeros(nodes, np.uint64), np.full(nodes, 32, np.int64)
    members = {0: sample}
    for node in range(nodes):
        own = members.pop(node)
        if len(own):
            points[node] = own[0]
            far = distance(own, own[0]).astype(np.int64)
            radii[node] = int(np.median(far))
            members[2 * node + 1], members[2 * node + 2] = own[far <= radii[node]], own[far > radii[node]]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return points, radii


def route(prints: np.ndarray, points: np.ndarray, radii: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """(index into prints, shard, whether it is the home shard) for every shard to visit."""
    index, node, home = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    for _ in range(int(math.log2(len(points) + 1))):
        far = distance(prints[index], points[node]).astype(np.int64) - radii[node]
        inner = far <= 0
        # A guest goes wherever a partner may live; from home, only the outer side sends guests in.
        to_inner = np.where(home, inner, far <= reach)
        to_outer = np.where(home, ~inner, far > -reach)
        guest = home & ~inner & (far <= reach)
        index, node, home = (
            np.concatenate([index[to_inner], index[to_outer], index[guest]]),
            np.concatenate([2 * node[to_inner] + 1, 2 * node[to_outer] + 2, 2 * node[guest] + 1]),
            np.concatenate([home[to_inner], home[to_outer], np.zeros(int(guest.sum()), bool)]),
        )
    return index, node - len(points), home


def _near_any(rows: np.ndarray, others: np.ndarray, reach: int) -> Iterator[tuple[slice, np.ndarray]]:
    step = max(1, BLOCK_CELLS // max(1, len(others)))
    for at in range(0, len(rows), step):
        part = slice(at, at + step)
        yield part, distance(rows[part, None], others[None, :]) <= reach


def shard_links(home: np.ndarray, guests: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard connected by steps of at most ``reach`` bits.

    Fewer links than fingerprints are returned, however many pairs are close.
    """
    everyone = np.concatenate([home, guests])
    if not len(home):
        return everyone[:0], everyone[:0]
    ring_home, ring_all = distance(home, home[0]), distance(everyone, home[0])
    linked = np.zeros(len(everyone), bool)
    for ring in np.unique(ring_home).astype(int).tolist():
        mine = np.flatnonzero(ring_home == ring)
        others = np.flatnonzero((ring_all >= ring - reach) & (ring_all <= ring + reach)) if ring > reach else np.flatnonzero(ring_all <= ring + reach)
        for part, near in _near_any(home[mine], everyone[others], reach):
            near &= mine[part, None] != others[None, :]
            linked[mine[part]] |= near.any(axis=1)
            linked[others] |= near.any(axis=0)
    left = everyone[linked]
    sources, targets = [], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            parent = np.full(len(left), -1)
            for part, near in _near_any(frontier, left, reach):
                hit = near.any(axis=0) & (parent < 0)
                parent[hit] = part.start + near[:, hit].argmax(axis=0)
            found = parent >= 0
            sources.append(frontier[parent[found]])
            targets.append(left[found])
            frontier, left = left[found], left[~found]
    return (np.concatenate(sources), np.concatenate(targets)) if sources else (left, left)


def piece_keys(prints: np.ndarray, pieces: int, bits: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every piece of the lowest ``bits``: its number and value as one key, and the remaining bits."""
    width = -(-bits // pieces)
    for piece, low in enumerate(range(0, bits, width)):
        high = min(bits, low + width)
        value = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        above = prints >> np.uint64(high) << np.uint64(low) if high < bits else np.uint64(0)
        yield value | np.uint64(piece << width), above | (prints & np.uint64((1 << low) - 1))


def group_keys(prints: np.ndarray, reach: int, large: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) for every group to visit, given the keys of the large groups."""
    pieces, keys, visitors = reach + 1, [], []
    width = -(-64 // pieces)
    for key, rest in piece_keys(prints, pieces):
        divided = np.isin(key, large)
        keys.append(key[~divided])
        visitors.append(prints[~divided])
        for inner, _ in piece_keys(rest[divided], pieces, 64 - width):
            # The first key takes the upper half; 1 tells it from the undivided groups.
            keys.append(((key[divided] << np.uint64(1)) | np.uint64(1)) << np.uint64(32) | inner)
            visitors.append(prints[divided])
    return np.concatenate(keys), np.concatenate(visitors)


def tree_links(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one group, through a vantage-point tree of its own."""
    points, radii = fit_tree(prints, max(0, round(math.log2(len(prints) / LEAF))))
    index, shard, home = route(prints, points, radii, reach)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    found = [shard_links(prints[index[own[home[own]]]], prints[index[own[~home[own]]]], reach) for own in np.split(order, cuts)]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def group_links(keys: np.ndarray, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of each group joined by steps of at most ``reach`` bits."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    start, end = np.searchsorted(keys, keys), np.searchsorted(keys, keys, side="right")
    _, links = connect_groups(np.where(end - start < TREE_GROUP, end, 0), lambda a, b: distance(prints[a], prints[b]) <= reach)
    found = [(prints[links[:, 0]], prints[links[:, 1]])]
    large = np.flatnonzero((end - start >= TREE_GROUP) & (start == np.arange(len(keys))))
    rng = np.random.default_rng(len(keys))
    found += [tree_links(rng.permutation(prints[at : end[at]]), reach) for at in large.tolist()]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def near_links(prints: DataFrame, reach: int, name: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all pairs within ``reach`` (at most 3) bits.

    ``prints`` has one row per distinct fingerprint, a bigint. Each visits four
    groups, or up to 16 where these are large, however many fingerprints there are.
    """

    def visits(large: np.ndarray) -> DataFrame:
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                columns = group_keys(own, reach, large)
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["key", "print"])

        return prints.select(name).mapInArrow(visit, "key bigint, print bigint")

    def link(table: pa.Table) -> pa.Table:
        a, b = group_links(*(table.column(n).to_numpy().view(np.uint64) for n in ("key", "print")), reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # A piece has 65,536 values, so there are at most 262,144 keys to count.
    sizes = visits(np.zeros(0, np.uint64)).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    large = sizes.where(F.col("n") > LARGE_GROUP).select("key").toArrow().column("key").to_numpy().view(np.uint64)
    tasks = -(-prints.count() * (reach + 1) // TASK_ROWS) or 1
    return visits(np.sort(large)).groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task")).applyInArrow(
        link, "a bigint, b bigint")
