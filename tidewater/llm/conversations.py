"""Cheapest repair of conversations whose turns are missing, repeated or damaged.

A repaired conversation alternates between user and assistant, perhaps after one
system turn. Every turn is kept (K), given another role (R) or deleted (D), and
empty turns can be inserted (I). The edits of a conversation in order are its
audit; among the cheapest repairs the one with the least audit is taken.

Edits are arcs between nodes (turns done, role of the last repaired turn). The
least cost from every node to the end is computed first and leaves the arcs of
cheapest repairs. Nodes are then ranked by the least audits of length 1, 2, 4 and
so on: two ranks, that of a node and that of the node its audit leads to, give
the rank at twice the length. Ranks choose among arcs, and pointers doubled in
the same way list the chosen path.

A conversation is cut into parts of consecutive turn numbers. Each part is solved
for every role it may be entered and left with, many parts at a time, and the
parts of a conversation are then chained. So no task holds a very long one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import SPACE, WORD

PART_TURNS = 4096
NO_TURN = -(1 << 63)

ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: Roles of the last repaired turn; a repair may end with nothing or an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ENDS = (NOTHING, AFTER_ASSISTANT)
#: Where a kept turn of each role leads from each state, and where a new or changed role does.
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
NEXT = np.array([2, 2, 3, 2])
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

EDITS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE, INSERT, KEEP, CHANGE = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, CHANGE: 2}
NEVER = 1 << 40

FACTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _cheapest(roles: np.ndarray, faults: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs from every node to every end, and which edits lie on a cheapest path.

    ``roles`` and ``faults`` have a row per turn and a column per part, aligned at
    the last turn. Results are indexed by turn, part, state and end state, the
    edits also by edit.
    """
    turns, parts = roles.shape
    cost = np.empty((turns + 1, parts, 4, 4), np.int64)
    best = np.zeros((turns + 1, parts, 4, 4, 5), bool)
    for at in range(turns, -1, -1):
        options = np.full((5, parts, 4, 4), NEVER)
        if at == turns:
            options[0] = np.where(np.eye(4, dtype=bool), 0, NEVER)
        else:
            after, cut = cost[at + 1], (faults[at] == TRUNCATED)[:, None, None]
            kept, stays = KEPT[roles[at]], (faults[at] < BLANK)[:, None]
            options[DELETE] = after + COSTS[DELETE]
            chosen = after[np.arange(parts)[:, None], kept]
            options[KEEP] = np.where((stays & (kept >= 0))[:, :, None], chosen + COSTS[KEEP] + cut, NEVER)
            options[CHANGE] = np.where(stays[:, :, None], after[:, NEXT] + COSTS[CHANGE] + cut, NEVER)
        least = options.min(axis=0)
        # One inserted turn is enough between states; a second one leads from user to assistant.
        for states in ([AFTER_USER, AFTER_ASSISTANT], [NOTHING, AFTER_SYSTEM]):
            options[INSERT, :, states] = least[:, NEXT[states]].swapaxes(0, 1) + COSTS[INSERT]
            least[:, states] = np.minimum(least[:, states], options[INSERT][:, states])
        cost[at] = np.minimum(least, NEVER)
        best[at] = np.moveaxis(options == cost[at], 0, -1) & (cost[at] < NEVER)[..., None]
    return cost, best


def least_audits(roles: np.ndarray, faults: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Least cost, and least audit of that cost, from every state to every end state of each part.

    ``first`` is the first turn of each part in the aligned columns. Both results
    list the 16 pairs of states part by part.
    """
    cost, best = _cheapest(roles, faults)
    turns, parts = roles.shape
    nodes = np.arange(cost.size).reshape(cost.shape)
    # Where each edit leads: itself at the end, else to the next turn, another state or both.
    target = np.repeat(nodes[..., None], 5, axis=-1)
    target[..., INSERT] = nodes[:, :, NEXT]
    target[:-1, ..., DELETE] = nodes[1:]
    target[:-1, ..., CHANGE] = nodes[1:, :, NEXT]
    target[:-1, ..., KEEP] = nodes[1:][np.arange(turns)[:, None, None], np.arange(parts)[:, None], np.maximum(KEPT[roles], 0)]
    best, target = best.reshape(-1, 5), target.reshape(-1, 5)

    every = np.arange(len(best))
    rank = edit = np.argmax(best, axis=1)
    pointer = target[every, edit]
    while edit[pointer].any():  # some audits are longer than the length ranked so far
        rank = np.unique(rank * max(5, len(rank)) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    ranked = np.where(best, np.arange(5) * max(5, len(rank)) + rank[target], np.iinfo(np.int64).max)
    edit = np.where(best.any(axis=1), np.argmin(ranked, axis=1), 0)

    pointer = target[every, edit]
    path = nodes[first, np.arange(parts)].reshape(-1, 1)
    start = path[:, 0]
    while edit[path[:, -1]].any():
        path = np.concatenate([path, pointer[path]], axis=1)
        pointer = pointer[pointer]
    audits = EDITS[edit[path]]
    return cost.reshape(-1)[start], [row.tobytes().rstrip(b"\0") for row in audits]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of sorted rows, none dividing a group of equal leading columns, with the groups' bounds."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            own = pa.Table.from_batches([batch])
            held = own if held is None else pa.concat_tables([held, own]).combine_chunks()
        if held is None or not held.num_rows:
            continue
        new = np.zeros(held.num_rows, bool)
        for column in held.columns[:keys]:
            code = column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            new[1:] |= code[1:] != code[:-1]
        starts = np.append(0, np.flatnonzero(new))
        if batch is None:
            yield held, np.append(starts, held.num_rows)
        elif len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])


def _solve(roles: np.ndarray, faults: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Costs and audits of every part, parts of similar length together."""
    lengths = np.diff(bounds)
    sizes = np.frexp(lengths)[1]
    costs, audits = np.zeros((len(lengths), 16), np.int64), [[]] * len(lengths)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        turns = lengths[own].max()
        first = turns - lengths[own]
        at, inside = np.arange(turns)[:, None] - first + bounds[own], np.arange(turns)[:, None] >= first
        own_roles, own_faults = (np.where(inside, column[np.where(inside, at, 0)], fill) for column, fill in ((roles, OTHER), (faults, BLANK)))
        cost, audit = least_audits(own_roles, own_faults, first)
        costs[own] = cost.reshape(-1, 16)
        for i, part in enumerate(own.tolist()):
            audits[part] = audit[16 * i : 16 * i + 16]
    return costs, audits


def _initials(role: Column) -> Column:
    initial = F.left(role, F.lit(1))
    return F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)


def _part_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part: what is wrong in it, and its cheapest repairs between all states."""
    for table, bounds in _groups(batches, 2):
        column = {n: table.column(n).to_numpy() for n in ("name", "role", "fault", "seen")}
        part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((column["name"], part))
        again = np.zeros(len(part), bool)
        again[order[1:]] = (part[order[1:]] == part[order[:-1]]) & (column["name"][order[1:]] == column["name"][order[:-1]])
        fault = np.where((column["fault"] != BLANK) & (again | column["seen"].astype(bool)), DUPLICATE, column["fault"])
        role = column["role"]
        costs, audits = _solve(role, fault, bounds)
        per_part = lambda flags: np.add.reduceat(flags.astype(np.int64), bounds[:-1])
        legal = np.isin(4 * role[:-1] + role[1:], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        broken = np.append(~legal & (part[1:] == part[:-1]), False)
        turn = table.column("turn").combine_chunks()
        known, number = turn.is_valid().to_numpy(False), turn.fill_null(0).to_numpy()
        fresh = known & ~np.append(False, (part[1:] == part[:-1]) & known[:-1] & (number[1:] == number[:-1]))
        last = bounds[1:] - 1
        first_known = np.minimum(last, bounds[:-1] + per_part(~known))
        starts = bounds[:-1]
        yield pa.RecordBatch.from_arrays(
            [table.column("conv_id").combine_chunks().take(pa.array(starts)), table.column("part").combine_chunks().take(pa.array(starts)),
             pa.array(costs.tolist(), pa.list_(pa.int64())), pa.array(audits, pa.list_(pa.binary())),
             *[pa.array(per_part(flags)) for flags in (fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, broken, fresh)],
             pa.array(role[starts].astype(np.int64)), pa.array(role[last].astype(np.int64)),
             turn.take(pa.array(first_known)), turn.take(pa.array(last))],
            names=PART_NAMES,
        )


PART_NAMES = ["conv_id", "part", "costs", "audits", "blank", "duplicate", "truncated", "illegal", "turns", "role", "last_role", "low", "high"]
PART_SCHEMA = (
    "part bigint, costs array<bigint>, audits array<binary>, blank bigint, duplicate bigint, truncated bigint, "
    "illegal bigint, turns bigint, role bigint, last_role bigint, low bigint, high bigint"
)


def _chain(parts: list[dict]) -> Iterator[dict]:
    """The parts of one conversation, each with the edits and the state it is entered with."""
    routes = {NOTHING: (0, b"", ())}  # for every state: cost, audit so far, and (state, edits) of the parts
    for p in parts:
        after: dict[int, tuple] = {}
        for state, (cost, audit, steps) in routes.items():
            for end in range(4):
                own, edits = p["costs"][4 * state + end], p["audits"][4 * state + end]
                route = (cost + own, audit + edits, (steps, state, edits))
                if own < NEVER and (end not in after or route[:2] < after[end][:2]):
                    after[end] = route
        routes = after
    cost, _, steps = min((routes[end] for end in ENDS if end in routes), key=lambda route: route[:2])
    pairs = zip(parts[1:], parts[:-1], strict=True)
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    low = [p["low"] for p in parts if p["low"] is not None]
    high = [p["high"] for p in parts if p["high"] is not None]
    facts = {n: sum(p[n] for p in parts) for n in ("blank", "duplicate", "truncated", "illegal", "turns")}
    facts["illegal"] += sum((before["last_role"], p["role"]) not in legal for p, before in pairs)
    facts |= {"cost": cost, "gaps": max(high) - min(low) + 1 - facts.pop("turns") if low else 0}
    for p in reversed(parts):
        steps, state, edits = steps
        yield {"conv_id": p["conv_id"], "part": p["part"], "state": state, "edits": edits.decode("ascii"), **facts}


def _chain_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in _groups(batches, 1):
        rows = table.to_pylist()
        chained = [row for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) for row in _chain(rows[a:b])]
        fields = [table.schema.field("conv_id"), pa.field("part", pa.int64()), pa.field("state", pa.int64()), pa.field("edits", pa.string())]
        schema = pa.schema([*fields, *(pa.field(n, pa.int64()) for n in FACTS)])
        yield from pa.Table.from_pylist(chained, schema).combine_chunks().to_batches()


def _repaired(rows: list[dict]) -> dict:
    """One part after its edits; the first row holds these, the others are its turns."""
    plan, turns = rows[0], iter(rows[1:])
    state, repaired = plan["state"], []
    for edit in plan["edits"]:
        row = {"turn": None, "role": None, "text": ""} if edit == "I" else next(turns)
        if edit != "D":
            state = KEPT[row["code"], state] if edit == "K" else NEXT[state]
            role = row["role"] if edit == "K" else ROLES[state - 1]
            repaired.append({"edit": edit, "turn": row["turn"], "role": role, "text": row["text"]})
    return {n: plan[n] for n in ("conv_id", "part", "edits", *FACTS)} | {"turns": repaired}


TURN = pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in _groups(batches, 2):
        rows = table.to_pylist()
        schema = pa.schema([
            table.schema.field("conv_id"), pa.field("part", pa.int64()), pa.field("edits", pa.string()),
            *(pa.field(n, pa.int64()) for n in FACTS), pa.field("turns", pa.list_(TURN)),
        ])
        found = [_repaired(rows[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield from pa.Table.from_pylist(found, schema).combine_chunks().to_batches()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns (conv_id, turn, role, text)`` at the least cost.

    Keeping a turn costs 0, changing its role 2, deleting it 3, inserting an empty
    one 2. A turn without a character other than white space is blank, one whose role
    and text occurred before is a duplicate; both must be deleted. One that does not end in
    ``.``, ``!`` or ``?`` is truncated; leaving it in costs 1 more.

    Returns ``conv_id``, ``part``, ``edits`` (the part's piece of the audit),
    ``turns`` (array of ``edit, turn, role, text``: what the part holds after its
    repair) and, for the whole conversation, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other) and ``cost``. A conversation has one part for each 4096 turn
    numbers it uses, most have one.

    Turns without a number come first; those with equal numbers are ordered by a
    hash of role and text, so repeated rows are neighbours. A null role or text
    counts as one space. Null ids are one conversation. Other columns are ignored.
    """
    words = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    end = F.right(F.rtrim(words, F.lit(SPACE)), F.lit(1))
    rows = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS).cast("bigint"), F.lit(NO_TURN)).alias("part"),
        F.col("turn").cast("bigint").alias("turn"), F.xxhash64(role, words).alias("name"), role.alias("role"), words.alias("text"),
        _initials(role).cast("bigint").alias("code"),
        F.when(~F.rlike(words, F.lit(WORD)), BLANK).when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED).cast("bigint").alias("fault"),
    )
    # Null ids are equal in a struct. Only turns repeated in several parts are joined.
    key = F.struct("conv_id", "name")
    across = rows.groupBy(key.alias("_key")).agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last")
    light = rows.join(across, key == F.col("_key"), "left").select(
        "conv_id", "part", "turn", "name", F.col("code").alias("role"), "fault", F.coalesce(F.col("part") > F.col("_first"), F.lit(False)).alias("seen")
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    facts = ", ".join(f"{n} bigint" for n in FACTS)
    costs = light.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "name").mapInArrow(
        _part_costs, f"conv_id {id_type}, {PART_SCHEMA}"
    )
    plans = costs.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _chain_parts, f"conv_id {id_type}, part bigint, state bigint, edits string, {facts}"
    )
    both = plans.withColumn("is_turn", F.lit(False)).unionByName(
        rows.drop("fault").withColumn("is_turn", F.lit(True)), allowMissingColumns=True
    )
    return both.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "is_turn", "turn", "name").mapInArrow(
        _apply_edits, f"conv_id {id_type}, part bigint, edits string, {facts}, turns array<struct<edit:string,turn:bigint,role:string,text:string>>"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: its facts, whole ``audit`` and ``repaired_sha256``.

    The hash covers ``role:text`` of all repaired turns, joined by line feeds. Parts
    are read in order and never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row, text, audit = None, None, []

        def closed() -> pa.RecordBatch:
            own = open_row | {"audit": "".join(audit), "repaired_sha256": text.hexdigest()}
            return pa.RecordBatch.from_pylist([own], schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *(pa.field(n, pa.int64()) for n in FACTS),
                                pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())])
            done = []
            for row in batch.to_pylist():
                if open_row is None or row["conv_id"] != open_row["conv_id"]:
                    if open_row is not None:
                        done.append(closed())
                    open_row, text, audit, between = {n: row[n] for n in ("conv_id", *FACTS)}, hashlib.sha256(), [], b""
                audit.append(row["edits"])
                for line in row["lines"]:
                    text.update(between + line.encode("utf-8"))
                    between = b"\n"
            yield from done
        if open_row is not None:
            yield closed()

    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    facts = ", ".join(f"{n} bigint" for n in FACTS)
    parts = repaired.select("conv_id", "part", "edits", *FACTS, lines.alias("lines"))
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, f"conv_id {id_type}, {facts}, audit string, repaired_sha256 string"
    )
