"""Cheapest conversation repairs, against a search through all edits of made-up chat turns."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from tidewater.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edits string, part int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Facts and repair of one conversation, given its (role, text) in order."""
    faults, seen = [], set()
    for row in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", row[1])
        faults.append("blank" if not visible else "duplicate" if row in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add(row)

    @cache
    def rest(at, last, inserted):
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        add = lambda edit, price, row, then: options.append((then[0] + price, edit + then[1], (row,) * (row is not None) + then[2]))
        new = NEXT[last]
        if inserted < 3:
            add("I", 2, (NAMES[new], ""), rest(at, new, inserted + 1))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            add("D", 3, None, rest(at + 1, last, 0))
            if fault in ("", "truncated"):
                cut = int(fault == "truncated")
                if role[:1] == new or (role[:1], last) == ("s", ""):
                    add("K", cut, rows[at], rest(at + 1, role[0], 0))
                add("R", 2 + cut, (NAMES[new], text), rest(at + 1, new, 0))
        return min(options, default=(10**9, "~", ()))

    cost, audit, repaired = rest(0, "", 0)
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return {
        **{n: faults.count(n) for n in ("blank", "duplicate", "truncated")}, "cost": cost, "audit": audit,
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }


@pytest.mark.parametrize("width", [conversations.PART_TURNS, 3])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, width):
    monkeypatch.setattr(conversations, "PART_TURNS", width)
    rng = random.Random(3)
    # Invented turns, many of them damaged on purpose.
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None]
    texts = ["a.", "b", "  ", "", "c?", "d!\n", "é x", None, "e. "]
    turn = lambda i, step: None if rng.random() < 0.1 else i * step + rng.randrange(3)
    rows = [
        (conv or None, turn(i, step), rng.choice(roles), rng.choice([*texts, f"{rng.random()}."]), "clash", 1)
        for conv in range(250) for step in [rng.choice([1, 1, 500])] for i in range(rng.choice([1, 2, 3, 5, 8, 30]))
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    digests = conversations.conversation_digests(conversations.repair_conversations(table)).collect()

    filled = [F.coalesce(n, F.lit(" ")) for n in ("role", "text")]
    ordered, owned = {}, table.select("conv_id", "turn", *filled, F.xxhash64(*filled)).collect()
    for conv, number, role, text, name in sorted(owned, key=lambda r: (r[1] is not None, r[1] or 0, r[4])):
        ordered.setdefault(conv, []).append((number, role, text))
    assert len(digests) == len(ordered) == 250
    for found in digests:
        own = ordered[found.conv_id]
        numbers = {number for number, _, _ in own if number is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert found.asDict() == {"conv_id": found.conv_id, "gaps": gaps, **cheapest([(role, text) for _, role, text in own])}


def test_repaired_turns_keep_their_place(spark):
    # Made-up chat: a repeated question and a missing answer.
    rows = [(1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 3, "user", "Still there?"), (1, 4, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    (found,) = conversations.repair_conversations(table).collect()
    assert (found.edits, found.cost, found.gaps, found.duplicate) == ("KDIKK", 5, 1, 1)
    assert [(t.edit, t.turn, t.role, t.text) for t in found.turns] == [
        ("K", 1, "user", "Hi?"), ("I", None, "assistant", ""), ("K", 3, "user", "Still there?"), ("K", 4, "assistant", "Yes.")
    ]
    assert conversations.repair_conversations(table.limit(0)).count() == 0
