"""Spans of regular-expression matches, with DataFrame functions only.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.words import let

BEFORE_CHARS = 32
AFTER_CHARS = 16
BLOCK = 256


def _totals_before(lengths: Column) -> Column:
    """Sum and array of running sums (without the element itself) of a short array."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("before"))
    return F.aggregate(
        lengths, start,
        lambda s, n: F.struct((s["total"] + n).alias("total"), F.concat(s["before"], F.array(s["total"])).alias("before")),
    )


def running_offsets(lengths: Column) -> Column:
    """For each element of an array of bigints, the sum of those before it.

    Summed in blocks, so arrays of very many elements stay cheap.
    """

    def merged(blocks: Column) -> Column:
        offsets = _totals_before(F.transform(blocks, lambda b: b["total"]))["before"]
        return F.flatten(F.zip_with(blocks, offsets, lambda b, o: F.transform(b["before"], lambda n: n + o)))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda b: _totals_before(F.slice(lengths, b * BLOCK + 1, BLOCK)),
    )
    return let(blocks, merged)


def match_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs ``start, end, value, before, after``.

    ``before`` and ``after`` are the closest characters around the match, up to
    the neighbouring matches.
    """

    def located(found: Column, gaps: Column) -> Column:
        # Gap and match alternate; each pair's length moves the next one.
        moves = F.zip_with(
            gaps, found, lambda g, m: (F.length(g) + F.coalesce(F.length(m), F.lit(0))).cast("bigint")
        )
        return let(let(moves, running_offsets), lambda offsets: F.transform(found, lambda value, i: let(
            F.get(offsets, i) + F.length(F.get(gaps, i)),
            lambda start: F.struct(
                start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                F.right(F.get(gaps, i), F.lit(BEFORE_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(AFTER_CHARS)).alias("after"),
            ),
        )))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            let(F.split(text, pattern, -1), lambda gaps: located(found, gaps))
        ),
    )


def chars_of(value: Column, kind: str) -> Column:
    """Number of characters of a class, written as inside square brackets."""
    return F.regexp_count(value, F.lit(f"[{kind}]"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, overlapping ones together, replaced by ``<kind>`` of the first."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["parts"]).otherwise(
                F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
            ).alias("parts"),
        )

    def joined(done: Column) -> Column:
        rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(let(F.aggregate(spans, start, step), joined))
