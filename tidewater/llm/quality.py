"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, so a new policy
version, or the effect of leaving one rule out, needs bitwise operations on the
ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import SPACE, SPACE_RUN, let, whole_text

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

#: Name of each rule and when a document fails it, in the order of the bits.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
    ("repeated_lines", "10 * n_dup_lines > 5 * n_lines"),
    ("shouting", "n_upper > n_lower AND n_upper > 2 * n_words"),
)

#: Versions of the policy: the rules that each enforces.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "many_symbols", "word_length", "repeated_lines", "shouting"),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """Bits of the named rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return reduce(lambda mask, rule: mask | bits[rule], rules, 0)


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words inside a window of ``width`` words that occurs twice or more in the array.

    Windows are compared by 64-bit hashes. Only texts in which a hash repeats
    sort their windows; the repeated ones are then merged by position.
    """

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(h) - F.lit(width - 1))
        return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(h, i + F.lit(k)) for k in range(width)]))

    def repeated(sorted_windows: Column) -> Column:
        def start_if_repeated(w: Column, k: Column) -> Column:
            same = lambda i: F.get(sorted_windows, i)["h"] == w["h"]
            return F.when(F.coalesce(same(k - 1), F.lit(False)) | F.coalesce(same(k + 1), F.lit(False)), w["i"])

        return F.array_sort(F.array_compact(F.transform(sorted_windows, start_if_repeated)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(let(pairs, repeated), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= width, 0).otherwise(let(let(hashes, windows), count)).cast("bigint")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every whole text and ``failed_rules``, one bit per rule.

    Measurements: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (in repeated windows of eight words), ``n_upper`` and
    ``n_lower`` (letters). A null text is measured as an empty one, which fails
    ``few_words``. Repeated rows are kept; columns that already have one of these
    names are replaced. No row moves between partitions.
    """
    body = whole_text(text)
    chars = lambda dropped: F.length(body) - F.length(F.translate(body, dropped, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    trimmed = F.btrim(body, F.lit(SPACE))
    empty = F.array().cast("array<string>")
    measured = (
        docs.withColumns({
            "_words": F.when(trimmed == "", empty).otherwise(F.split(trimmed, SPACE_RUN)),
            "_lines": lines,
        })
        .withColumns({
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.translate(body, SPACE, "")).cast("bigint"),
            "n_symbols": chars(SYMBOLS).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": repeated_window_words(F.col("_words")),
            "n_upper": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("bigint"),
            "n_lower": F.regexp_count(body, F.lit(r"\p{Ll}")).cast("bigint"),
        })
        .drop("_words", "_lines")
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(version: int, failed: str = "failed_rules") -> Column:
    """Whether a ledger row passes the rules of a policy version."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(POLICIES[version]))) == 0


def rule_ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that would pass without it.

    The ledger is first reduced to one row per combination of failed rules, at
    most two to the power of the number of rules.
    """
    mask = policy_mask(POLICIES[version])
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).alias("bit")) for name in POLICIES[version]
    ])
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    return (
        ledger.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
        .select("failed", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
