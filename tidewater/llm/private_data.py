"""Personal data in texts: exact formats, and look-alikes chosen by boosted trees.

Four kinds have an exact format with a check: e-mail addresses, IP addresses,
payment cards and phone numbers. Two wide patterns also propose every span that
looks like an address or a long number, overlapping the others. Gradient-boosted
trees score these by their format and the words around them; those above a
calibrated threshold are added: broken formats, and addresses that go on
beyond their exact part. The trees learn from the corpus itself, on a bounded
sample. Proposals that hold an exact span are the positive examples, once as they
are and once with their format broken, so that the trees must recognise them by the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import chars_of, match_spans
from tidewater.llm.trees import TRAINING_ROWS, TreeScore, fit_trees
from tidewater.llm.words import let, unused_name, whole_text

KINDS = ("email", "ip", "card", "phone")

# A match can only start where a run of its characters does, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

ADDRESS_LIKE = r"(?<![^\s@<>\"(),;])[^\s@<>\"(),;]++@[^\s@<>\"(),;]*[\p{L}\p{N}]"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])"

CONTEXT = r"(?i)\b(?:mail|contact|write|phone|tel|call|mobile|fax|card|visa|account|server|host|address|from|by)\W*$"
FEATURES = ("length", "digits", "letters", "separators", "dots", "plus", "at", "joined_before", "joined_after", "named")
MIN_PRECISION = 0.95
#: Without these characters no exact format but that of a card is left.
FORMAT_SIGNS = r"^\+|\.(?=[^.]*$)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(figures, F.lit(0), lambda total, d: total + d) % 10 == 0


def _kind(name: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(name)).alias("rank"), s["end"].alias("end"), F.lit(name).alias("kind")))


def _texts_with(text: Column) -> Column:
    """The text as ``address`` if it has an @ and as ``number`` if it has a digit, else empty.

    Most texts have neither, and no pattern then needs to search them.
    """
    return F.struct(
        F.when(F.contains(text, F.lit("@")), text).otherwise("").alias("address"),
        F.when(F.rlike(text, F.lit("[0-9]")), text).otherwise("").alias("number"),
    )


def exact_spans(texts: Column) -> Column:
    """Spans with an exact format, by start and kind: array of ``start, rank, end, kind``."""
    small = lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False))
    number = texts["number"]
    return F.array_sort(F.concat(
        _kind("email", match_spans(texts["address"], EMAIL)),
        _kind("ip", F.filter(match_spans(number, IP), lambda s: F.forall(F.split(s["value"], r"\."), small))),
        _kind("card", F.filter(match_spans(number, CARD), lambda s: luhn_valid(_digits(s["value"])))),
        _kind("phone", F.filter(match_spans(number, PHONE), lambda s: F.length(_digits(s["value"])).between(9, 15))),
    ))


def _proposals(texts: Column, exact: Column) -> Column:
    """Wide matches with the features of their format and surroundings, and those of their broken format."""

    def described(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.exists(exact, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])).alias("known"),
            # Longer than the exact address that it holds.
            (F.contains(s["value"], F.lit("@")) & F.exists(exact, lambda e: (
                (e["kind"] == "email") & (e["start"] >= s["start"]) & (e["end"] <= s["end"])
                & (e["end"] - e["start"] < s["end"] - s["start"])))).alias("wider"),
            features(s, s["value"]).alias("as_is"), features(s, F.regexp_replace(s["value"], FORMAT_SIGNS, "")).alias("broken"),
        )

    def features(s: Column, value: Column) -> Column:
        digits, at = chars_of(value, "0-9"), F.contains(value, F.lit("@"))
        kind = F.when(at, "email").when(chars_of(value, ".") == 3, "ip").when(digits >= 12, "card").otherwise("phone")
        flag = lambda condition: condition.cast("int")
        return F.struct(
            kind.alias("kind"), F.length(value).alias("length"), digits.alias("digits"), chars_of(value, "A-Za-z").alias("letters"),
            chars_of(value, r" ()\-").alias("separators"), chars_of(value, ".").alias("dots"),
            flag(F.startswith(value, F.lit("+"))).alias("plus"), flag(at).alias("at"),
            flag(F.rlike(s["before"], F.lit(r"\S$"))).alias("joined_before"),
            flag(F.rlike(s["after"], F.lit(r"^\w"))).alias("joined_after"),
            flag(F.rlike(s["before"], F.lit(CONTEXT))).alias("named"),
        )

    return F.transform(F.concat(match_spans(texts["address"], ADDRESS_LIKE), match_spans(texts["number"], NUMBER_LIKE)), described)


def _with_proposals(docs: DataFrame, text: str, name: str) -> DataFrame:
    found = let(_texts_with(whole_text(text)), lambda texts: let(exact_spans(texts), lambda exact: F.struct(
        exact.alias("exact"), _proposals(texts, exact).alias("proposed"))))
    return docs.withColumn(name, found)


def fit_selection(docs: DataFrame, text: str = "text") -> TreeScore | None:
    """Boosted trees that tell proposals holding exact spans from others.

    Fitted on the proposals of at most ``TRAINING_ROWS`` documents, spread over
    the table; ``None`` where these show too little to learn from.
    """
    share = min(1.0, TRAINING_ROWS / max(1, docs.count()))
    sample = docs.select(text).sample(fraction=share, seed=1)
    rows = _with_proposals(sample, text, "found").select(F.explode("found.proposed").alias("p"))
    forms = F.when(F.col("p.known"), F.array("p.as_is", "p.broken")).otherwise(F.array("p.as_is"))
    labelled = rows.select(F.col("p.known").cast("double").alias("label"), F.explode(forms).alias("f")).select("f.*", "label")
    return fit_trees(labelled, FEATURES, GBTClassifier(maxIter=10, maxDepth=3, seed=1), MIN_PRECISION)


def find_private_data(docs: DataFrame, text: str = "text", selection: TreeScore | None = None) -> DataFrame:
    """Add ``exact`` and ``spans``, the personal data in every whole text.

    Both are arrays of ``start, rank, end, kind`` ordered by start and kind.
    ``exact`` holds the spans with an exact format; ``spans`` also those that the
    trees select and that overlap none of them, or that hold a whole address and
    more. ``selection`` is fitted on ``docs`` unless it is given. A null text has no
    spans; repeated rows and all other columns are kept. No row moves between
    partitions.
    """
    selection = selection or fit_selection(docs, text)
    name = unused_name(docs, "found")
    found = _with_proposals(docs, text, name)
    if selection is None:
        added = F.filter(f"{name}.exact", lambda s: F.lit(False))
    else:
        chosen = F.filter(f"{name}.proposed", lambda p: (~p["known"] | p["wider"]) & selection.selects(lambda f: p["as_is"][f]))
        rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
        added = F.transform(chosen, lambda p: F.struct(
            p["start"].alias("start"), rank(p["as_is"]["kind"]).alias("rank"), p["end"].alias("end"), p["as_is"]["kind"].alias("kind")))
    return found.withColumns({
        "exact": F.col(f"{name}.exact"), "spans": F.array_sort(F.concat(f"{name}.exact", added))
    }).drop(name)
