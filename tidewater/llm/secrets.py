"""Secrets in texts: long random-looking strings, filtered by a random forest.

Every run of 16 or more key characters with a digit is a candidate. Most are no
secrets: numbers, paths, long compounds. The forest removes those by length,
character transitions, how much of the string is made of words that the
document uses elsewhere, its place in a path, and the neighbouring words. It is
trained on labelled findings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import chars_of, match_spans
from tidewater.llm.trees import TRAINING_ROWS, TreeScore, fit_trees
from tidewater.llm.words import let, whole_text

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
TRANSITION = r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
SECRET_WORD = r"(?i)(?:token|secret|passw|api.?key|credential|auth|bearer|private)\W*\w*\W*$"
ASSIGNED = r"[=:]\s*[\"']?$"

#: Formats that providers issue keys in: access key ids, personal and chat tokens, live payment keys.
ISSUED = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"

FEATURES = ("length", "digits", "upper", "transitions", "known_words", "path", "assigned", "named")
MIN_PRECISION = 0.9


def candidates(text: Column) -> Column:
    """Array of candidates: ``start, end, value, before`` and their features."""

    def described(s: Column) -> Column:
        value, size = s["value"], F.length(s["value"])
        share = lambda n: n / size
        words = F.regexp_extract_all(value, F.lit("[A-Za-z]{4,}"), F.lit(0))
        # A part that the document has a second time is one of its words.
        used = F.filter(words, lambda w: F.length(text) - F.length(F.replace(text, w, F.lit(""))) >= 2 * F.length(w))
        flag = lambda where, pattern: F.rlike(where, F.lit(pattern)).cast("int")
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), value.alias("value"), s["before"].alias("before"),
            size.alias("length"), share(chars_of(value, "0-9")).alias("digits"), share(chars_of(value, "A-Z")).alias("upper"),
            share(F.regexp_count(value, F.lit(TRANSITION))).alias("transitions"),
            share(F.length(F.array_join(used, ""))).alias("known_words"),
            (chars_of(value, "/") + flag(s["before"], r"[/.\\]$") + flag(s["after"], r"^[.\\]\w")).alias("path"),
            flag(s["before"], ASSIGNED).alias("assigned"), flag(s["before"], SECRET_WORD).alias("named"),
        )

    searched = F.when(F.rlike(text, F.lit("[0-9]")), text).otherwise("")
    return F.transform(match_spans(searched, CANDIDATE), described)


def issued_or_assigned(value: Column, before: Column) -> Column:
    """Label for findings nobody reviewed: an issued format, or assigned to a name that means a secret."""
    assigned = F.rlike(before, F.lit(ASSIGNED)) & F.rlike(before, F.lit(SECRET_WORD))
    return (F.rlike(value, F.lit(ISSUED)) | assigned).cast("double")


def sample_findings(docs: DataFrame, text: str = "text", label: Callable[[Column, Column], Column] = issued_or_assigned) -> DataFrame:
    """Candidates to train on, one per row, with their ``label`` (from value and text before) and ``weight``.

    Drawn from the candidates of all documents, at most about half of
    ``TRAINING_ROWS`` for each label, so rare secrets are not missed. A row stands
    for ``weight`` candidates of its label.
    """
    found = docs.select(F.explode(candidates(whole_text(text))).alias("c")).select("c.*")
    found = found.withColumn("label", label(F.col("value"), F.col("before")))
    total = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    # A little less than half, as a random share can come out larger than asked for.
    share = {value: min(1.0, 0.45 * TRAINING_ROWS / max(1, total.get(value, 0))) for value in (0.0, 1.0)}
    drawn = F.when(F.col("label") == 1, share[1.0]).otherwise(share[0.0])
    return found.where(F.rand(seed=1) < drawn).withColumn("weight", 1 / drawn)


def fit_filter(findings: DataFrame) -> TreeScore | None:
    """Random forest over findings with the features, a ``label`` (1.0 for a secret) and perhaps a ``weight``."""
    return fit_trees(findings, FEATURES, RandomForestClassifier(numTrees=15, maxDepth=4, seed=1), MIN_PRECISION)


def find_secrets(docs: DataFrame, keep: TreeScore | None, text: str = "text") -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, an array of ``start, end, kind``, for every whole text.

    Candidates in an issued format are secrets whatever the filter says. Without a
    filter (too few labelled findings to train one) those assigned to a name that
    means a secret are, too. A null text has none; repeated rows and all other
    columns are kept. No row moves between partitions.
    """
    def chosen(c: Column) -> Column:
        if keep is None:
            return issued_or_assigned(c["value"], c["before"]) == 1
        return F.rlike(c["value"], F.lit(ISSUED)) | keep.selects(lambda f: c[f])

    spans = lambda found: F.transform(F.filter(found, chosen), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), F.lit("secret").alias("kind")))
    result = let(candidates(whole_text(text)), lambda found: F.struct(
        F.size(found).cast("bigint").alias("n"), spans(found).alias("secrets")))
    return docs.withColumn("_found", result).withColumns({
        "n_candidates": F.col("_found.n"), "secrets": F.col("_found.secrets")
    }).drop("_found")
