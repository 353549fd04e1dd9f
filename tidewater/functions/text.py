"""Text column expressions shared by every word-counting job.

A word is a maximal run of ASCII letters, digits and underscore, taken after
lower-casing; every other character, including all non-ASCII ones, separates
words. All functions here are built-in Spark expressions, so they run inside
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore (Java's ASCII \w).
WORD_RUN = "[A-Za-z0-9_]+"
SEPARATOR_RUN = "[^A-Za-z0-9_]+"
# The pieces of a split text: its words, and an empty one at the start if separators precede the
# first word or the text is empty. Separator runs are maximal, so no other piece that is kept is empty.
PIECE = f"{WORD_RUN}|^(?={SEPARATOR_RUN}{WORD_RUN}|\\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing (final sigma, U+0130 -> i + U+0307)."""
    return F.lower(_col(c))


def split_text(c: Column | str) -> Column:
    """Split on maximal runs of non-word characters, case kept.

    A leading separator gives an empty first piece and an empty string gives one
    empty piece, but empty pieces at the end are dropped, so a string of
    separators only gives no pieces. Null stays null.
    """
    # Matched in one pass: inside an explode, Spark evaluates an expression again wherever it is used.
    return F.regexp_extract_all(_col(c), F.lit(PIECE), 0)


def non_empty(pieces: Column) -> Column:
    """Drop empty strings from an array column."""
    return F.filter(pieces, lambda p: F.length(p) > 0)


def tokens(c: Column | str) -> Column:
    """The lower-cased word tokens of a text column, in order; null gives null."""
    return F.regexp_extract_all(lower_text(c), F.lit(WORD_RUN), 0)


def token_length(c: Column | str) -> Column:
    """Number of characters (code points) of a string."""
    return F.length(_col(c))


def print_line(word: Column | str, n: Column | str) -> Column:
    """The printed form of a count, '(word,n)'."""
    return F.format_string("(%s,%d)", _col(word), _col(n))
