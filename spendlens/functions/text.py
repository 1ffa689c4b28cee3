"""Tidying the free text of bank exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that exports write to mean "no value".
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def is_not_missing(text: Column) -> Column:
    """Whether a field is other than a missing mark. White space alone is a value, not a mark."""
    return ~F.array_contains(F.expr(f"array{NULL_MARKERS}"), text)


def null_if_missing(text: Column) -> Column:
    """Turn a missing mark into null and keep any other text verbatim."""
    return F.when(is_not_missing(text), text)


def strip(text: Column) -> Column:
    """Remove outer Unicode white space; ``trim`` removes only blanks.

    Most text has a visible ASCII character at both ends, which is much cheaper to see than to trim.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_bare = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_bare, text).otherwise(_trim(text))


def null_if_blank(text: Column) -> Column:
    """Turn text of white space alone into null and keep any other text verbatim."""
    return F.when(strip(text) != "", text)


def title_case(text: Column) -> Column:
    """Capitalise every letter that does not follow a letter: ``Fuel/Tolls``, ``4X4``, ``Kid'S``.

    ``initcap`` starts a word only after a blank, so each non-letter gets one for the call.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def tidy_label(text: Column) -> Column:
    """Strip and title-case a category label. Most labels arrive tidy and skip the work."""
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        title_case(_trim(text))
    )


def merchant_name(description: Column) -> Column:
    """The part of a description before its store number, in upper case with single blanks."""
    name = F.upper(F.substring_index(description, "#", 1))
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))
