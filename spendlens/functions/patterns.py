"""Blocking keys for merchant rules, so that each description is tested only against candidate rules.

An *anchor* is a short substring that every match of a pattern must contain, e.g. ``CITY`` for
``CITY PWR\\b``. Anchors are only a prefilter; the full pattern always determines the match. A pattern
with no guaranteed anchor gets the empty anchor and is tested against every description.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_LENGTH = 4
NO_ANCHOR = ""

# Case-insensitive matching, with Unicode-aware case folding, \w and \b.
_FLAGS = "(?iU)"

# The only non-ASCII letters that match an ASCII letter case-insensitively, and their ASCII equivalents.
_ASCII_CASE_EQUIVALENTS = ("\u0130\u0131\u017f\u212a", "IISK")

# Grammar of simple patterns, whose required literals can be extracted: no nested groups, flags or backreferences.
_ESCAPE = r"\\[^\p{Alnum}]"
_SHORTHAND = r"\\[bBdDsSwW]"
_LITERAL = rf"(?:[^\\|()\[\]{{}}.^$?*+]|{_ESCAPE})"
_GROUP = rf"\((?:\?[:=!]|\?<[=!])?+(?!\?)(?:[^\\()\[\]]|{_ESCAPE}|{_SHORTHAND})*+\)"
_CLASS = rf"\[\^?+(?:[^\\\[\]]|{_ESCAPE}|{_SHORTHAND})++\]"
_QUANTIFIER = r"(?:(?:[?*+]|\{\d+,?\d*\})[?+]?)"
_ELEMENT = rf"(?:(?:{_LITERAL}|{_SHORTHAND}|[.^$]|{_GROUP}|{_CLASS}){_QUANTIFIER}?+)"


def matches_pattern(description: Column, pattern: Column) -> Column:
    """Check whether a rule pattern matches anywhere in a description, ignoring case."""
    return F.regexp_like(description, F.concat(F.lit(_FLAGS), pattern))


def fold_case(text: Column) -> Column:
    """Fold to uppercase ASCII so case-insensitive matches compare equal. Unmappable characters become ``?``."""
    ascii_text = F.regexp_replace(
        F.translate(text, *_ASCII_CASE_EQUIVALENTS), r"\P{ASCII}", "?"
    )
    return F.upper(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(ascii_text)
    )


def split_alternatives(pattern: Column) -> Column:
    """Split a simple pattern on top-level ``|``. Any other pattern is returned as a single alternative."""
    alternatives = F.regexp_extract_all(
        F.concat(pattern, F.lit("|")), F.lit(rf"({_ELEMENT}*+)\|")
    )
    return F.when(_is_simple_pattern(pattern), alternatives).otherwise(F.array(pattern))


def anchor(alternative: Column) -> Column:
    """Extract a case-folded anchor from one element of ``split_alternatives``, preferring alphanumerics."""
    literals = F.regexp_extract_all(
        alternative, F.lit(rf"((?:{_LITERAL}(?!{_QUANTIFIER}))++)|{_ELEMENT}")
    )
    folded = F.transform(
        literals,
        lambda literal: fold_case(F.regexp_replace(literal, r"(?s)\\(.)", "$1")),
    )
    required_text = F.when(
        _is_simple_pattern(alternative), F.array_join(folded, "\N{BROKEN BAR}")
    )
    return F.coalesce(
        F.regexp_substr(required_text, F.lit(rf"[A-Z0-9?]{{{ANCHOR_LENGTH}}}")),
        F.regexp_substr(required_text, F.lit(rf"\p{{ASCII}}{{{ANCHOR_LENGTH}}}")),
        F.lit(NO_ANCHOR),
    )


def find_anchors(description: Column, anchors: Iterable[str]) -> Column:
    """Return an array of the ``anchors`` that occur in a description, using a single pass."""
    anchor_set = set(anchors)
    matches = [F.array(F.lit(NO_ANCHOR))] if NO_ANCHOR in anchor_set else []
    if words := sorted(anchor_set - {NO_ANCHOR}):
        matches.append(
            F.regexp_extract_all(
                fold_case(description), F.lit(f"(?=({_build_trie_regex(words)}))")
            )
        )
    return (
        F.array_distinct(F.concat(*matches))
        if matches
        else F.array().cast("array<string>")
    )


def _is_simple_pattern(pattern: Column) -> Column:
    return pattern.rlike(rf"\A(?:{_ELEMENT}|\|)*+\z")


def _build_trie_regex(words: list[str]) -> str:
    """Build a trie regex from sorted, equal-length words, so each shared prefix is tested only once."""
    if not words[0]:
        return ""
    branches = [
        (first if first.isalnum() else rf"\x{ord(first):02x}")
        + _build_trie_regex([w[1:] for w in group])
        for first, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
