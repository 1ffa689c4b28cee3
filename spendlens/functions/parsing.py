"""Date and amount parsing for exported text. Invalid input returns null instead of raising an error.

Spark's casts are lenient (they accept ``2025-03`` and ignore trailing text), so input is validated
against a regex first. Leading and trailing whitespace is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.numeric import MONEY

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# The cast expands every digit implied by an exponent, so exponents over five digits must not reach it.
# Such numbers either overflow or, like zero with any exponent, evaluate to 0.00.
_EXPONENT = r"(?:[eE][+-]?0*\d{1,5})?"
_ZERO_OR_UNDERFLOW = (
    rf"(?={_NUMBER}[eE])(?:[+-]?[0.]++[eE][+-]?\d++|{_NUMBER}[eE]-0*+\d{{6,}}+)"
)

_DATE_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys(["M", "d", "H"], r"\d\d?"),
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
}


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date with a four-digit year and optional zero padding."""
    regex = _datetime_format_to_regex("yyyy-M-d")
    return (
        F.when(_is_full_match(text, regex), text)
        .otherwise(_extract_trimmed(text, regex))
        .try_cast("date")
    )


def parse_amount(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign and exponent, rounding half away from zero.

    Returns null for currency symbols, separators, ``inf`` and numbers that overflow ``MONEY``.
    """
    return (
        F.when(_is_full_match(text, _NUMBER), text)
        .when(_is_full_match(text, _PADDING + _ZERO_OR_UNDERFLOW + _PADDING), "0")
        .otherwise(_extract_trimmed(text, _NUMBER + _EXPONENT))
        .try_cast(MONEY)
    )


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first of ``formats`` that matches the entire text.

    Formats are Spark datetime patterns limited to the numeric fields ``yyyy M MM d dd H HH mm ss`` and
    punctuation. Returns a struct of ``parsed_at`` and ``format_no``, the 1-based index of the format.
    """
    candidates = []
    for format_no, pattern in enumerate(formats, start=1):
        parsed = _parse_timestamp_ntz(
            _extract_trimmed(text, _datetime_format_to_regex(pattern)), pattern
        )
        candidates.append(
            F.when(parsed.isNotNull(), F.struct(parsed, F.lit(format_no)))
        )
    return F.coalesce(*candidates).cast(
        "struct<parsed_at: timestamp_ntz, format_no: int>"
    )


def _is_full_match(text: Column, regex: str) -> Column:
    return text.rlike(rf"\A{regex}\z")


def _extract_trimmed(text: Column, regex: str) -> Column:
    """Return the trimmed text if it fully matches ``regex``, otherwise null."""
    matches = F.regexp_extract_all(text, F.lit(rf"\A{_PADDING}({regex}){_PADDING}\z"))
    return F.get(matches, 0)


def _datetime_format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that matches its digits and punctuation."""
    parts = []
    for symbol, run in groupby(pattern):
        field = "".join(run)
        if symbol.isalpha() and field not in _DATE_FIELDS:
            raise ValueError(f"unsupported field {field!r} in date format {pattern!r}")
        parts.append(_DATE_FIELDS.get(field, rf"\Q{field}\E"))
    return "".join(parts)


def _parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse via UTC so that times in a DST gap of the session time zone are not shifted."""
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
