"""Regex detection and validation of personal data: emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind skips starts inside a run of mailbox characters: same matches, but linear instead of quadratic time.
_NEXT_EMAIL = re.compile(rf"(?<!{_MAILBOX}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Lookup table for the Luhn checksum: entry d is the digit sum of 2 * d.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text range, with offsets in code points and ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    matches_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the last digit is a valid check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_index = 0, text.rfind("@")
    while position < last_at_index and (
        match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position)
    ):
        yield match
        position = match.end()


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
