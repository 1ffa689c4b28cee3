"""Generate synthetic training examples for the personal-data tagger when no annotated data is available.

Corpus excerpts provide ordinary text, labelled by the regex patterns. Synthetic entities are inserted
between words to cover formats and kinds that the patterns miss, along with hard negatives to reduce
false positives. All inserted values are randomly generated, not real personal data.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from spendlens.llm.pii_patterns import Span, luhn_remainder, find_pattern_spans
from spendlens.llm.semi_crf import Example

# Template syntax: «» delimit the entity and (a|b) is a random choice. {w} is a word, {W} a capitalised word,
# {o} a number up to 255, and {d3}, {h3}, {U3} and {A3} are three characters from the matching alphabet below.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "A": string.ascii_letters + string.digits,
}
_MAILBOX = "({w}|{w}.{w}|{w}{d2}|{w}.{d2}|{w}_{w})"
_PHONE_PREFIX = (
    "(call|Call|phone|Phone:|Tel.|tel:|mobile|fax|Telefon|téléphone|teléfono)"
)
_SECRET_KEYWORD = "(password|passwd|secret|token|api_key)"
_SECRET_TEMPLATES = [
    "(sk|pk|ghp|{w})(-|_)(|{w}-|{w}_)({A12}{d1}{A9}|{h18})",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "({A3}{d1}|{A7}{d1}{A4})(-|_|.|/|+)({A4}{d1}|{A9}{d1})(|-{A6}|_{A8}|.{A20}|/{A5}+{A9})(||/{A7}|-{A4}_{A9})",
]
_TITLE = "(Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Monsieur|Madame|Señor|Señora)"
_LONG_NAME = "({W}|{W}|{W} {W}|{W}-{W}) ({W} {W}|{W} {W}|{W}-{W}|de {W}|van {W}|O'{W})"
_HOUSE = "({d1}|{d2}|{d3}|{d4})"
_STREET = "(Street|Avenue|Road|Lane|Drive|Boulevard)"
_ENTITY_TEMPLATES = {
    "email": [
        f"«{_MAILBOX}@" + "({w}|{w}{d1}.{w}|{w}.{w}).(com|org|net|de|fr|es)»",
        f"«{_MAILBOX} [at] " + "{w} [dot] (com|org|net|de|fr|es)»",
    ],
    "ip": ["«{o}.{o}.{o}.{o}»"],
    "card": [
        "«{d16}»",
        "«{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "«{d4}.{d4}.{d4}.{d4}»",
    ],
    "phone": [
        "«+{d1} ({d3}) {d3}-{d4}»",
        "«+{d2} {d3} ({d7}|{d3} {d4})»",
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
        _PHONE_PREFIX
        + " «(0{d3} {d7}|0{d9}|{d3}.{d3}.{d4}|0{d1} {d2} {d2} {d2} {d2})»",
    ],
    "id_number": [
        "«{d3}-{d2}-{d4}»",
        "(IBAN |IBAN: |)«(DE|FR|ES){d2}({d18}| {d4} {d4} {d4} {d4} {d2})»",
    ],
    "secret": [
        _SECRET_KEYWORD + "(=|=|: | = )«({h18}|{h32}|{A6}{d1}{A9})»",
        _SECRET_KEYWORD + '(=|: | = )"«({h40}|{A20}{d1}{A11})»"',
        "«{U20}»",
        *[
            f"{_SECRET_KEYWORD}(=|: | = ){quote}«{value}»{quote}"
            for value in _SECRET_TEMPLATES
            for quote in ("", '"')
        ],
    ],
    "name": [
        _TITLE + " «({W}|{W} {W})»",
        "(my name is|My name is|Name:) «{W} {W}»",
        f"{_TITLE} «{_LONG_NAME}»",
        f"(my name is|My name is|Name:) «{_LONG_NAME}»",
    ],
    "address": [
        "«" + _HOUSE + " ({W}|{W} {W}) " + _STREET + "»",
        "«"
        + _HOUSE
        + " (|North |West |St. )({W}|{W} {W} {W}|{W}-{W}) "
        + _STREET
        + "(||, Apt. {d2}|, Suite {d3})»",
    ],
}
_NEGATIVE_TEMPLATES = [
    "(version|Version|release|{W}|{w}) {d1}(|.{d1}|.{d1}.{d2})",
    "(19|20){d2}(|-0{d1}-1{d1}|/0{d1}/2{d1}|-20{d2})",
    "(0{d1}.1{d1}.20{d2}|1{d1}:3{d1}|{d2}%|${d3}.{d2}|{d1},{d3},{d3}|{d2}.{d6})",
    "({d1}|{d2}|{d3}|{d4}|{d5}|{d7}) ({w}|{W}|{W} {W})",
    "(order|invoice|page|ISBN|item) ({d6}|{d10}|#{d8}|{d3}-{d3}|978-{d1}-{d4}-{d4}-{d1})",
    "(commit|checksum|{w}|{w}) ({h8}|{h18}|{h40}|{U6})",
    "{w}(=| = |: )({w}|{d2}|{h18}|{W})",
    "{w} (password|token|secret|name|phone|call|street|road|at|is) ({w}|{w}. {W})",
    "https://({w}.|www.|){w}.(com|org|net|de|fr|es)(|/{w}|/{d4})",
    "{W} {W}(| {W}| {W} {W} {W})",
    "({w}|{W})(.|.|:|!) {W} {W}(| {W})",
    "{d2} {d3} {d1} {d4} {d2}",
    "(id|request|{w})(=|: | ){h8}-{h4}-{h4}-{h4}-{h12}",
    "({w}|{W})(-|_|/)({w}|{W})(|-{w}|/{h8}|.{w})",
    "({w}|{W}|{W} {W}) (de|de|van|St|West) ({w}|{W})(| de {w}| {W})",
    # Repeating a word that is common in entities must not be enough to score as an entity.
    *[
        "({w}|{W})" + f" {word}" * 4 + f"(|{f' {word}' * 8}) " + "({w}|{W})"
        for word in ("de", "van", "St")
    ],
]


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short annotated texts by cycling through ``excerpts``, or from random words if there are none.

    Excerpts with digits outside any pattern match are skipped, since they may contain unlabelled personal data.
    """
    rng = Random(seed)
    excerpts = [excerpt for excerpt in excerpts if _all_digits_matched(excerpt)]
    examples = []
    for index in range(count):
        excerpt = (
            excerpts[index % len(excerpts)]
            if excerpts
            else _fill_template("{W} {w} {w}, {w} {w}. {W} {w}", rng)
        )
        excerpt = _inject_unknown_words(excerpt, rng)
        spans = _drop_overlapping_spans(find_pattern_spans(excerpt))
        boundaries = [match.start() for match in re.finditer(r"^|\s|$", excerpt)]
        insert_pos = rng.choice(
            [
                pos
                for pos in boundaries
                if not any(span.start < pos < span.end for span in spans)
            ]
        )
        kind = rng.choice(list(_ENTITY_TEMPLATES)) if rng.random() < 0.65 else None
        marked_text = _fill_template(
            f" {rng.choice(_ENTITY_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))}(|||.|,) ",
            rng,
        )
        marked_text = _with_check_digit(marked_text) if kind == "card" else marked_text
        plain_text = marked_text.replace("«", "").replace("»", "")
        spans = [
            span if span.end <= insert_pos else _shift_span(span, len(plain_text))
            for span in spans
        ]
        inserted_spans = (
            [
                Span(
                    kind,
                    insert_pos + marked_text.index("«"),
                    insert_pos + marked_text.index("»") - 1,
                )
            ]
            if kind
            else []
        )
        examples.append(
            (
                excerpt[:insert_pos] + plain_text + excerpt[insert_pos:],
                spans + inserted_spans,
            )
        )
    return examples


def _all_digits_matched(excerpt: str) -> bool:
    matched_positions = {
        pos
        for span in find_pattern_spans(excerpt)
        for pos in range(span.start, span.end)
    }
    return all(
        digit.start() in matched_positions for digit in re.finditer("[0-9]", excerpt)
    )


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return {"w": word, "W": word.capitalize(), "o": str(rng.randrange(256))}[
            match[1]
        ]

    resolved_template = re.sub(
        r"\(([^()]*\|[^()]*)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"\{(\w)(\d*)\}", fill_placeholder, resolved_template)


def _inject_unknown_words(excerpt: str, rng: Random) -> str:
    """Replace some words with random ones, so the tagger does not learn that unknown words imply an entity."""

    def maybe_replace(match: re.Match) -> str:
        return (
            _fill_template("{W}" if match[0].istitle() else "{w}", rng)
            if rng.random() < 0.3
            else match[0]
        )

    return re.sub(r"\b[^\W\d_]+\b", maybe_replace, excerpt)


def _with_check_digit(card: str) -> str:
    number, _, suffix = card.partition("»")
    check_digit = -luhn_remainder(re.sub(r"\D", "", number[:-1]) + "0") % 10
    return f"{number[:-1]}{check_digit}»{suffix}"


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _drop_overlapping_spans(spans: list[Span]) -> list[Span]:
    disjoint_spans = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not disjoint_spans or disjoint_spans[-1].end <= span.start:
            disjoint_spans.append(span)
    return disjoint_spans
