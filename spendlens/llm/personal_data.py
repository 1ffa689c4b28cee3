"""Detect and mask personal data using validated regex patterns, plus a semi-Markov CRF for what they miss.

The tagger is a small weight table fitted on a bounded sample. Detection is then a single pass over
the full texts with no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import bounded_sample, map_texts, iter_chunks
from spendlens.llm.pii_examples import generate_synthetic_examples
from spendlens.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from spendlens.llm.semi_crf import SemiCRF, fit_semi_crf

_EXCERPT_CHARS = 80
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def fit_tagger(docs: DataFrame, examples: int = 4000, seed: int = 0) -> SemiCRF:
    """Fit a tagger without labels by inserting synthetic entities into excerpts of at most ``examples`` texts.

    If annotated texts are available, call ``semi_crf.fit_semi_crf`` instead.
    """
    start = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _EXCERPT_CHARS // 2, F.lit(1))
    )
    excerpt = F.substr(
        F.make_valid_utf8("text"), (start + 1).cast("int"), F.lit(_EXCERPT_CHARS)
    )
    sample = bounded_sample(
        docs.select(excerpt.alias("excerpt")), "excerpt", examples
    ).collect()
    # Drop the first and last word of each excerpt, since they may be truncated.
    excerpts = [
        (row.excerpt or "").partition(" ")[2].rpartition(" ")[0] for row in sample
    ]
    return fit_semi_crf(
        generate_synthetic_examples(
            [text for text in excerpts if text], examples, seed
        ),
        seed=seed,
    )


def find_personal_data(
    docs: DataFrame, tagger: SemiCRF, margin: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with ``kind``, ``start``, exclusive ``end`` and ``by_pattern``.

    Offsets are in code points, and spans are sorted by start and then by kind. Every ``pii_patterns``
    match is kept. Tagger entities are added if their log odds exceed ``margin`` and no pattern match
    covers them. Null and empty texts have no spans. Duplicate rows are each returned, other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(
        texts,
        lambda chunk: [_detect_spans(chunk, tagger, margin)],
        f"spans {_SPANS_SCHEMA}",
    )


def mask_personal_data(text: Column, tagger: SemiCRF, margin: float = 1.0) -> Column:
    """Replace each span, or run of overlapping spans, with a label such as ``[EMAIL]``. Nulls are preserved."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        chunks = [
            batch["text"] for batch in iter_chunks([pa.record_batch({"text": texts})])
        ]
        spans_per_text = [
            spans for chunk in chunks for spans in _detect_spans(chunk, tagger, margin)
        ]
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans_per_text), pa.string()
        )

    return mask(F.make_valid_utf8(text))


def _detect_spans(texts: pa.Array, tagger: SemiCRF, margin: float) -> list[list[dict]]:
    # Prefilter: every pattern requires a digit or an at sign, and most texts have neither.
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    matched = [
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return list(map(_merge_spans, matched, tagger.tag(texts, margin)))


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[dict]:
    kind_ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    spans, covered_end = [], 0
    for index, span in sorted(
        enumerate(matched + tagged), key=lambda item: item[1].start
    ):
        by_pattern = index < len(matched)
        if by_pattern or span.end > covered_end:
            spans.append({**span._asdict(), "by_pattern": by_pattern})
        covered_end = max(covered_end, span.end) if by_pattern else covered_end
    return sorted(
        spans,
        key=lambda span: (span["start"], kind_ranks.get(span["kind"], len(kind_ranks))),
    )


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return text and "".join(parts) + text[position:]
