"""Detect and mask e-mail addresses, IP addresses, card numbers and phone numbers.

Strict regexes produce the base spans, which are always kept. A character-level tagger runs over the
full text and adds what they miss, such as an obfuscated address, a phone number without its country
code or a mistyped card number. Detection is deterministic and requires no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillguard.llm.learning import SampleLimits, sample_labelled_docs
from tillguard.llm.pii_examples import Example, build_training_examples
from tillguard.llm.pii_patterns import (
    PII_KINDS,
    extract_digits,
    sort_spans,
    find_pattern_spans,
)
from tillguard.llm.span_tagger import Span, SpanTagger, train_span_tagger
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import map_texts

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": "bool"}
)
_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"
)
_MIN_DIGITS = {"ip": 4, "card": 12, "phone": 9}
_FREE = re.compile(rb"\x00+")
_UNPADDED = re.compile(r"\S(?:.*\S)?", re.DOTALL)
_AT_SIGN_PATTERN = re.compile(r"\w ?(?:@|[\[(]at[\])]) ?\w", re.IGNORECASE)


def train_pii_tagger(
    docs: DataFrame,
    annotated: list[Example] | None = None,
    limits: SampleLimits = SampleLimits(2000, 4 << 20),
    seed: int = 0,
) -> SpanTagger:
    """Train on a sample of ``docs`` within ``limits``, plus any manually ``annotated`` examples."""
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", lit(0).alias("label")), limits
    )
    examples = build_training_examples(sample.texts.to_pylist(), seed) + (
        annotated or []
    )
    return train_span_tagger(examples, PII_KINDS, seed=seed)


def with_pii_spans(
    docs: DataFrame, tagger: SpanTagger, output_col: str = "pii"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's PII spans. Null text has no spans.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and an ``is_base`` flag
    for regex matches. Spans are sorted by start, with ties broken in ``PII_KINDS`` order. Only base
    spans can overlap.
    """
    find_spans = broadcast_function(
        docs.sparkSession, partial(_build_span_lists, tagger)
    )
    return docs.withColumn(output_col, map_texts(find_spans, "text", _SPANS_SQL_TYPE))


def mask_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All other data, including nulls, is unchanged.
    """
    mask = broadcast_function(docs.sparkSession, partial(_mask_texts, tagger))
    masked = map_texts(mask, "text", "string").alias("masked")
    rows = docs.select(struct("*").alias("row"), masked)
    text = coalesce("masked", "row.text")
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _detect_spans(
    tagger: SpanTagger, texts: pa.Array
) -> list[tuple[str, list[Span], set[Span]]]:
    """Return a (text, all spans, base spans) tuple for each text."""
    results = []
    for text, tagged_spans in zip(texts.to_pylist(), tagger.find(texts), strict=True):
        base_spans = find_pattern_spans(text)
        extra_spans = [
            span
            for span in _subtract_base_spans(base_spans, tagged_spans, text)
            if _is_plausible_pii(text, span)
        ]
        results.append((text, sort_spans(base_spans + extra_spans), set(base_spans)))
    return results


def _subtract_base_spans(
    base_spans: list[Span], tagged_spans: list[Span], text: str
) -> Iterator[Span]:
    """Yield the parts of ``tagged_spans`` not covered by a base span, trimmed of whitespace."""
    is_covered = bytearray(len(text) if tagged_spans else 0)
    for _, start, end in base_spans:
        is_covered[start:end] = b"\1" * (end - start)
    for kind, start, end in tagged_spans:
        for uncovered in _FREE.finditer(is_covered, start, end):
            if trimmed := _UNPADDED.search(text, *uncovered.span()):
                yield Span(kind, *trimmed.span())


def _is_plausible_pii(text: str, span: Span) -> bool:
    """Return whether a tagged span looks like a complete value of its kind."""
    value = text[span.start : span.end]
    if span.kind == "email":
        return bool(_AT_SIGN_PATTERN.search(value))
    has_valid_format = span.kind != "ip" or value.count(".") == 3
    return has_valid_format and len(extract_digits(value)) >= _MIN_DIGITS[span.kind]


def _build_span_lists(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    rows = [
        [(*span, span in base_spans) for span in spans]
        for _, spans, base_spans in _detect_spans(tagger, texts)
    ]
    return pa.array(rows, pa.list_(_SPAN_ARROW_TYPE))


def _mask_texts(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    """Mask each text, returning null for unchanged texts to avoid sending them back to the JVM."""
    detections = _detect_spans(tagger, texts)
    return pa.array(
        [_mask_spans(text, spans) if spans else None for text, spans, _ in detections],
        "string",
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask ``spans``, then rescan and mask until no pattern matches.

    Masking one number can cause an adjacent number to match a pattern.
    """
    while spans:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = find_pattern_spans(text)
    return text
