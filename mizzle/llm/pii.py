"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every at-sign, URL scheme, digit and keyword. The parsers in
``pii_parsers`` run only at these anchors, so runtime is linear in the text length and plain prose
needs just one scan.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.pii_parsers import ANCHORS, Span
from mizzle.llm.runtime import with_text_columns
from mizzle.operators.columns import make_unique_column_name

# PII kinds identified by format alone. This order breaks ties between spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")

_KIND_RANKS = {kind: rank for rank, kind in enumerate(BASE_KINDS)}


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of all PII in ``text``.

    Offsets are in code points, and spans are sorted by start. Spans of different kinds may overlap.
    Each row is scanned independently and in full; null or empty text yields no spans. An existing
    ``spans`` column is replaced, and all other columns pass through.
    """

    def detect_batch(texts: pa.Array) -> dict[str, list]:
        return {"spans": [find_spans(text) for text in texts.to_pylist()]}

    schema = "spans array<struct<kind string, start long, end long>>"
    return with_text_columns(docs, detect_batch, schema)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace all PII in ``text`` with placeholders such as ``[EMAIL]``.

    No rows are added or dropped, and other columns are unchanged. Text without PII, including null
    or empty text, is preserved exactly.
    """
    redacted_col = make_unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        detections = ((text, find_spans(text)) for text in texts.to_pylist())
        return {
            redacted_col: [
                redact(text, spans) if spans else None for text, spans in detections
            ]
        }

    redacted_df = with_text_columns(docs, redact_batch, f"{redacted_col} string")
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset."""
    spans: list[Span] = []
    consumed_offsets = dict.fromkeys(ANCHORS, 0)
    for last_index, (anchor_length, parsers) in _build_automaton().iter(text):
        start = last_index + 1 - anchor_length
        for parser in parsers:
            min_start = consumed_offsets[parser]
            if start >= min_start and (
                result := parser(text, start, last_index + 1, min_start)
            ):
                consumed_offsets[parser] = result[0]
                spans += result[1]
    return sorted(
        spans,
        key=lambda span: (
            span.start,
            _KIND_RANKS.get(span.kind, len(_KIND_RANKS)),
            span,
        ),
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder for the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser, anchors in ANCHORS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
