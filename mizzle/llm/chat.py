"""Conversation formatting that treats the chat template as a black box.

The template is rendered on successively longer prefixes of the conversation, and the text each
rendering appends is that turn's span. An extra rendering, with a placeholder for the turn's text,
separates the text from its markup. If a rendering does not start with the previous one, the
template rewrites history: this is reported, and the texts are located in the final rendering.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.chat_templates import Template, Turn, chatml
from mizzle.llm.runtime import Record, map_records, sanitized_text
from mizzle.operators.hot_keys import NUM_SALTS_COL, HotKeys

SEGMENT_SCHEMA = (
    "conv_id long, first_turn long, part int, is_whole boolean, text string,"
    " turns array<struct<role string, start long, end long, text_start long, text_end long>>,"
    " loss_mask array<struct<start long, end long>>, rewritten_at int"
)

# Alphanumeric only, so it is unaffected by trimming, quoting and escaping.
_PLACEHOLDER = "zq7placeholder3xv"


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and of the text within it. End offsets are exclusive."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


@dataclass(frozen=True)
class RenderedConversation:
    """A formatted conversation. ``rewritten_at`` is the first turn that changed earlier output."""

    text: str
    spans: list[TurnSpan]
    rewritten_at: int | None


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    *,
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    max_turns: int = 128,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as training texts with spans and a loss mask.

    A conversation of up to ``max_turns`` rows produces one row with ``is_whole`` set. Longer ones
    are split at every multiple of ``max_turns`` in ``turn`` and after every ``max_turns`` rows, so
    no task has to hold or render one in full. Segments are ordered by ``first_turn`` (nulls last)
    and ``part``. ``loss_mask`` covers the text of ``loss_roles`` turns, plus their closing markup
    if ``learn_turn_end`` is set. If the template rewrote history, ``rewritten_at`` is set and each
    turn's ``start`` and ``end`` are null; omitted text has no span and is excluded from the loss.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    cleaned_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
    )
    is_hot_key = F.col(NUM_SALTS_COL) > 1
    sorted_df = (
        HotKeys(cleaned_df, ["conv_id"], max_turns)
        .with_lanes(cleaned_df)
        .withColumn("stretch", F.col("turn") - F.pmod("turn", max_turns))
        .repartition("conv_id", F.when(is_hot_key, F.col("stretch")))
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    )

    def format_segments(records: Iterator[Record]) -> Iterator[Record]:
        for segment, part, is_whole in _split_segments(records, max_turns):
            rendered = render(
                [Turn(row["role"], row["text"]) for row in segment], template
            )
            yield {
                "conv_id": segment[0]["conv_id"],
                "first_turn": segment[0]["turn"],
                "part": part,
                "is_whole": is_whole,
                "text": rendered.text,
                "turns": rendered.spans,
                "loss_mask": _loss_mask(rendered.spans, loss_roles, learn_turn_end),
                "rewritten_at": rendered.rewritten_at,
            }

    return map_records(sorted_df, format_segments, SEGMENT_SCHEMA)


def render(turns: Sequence[Turn], template: Template) -> RenderedConversation:
    """Render a conversation and compute its turn spans. Any preamble belongs to the first turn."""
    text, spans = "", []
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        rendered = template(prefix)
        if not rendered.startswith(text):
            return _render_rewritten(turns, template, index)
        text_span = _locate_text(prefix, index, rendered, template)
        spans.append(TurnSpan(turn.role, len(text), len(rendered), *text_span))
        text = rendered
    return RenderedConversation(text, spans, None)


def _render_rewritten(
    turns: Sequence[Turn], template: Template, rewritten_at: int
) -> RenderedConversation:
    text = template(turns)
    spans = [
        TurnSpan(turn.role, None, None, *_locate_text(turns, index, text, template))
        for index, turn in enumerate(turns)
    ]
    return RenderedConversation(text, spans, rewritten_at)


def _locate_text(
    turns: Sequence[Turn], index: int, rendered: str, template: Template
) -> tuple[int | None, int | None]:
    """Find the offsets of a turn's text by re-rendering with a placeholder in its place."""
    placeholder = _PLACEHOLDER
    while placeholder in rendered:
        placeholder += placeholder
    probe = template(
        [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
    )
    before, found, after = probe.partition(placeholder)
    start = len(before)
    end = len(rendered) - len(after)
    if (
        found
        and start <= end
        and rendered.startswith(before)
        and rendered.endswith(after)
    ):
        return start, end
    return None, None


def _loss_mask(
    spans: Sequence[TurnSpan], roles: Collection[str], learn_turn_end: bool
) -> list[tuple[int, int]]:
    return [
        (
            span.text_start,
            span.end if learn_turn_end and span.end is not None else span.text_end,
        )
        for span in spans
        if span.role in roles and span.text_start is not None
    ]


def _split_segments(
    records: Iterator[Record], max_turns: int
) -> Iterator[tuple[Sequence[Record], int, bool]]:
    """Split sorted rows into conversation segments, yielding ``(segment, part, is_whole)``."""
    for _, rows in groupby(records, itemgetter("conv_id")):
        head = list(islice(rows, max_turns + 1))
        if head[0][NUM_SALTS_COL] == 1 and len(head) <= max_turns:
            yield head, 0, True
            continue
        for _, bucket in groupby(chain(head, rows), itemgetter("stretch")):
            for part, segment in enumerate(batched(bucket, max_turns)):
                yield segment, part, False
