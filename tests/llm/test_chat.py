"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from mizzle.llm.chat import format_conversations, render
from mizzle.llm.chat_audit import compute_conversation_digests
from mizzle.llm.chat_templates import Turn, chatml, parse_chatml, unescape
from tests.llm.corpus import collect_by_key, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", *"<|\\\n%é😀 ", "%0A", "zq7placeholder3xv"]
    )
).map("".join)


@settings(deadline=None)
@given(st.lists(st.builds(Turn, EDGE_CASE_TEXT, EDGE_CASE_TEXT), max_size=4))
def test_turns_round_trip_through_text_and_spans(turns):
    rendered = render(turns, chatml)
    assert parse_chatml(rendered.text) == turns and rendered.rewritten_at is None
    for turn, span in zip(turns, rendered.spans, strict=True):
        assert rendered.text[span.start : span.end] == chatml([turn])
        assert unescape(rendered.text[span.text_start : span.text_end]) == turn.text


def test_finds_spans_with_custom_template_that_trims_whitespace():
    def trimming_template(turns):
        return "BEGIN " + "".join(
            f"{role.upper()}: {text.strip()} END " for role, text in turns
        )

    rendered = render(
        [Turn("user", " END "), Turn("bot", " END again ")], trimming_template
    )
    assert [rendered.text[s.text_start : s.text_end] for s in rendered.spans] == [
        "END",
        "END again",
    ]
    assert rendered.spans[0].start == 0 and rendered.spans[1].end == len(rendered.text)


def test_reports_template_that_rewrites_earlier_turns():
    def rewriting_template(turns):
        visible_turns = [turn for turn in turns[:-1] if turn.role != "thought"] + [
            turns[-1]
        ]
        return "".join(f"[{role}]{text}" for role, text in visible_turns)

    rendered = render(
        [Turn("user", "why"), Turn("thought", "hm"), Turn("bot", "so")],
        rewriting_template,
    )
    assert (rendered.text, rendered.rewritten_at) == ("[user]why[bot]so", 2)
    assert [(s.text_start, s.text_end) for s in rendered.spans] == [
        (6, 9),
        (None, None),
        (14, 16),
    ]


def test_edge_cases_and_long_conversations_preserve_turn_order(spark):
    edge_cases = [
        (0, None, "a"),
        (1, "assistant", None),
        (2, "assistant", "b"),
        (2, "assistant", "b"),
    ]
    conversations = {
        1: [*edge_cases, (2, "user", "a"), (None, "assistant", "z" * 500_000)],
        2: [
            (turn, ["user", "assistant"][turn % 2], f"<|{turn}")
            for turn in range(-5, 40)
        ],
        3: [(7, "assistant", "same")] * 20 + [(None, "user", "last")],
        None: [(1000, "user", "far"), (9000, "assistant", "apart")],
    }
    rows = [
        (conv_id, *row, "x", "y")
        for conv_id, conv_turns in conversations.items()
        for row in conv_turns[::-1]
    ]
    turns_df = table(spark, rows, f"{TURNS_SCHEMA}, stretch string, part string")
    formatted_df = format_conversations(turns_df, max_turns=8).cache()
    segments = formatted_df.collect()
    assert max(len(segment.turns) for segment in segments) == 8
    assert {segment.conv_id for segment in segments if segment.is_whole} == {1, None}

    digests = collect_by_key(compute_conversation_digests(formatted_df), "conv_id")
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        assert (digests[conv_id].n_turns, digests[conv_id].loss_chars) == (
            len(conv_turns),
            len(loss_text),
        )
        assert digests[conv_id].turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert digests[conv_id].loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_loss_mask_can_include_end_of_turn_marker(spark):
    turns_df = table(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "ho")], TURNS_SCHEMA
    )
    row = format_conversations(turns_df, learn_turn_end=True).first()
    assert [row.text[span.start : span.end] for span in row.loss_mask] == [
        "ho<|im_end|>\n"
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
