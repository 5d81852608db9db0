"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mizzle.llm.pii import BASE_KINDS, find_pii, find_spans, redact_pii
from tests.llm.corpus import DOCS_SCHEMA, table


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        12 <= len(weighted) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@..+- ()a0é😀٣\n",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0001",
    "+1",
    "5550100",
    "4111",
    "1111",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111"]), min_size=6).map(
        "".join
    )
)
def test_base_pii_kinds_match_regex_reference(text):
    expected = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(PII_RULES.values())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    base_spans = [span for span in find_spans(text) if span.kind in BASE_KINDS]
    assert [
        (span.start, BASE_KINDS.index(span.kind), span.end) for span in base_spans
    ] == expected


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("embedded_card", "room 12 ", "4111 1111 1111 1111", " 7"),
        ("embedded_phone", "", "+1 (202) 555-0100", " 4111111111111111"),
        ("ipv6", "host ", "2001:db8::8a2e:370", "."),
        ("url_login", "ftp://", "jo:hunter2", "@host/file"),
        ("spelt_email", "write to ", "jo [at] example [dot] org", " now"),
        ("iban", "pay ", "BE68 5390 0754 7034", " NOW"),
        ("street", "at ", "221B Old Harbour Street", ", upstairs"),
        ("local_phone", "Tel. ", "(020) 555-0100", "."),
        ("account", "Account no. ", "0012-345678", " is due"),
        ("ssn", "SSN: ", "123-45-6789", ""),
        ("secret", 'my_token = "', "a1b2c3d4e5f6", '"'),
    ],
)
def test_detects_extended_pii_kinds_from_anchors(kind, before, value, after):
    assert (kind, len(before), len(before + value)) in find_spans(
        before + value + after
    )


def test_pii_like_text_produces_no_false_positives():
    text = (
        "Version 2.0.1 of 2016-10-01 at 12:30:45, see https://example.org/a or std::map::end."
        " The hotel 5550100 has token = next_word, account 2016-10-01, and 3 Long Roadways."
    )
    assert find_spans(text) == []


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = (
        "a." * 200_000 + " 9" * 20_000 + " and " + "7" * 9000 + ".1.1.1 jo@example.org"
    )
    email_text = "jo@10.0.0.1 é"
    rows = [
        (1, None, 7),
        (2, "", 7),
        (None, email_text, 7),
        (None, email_text, 7),
        (3, long_text, None),
    ]
    docs_df = table(
        spark,
        [(*row, "mine") for row in rows],
        f"{DOCS_SCHEMA}, spans int, redacted string",
    )
    kinds = [[span.kind for span in row.spans] for row in find_pii(docs_df).collect()]
    assert kinds == [[], [], ["email", "ip"], ["email", "ip"], ["email"]]

    expected_texts = [
        None,
        "",
        "[EMAIL] é",
        "[EMAIL] é",
        long_text.replace("jo@example.org", "[EMAIL]"),
    ]
    expected_rows = [
        (row[0], text, row[2], "mine") for row, text in zip(rows, expected_texts)
    ]
    assert list(map(tuple, redact_pii(docs_df).collect())) == expected_rows
    assert redact_pii(table(spark, [], DOCS_SCHEMA)).collect() == []
