"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset up to
which it has already consumed the text. It returns None if the format does not match. Otherwise it
returns the new consumed offset and the valid spans. A parser is never retried on text it consumed.
"""

import re
import string
from collections.abc import Callable, Iterable
from ipaddress import IPv6Address
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match with its kind and code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


ParseResult = tuple[int, list[Span]] | None
Parser = Callable[[str, int, int, int], ParseResult]

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS | set("._%+")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_USERINFO_CHARS = _LOCAL_PART_CHARS | set("~!$&*;=:")

_CARD_IN_RUN = re.compile(
    r"\b(?=([3-6](?:\d{12,18}|\d{3}([ -])\d{4}\2\d{4}\2\d{4}))\b)"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]{1,19}|[0-9]{1,3}[a-z]{2})){1,3}\Z"
)
_ADDRESS_LOOKBACK = 72

# Separators allowed between a keyword and its value, as in 'account no. 1' and '"token": "a"'.
_KEYWORD_SEPARATOR = (
    r"(?i:[ _-]?(?:number|no\.?|nr\.?|id))?[\"']? ?(?:is|[:=#.])? {0,3}[\"']?"
)
_ASSIGNMENT = r"[\"']? {0,3}[:=] {0,3}[\"']?"


def passes_luhn(digits: str) -> bool:
    """Return whether the digits end in a valid Luhn check digit."""
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and two or more domain labels."""
    start = _scan_left(text, at, _LOCAL_PART_CHARS, floor)
    end, n_labels = _scan_dotted_parts(text, after, _DOMAIN_LABEL_CHARS)
    return (end, [Span("email", start, end)]) if start < at and n_labels >= 2 else None


def ip(text: str, dot: int, _after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    start = _scan_left(text, dot, _DIGITS, floor)
    end, n_octets = _scan_dotted_parts(text, start, _DIGITS, most=4)
    if n_octets < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start:end].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return end, [Span("ip", start, end)] if is_valid else []


def card(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, allowing single spaces or hyphens.

    If the full digit sequence is invalid, search within it for cards adjacent to other numbers.
    """
    end = _scan_right(text, start, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _scan_right(text, end + 1, _DIGITS)
    if end - start < 12:
        return end, []
    candidate = text[start:end]
    if _is_card(candidate):
        return end, [Span("card", start, end)]
    embedded_spans = [
        match.span(1)
        for match in _CARD_IN_RUN.finditer(candidate)
        if _is_card(match[1])
    ]
    return end, [
        Span("embedded_card", start + rel_start, start + rel_end)
        for rel_start, rel_end in embedded_spans
    ]


def phone(text: str, start: int, after: int, _floor: int) -> ParseResult:
    """Parse an international phone number: a plus sign and 9 to 15 digits.

    If other numbers follow, match the longest valid prefix of digit groups.
    """
    candidate = text[start : _scan_right(text, after, _PHONE_CHARS)].rstrip(" ().-")
    end = start + len(candidate)
    if _is_phone(candidate):
        return end, [Span("phone", start, end)]
    groups = candidate[:64].split(" ")
    prefixes = [
        " ".join(groups[:count]).rstrip(" ().-") for count in range(1, len(groups))
    ]
    match_length = max(map(len, filter(_is_phone, prefixes)), default=0)
    return end, (
        [Span("embedded_phone", start, start + match_length)] if match_length else []
    )


def ipv6(text: str, colon: int, after: int, floor: int) -> ParseResult:
    """Parse a valid IPv6 address with at least three groups, delimited by word boundaries."""
    start = _scan_left(text, colon, _IPV6_CHARS, floor)
    end = _scan_right(text, after, _IPV6_CHARS)
    candidate = text[start:end]
    if sum(map(bool, candidate.split(":"))) < 3 or not _has_word_boundaries(
        text, start, end
    ):
        return end, []
    try:
        IPv6Address(candidate)
    except ValueError:
        return end, []
    return end, [Span("ipv6", start, end)]


def url_login(text: str, _scheme: int, after: int, _floor: int) -> ParseResult:
    """Parse the username and optional password between a URL's scheme and host."""
    end = _scan_right(text, after, _USERINFO_CHARS)
    if end > after and text[end : end + 1] == "@":
        return end, [Span("url_login", after, end)]
    return None


def spelt_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """An address that is written out against harvesters, as in ``jo [at] example [dot] org``."""
    local_part_end = at - (text[at - 1 : at] == " ")
    start = _scan_left(text, local_part_end, _LOCAL_PART_CHARS, floor)
    domain_match = _OBFUSCATED_DOMAIN.match(text, after)
    if start < local_part_end and domain_match:
        return domain_match.end(), [Span("spelt_email", start, domain_match.end())]
    return None


def iban(text: str, second_letter: int, _after: int, _floor: int) -> ParseResult:
    """Parse an IBAN with a valid mod-97 checksum, excluding any trailing words."""
    start = second_letter - 1
    match = _IBAN.match(text, start) if start >= 0 else None
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        value = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
        end = start + len(candidate)
        if value % 97 == 1 and _has_word_boundaries(text, start, end):
            return end, [Span("iban", start, end)]
        candidate = candidate.rpartition(" ")[0]
    return None


def street(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an address: a house number, a capitalised name and a suffix such as ``Street``."""
    prefix_match = _ADDRESS_PREFIX.search(text, max(floor, at - _ADDRESS_LOOKBACK), at)
    if prefix_match and _has_word_boundaries(text, prefix_match.start(), after):
        return after, [Span("street", prefix_match.start(), after)]
    return None


def make_keyword_parser(
    kind: str, separator: str, value: str, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser that matches and validates the value following a keyword."""
    pattern = re.compile(f"{separator}({value})")

    def parse(text: str, keyword_start: int, after: int, _floor: int) -> ParseResult:
        match = pattern.match(text, after)
        if not match or not _has_word_boundaries(text, keyword_start, match.end()):
            return None
        return match.end(), [Span(kind, *match.span(1))] if is_valid(match[1]) else []

    return parse


def _scan_left(text: str, at: int, allowed_chars: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _scan_right(text: str, at: int, allowed_chars: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed_chars:
        at += 1
    return at


def _scan_dotted_parts(
    text: str, at: int, allowed_chars: frozenset[str], most: int = -1
) -> tuple[int, int]:
    """Scan consecutive non-empty, dot-separated parts and return their end offset and count."""
    end, count = at, 0
    while count != most and (part_end := _scan_right(text, at, allowed_chars)) > at:
        end, count, at = part_end, count + 1, part_end + 1
        if text[part_end:at] != ".":
            break
    return end, count


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _extract_digits(run: str) -> str:
    return "".join(filter(_DIGITS.__contains__, run))


def _is_card(run: str) -> bool:
    digits = _extract_digits(run)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(run: str) -> bool:
    return 9 <= len(_extract_digits(run)) <= 15


def _is_local_phone(run: str) -> bool:
    return 7 <= len(_extract_digits(run)) <= 15


def _is_account(run: str) -> bool:
    return len(_extract_digits(run)) >= 6 and not re.fullmatch(r"\d{4}-\d\d-\d\d", run)


def _is_issued_ssn(run: str) -> bool:
    digits = _extract_digits(run)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(value: str) -> bool:
    return bool(_extract_digits(value)) and len(set(value)) >= 6


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


# Maps each parser to the anchor strings that trigger it.
ANCHORS: dict[Parser, Iterable[str]] = {
    email: ["@"],
    ip: [f".{digit}" for digit in string.digits],
    card: string.digits,
    phone: [f"+{digit}" for digit in string.digits],
    ipv6: [f":{char}" for char in _IPV6_CHARS],
    url_login: ["://"],
    spelt_email: _case_variants("[at]", "(at)"),
    iban: [
        letter + digit for letter in string.ascii_uppercase for digit in string.digits
    ],
    street: [" Street", " Avenue", " Road", " Lane", " Boulevard", " Drive"],
    make_keyword_parser(
        "local_phone",
        _KEYWORD_SEPARATOR,
        r"\(?[0-9][0-9 ()./-]{5,22}[0-9]",
        _is_local_phone,
    ): _case_variants(
        "phone", "telephone", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"
    ),
    make_keyword_parser(
        "account", _KEYWORD_SEPARATOR, r"[0-9](?:[ -]?[0-9]){5,19}", _is_account
    ): _case_variants("account", "acct", "routing", "konto", "compte", "cuenta"),
    make_keyword_parser(
        "ssn", _KEYWORD_SEPARATOR, r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_issued_ssn
    ): _case_variants("ssn", "social security"),
    make_keyword_parser(
        "secret", _ASSIGNMENT, r"[^\s\"',;()<>\[\]]{8,512}", _looks_like_secret
    ): _case_variants(
        "password",
        "passwd",
        "secret",
        "token",
        "api_key",
        "api key",
        "apikey",
        "access_key",
    ),
}
