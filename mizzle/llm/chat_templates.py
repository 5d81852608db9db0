"""Chat templates. The formatter accepts any function that maps turns to text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")
_ROLE_ESCAPES = str.maketrans({"%": "%25", "\n": "%0A", "<": "%3C"})


def escape(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` to prevent special token injection."""
    return _OPENER.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    """Reverse ``escape``, restoring the exact original text."""
    return _ESCAPED_OPENER.sub("<", text)


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping control sequences in roles and text."""
    return "".join(
        f"{TURN_START}{role.translate(_ROLE_ESCAPES)}\n{escape(text)}{TURN_END}"
        for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into turns."""
    blocks = [block.removesuffix(TURN_END) for block in formatted.split(TURN_START)[1:]]
    parts = [block.partition("\n") for block in blocks]
    return [Turn(unquote(role), unescape(text)) for role, _, text in parts]
