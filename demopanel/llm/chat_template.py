"""A chat template whose formatted text can be read back without loss.

Each turn becomes `<|im_start|>role`, a new line, its text and `<|im_end|>`. In
roles and texts a backslash keeps `<|` apart, so that nothing in them is taken for
a control string.
"""

from __future__ import annotations

import re
from collections.abc import Collection

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|new_line|>"
_OPENS, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text with one more backslash in each `<|`, `<\\|`, ..., so that no `<|` is left."""
    return _OPENS.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def write_turns(turns: list[tuple[str, str]], learned: Collection[str]) -> tuple[str, list[tuple[int, int]]]:
    """Formats turns of (role, text); also tells start and end of the texts whose role is to be learned."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', NEW_LINE)}\n", escape(text)
        if role in learned:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted text was made of."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(END).split("\n", 1)
        turns.append((unescape(role.replace(NEW_LINE, "\n")), unescape(text)))
    return turns
