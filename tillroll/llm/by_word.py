"""Encoding texts through their distinct words.

Tokenizers cut a text before they encode it.  A single space before a character
that is not white space always begins a new part, and nothing before it changes
how the rest is cut.  A text can therefore be taken apart at such spaces and
each distinct word encoded once, which saves most of the work on running text.
"""

from __future__ import annotations

import re

_CUT = re.compile(r"(?<! ) (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


def keys_of(text: str) -> list[str]:
    """The words of ``text`` as keys: ``x`` stands for a space and x, and a
    key that starts with a space for what follows it."""
    keys = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def spelled(key: str) -> str:
    return key[1:] if key.startswith(" ") else " " + key
