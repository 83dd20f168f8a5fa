"""Words of a text, as the corpus jobs count them."""

from __future__ import annotations

import string

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words with A to Z in lower case; other letters keep their case."""
    return text.encode().translate(_LOWER).split() if text else []
