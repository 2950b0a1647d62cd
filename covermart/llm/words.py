"""Reading whole texts word by word in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(r"\s")


def stretches(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in stretches of at least ``size`` characters (the last may be
    shorter), cut before white space, so that no word is cut."""
    at = 0
    while len(text) - at > size:
        space = _SPACE.search(text, at + size)
        if space is None:
            break
        yield text[at:space.start()]
        at = space.start()
    yield text[at:] if at else text
