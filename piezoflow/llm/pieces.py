"""Texts cut into pieces whose tokens do not depend on what stands around them.

The tokenizers used here never join a non-blank character with a space or newline
that follows it, and keep a single newline before a word apart. A text's tokens are
therefore those of its pieces, and each distinct piece has to be looked at once only.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from typing import Any

# A single newline before a word, a word with the blanks before it, or blanks at the end.
# Blanks other than space and newline stay inside a piece: libraries disagree on them.
_PIECE = re.compile(r"\n(?=\S)|\s*\S+(?:(?![ \n])\s+\S*)*|\s+")


def split_pieces(text: str) -> list[str]:
    """The pieces of a text, in order; together they are the text."""
    flat = text.replace("\n", " ")
    # Printable texts have no blanks but spaces. Single ones between words are found faster without the pattern.
    if flat.isprintable() and flat == flat.strip(" ") != "" and "  " not in flat:
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
    return _PIECE.findall(text)


ENTRY_BYTES = 250  # of Python objects around each remembered piece


class PieceMemory:
    """Remembers what was found for pieces, within ``room`` bytes.

    The pieces met first are kept, which are mostly the frequent ones. What no
    longer fits is forgotten after the texts that needed it.
    """

    def __init__(self, find: Callable[[list[str]], list[Any]], room: int = 64 << 20,
                 weigh: Callable[[Any], int] = len):
        self._find = find
        self._room = room
        self._weigh = weigh
        self._known: dict[str, Any] = {}
        self._passing: list[str] = []

    def __len__(self) -> int:
        return len(self._known)

    def look_up(self, texts: list[list[str]]) -> Callable[[str], Any]:
        """What was found for each piece of ``texts``; valid until the next call."""
        for piece in self._passing:
            del self._known[piece]
        new = list(set(chain.from_iterable(texts)).difference(self._known))
        found = self._find(new) if new else []
        self._known.update(zip(new, found))
        fit = 0
        while fit < len(new) and self._room > 0:
            self._room -= ENTRY_BYTES + 4 * len(new[fit]) + self._weigh(found[fit])
            fit += 1
        self._passing = new[fit:]
        return self._known.__getitem__
