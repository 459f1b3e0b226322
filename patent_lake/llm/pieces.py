"""Cutting texts into pieces that a byte-level tokenizer treats one by one.

Such a tokenizer never joins a word with the white space after it, so a word
with the space before it always gives the same tokens. Texts repeat most of
their words, which makes it worth remembering what each piece gave.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_PIECE = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
# White space beyond ASCII may join the space next to it: such texts stay whole.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0  -     　]")


def pieces(text: str) -> list[str]:
    return [text] if _OTHER_SPACE.search(text) else _PIECE.findall(text)


class Memory:
    """Results of ``encode`` (many pieces in, as many results out), of which
    it keeps up to ``limit``. Pieces over ``longest`` aren't kept."""

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 1_000_000, longest: int = 64):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.known: dict[str, object] = {}

    def __call__(self, wanted: list[str]) -> list:
        known = self.known
        new = [p for p in dict.fromkeys(wanted) if p not in known]
        if new:
            if len(known) + len(new) > self.limit:
                known.clear()
                new = list(dict.fromkeys(wanted))
            known.update(zip(new, self.encode(new)))
        found = list(map(known.__getitem__, wanted))
        for p in new:
            if len(p) > self.longest:
                del known[p]
        return found
