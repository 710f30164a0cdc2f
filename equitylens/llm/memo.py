"""Tokenising texts through a bounded store of the words seen before."""

from __future__ import annotations

import sys
from collections.abc import Callable

from equitylens.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


class Memo:
    """Remembers what ``make`` gives for up to ``limit`` words; those not seen for long are forgotten first."""

    def __init__(self, make: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self.make, self.limit, self.known, self.older = make, limit, {}, {}

    def joined(self, words: list[str]) -> bytes:
        known = self.known
        missing = [w for w in set(words) if w not in known]
        if len(known) + len(missing) > self.limit // 2:
            self.older, known = known, {}
            self.known, missing = known, list(set(words))
        if missing:
            older = self.older
            new = [w for w in missing if w not in older]
            if len(new) < len(missing):
                known.update((w, older[w]) for w in missing if w in older)
            known.update(zip(new, self.make(new)))
        return b"".join(map(known.__getitem__, words))
