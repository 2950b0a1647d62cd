"""A bounded memory of computed values, for work that repeats per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Remembers ``compute(key)`` for the keys used of late.

    Two generations of at most ``size`` keys each: when the newer one is full
    it becomes the older, so frequent keys stay and memory stays bounded. Keys
    longer than ``longest`` are computed every time.
    """

    def __init__(self, compute: Callable, size: int = 250_000, longest: int = 64):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value

    __call__ = dict.__getitem__

    def many(self, keys: list) -> list:
        """The values of all keys."""
        return list(map(self.__getitem__, keys))
