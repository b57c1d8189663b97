"""A cache for text functions that are called once per word."""

from __future__ import annotations

from collections.abc import Callable


class BoundedCache(dict):
    """Computes missing values and keeps what was used lately, twice ``limit`` values at most.

    Looking up a known key is a plain dictionary access. A full dictionary
    becomes the older half, from which values move back when they are used again.
    """

    def __init__(self, compute: Callable, limit: int = 250_000):
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
