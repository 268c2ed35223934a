"""A bounded memo for per-token work inside tasks."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes ``make(key)`` once; the memo starts afresh when it is full.

    Word frequencies are so skewed that nearly all tokens of a text hit the
    memo, while its size keeps the memory of a task bounded.
    """

    def __init__(self, make: Callable, limit: int = 600_000, longest: int = 100):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
