"""Helpers that bound the memory usage of Python tasks regardless of text length."""

from collections.abc import Callable

_MAX_CACHED_WORD_LENGTH = 64


class WordCache(dict):
    """Cache for a per-word function. Long words are not cached, and the cache is cleared when full (`limit` entries)."""

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str | bytes):
        value = self.compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
