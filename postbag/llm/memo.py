"""Per-word memoization with a bounded cache."""

from collections.abc import Callable


class WordCache(dict):
    """Memoize `compute(word)` as `cache[word]` for up to `most` words of `longest` chars or fewer.

    When full, the cache evicts the newest quarter of its entries, since frequent words tend to
    appear early. Cache hits need no bookkeeping, so they cost the same as a plain dict lookup.
    """

    def __init__(
        self, compute: Callable[[str], object], most: int = 2**19, longest: int = 64
    ):
        super().__init__()
        self._compute = compute
        self._most = most
        self._longest = longest

    def __missing__(self, word: str) -> object:
        result = self._compute(word)
        if len(word) <= self._longest:
            if len(self) >= self._most:
                while len(self) > self._most * 3 // 4:
                    self.popitem()
            self[word] = result
        return result
