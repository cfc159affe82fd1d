"""Tests that `WordCache` returns the wrapped function's results and respects its size limits."""

from collections import Counter

from postbag.llm.memo import WordCache


def test_full_cache_retains_early_entries_and_accepts_new_ones():
    call_counts = Counter()

    def to_upper(word):
        call_counts[word] += 1
        return word.upper()

    cache = WordCache(to_upper, most=8)
    for word in (f"word{i}" for i in range(100)):
        assert [cache["the"], cache[word], cache[word]] == [
            "THE",
            word.upper(),
            word.upper(),
        ]
        assert len(cache) <= 8
    assert set(call_counts.values()) == {1}


def test_long_words_are_computed_but_not_cached():
    cache = WordCache(len, longest=3)
    assert [cache[word] for word in ("", "abc", "abcd")] == [0, 3, 4]
    assert list(cache) == ["", "abc"]
