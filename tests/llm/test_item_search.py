"""Benchmark items are found where a plain search over all substrings finds them."""

from __future__ import annotations

import random

from requestlens.llm.decontamination import ItemMatcher


def distance(item: str, text: str) -> int:
    """Least edit distance to any substring, by the usual table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_search_equals_brute_force():
    pick = random.Random(4)
    items = ["".join(pick.choice("ab ") for _ in range(pick.randrange(12, 30))).strip() for _ in range(12)]
    matcher = ItemMatcher(items, 0.2, min_chars=1)
    for _ in range(150):
        held = list(pick.choice(items))
        for _ in range(pick.randrange(7)):
            held[pick.randrange(len(held))] = pick.choice("abc ")
        text = "".join(pick.choice("abc ") for _ in range(30)) + "".join(held) + "cab"
        want = {i: d for i, item in enumerate(items) if (d := distance(item, text)) <= int(len(item) * 0.2)}
        assert {i: d for i, d, _ in matcher.find(text)} == want


def test_short_items_count_as_whole_words_without_edits():
    matcher = ItemMatcher(["what is the capital of france?", "is it 5"], 0.1)
    assert matcher.find("q: what is the capital of france? paris") == [(0, 0, 33)]
    assert matcher.find("what is the capitol of france?") == []
    assert matcher.find("is it 55, or is it 5?") == [(1, 0, 20)]
    assert matcher.find("this it 5") == []
