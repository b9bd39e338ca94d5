"""The trie of beginnings equals one built from whole rebuilt conversations."""

from __future__ import annotations

import random
from hashlib import sha256

from requestlens.llm import numbering, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, heads):
    stored = {}
    for conv, turn, role, text, _ in turns:
        stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(rows)] for c, rows in stored.items()}
    rebuilt = {c: tuple(said.get(b, [])[:h] + said.get(c, [])[h:]) for c, b, h in heads}
    members = {}
    for c, whole in rebuilt.items():
        for n in range(len(whole) + 1):
            members.setdefault(whole[:n], []).append(c)
    rows = set()
    for node, of in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m and o for o in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(of) if len(rebuilt[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(of), len(node), parent, len(of), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark, monkeypatch):
    """Invented chats, many of them alike, with repeated, missing and unordered turns; one is longer than a block."""
    monkeypatch.setattr(numbering, "BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 2)
    pick = random.Random(3)
    turns = []
    for conv in range(40):
        for turn in range(30 if conv == 7 else pick.randrange(5)):
            turns.append((conv, pick.choice([turn, turn, turn, None]), pick.choice(["user", "bot", None]), pick.choice(["a b", "a", None]), "x"))
    turns += turns[::9]
    heads = [(c, c - c % 5, c % 4) for c in range(45)]  # some have no turns, some bases are missing
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(heads, "conv_id long, base_id long, head int"))
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(turns, heads)


def test_no_conversations(spark):
    turns, heads = spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long, base_id long, head int")
    assert prefix_trie.prefix_trie(turns, heads).count() == 0
