"""The prefix trie of conversations, against counting all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starmart.llm import tries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(conversations):
    """``conversations``: a list of (role, text) for each id."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("held_turns", [tries.HELD_TURNS, 30])
def test_prefixes(spark, held_turns):
    """Conversations invented for the test: a common start, copies, ends inside others, one long, odd rows."""
    rng = random.Random(9)
    texts = ["yes", "no way", "", "well  then\tgo", "1:a"]
    rows = [(c, t, rng.choice(["user", "assistant"]) if t > 2 else "user", rng.choice(texts[:2 + t % 4])) for c in range(300) for t in range(rng.randint(1, 9))]
    rows += [(c, t, "user", "again and again") for c in range(300, 420) for t in range(3)]
    rows += [(500 + c, t, None, f"turn {t}" if t < 100 + c else None) for c in range(3) for t in range(150)]
    rows += [(None, 1, "user", "lost"), (600, None, "user", "first"), (600, -5, None, None), (601, 3, None, None)]
    conversations = defaultdict(list)
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations[c].append((role or "", text or ""))
    conversations |= {700: [], 701: []}
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, key string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in (700, 701, 3, None)], "conv_id long")
    got = sorted(map(tuple, tries.prefix_trie(df, ids, held_turns=held_turns).collect()), key=lambda r: r[:2])
    assert got == expected(conversations)
    assert tries.prefix_trie(df.limit(0)).count() == 0


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 70):
            best = max(range(low + 1, high + 1), key=lambda k: k & -k)
            assert tries.two_fattest(low, high) == best
