"""Spelling variants, against all pairs of words compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def variants(word, letters):
    """All strings one edit away."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    return (out | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}) - {word}


def expected(texts):
    found = Counter(r.translate(LOWER) for t in texts for r in RUN.findall(t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 5 and k >= 3}
    letters = sorted({c for w in n for c in w})
    near = {w: sorted((-n[v], v) for v in variants(w, letters) if v in n) for w in n}
    form = {w: v[0][1] if v and -v[0][0] >= 2 * n[w] else None for w, v in near.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 4])
def test_variants_of_invented_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (5, group_words))
    rng = random.Random(6)
    words = ["".join(rng.choices("abÀÿ×Q", k=rng.randint(3, 9))) for _ in range(500)]
    words += ["a" * k for k in range(4, 12)] + ["z" * 300, "z" * 301, "z" * 150 + "y" + "z" * 150]
    texts = [" ".join(w + rng.choice(["", ",", "1", "Ā", "-"]) for w in rng.choices(words, k=400)) for _ in range(12)]
    texts += [" ".join(words[-11:])] * 3 + [None, "", "..."]
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert got == expected(texts)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_variants_in_the_sample(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = spelling.spelling_variants(df).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected([r.text for r in df.select("text").collect()])
    assert len(rows) == len({r.word for r in rows})


def test_the_acceptor_shares_beginnings_and_ends():
    words = sorted(a + b for a in ("take", "make", "wake", "shake") for b in ("n", "r", "s", ""))
    acceptor = spelling.Acceptor(words)
    assert acceptor.words[acceptor.start] == len(words) and len(acceptor.arcs) == 7
    pairs = Counter(frozenset(p) for p in acceptor.one_edit_apart())
    near = defaultdict(set)
    for w in words:
        near[w] = variants(w, "abcdefghijklmnopqrstuvwxyz") & set(words)
    assert pairs == Counter({frozenset((a, b)): 1 for a in words for b in near[a]})
