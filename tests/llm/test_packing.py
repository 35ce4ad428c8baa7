"""Packing into sequences, against plain tokenizing and the fewest sequences that could do."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing

# Texts invented for the test: signs next to letters, accents of their own, special tokens, white space of all kinds.
ODD = [None, "", " \n\t", "It's 3.5% (or more), isn't it?", "café, café! ΣΣ 中文。ok", "a<|endoftext|>b <|startoftext|>",
       "x y z\x1cw", "naïve—dash... 'tis ''s", "word " * 9000, "long" * 30_000, "😀👍🏽 é́, ÀÉ×÷ß"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def check(df, got, tokenizer, capacity):
    plain = Tokenizer.from_str(tokenizer)
    expected = []
    for r in df.select("doc_id", "text").collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start:start + capacity], "<u4")
            expected.append((r.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-sum(e[3] for e in expected) // capacity)


def test_documents_are_packed_tightly(spark, sf001, tokenizer):
    df = spark.read.parquet(f"{sf001}/documents.parquet").repartition(7)
    used, least = check(df, packing.pack(df, tokenizer).collect(), tokenizer, 4096)
    assert used <= least + 1
    # Tasks that hold little leave more sequences to later rounds.
    used, least = check(df, packing.pack(df, tokenizer, capacity=512, items=40).collect(), tokenizer, 512)
    assert used <= 1.03 * least


def test_odd_texts(spark, tokenizer):
    rows = [(i if i % 4 else None, t, "x", 0) for i, t in enumerate(ODD * 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int").repartition(3)
    check(df, packing.pack(df, tokenizer, capacity=100).collect(), tokenizer, 100)
    assert packing.pack(df.limit(0), tokenizer).count() == 0


def test_best_fit():
    rng = random.Random(8)
    for _ in range(200):
        lengths = np.array([rng.randint(1, 50) for _ in range(rng.randint(1, 60))])
        bins, places, fills = packing.best_fit(lengths, 50)
        for b, fill in enumerate(fills.tolist()):
            inside = sorted((places[i], lengths[i]) for i in np.flatnonzero(bins == b))
            assert [p for p, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]] and sum(n for _, n in inside) == fill <= 50
        assert sum(fill <= 25 for fill in fills) <= 1
