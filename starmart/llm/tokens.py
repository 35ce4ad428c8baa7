"""Token ids of whole texts, from tokenizers that never join text across white space.

Such a tokenizer gives a word the same ids wherever it stands. Each worker keeps the
ids of the words it has met, so only new words pass through the tokenizer, and texts
are put together from arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.textbytes import WHITE_SPACE, blocks, word_hashes, words

# Words remembered by a worker before it starts anew.
KNOWN_WORDS = 1_500_000
# Letters, and perhaps signs that stand apart from them and mean nothing to a tokenizer beyond themselves.
PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+([!-&(-;=?-@\[-`{}~]*)")


class WordIds:
    """Ids of whole texts, each followed by ``end``. Words are known by 64-bit hashes."""

    def __init__(self, tokenizer: str, end: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = end
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # Words by hash, in order, and which entry of the ids each has. Entry 0 is the end of a text.
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.array([self.end], np.uint32), np.array([0, 1])

    def _encode(self, found: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which the words were taken, their ids in a row, and how many each has."""
        plain, rest, parts = [], [], []
        for i, word in enumerate(found):
            if match := PLAIN_WORD.fullmatch(word):
                plain.append(i)
                parts.append(2 if match[1] else 1)
            else:
                rest.append(i)
        # Plain words go through together: the last token of each of their one or two parts is marked.
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join([found[i] for i in plain])], add_special_tokens=False)[0].ids, np.uint32)
        ends, closing = np.flatnonzero(self.closes[ids]) + 1, np.cumsum(parts, dtype=np.int64)
        if len(ends) != (closing[-1] if plain else 0):
            plain, rest, ids, counts = [], list(range(len(found))), ids[:0], closing[:0]
        else:
            counts = np.diff(ends[closing - 1], prepend=0)
        ones = [one.ids for one in self.tokenizer.encode_batch_fast([found[i] for i in rest], add_special_tokens=False)]
        return (plain + rest, np.concatenate([ids, np.fromiter(chain.from_iterable(ones), np.uint32)]),
                np.concatenate([counts, np.fromiter(map(len, ones), np.int64)]))

    def _learn(self, hashes: np.ndarray, found: list[str]) -> None:
        order, ids, counts = self._encode(found)
        hashes, entry = hashes[order], len(self.first) - 1 + np.arange(len(order))
        by_hash = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[by_hash])
        self.known, self.entry = np.insert(self.known, at, hashes[by_hash]), np.insert(self.entry, at, entry[by_hash])
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, or would be, among the known ones, and whether it is there."""
        at = np.searchsorted(self.known, hashes)
        there = at < len(self.known)
        there[there] = self.known[at[there]] == hashes[there]
        return at, there

    def texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, where each text's ids begin, with one entry more) for block after block of texts; null counts as ''."""
        for _, _, data, offsets in blocks(texts):
            starts, ends, first_word = words(data, offsets, WHITE_SPACE)
            coded = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
            index, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            by_hash = np.argsort(hashes)
            if len(self.known) > KNOWN_WORDS:
                self._forget()
            _, there = self._places(hashes[by_hash])
            new = by_hash[~there]
            if len(new):
                where = np.zeros(len(hashes), np.int64)
                # Any place of a word will do.
                where[index] = np.arange(len(index))
                raw = data.tobytes()
                self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)])
            entries = np.zeros(len(hashes), np.int64)
            entries[by_hash] = self.entry[self._places(hashes[by_hash])[0]]
            entry = entries[index]
            entry = np.insert(entry, first_word[1:], 0)
            sizes = self.first[entry + 1] - self.first[entry]
            place = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(place[-1]) + np.repeat(self.first[entry] - place[:-1], sizes)]
            yield ids, place[first_word + np.arange(len(first_word))]


@lru_cache(maxsize=2)
def word_ids(tokenizer: str, end: int) -> WordIds:
    """One table of words for all tasks that a worker runs."""
    return WordIds(tokenizer, end)
