"""Find documents that contain benchmark items, allowing for a few edits.

By the pigeonhole principle, a copy of an item with at most e edits keeps one of
e + 1 pieces of the item intact. All pieces are searched at once in each text; a
hit names an item and a place, and the bit-parallel edit distance of the item to
the text around that place decides.

Items and texts are compared lower-cased, with every run of characters other
than letters and digits as one space. Documents are never shuffled. Benchmarks
of any size are handled in blocks of bounded size, one search per block.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits allowed: one for every so many characters of the item.
CHARACTERS_PER_EDIT = 16
# Items with fewer characters are too short to tell a leak from chance, and are looked up without edits.
SHORT_ITEM = 32
# Characters of benchmark text that one search holds in memory.
BLOCK_CHARACTERS = 4_000_000

MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

_OTHER = re.compile(r"[\W_]+")


def normal_form(text: str | None) -> str:
    return f" {_OTHER.sub(' ', (text or '').lower()).strip()} "


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance of ``item`` to any part of ``text`` (Myers' bit-parallel method)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = full, 0
    distance = best = len(item)
    for c in text:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise = down | ~(across | up) & full
        fall = up & across
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        across = same | down
        up = fall | ~(across | rise) & full
        down = rise & across
    return best


@lru_cache(maxsize=2)
def _search(items: tuple[tuple[int, str], ...]) -> tuple[ahocorasick.Automaton, dict[int, tuple[str, int]]]:
    """The automaton of all pieces, and each item's text and error budget."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    known = {}
    for number, (_, text) in enumerate(items):
        budget = 0 if len(text) < SHORT_ITEM else len(text) // CHARACTERS_PER_EDIT
        known[number] = text, budget
        cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(text[start:end], []).append((number, end))
    automaton = ahocorasick.Automaton()
    for piece, users in pieces.items():
        automaton.add_word(piece, users)
    automaton.make_automaton()
    return automaton, known


def find_items(text: str | None, items: tuple[tuple[int, str], ...]) -> list[dict]:
    """Items contained in one text, each with its smallest distance there."""
    automaton, known = _search(items)
    text = normal_form(text)
    found: dict[int, int] = {}
    tried: set[tuple[int, int]] = set()
    for last, users in automaton.iter(text):
        for number, end in users:
            item, budget = known[number]
            start = last + 1 - end
            if found.get(number) == 0 or (number, start) in tried:
                continue
            tried.add((number, start))
            window = text[max(0, start - budget):start + len(item) + budget]
            distance = 0 if item in window else edit_distance_within(item, window) if budget else 1
            if distance <= budget:
                found[number] = min(distance, found.get(number, distance))
    return [{"item_id": items[number][0], "distance": distance} for number, distance in sorted(found.items())]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str):
    """The benchmark's items in normal form, a block of bounded size at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.col(text_column).isNotNull())
    for item_id, text in rows.distinct().orderBy(*rows.columns).toLocalIterator():
        text = normal_form(text)
        if text.strip() and item_id is not None:
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text", into: str = "matches") -> DataFrame:
    """``documents`` with one more column: the benchmark items that each text contains, with their distance.

    The column is an array of (item_id, distance), empty for null or empty
    texts and where no item is found. Items without an id, or without letters and
    digits, are left out. Items of the same id and different text count one by one.
    """

    def search(items: tuple[tuple[int, str], ...]) -> Column:
        shared = documents.sparkSession.sparkContext.broadcast(items)

        @F.arrow_udf("array<struct<item_id: bigint, distance: int>>")
        def matches(texts: pa.Array) -> pa.Array:
            return pa.array([find_items(text.as_py(), shared.value) for text in texts], MATCHES)

        return matches(F.col(text_column))

    parts = [search(items) for items in _blocks(benchmark, item_column, item_text) if items]
    nothing = F.expr("cast(array() as array<struct<item_id: bigint, distance: int>>)")
    return documents.withColumn(into, F.concat(nothing, *parts))
