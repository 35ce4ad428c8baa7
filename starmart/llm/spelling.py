"""Group the spelling variants of a vocabulary: words that one inserted, deleted or replaced letter turns into each other.

The vocabulary is a minimised acceptor, an automaton that shares the beginnings and
ends of words. Composing it with a machine for one edit and with itself again accepts
just the pairs of words one edit apart, and walking through the composition lists them.

The composition is split by how it starts and ends. Two such words are equal in
the half without the edit, so words are grouped by each half, and a group's acceptor
holds only what lies between. A group too large for one task is halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.textbytes import ASCII_LOWER, blocks, word_hashes, words
from starmart.session import materialize

# Words that one acceptor may hold.
GROUP_WORDS = 20_000
# Distinct words that a task collects before it hands on their counts.
HELD_WORDS = 1 << 18

# Letters, once A-Z are lower-cased: a-z and U+00C0 to U+00FF, which start with one byte that starts nothing else.
LATIN_LEAD = 0xC3
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(ord("a"), ord("z") + 1), LATIN_LEAD]] = False


def _text_words(texts: pa.Array, min_length: int) -> Iterator[pa.Table]:
    """Distinct words of blocks of texts, with how often each occurs there."""
    for _, _, data, offsets in blocks(texts):
        data = ASCII_LOWER[data]
        lead = data == LATIN_LEAD
        letters = data.copy()
        letters[1:][lead[:-1]] = LATIN_LEAD
        starts, ends, _ = words(letters, offsets, NOT_LETTER)
        leads = np.concatenate([[0], np.cumsum(lead)])
        long = ends - starts - (leads[ends] - leads[starts]) >= min_length
        starts, ends = starts[long], ends[long]
        coded = pa.array(word_hashes(data, starts, ends)).dictionary_encode()
        where = np.zeros(len(coded.dictionary), np.int64)
        index = coded.indices.to_numpy()
        where[index] = np.arange(len(index))
        sizes = (ends - starts)[where]
        places = np.concatenate([[0], np.cumsum(sizes)])
        chars = data[np.arange(places[-1]) + np.repeat(starts[where] - places[:-1], sizes)]
        found = pa.LargeStringArray.from_buffers(len(where), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(chars))
        yield pa.table({"word": found, "n": np.bincount(index, minlength=len(where)).astype(np.int64)})


def _counted(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        table = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return table.select(["word", "n_sum"]).rename_columns(["word", "n"])

    def out(table: pa.Table) -> list[pa.RecordBatch]:
        return table.cast(pa.schema([("word", pa.string()), ("n", pa.int64())])).to_batches(max_chunksize=1 << 16)

    for batch in batches:
        for table in _text_words(batch["text"], min_length):
            held.append(table)
            if sum(map(len, held)) > HELD_WORDS:
                held = [merged()]
                if len(held[0]) > HELD_WORDS // 2:
                    yield from out(held.pop())
    if held:
        yield from out(merged())


def vocabulary(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words that occur at least ``min_count`` times. Words are runs of Latin letters, A-Z lower-cased."""
    counted = documents.select(F.col(text_column).alias("text")).mapInArrow(lambda batches: _counted(batches, min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest automaton that accepts just the given words, which must be in order."""

    def __init__(self, ordered: list[str]):
        # Per state: whether a word may end there, where each letter leads, and how many words go on from there.
        self.ends: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.words: list[int] = []
        known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        before = ""

        def state(end: bool, arcs: dict[str, int]) -> int:
            key = (end, *arcs.items())
            if key not in known:
                known[key] = len(self.arcs)
                self.ends.append(end)
                self.arcs.append(arcs)
                self.words.append(end + sum(self.words[to] for to in arcs.values()))
            return known[key]

        for word in ordered:
            shared = 0
            while shared < len(before) and before[shared] == word[shared]:
                shared += 1
            while len(path) > shared + 1:
                to = state(*path.pop())
                path[-1][1][before[len(path) - 1]] = to
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = True, path[-1][1]
            before = word
        while len(path) > 1:
            to = state(*path.pop())
            path[-1][1][before[len(path) - 1]] = to
        self.start = state(*path[0])

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Each pair of words that one edit tells apart, once; the first is the shorter, or the smaller of two as long.

        A letter inserted next to its like counts as the last of them.
        """
        ends, arcs = self.ends, self.arcs
        same = [(self.start, "")]
        while same:
            at, read = same.pop()
            same += [(to, read + letter) for letter, to in arcs[at].items() if self.words[to] > 1]
            # States of both sides after the edit, what they have read, and a letter that can't come next.
            edited = [(p, q, read + a, read + b, "") for (a, p), (b, q) in combinations(arcs[at].items(), 2)]
            edited += [(at, q, read, read + b, b) for b, q in arcs[at].items()]
            while edited:
                p, q, left, right, not_next = edited.pop()
                if ends[p] and ends[q]:
                    yield left, right
                edited += [(arcs[p][c], arcs[q][c], left + c, right + c, "") for c in arcs[p] if c in arcs[q] and c != not_next]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
        found: list[tuple[str, str, int]] = []
        for group in batch.to_pylist():
            counts = {m["middle"]: m["n"] for m in group["middles"]}
            before, after, free = group["before"], group["after"], group["stop"] - group["start"]
            for a, b in Acceptor(sorted(counts)).one_edit_apart():
                # Longer pairs belong to another group, and so does a letter inserted at the very end: the next part starts there.
                if len(a) == free and not (after and b[:-1] == a):
                    a_word, b_word = before + a + after, before + b + after
                    found += [(a_word, b_word, counts[b]), (b_word, a_word, counts[a])]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                                         ["word", "near", "near_n"])


GROUP = ["length", "start", "stop", "before", "after"]


def _parts(table: DataFrame, parts: str) -> DataFrame:
    """Rows of (word, n) in the groups that ``parts`` names: an array of (length, start, stop).

    A group holds words of a length, and those one longer, that are equal but for letters start to stop of the shorter ones.
    """
    return table.select("word", "n", F.inline(F.expr(parts)).alias("length", "start", "stop")).withColumns({
        "before": F.expr("left(word, start)"), "after": F.expr("right(word, length - stop)")})


def near_words(vocabulary: DataFrame, min_length: int = 5, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, near, near_n): every pair of the vocabulary that is one edit apart, in both directions."""
    halves = ", ".join(f"struct(char_length(word) - {less} AS length, {part})" for less in (0, 1) for part in (
        f"0 AS start, (char_length(word) - {less}) div 2 AS stop", f"(char_length(word) - {less}) div 2 AS start, char_length(word) - {less} AS stop"))
    integers = "x -> struct(int(x.length), int(x.start), int(x.stop))"
    rows = _parts(vocabulary, f"transform(array({halves}), {integers})").where(F.col("length") >= min_length)
    done = []
    while True:
        sizes = rows.groupBy(*GROUP).agg(F.count("*").alias("size"))
        large = materialize(sizes.where((F.col("size") > group_words) & (F.col("stop") - F.col("start") > 1)).drop("size"))
        if large.isEmpty():
            break
        done.append(rows.join(large, GROUP, "left_anti"))
        middle = "(start + stop) div 2"
        rows = materialize(rows.join(large, GROUP, "left_semi"))
        split = rows.select("word", "n", F.expr(
            f"transform(array(struct(length, start, {middle} AS stop), struct(length, {middle} AS start, stop)), {integers})").alias("parts"))
        rows = _parts(split, "parts")
    for part in done:
        rows = rows.unionByName(part)
    middle = F.expr("substring(word, start + 1, char_length(word) - start - length + stop)")
    groups = (rows.groupBy(*GROUP).agg(F.collect_list(F.struct(middle.alias("middle"), "n")).alias("middles"), F.min(F.char_length("word")).alias("least"))
              .where((F.size("middles") > 1) & (F.col("least") == F.col("length"))).drop("least"))
    return groups.mapInArrow(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word. Forms grow in number, so no chain is a circle."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"))
        if further.where("onward IS NOT NULL").isEmpty():
            return roots
        roots = further.drop("onward")


def spelling_variants(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    See :func:`vocabulary` for words and n. n_near counts the words one edit away. form is the most frequent of them
    (of several, the first in order of code points), if it is at least ``times`` as frequent as the word. root is
    where forms lead in the end, or the word itself. Null and empty texts have no words; texts given twice count twice.
    """
    counts = materialize(vocabulary(documents, text_column, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    stands = -F.col("best.less") >= times * F.col("n")
    known = materialize(counts.join(near, "word", "left").select(
        "word", F.when(stands, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(stands, -F.col("best.less")).alias("form_n")))
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
