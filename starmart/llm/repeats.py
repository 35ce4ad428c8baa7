"""Remove passages that occur more than once in a corpus, by suffix trees over groups of equal prefixes.

A passage counts as repeated from ``window`` words on. In each such window, the run
of PREFIX words with the smallest hash is its anchor; equal windows have equal
anchors. Anchors whose words occur once in the corpus are dropped at once. The rest
are grouped by these words, as the prefix of their suffixes. Each task builds the
suffix order of its groups level by level; a node that lies ``window`` words deep or
deeper and has two suffixes is a repeat. A text piece is sent at most twice by each
task, however often it occurs.

A passage that many documents hold between words of their own still gives many
different pieces with one prefix. Where a group would not fit in memory, its windows
are halved and the prefix grows to all words that the windows of a half share, again
and again until the group fits. Prefixes that grew to a whole window are only counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.graph import are_members, filter_bits, member_filter, passes
from starmart.session import materialize, new_run_dir

# Words of an anchor.
PREFIX = 16
# Bits of the filter for anchors that occur twice (16 MB, whatever the input).
ANCHOR_BITS = 27
# Text pieces under one prefix before it is made longer.
GROUP_PIECES = 20_000
# Words whose suffixes a task orders at once; a task adds whole groups until there are so many.
TREE_WORDS = 1_000_000


def anchors(data: np.ndarray, offsets: np.ndarray, window: int):
    """For a block of texts: word bounds, word hashes, where rows begin, and the anchors.

    Anchors are (row, hash of the words, first window, last window, anchor's place), in words of the block.
    """
    starts, ends, first_word = tb.words(data, offsets, tb.WHITE_SPACE)
    hashes = tb.word_hashes(data, starts, ends)
    nothing = [np.zeros(0, np.int64)] * 5
    if len(hashes) < window:
        return starts, ends, hashes, first_word, nothing
    place = np.arange(len(hashes) - PREFIX + 1)
    runs = tb.span_hashes(hashes, place, place + PREFIX)
    anchor = np.lib.stride_tricks.sliding_window_view(runs, window - PREFIX + 1).argmin(1) + place[:len(hashes) - window + 1]
    counts = np.maximum(np.diff(first_word) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    window_at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first_word[row]
    if not len(row):
        return starts, ends, hashes, first_word, nothing
    anchor = anchor[window_at]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    last = window_at[np.append(new[1:], len(row)) - 1]
    return starts, ends, hashes, first_word, [row[new], runs[anchor[new]], window_at[new], last, anchor[new]]


def _prefixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in tb.blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([anchors(data, offsets, window)[-1][1].view(np.int64)], ["prefix"])


def _pieces(batches: Iterator[pa.RecordBatch], window: int, repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Anchors with repeated words; the piece of text that all windows of an anchor span comes with the first two."""
    sent: Counter[int] = Counter()
    for batch in batches:
        rows = batch["row"].to_numpy(zero_copy_only=False)
        for first, _, data, offsets in tb.blocks(batch["text"]):
            starts, ends, hashes, first_word, found = anchors(data, offsets, window)
            if not len(found[0]):
                continue
            known = are_members(repeated, found[1].view(np.uint64))
            row, prefix, lowest, highest, anchor = (x[known] for x in found)
            piece = tb.mixed(tb.span_hashes(hashes, lowest, highest + window) + (anchor - lowest).astype(np.uint64))
            texts = []
            for key, start, end in zip(piece.tolist(), starts[lowest].tolist(), ends[highest + window - 1].tolist(), strict=True):
                sent[key] += 1
                texts.append(data[start:end].tobytes() if sent[key] < 3 else None)
            yield pa.RecordBatch.from_arrays(
                [rows[first + row], prefix.view(np.int64), piece.view(np.int64), (lowest - first_word[row]).astype(np.int32),
                 (anchor - lowest).astype(np.int32), pa.array(texts, pa.binary()).cast(pa.string())],
                ["row", "prefix", "piece", "at", "anchor", "text"])


def _parts(batches: Iterator[pa.RecordBatch], window: int, large: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Windows of pieces by longer prefixes: (prefix, piece, low, high, halved, text), for windows low to high of the piece.

    All windows of a piece are halved as often as their prefix passes the next filter in ``large``.
    Halves are cut by distance from the anchor, so equal windows always have equal prefixes.
    """
    for batch in batches:
        anchors_at = batch["anchor"].to_numpy().astype(np.int64)
        for first, last, data, offsets in tb.blocks(batch["text"]):
            starts, ends, first_word = tb.words(data, offsets, tb.WHITE_SPACE)
            hashes = tb.word_hashes(data, starts, ends)
            anchor, windows = anchors_at[first:last], np.diff(first_word) - window + 1
            # Parts: row, and the least and greatest distance from the start of a window to the anchor.
            row = np.arange(last - first)
            near, far = np.zeros_like(row), np.full_like(row, window - PREFIX)
            for halved in range(len(large) + 1):
                origin = first_word[row] + anchor[row]
                prefix = tb.span_hashes(hashes, origin - near, origin - far + window)
                grows = are_members(large[halved], prefix) if halved < len(large) else np.zeros(len(row), bool)
                ready = ~grows
                at = pa.array(first + row[ready])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix[ready].view(np.int64)), batch["piece"].take(at),
                     pa.array((anchor[row] - far)[ready].astype(np.int32)), pa.array((anchor[row] - near)[ready].astype(np.int32)),
                     pa.array(np.full(len(at), halved, np.int32)), batch["text"].take(at)],
                    ["prefix", "piece", "low", "high", "halved", "text"])
                row, near, far = row[grows], near[grows], far[grows]
                middle = (near + far) // 2
                row, near, far = np.tile(row, 2), np.concatenate([near, middle + 1]), np.concatenate([middle, far])
                some = (near <= far) & (anchor[row] >= near) & (anchor[row] - far < windows[row])
                row, near, far = row[some], near[some], far[some]


def prefix_groups(pieces: DataFrame, window: int) -> tuple[DataFrame, DataFrame | None]:
    """Groups for the suffix trees (prefix, piece, low, high, text), none above GROUP_PIECES, and single windows to count.

    ``pieces`` has prefix, piece, anchor and text. The single windows (prefix, piece, low) have all their words as prefix.
    """
    spark = pieces.sparkSession

    def large_among(parts: DataFrame) -> tuple:
        return member_filter(parts.groupBy("prefix").count().where(F.col("count") > GROUP_PIECES), "prefix")

    whole = pieces.select("prefix", "piece", F.lit(0).alias("low"), F.lit(window).alias("high"), "text")
    large = large_among(pieces)
    if not large:
        return whole, None
    # A prefix that only looks large to a filter grows too, which changes no result.
    crowded = passes(large, F.col("prefix"), spark)
    filters, halvings = [filter_bits(large)], (window - PREFIX).bit_length()
    while True:
        shared = spark.sparkContext.broadcast(filters)
        parts = pieces.where(crowded).mapInArrow(lambda b, shared=shared: _parts(b, window, shared.value),
                                                 "prefix long, piece long, low int, high int, halved int, text string")
        if len(filters) == halvings:
            break
        large = large_among(parts.where(F.col("halved") == len(filters)))
        if not large:
            break
        filters.append(filter_bits(large))
    groups = whole.where(~crowded).unionByName(parts.where(F.col("halved") < halvings).drop("halved"))
    return groups, parts.where(F.col("halved") == halvings).select("prefix", "piece", "low")


def repeated_windows(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``window`` words with another of them.

    Suffixes are ranked by their first 1, 2, 4, ... words, each rank from two of the level before.
    """
    ranks, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < window:
        step = min(depth, window - depth)
        pairs = ranks[:len(ranks) - step] * np.int64(len(words)) + ranks[step:]
        ranks, depth = np.unique(pairs, return_inverse=True)[1], depth + step
    _, node, suffixes = np.unique(ranks[starts], return_inverse=True, return_counts=True)
    return suffixes[node] > 1


def _trees(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(piece, windows): a bit for each window of the piece that is repeated. Rows come sorted by prefix."""

    def tree(table: pa.Table) -> pa.RecordBatch:
        found = []
        words, starts, owners, bits = [], [], [], []
        size = 0
        pieces, lowest, highest = (table[c].to_numpy() for c in ("piece", "low", "high"))
        at = 0
        for chunk in table["text"].chunks:
            for first, last, data, offsets in tb.blocks(chunk):
                begin, end, first_word = tb.words(data, offsets, tb.WHITE_SPACE)
                words.append(tb.word_hashes(data, begin, end))
                windows = np.diff(first_word) - window + 1
                owner = np.repeat(np.arange(last - first), windows)
                bit = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                starts.append(first_word[owner] + bit + size)
                owners.append(owner + at)
                bits.append(bit)
                size += len(begin)
                at += last - first
        words, starts, owners, bits = map(np.concatenate, (words, starts, owners, bits))
        mine = (bits >= lowest[owners]) & (bits <= highest[owners])
        starts, owners, bits = starts[mine], owners[mine], bits[mine]
        found = repeated_windows(words, starts, window)
        marks = np.zeros(len(pieces), np.int64)
        np.bitwise_or.at(marks, owners[found], np.int64(1) << bits[found])
        return pa.RecordBatch.from_arrays([pieces[marks != 0], marks[marks != 0]], ["piece", "windows"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes
        if size > 6 * TREE_WORDS:
            table = pa.Table.from_batches(held)
            prefix = table["prefix"].to_numpy()
            # The last prefix may go on in the next batch.
            end = int(np.flatnonzero(prefix != prefix[-1])[-1]) + 1 if prefix[0] != prefix[-1] else 0
            if end:
                yield tree(table.slice(0, end))
            held = table.slice(end).combine_chunks().to_batches()
            size = sum(x["text"].nbytes for x in held)
    if held and sum(map(len, held)):
        yield tree(pa.Table.from_batches(held))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """Per document with repeats: row (see ``row_key``) and spans, an array of (at, windows).

    Bit i of windows says that the ``window`` words from word at + i on occur elsewhere too,
    in the same document or another. Words are split at white space and compared as they
    are. A row given twice repeats itself; shorter and null texts have no windows.
    ``window`` is more than PREFIX and at most 62 + PREFIX.
    """
    spark = documents.sparkSession
    texts = documents.select(tb.row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    repeated = (texts.mapInArrow(lambda b: _prefixes(b, window), "prefix long")
                .groupBy("prefix").count().where("count > 1"))
    repeated = spark.sparkContext.broadcast(filter_bits(member_filter(repeated, "prefix", ANCHOR_BITS), ANCHOR_BITS))
    folder = new_run_dir(spark, "repeats")
    (texts.mapInArrow(lambda b: _pieces(b, window, repeated.value),
                      "row long, prefix long, piece long, at int, anchor int, text string")
     .write.option("compression", "zstd").parquet(folder))
    pieces = spark.read.parquet(folder)
    groups, single = prefix_groups(pieces.where("text is not null").select("prefix", "piece", "anchor", "text"), window)
    marks = (groups.repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(lambda b: _trees(b, window), "piece long, windows long"))
    if single is not None:
        single = materialize(single)
        often = materialize(single.groupBy("prefix").count().where("count > 1").select("prefix"))
        marks = marks.unionByName(single.join(often, "prefix").select("piece", F.expr("shiftleft(1L, low)").alias("windows")))
    marks = marks.groupBy("piece").agg(F.bit_or("windows").alias("windows"))
    return (pieces.select("row", "piece", "at").join(materialize(marks), "piece").groupBy("row")
            .agg(F.collect_set(F.struct("at", "windows")).alias("spans")))


def _without(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    out = []
    for text, found in zip(texts, spans, strict=True):
        words = tb.split_words(text.as_py())
        found = found.as_py() or []
        edges = np.zeros(len(words) + 1, np.int64)
        for span in found:
            starts = span["at"] + np.flatnonzero([span["windows"] >> i & 1 for i in range(64)])
            edges[starts] += 1
            edges[starts + window] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if found else words
        out.append({"text": " ".join(kept), "n_words": len(words), "n_removed": len(words) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeats(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = 35, into: str = "kept") -> DataFrame:
    """``documents`` with a struct of the words outside all repeated windows, the number of words before, and of those gone."""
    row, spans = "__row", "__spans"
    rest = F.arrow_udf(lambda texts, found: _without(texts, found, window), "struct<text: string, n_words: bigint, n_removed: bigint>")
    found = passages.select(F.col("row").alias(row), F.col("spans").alias(spans))
    joined = documents.withColumn(row, tb.row_key(id_column, text_column)).join(found, row, "left")
    return joined.withColumn(into, rest(F.col(text_column), F.col(spans))).drop(row, spans)
