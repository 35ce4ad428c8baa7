"""Pack tokenized documents into sequences of a fixed length.

Each task tokenizes its documents and packs the pieces best fit, longest first. Nearly
full sequences are done. The others become items themselves and are packed again, in
ever fewer tasks, until one task can hold them all. Texts and token ids never leave
the task that read them: only a few numbers a piece do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import word_ids
from starmart.session import materialize

# Pieces that a task packs at a time, and underfull sequences in a task of a later round.
ITEMS = 1 << 20
# A sequence with less room than this share of its length is done.
ROOM = 1 / 256


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and place in it of each item, and how full each bin is: longest item first, into the bin it fills best."""
    bins, places, fills = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, len(fills)
            fills.append(0)
        bins[item], places[item] = into, fills[into]
        fills[into] += length
        if room > length:
            with_room[room - length].append(into)
            rooms |= 1 << room - length
    return bins, places, np.array(fills, np.int64)


class _Numbers:
    """Numbers for bins that no other task or round gives."""

    def __init__(self, number: int = 0):
        self.next = number << 56 | TaskContext.get().partitionId() << 33

    def take(self, count: int) -> int:
        self.next += count
        return self.next - count


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, capacity: int) -> Iterator[pa.Table]:
    table = word_ids(tokenizer, end)
    for batch in batches:
        done = 0
        for ids, first in table.texts(batch["text"]):
            sizes = np.diff(first)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            begin = first[row] + start
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            checks = [zlib.crc32(raw[4 * b:4 * e]) for b, e in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.table({"id": batch["id"].take(pa.array(row + done)), "piece": piece.astype(np.int32), "start": start, "length": length,
                            "ids_crc32": np.array(checks, np.int64)})
            done += len(sizes)


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, capacity: int, items: int) -> Iterator[pa.RecordBatch]:
    numbers, held = _Numbers(), []

    def packed() -> Iterator[pa.RecordBatch]:
        pieces = pa.concat_tables(held)
        bins, places, fills = best_fit(pieces["length"].to_numpy(), capacity)
        pieces = pieces.append_column("bin", pa.array(bins + numbers.take(len(fills))))
        pieces = pieces.append_column("offset", pa.array(places)).append_column("fill", pa.array(fills[bins]))
        yield from pieces.combine_chunks().to_batches(max_chunksize=1 << 16)

    for pieces in _pieces(batches, tokenizer, end, capacity):
        held.append(pieces)
        if sum(map(len, held)) >= items:
            yield from packed()
            held.clear()
    if held:
        yield from packed()


def _merged(batches: Iterator[pa.RecordBatch], number: int, capacity: int, items: int) -> Iterator[pa.RecordBatch]:
    """Pack bins as items: each one's new bin, place in it, and how full that is."""
    numbers = _Numbers(number)
    table = pa.Table.from_batches(batches, pa.schema([("bin", pa.int64()), ("fill", pa.int64())]))
    for at in range(0, len(table), 2 * items):
        part = table.slice(at, 2 * items)
        bins, places, fills = best_fit(part["fill"].to_numpy(), capacity)
        yield pa.RecordBatch.from_arrays([part["bin"].combine_chunks(), pa.array(bins + numbers.take(len(fills))), pa.array(places),
                                          pa.array(fills[bins])], ["bin", "into", "shift", "fill"])


def _merge_rounds(underfull: DataFrame, capacity: int, items: int) -> DataFrame:
    """(bin, into, shift): the sequence that each underfull bin ends up in, and its place there."""
    moved = underfull.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"))
    left, tasks, number = underfull, None, 0
    while True:
        fewer = max(1, -(-left.count() // items))
        if tasks is not None and fewer >= tasks:
            # A round leaves each task at most one bin that is half empty, so hardly any of these fit together.
            return moved
        tasks, number = fewer, number + 1
        step = materialize(left.repartition(tasks, "bin").mapInArrow(
            partial(_merged, number=number, capacity=capacity, items=items), "bin long, into long, shift long, fill long"))
        found = step.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"))
        moved = moved.join(found, "into", "left").select(
            "bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        if tasks == 1:
            return moved
        left = step.where((F.col("shift") == 0) & (F.col("fill") <= capacity * (1 - ROOM))).select(F.col("into").alias("bin"), "fill")


def pack(documents: DataFrame, tokenizer: str, end: int = 1, capacity: int = 4096, id_column: str = "doc_id",
         text_column: str = "text", items: int = ITEMS) -> DataFrame:
    """One row per piece: its document's id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer`` is the text of a tokenizer file. It must not join text across ASCII white space, and must mark the last
    token of a word by ``</w>``. A document is its token ids and then ``end``; a null text has
    ``end`` alone. Only longer ones are cut, into pieces of ``capacity`` tokens. start counts the document's ids before
    the piece, and ids_crc32 is taken over its ids as little-endian 32-bit numbers. Sequences have no gaps. Null ids are
    kept, and rows given twice are two documents.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    kind = texts.schema["id"].dataType.simpleString()
    packed = materialize(texts.mapInArrow(
        lambda batches: _packed(batches, shared.value, end, capacity, items),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, bin long, offset long, fill long"))
    underfull = packed.where((F.col("offset") == 0) & (F.col("fill") <= capacity * (1 - ROOM))).select("bin", "fill")
    moved = _merge_rounds(underfull, capacity, items)
    return packed.join(moved, "bin", "left").select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
