"""Drop lines that many documents repeat.

Every line becomes (key hash, document, position). These rows are dealt out by
ranges of all three and sorted, so that even the most frequent line spreads over
many tasks, and each task streams over its lines in order. A line that goes on
in the next task is settled from the tasks' edges: two small rows each. The
result is a compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.textbytes import row_key
from starmart.session import materialize

WHITE = b" \t\n\v\f\r"


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, rows, positions = [], [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
            for position, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                # bytes.lower() changes A-Z only.
                if line := line.strip(WHITE).lower():
                    keys.append(xxhash.xxh3_64_intdigest(line))
                    rows.append(row)
                    positions.append(position)
        yield pa.RecordBatch.from_arrays(
            [np.array(keys, np.uint64).view(np.int64), np.array(rows, np.int64), np.array(positions, np.int32)],
            ["key", "row", "position"])


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in ("key", "row", "position")]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a task, each with its documents and the first and last of them."""
    runs: list[list[int]] = []
    for batch in batches:
        key, row, _ = _columns(batch)
        if not len(key):
            continue
        new_key = np.flatnonzero(np.diff(key, prepend=key[0] ^ 1))
        new_row = (np.diff(row, prepend=row[0] ^ 1) != 0) | (np.diff(key, prepend=key[0]) != 0)
        found = zip(key[new_key], np.add.reduceat(new_row.astype(np.int64), new_key), row[new_key],
                    row[np.append(new_key[1:], len(key)) - 1], strict=True)
        for k, documents, first, last in [x for i, x in enumerate(found) if i in (0, len(new_key) - 1)]:
            if runs and runs[-1][0] == k:
                runs[-1][1] += documents - (runs[-1][3] == first)
                runs[-1][3] = last
            else:
                runs = [*runs[:1], [k, documents, first, last]]
    task = TaskContext.get().partitionId()
    columns = list(zip(*[(task, *map(int, x)) for x in runs], strict=True)) or [[]] * 5
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                     ["task", "key", "documents", "first", "last"])


def _crossing(edges: list) -> dict[int, int]:
    """Documents of each key that stands at the edge of a task, over all tasks."""
    total: dict[int, int] = {}
    before = None
    for edge in sorted(edges):
        same = before is not None and before.key == edge.key and before.last == edge.first
        total[edge.key] = total.get(edge.key, 0) + edge.documents - same
        before = edge
    return total


def _repeated(batches: Iterator[pa.RecordBatch], least: int, keep_first: bool, crossing: dict[int, int],
              first_tasks: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Stream over sorted lines; yield those to drop. Held back: rows of one key with fewer than ``least`` documents."""
    edge_keys = np.array(sorted(crossing), np.int64)
    edge_drops = np.array([crossing[k] >= least for k in edge_keys.tolist()], bool)
    task = TaskContext.get().partitionId()
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    going = None  # the key that the last rows belonged to, once it is known to be repeated

    def settled(key, row, position, more: bool):
        """Rows to drop, and the rows to hold back as their key may go on."""
        nonlocal going
        starts = np.flatnonzero(np.diff(key, prepend=key[0] ^ 1))
        new_row = (np.diff(row, prepend=row[0] ^ 1) != 0) | (np.diff(key, prepend=key[0]) != 0)
        drop = np.add.reduceat(new_row.astype(np.int64), starts) >= least
        if len(edge_keys):
            at = np.minimum(np.searchsorted(edge_keys, key[starts]), len(edge_keys) - 1)
            drop = np.where(edge_keys[at] == key[starts], edge_drops[at], drop)
        goes_on = going is not None and key[0] == going
        if goes_on:
            drop[0] = True
        known = drop[-1] or int(key[-1]) in crossing
        end = len(key) if known or not more else starts[-1]
        dropped = np.repeat(drop, np.diff(np.append(starts, len(key))))
        if keep_first:
            heads = starts[1:] if goes_on else starts
            heads = [h for h in heads.tolist() if first_tasks.get(int(key[h]), task) == task]
            dropped[heads] = False
        going = int(key[-1]) if drop[-1] else None
        dropped = np.flatnonzero(dropped[:end])
        return (pa.RecordBatch.from_arrays([row[dropped], position[dropped]], ["row", "position"]),
                [key[end:], row[end:], position[end:]])

    for batch in batches:
        columns = [np.concatenate(x) for x in zip(held, _columns(batch), strict=True)]
        if len(columns[0]):
            out, held = settled(*columns, more=True)
            yield out
    if len(held[0]):
        yield settled(*held, more=False)[0]


def _bitmap(positions: pa.Array) -> pa.Array:
    out = []
    for dropped in positions:
        dropped = np.asarray(dropped.values)
        keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 10,
                 keep_first: bool = False) -> DataFrame:
    """Per document with lines to drop: row (see :func:`row_key`) and keep, a compressed bitmap of its lines.

    Lines are compared without white space at both ends and with A-Z lower-cased.
    Those found in at least ``min_documents`` documents are dropped everywhere, or
    but for their first occurrence with ``keep_first``. Lines of white space only
    stay. In the bitmap, bit i is 0 if line i goes; lines past its end stay.
    A row given twice counts as one document; null texts have no lines to drop.
    """
    texts = documents.select(row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    lines = texts.mapInArrow(_line_keys, "key long, row long, position int")
    order = ["key", "row", "position"]
    lines = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = lines.mapInArrow(_edges, "task long, key long, documents long, first long, last long").collect()
    crossing = _crossing(edges)
    first_tasks: dict[int, int] = {}
    for edge in sorted(edges):
        first_tasks.setdefault(edge.key, edge.task)
    edge_facts = documents.sparkSession.sparkContext.broadcast((crossing, first_tasks))
    dropped = lines.mapInArrow(lambda batches: _repeated(batches, min_documents, keep_first, *edge_facts.value),
                               "row long, position int")
    bitmap = F.arrow_udf(_bitmap, "binary")
    return dropped.groupBy("row").agg(F.collect_set("position").alias("positions")).select(
        "row", bitmap("positions").alias("keep"))


def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        text, bitmap = text.as_py() or "", bitmap.as_py()
        if bitmap is None:
            out.append({"text": text, "n_lines": text.count("\n") + 1, "n_dropped": 0})
            continue
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
        gone = set(np.flatnonzero(keep == 0).tolist())
        out.append({"text": "\n".join(x for i, x in enumerate(lines) if i not in gone), "n_lines": len(lines),
                    "n_dropped": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_lines(documents: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               into: str = "kept") -> DataFrame:
    """``documents`` with a struct of the text that ``bitmaps`` leave, its number of lines before, and of those dropped."""
    row, keep = "__row", "__keep"
    marks = bitmaps.select(F.col("row").alias(row), F.col("keep").alias(keep))
    joined = documents.withColumn(row, row_key(id_column, text_column)).join(marks, row, "left")
    rest = F.arrow_udf(_kept_lines, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    return joined.withColumn(into, rest(F.col(text_column), F.col(keep))).drop(row, keep)
