"""The prefix trie of conversations: which turns they start with in common, and what sharing those would save.

Each conversation is a path of turn digests. Paths are dealt out by ranges, so that a
task gets neighbours, and a very common start or conversation spreads over many tasks.
A task builds a z-fast trie: only branching points and ends are nodes, kept under the
digest of one prefix on the edge above them, that at its two-fattest depth. A binary search over such
depths then finds where a conversation leaves the trie in few steps, however long it is.

At the end edges are expanded to one row per prefix. What several tasks found out about the same prefix adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

# Turns that a task's trie holds before it is expanded and a new one begun.
HELD_TURNS = 1 << 19
NODE = ("key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends string, first_end long")


class Path:
    """A conversation: the digest of each prefix, and the words up to each depth."""

    def __init__(self, turns: list[bytes], words: list[int]):
        self.turns, self.keys, self.words = turns, [b""], [0]
        digest = hashlib.md5(usedforsecurity=False)
        for turn, n in zip(turns, words, strict=True):
            digest.update(turn)
            self.keys.append(digest.digest())
            self.words.append(self.words[-1] + n)

    def shared(self, other: Path, low: int, high: int) -> int:
        """Depth to which both agree, given that it is between ``low`` and ``high``."""
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.keys[middle] == other.keys[middle] else (low, middle - 1)
        return low


class Node:
    """A branching point or an end, at the lower end of its edge."""

    def __init__(self, path: Path, depth: int, parent: Node | None):
        self.path, self.depth, self.parent = path, depth, parent
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []
        # How many conversations left the trie here when they came in.
        self.left = 0


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Begins with a conversation that earlier tries have to the depth ``known``."""

    def __init__(self, first: Path, conv_id: int, known: int):
        self.root = Node(Path([], []), 0, None)
        self.handles: dict[bytes, Node] = {}
        self.first, self.known, self.turns = first, known, 0
        self._end(first, self.root, conv_id)
        self.node_at(first, self.root, known).left += 1

    def _keep(self, node: Node) -> None:
        self.handles[node.path.keys[two_fattest(node.parent.depth, node.depth)]] = node

    def exit(self, path: Path) -> tuple[Node, int]:
        """The last node whose whole prefix the path has, and the depth to which the path follows the trie."""
        node, low, high = self.root, 0, len(path.turns)
        while low < high:
            fat = two_fattest(low, high)
            found = self.handles.get(path.keys[fat])
            if found and found.depth <= len(path.turns) and found.path.keys[found.depth] == path.keys[found.depth]:
                node, low = found, found.depth
            else:
                high = fat - 1
        if node.depth < len(path.turns) and (below := node.children.get(path.turns[node.depth])):
            return node, path.shared(below.path, node.depth + 1, min(below.depth, len(path.turns)))
        return node, node.depth

    def node_at(self, path: Path, above: Node, depth: int) -> Node:
        """The node at a depth to which the path follows the trie; the edge below ``above`` is split if need be."""
        if depth == above.depth:
            return above
        below = above.children[path.turns[above.depth]]
        if below.depth == depth:
            return below
        del self.handles[below.path.keys[two_fattest(above.depth, below.depth)]]
        node = Node(below.path, depth, above)
        above.children[path.turns[above.depth]], below.parent = node, node
        node.children[below.path.turns[depth]] = below
        self._keep(node)
        self._keep(below)
        return node

    def _end(self, path: Path, node: Node, conv_id: int) -> None:
        if node.depth < len(path.turns):
            above, node = node, Node(path, len(path.turns), node)
            above.children[path.turns[above.depth]] = node
            self._keep(node)
        node.ends.append(conv_id)
        self.turns += 1 + len(path.turns)

    def insert(self, path: Path, conv_id: int) -> None:
        node = self.node_at(path, *self.exit(path))
        node.left += 1
        self._end(path, node, conv_id)

    def rows(self, last: Path, goes_on: bool) -> Iterator[tuple]:
        """One row per prefix (see NODE). ``goes_on``: a later trie has all of the last conversation, too."""
        order, stack = [], [self.root]
        while stack:
            order.append(stack.pop())
            stack += order[-1].children.values()
        sums: dict[int, tuple] = {}
        for node in reversed(order):
            parts = [sums.pop(id(child)) for child in node.children.values()]
            keys, words = node.path.keys, node.path.words
            least = min([*node.ends[:1], *(p[0] for p in parts)])
            members = len(node.ends) + sum(p[1] for p in parts)
            later = goes_on and keys[node.depth] == last.keys[-1]
            leaves = sum(p[2] for p in parts) if parts else int(not later)
            # A conversation shares all turns above the point where it left the trie.
            left = node.left + sum(p[3] for p in parts)
            spared = node.left * words[node.depth] + sum(p[4] for p in parts)
            sums[id(node)] = least, members, leaves, left, spared
            for depth in range(node.depth, node.parent.depth if node.parent else -1, -1):
                ends = node.ends if depth == node.depth else []
                # An earlier trie has counted the next turn of its own conversations.
                counted = depth < self.known and keys[depth] == self.first.keys[depth]
                yield (keys[depth], keys[depth - 1] if depth else None, depth, least, members,
                       (len(parts) if depth == node.depth else 1) - counted, leaves, spared - left * words[depth - 1] if depth else spared,
                       ",".join(map(str, ends)) if ends else None, ends[0] if ends else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [column.split()[0] for column in NODE.split(", ")])


def _prefixes(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, bool]], held_turns: int) -> Iterator[pa.RecordBatch]:
    """Insert conversations batch by batch, and expand the trie at the end of the task or once it is large."""
    known, goes_on = borders.get(TaskContext.get().partitionId(), (0, False))
    trie, last = None, None

    def expanded(more: bool) -> Iterator[pa.RecordBatch]:
        rows = trie.rows(last, more)
        while part := list(islice(rows, 1 << 14)):
            yield _batch(part)

    for batch in batches:
        for conv_id, turns, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "words")), strict=True):
            path = Path(turns, words)
            if trie and trie.turns > held_turns:
                shared = path.shared(last, 0, min(len(path.turns), len(last.turns)))
                yield from expanded(shared == len(last.turns))
                trie, known = None, shared
            if trie:
                trie.insert(path, conv_id)
            else:
                trie = ZFastTrie(path, conv_id, known)
            last = path
    if trie:
        yield from expanded(goes_on)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a task."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = first or batch["turns"].slice(0, 1)
            last = batch["turns"].slice(len(batch) - 1)
    if first:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last], ["task", "first", "last"])


def _borders(paths: DataFrame) -> dict[int, tuple[int, bool]]:
    """Per task: depth to which the task before has its first path, and whether the task after has all of its last one."""
    def shared(a: str, b: str) -> str:
        differ = f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)"
        return f"coalesce(if({differ} = 0, size({a}), int({differ}) - 1), 0)"

    # One row per task.
    tasks = Window.orderBy("task")
    ends = paths.select("turns").mapInArrow(_ends, "task int, first array<binary>, last array<binary>").select(
        "task", "first", "last", F.lag("last").over(tasks).alias("before"), F.lead("first").over(tasks).alias("after"))
    found = ends.selectExpr("task", f"{shared('first', 'before')} AS known", f"after IS NOT NULL AND {shared('last', 'after')} = size(last) AS goes_on")
    return {r.task: (r.known, r.goes_on) for r in found.collect()}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, joined by commas. Rows come sorted; only one digest is under way at a time."""
    key, digest = None, None
    for batch in batches:
        keys, out = [], []
        for k, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if k == key:
                digest.update(b",")
            else:
                if digest:
                    keys.append(key)
                    out.append(digest.hexdigest())
                key, digest = k, hashlib.sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(out, pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text", held_turns: int = HELD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    conv_id: the smallest id of the conversations that start so, n_convs of them. depth: its turns. parent_conv_id: conv_id
    of the sequence without its last turn. n_children: sequences one turn longer. n_leaves: those below, itself included,
    that none goes on from. saved_tokens: words that are spared below, last turn included, if equal
    sequences are kept once. ends_sha256: of the ids, joined by commas in order, of conversations that end here.

    Turns are in order of number, null first; of equal numbers, in an order that depends on role and text. Null roles and
    texts are empty; turns without a conversation id are left out. ``conversations`` may name more
    ids, which have no turns. A conversation's digests (not its texts) are one row.
    """
    role, text = F.coalesce(F.col(role_column), F.lit("")), F.coalesce(F.col(text_column), F.lit(""))
    one = F.struct(F.col(turn_column).alias("turn"), F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("digest"),
                   F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id"), one.alias("turn"))
    if conversations is not None:
        ids = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id"), F.lit(None).alias("turn"))
        rows = rows.unionByName(ids)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turn")).select(
        "conv_id", F.col("turn.digest").alias("turns"), F.col("turn.words").alias("words"))
    paths = materialize(paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"))
    borders = turns.sparkSession.sparkContext.broadcast(_borders(paths))
    nodes = materialize(paths.mapInArrow(lambda batches: _prefixes(batches, borders.value, held_turns), NODE))
    ends = nodes.where("ends IS NOT NULL").select("key", "first_end", "ends")
    ends = ends.repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(_digests, "key binary, ends_sha256 string")
    merged = materialize(nodes.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    parents = merged.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(parents, "parent", "left").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
