"""Repair the roles of chat turns at the lowest cost, and render them.

A legal conversation has at most one system turn, at its start; then user and
assistant take turns, and the assistant has the last word. A turn may keep its role,
take another one, or join the turn before it; empty turns may be put in between. Each
choice has a cost, and dynamic programming finds the cheapest repair.

The costs of a stretch of turns, from any state before it to any state after it, form
a small matrix, and stretches combine. So turns are dealt out by ranges and sorted,
and a conversation of any length may span many tasks: their edges are settled from
one matrix per task, then each task repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
# Costs: another role for a known one, a role for an unknown one, joining the turn before, an empty turn.
RELABEL, NAME, MERGE, INSERT = 3.0, 1.0, 1.0, 2.0
NEVER = 1e15

# Empty turns needed to go from one state to a turn of some role, where that is possible.
BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,), (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (ASSISTANT, USER): (), (USER, USER): (ASSISTANT,), (ASSISTANT, ASSISTANT): (USER,),
}


def _steps(role: int) -> np.ndarray:
    """Cost from each state before a turn to each after it. role: the turn's own, or 0 if it is unknown."""
    cost = np.full((4, 4), NEVER)
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if role == after else RELABEL if role else NAME
            if (before, after) in BETWEEN:
                cost[before, after] = label + INSERT * len(BETWEEN[before, after])
            if before == after:
                cost[before, after] = min(cost[before, after], label + MERGE)
    return cost


STEPS = [_steps(role) for role in range(4)]
# After the last turn, an empty answer may be missing.
END = np.array([0, 2 * INSERT, INSERT, 0.0])


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest way through two stretches, for each state before and after them."""
    return (first[:, :, None] + second[None, :, :]).min(1)


def repair(roles: list[int], before: int, after: int | None) -> list[int]:
    """The cheapest role for each turn, from a state before them to one after them (None: the conversation ends)."""
    left = END if after is None else np.where(np.arange(4) == after, 0, NEVER)
    costs = []
    for role in reversed(roles):
        costs.append(left)
        left = (STEPS[role] + left).min(1)
    out = []
    for role, left in zip(roles, reversed(costs), strict=True):
        before = int(np.argmin(STEPS[role][before] + left))
        out.append(before)
    return out


def _codes(batch) -> np.ndarray:
    known = {role: i + 1 for i, role in enumerate(ROLES)}
    return np.array([known.get((r or "").strip().lower(), 0) for r in batch["role"].to_pylist()], np.int8)


def _stretches(ids: list) -> list[tuple[int, int]]:
    cuts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
    return list(zip(cuts, [*cuts[1:], len(ids)], strict=True))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last conversation of a task, each with the costs of its turns there."""
    runs: list[tuple[str, np.ndarray]] = []
    for batch in batches:
        ids, codes = batch["conv"].to_pylist(), _codes(batch)
        spans = _stretches(ids)
        for start, end in spans[:1] + spans[1:][-1:]:
            costs = STEPS[codes[start]]
            for code in codes[start + 1:end]:
                costs = combined(costs, STEPS[code])
            if runs and runs[-1][0] == ids[start]:
                runs[-1] = ids[start], combined(runs[-1][1], costs)
            else:
                runs = [*runs[:1], (ids[start], costs)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()] * len(runs), pa.int32()), pa.array([r[0] for r in runs], pa.string()),
         pa.array([r[1].ravel().tolist() for r in runs], pa.list_(pa.float64()))], ["task", "conv", "costs"])


def _settled(edges: list) -> dict[tuple[int, str], tuple[int, int | None]]:
    """State before and after each task's part of a conversation that spans tasks; None after the last."""
    parts: dict[str, list] = {}
    for edge in sorted(edges, key=lambda e: e.task):
        parts.setdefault(edge.conv, []).append((edge.task, np.array(edge.costs).reshape(4, 4)))
    out = {}
    for conv, stretches in parts.items():
        left = [END]
        for _, costs in reversed(stretches[1:]):
            left.append((costs + left[-1]).min(1))
        state = START
        for i, (task, costs) in enumerate(stretches):
            after = int(np.argmin(costs[state] + left[-1 - i]))
            out[task, conv] = state, after if i + 1 < len(stretches) else None
            state = after
    return out


def _rendered(batches: Iterator[pa.RecordBatch], edges: dict) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()

    def turn(role: int) -> str:
        return f"<|{ROLES[role - 1]}|>\n"

    def conversations(table: pa.Table) -> pa.RecordBatch:
        ids, codes, texts = table["conv"].to_pylist(), _codes(table), table["text"].to_pylist()
        roles, actions, inserted, rendered = [], [], [], []
        for start, end in _stretches(ids):
            before, after = edges.get((task, ids[start]), (START, None))
            for i, role in enumerate(repair(codes[start:end].tolist(), before, after), start):
                merged = before == role and MERGE < INSERT
                between = () if merged else BETWEEN[before, role]
                roles.append(ROLES[role - 1])
                actions.append("merge" if merged else "keep" if role == codes[i] else "relabel")
                piece = "\n" if merged else "".join(f"{turn(r)}<|end|>\n" for r in between) + turn(role)
                # A turn is closed by what follows it, as more text may join it.
                piece = piece if merged or before == START else f"<|end|>\n{piece}"
                piece += texts[i] or ""
                last = i == end - 1 and after is None
                if last:
                    rest = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(role, ())
                    piece += "<|end|>\n" + "".join(f"{turn(r)}<|end|>\n" for r in rest)
                    between = (*between, *rest)
                inserted.append(len(between))
                rendered.append(piece)
                before = role
        return pa.RecordBatch.from_arrays(
            [table["id"].combine_chunks(), table["turn"].combine_chunks(), pa.array(roles, pa.string()),
             pa.array(actions, pa.string()), pa.array(inserted, pa.int32()), pa.array(rendered, pa.string())],
            ["conv_id", "turn", "role", "action", "inserted", "rendered"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        # The last conversation may go on in the next batch.
        start = _stretches(table["conv"].to_pylist())[-1][0] if len(table) else 0
        if start:
            yield conversations(table.slice(0, start))
            held = table.slice(start).to_batches()
    if held and sum(map(len, held)):
        yield conversations(pa.Table.from_batches(held))


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """One row per turn: conv_id, turn, role, action, inserted, rendered.

    role is the repaired one. action is keep, relabel, or merge (the text joins the
    turn before). inserted counts the empty turns put in front, and after the last turn.
    The rendered pieces of a conversation, in order of turn, make its whole text.
    Turns are in order of number, null first, then role and text. Roles are compared
    without case and outer space; null and others count as unknown. Null texts are
    empty, a null conv_id is a conversation of its own, and rows given twice are two turns.
    """
    order = ["conv", "turn", "role", "text"]
    rows = turns.select(F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit("")).alias("conv"),
                        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                        F.col(text_column).alias("text"))
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = rows.select("conv", "role").mapInArrow(_edges, "task int, conv string, costs array<double>").collect()
    settled = turns.sparkSession.sparkContext.broadcast(_settled(edges))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "turn")}
    return rows.mapInArrow(lambda batches: _rendered(batches, settled.value),
                           f"conv_id {kinds['id']}, turn {kinds['turn']}, role string, action string, inserted int, rendered string")
