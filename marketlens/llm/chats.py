"""Repairing the roles of conversations, and rendering them for training.

A chat template allows an optional system message, then user and assistant in
turn. Real conversations break that order. The cheapest repair merges turns,
relabels them or inserts empty messages; dynamic programming over the roles
that may follow each other finds it.

A conversation may be longer than a task can hold. It is then cut into
segments: for each, the cheapest cost between every pair of states is found
first, which settles the states at the cuts, and the segments are repaired
between those states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.workspace import materialize

_ROLES = ("system", "user", "assistant")
#: States are the role of the last message, before the first one the empty text.
_STATES = ("", *_ROLES)
_NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
_FAR = float("inf")


@dataclass(frozen=True)
class RepairCosts:
    merge: float = 1.0
    relabel: float = 2.0
    insert: float = 3.0


def _moves(role: str | None, costs: RepairCosts) -> list[tuple[float, int, int, str]]:
    """Every way to take in a turn: cost, state before, state after, role of an inserted message."""
    found = []
    for before, state in enumerate(_STATES):
        for after, new in enumerate(_STATES[1:], 1):
            relabel = costs.relabel * (new != role)
            if new in _NEXT[state]:
                found.append((relabel, before, after, ""))
            if new == state:
                found.append((relabel + costs.merge, before, after, ""))
            found += [(relabel + costs.insert, before, after, x) for x in _NEXT[state] if new in _NEXT[x]]
    return found


class _Repair:
    def __init__(self, costs: RepairCosts):
        self.moves = {role: _moves(role, costs) for role in (*_ROLES, None)}

    def forward(self, roles: list, start: int) -> tuple[list[float], list[list]]:
        """Least cost to end in each state, and the best last move into each state after every turn."""
        cost, steps = [0.0 if s == start else _FAR for s in range(len(_STATES))], []
        for role in roles:
            now, best = [_FAR] * len(_STATES), [None] * len(_STATES)
            for move in self.moves.get(role, self.moves[None]):
                total = cost[move[1]] + move[0]
                if total < now[move[2]]:
                    now[move[2]], best[move[2]] = total, move
            cost = now
            steps.append(best)
        return cost, steps

    def path(self, roles: list, start: int, end: int | None) -> list[tuple[float, int, int, str]]:
        cost, steps = self.forward(roles, start)
        state = cost.index(min(cost)) if end is None else end
        moves = []
        for best in reversed(steps):
            moves.append(best[state])
            state = best[state][1]
        return moves[::-1]


def _settle(segments: list[tuple[int, list[list[float]]]]) -> dict[int, tuple[int, int]]:
    """The states at the start and end of each segment on the cheapest way through all of them."""
    cost, came = [0.0, _FAR, _FAR, _FAR], []
    for _, table in segments:
        options = [[cost[a] + table[a][b] for a in range(len(_STATES))] for b in range(len(_STATES))]
        cost = [min(o) for o in options]
        came.append([o.index(min(o)) for o in options])
    state, found = cost.index(min(cost)), {}
    for (segment, _), back in zip(reversed(segments), reversed(came)):
        found[segment] = (back[state], state)
        state = back[state]
    return found


def _groups(batch: pa.RecordBatch, keys: tuple[str, ...]) -> Iterator[tuple[tuple, int, int]]:
    """Key, start and end of every run of rows with equal keys."""
    rows, start = list(zip(*(batch.column(k).to_pylist() for k in keys))), 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i] != rows[start]:
            yield rows[start], start, i
            start = i


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The same sorted rows in batches that end where a group does."""
    held, last = [], None
    for batch in batches:
        groups = list(_groups(batch, keys))
        if not groups:
            continue
        key, start, _ = groups[-1]
        if held and groups[0][0] != last:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(start))
        last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def format_chats(turns: DataFrame, costs: RepairCosts = RepairCosts(), segments: int | None = None) -> DataFrame:
    """The repaired conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row a turn.

    Returns ``conv_id``, ``turn``, ``position`` (the order of a conversation's
    rows), ``role``, ``new_role``, ``inserted`` (role of an empty message put
    before, or empty), ``merged``, ``cost`` and ``rendered``. A conversation's ``rendered`` texts, joined in
    order, are its training text: ``<|role|>`` opens a message, ``<|end|>``
    stands between two. These marks are broken up where a text holds them.

    Turns are ordered by ``turn`` (nulls first), then role and text, so ties and repeated rows have a fixed
    order. Unknown and null roles are always relabelled; a null text counts as empty. Turns without a
    ``conv_id`` form one conversation. ``segments`` is the number of ranges
    that the turns are cut into, by default that of shuffle partitions.
    """
    spark = turns.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text_hash", "text"]
    plain = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    ranged = plain.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(n, *order[:4]).sortWithinPartitions(*order)
    ordered = materialize(ranged.select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("segment"), F.monotonically_increasing_id().alias("position")))

    # Only conversations that reach over a cut need its states settled: at most two for each segment.
    cut = ordered.groupBy("conv_id").agg(F.min("segment").alias("first"), F.max("segment").alias("last")).where("first < last")
    repair = _Repair(costs)

    def tables(rows: pd.DataFrame) -> pd.DataFrame:
        roles = rows.sort_values("position")["role"].tolist()
        costs_between = [x for start in range(len(_STATES)) for x in repair.forward(roles, start)[0]]
        return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "segment": rows["segment"].iloc[:1], "costs": [costs_between]})

    id_type = turns.schema["conv_id"].dataType.simpleString()
    over = ordered.join(cut.select(F.col("conv_id").alias("c")), F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
    found = over.select("conv_id", "segment", "role", "position").groupBy("conv_id", "segment").applyInPandas(tables, f"conv_id {id_type}, segment int, costs array<double>")
    by_chat: dict = {}
    for r in found.orderBy("segment").collect():
        by_chat.setdefault(r.conv_id, []).append((r.segment, [r.costs[i : i + len(_STATES)] for i in range(0, len(r.costs), len(_STATES))]))
    states = {(chat, segment): ends for chat, parts in by_chat.items() for segment, ends in _settle(parts).items()}
    shared = spark.sparkContext.broadcast(states)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ("conv_id", "segment")):
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            moves, pieces, merged = [], [], []
            for chat, start, end in _groups(batch, ("conv_id", "segment")):
                moves += repair.path(roles[start:end], *shared.value.get(chat, (0, None)))
            for (_, before, after, inserted), text in zip(moves, texts):
                merged.append(before == after and not inserted)
                opened = [] if merged[-1] else [f"<|{_STATES[after]}|>\n"]
                added = [f"<|{inserted}|>\n"] if inserted else []
                between = "<|end|>\n" if before else ""
                head = between + "<|end|>\n".join(added + opened) if opened else "\n"
                pieces.append(head + text.replace("<|", "< |"))
            columns = {c: batch.column(c) for c in ("conv_id", "turn", "position", "role")} | {
                "new_role": pa.array([_STATES[m[2]] for m in moves], pa.string()),
                "inserted": pa.array([m[3] for m in moves], pa.string()),
                "merged": pa.array(merged, pa.bool_()),
                "cost": pa.array([m[0] for m in moves], pa.float64()),
                "rendered": pa.array(pieces, pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    turn_type = turns.schema["turn"].dataType.simpleString()
    result = f"conv_id {id_type}, turn {turn_type}, position bigint, role string, new_role string, inserted string, merged boolean, cost double, rendered string"
    chats = ordered.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "position")
    return chats.mapInArrow(render, result)
