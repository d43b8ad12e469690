"""Repair of conversations whose turns are damaged or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Keeping a turn is free, giving it another role
costs 3, deleting it 4 and inserting an empty turn 3. Blank turns and copies of
earlier turns must be deleted; a turn that is cut off costs 3 if it stays.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablewise.llm.common import stored

_RETYPE, _DELETE, _INSERT, _CUT_OFF = 3, 4, 3, 3
_NEVER = 1 << 40
# What has been emitted so far: nothing, the system turn, a user turn, an assistant turn.
_FORCED = (2, 2, 3, 2)  # where an inserted or retyped turn leads, which can have one role only
_KEPT = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}  # by the turn's role s, u or a, and the state
_MUST_GO = 8  # kinds of turn below are role (s, u, a, other) plus 4 if cut off
_WHITE = " \t\n\x0b\f\r"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    nothing, system, user, assistant = costs
    user, assistant = min(user, assistant + _INSERT), min(assistant, user + _INSERT)
    return min(nothing, user + _INSERT), min(system, user + _INSERT), user, assistant


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _before(kind: int, after: Costs) -> Costs:
    """Least cost from each state before a turn, given the costs after it."""
    costs = [c + _DELETE for c in after]
    if kind != _MUST_GO:
        extra = _CUT_OFF if kind > 3 else 0
        for state in range(4):
            kept = _KEPT.get((kind & 3, state))
            costs[state] = min(costs[state], after[_FORCED[state]] + _RETYPE + extra,
                               _NEVER if kept is None else after[kept] + extra)
    return _with_inserts(costs)


def cheapest_edits(kinds: list[int], state: int = 0, end: Costs = _END, last: bool = True) -> tuple[list[str], int]:
    """The edits before and at each turn, such as ``["K", "IR"]``, and the state
    they lead to. Of equally cheap ways it is the one least in ASCII order.

    Costs are worked out backwards but kept only at every square root of the
    turns. Going forwards, the costs between two such points are worked out again.
    ``last`` adds the turns to insert at the end as one more item.
    """
    size = math.isqrt(len(kinds)) + 1
    points, costs = [end], end
    for at in range(len(kinds) - 1, -1, -1):
        costs = _before(kinds[at], costs)
        if at % size == 0:
            points.append(costs)
    points.reverse()
    out = []
    for number, begin in enumerate(range(0, len(kinds), size)):
        some = kinds[begin:begin + size]
        block = [points[number + 1]]
        for kind in reversed(some):
            block.append(_before(kind, block[-1]))
        block.reverse()
        for kind, here, after in zip(some, block, block[1:]):
            edits = ""
            extra, kept = _CUT_OFF if 3 < kind < _MUST_GO else 0, _KEPT.get((kind & 3, state)) if kind != _MUST_GO else None
            while not edits or edits[-1] == "I":
                forced = _FORCED[state]
                if after[state] + _DELETE == here[state]:
                    edits += "D"
                elif here[forced] + _INSERT == here[state]:
                    edits, state = edits + "I", forced
                    kept = _KEPT.get((kind & 3, state)) if kind != _MUST_GO else None
                elif kept is not None and after[kept] + extra == here[state]:
                    edits, state = edits + "K", kept
                else:
                    edits, state = edits + "R", forced
            out.append(edits)
    if last:
        out.append("")
        while end[state]:
            out[-1], state = out[-1] + "I", _FORCED[state]
    return out, state


def _slice_costs(turns: pd.DataFrame) -> pd.DataFrame:
    """For a slice of a long conversation, the cost from each state before it to
    each state after it."""
    columns = []
    for target in range(4):
        costs = tuple(0 if s == target else _NEVER for s in range(4))
        for kind in reversed(turns.sort_values("at")["kind"].tolist()):
            costs = tuple(min(c, _NEVER) for c in _before(kind, costs))
        columns.append(costs)
    return pd.DataFrame({"conv": turns["conv"].iloc[:1], "block": turns["block"].iloc[:1],
                         "table": [[c for costs in columns for c in costs]]})


def _slice_ends(slices: pd.DataFrame) -> pd.DataFrame:
    """The costs after each slice of a conversation."""
    slices = slices.sort_values("block", ascending=False)
    ends, costs = [], _END
    for table in slices["table"]:
        ends.append(list(costs))
        costs = tuple(min(int(table[4 * after + state]) + costs[after] for after in range(4)) for state in range(4))
    return slices.assign(end=ends, last=[i == 0 for i in range(len(slices))])[["conv", "block", "end", "last"]]


def _slice_exits(turns: pd.DataFrame) -> pd.DataFrame:
    """The state after a slice for each state before it."""
    kinds, end = turns.sort_values("at")["kind"].tolist(), tuple(map(int, turns["end"].iloc[0]))
    exits = [cheapest_edits(kinds, state, end, False)[1] for state in range(4)]
    return turns.iloc[:1][["conv", "block", "end", "last"]].assign(exits=[exits])


def _slice_starts(slices: pd.DataFrame) -> pd.DataFrame:
    slices = slices.sort_values("block")
    starts, state = [], 0
    for exits in slices["exits"]:
        starts.append(state)
        state = int(exits[state])
    return slices.assign(start=starts)[["conv", "block", "end", "last", "start"]]


def _block_edits(turns: pd.DataFrame) -> pd.DataFrame:
    """Edits of all turns of a block, one row each."""
    turns = turns.sort_values("at")
    rows = []
    for conv, some in turns.groupby("conv", sort=False, dropna=False):
        first = some.iloc[0]
        places, state = some["at"].tolist(), int(first["start"])
        edits, _ = cheapest_edits(some["kind"].tolist(), state, tuple(map(int, first["end"])), bool(first["last"]))
        roles = some["kind"].tolist()
        for number, letters in enumerate(edits):
            own = number < len(places)
            for step, edit in enumerate(letters, 0 if own else len(edits[number - 1])):
                if edit == "K":
                    state = _KEPT[roles[number] & 3, state]
                elif edit != "D":
                    state = _FORCED[state]
                role = ("user" if state == 2 else "assistant") if edit in "IR" else None
                rows.append((conv, places[min(number, len(places) - 1)], step, edit, role))
    return pd.DataFrame(rows, columns=["conv", "at", "step", "edit", "new_role"])


def _grouped(turns: DataFrame, keys: list[str], work, schema: str) -> DataFrame:
    return turns.groupBy(*keys).applyInPandas(work, schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", block_bits: int = 14) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit: ``edit`` is K
    (keep), R (retype), D (delete) or I (insert), and ``position`` and ``step``
    give the order. ``role`` and ``text`` are those after the edit, null for deleted
    turns. ``fault`` is the first of blank, duplicate and truncated that holds of the
    turn, and ``old_role`` its role before. Other columns come through, null for
    inserted turns; columns with the names given here are replaced.

    Turns are ordered by number, nulls first; ties by role, then by the first 64
    characters, then as stored. A null role or text counts as one space, and null
    ids are one conversation. Of equally cheap repairs the one whose edits are
    least in ASCII order is taken.

    All turns are sorted over the cluster and cut into blocks of ``2 ** block_bits``
    rows. A conversation that goes over several blocks, however long, is solved
    in each block for every state it may start in, and then linked by one small
    row per block; so no task holds a whole long conversation.
    """
    own = ["position", "step", "edit", "fault", "old_role"]
    others = [c for c in turns.columns if c not in (*own, conv_col, turn_col, role_col, text_col)]
    id_type = turns.schema[conv_col].dataType
    order = ["conv", "_turn", "_role", "_head", "_row"]
    sorted_ = stored(
        turns.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).alias("_turn"),
                     F.coalesce(role_col, F.lit(" ")).alias("_role"), F.coalesce(text_col, F.lit(" ")).alias("_text"),
                     F.struct(F.lit(True), *others).alias("_others"))
        .withColumns({"_head": F.substring("_text", 1, 64), "_row": F.monotonically_increasing_id()})
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()).drop("_head", "_row"), "turns")
    end = F.substring(F.rtrim("_text", F.lit(_WHITE)), -1, 1)
    role = F.position(F.substring("_role", 1, 1), F.lit("sua"))
    slim = sorted_.select(
        "conv", "at", "_role", F.sha2("_text", 256).alias("_text"), (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("cut_off"),
        F.when((F.col("_role") != "") & (role > 0), role - 1).otherwise(3).alias("kind"))
    seen = slim.groupBy("conv", "_role", "_text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("cut_off"), "truncated"))
    slim = stored(slim.join(seen, "at", "left").withColumn("fault", fault).select(
        "conv", "at", "fault", F.shiftright("at", block_bits).alias("block"),
        F.when(F.col("fault") == "truncated", F.col("kind") + 4).when(F.col("fault").isNotNull(), _MUST_GO)
        .otherwise(F.col("kind")).cast("int").alias("kind")), "turn-kinds")

    long = slim.groupBy("conv").agg(F.min("block").alias("_low"), F.max("block").alias("_high")).where("_low < _high")
    same = lambda name: F.col("conv").eqNullSafe(F.col(name))
    parts = slim.join(long.select(F.col("conv").alias("_long")), same("_long")).drop("_long")
    tables = _grouped(parts, ["conv", "block"], _slice_costs, "conv string, block bigint, table array<bigint>")
    ends = _grouped(tables, ["conv"], _slice_ends, "conv string, block bigint, end array<bigint>, last boolean")
    linked = lambda df, found: df.join(found.withColumnsRenamed({"conv": "_conv", "block": "_block"}),
                                       same("_conv") & (F.col("block") == F.col("_block")), "left").drop("_conv", "_block")
    exits = _grouped(linked(parts, ends), ["conv", "block"], _slice_exits,
                     "conv string, block bigint, end array<bigint>, last boolean, exits array<bigint>")
    starts = _grouped(exits, ["conv"], _slice_starts, "conv string, block bigint, end array<bigint>, last boolean, start int")
    edits = _grouped(
        linked(slim, starts).select(
            "conv", "at", "block", "kind", F.coalesce("start", F.lit(0)).alias("start"), F.coalesce("last", F.lit(True)).alias("last"),
            F.coalesce("end", F.array(*[F.lit(c).cast("long") for c in _END])).alias("end")),
        ["block"], _block_edits, "conv string, at bigint, step int, edit string, new_role string")

    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    given = lambda column: F.when(~inserted, column)
    return (edits.join(sorted_.drop("conv"), "at").join(slim.select("at", "fault"), "at").select(
        F.col("conv").cast(id_type).alias(conv_col), given(F.col("_turn")).alias(turn_col),
        F.when(~deleted, F.coalesce("new_role", "_role")).alias(role_col),
        F.when(inserted, "").when(~deleted, F.col("_text")).alias(text_col),
        *[given(F.col("_others")[c]).alias(c) for c in others],
        F.col("at").alias("position"), "step", "edit", given(F.col("fault")).alias("fault"), given(F.col("_role")).alias("old_role")))


_AUDIT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,"
          " repaired_sha256 string")
_COST = {"K": 0, "R": _RETYPE, "D": _DELETE, "I": _INSERT}


class _Audit:
    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.edits, self.text, self.empty = [], hashlib.sha256(), True

    def add(self, turn, role, text, edit, fault, old_role) -> None:
        self.edits.append(edit)
        self.cost += _COST[edit] + (_CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> list:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return [gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()]


def audit_repairs(edits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation of ``repair_conversations``: missing turn numbers
    between the first and the last (``gaps``), turns by fault, neighbours whose
    roles may not follow each other (``illegal``), the cost and letters of the
    edits, and a SHA-256 of the repaired ``role:text`` lines.

    A SHA-256 has to see its text in order, so the turns of one conversation
    stream through one task, which holds one batch of them at a time.
    """
    columns = [turn_col, role_col, text_col, "edit", "fault", "old_role"]
    names = ["conv"] + [f.split()[0] for f in _AUDIT.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit = None, None
        done: list[list] = []
        for batch in batches:
            for this, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or this != conv:
                    if audit:
                        done.append([conv, *audit.row()])
                    conv, audit = this, _Audit()
                audit.add(*turn)
            yield _table(done)
            done = []
        if audit:
            yield _table([[conv, *audit.row()]])

    def _table(rows: list[list]) -> pa.RecordBatch:
        types = [pa.string(), *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    order = ["conv", "position", "step"]
    return (edits.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias(turn_col), *columns[1:], *order[1:])
            .repartition("conv").sortWithinPartitions(*order).select("conv", *columns)
            .mapInArrow(work, f"conv string, {_AUDIT}")
            .withColumn("conv", F.col("conv").cast(edits.schema[conv_col].dataType)).withColumnRenamed("conv", conv_col))
