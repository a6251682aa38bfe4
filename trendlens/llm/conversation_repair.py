"""Repairs the structure of damaged conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by turns of user and
assistant in alternation. Four edits lead there: keep a turn, give it another role, delete it,
or insert an empty one. Blank turns and repeated ones must go, and a truncated turn that stays
costs a little.

What a turn costs depends on its symbol alone: the initial of its role and its fault. Between
the four states that a repaired conversation can be in (nothing yet, after the system, after the
user, after the assistant), a symbol is a small table of costs, and tables of consecutive turns
combine by adding and taking the lowest: a min-plus product. Equal consecutive symbols are
collapsed into runs, and a run is crossed with the powers of its table for 1, 2, 4, ... turns,
which are kept for all conversations. Going back from the end, this gives the cost of the rest
at every run; going forward, each run is then unrolled into edits.

Spark gathers and sorts the turns of a conversation. Each Python worker first reads the symbols of
a conversation and then, in a second pass over the same rows, its texts, so it holds runs and edits
but never a conversation's texts. One conversation is read by one task, as its digest is a
hash of the repaired text from first to last.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendlens.session import ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States of a repaired conversation: nothing yet, or the initial of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
# Where an added or renamed turn leads, and where a kept turn leads by its initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Empty turns to add at the end: none, user and assistant, assistant, none.
MISSING = (0, 2, 1, 0)
NEW_ROLE = {USER: "user", ASSISTANT: "assistant"}

SOUND, CUT, BLANK, REPEATED = range(4)
RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _ways(symbol: tuple[str, int], state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and next state, by the edit's initial."""
    initial, fault = symbol
    ways = [("D", DELETE, state)]
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        if state in KEPT.get(initial, {}):
            ways.append(("K", KEEP + extra, KEPT[initial][state]))
        ways.append(("R", REROLE + extra, NEXT[state]))
    return ways


@lru_cache(maxsize=None)
def _power(symbol: tuple[str, int], exponent: int) -> tuple[tuple[int, ...], ...]:
    """Lowest costs from state to state over ``2**exponent`` turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    table = []
    for start in range(4):
        row, state, added = [NEVER] * 4, start, 0
        for _ in range(4):  # up to three turns may be added before this one
            for _, cost, to in _ways(symbol, state):
                row[to] = min(row[to], added + cost)
            state, added = NEXT[state], added + INSERT
        table.append(tuple(row))
    return tuple(table)


def _before(symbol: tuple[str, int], count: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest in each state ahead of a run, from that behind it."""
    exponent = 0
    while count:
        if count & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, exponent))
        count, exponent = count >> 1, exponent + 1
    return after


@lru_cache(maxsize=10_000)
def _unroll(symbol: tuple[str, int], count: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits over a run, the first of them in ASCII order, and the state they lead to."""
    if count > 1:
        half = count // 2
        first, state = _unroll(symbol, count - half, state, _level(_before(symbol, half, after)))
        second, state = _unroll(symbol, half, state, after)
        return first + second, state
    edits = ""
    ahead = _before(symbol, 1, after)
    while True:
        ways = [(cost + after[to], edit, to) for edit, cost, to in _ways(symbol, state)]
        _, edit, to = min([*ways, (INSERT + ahead[NEXT[state]], "I", NEXT[state])])
        edits, state = edits + edit, to
        if edit != "I":
            return edits, state


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same choices with the lowest cost at zero, so that long runs repeat each other."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: tuple[tuple[tuple[str, int], int], ...]) -> tuple[int, str, str]:
    """Cost and edits for the runs of a conversation, and the edits of turns that needn't go.

    Edits are K(eep), R(erole), D(elete) and I(nsert). Of equally cheap ones the first in ASCII order is taken.
    """
    after = tuple(INSERT * n for n in MISSING)
    behind = []
    for symbol, count in reversed(runs):
        behind.append(after)
        after = _before(symbol, count, after)
    state, edits, open_edits = START, [], []
    for (symbol, count), rest in zip(runs, reversed(behind)):
        part, state = _unroll(symbol, count, state, _level(rest))
        edits.append(part)
        open_edits.append(part if symbol[1] in (SOUND, CUT) else part.replace("D", ""))
    end = "I" * MISSING[state]
    return after[START], "".join(edits) + end, "".join(open_edits) + end


_cheapest_edits_of_few = lru_cache(maxsize=50_000)(cheapest_edits)


class _Conversation:
    """Collects the symbols of a conversation, then hashes its repaired text."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.runs: list = []
        self.turns = self.low = self.high = None
        self.distinct = self.illegal = 0
        self.faults = [0, 0, 0, 0]
        self.initial = None
        self.edits = None

    def add_symbol(self, turn, initial: str, fault: int) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.distinct += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.faults[fault] += 1
        symbol = (initial if initial in KEPT else "", fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def decide(self) -> None:
        find = _cheapest_edits_of_few if len(self.runs) < 50 else cheapest_edits
        self.cost, self.audit, edits = find(tuple((s, n) for s, n in self.runs))
        self.edits = iter(edits)
        self.state, self.hash, self.first = START, hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
        self.first = False

    def add_text(self, role: str, text: str) -> None:
        if self.edits is None:
            self.decide()
        for edit in self.edits:
            if edit == "D":
                return
            if edit == "K":
                self.state = KEPT[role[0]][self.state]
                return self._write(role, text)
            self.state = NEXT[self.state]
            self._write(NEW_ROLE[self.state], text if edit == "R" else "")
            if edit == "R":
                return

    def result(self) -> tuple:
        if self.edits is None:
            self.decide()
        for _ in self.edits:  # turns added at the end
            self.state = NEXT[self.state]
            self._write(NEW_ROLE[self.state], "")
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        counts = (gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT], self.illegal)
        return (self.conv_id, *counts, self.cost, self.audit, self.hash.hexdigest())


def _repair(schema: T.StructType):
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema.fields])

    def table(done: list[_Conversation]) -> pa.RecordBatch:
        columns = zip(*(c.result() for c in done)) if done else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches):
        now = None
        for batch in batches:
            done = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))
            for conv_id, step, turn, initial, fault, role, text in rows:
                if now is None or conv_id != now.conv_id:
                    done += [now] if now else []
                    now = _Conversation(conv_id)
                if step == 1:
                    now.add_symbol(turn, initial, fault)
                elif step == 2:
                    now.add_text(role, text)
            yield table(done)
        if now:
            yield table([now])

    return run


def _fault(number: Column) -> Column:
    """The first fault of a turn: blank, not the first of its kind, or without an end mark."""
    said = F.expr("trim(TRAILING ' \\t\\n\\u000B\\f\\r' FROM text)")
    ended = F.substring(said, -1, 1).isin(".", "!", "?")
    return F.when(said == "", BLANK).when(number > 1, REPEATED).when(~ended, CUT).otherwise(SOUND)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Counts the faults of each conversation and repairs its structure at the lowest cost.

    ``turns`` needs ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns
    are ignored. ``conversations`` may hold further ``conv_id`` values, which get a row as well.

    Returns one row per conversation: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the edits' initials in
    order) and ``repaired_sha256`` (of the repaired ``role:text`` lines).

    Turns are taken by number, null first; those that share a number by role and text. Null roles
    and texts count as one blank. A null ``conv_id`` is a conversation of its own. Without turns,
    counts are zero and the audit is empty. An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    if conversations is not None:
        names = conversations.select(F.col("conv_id").cast(turns.schema["conv_id"].dataType)).distinct()
        rows = rows.unionByName(names, allowMissingColumns=True)
    # Everything below happens where the turns of a conversation meet.
    rows = rows.repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = rows.withColumn("place", place)
    said = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = rows.withColumn("fault", _fault(F.row_number().over(said)))
    shared = ["turn", F.substring("role", 1, 1).alias("initial"), "fault"]
    no_text = F.lit(None).cast("string")
    names_only = F.struct(F.lit(0).alias("step"), *shared, "role", "text")
    symbol = F.struct(F.lit(1).alias("step"), *shared, no_text.alias("role"), no_text.alias("text"))
    whole = F.struct(F.lit(2).alias("step"), *shared, "role", "text")
    steps = (
        F.when(F.col("role").isNull(), F.array(names_only))
        .when(F.col("fault").isin(SOUND, CUT), F.array(symbol, whole))
        .otherwise(F.array(symbol))
    )
    rows = rows.select("conv_id", "place", F.explode(steps).alias("row")).select("conv_id", "row.*", "place")
    rows = rows.sortWithinPartitions("conv_id", "step", "place").drop("place")
    conv_id = T.StructField("conv_id", turns.schema["conv_id"].dataType)
    schema = T.StructType([conv_id, *T.StructType.fromDDL(RESULT).fields])
    return rows.mapInArrow(_repair(schema), schema)
