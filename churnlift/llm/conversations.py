"""Repairs the turn structure of conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns are kept, given another role, deleted or inserted, each at a
price, and a dynamic program over four states finds the cheapest edits.

Turns are sorted across the cluster, which may cut a conversation anywhere.  A
conversation that lies whole in one block of turns is repaired there and then.  The
others go through the program block by block and in parallel: each block assumes
the costs behind its end, and is redone when its successor reports other ones, but only
back to the turn where old and new costs differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType
from pyspark.sql.window import Window

from churnlift.llm.common import staged

# Largest block of turns that one task holds, in turns and in characters.
BLOCK_TURNS = 4096
BLOCK_CHARS = 1 << 24

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
WHITE = " \t\n\v\f\r"

# States: nothing yet, after a system, a user or an assistant turn.  FOLLOWING is the state
# after the turn that an inserted turn or a new role adds.
INITIALS = " sua"
ROLES = (None, "system", "user", "assistant")
FOLLOWING = (2, 2, 3, 2)
KEEPS = {(0, 1), (0, 2), (1, 2), (3, 2), (2, 3)}
# Costs of ending in each state: an open conversation needs inserted turns.
ENDING = bytes((0, 2 * INSERT, INSERT, 0))

_REPORT = ("conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")
_TURNS = "turns array<struct<turn:bigint,role:string,text:string,repeated:boolean>>"


def fault(text: str, repeated: bool) -> int:
    """0 for a sound text, 1 for one cut off in a sentence, 2 for a repeated turn, 3 for a blank text."""
    seen = text.rstrip(WHITE)
    return 3 if not seen else 2 if repeated else int(seen[-1] not in ".!?")


def turn_code(role: str, fault_: int) -> int:
    """What the dynamic program needs to know of a turn: its role's state and its fault, as one byte."""
    return 4 * max(0, INITIALS.find(role[:1] or " ")) + fault_


@lru_cache(None)
def _choices(code: int, after: bytes, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost to the end, next state) of every edit that uses up a turn."""
    role, flaw = divmod(code, 4)
    choices = [("D", DELETE + after[state], state)]
    if flaw < 2:
        if (state, role) in KEEPS:
            choices.append(("K", CUT_OFF * flaw + after[role], role))
        choices.append(("R", REROLE + CUT_OFF * flaw + after[FOLLOWING[state]], FOLLOWING[state]))
    return choices


@lru_cache(None)
def _costs(code: int, after: bytes) -> tuple[int, ...]:
    """Costs from before a turn to the end in each state, given those behind the turn."""
    costs = [min(cost for _, cost, _ in _choices(code, after, state)) for state in range(4)]
    for _ in range(2):      # two inserted turns lead from any state to any other that can follow
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def before(code: int, after: bytes) -> bytes:
    """The costs before a turn, less the smallest: vectors that differ by a constant become equal."""
    costs = _costs(code, after)
    return bytes(cost - min(costs) for cost in costs)


@lru_cache(None)
def edits(code: int, after: bytes, state: int) -> tuple[str, int]:
    """The smallest letters of a cheapest edit of one turn, and the state it leads to."""
    costs, letters = _costs(code, after), ""
    while True:
        choices = [*_choices(code, after, state), ("I", INSERT + costs[FOLLOWING[state]], FOLLOWING[state])]
        letter, _, state = min(choice for choice in choices if choice[1] == costs[state])
        letters += letter
        if letter != "I":
            return letters, state


def costs_before(codes: bytes, after: bytes) -> list[bytes]:
    """The costs before every turn, then those behind the last one."""
    vectors = [after]
    for code in reversed(codes):
        vectors.append(before(code, vectors[-1]))
    return vectors[::-1]


def first_costs(codes: bytes, after: bytes, assumed: bytes | None, found: bytes | None) -> bytes:
    """The costs before a block; found, those for the assumed costs behind it, hold once both runs meet."""
    for code in reversed(codes):
        after = before(code, after)
        if assumed is not None:
            assumed = before(code, assumed)
            if assumed == after:
                return found
    return after


def last_state(codes: bytes, after: bytes, state: int) -> int:
    """The state behind a block that starts in the given one."""
    for code, vector in zip(codes, costs_before(codes, after)[1:]):
        state = edits(code, vector, state)[1]
    return state


def repair_block(turns: list[tuple], codes: bytes, after: bytes, state: int, last: bool) -> tuple[int, str, list[str]]:
    """Cost, edit letters and repaired lines (role:text) of a block of turns."""
    cost, audit, lines = 0, [], []
    for (_, role, text, *_), code, vector in zip(turns, codes, costs_before(codes, after)[1:]):
        letters, behind = edits(code, vector, state)
        for letter in letters:
            if letter == "D":
                cost += DELETE
                continue
            state = behind if letter == "K" else FOLLOWING[state]
            cost += INSERT if letter == "I" else REROLE * (letter == "R") + CUT_OFF * (code % 4)
            lines.append(f"{role if letter == 'K' else ROLES[state]}:{'' if letter == 'I' else text}")
        audit.append(letters)
    while last and ENDING[state]:
        state = FOLLOWING[state]
        cost += INSERT
        audit.append("I")
        lines.append(f"{ROLES[state]}:")
    return cost, "".join(audit), lines


class _Report:
    """Adds up the blocks of one conversation in order; memory holds one block and the edit letters."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = [0, 0, 0, 0]
        self.illegal = self.cost = self.turns = 0
        self.first = self.turn = self.role = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.started = False

    def add(self, turns: list[tuple], codes: bytes, repaired: tuple[int, str, list[str]]) -> None:
        for (turn, role, *_), code in zip(turns, codes):
            self.faults[code % 4] += 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        cost, audit, lines = repaired
        self.cost += cost
        self.audit.append(audit)
        for line in lines:
            self.digest.update((b"\n" if self.started else b"") + line.encode("utf-8", "replace"))
            self.started = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, self.faults[3], self.faults[2], self.faults[1], self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def _blocks(turns: Iterable[tuple], most: int) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for turn in turns:
        block.append(turn)
        chars += len(turn[2])
        if len(block) >= most or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of rows; a row that ends in a block of turns fills one on its own."""
    def batch(waiting: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if isinstance(row[-1], list) or len(waiting) >= BLOCK_TURNS:
            yield batch(waiting)
            waiting = []
    if waiting:
        yield batch(waiting)


def _segments(rows: Iterable[tuple], most: int) -> Iterator[tuple]:
    """(conversation, block of turns, whether that is all of the conversation).

    The first and the last conversation of a task may go on in its neighbours.
    """
    held = None
    for number, (conversation, group) in enumerate(groupby(rows, itemgetter(0))):
        if held:
            yield held
            held = None
        for index, block in enumerate(_blocks((row[1:] for row in group), most)):
            if held:
                yield *held[:2], False
            held = conversation, block, number > 0 and index == 0
    if held:
        yield *held[:2], False


def _repair_whole(schema: pa.Schema, most: int):
    """Repairs conversations that lie whole in one block; passes on the blocks of all others."""
    def results(rows: Iterable[tuple]) -> Iterator[tuple]:
        for seq, (conversation, turns, whole) in enumerate(_segments(rows, most)):
            if not whole:
                yield conversation, *[None] * 8, seq, [(*turn, False) for turn in turns]
                continue
            seen: set = set()
            codes = bytearray()
            for _, role, text in turns:
                codes.append(turn_code(role, fault(text, (role, text) in seen)))
                seen.add((role, text))
            report = _Report(conversation)
            report.add(turns, codes, repair_block(turns, codes, ENDING, 0, True))
            yield *report.row(), seq, None

    return lambda batches: _batches(results(_rows(batches)), schema)


def _settle(blocks: DataFrame, guess: Column, edge: Column, neighbour: Callable, update: Callable,
            name: str) -> DataFrame:
    """Passes values from block to neighbouring block of each conversation until none changes.

    Adds inflow, the neighbour's outflow (edge where there is none), and outflow, what
    update makes of it.  All blocks start from a guess; each pass redoes only blocks whose
    inflow was wrong.  Values seldom travel far, since runs from different inflows meet.
    """
    none = F.lit(None)
    now = staged(blocks.withColumn("inflow", guess).withColumn("outflow", update(F.col("inflow"), none, none)), name)
    order = Window.partitionBy("conv_id").orderBy("part", "seq")
    while True:
        inflow = F.coalesce(neighbour("outflow").over(order), edge)
        told = staged(now.withColumn("told", inflow), name)
        if told.filter("told <> inflow").isEmpty():
            return now
        redone = F.when(F.col("told") == F.col("inflow"), F.col("outflow")).otherwise(
            update(F.col("told"), F.col("inflow"), F.col("outflow")))
        now = staged(told.withColumn("outflow", redone).withColumn("inflow", F.col("told")).drop("told"), name)


@arrow_udf(BinaryType())
def _codes(turns: pa.Array) -> pa.Array:
    return pa.array([bytes(turn_code(t["role"], fault(t["text"], t["repeated"])) for t in block)
                     for block in turns.to_pylist()], pa.binary())


@arrow_udf(BinaryType())
def _first_costs(codes: pa.Array, after: pa.Array, assumed: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array(map(first_costs, *(c.to_pylist() for c in (codes, after, assumed, found))), pa.binary())


@arrow_udf(IntegerType())
def _last_state(codes: pa.Array, after: pa.Array, state: pa.Array) -> pa.Array:
    return pa.array(map(last_state, *(c.to_pylist() for c in (codes, after, state))), pa.int32())


def _add_up(schema: pa.Schema):
    """One report per conversation from its repaired blocks, which arrive in order."""
    def results(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, itemgetter(0)):
            report = _Report(conversation)
            for _, _, _, turns, codes, after, state, last in group:
                turns = [tuple(turn.values()) for turn in turns]
                report.add(turns, codes, repair_block(turns, codes, after, state, last))
            yield report.row()

    return lambda batches: _batches(results(_rows(batches)), schema)


def _repair_cut(cut: DataFrame, result: str, schema: pa.Schema) -> DataFrame:
    """Reports on conversations that lie in several blocks, or may do so."""
    place = ["conv_id", "part", "seq"]
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("part", "seq", "at")
    turns = cut.select(*place, F.posexplode("turns").alias("at", "t")).select(*place, "at", "t.turn", "t.role", "t.text")
    turns = turns.withColumn("repeated", F.row_number().over(earlier) > 1)
    blocks = turns.groupBy(*place).agg(
        F.array_sort(F.collect_list(F.struct("at", "turn", "role", "text", "repeated"))).alias("t"))
    blocks = staged(blocks.select(*place, F.transform("t", lambda t: t.dropFields("at")).alias("turns"))
                    .withColumn("codes", _codes("turns")), "turn_blocks")
    ending = F.lit(ENDING)
    costs = _settle(blocks.select(*place, "codes"), ending, ending, F.lead,
                    lambda told, old, found: _first_costs("codes", told, old.cast("binary"), found.cast("binary")),
                    "block_costs")
    costs = costs.withColumnRenamed("inflow", "after").drop("outflow")
    # The costs decide which edits are cheapest, and those lead from each block's first state to its last.
    states = _settle(costs, F.lit(3), F.lit(0), F.lag, lambda told, *_: _last_state("codes", "after", told), "block_states")
    last = F.lead("seq").over(Window.partitionBy("conv_id").orderBy("part", "seq")).isNull()
    solved = states.select("part", "seq", "after", F.col("inflow").alias("state"), last.alias("last"))
    return (blocks.join(solved, ["part", "seq"]).select(*place, "turns", "codes", "after", "state", "last")
            .repartition("conv_id").sortWithinPartitions(*place).mapInArrow(_add_up(schema), result))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    turns has conv_id, turn, role and text.  Turns are ordered by number, missing numbers
    first, then by role and text; a missing role or text counts as one space.  Each turn's
    first fault counts: blank, duplicate (role and text seen earlier) or truncated (no end of
    sentence).  gaps counts missing turn numbers and illegal counts neighbours whose roles
    do not follow each other.  audit holds the first letter of every edit (Keep, Rerole,
    Delete, Insert), the smallest string among equally cheap repairs; repaired_sha256 is the
    digest of the repaired role:text lines.  Repeated rows count as repeated turns, other
    columns are ignored, and an empty table gives an empty result.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    # Equal rows may go to different tasks, so that no number of copies fills one.
    order = ["conv_id", "turn", "role", "text", "copy"]
    ordered = (rows.withColumn("copy", F.monotonically_increasing_id())
               .repartitionByRange(*order).sortWithinPartitions(*order).drop("copy"))
    result = _REPORT.format(id=rows.schema["conv_id"].dataType.simpleString())
    partly = f"{result}, seq int, {_TURNS}"
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], partly).schema)
    found = staged(ordered.mapInArrow(_repair_whole(schema, block_turns), partly).withColumn("part", F.spark_partition_id()), "repaired")
    whole = found.filter("turns is null").drop("seq", "part", "turns")
    cut = found.filter("turns is not null").select("conv_id", "part", "seq", "turns")
    return whole.union(_repair_cut(cut, result, pa.schema(list(schema)[:-2])))
