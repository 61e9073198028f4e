"""Audits conversations and repairs them with the cheapest edits.

A training conversation reads: nothing, or an optional system turn and then user and assistant turns in pairs.
Every turn is kept, given another role or deleted, and turns without text may be inserted. The cheapest edits are
found by iterative-deepening A*: a depth-first search that tries edits in ASCII order within a bound on the cost,
remembers from where a bound was too low, and starts again with the next higher bound.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .text import by_bytes

WHITE_SPACE = " \t\n\v\f\r"

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order, which decides between equally cheap repairs
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

#: A turn's code is 4 * fault + role.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FAULT_COST = (0, DELETE_COST, DELETE_COST, TRUNCATED_COST)  # at least, whatever the roles
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: What has been written so far ends in: nothing, a system, a user or an assistant turn. The role that must follow:
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
AFTER = {SYSTEM: AFTER_SYSTEM, USER: AFTER_USER, ASSISTANT: AFTER_ASSISTANT}

BLOCK = 16  # turns searched at once, see cheapest_repair

PLAN_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _moves(code: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Each possible edit in ASCII order: its letter, its cost, turns used up and the state after it."""
    fault, role = divmod(code, 4)
    following = AFTER[NEXT_ROLE[state]]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, following
    if fault not in (BLANK, DUPLICATE):
        if role == NEXT_ROLE[state] or role == SYSTEM and state == NOTHING:
            yield KEEP, extra, 1, AFTER[role]
        yield REROLE, REROLE_COST + extra, 1, following


MOVES = {(code, state): tuple(_moves(code, state)) for code in range(16) for state in range(4)}


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of the turns `codes`; among equally cheap ones, the ASCII-least letters.

    `least[4 * i + state]` is a proven lower bound on the cost of the turns from i on. A search that fails raises it,
    so nothing is searched twice with the same budget. Blocks of turns are searched from the last one back. By then
    the bounds behind the block are exact, so first bounds are close and no search leaves the block. A long
    conversation takes time in proportion to its length, and 32 bytes a turn.
    """
    n = len(codes)
    least = array("q", bytes(32 * (n + 1)))
    least[4 * n + AFTER_SYSTEM], least[4 * n + AFTER_USER] = 2 * INSERT_COST, INSERT_COST
    def search(i: int, state: int, budget: int, end: int) -> tuple[str, int] | None:
        """First way to turn `end` from which the rest fits the budget: its edits and the state there."""
        here = 4 * i + state
        if least[here] > budget:
            return None
        if i == end:
            return "", state
        lowest = None
        for edit, cost, used, then in MOVES[codes[i], state]:
            found = search(i + used, then, budget - cost, end)
            if found:
                return edit + found[0], found[1]
            bound = cost + least[4 * (i + used) + then]
            lowest = bound if lowest is None else min(lowest, bound)
        least[here] = max(least[here], lowest)
        return None

    starts = range(0, n, BLOCK)
    for start in reversed(starts):
        end = min(start + BLOCK, n)
        certain = min(least[4 * end : 4 * end + 4])
        for i in range(end - 1, start - 1, -1):
            certain += FAULT_COST[codes[i] // 4]
            least[4 * i : 4 * i + 4] = array("q", [certain] * 4)
        for state in range(4):
            while not search(start, state, least[4 * start + state], end):
                pass  # the failure raised the bound
    edits, state = [], NOTHING
    for start in starts:
        own, state = search(start, state, least[4 * start + state], min(start + BLOCK, n))
        edits.append(own)
    cost = least[NOTHING]
    tail = {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(state, 0)
    return cost, "".join(edits) + INSERT * tail


def _numbered(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its place from 1 in the conversation and its code; one shuffle, by conversation."""
    # The id is wrapped, because a struct that holds a null equals another such one.
    turns = rows.select(
        F.struct(F.col(conversation).alias("id")).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).repartition("conversation")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    copy = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn")))
    place = F.row_number().over(Window.partitionBy("conversation").orderBy(*order, "copy"))
    return turns.withColumn("copy", copy).withColumn("place", place.cast("long")).withColumn("code", _code(F.col("role"), F.col("text"), F.col("copy")))


def _code(role: Column, text: Column, copy: Column) -> Column:
    content = F.rtrim(text, F.lit(WHITE_SPACE))
    fault = F.when(content == "", BLANK).when(copy > 1, DUPLICATE).when(F.right(content, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left(role, F.lit(1))
    return (4 * fault + F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)).cast("tinyint")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Id, codes and turn numbers (without nulls) of each conversation, which may go on over many batches."""
    owner, codes, turns = None, [], []
    for batch in batches:
        code = batch.column("code").to_numpy()
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1)
        owners = batch.column("conversation").take(pa.array(starts)).to_pylist()
        for at, to, own in zip([0, *starts], [*starts, len(code)], [None, *owners]):
            if own is not None:
                if codes:
                    yield owner, np.concatenate(codes), np.concatenate(turns)
                owner, codes, turns = own, [], []
            if to > at:
                codes.append(code[at:to])
                turns.append(batch.column("turn").slice(at, to - at).drop_null().to_numpy())
    if codes:
        yield owner, np.concatenate(codes), np.concatenate(turns)


def _plan(codes: np.ndarray, turns: np.ndarray, short_repair: Callable[[bytes], tuple[int, str]]) -> tuple:
    """The columns of PLAN_SCHEMA for one conversation; `short_repair` is cheapest_repair with a memory."""
    faults, roles = codes // 4, codes % 4
    legal = np.isin(roles[:-1] * 4 + roles[1:], (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
    gaps = int(turns[-1] - turns[0] - np.count_nonzero(np.diff(turns))) if len(turns) else 0
    own = codes.tobytes()
    cost, audit = short_repair(own) if len(own) <= 64 else cheapest_repair(own)
    return gaps, *(int(np.count_nonzero(faults == x)) for x in (BLANK, DUPLICATE, TRUNCATED)), int(np.count_nonzero(~legal)), cost, audit


def _plans(id_type: pa.DataType):
    types = [id_type, *[pa.int64()] * 6, pa.string()]
    names = ["conversation", *(x.split()[0] for x in PLAN_SCHEMA.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(1 << 14)(cheapest_repair)
        found = ((owner, *_plan(codes, turns, remembered)) for owner, codes, turns in _conversations(batches))
        while rows := [*islice(found, 1000)]:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return run


def repair_plans(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the letters and cost of its cheapest repair.

    Turns are taken by `turn` (nulls first), then role and text. A role counts by its first letter: s, u or a. Each
    turn has at most one fault: it is blank, else it repeats the role and text of an earlier turn, else it is
    truncated, as it doesn't end in `.`, `!` or `?`. Blank and repeated turns must be deleted.

    Columns: the id; gaps (turn numbers missing between the first and the last); blank, duplicate, truncated (turns);
    illegal (neighbours other than system-user, user-assistant, assistant-user); cost; audit (D delete, I insert,
    K keep, R change the role, in order).

    Defined cases: a null role or text is empty; rows whose id is null are one conversation; null turns don't count
    for gaps; equal rows repeat each other; other columns are ignored. One task reads a conversation row by row and
    holds some 40 bytes a turn, never its texts.
    """
    plans = _keyed_plans(_numbered(rows, conversation, turn, role, text))
    return plans.select(F.col("conversation.id").alias(conversation), *[c for c in plans.columns if c != "conversation"])


def _keyed_plans(turns: DataFrame) -> DataFrame:
    ordered = turns.select("conversation", "place", "turn", "code").sortWithinPartitions("conversation", "place")
    key = ordered.schema["conversation"]
    return ordered.mapInArrow(_plans(to_arrow_type(key.dataType)), f"conversation {key.dataType.simpleString()}, {PLAN_SCHEMA}")


class _Writer:
    """Applies the edits of one conversation after another to its turns."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def begin(self, owner: object, audit: str) -> None:
        self.owner, self.edits, self.state, self.step = owner, iter(audit), NOTHING, 0
        self._next_edit()

    def turn(self, role: str, text: str) -> None:
        if self.edit == KEEP:
            self._write(SYSTEM if role[0] == "s" else NEXT_ROLE[self.state], role, text)
        elif self.edit == REROLE:
            self._write_next_role(text)
        self._next_edit()

    def _next_edit(self) -> None:
        """Moves to the edit of the next turn and writes the turns to be inserted before it."""
        while (edit := next(self.edits, None)) == INSERT:
            self._write_next_role("")
        self.edit = edit

    def _write_next_role(self, text: str) -> None:
        self._write(NEXT_ROLE[self.state], ROLE_NAMES[NEXT_ROLE[self.state]], text)

    def _write(self, role: int, name: str, text: str) -> None:
        self.state, self.step = AFTER[role], self.step + 1
        self.rows.append((self.owner, self.step, name, text))


def _apply(id_type: pa.DataType):
    types = [id_type, pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer()
        for batch in by_bytes(batches, "text"):
            for owner, place, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conversation", "place", "role", "text", "audit"))):
                writer.turn(role, text) if place else writer.begin(owner, audit)
            if writer.rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*writer.rows), types)], ["conversation", "step", "role", "text"])
                writer.rows = []

    return run


def repaired_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after its repair (see repair_plans): the id, step (from 1), role and text.

    Inserted turns have an empty text. A conversation of which nothing is left has no rows. All rows of one
    conversation are in one partition, one after the other in order, so writers may stream them.
    """
    turns = _numbered(rows, conversation, turn, role, text)
    # Each conversation's edits go first, at place 0, so a task needs only the turn at hand.
    edits = _keyed_plans(turns).select("conversation", F.lit(0).cast("long").alias("place"), "audit")
    both = turns.select("conversation", "place", "role", "text").unionByName(edits, allowMissingColumns=True)
    ordered = both.repartition("conversation").sortWithinPartitions("conversation", "place")
    key = ordered.schema["conversation"].dataType
    out = ordered.mapInArrow(_apply(to_arrow_type(key)), f"conversation {key.simpleString()}, step long, role string, text string")
    return out.select(F.col("conversation.id").alias(conversation), "step", F.col("role").alias(role), F.col("text").alias(text))


def _digests(names: tuple[str, str, str], id_type: pa.DataType):
    conversation, role, text = names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, digest = None, None
        one = lambda: pa.RecordBatch.from_arrays([pa.array([owner], id_type), pa.array([digest.hexdigest()])], [conversation, "sha256"])
        for batch in batches:
            for own, step, name, said in zip(*(batch.column(c).to_pylist() for c in (conversation, "step", role, text))):
                if step == 1:
                    if digest:
                        yield one()
                    owner, digest = own, hashlib.sha256()
                digest.update(f"{'' if step == 1 else chr(10)}{name}:{said}".encode())
        if digest:
            yield one()

    return run


def transcript_digests(repaired: DataFrame, conversation: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """`sha256` of each conversation of repaired_turns, written as one `role:text` after the other with line ends between."""
    key = repaired.schema[conversation].dataType
    return repaired.mapInArrow(_digests((conversation, role, text), to_arrow_type(key)), f"`{conversation}` {key.simpleString()}, sha256 string")
