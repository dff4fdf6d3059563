"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or turns of user and assistant in pairs, after at most
one system turn.  Each row is kept (K, free), given the other speaker's role (R,
3) or deleted (D, 4); an empty user or assistant turn may be inserted anywhere
(I, 3).  Blank rows and rows seen before must go.  A cut-off row that stays costs 3
more.  Of equally cheap edits the ones whose letters sort first are taken.

What has been kept so far matters only through its last turn: nothing, system,
user or assistant.  So a stretch of rows is a table of costs between four states.
Hirschberg's method finds the edits in linear space: costs from the front
and from the back meet in the middle, the cheapest crossing whose letters sort first
is taken, and both halves are solved alike.  Ranks stand for the letters of the paths that lead to
the states, so no path is ever stored.

Long conversations are cut into blocks of turn numbers.  Each block gives
its table; the method runs over the tables first, then within every block, so no
task holds more than one block's texts.  Only rows that share a turn number stay together.

A NULL role or text is empty; rows without a ``conv_id`` are left out.  Rows are ordered by turn (NULL first), role and text;
columns other than these four play no part.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

BLOCK_TURNS = 256
WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEEP, RECAST, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 40

#: What inserted turns lead to, from each state: state -> cost and letters.
INSERTS = {NOTHING: {NOTHING: (0, ""), USER: (INSERT, "I"), ASSISTANT: (2 * INSERT, "II")},
           SYSTEM: {SYSTEM: (0, ""), USER: (INSERT, "I"), ASSISTANT: (2 * INSERT, "II")},
           USER: {USER: (0, ""), ASSISTANT: (INSERT, "I")},
           ASSISTANT: {ASSISTANT: (0, ""), USER: (INSERT, "I")}}
#: The cost to end soundly from each state.
ENDINGS = tuple(min(cost for to, (cost, _) in INSERTS[state].items() if to in (NOTHING, ASSISTANT)) for state in STATES)


def _next(state: int, speaker: str) -> int | None:
    """The state after one more turn of ``speaker``, or None where it may not follow."""
    if speaker == "s":
        return SYSTEM if state == NOTHING else None
    if speaker == "u":
        return None if state == USER else USER
    return ASSISTANT if speaker == "a" and state == USER else None


def row_table(kind: str) -> tuple:
    """The edits of one row between all states: [from][to] -> (cost, letters) or None.

    ``kind`` is the initial of the row's role and 'd' (must go), 't' (cut off) or '-'.
    """
    role, fault = kind[0], kind[1]
    table = []
    for start in STATES:
        best: list = [None] * 4
        for state, (before, letters) in INSERTS[start].items():
            moves = [(state, DELETE, "D")]
            if fault != "d":
                more = CUT_OFF if fault == "t" else 0
                moves += [(_next(state, role), KEEP + more, "K")]
                moves += [(_next(state, other), RECAST + more, "R") for other in "ua"]
            for end, cost, letter in moves:
                found = (before + cost, letters + letter)
                if end is not None and (best[end] is None or found < best[end]):
                    best[end] = found
        table.append(tuple(best))
    return tuple(table)


#: The table of every kind of row.
TABLES = {role + fault: row_table(role + fault) for role in "sua-" for fault in "dt-"}


def forward(steps: list, start: int) -> list:
    """(cost, rank) of the best way from ``start`` to each state; ranks order the ways by their letters."""
    at: list = [None] * 4
    at[start] = (0, 0)
    for step in steps:
        ways = [min(((here[0] + step[a][b][0], here[1], step[a][b][1]) for a, here in enumerate(at) if here and step[a][b]), default=None)
                for b in STATES]
        order = sorted(way[1:] for way in ways if way)
        at = [way and (way[0], order.index(way[1:])) for way in ways]
    return at


def backward(steps: list, ends: tuple) -> list:
    """The least cost from each state through ``steps``, with the costs ``ends`` of ending in each state."""
    for step in reversed(steps):
        ends = [min((way[0] + end for way, end in zip(ways, ends) if way), default=NEVER) for ways in step]
    return list(ends)


def crossings(steps: list, start: int, ends: tuple) -> list[int]:
    """The state after each step on the cheapest way whose letters sort first."""
    if not steps:
        return []
    if len(steps) == 1:
        return [min((way[0] + end, way[1], b) for b, (way, end) in enumerate(zip(steps[0][start], ends)) if way)[2]]
    half = len(steps) // 2
    front, back = forward(steps[:half], start), backward(steps[half:], ends)
    middle = min((here[0] + rest, here[1], state) for state, (here, rest) in enumerate(zip(front, back)) if here)[2]
    fixed = tuple(0 if state == middle else NEVER for state in STATES)
    return crossings(steps[:half], start, fixed) + crossings(steps[half:], middle, ends)


def edits(kinds: tuple[str, ...], start: int, end: int) -> tuple[str, ...]:
    """The letters of every row; the last row's are followed by what a sound end needs where ``end`` is negative."""
    steps = [TABLES[kind] for kind in kinds]
    ends = ENDINGS if end < 0 else tuple(0 if state == end else NEVER for state in STATES)
    states = [start, *crossings(steps, start, ends)]
    letters = [step[a][b][1] for step, a, b in zip(steps, states, states[1:])]
    if end < 0:
        letters[-1] += "I" * (ENDINGS[states[-1]] // INSERT)
    return tuple(letters)


@F.pandas_udf(ArrayType(LongType()))
def _outline(kinds: pd.Series) -> pd.Series:
    """A block's table as 32 numbers: cost and rank from each state to each state, -1 where there is no way."""
    def outline(block) -> list[int]:
        steps = [TABLES[kind] for kind in block]
        return [n for start in STATES for way in forward(steps, start) for n in (way or (-1, -1))]
    return kinds.map(outline)


@F.pandas_udf(ArrayType(IntegerType()))
def _block_states(outlines: pd.Series) -> pd.Series:
    """The state after each of a conversation's blocks."""
    def states(blocks) -> list[int]:
        steps = [[[None if row[8 * a + 2 * b] < 0 else (int(row[8 * a + 2 * b]), int(row[8 * a + 2 * b + 1])) for b in STATES]
                  for a in STATES] for row in blocks]
        return crossings(steps, NOTHING, ENDINGS)
    return outlines.map(states)


@F.pandas_udf(ArrayType(StringType()))
def _edits(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    solve = lru_cache(None)(edits)                   # most conversations look like another one
    return pd.Series([list(solve(tuple(k), int(a), int(b))) for k, a, b in zip(kinds, start, end)])


def _judge(rows: DataFrame) -> DataFrame:
    """Rows with their ``fault`` and ``kind``."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")) > 1
    fault = (F.when(bare == "", "blank").when(seen, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    state = F.when(fault == "truncated", "t").when(fault.isNotNull(), "d").otherwise("-")
    return rows.withColumn("fault", fault).withColumn("kind", F.concat(initial, state))


def repair(rows: DataFrame) -> DataFrame:
    """Edits of all conversations (``conv_id``, ``turn``, ``role``, ``text``), one row per block of turns.

    Columns: ``conv_id``, ``block``, ``rows`` (turn, role, text, fault and kind of each row in
    order) and ``edits``: per row the letters of its edit, with those of the turns inserted before it;
    the last row of a conversation also carries the turns inserted after it.
    """
    rows = rows.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # NULL turns come first, in a block of their own.
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62)))
    blocks = (_judge(rows).groupBy("conv_id", block.alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault", "kind"))).alias("rows")))
    kinds = F.col("rows.kind")
    # Only conversations of several blocks need their tables.
    spans = blocks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("conv_id")
    outlines = blocks.join(spans, "conv_id", "left_semi").select("conv_id", "block", _outline(kinds).alias("outline"))
    chains = (outlines.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "outline"))).alias("chain"))
              .select("conv_id", "chain.block", _block_states("chain.outline").alias("after")))
    ends = chains.select("conv_id", "block", "after", F.posexplode("block").alias("i", "at")).select(
        "conv_id", F.col("at").alias("block"), F.when(F.col("i") > 0, F.get("after", F.col("i") - 1)).otherwise(NOTHING).alias("start"),
        F.when(F.col("i") < F.size("after") - 1, F.get("after", "i")).otherwise(-1).alias("end"))
    solved = blocks.join(ends, ["conv_id", "block"], "left")
    return solved.select("conv_id", "block", "rows",
                         _edits(kinds, F.coalesce("start", F.lit(NOTHING)), F.coalesce("end", F.lit(-1))).alias("edits"))


def repaired_turns(roles: list[str], texts: list[str], letters: list[str], last: str = "") -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave, after a turn of role ``last``."""
    def following() -> str:
        return "assistant" if last[:1] == "u" else "user"

    for role, text, word in zip(roles, texts, letters):
        for letter in word:
            if letter == "D":
                continue
            last = role if letter == "K" else following()
            yield last, "" if letter == "I" else text


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """One conversation's figures, gathered block by block."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.first, self.last = conv_id, 0, None, None
        self.faults, self.illegal, self.cost, self.audit = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.before, self.spoke, self.hash = None, "", hashlib.sha256()

    def add(self, rows: list[dict], letters: list[str]) -> None:
        turns = [r["turn"] for r in rows if r["turn"] is not None]
        if turns:
            self.turns, self.last = self.turns + len(set(turns)), turns[-1]
            self.first = turns[0] if self.first is None else self.first
        for r, word in zip(rows, letters):
            if r["fault"]:
                self.faults[r["fault"]] += 1
            initial = r["role"][:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            kept = "K" in word or "R" in word
            self.cost += INSERT * word.count("I") + RECAST * word.count("R") + DELETE * word.count("D") + CUT_OFF * (kept and r["fault"] == "truncated")
        for role, text in repaired_turns([r["role"] for r in rows], [r["text"] for r in rows], letters, self.spoke):
            self.hash.update(f"{chr(10) if self.spoke else ''}{role}:{text}".encode("utf-8", "replace"))
            self.spoke = role
        self.audit += letters

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in FAULTS), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks come in the order of their conversation; one is held at a time."""
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64())
                        for n in (f.split()[0] for f in SUMMARY.split(", "))])
    now: _Summary | None = None
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            conv_id = batch.column(0)[i].as_py()
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Summary(conv_id)
            now.add(batch.column(1)[i].as_py(), batch.column(2)[i].as_py())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(now.row(), schema.types)], schema=schema)


def summarise(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edit letters (``audit``) and the SHA-256 of the repaired turns of every conversation.

    The hash reads each conversation's turns in order, so its blocks pass through
    one task, one after the other.
    """
    ordered = repaired.select("conv_id", "rows", "edits", "block").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.select("conv_id", "rows", "edits").mapInArrow(_summaries, SUMMARY)


def repair_summary(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`summarise` for every ``conv_id`` of ``conversations``; one without rows is sound and empty."""
    found = conversations.select("conv_id").distinct().filter("conv_id is not null").join(summarise(repair(rows)), "conv_id", "left")
    nothing = {name: 0 for name in ("gaps", *FAULTS, "illegal", "cost")} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna(nothing)
