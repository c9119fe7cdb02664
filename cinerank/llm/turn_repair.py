"""Repair the structure of chats with the cheapest edits.

A well-formed chat is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted or
inserted. The edits come from a dynamic programme over four states. Costs to
the end are computed backwards and stored only at checkpoints about a square
root of the rows apart; walking forwards, each block between two checkpoints is
computed again. The walk takes the edit with the least letter among those that
stay on a cheapest path.

A chat may be longer than any task should hold. The sorted turns are cut into
segments. A first pass gives, for every state at a segment's start and end, the
cheapest cost between them and how their edits compare as text. From these few
numbers the states at all cuts follow, and each segment is then repaired by
itself.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEVER = 1 << 40
# What each state lacks for a well-formed end, as inserted roles.
ENDINGS = {EMPTY: (), SYSTEM: ("user", "assistant"), USER: ("assistant",), ASSISTANT: ()}
AT_END = tuple(len(ENDINGS[s]) * COST[INSERT] for s in STATES)
SPACE = r"\x20\x09-\x0D"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


@functools.cache
def moves(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """Ways to handle a turn in a state, by their letters: (letters, cost, next state).

    One insertion before a turn is enough: two of them lead back to the same state.
    """
    found = []
    for before in ((), (INSERT,)):
        at = state
        if before:
            at = ASSISTANT if state == USER else USER
        found.append((*before, DELETE, at))
        if fault in (SOUND, TRUNCATED):
            wanted = ASSISTANT if at == USER else USER
            found.append((*before, REROLE, wanted))
            if initial == ("a" if at == USER else "u"):
                found.append((*before, KEEP, wanted))
            if initial == "s" and at == EMPTY:
                found.append((*before, KEEP, SYSTEM))
    extra = UNFINISHED if fault == TRUNCATED else 0
    return sorted(("".join(letters), sum(map(COST.get, letters)) + extra * (letters[-1] != DELETE), to)
                  for *letters, to in found)


@functools.lru_cache(1 << 16)
def costs_before(turn: tuple[str, int], after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to the end before a turn, given those after it, less the smallest, which comes second."""
    costs = [min(cost + after[to] for _, cost, to in moves(s, *turn)) for s in STATES]
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs), least


@functools.lru_cache(1 << 16)
def step(turn: tuple[str, int], state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The letters and the next state of the least tight move."""
    least = min(cost + after[to] for _, cost, to in moves(state, *turn))
    return next((letters, to) for letters, cost, to in moves(state, *turn) if cost + after[to] == least)


def cheapest_edits(turns: list[tuple[str, int]], start: int = EMPTY, end: tuple[int, ...] = AT_END) -> Iterator[tuple[str, int, int]]:
    """For each turn its letters and the states before and after it; ``turns`` are (role initial, fault)."""
    width = isqrt(len(turns)) + 1
    checkpoints, costs = {len(turns): end}, end
    for i in range(len(turns) - 1, -1, -1):
        costs, _ = costs_before(turns[i], costs)
        if i % width == 0:
            checkpoints[i] = costs
    state = start
    for first in range(0, len(turns), width):
        block = turns[first:first + width]
        after = [checkpoints[first + len(block)]]
        for turn in reversed(block[1:]):
            after.append(costs_before(turn, after[-1])[0])
        for turn, costs in zip(block, reversed(after)):
            letters, to = step(turn, state, costs)
            yield letters, state, to
            state = to


@functools.lru_cache(1 << 16)
def extended(turn: tuple[str, int], reached: tuple) -> tuple[tuple, int]:
    """Add a turn to the cheapest ways from one state to each: (cost, rank) or None for each end, and the cost taken out.

    Ranks order the edits of the ends as text. Different ends have different edits.
    """
    best: list = [None] * len(STATES)
    for at, way in enumerate(reached):
        for letters, cost, to in moves(at, *turn) if way else ():
            option = (way[0] + cost, way[1], letters)
            best[to] = min(best[to] or option, option)
    least = min(way[0] for way in best if way)
    # From any state the rest of any other's edits can be followed after two insertions and a deletion at most.
    most = least + 2 * COST[INSERT] + COST[DELETE]
    best = [way if way and way[0] <= most else None for way in best]
    order = sorted(way[1:] for way in best if way)
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in best), least


def summary(turns: Iterable[tuple[str, int]]) -> list[int]:
    """Cost and rank of the cheapest edits from each state to each, as 32 numbers."""
    ways = [tuple((0, 0) if s == t else None for t in STATES) for s in STATES]
    costs = [0] * len(STATES)
    for turn in turns:
        for s in STATES:
            ways[s], more = extended(turn, ways[s])
            costs[s] += more
    return [x for s in STATES for way in ways[s] for x in ((way[0] + costs[s], way[1]) if way else (NEVER, 0))]


def states_at_cuts(summaries: list[list[int]]) -> list[tuple[int, int]]:
    """The states at the start and end of each segment of one chat, by the same walk over whole segments."""
    after = [AT_END]
    for each in reversed(summaries):
        after.append(tuple(min(each[8 * s + 2 * t] + after[-1][t] for t in STATES) for s in STATES))
    state, found = EMPTY, []
    for each, costs in zip(summaries, reversed(after[:-1])):
        to = min(STATES, key=lambda t: (each[8 * state + 2 * t] + costs[t], each[8 * state + 2 * t + 1]))
        found.append((state, to))
        state = to
    return found


def blank(text: Column) -> Column:
    return ~text.rlike(f"[^{SPACE}]")


def numbered(turns: DataFrame, chat: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns in order, with a position ``at`` whose upper bits name the segment."""
    rows = turns.select(F.col(f"`{chat}`").alias("chat"), F.col(f"`{turn}`").alias("turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))],
                        F.monotonically_increasing_id().alias("row"))
    # Equal rows can be told apart by their number only, which lets a range of them be split.
    ordered = stored(rows.orderBy("chat", F.col("turn").asc_nulls_first(), "role", "text", "row").drop("row"))
    return ordered.withColumn("at", F.monotonically_increasing_id())


def with_faults(rows: DataFrame) -> DataFrame:
    """The first fault of each turn: chat, segment, at, initial, fault."""
    said = F.md5(F.concat_ws("\0", "role", "text"))
    slim = rows.select("chat", "at", F.substring("role", 1, 1).alias("initial"), said.alias("said"),
                       blank(F.col("text")).alias("blank"), (~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")).alias("open"))
    firsts = slim.groupBy("chat", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE).when(F.col("open"), TRUNCATED).otherwise(SOUND)
    return slim.join(firsts, "at", "left") \
        .select("chat", F.shiftright("at", 33).alias("segment"), "at", "initial", fault.alias("fault"))


ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}


def map_runs(df: DataFrame, width: int, function: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
             columns: dict[str, str]) -> DataFrame:
    """Apply ``function`` to each run of rows that are equal in the first ``width`` columns.

    It returns rows of the first column and ``columns``, names with their types. Runs are read as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(batches, None)
        if head is None:
            return
        schema = pa.schema([head.schema.field(0), *[(name, ARROW[kind]) for name, kind in columns.items()]])
        rows = (row for batch in itertools.chain([head], batches) for row in zip(*[c.to_pylist() for c in batch.columns]))
        found = (out for key, group in itertools.groupby(rows, key=lambda row: row[:width]) for out in function(key, group))
        while some := list(itertools.islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    first = df.schema[0]
    return df.mapInArrow(run, ", ".join([f"{first.name} {first.dataType.simpleString()}",
                                         *[f"{name} {kind}" for name, kind in columns.items()]]))


def cuts(faults: DataFrame) -> DataFrame:
    """The states at the start and end of every segment: chat, segment, first, last, closing.

    ``closing`` is 1 for the last segment of a chat.
    """
    def summarise(key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        return [(*key, summary(row[3:] for row in rows))]

    def walk(key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        parts = next(rows)[1]
        states = states_at_cuts([part["summary"] for part in parts])
        return [(*key, part["segment"], *ends, int(part is parts[-1])) for part, ends in zip(parts, states)]

    each = map_runs(in_segments(faults), 2, summarise, {"segment": "bigint", "summary": "array<bigint>"})
    chats = each.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("segment", "summary"))).alias("parts"))
    return map_runs(chats, 1, walk, {"segment": "bigint", "first": "int", "last": "int", "closing": "int"})


def in_segments(faults: DataFrame) -> DataFrame:
    return faults.repartition("chat", "segment").sortWithinPartitions("chat", "segment", "at")


def segment_edits(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one segment: chat, at, part, edit, new role."""
    rows = list(rows)
    first, last, closing = rows[0][5:]
    end = tuple(0 if s == last else NEVER for s in STATES)
    for row, (letters, state, to) in zip(rows, cheapest_edits([row[3:5] for row in rows], first, end)):
        if len(letters) > 1:
            yield key[0], row[2], 0, INSERT, "assistant" if state == USER else "user"
        new_role = ("assistant" if to == ASSISTANT else "user") if letters[-1] == REROLE else None
        yield key[0], row[2], 1, letters[-1], new_role
    for i, role in enumerate(ENDINGS[last] if closing else ()):
        yield key[0], rows[-1][2], 2 + i, INSERT, role


def repair_chats(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each edit of each chat, in the order of (chat, at, part).

    ``edit`` is K, R, D or I for a turn that is kept, given another role,
    deleted or inserted; all but the deleted ones make up the repaired chat.
    ``role`` and ``text`` are those after the edit. ``turn``, ``initial`` and
    ``fault`` are those of the turn as it was, and null for an inserted one.

    Turns are taken by number, nulls first, then by role and text. Null roles
    and texts count as one space. Blank turns and those whose role and text
    appeared earlier in the chat are always deleted. A null chat is a chat of
    its own. Other columns are left out; an empty table has no edits.
    """
    rows = numbered(turns, chat, turn, role, text)
    faults = stored(with_faults(rows))
    ends = cuts(faults).withColumnsRenamed({"chat": "cut_chat", "segment": "cut_segment"})
    placed = faults.join(ends, F.col("chat").eqNullSafe(F.col("cut_chat")) & (F.col("segment") == F.col("cut_segment"))) \
        .drop("cut_chat", "cut_segment")
    edits = map_runs(in_segments(placed), 2, segment_edits, {"at": "bigint", "part": "int", "edit": "string", "new_role": "string"})
    said = rows.drop("chat").join(faults.select("at", "fault"), "at")
    own = F.col("part") == 1
    return edits.join(said, "at").select(
        "chat", "at", "part", "edit", F.when(own, F.col("turn")).alias("turn"),
        F.when(own, F.substring("role", 1, 1)).alias("initial"), F.when(own, F.col("fault")).alias("fault"),
        F.coalesce("new_role", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))


def repair_report(edits: DataFrame) -> DataFrame:
    """Faults, edits and the repaired text's hash for each chat that has turns.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours with roles that do
    not alternate, ``audit`` the letters of all edits. The text is hashed as a
    stream, so a long chat needs little memory.
    """
    def report(key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        numbers, counts, audit, text = [], [0] * 4, [], hashlib.sha256()
        distinct = illegal = cost = 0
        before, joint = None, ""
        for _, _, _, edit, turn, initial, fault, role, said in rows:
            audit.append(edit)
            cost += COST[edit]
            if edit != INSERT:
                counts[fault] += 1
                cost += UNFINISHED * (fault == TRUNCATED and edit != DELETE)
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn not in numbers[-1:]:
                    distinct += 1
                    numbers = [*numbers[:1], turn]
            if edit != DELETE:
                text.update(f"{joint}{role}:{said}".encode("utf-8", "surrogatepass"))
                joint = "\n"
        gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
        return [(*key, gaps, *counts[1:], illegal, cost, "".join(audit), text.hexdigest())]

    ordered = edits.repartition("chat").sortWithinPartitions("chat", "at", "part")
    return map_runs(ordered, 1, report, dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "bigint")
                    | {"audit": "string", "repaired_sha256": "string"})
