"""Repair of damaged conversations at the least cost.

A sound conversation is a system turn, which may be missing, followed by pairs of a user and
an assistant turn; it may also be empty.  A repair goes through the turns in order and keeps
each one, gives it another role or deletes it, and may insert empty turns.  The cheapest
repair is found by iterative-deepening A*: a depth-first search that tries the edits in
alphabetical order under a rising bound on the cost, so the first repair that it completes is
the cheapest, and of several the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: Turns that one search covers; longer conversations are searched block by block.
BLOCK = 64

#: What a repaired conversation may go on with after nothing, a system, a user and an
#: assistant turn: the initial of the next role and the state that it leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (0, inf, inf, 0)

OUTPUT_ROWS = 256
WHITE = " \t\n\x0b\x0c\r"

#: A turn as the search sees it: the initial of its role and its fault, if any.
Turn = tuple[str, str]
RESULT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired array<struct<role:string,text:string>>")


def _moves(turn: Turn, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before or at a turn, in alphabetical order: the edit, its cost, the
    state after it and how many turns it uses up."""
    role, fault = turn
    yield DELETE, DELETE_COST, state, 1
    filled = NEXT[state].get("u") or NEXT[state]["a"]
    yield INSERT, INSERT_COST, filled, 0
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if role in NEXT[state]:
            yield KEEP, extra, NEXT[state][role], 1
        yield REROLE, REROLE_COST + extra, filled, 1


def search(turns: tuple[Turn, ...], start: int, after: tuple[float, ...], last: bool) -> tuple[float, str, int]:
    """The cheapest edits of ``turns`` from state ``start``: total cost, edits and end state.

    ``after`` has the cost of all that follows by end state.  Empty turns at the end are
    inserted only in the ``last`` block: elsewhere they belong to the turn behind them.
    ``known`` is the transposition table: for states where the search failed, a cost that the
    rest takes at least.  Each new bound is the least cost that the one before ruled out.
    """
    n, known = len(turns), {}
    least = [min(after)] * (n + 1)
    for at in range(n - 1, -1, -1):
        least[at] = least[at + 1] + (DELETE_COST if turns[at][1] else 0)

    def rest(at: int, state: int) -> float:
        return known.get((at, state), least[at])

    def descend(at: int, state: int, left: float) -> tuple[str, int] | None:
        if at == n and after[state] <= left:
            return "", state
        needs = after[state] if at == n else inf
        if at < n:
            moves = _moves(turns[at], state)
        else:
            moves = [(INSERT, INSERT_COST, NEXT[state].get("u") or NEXT[state]["a"], 0)] if last else []
        for edit, cost, to, used in moves:
            if cost + rest(at + used, to) <= left:
                found = descend(at + used, to, left - cost)
                if found:
                    return edit + found[0], found[1]
            needs = min(needs, cost + rest(at + used, to))
        known[at, state] = needs
        return None

    bound = rest(0, start)
    while bound < inf:
        found = descend(0, start, bound)
        if found:
            return bound, *found
        bound = rest(0, start)
    return inf, "", start


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first in alphabetical order among equals.

    Blocks of a long conversation are searched from the end, once for each state that they
    can start in, to learn what the rest costs; then once from the start.  So the time grows
    with the length.
    """
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)] or [()]
    after = [COMPLETE]
    for i in range(len(blocks) - 1, 0, -1):
        after.append(tuple(search(blocks[i], state, after[-1], i == len(blocks) - 1)[0] for state in range(4)))
    after.reverse()
    edits, state, total = [], NOTHING, None
    for i, block in enumerate(blocks):
        cost, found, state = search(block, state, after[i], i == len(blocks) - 1)
        total = cost if total is None else total
        edits.append(found)
    return int(total), "".join(edits)


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for row in rows:
        text = row[1].rstrip(WHITE)
        out.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return out


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns that a string of edits makes."""
    out, at, state = [], 0, NOTHING
    for edit in edits:
        role, text = ("", "") if edit == INSERT else rows[at]
        at += edit != INSERT
        if edit == DELETE:
            continue
        state = NEXT[state][role[:1]] if edit == KEEP else NEXT[state].get("u") or NEXT[state]["a"]
        out.append((role if edit == KEEP else ROLES[state], text))
    return out


def repair(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """Counts of faults, cost, edits and repaired turns of one conversation."""
    found = faults(rows)
    initials = [role[:1] for role, _ in rows]
    known = {t for t in turns if t is not None}
    cost, edits = cheapest_edits(tuple(zip(initials, found)))
    return (max(known) - min(known) + 1 - len(known) if known else 0,
            *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, edits, [{"role": r, "text": t} for r, t in apply_edits(rows, edits)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text`` with its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow
    each other, ``audit`` has an initial per edit (delete, insert, keep, rerole) and
    ``repaired`` the resulting turns.  Blank and repeated turns always go; a truncated turn
    may stay at a cost.  Rows are taken by turn number, missing ones first, then by role and
    text; NULL roles and texts count as one space, and rows without ``conv_id`` form one
    conversation.  Other columns are left out.  An empty table gives an empty result.

    Spark brings the turns of a conversation together and sorts them; a task holds one
    conversation at a time.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        flat = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
        found = ((conv, *repair(*_columns(group))) for conv, group in groupby(flat, itemgetter(0)))
        while some := list(islice(found, OUTPUT_ROWS)):
            yield _batch(some, first.schema.field(0).type)

    schema = RESULT.format(id=turns.schema["conv_id"].dataType.simpleString())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(each, schema)


def _columns(group: Iterator[tuple]) -> tuple[list[int | None], list[tuple[str, str]]]:
    rows = list(group)
    return [turn for _, turn, _, _ in rows], [(role, text) for _, _, role, text in rows]


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.list_(turn)]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
