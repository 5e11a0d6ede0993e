"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Every turn is kept, reroled or deleted, and
empty user or assistant turns may be inserted anywhere. Blank and repeated
turns must be deleted; a truncated turn that stays costs extra.

The edits are found by depth-first branch-and-bound. A node is a number of
turns read and the state of the repaired conversation so far. The search keeps
an explicit stack, the best complete repair as incumbent, a lower bound on what
the turns still to come must cost, and for each node the best way that led to
it, which rules out every worse one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters that count as blank, and those that end a complete turn.
BLANK, ENDS = " \t\n\v\f\r", ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns searched at once; the ways into every state are carried from block to block. Longer blocks search more worse ways anew.
BLOCK = 16
#: More than it can cost to go on from one state as if from another: by two inserted turns, and a system turn deleted.
SWITCH = 2 * INSERT + DELETE

#: What may follow each state of the repaired conversation, by the role's initial.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

STEPS = "conv_id long, edit string, cost int, fault string, turn long, old_role string, role string, text string"
REPORTS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    end = text.rstrip(BLANK)[-1:]
    return "blank" if not end else "duplicate" if repeated else None if end in ENDS else "truncated"


def edits(state: str, initial: str, problem: str | None) -> Iterator[tuple[int, str, str]]:
    """(cost, letter, next state) of every way to treat a turn that comes after `state`."""
    yield DELETE, "D", state
    if problem not in ("blank", "duplicate"):
        extra = TRUNCATED if problem else 0
        if initial in NEXT[state]:
            yield extra, "K", initial
        yield from ((REROLE + extra, "R", new) for new in NEXT[state] if new in ROLES)


def search(turns: list[tuple[str, str | None]], ways: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, letters) to reach each state after `turns`, ties to the smallest letters.

    `turns` are (role initial, fault); `ways` holds the cheapest way to each
    state before them. At the end of a conversation only the best way to a
    complete repair is returned.
    """
    bound = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        bound[i] = bound[i + 1] + {None: 0, "truncated": TRUNCATED}.get(turns[i][1], DELETE)
    best: dict[tuple[int, str], tuple[int, str]] = {}
    found: tuple[int, str] | None = None
    slack = 0 if last else SWITCH
    stack = [(0, state, *way) for state, way in sorted(ways.items(), key=lambda w: w[1], reverse=True)]
    while stack:
        i, state, cost, letters = stack.pop()
        if found:
            least = cost + bound[i]
            if least > found[0] + slack or last and least == found[0] and letters > found[1][: len(letters)]:
                continue
        if (i, state) in best and best[i, state] <= (cost, letters):
            continue
        best[i, state] = cost, letters
        if i == len(turns) and (not last or state in COMPLETE):
            found = min(found or (cost, letters), (cost, letters))
        steps = [(INSERT, "I", new, i) for new in NEXT[state] if new in ROLES]
        if i < len(turns):
            steps += [(*edit, i + 1) for edit in edits(state, *turns[i])]
        stack += [(j, new, cost + c, letters + letter) for c, letter, new, j in sorted(steps, reverse=True)]
    if last:
        return {"": found}
    return {state: way for (i, state), way in best.items() if i == len(turns) and way[0] <= found[0] + slack}


def repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns (edit, cost, fault, turn, old role, role, text) of one conversation, given as (turn, role, text, repeated).

    Turns are held only until every way that can still win agrees on their
    edits, so long conversations take little memory.
    """
    ways, held, state = {"": (0, "")}, [], ""
    block = list(islice(turns, BLOCK))
    while True:
        after = list(islice(turns, BLOCK))
        block = [(turn, role, text, fault(text, repeated)) for turn, role, text, repeated in block]
        held += block
        ways = search([(role[:1] or " ", problem) for _, role, _, problem in block], ways, not after)
        settled = commonprefix([letters for _, letters in ways.values()])
        used = 0
        for letter in settled:
            if letter == "I":
                state = next(new for new in NEXT[state] if new in ROLES)
                yield letter, INSERT, None, None, None, ROLES[state], ""
                continue
            turn, role, text, problem = held[used]
            used += 1
            cost = {"K": 0, "R": REROLE, "D": DELETE}[letter] + (TRUNCATED if problem == "truncated" and letter != "D" else 0)
            new = role
            if letter != "D":
                state = role[:1] if letter == "K" else next(s for s in NEXT[state] if s in ROLES)
                new = role if letter == "K" else ROLES[state]
            yield letter, cost, problem, turn, role, new, text
        if not after:
            return
        held = held[used:]
        ways = {s: (cost, letters[len(settled) :]) for s, (cost, letters) in ways.items()}
        block = after


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*[c.to_pylist() for c in b.columns]) for b in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _schema(names_and_types: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in names_and_types.split(", "))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every step of the cheapest repair, in order within each conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are read by number, nulls first, equal numbers by role and text. A null
    role or text counts as one space; turns without conv_id form one
    conversation. `edit` is K (keep), R (rerole), D (delete) or I (insert);
    `role` and `text` are those after the edit, `old_role` and `turn` those
    before it, null for inserted turns. A role counts by its first letter; one
    that is none of s, u and a can only be reroled or deleted.

    A conversation is read as a sorted stream by one task, which holds a few
    blocks of its turns at a time. Repeated turns are marked by Spark's sort.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = ((conv, *step) for conv, group in groupby(_rows(batches), key=lambda r: r[0]) for step in repair(r[1:] for r in group))
        yield from _batches(steps, _schema(STEPS))

    return rows.mapInArrow(run, STEPS)


def report(conv_id: int | None, steps: Iterator[tuple]) -> tuple:
    """One conversation's counts of gaps and faults, its cost, its edits and the hash of its repaired text."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = turn_before = role_before = None
    total = illegal = distinct = 0
    audit, digest, joint = [], hashlib.sha256(), ""
    for edit, cost, problem, turn, old_role, role, text in steps:
        total += cost
        audit.append(edit)
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
            joint = "\n"
        if edit == "I":
            continue
        if problem:
            counts[problem] += 1
        if role_before is not None and role_before[:1] + old_role[:1] not in ("su", "ua", "au"):
            illegal += 1
        role_before = old_role
        if turn is not None and turn != turn_before:
            first = turn if first is None else first
            turn_before, distinct = turn, distinct + 1
    gaps = turn_before - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns`: gaps in its turn numbers, faults, illegal role changes, cost and edits.

    `repaired_sha256` is the hash of the repaired `role:text` lines. A table
    without turns gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (report(conv, (r[1:] for r in group)) for conv, group in groupby(_rows(batches), key=lambda r: r[0]))
        yield from _batches(found, _schema(REPORTS))

    return repair_conversations(turns).mapInArrow(run, REPORTS)
