"""Conversation structure repair: the cheapest edits that make speakers take turns.

A repaired conversation is empty, or one user turn and one assistant turn after
the other, with at most one system turn before them. Four states tell where in
this pattern a conversation stands: nothing yet, after a system turn, after a
user turn, after an assistant turn.

The edits are found by divide and conquer: costs from the start and costs to
the end, one number per state, meet in the middle of the rows; the state where
their sum is least splits the problem in two. So only a few numbers are kept at
a time, however long the conversation is. Of equally cheap edits those whose
letters sort first are taken: beside its cost every state keeps its place in the
order of the letters that lead to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of the edits, and their costs.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that can be added or given a new role in each state, and what completes the pattern at the end.
EXPECTED = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
CLOSING = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}
PATTERN_PAIRS = {"su", "ua", "au"}
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
BLANKS = " \t\n\x0b\x0c\r"
NEVER = float("inf")


def _steps(initial: str, fault: int) -> dict[tuple[int, int], tuple[int, str]]:
    """From one state to another over one row: the least cost and its first letters. Turns are added before the row."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for state in range(4):
        at, added = state, ""
        while len(added) < 3:
            ways = [(at, DELETE)]
            if fault in (FINE, TRUNCATED):
                ways += [(NEXT.get((at, initial)), KEEP), (NEXT[at, EXPECTED[at]], REROLE)]
            for to, letter in ways:
                extra = TRUNCATED_COST if fault == TRUNCATED and letter != DELETE else 0
                step = (sum(COSTS[x] for x in added + letter) + extra, added + letter)
                if to is not None and step < found.get((state, to), (NEVER, "")):
                    found[state, to] = step
            at, added = NEXT[at, EXPECTED[at]], added + INSERT
    return found


# Steps for every kind of row: the first letter of its role (other letters count as x) and its fault.
STEPS = {(initial, fault): _steps(initial, fault) for initial in "suax" for fault in range(4)}


def faults(rows: Sequence[tuple[str, str]]) -> list[int]:
    """The first fault of each (role, text): blank, seen before, or without a stop at its end."""
    seen, found = set(), []
    for row in rows:
        text = row[1].rstrip(BLANKS)
        found.append(BLANK if not text else DUPLICATE if row in seen else FINE if text[-1] in ".!?" else TRUNCATED)
        seen.add(row)
    return found


def _costs_from(state: int, kinds: Sequence[tuple[str, int]]) -> tuple[list[float], list[int]]:
    """Least cost to reach each state, and the order of the states by the letters that lead there."""
    cost, place = [NEVER] * 4, [0] * 4
    cost[state] = 0
    for kind in kinds:
        best = {}
        for (a, b), (price, letters) in STEPS[kind].items():
            way = (cost[a] + price, place[a], letters)
            if way[0] < NEVER and (b not in best or way < best[b]):
                best[b] = way
        order = sorted(best, key=lambda b: best[b][1:])
        cost = [best[b][0] if b in best else NEVER for b in range(4)]
        place = [order.index(b) if b in best else 0 for b in range(4)]
    return cost, place


def _costs_to(state: int, kinds: Sequence[tuple[str, int]]) -> list[float]:
    """Least cost from each state to the given one."""
    cost = [NEVER] * 4
    cost[state] = 0
    for kind in reversed(kinds):
        before = [NEVER] * 4
        for (a, b), (price, _) in STEPS[kind].items():
            before[a] = min(before[a], price + cost[b])
        cost = before
    return cost


def cheapest_edits(kinds: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of rows given as keys of ``STEPS``."""
    cost, place = _costs_from(NOTHING, kinds)
    total, _, end = min((cost[s] + len(CLOSING[s]) * COSTS[INSERT], place[s], s) for s in range(4))
    letters, open_parts = [], [(0, len(kinds), NOTHING, end)]
    while open_parts:
        low, high, start, stop = open_parts.pop()
        if high - low == 1:
            letters.append(STEPS[kinds[low]][start, stop][1])
        elif high > low:
            middle = (low + high) // 2
            there, place = _costs_from(start, kinds[low:middle])
            back = _costs_to(stop, kinds[middle:high])
            crossing = min((there[s] + back[s], place[s], s) for s in range(4))[2]
            open_parts += [(middle, high, crossing, stop), (low, middle, start, crossing)]
    return int(total), "".join(letters) + CLOSING[end]


def edited(rows: Sequence[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The rows after the edits. Added turns are empty."""
    left, out, state = iter(rows), [], NOTHING
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[EXPECTED[state]]
        out.append((role, text))
        state = NEXT[state, role[0]]
    return out


def examine(turns: Sequence[int | None], rows: Sequence[tuple[str, str]]) -> tuple:
    """Gaps between turns, rows by fault, illegal pairs of speakers, cost and letters of the edits, and the repaired rows."""
    given, found = {t for t in turns if t is not None}, faults(rows)
    initials = [role[:1] for role, _ in rows]
    kinds = [(i if i and i in "sua" else "x", fault) for i, fault in zip(initials, found, strict=True)]
    cost, letters = cheapest_edits(kinds)
    return (max(given) - min(given) + 1 - len(given) if given else 0, *(found.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
            sum(a + b not in PATTERN_PAIRS for a, b in zip(initials, initials[1:])), cost, letters,
            [{"role": role, "text": text} for role, text in edited(rows, letters)])


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: gaps, blank, duplicate, truncated, illegal, cost, audit and repaired (array of role and text).

    Rows are taken by turn, nulls first; rows with equal turns by role and text.
    A null role or text counts as one space. A conversation is gathered in one
    task, as a document is, because its repaired form is one value.
    """
    value = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    gathered = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", value("role"), value("text")))).alias("rows")).select(
        "conv_id", F.col("rows.turn").cast("array<long>").alias("turns"), "rows.role", "rows.text")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = [*[pa.int64()] * 6, pa.string(), turn]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [examine(turns, list(zip(roles, texts, strict=True)))
                     for turns, roles, texts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)]
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], ["conv_id", *names])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return gathered.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[:6])
                               + ", audit string, repaired array<struct<role:string,text:string>>")
