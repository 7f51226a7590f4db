"""Repair of conversations whose turns are lost, repeated, cut off or out of
order.

A repaired conversation is empty or alternates user and assistant turns, after
one system turn at most, and ends with an assistant turn. The cheapest repair
is found by Knuth's generalisation of Dijkstra's algorithm: an item stands for
"the turns from here on can be repaired from this state", a deduction adds one
edit in front of a finished item, and an agenda pops items in order of their
weight, until the item for the whole conversation is finished.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for each turn that stays though it is cut off

# What may follow: the state after a turn by its role's initial. A conversation
# may end in the states of ``ENDS``.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"

REPAIRED = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
            "turns:array<struct<role:string,text:string>>>")


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): a text without characters other than
    white space, an earlier turn's role and text, or no closing [.!?]."""
    seen, out = set(), []
    for turn in turns:
        last = turn[1].rstrip(WHITE_SPACE)[-1:]
        out.append(BLANK if not last else DUPLICATE if turn in seen else None if last in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


def cheapest_edits(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equal ones, the edits that come
    first in the alphabet.

    A weight is (cost, turns covered, first edit). It never falls along a
    deduction, and the deductions of one item all begin with different edits, so
    the first edit decides between equal costs.
    """
    n = len(initials)
    finished: dict[tuple[int, int], tuple[str, tuple[int, int] | None]] = {}  # first edit, next item
    agenda: list = [(0, 0, "", (n, state), None) for state in ENDS]

    def deduce(cost: int, edit: str, at: int, state: int, after: tuple[int, int]) -> None:
        if (at, state) not in finished:
            heapq.heappush(agenda, (cost + COSTS[edit], n - at, edit, (at, state), after))

    while (0, START) not in finished:
        cost, _, edit, item, after = heapq.heappop(agenda)
        if item in finished:
            continue
        finished[item] = edit, after
        at, reached = item
        for state, following in FOLLOWS.items():
            roles = [role for role, then in following.items() if then == reached]
            if any(role in ROLES for role in roles):
                deduce(cost, INSERT, at, state, item)
            if at and found[at - 1] not in (BLANK, DUPLICATE):
                kept_cost = cost + TRUNCATED_COST * (found[at - 1] == TRUNCATED)
                if initials[at - 1] in roles:
                    deduce(kept_cost, KEEP, at - 1, state, item)
                if any(role in ROLES for role in roles):
                    deduce(kept_cost, REROLE, at - 1, state, item)
        if at:
            deduce(cost, DELETE, at - 1, reached, item)

    audit, item = [], (0, START)
    while item:
        edit, item = finished[item]
        audit.append(edit)
    return cost, "".join(audit)


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits. Kept turns keep their role as it is written."""
    rest, state, out = iter(turns), START, []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(ROLES[r] for r in FOLLOWS[state] if r in ROLES)
        state = FOLLOWS[state][role[:1]]
        out.append((role, text))
    return out


def repair_turns(turns: list[tuple[str, str]]) -> dict:
    """Counts of faults, the cheapest repair and its result (``REPAIRED``)."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    return {**{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in edited(turns, audit)]}


def repair(conversations: DataFrame) -> DataFrame:
    """Repair each conversation of ``conversations`` (conv_id, turn, role, text).

    Columns: conv_id; gaps (turn numbers missing between the first and the last);
    blank, duplicate, truncated (turns by their first fault); illegal (neighbours
    whose roles can't follow each other); cost; audit (one letter for each edit:
    keep K, change the role R, delete D, insert I); turns (role and text after
    the repair). Turns are read by number, those without one first and equal ones
    by role and text; a null role or text counts as a space. Rows without a
    conv_id are one conversation. An empty table gives no rows. A task holds
    whole conversations, which the result needs as well.
    """
    @F.arrow_udf(REPAIRED)
    def repaired(rows: pa.Array) -> pa.Array:
        return pa.array([repair_turns([(r["role"], r["text"]) for r in turns]) for turns in rows.to_pylist()],
                        pa.struct([("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                                   ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                                   ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))

    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    gathered = conversations.select("conv_id", "turn", said.alias("said")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("rows"), F.min("turn").alias("first"), F.max("turn").alias("last"))
    turns = F.size(F.array_distinct(F.filter(F.col("rows.turn"), lambda turn: turn.isNotNull())))
    return gathered.select(
        "conv_id", F.coalesce(F.col("last") - F.col("first") + 1 - turns, F.lit(0)).cast("long").alias("gaps"),
        repaired("rows").alias("found")).select("conv_id", "gaps", "found.*")
