"""Repairing the structure of conversations at the lowest cost.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last.  Turns that are blank or repeated must go; a turn that
was cut off may stay at a price.  A repair keeps, re-roles and deletes turns and
inserts empty ones.

All repairs of a conversation are derivations.  The item (i, state) says that
the first i turns are repaired and whose turn comes next; it follows from an item
before it and an edit.  Items wait in an agenda and are popped lightest first, by
cost and then by the letters of their edits.  Both only grow along a derivation, so
an item's first pop is final, and the search ends when the goal is popped.

Long conversations go through the agenda in stretches of ``STRETCH`` turns, each opened
by the lightest items of the one before, so that a task never holds their texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import WorkTables

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
GOALS = (START, ASSISTANT)
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
STRETCH = 512

# An item's weight: cost, letters of the edits, and the role that each edit gave ("-" for none).
Weight = tuple[int, str, str]


def lightest(turns: list[tuple[str, str]], opening: dict[int, Weight], last: bool) -> dict[int, Weight]:
    """Lightest weights after ``turns``, pairs of role initial and fault ("", "blank", "duplicate" or "truncated").

    ``opening`` has the weights of the states before them.  With ``last`` only
    the goal is derived, as state -1.
    """
    goal = (len(turns) + 1, -1)
    agenda = [(*weight, 0, state) for state, weight in opening.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    found: dict[int, Weight] = {}
    while agenda:
        cost, edits, roles, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        if (i, state) == goal:
            return {-1: (cost, edits, roles)}
        expected = NEXT[state]
        if i == len(turns):
            found[state] = (cost, edits, roles)
            if last and state in GOALS:
                heapq.heappush(agenda, (cost, edits, roles, *goal))
            elif not last and len(found) == len(AFTER) + 1:
                break
        else:
            initial, fault = turns[i]
            heapq.heappush(agenda, (cost + COST[DELETE], edits + DELETE, roles + "-", i + 1, state))
            if fault in ("", "truncated"):
                price = cost + (CUT_OFF_COST if fault else 0)
                if initial == expected or (initial == "s" and state == START):
                    heapq.heappush(agenda, (price, edits + KEEP, roles + "-", i + 1, AFTER[initial]))
                if initial != expected:
                    heapq.heappush(agenda, (price + COST[REROLE], edits + REROLE, roles + expected, i + 1, AFTER[expected]))
        heapq.heappush(agenda, (cost + COST[INSERT], edits + INSERT, roles + expected, i, AFTER[expected]))
    return found


def find_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns as ``conversation``, ``turn``, ``role``, ``text``, with their ``place`` from 0 and first ``fault``, if any.

    Turns without a number come first; of equal numbers, role and text decide.
    Null roles and texts count as empty.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conversation", "role", "text").orderBy("place")
    placed = rows.withColumn("place", F.row_number().over(in_order) - 1)
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    return placed.withColumn("fault", fault)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per ``conversation``: lowest ``cost``, the letters of its edits as ``audit``, and the ``roles`` that they give.

    Of repairs with equal cost, the one whose letters come first in ASCII is taken.
    """
    rows = faults.select("conversation", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    fields = rows.select("conversation").schema.simpleString()[7:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, begun = None, None, False
        turns: list[tuple[str, str]] = []
        opening: dict[int, Weight] = {}
        done: list[tuple] = []

        def close() -> None:
            done.append((current, *lightest(turns, opening, True)[-1]))

        def out() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], ["conversation", "cost", "audit", "roles"])

        for batch in batches:
            kind = batch.column(0).type
            for conversation, initial, fault in zip(*[batch.column(c).to_pylist() for c in ("conversation", "initial", "fault")], strict=True):
                if not begun or conversation != current:
                    if begun:
                        close()
                    begun, current, turns, opening = True, conversation, [], {START: (0, "", "")}
                elif len(turns) == STRETCH:
                    opening, turns = lightest(turns, opening, False), []
                turns.append((initial, fault))
            if done:
                yield out()
                done.clear()
        if begun:
            close()
            yield out()

    together = rows.repartition(F.xxhash64("conversation")).sortWithinPartitions("conversation", "place")
    return together.mapInArrow(run, f"{fields}, cost long, audit string, roles string")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: ``conversation``, new ``place``, ``role`` and ``text``; inserted ones are empty."""
    edits = plans.select("conversation", F.posexplode(F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("given"))).alias("step", "x"))
    # An edit's turn is the number of turns that edits before it have used up.
    before = Window.partitionBy("conversation").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    uses = (F.col("x.edit") != INSERT).cast("int")
    edits = edits.where(F.col("x.edit") != "").withColumn("at", F.coalesce(F.sum(uses).over(before), F.lit(0)))
    edits = edits.where(F.col("x.edit") != DELETE).select("conversation", "step", "x.*", F.when(F.col("x.edit") != INSERT, F.col("at")).alias("place"))
    own = faults.select(F.col("conversation").alias("c"), F.col("place").alias("p"), "role", "text")
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role"))
    return edits.join(own, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")), "left").select(
        "conversation", F.col("step").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def structure(faults: DataFrame) -> DataFrame:
    """Per ``conversation``: missing turn numbers ``gaps``, turns by fault, and neighbours whose roles do not follow each other, ``illegal``."""
    initial = F.substring("role", 1, 1)
    step = F.concat(F.lag(initial).over(Window.partitionBy("conversation").orderBy("place")), initial)
    found = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    return faults.withColumn("step", step).groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        found("blank"), found("duplicate"), found("truncated"), F.count_if(~F.col("step").isin("su", "ua", "au")).alias("illegal"))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, turns after repair) of a table of turns.

    The report has a row per conversation: ``structure``, ``cost`` and ``audit``.
    Null conversations are one conversation.  Other columns are left out.
    """
    tables = WorkTables(turns.sparkSession, "conversation-repair")
    faults = tables.written(find_faults(turns, conversation, turn, role, text), "faults")
    plans = tables.written(plan_repairs(faults), "plans")
    same = F.col("conversation").eqNullSafe(F.col("c"))
    report = structure(faults).join(plans.select(F.col("conversation").alias("c"), "cost", "audit"), same).drop("c")
    return report, repaired_turns(faults, plans)
