"""Repairs against a search through all short edit sequences."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stockflow.llm import conversations

FAULTS = ["", "", "", "blank", "duplicate", "truncated"]


def _brute(turns, most_inserts=3):
    """Lowest (cost, letters) over all edits with few insertions."""
    best = None
    for inserts in range(most_inserts + 1):
        size = len(turns) + inserts
        for places in itertools.combinations(range(size), inserts):
            choices = []
            left = iter(turns)
            for at in range(size):
                if at in places:
                    choices.append([("I", 5, "u"), ("I", 5, "a")])
                    continue
                initial, fault = next(left)
                price = 5 if fault == "truncated" else 0
                stays = [("K", price, initial), ("R", price + 1, "u"), ("R", price + 1, "a")] if fault in ("", "truncated") else []
                choices.append([("D", 2, ""), *stays])
            for edits in itertools.product(*choices):
                cost = sum(e[1] for e in edits)
                if (best is None or cost <= best[0]) and re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
                    found = (cost, "".join(e[0] for e in edits))
                    best = found if best is None else min(best, found)
    return best


def test_the_lightest_derivation_is_the_best_repair():
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice("uuaas x"), rng.choice(FAULTS)) for _ in range(rng.randrange(5))]
        assert conversations.lightest(turns, {conversations.START: (0, "", "")}, True)[-1][:2] == _brute(turns, 2), turns


@pytest.mark.parametrize("stretch", [3, 512])
def test_long_conversations_are_repaired_in_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(2)
    rows = [(c, i, rng.choice(["user", "assistant", "system"]), rng.choice(FAULTS)) for c in range(30) for i in range(rng.randrange(1, 40))]
    faults = spark.createDataFrame(rows, "conversation long, place int, role string, fault string")
    found = {r["conversation"]: (r["cost"], r["audit"]) for r in conversations.plan_repairs(faults).collect()}
    turns = {}
    for c, _, role, fault in rows:
        turns.setdefault(c, []).append((role[0], fault))
    assert found == {c: conversations.lightest(t, {conversations.START: (0, "", "")}, True)[-1][:2] for c, t in turns.items()}


def test_repaired_turns_and_report(spark):
    # Made-up turns; null and repeated numbers, an empty role, a cut-off turn and a repeated one.
    rows = [(1, 1, "user", "Hi."), (1, 2, "user", "Hello!"), (1, 5, "user", "Hi."), (1, 6, "user", " \n"), (2, None, "system", "Be kind."), (2, 3, "user", "Why? "), (2, 4, "assistant", "So and"),
            (3, None, None, None), (None, 1, "user", "Who?"), (None, 1, "user", "Who?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    report, after = conversations.repair(turns)
    found = {r["conversation"]: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 5, "KRDD"), 2: (0, 0, 0, 1, 0, 4, "RRD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 1, 0, 1, 4, "DD")}
    lines = [(r["conversation"], r["role"], r["text"]) for r in after.orderBy("conversation", "place").collect()]
    assert lines == [(1, "user", "Hi."), (1, "assistant", "Hello!"), (2, "user", "Be kind."), (2, "assistant", "Why? ")]
    report, after = conversations.repair(turns.limit(0))
    assert report.count() == after.count() == 0
