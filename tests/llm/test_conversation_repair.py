"""Repairs against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from rentflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place long, edit string"


def faults(turns):
    """The faults of turns in order, and how many neighbours have roles that can't follow each other."""
    found, seen = [], set()
    for role, text in turns:
        text = " " if text is None else text
        role = " " if role is None else role
        kept = text.rstrip(" \t\n\r\x0b\x0c")
        found.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(" " if role is None else role)[:1] for role, _ in turns]
    return found, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def cheapest(turns):
    """(cost, audit, repaired turns) of the best of all edits, by trying every one."""
    found, _ = faults(turns)
    best = (0, "", []) if not turns else (10**9, "", [])
    inserts = [p for n in range(3) for p in product(("user", "assistant"), repeat=n)]
    edits = [[("D", 4, None)] if f in ("blank", "duplicate") else [("D", 4, None)] + [(e, c + 3 * (f == "truncated"), r) for e, c, r in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant"))] for (role, _), f in zip(turns, found)]
    for chosen in product(*edits):
        for added in product(inserts, repeat=len(turns) + 1):
            cost = sum(edit[1] for edit in chosen) + 3 * sum(map(len, added))
            if cost > best[0]:
                continue
            audit, kept = "I" * len(added[0]), [(role, "") for role in added[0]]
            for (edit, _, role), (_, text), new in zip(chosen, turns, added[1:]):
                audit += edit + "I" * len(new)
                kept += ([] if edit == "D" else [(role or " ", " " if text is None else text)]) + [(r, "") for r in new]
            if (cost, audit) < best[:2] and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                best = (cost, audit, kept)
    return best


def some_turns(pick, longest):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Done. ", "so"]
    return [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), pick.choice(texts)) for _ in range(pick.randint(0, longest))]


def repaired(spark, conversations):
    rows = [(conv_id, turn, role, text, 1, "a") for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    plan = repair.plan_repairs(table)
    summary = {row["conv_id"]: row.asDict() for row in repair.summarize_repairs(plan).collect()}
    turns = {}
    for row in sorted(repair.repaired_turns(table, plan).collect(), key=lambda r: (r["conv_id"], r["place"])):
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
        assert row["place"] == len(turns[row["conv_id"]]) - 1
    return summary, turns


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_repairs_are_the_cheapest_of_all_edits(spark, monkeypatch, part_turns):
    monkeypatch.setattr(repair, "PART_TURNS", part_turns)
    pick = random.Random(6)
    conversations = {k: some_turns(pick, 3) for k in range(250)}
    summary, turns = repaired(spark, conversations)
    for conv_id, before in conversations.items():
        cost, audit, kept = cheapest(before)
        found, illegal = faults(before)
        if before:
            row = summary.pop(conv_id)
            assert (row["cost"], row["audit"]) == (cost, audit), before
            assert [row[name] for name in ("blank", "duplicate", "truncated", "illegal")] == [*map(found.count, ("blank", "duplicate", "truncated")), illegal]
        assert turns.pop(conv_id, []) == kept
    assert not summary and not turns


def test_parts_of_long_conversations_give_the_same_repair(spark, monkeypatch):
    pick = random.Random(7)
    conversations = {k: some_turns(pick, 300) for k in range(20)}
    whole = repaired(spark, conversations)
    monkeypatch.setattr(repair, "PART_TURNS", 7)
    assert repaired(spark, conversations) == whole
    for found in whole[1].values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in found))


def test_missing_turn_numbers_come_first_and_copies_of_a_turn_are_deleted(spark):
    rows = [(None, None, "user", "Hi.", 1, ""), (None, 5, "assistant", "Yes.", 1, ""), (None, 5, "assistant", "Yes.", 1, ""), (1, None, None, None, None, None)]
    plan = repair.plan_repairs(spark.createDataFrame(rows, SCHEMA))
    found = {row["conv_id"]: (row["audit"], row["cost"], row["duplicate"], row["blank"]) for row in repair.summarize_repairs(plan).collect()}
    assert found == {None: ("KKD", 4, 1, 0), 1: ("D", 4, 0, 1)}


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    plan = repair.plan_repairs(table)
    assert plan.collect() == repair.repaired_turns(table, plan).collect() == repair.summarize_repairs(plan).collect() == []
