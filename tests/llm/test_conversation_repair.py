"""All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from enrollview.llm.conversation_repair import audited_conversations, repaired_turns

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id long, turn long, role string, text string, chunk string, code string"


def cheapest(turns, state=""):
    """(cost, letters, lines) of the cheapest edits of (role, text, fault), trying all of them from the end."""
    after = None
    for i in range(len(turns), -1, -1):
        # Up to three turns are added in a row; best[k] is what is left after adding k.
        best = [dict.fromkeys(["", "s", "u", "a"], (10**9, "", ())) for _ in range(4)]
        for added in (2, 1, 0):
            for at in best[added]:
                ways = [(0, "", ())] if i == len(turns) and at in ("", "a") else []
                for role in ("user", "assistant"):
                    if (at, role[0]) in FOLLOWS:
                        cost, letters, lines = best[added + 1][role[0]]
                        ways.append((cost + 2, "I" + letters, (f"{role}:", *lines)))
                if i < len(turns):
                    role, text, fault = turns[i]
                    ways.append((after[at][0] + 3, "D" + after[at][1], after[at][2]))
                    if fault in ("", "truncated"):
                        for letter, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                            if (at, new[:1]) in FOLLOWS:
                                cost, letters, lines = after[new[0]]
                                ways.append((cost + price + (fault != ""), letter + letters, (f"{new}:{text}", *lines)))
                best[added][at] = min(ways, key=lambda w: w[:2], default=(10**9, "", ()))
        after = best[0]
    return after[state]


def by_brute_force(rows):
    rows = sorted((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    numbers = {turn for known, turn, _, _ in rows if known}
    turns, seen = [], set()
    for _, _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        turns.append((role, text, fault))
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = cheapest(turns)
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool", None]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", "Ünd.", None, "x. ", "two\nlines"]
    return {
        i: [(rng.choice([*range(k + 1), None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Turn {j}.") for j in range(k)]
        for i, k in enumerate([*range(1, 12)] * 12 + [90])
    }


@pytest.mark.parametrize("chunk_turns", [256, 2])
def test_repairs_are_those_of_brute_force(spark, conversations, chunk_turns):
    rows = [(i, *turn, "x", "y") for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Lost.", None, None)], SCHEMA).repartition(5)
    every = spark.createDataFrame([(i,) for i in [*conversations, 9999, None, 0]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in audited_conversations(turns, every, chunk_turns).collect()}
    assert found.pop(9999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: by_brute_force(turns) for i, turns in conversations.items()}


def test_a_long_conversation_of_one_role_passes_costs_through_all_its_chunks(spark):
    turns = [(1, t, "user", f"Part {t}.", None, None) for t in range(41)]
    found = audited_conversations(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(1,)], "conv_id long"), 4).first()
    assert tuple(found)[1:] == by_brute_force([t[1:4] for t in turns])


def test_repaired_turns_alternate_and_show_every_edit(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "system", "Be kind."), (1, 3, "assistant", "Hello."), (2, 0, "user", "Anyone?")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = sorted(map(tuple, repaired_turns(turns).collect()))
    assert found == [
        (1, 0, "K", "user", "Hi."),
        (1, 1, "D", "user", "Hi."),
        (1, 2, "D", "system", "Be kind."),
        (1, 3, "K", "assistant", "Hello."),
        (2, 0, "K", "user", "Anyone?"),
        (2, 1, "I", "assistant", ""),
    ]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(nothing).collect() == []
    assert audited_conversations(nothing, nothing).collect() == []
