"""Repairs against a plain search of all edits; the conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clientpulse.llm import conversation_repair
from clientpulse.llm.conversation_repair import conversation_digests, find_repairs, repair, repaired_turns

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and lines of the best repair: all sets of edits are tried turn by turn, the best for each ending kept."""
    seen, best = set(), {"": (0, "", [])}

    def offer(to, end, found):
        if end not in to or found < to[end]:
            to[end] = found

    def with_inserts(states):
        for _ in range(3):
            for end, (cost, audit, lines) in list(states.items()):
                for role in AFTER[end].replace("s", ""):
                    offer(states, role, (cost + 2, audit + "I", [*lines, {"u": "user:", "a": "assistant:"}[role]]))
        return states

    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        must_go = not visible or (role, text) in seen
        seen.add((role, text))
        more, after = int(bool(visible) and visible[-1] not in ".!?"), {}
        for end, (cost, audit, lines) in with_inserts(best).items():
            offer(after, end, (cost + 3, audit + "D", lines))
            if must_go:
                continue
            if role[:1] and role[0] in AFTER[end]:
                offer(after, role[0], (cost + more, audit + "K", [*lines, f"{role}:{text}"]))
            for new in AFTER[end].replace("s", ""):
                offer(after, new, (cost + 2 + more, audit + "R", [*lines, {"u": "user:", "a": "assistant:"}[new] + text]))
        best = after
    return min(best_end for end, best_end in with_inserts(best).items() if end in ("", "a"))


def conversation(n: int) -> list[tuple[str, str]]:
    texts = ["Hi.", "Why?", "cut off", "", " \t", "Yes! ", "no.\n", "x"]
    return [(random.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), random.choice(texts) + random.choice(["", "."])) for _ in range(n)]


@pytest.fixture(scope="module")
def made_up() -> dict[int, list]:
    random.seed(3)
    return {i: conversation(random.randint(1, 9)) for i in range(300)} | {900: conversation(150), 901: [("user", "Same.")] * 40}


def test_repairs_equal_a_plain_search(spark, made_up, monkeypatch):
    rows = [(str(i), n, role, text, 0) for i, turns in made_up.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, gaps int")
    repairs = find_repairs(turns)
    found = {r["conv_id"]: r for r in repairs.collect()}
    repaired = repaired_turns(turns, repairs)
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    lines = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert len(found) == len(made_up)
    for i, conv in made_up.items():
        cost, audit, expected = plain_repair(conv)
        assert (found[str(i)]["cost"], found[str(i)]["audit"], lines[str(i)]) == (cost, audit, expected), conv
        assert digests.get(str(i)) == (hashlib.sha256("\n".join(expected).encode()).hexdigest() if expected else None)


def test_blocks_of_any_size_give_the_same_repair(made_up, monkeypatch):
    random.seed(9)
    coded = [bytes(random.choices([0, 4, 8, 12, 5, 6, 7, 11], k=random.randint(1, 40))) for _ in range(200)]
    whole = [repair(c) for c in coded]
    for size in (1, 2, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
        assert [repair(c) for c in coded] == whole


def test_counts_gaps_and_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 2, "user", "Hi"), (1, 2, "user", "Hi"), (1, 7, None, None), (None, 0, "user", "Lost.")]
    repairs = find_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: tuple(r)[1:6] for r in repairs.collect()}
    assert found == {1: (4, 1, 1, 1, 3), None: (0, 0, 0, 0, 0)}
    assert find_repairs(repairs.selectExpr("conv_id", "cost turn", "audit role", "audit text").where("turn < 0")).count() == 0
