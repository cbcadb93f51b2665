"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from acuity.llm import conversations
from acuity.llm.conversations import Turn, cheapest_edits, repair_turns, summarize_repairs

FAULTS = [None, None, "truncated", "blank", "duplicate"]


def exhaustive(turns: list[Turn]) -> tuple[int, str, str]:
    """Cost, letters and role initials of the cheapest edits, from every edit list with few inserts."""
    @cache
    def rest(i: int, roles: str, inserts: int) -> tuple[int, str, str]:
        if not re.fullmatch("s?(ua)*u?", roles):
            return 10**9, "", ""
        options = [(0, "", roles)] if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []

        def follow(cost: int, letter: str, *after) -> None:
            more, letters, final = rest(*after)
            options.append((cost + more, letter + letters, final))

        if inserts < 4:
            for role in "ua":
                follow(5, "I", i, roles + role, inserts + 1)
        if i < len(turns):
            t = turns[i]
            follow(2, "D", i + 1, roles, inserts)
            if t.fault not in ("blank", "duplicate"):
                extra = 5 * (t.fault == "truncated")
                follow(extra, "K", i + 1, roles + (t.role[:1] or "-"), inserts)
                for role in "ua":
                    follow(1 + extra, "R", i + 1, roles + role, inserts)
        return min(options, default=(10**9, "", ""))

    return rest(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [Turn(n, rng.choice(["user", "assistant", "system", "tool", ""]), f"{n}.", rng.choice(FAULTS))
                 for n in range(rng.randrange(7))]
        edits = list(cheapest_edits(turns))
        cost = sum(conversations.COSTS[e.letter] + 5 * (e.letter != "D" and (e.turn or turns[0]).fault == "truncated"
                                                       and e.turn is not None) for e in edits)
        roles = "".join(e.role[:1] for e in edits if e.letter != "D")
        assert (cost, "".join(e.letter for e in edits), roles) == exhaustive(turns), turns


def test_long_conversations_keep_few_turns_open():
    search, most = conversations.Search(), 0
    open_turns = done = 0
    for n in range(20_000):
        role = "assistant" if n % 2 else "user"
        search.add(Turn(n, "tool" if n % 7 == 3 else role, "text.", "truncated" if n % 5 == 2 else None))
        done += sum(e.letter != "I" for e in search.settled())
        open_turns = n + 1 - done
        most = max(most, open_turns)
    assert most < 100


def test_summary_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, None, "user", "Hello?"), (2, 3, "user", "Hello?"), (2, 9, None, None),
        (None, 1, "assistant", "Cut o"), (None, 1, "user", "Why?"),
        (3, 7, "user", " \t\n"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, seen string")
    found = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(repair_turns(table)).collect()}

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    assert found[1] == (2, 0, 1, 0, 1, 2, "KKKD", digest("system:Be brief.\nuser:Hello?\nassistant:Hi."))
    assert found[2] == (5, 1, 1, 0, 2, 6, "DDD", digest(""))
    assert found[None] == (0, 0, 0, 1, 0, 4, "DD", digest(""))
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert summarize_repairs(repair_turns(table.limit(0))).count() == 0


def test_repeats_are_found_across_a_long_conversation(spark):
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"Line {n % 1500}.") for n in range(4000)]
    edits = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert edits.filter("fault = 'duplicate'").count() == 2500
    assert edits.filter("edit != 'D'").count() == 1500
