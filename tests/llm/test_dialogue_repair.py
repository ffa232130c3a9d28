"""Conversation repair against a search through all edits, on invented conversations."""

from __future__ import annotations

import heapq
import random
import re

from deskgrid.llm.dialogue_repair import repair_conversations

SCHEMA = "text string, conv_id long, turn long, role string, audit string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Take the cheapest unfinished edits further until some are whole; ties in the order of their text."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("out" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, [])]
    while heap:
        cost, audit, at, result = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in result)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        options = [("I", 3, at, [(role, "")]) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append(("D", 4, at + 1, []))
            if faults[at] != "out":
                extra = 3 if faults[at] == "cut" else 0
                options += [("K", extra, at + 1, [turns[at]])] + [("R", 3 + extra, at + 1, [(r, text)]) for r in ("user", "assistant")]
        for letter, price, then, added in options:
            grown = initials + "".join(role[:1] or " " for role, _ in added)
            if re.fullmatch("s?(ua)*u?", grown):
                heapq.heappush(heap, (cost + price, audit + letter, then, result + added))


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(3)
    said = ["Yes.", "Is it?", "No", "and then ", " \n\x0b", "Ok! \t", "é", "", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conversation in range(300):
        for turn in range(rng.randint(1, 6)):
            number = None if rng.random() < 0.05 else turn + rng.randint(0, 1)
            rows.append((rng.choice(said), conversation, number, rng.choice(roles), "x"))
    rows += rows[::9]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[1] for r in rows}
    for conversation, row in got.items():
        mine = [(r[2], " " if r[3] is None else r[3], " " if r[0] is None else r[0]) for r in rows if r[1] == conversation]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, turns = cheapest([r[1:] for r in mine])
        assert (row.cost, row.audit, [tuple(t) for t in row.repaired]) == (cost, audit, turns)
        numbers = {r[0] for r in mine} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[1][:1] for r in mine]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        blank = [not r[2].strip(" \t\n\x0b\f\r") for r in mine]
        again = [r[1:] in [e[1:] for e in mine[:i]] for i, r in enumerate(mine)]
        cut = [r[2].strip(" \t\n\x0b\f\r")[-1:] not in tuple(".!?") for r in mine]
        assert row.blank == sum(blank)
        assert row.duplicate == sum(a and not b for a, b in zip(again, blank))
        assert row.truncated == sum(c and not a and not b for a, b, c in zip(again, blank, cut))


def test_long_missing_and_unnamed_conversations(spark):
    # Made up: very many turns, a very long text, and rows without conv_id.
    long = [(f"Line {i}.", 1, i, "user" if i % 2 else "assistant", "x") for i in range(5_000)]
    rows = [*long, ("word " * 100_000 + "end.", 2, 1, "user", "x"), ("Hm.", None, 1, "assistant", "x"), ("Hi.", None, 0, "user", "x")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].cost, got[1].audit) == (6, "I" + "K" * 5_000 + "I")
    assert (got[2].cost, got[2].audit) == (3, "KI")
    assert (got[None].cost, [t.text for t in got[None].repaired]) == (0, ["Hi.", "Hm."])
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
