"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from yardline.llm import conversations

ROLES = ["system", "user", "assistant", "user", "assistant", " ", "tool", ""]
TEXTS = ["", "a.", "b.", "c", "d!", "e? ", " \n", "f", "g.", "h."]


def kinds(rows):
    return [(r[:1] if r[:1] and r[:1] in "sua" else "x", f) for (r, _), f in zip(rows, conversations.faults(rows), strict=True)]


def searched(rows):
    """The cheapest edits, then those whose letters sort first: all edits in order of cost."""
    found, best, queue = conversations.faults(rows), None, [(0, "", 0, "")]
    while queue:
        cost, letters, i, roles = heapq.heappop(queue)
        if best and cost > best[0]:
            return best
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters), (cost, letters))
        ways = [(3, "I", i, r) for r in "ua" if len(roles) < len(rows) + 3]
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, roles))
            if found[i] in (conversations.FINE, conversations.TRUNCATED):
                extra = 3 * (found[i] == conversations.TRUNCATED)
                ways += [(extra, "K", i + 1, rows[i][0][:1] or "x")] + [(3 + extra, "R", i + 1, r) for r in "ua"]
        for price, letter, at, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, letters + letter, at, roles + role))
    return best


def test_edits_equal_a_search_over_all():
    """Made-up turns with every fault."""
    rng = random.Random(5)
    for _ in range(1500):
        rows = [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(6))]
        cost, letters = conversations.cheapest_edits(kinds(rows))
        assert (cost, letters) == searched(rows)
        repaired = conversations.edited(rows, letters)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_a_long_conversation_keeps_its_good_turns():
    """Made-up: two thousand turns in order, with one turn missing."""
    rows = [(("user", "assistant")[i % 2], f"{i}.") for i in range(2000)]
    del rows[1001]
    cost, letters = conversations.cheapest_edits(kinds(rows))
    assert (cost, letters) == (3, "K" * 1001 + "I" + "K" * 998)


def test_repair_of_a_table(spark):
    """Made-up turns: out of order, with nulls, repeated, without turn numbers, and an extra column with a clashing name."""
    rows = [(1, 3, "assistant", "Yes.", 0), (1, 0, "user", "Well?", 0), (1, None, "system", "Be kind.", 0), (1, 3, "assistant", "Yes.", 0),
            (2, 1, None, None, 0), (None, 5, "tool", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    found = {r["conv_id"]: r for r in conversations.repair(turns).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[n] for n in names) for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 4, "KKKD"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 4, "D")}
    assert [tuple(t) for t in found[1]["repaired"]] == [("system", "Be kind."), ("user", "Well?"), ("assistant", "Yes.")]
    assert conversations.repair(turns.limit(0)).collect() == []
