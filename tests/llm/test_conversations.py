"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import heapq
import random
import re
from itertools import groupby, product

import pytest

from nftlake.llm import conversations as c

GOOD = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, edits string"


def searched(codes):
    """The cheapest edits, then the least letters, by a search over (cost, letters) with no states shared."""
    queue, most = [(0, "", 0, "")], 2 * len(codes) + 2
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(codes) and GOOD.fullmatch(roles):
            return cost, letters
        if not GOOD.fullmatch(roles) and not GOOD.fullmatch(roles + "a") and not GOOD.fullmatch(roles + "ua"):
            continue
        if len(letters) < most:
            for r in "ua":
                heapq.heappush(queue, (cost + 5, letters + "I", at, roles + r))
        if at < len(codes):
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, roles))
            if codes[at]:
                own, extra = " sua"[(codes[at] - 1) // 2], 5 * ((codes[at] - 1) % 2)
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, roles + own))
                for r in "ua":
                    heapq.heappush(queue, (cost + extra + 1, letters + "R", at + 1, roles + r))


def edits(codes):
    runs = [(k, len(list(g))) for k, g in groupby(codes)]
    return c.cheapest_edits([k for k, _ in runs], [n for _, n in runs])


def test_edits_are_the_cheapest_and_the_least():
    r = random.Random(3)
    cases = [list(p) for n in range(4) for p in product(range(9), repeat=n)]
    cases += [r.choices(range(9), weights=[1, 1, 1, 2, 5, 2, 5, 2, 1], k=r.randint(4, 7)) for _ in range(300)]
    for codes in cases:
        assert edits(codes) == searched(codes)[1], codes


@pytest.mark.parametrize("block", [3, 1024])
def test_long_runs_and_many_runs_equal_turn_by_turn_costs(monkeypatch, block):
    monkeypatch.setattr(c, "_BLOCK", block)
    r = random.Random(5)
    for codes in ([3] * 5000 + [5], [5] * 40, [r.choice([3, 5, 0, 4]) for _ in range(60)], [3, 5] * 2000):
        cost = c._END
        for code in reversed(codes):
            cost = c._before(code, 1, cost)
        paid, state, at = 0, 0, 0
        for letter in edits(codes):
            if letter == "I":
                paid, state = paid + 5, c._SPEAK[state]
                continue
            price, state = {k: (p, s) for k, p, s in c._choices(codes[at], state)}[letter]
            paid, at = paid + price, at + 1
        assert (paid, at) == (cost[0], len(codes)) and state in (0, 3)


def test_turns_are_repaired_in_order(spark):
    long = "word " * 50_000 + "end."
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", long),
            (1, 5, "user", " \n"), (1, 6, None, "Who?"), (1, 7, "assistant", "Me!\t"),
            (2, None, "assistant", "First."), (2, None, "assistant", "Also first."), (2, 3, "user", "cut o"),
            (3, 0, "user", None), (None, 0, "user", "No id."), (None, 1, "assistant", "Fine.")]
    turns = spark.createDataFrame([(*r, "clashing name") for r in rows], TURNS)
    fixed = c.repair_conversations(turns)
    got = {}
    for r in sorted(fixed.collect(), key=lambda r: (r.conv_id or 0, r.position)):
        got.setdefault(r.conv_id, []).append((r.edit, r.fault, r.repaired_role, r.text))
    assert [g[:3] for g in got[1]] == [("K", None, "system"), ("K", None, "user"), ("D", "duplicate", None),
                                       ("K", None, "assistant"), ("D", "blank", None), ("R", None, "user"),
                                       ("K", None, "assistant")]
    assert got[1][3][3] == long
    assert [g[:2] for g in got[2]] == [("R", None), ("K", None), ("D", "truncated")]
    assert [g[3] for g in got[2]][:2] == ["Also first.", "First."]
    assert got[3] == [("D", "blank", None, "")] and [g[0] for g in got[None]] == ["K", "K"]
    report = {r.conv_id: r for r in c.repair_report(fixed).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].cost, report[1].audit) == (1, 1, 1, 5, "KKDKDRK")
    assert report[1].illegal == 3 and report[2].gaps == 0 and report[2].truncated == 1


def test_no_turns_give_no_edits(spark):
    none = c.repair_conversations(spark.createDataFrame([], TURNS))
    assert none.count() == 0 and c.repair_report(none).count() == 0
