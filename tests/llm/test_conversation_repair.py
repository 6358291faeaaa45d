"""Conversation repair against a plain search with whole strings; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from cropsentinel.llm.conversation_repair import repair_conversations, repair_report
from cropsentinel.llm.edit_paths import cheapest_edits

TURNS = "conv_id bigint, turn bigint, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")


def plain_edits(turns, longest_insertion=2):
    """Every way to edit, with up to two insertions between turns."""
    gaps = [[("I" * n, roles) for n in range(longest_insertion + 1) for roles in map("".join, itertools.product("ua", repeat=n))]]
    ways = {("", ""): 0}
    for options in [*itertools.chain.from_iterable((gaps[0], t) for t in turns), gaps[0]]:
        after = {}
        if isinstance(options, list):
            choices = [(edits, roles, 3 * len(edits)) for edits, roles in options]
        else:
            left = 3 * options.isupper()
            choices = [("D", "", 4)]
            if options != "x":
                choices += [("K", options.lower(), left), ("R", "u", left + 3), ("R", "a", left + 3)]
        for (audit, roles), cost in ways.items():
            for edits, more, price in choices:
                key = audit + edits, roles + more
                after[key] = min(after.get(key, 999), cost + price)
        ways = after
    return min((cost, audit) for (audit, roles), cost in ways.items() if LEGAL.fullmatch(roles))


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])  # the second makes hashes collide
def test_cheapest_edits_equal_plain_search(modulus):
    for turns in ["", "s", "su", "sua", "x", "aus", "UAx", "oO", "uuA", "aau", "ssu", "xax", "uau"]:
        assert cheapest_edits(turns, modulus) == plain_edits(turns), turns


def string_edits(turns):
    """The same search with one whole string a state, for longer conversations."""
    follow, keep = {"": "u", "s": "u", "u": "a", "a": "u"}, {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}

    def close(table):
        for _ in range(3):
            for state, (cost, audit) in list(table.items()):
                to = follow[state]
                table[to] = min(table.get(to, (999999, "")), (cost + 3, audit + "I"))
        return table

    best = close({"": (0, "")})
    for t in turns:
        after = {}
        for state, (cost, audit) in best.items():
            moves = [(state, 4, "D")]
            if t != "x":
                left = 3 * t.isupper()
                moves += [(follow[state], 3 + left, "R")]
                moves += [(t.lower(), left, "K")] if state in keep.get(t.lower(), ()) else []
            for to, price, letter in moves:
                after[to] = min(after.get(to, (999999, "")), (cost + price, audit + letter))
        best = close(after)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 101])
def test_long_conversations(modulus):
    draw = random.Random(2)
    for letters in ("suaox" "SUAO", "ua", "uuaax", "aU"):
        for length in (9, 40, 300):
            turns = "".join(draw.choice(letters) for _ in range(length))
            assert cheapest_edits(turns, modulus) == string_edits(turns)


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"),
        (1, 7, "user", "Bye."), (2, None, "user", None), (3, None, "bot", "One."), (3, None, None, "Two!\n"),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."), (4, 1, "user", "x" * 300_000 + "."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' AS fault", "1 AS position")
    report, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (4, 0, 1, 1, 1, got[1][5], got[1][6]), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 6, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert (got[1][5], got[1][6]) == string_edits("suAxu")
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[3] == ["user:Two!\n", "assistant:One."] and texts[None] == ["user:Lost.", "assistant:Found."]
    assert texts[4][1] == "assistant:" and 2 not in texts
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id bigint")
    whole = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    for conv_id, row in whole.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(texts.get(conv_id, [])).encode()).hexdigest()
    assert tuple(whole[5])[1:8] == (0, 0, 0, 0, 0, 0, "") and len(whole) == 6


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
