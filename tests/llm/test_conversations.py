"""Conversation repair against a search over all edits, on conversations made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from logsignal.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def by_hand(turns):
    """Cost, audit and repaired turns: the least of all edit sequences with at most three inserts in a row."""
    found = faults(turns)

    @functools.cache
    def rest(i, roles, inserted):
        options = [(0, "", ())] if i == len(turns) and SOUND.fullmatch(roles) else []
        edits = [(2, "I", (new, ""), i) for new in ("user", "assistant") if inserted < 3]
        if i < len(turns):
            _, role, text = turns[i]
            edits.append((3, "D", None, i + 1))
            if found[i] not in ("blank", "duplicate"):
                extra = int(found[i] == "truncated")
                edits += [(extra, "K", (role, text), i + 1), *((2 + extra, "R", (new, text), i + 1) for new in ("user", "assistant"))]
        for cost, letter, turn, to in edits:
            grown = roles + (turn[0][:1] or "-" if turn else "")
            if any(SOUND.fullmatch(grown + end) for end in ("", "a", "ua")):
                after = rest(to, re.sub("(ua)+u", "u", grown), inserted + 1 if letter == "I" else 0)
                options.append((cost + after[0], letter + after[1], ((turn,) if turn else ()) + after[2]))
        return min(options, default=(10**6, "", ()))

    return rest(0, "", 0)


def made_up_turns(rng, n):
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No", "Why? ", " ", "", "Ok!\n", "x.", "y"]
    return [(rng.choice([None, i, i, i, 2 * i]), rng.choice(roles[:rng.choice([2, 5])]), rng.choice(texts) + rng.choice(["", f"{i}."])) for i in range(n)]


def plain_costs(codes):
    """Cheapest (cost, audit) by comparing whole strings, layer by layer from the end."""
    ends = {0: (0, ""), 3: (0, "")}

    def with_inserts(layer):
        for _ in range(4):
            for q in conversations.STATES:
                if (to := conversations.INSERTED[q]) in layer:
                    cost, audit = layer[to]
                    layer[q] = min(layer.get(q, (10**6, "")), (cost + 2, "I" + audit))
        return layer

    layer = with_inserts(ends)
    for code in reversed(codes):
        layer = with_inserts({q: min((cost + layer[to][0], letter + layer[to][1]) for letter, cost, to in conversations.turn_edits(code, q))
                              for q in conversations.STATES})
    return layer[0]


def test_two_sided_search_finds_the_least_audit():
    rng = random.Random(4)
    for _ in range(3000):
        codes = "".join(rng.choices("-suaxSUAX", k=rng.randint(0, 14)))
        assert conversations.cheapest_edits(codes, 0, conversations.SOUND_ENDS, True)[:2] == plain_costs(codes)


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_report_and_repaired_turns(spark, part_turns):
    rng = random.Random(6)
    made = {i: made_up_turns(rng, rng.randint(1, 7)) for i in range(150)} | {500: [(i, "user", f"{i}.") for i in range(12)]}
    rows = [(i, *turn, "x") for i, turns in made.items() for turn in turns]
    rows += [(None, 1, "user", "Hi.", "x"), (900, None, None, None, None)]
    made[900] = [(None, "", "")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    report, repaired = conversations.repair_conversations(table, part_turns=part_turns)
    kept = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == made.keys()
    for i, turns in made.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, after = by_hand(turns)
        r, wrong, numbers = found[i], faults(turns), {t[0] for t in turns} - {None}
        assert (r.cost, r.audit, tuple(kept.get(i, ()))) == (cost, audit, after), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    digests = conversations.joined_digests(repaired, "conv_id", "place", "text").collect()
    assert dict(map(tuple, digests)) == {i: hashlib.sha256("\n".join(t for _, t in x).encode()).hexdigest() for i, x in kept.items()}


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, repaired = conversations.repair_conversations(table)
    assert report.count() == repaired.count() == conversations.joined_digests(repaired, "conv_id", "place", "text").count() == 0
