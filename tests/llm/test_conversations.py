"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import itertools
import random
from hashlib import sha256

import pytest

from sessionflow.llm import conversation_repair
from sessionflow.llm.conversation_repair import Edit, Plan, before, parting, repaired, short_plan

FAULTS = ("", "b", "d", "t")


def cheapest(turns):
    """The least (cost, audit) over all sequences of edits, by trying each with up to so many inserts."""
    best = None
    open_ = [(0, "", "", 0, 0)]
    while open_:
        cost, audit, roles, taken, inserts = open_.pop()
        if best and cost > best[0]:
            continue
        core = roles[1:] if roles[:1] == "s" else roles
        if core != ("ua" * len(core))[:len(core)]:
            continue
        if taken == len(turns) and (roles == "" or core and len(core) % 2 == 0):
            best = min(best or (cost, audit), (cost, audit))
        if inserts < 4:
            open_ += [(cost + 2, audit + "I", roles + r, taken, inserts + 1) for r in "ua"]
        if taken < len(turns):
            role, fault = turns[taken]
            open_.append((cost + 3, audit + "D", roles, taken + 1, inserts))
            if fault not in ("b", "d"):
                own = int(fault == "t")
                open_.append((cost + own, audit + "K", roles + (role or "?"), taken + 1, inserts))
                open_ += [(cost + own + 2, audit + "R", roles + r, taken + 1, inserts) for r in "ua"]
    return best


def test_plans_are_the_cheapest_and_first_in_order():
    for n in range(3):
        for turns in itertools.product(itertools.product("sua", FAULTS), repeat=n):
            assert short_plan(turns) == cheapest(turns), turns
    draw = random.Random(5)
    for _ in range(150):
        turns = tuple((draw.choice(["s", "u", "a", "a", "u", "x", ""]), draw.choice(FAULTS + ("", ""))) for _ in range(draw.randint(3, 5)))
        assert short_plan(turns) == cheapest(turns), turns


def test_writing_settled_edits_early_changes_nothing():
    draw = random.Random(7)
    for _ in range(30):
        turns = tuple((draw.choice("suaua"), draw.choice(FAULTS + ("",) * 4)) for _ in range(200))
        whole, parts, early = Plan(), Plan(), ""
        for i, turn in enumerate(turns):
            whole.add(*turn)
            parts.add(*turn)
            if i % 7 == 0:
                early += parts.settled()
        cost, rest = parts.finished()
        assert len(early) > 150
        assert (cost, early + rest) == whole.finished()


def test_equal_hashes_of_different_audits_are_noticed():
    root = Edit(None, "", 0)
    a, b = Edit(Edit(root, "K", 0), "K", 0), Edit(Edit(root, "D", 0), "K", 0)
    b.hash = a.hash  # as in a collision
    assert [e.letter for e in parting(a, b)] == ["K", "D"]
    assert before(b, a) and not before(a, b)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "cut sh"), (2, 4, "assistant", " \t"),
    (3, None, "user", "First."), (3, 5, None, None), (3, 7, "assistant", "Last?  "),
    (None, 0, "user", "No id."), (5, 1, "user", "é" * 50_000),
]


@pytest.mark.parametrize("pending", [1, 2, 512])
def test_rows_reports_and_odd_values(spark, monkeypatch, pending):
    monkeypatch.setattr(conversation_repair, "PENDING", pending)
    turns = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id bigint")
    rows = repaired(turns, ids).collect()
    reports = {r.conv_id: r.report for r in rows if r.report}
    texts = {c: "\n".join(f"{r.role}:{r.text}" for r in sorted((r for r in rows if r.conv_id == c and not r.report),
                                                               key=lambda r: r.place)) for c in reports}
    assert {c: tuple(r)[:7] for c, r in reports.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 7, "KDKD"), 3: (1, 1, 0, 0, 2, 3, "KDK"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 5: (0, 0, 0, 1, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert texts[2] == "user:Hi.\nassistant:cut sh" and texts[None] == "user:No id.\nassistant:" and texts[9] == ""
    assert all(r.repaired_sha256 == sha256(texts[c].encode()).hexdigest() for c, r in reports.items())


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repaired(none).count() == 0
