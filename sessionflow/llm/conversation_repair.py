"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is empty or has an optional system turn followed by pairs of a
user's and an assistant's turn. Turns may be kept (cost 0), given another role (2) or
deleted (3), and empty turns may be inserted (2). Blank and repeated turns must go; a
truncated turn that stays costs 1. Of equally cheap repairs, the one whose audit, the
initials of its edits in order, comes first in ASCII order wins.

The audits of all open repairs are linked nodes that share their beginnings. A node knows a
hash of its whole audit and its ancestors 1, 2, 4, ... edits above. Two audits of equal
cost are compared at the end of their longest common prefix, which a search over these
ancestors finds; that the prefix is really common is then checked on the nodes themselves.

A conversation's turns stream through one task in order. Once all open repairs agree on
how they begin, that part is written and forgotten, so a very long conversation is never
held as a whole. Short conversations with the same pattern of roles and faults are planned once.

Defined results: null roles and texts count as empty; turns without a number come first; turns with equal
numbers are taken by role, then text. Rows with a null conv_id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which roles may follow, by their initials.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
RIGHT_PAIRS = {"su", "ua", "au"}
#: Any state reaches what another can still do at a cost of 5 at most; a repair further behind than this cannot win.
HOPELESS = 6
#: So many turns are planned before settled ones are written.
PENDING = 512
PRIME = (1 << 61) - 1


class Edit:
    """The last edit of an audit and its links to the edits before it."""

    __slots__ = ("above", "letter", "cost", "depth", "hash", "jumps")

    def __init__(self, above: Edit | None, letter: str, cost: int):
        self.above, self.letter = above, letter
        if above is None:
            self.cost, self.depth, self.hash, self.jumps = 0, 0, 0, []
            return
        self.cost, self.depth = above.cost + cost, above.depth + 1
        self.hash = (above.hash * 257 + ord(letter)) % PRIME
        self.jumps = jumps = [above]
        while len(jumps) <= len(jumps[-1].jumps):
            jumps.append(jumps[-1].jumps[len(jumps) - 1])


def raised(edit: Edit, depth: int) -> Edit:
    """The ancestor of ``edit`` at ``depth``."""
    while edit.depth > depth:
        edit = edit.jumps[min((edit.depth - depth).bit_length(), len(edit.jumps)) - 1]
    return edit


def parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two audits differ, or twice the end of the shorter one if it begins the other."""
    depth = min(a.depth, b.depth)
    a, b = raised(a, depth), raised(b, depth)
    if a.hash != b.hash:
        for k in range(min(len(a.jumps), len(b.jumps)) - 1, -1, -1):
            if k < min(len(a.jumps), len(b.jumps)) and a.jumps[k].hash != b.jumps[k].hash:
                a, b = a.jumps[k], b.jumps[k]
        if a.above is b.above:
            return a, b
        a, b = a.above, b.above
    # Equal hashes: the same node, or else two spellings that must be compared edit by edit.
    first = a, b
    x, y = a, b
    while x is not y:
        if x.letter != y.letter:
            first = x, y
        x, y = x.above, y.above
    return first


def before(a: Edit, b: Edit) -> bool:
    """Whether audit ``a`` comes before audit ``b`` in ASCII order."""
    x, y = parting(a, b)
    return x.letter < y.letter if x.letter != y.letter else a.depth < b.depth


class Plan:
    """The cheapest repairs of the turns seen so far, one for each state a conversation can be in."""

    def __init__(self) -> None:
        self.root = Edit(None, "", 0)
        self.open = self.with_inserts({START: self.root})

    @staticmethod
    def offer(states: dict[int, Edit], state: int, edit: Edit) -> None:
        best = states.get(state)
        if best is None or edit.cost < best.cost or edit.cost == best.cost and before(edit, best):
            states[state] = edit

    def with_inserts(self, states: dict[int, Edit]) -> dict[int, Edit]:
        done: set[int] = set()
        while len(done) < len(states):
            state = min(states.keys() - done, key=lambda s: states[s].cost)
            done.add(state)
            for initial, reached in NEXT[state].items():
                if initial in ROLES and reached not in done:
                    self.offer(states, reached, Edit(states[state], "I", 2))
        least = min(e.cost for e in states.values())
        return {s: e for s, e in states.items() if e.cost <= least + HOPELESS}

    def add(self, initial: str, fault: str) -> None:
        """Takes the next turn: the first letter of its role and b(lank), d(uplicate), t(runcated) or nothing."""
        states: dict[int, Edit] = {}
        for state, edit in self.open.items():
            self.offer(states, state, Edit(edit, "D", 3))
            if fault not in ("b", "d"):
                for wanted, reached in NEXT[state].items():
                    if wanted == initial:
                        self.offer(states, reached, Edit(edit, "K", int(fault == "t")))
                    elif wanted in ROLES:
                        self.offer(states, reached, Edit(edit, "R", 2 + int(fault == "t")))
        self.open = self.with_inserts(states)

    def written(self, last: Edit) -> str:
        """The edits up to ``last`` that were not written yet. Comparisons never look behind it again."""
        letters, edit = [], last
        while edit is not self.root:
            letters.append(edit.letter)
            above = edit.above
            edit.above, edit.jumps = None, []
            edit = above
        self.root = last
        return "".join(reversed(letters))

    def settled(self) -> str:
        """The edits with which all open repairs begin."""
        shared, *others = self.open.values()
        for other in others:
            a, b = parting(shared, other)
            shared = a if a is b else a.above
        return self.written(shared)

    def finished(self) -> tuple[int, str]:
        """The cost of the best repair and the rest of its edits."""
        ends: dict[int, Edit] = {}
        for state in (START, ASSISTANT):
            if state in self.open:
                self.offer(ends, 0, self.open[state])
        return ends[0].cost, self.written(ends[0])


@lru_cache(maxsize=1 << 16)
def short_plan(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    plan = Plan()
    for turn in turns:
        plan.add(*turn)
    return plan.finished()


class Conversation:
    """One conversation on its way through a task. What is settled goes to ``rows``."""

    def __init__(self, conv_id: int | None, rows: list[dict], with_turns: bool):
        self.conv_id, self.rows, self.with_turns = conv_id, rows, with_turns
        self.counts = dict.fromkeys(("b", "d", "t", ""), 0)
        self.low = self.high = self.before = None
        self.numbers = self.illegal = self.place = 0
        self.plan: Plan | None = None
        self.pending: list[tuple[str, str, str]] = []
        self.audit: list[str] = []
        self.state, self.digest = START, sha256()

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.high:
            self.low, self.high = turn if self.low is None else self.low, turn
            self.numbers += 1
        self.counts[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in RIGHT_PAIRS
        self.before = role[:1]
        self.pending.append((role, text, fault))
        if self.plan:
            self.plan.add(role[:1], fault)
        if len(self.pending) % PENDING == 0:
            if not self.plan:
                self.plan = Plan()
                for role, _, fault in self.pending:
                    self.plan.add(role[:1], fault)
            self.write(self.plan.settled())

    def write(self, edits: str) -> None:
        """Applies edits to the turns that wait for them."""
        taken = 0
        for letter in edits:
            role, text = "", ""
            if letter != "I":
                role, text, _ = self.pending[taken]
                taken += 1
            if letter == "D":
                continue
            initial = role[:1] if letter == "K" else "a" if self.state == USER else "u"
            self.state = NEXT[self.state][initial]
            role = role if letter == "K" else ROLES[initial]
            self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
            if self.with_turns:
                self.rows.append({"conv_id": self.conv_id, "place": self.place, "role": role, "text": text})
            self.place += 1
        self.pending = self.pending[taken:]
        self.audit.append(edits)

    def finish(self) -> None:
        cost, edits = self.plan.finished() if self.plan else short_plan(tuple((r[:1], f) for r, _, f in self.pending))
        self.write(edits)
        self.rows.append({"conv_id": self.conv_id, "report": {
            "gaps": self.high - self.low + 1 - self.numbers if self.numbers else 0, "blank": self.counts["b"],
            "duplicate": self.counts["d"], "truncated": self.counts["t"], "illegal": self.illegal, "cost": cost,
            "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}})


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")
SCHEMA = f"conv_id bigint, place bigint, role string, text string, report struct<{REPORT}>"


def repaired(turns: DataFrame, conversations: DataFrame | None = None, with_turns: bool = True) -> DataFrame:
    """Repairs ``turns`` (conv_id, turn, role, text): conv_id, place, role, text, report.

    Each turn of a repaired conversation is a row with its place from 0 and a null report. Each conversation
    has one more row with its report: faults found, cost and audit of the repair, and a digest of the result as
    lines of role:text. ``conversations`` names ids to report even where no turn is left.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:  # a row with a null role only names its conversation
        given = given.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    said = F.btrim("text", F.lit(BLANKS))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(said == "", "b").when(F.row_number().over(seen) > 1, "d")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise(""))
    ordered = (given.repartition("conv_id").withColumn("fault", fault)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Conversation | None = None
        rows: list[dict] = []
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if now is None or conv_id != now.conv_id:
                    if now:
                        now.finish()
                    now = Conversation(conv_id, rows, with_turns)
                if role is not None:
                    now.add(turn, role, text, fault)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
            rows.clear()
        if now:
            now.finish()
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, SCHEMA)
