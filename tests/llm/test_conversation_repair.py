"""Conversation repair against a plain shortest-path version, on turns made up for the tests."""

import hashlib
import random

import pytest

from flightspark.llm.conversation_repair import DUE, MAY_FOLLOW, ROLES, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_report(turns):
    """The report of one conversation, keeping the best edits for every last role after each turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, shapes = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        shapes.append((role[:1], fault))

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                due = DUE[last]
                ways[due] = min(ways.get(due, (cost + 3, "")), (cost + 2, edits + "I"))
        return ways

    ways = with_inserts({"": (0, "")})
    for initial, fault in shapes:
        found = []
        for last, (cost, edits) in ways.items():
            found.append((last, (cost + 3, edits + "D")))
            if fault in ("", "truncated"):
                extra = int(fault == "truncated")
                found.append((DUE[last], (cost + 2 + extra, edits + "R")))
                if initial and initial in MAY_FOLLOW[last]:
                    found.append((initial, (cost + extra, edits + "K")))
        ways = with_inserts({last: min(way for end, way in found if end == last) for last, _ in found})
    cost, audit = min(ways[last] for last in ("", "a") if last in ways)
    lines, last, left = [], "", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else ROLES[DUE[last]]
            last = role[:1]
            lines.append(f"{role}:{text}")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [fault for _, fault in shapes]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(shapes, shapes[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    roles = ["user", "assistant"] * 6 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Cut off in the", " \t", "", "Why?  \n", "é.", "."]
    made = {}
    for name in range(150):
        size = draw.choice([1, 2, 3, 5, 8, 90])
        made[name] = [(draw.choice([None, *range(size + 2)]), draw.choice(roles), draw.choice(texts) + (str(i) + "." if draw.random() < .6 else ""))
                      for i in range(size)]
    made[150] = [(1, "user", "Same."), (1, "user", "Same.")] * 40
    made[151] = [(0, "user", "A long question. " * 50_000), (1, "assistant", "x" * 300_000)]
    return made


def test_equals_the_plain_version(spark, conversations):
    rows = [(name, *turn, "extra") for name, turns in conversations.items() for turn in turns]
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {name: plain_report(turns) for name, turns in conversations.items()}


def test_repaired_turns_have_the_reported_digest(spark, conversations):
    turns = spark.createDataFrame([(n, *t, None) for n, ts in conversations.items() for t in ts], SCHEMA)
    reports = repair_report(turns)
    lines = {}
    for row in repaired_turns(turns, reports).orderBy("conv_id", "position").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in reports.collect():
        assert hashlib.sha256("\n".join(lines.get(row.conv_id, [])).encode()).hexdigest() == row.repaired_sha256


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (None, 4, "user", "Hello.", None), (None, 7, None, "Bye.", None)]
    found = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (0, 1, 3, "D"), None: (2, 0, 2, "KR")}
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
