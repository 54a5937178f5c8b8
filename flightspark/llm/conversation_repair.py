"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may open with a system turn; after it, user and assistant
take turns, and the assistant has the last word.  The repair is the cheapest
list of edits that leads there:

====  =======================================  ====
edit  meaning                                  cost
====  =======================================  ====
D     delete the turn                          3
I     insert an empty turn                     2
K     keep the turn                            0
R     give the turn the role that is due       2
====  =======================================  ====

Blank and repeated turns must go.  A cut-off turn that stays costs 1 more.  Of
equally cheap lists, the first in ASCII order counts.

The edits are found by iterative deepening: a depth-first search tries them in
ASCII order under a cost bound that rises until a path is accepted, and a table
remembers where an allowance has failed.  A long conversation is searched in
pieces, for each role that a piece may start and end with, so neither memory
nor the search grows with its square.

A digest covers a conversation's text in order, so each conversation passes
through one task, as a sorted stream of which a few turns are held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 32
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NOT_BLANK = r"[^\x20\x09-\x0D]"

# By the initial of the last role ("" at the start): which initials may follow,
# and which one an inserted or changed turn gets.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(1 << 16)
def cheapest_edits(turns: tuple[tuple[str, int], ...], last: str, ends: tuple[str, ...], final: bool) -> tuple[int, str] | None:
    """``cost, edits`` that lead from ``last`` over all turns to one of ``ends``.

    A turn is its role's initial and what it costs at least: ``DELETE`` where it
    must go, ``CUT_OFF`` where it is cut off, else 0.  Only a ``final`` piece
    may insert turns after its last one.  None if there is no way.
    """
    rest = [0]
    for _, least in reversed(turns):
        rest.append(rest[-1] + least)
    rest.reverse()
    failed: dict[tuple[int, str], int] = {}

    def search(place: int, last: str, left: int) -> str | None:
        if left < rest[place] or failed.get((place, last), -1) >= left:
            return None
        at_end = place == len(turns)
        if at_end and last in ends:
            return ""
        due = DUE[last]
        steps = []
        if not at_end:
            initial, least = turns[place]
            steps.append(("D", place + 1, last, DELETE))
        if not at_end or final:
            steps.append(("I", place, due, INSERT))
        if not at_end and least < DELETE:
            if initial and initial in MAY_FOLLOW[last]:
                steps.append(("K", place + 1, initial, least))
            steps.append(("R", place + 1, due, REROLE + least))
        for edit, after, role, cost in steps:
            found = search(after, role, left - cost)
            if found is not None:
                return edit + found
        failed[place, last] = left
        return None

    # Deleting all turns and inserting up to three leads to every end that can be reached
    # without keeping a system turn; keeping one costs less than deleting it.
    for bound in range(rest[0], DELETE * len(turns) + 3 * INSERT + 1):
        edits = search(0, last, bound)
        if edits is not None:
            return bound, edits
    return None


def repaired(edits: str, turns: Iterator[tuple[str, str]], last: str = "") -> Iterator[tuple[str, str]]:
    """``role, text`` of the turns after the edits, which take the given turns one by one."""
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[DUE[last]]
        last = role[:1]
        yield role, text


class _Repair:
    """The best edits so far of one conversation, for each role that they may end with."""

    def __init__(self) -> None:
        # Last initial: cost, place among the others in ASCII order, edits so far, digest, any turn yet.
        self.ways = {"": (0, 0, None, hashlib.sha256(), False)}
        self.turns: list[tuple[str, str, int]] = []

    def add(self, role: str, text: str, least: int) -> None:
        if len(self.turns) == PIECE:
            self._close([("",), ("s",), ("u",), ("a",)], final=False)
        self.turns.append((role, text, least))

    def _close(self, goals: list[tuple[str, ...]], final: bool) -> None:
        shape = tuple((role[:1], least) for role, _, least in self.turns)
        best = []
        for goal in goals:
            found = []
            for last, (cost, place, *_) in self.ways.items():
                way = cheapest_edits(shape, last, goal, final)
                if way:
                    found.append((cost + way[0], place, way[1], last))
            if found:
                best.append((min(found), goal[0]))
        ways = {}
        order = sorted(found[1:3] for found, _ in best)
        for (cost, place, edits, last), end in best:
            _, _, before, digest, any_turn = self.ways[last]
            digest = digest.copy()
            for role, text in repaired(edits, iter([turn[:2] for turn in self.turns]), last):
                digest.update((("\n" if any_turn else "") + role + ":" + text).encode("utf-8", "surrogatepass"))
                any_turn = True
            ways[end] = (cost, order.index((place, edits)), (before, edits), digest, any_turn)
        self.ways, self.turns = ways, []

    def finish(self) -> tuple[int, str, str]:
        self._close([MAY_END], final=True)
        (cost, _, edits, digest, _), = self.ways.values()
        parts = []
        while edits:
            edits, part = edits
            parts.append(part)
        return cost, "".join(reversed(parts)), digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition and in order, with their faults.

    The search for repeats uses the same partitions, so the texts are shuffled once.
    """
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    number = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn)")
    trimmed = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(number > 1, "duplicate")
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def _report(rows: Iterator[tuple]) -> tuple:
    repair, faults = _Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    distinct = illegal = 0
    for _, turn, role, text, fault in rows:
        if turn is not None:
            turn = int(turn)
            first = turn if first is None else first
            distinct, last = distinct + (turn != last), turn
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        repair.add(role, text, CUT_OFF if fault == "truncated" else DELETE if fault else 0)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, *repair.finish()


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest edits and the digest of the repaired text.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken by ``turn``, those without one first, and equal ones by role
    and text.  A null role or text counts as one space.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` (role and
    text seen earlier) and ``truncated`` (no closing ``.``, ``!`` or ``?``)
    count turns by their first fault, ``illegal`` neighbours whose roles do not
    follow each other.  ``audit`` has the edits and ``cost`` their price.  The
    digest is over ``role:text`` of the repaired turns, joined by line feeds.
    An empty table gives no rows.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*[batch[name] for name in ("conv_id", "turn", "role", "text", "fault")]))
        found = []
        for name, own in groupby(rows, key=lambda row: row[0]):
            found.append((name, *_report(own)))
            if len(found) == 4096:
                yield pd.DataFrame(found)
                found = []
        yield pd.DataFrame(found, columns=range(9))

    ordered = _in_order(turns).select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault")
    found = ordered.mapInPandas(report, "conv_id string, " + REPORT)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns after the edits of their report, from position 0.

    A conversation's edits travel ahead of its turns in the same sorted stream.
    """
    edits = reports.select(F.col("conv_id").cast("string").alias("conv_id"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")], F.lit(1).alias("kind"))
    stream = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"]))
        found = []
        for name, own in groupby(rows, key=lambda row: row[0]):
            audit = next(own)[2]
            for position, turn in enumerate(repaired(audit, (row[1:] for row in own))):
                found.append((name, position, *turn))
                if len(found) == 4096:
                    yield pd.DataFrame(found)
                    found = []
        yield pd.DataFrame(found, columns=range(4))

    found = stream.select("conv_id", "role", "text").mapInPandas(apply, "conv_id string, position long, role string, text string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
