"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, and ends with the assistant. It may also be empty. The
edits are: keep a turn (K, free), change its role to user or assistant (R, 1),
delete it (D, 2) and insert an empty user or assistant turn (I, 5). Blank turns
and repeated ones must go. A turn that breaks off costs 5 more unless deleted.
Of several cheapest edit lists the one whose letters sort first counts.

The edits come from a Viterbi search over the place in the pattern. Its
survivors are leaves of one tree of edits. What the survivors share is settled:
it leaves the tree at once, so a long conversation runs through a task as a
stream, and only turns whose edits are still open stay in memory.

A conversation is in one task, in the order of ``turn``, missing ones first;
turns with the same number are put in order by role and text. A missing role or
text counts as empty, a missing ``conv_id`` as one more conversation. Repeated
turns are found by a join, not in the task. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.operators.joins import broadcast_if_small

BATCH_ROWS = 1000
BLANKS = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN_OFF = 5
ROLES = {"u": "user", "a": "assistant"}
# State (the last role's initial, empty before the first turn) -> the user or assistant turn that may follow.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
# From any state, at most two inserted turns allow all that another state allows.
MOST_BEHIND = 2 * COSTS["I"]
LEGAL = ("su", "ua", "au")

EDITS = ["conv_id", "turn", "edit", "role", "text", "old_role", "fault"]
SUMMARY = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
NUMBERS = {"conv_id", "turn", *SUMMARY[1:7]}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """A node of the search tree: one edit that follows its parent's."""

    __slots__ = ("parent", "children", "depth", "letter", "role", "turn")

    def __init__(self, parent: Edit | None, letter: str, role: str, turn: Turn | None):
        self.parent, self.letter, self.role, self.turn = parent, letter, role, turn
        self.children: list[Edit] = []
        self.depth = parent.depth + 1 if parent else 0
        if parent:
            parent.children.append(self)


def sorts_before(one: Edit, other: Edit) -> bool:
    """Compare the letters of two edit lists from where they part."""
    letters: tuple[list[str], list[str]] = ([], [])
    while one is not other:
        deeper = one.depth >= other.depth
        if deeper:
            letters[0].append(one.letter)
            one = one.parent
        else:
            letters[1].append(other.letter)
            other = other.parent
    return letters[0][::-1] < letters[1][::-1]


class Search:
    """The cheapest edit list that leads to each state, as ``state -> (cost, last edit)``."""

    def __init__(self) -> None:
        self.root = Edit(None, "", "", None)
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.root)}

    def _choose(self, options: list[tuple[str, int, Edit]]) -> None:
        """Keep the best option for each state, and of the tree only what leads to these."""
        best: dict[str, tuple[int, Edit]] = {}
        for state, cost, edit in options:
            held = best.get(state)
            if not held or cost < held[0] or cost == held[0] and sorts_before(edit, held[1]):
                best[state] = cost, edit
        least = min(cost for cost, _ in best.values())
        leaves = [edit for _, _, edit in options] + [edit for _, edit in self.best.values()]
        self.best = {s: b for s, b in best.items() if b[0] <= least + MOST_BEHIND}
        kept = {edit for _, edit in self.best.values()}
        for leaf in leaves:
            while not leaf.children and leaf.parent and leaf not in kept:
                leaf.parent.children.remove(leaf)
                leaf.parent, leaf = None, leaf.parent

    def _insert(self) -> None:
        """Allow an inserted turn here. Two in a row are never cheapest: deleting costs less."""
        options = [(state, cost, edit) for state, (cost, edit) in self.best.items()]
        for state, cost, edit in list(options):
            role = FOLLOWS[state]
            options.append((role, cost + COSTS["I"], Edit(edit, "I", ROLES[role], None)))
        self._choose(options)

    def add(self, turn: Turn) -> None:
        self._insert()
        options = []
        extra = BROKEN_OFF * (turn.fault == "truncated")
        initial = turn.role[:1]
        for state, (cost, edit) in self.best.items():
            options.append((state, cost + COSTS["D"], Edit(edit, "D", turn.role, turn)))
            if turn.fault in ("blank", "duplicate"):
                continue
            role = FOLLOWS[state]
            if initial == role or initial == "s" and state == "":
                options.append((initial, cost + extra, Edit(edit, "K", turn.role, turn)))
            if initial != role:
                options.append((role, cost + COSTS["R"] + extra, Edit(edit, "R", ROLES[role], turn)))
        self._choose(options)

    def finish(self) -> None:
        """Leave only the best list that ends in a final state."""
        self._insert()
        self._choose([("", cost, edit) for state, (cost, edit) in self.best.items() if state in FINAL])

    def settled(self) -> Iterator[Edit]:
        """Edits that all survivors share; they leave the tree."""
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits that repair one conversation, each as soon as it is certain."""
    search = Search()
    for turn in turns:
        search.add(turn)
        yield from search.settled()
    search.finish()
    yield from search.settled()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.int64() if name in NUMBERS else pa.string())
             for name, values in zip(names, zip(*part))], names)


def _turns(rows: Iterable[tuple]) -> Iterator[Turn]:
    """The turns of one conversation with the first fault of each."""
    before = None
    for _, turn, role, text, seen in rows:
        written = text.rstrip(BLANKS)
        if not written:
            fault = "blank"
        elif seen or (turn, role, text) == before:
            fault = "duplicate"
        else:
            fault = None if written[-1] in ".!?" else "truncated"
        before = turn, role, text
        yield Turn(turn, role, text, fault)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            for edit in cheapest_edits(_turns(rows)):
                turn, old_role, text, fault = edit.turn or (None, None, "", None)
                yield conv, turn, edit.letter, edit.role, text, old_role, fault

    return _batches(edits(), EDITS)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, those of one conversation together and in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each edit has its
    letter, the turn's ``role`` and ``text`` after it, the role before it
    (``old_role``, NULL if inserted) and the turn's ``fault``: blank, duplicate,
    truncated or NULL. A deleted turn shows what was deleted.
    """
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same, number = F.xxhash64("role", F.lit(0), "text"), F.struct("turn")
    repeated = (turns.groupBy(F.col("conv_id").alias("conv"), same.alias("same"))
                .agg(F.min(number).alias("first"), F.max(number).alias("last")).filter("first < last"))
    marked = turns.join(broadcast_if_small(repeated),
                        F.col("conv_id").eqNullSafe(F.col("conv")) & (same == F.col("same")), "left")
    seen = F.coalesce(number > F.col("first"), F.lit(False)).alias("seen")
    ordered = (marked.select("conv_id", "turn", "role", "text", seen)
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_repaired, ", ".join(f"{c} {'long' if c in NUMBERS else 'string'}" for c in EDITS))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        for conv, edits in groupby(_rows(batches), itemgetter(0)):
            faults, letters, digest = Counter(), bytearray(), hashlib.sha256()
            numbers, first, last, before, illegal, cost, gap = 0, None, None, None, 0, 0, ""
            for _, turn, letter, role, text, old_role, fault in edits:
                cost += COSTS[letter] + BROKEN_OFF * (fault == "truncated" and letter != "D")
                if letter != "D":
                    digest.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                letters += letter.encode()
                if letter == "I":
                    continue
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in LEGAL
                before = old_role[:1]
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            gaps = last - first + 1 - numbers if numbers else 0
            yield (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                   letters.decode(), digest.hexdigest())

    return _batches(conversations(), SUMMARY)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation: its missing turn numbers, faults, edits and a hash of the repaired text.

    ``edits`` comes straight from ``repair_turns``, whose order this relies on.
    ``illegal`` counts neighbours that may not follow each other before the repair.
    """
    return edits.mapInArrow(_summed, ", ".join(f"{c} {'long' if c in NUMBERS else 'string'}" for c in SUMMARY))
