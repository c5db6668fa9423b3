"""Repairs conversations so that user and assistant take turns, with the cheapest edits.

A repaired conversation is empty, or a run of user and assistant pairs that a
system row may open.  Rows are kept (cost 0), given another role (1) or deleted (2),
and empty rows are inserted (5).  Blank and repeated rows must go; a row that breaks
off in mid-sentence costs 5 more where it stays.

Spark deals rows by conversation and sorts each by turn.  A task reads them as a
stream and carries, from one Arrow batch to the next, only the cheapest way to each
of four states: nothing kept yet, and a last row of system, user or assistant.  For
every row it notes which step of that search it took, four bytes; at the
conversation's end it follows the notes back and then deals out the edits.  Notes and
rows that outgrow their memory go to an unnamed scratch file of the task.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelwise.llm.columns import SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_WHITE = " \t\n\x0b\f\r"
_NAMES = {"u": "user", "a": "assistant"}

#: States by the initial of the last row that stays; the number is the state's place in a search step.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Bytes of a conversation that a task keeps in memory.
MEMORY = 64 << 20


def _next_role(state: int) -> str:
    """Initial of the row that may be inserted after ``state``."""
    return "a" if state == USER else "u"


def _after_inserts(state: int) -> Iterator[tuple[int, int]]:
    """Each state that inserting rows after ``state`` can reach, with the number of rows."""
    seen, n = set(), 0
    while state not in seen:
        yield state, n
        seen.add(state)
        state, n = FOLLOWS[state, _next_role(state)], n + 1


class Search:
    """The cheapest edits of a conversation, row by row.

    A front has, for each state, the cost of its cheapest edits (above the lowest of
    all) and the rank of their letters in alphabetical order, or None where no edits
    lead there.  Only a few hundred fronts exist, so every step is worked out once.
    """

    def __init__(self):
        self.fronts: dict[tuple, int] = {}
        self.steps: dict[tuple[int, str, str], int] = {}
        self.taken: list[tuple[int, int, list]] = []  # each step: next front, rise of the lowest cost, and where each state came from
        self.first = self._number(((0, 0), None, None, None))

    def _number(self, front: tuple) -> int:
        return self.fronts.setdefault(front, len(self.fronts))

    def step(self, front: int, initial: str, fault: str | None) -> int:
        """Number of the step that a row with this ``initial`` and ``fault`` takes from ``front``."""
        key = front, initial, fault or ""
        if key not in self.steps:
            self.steps[key] = len(self.taken)
            self.taken.append(self._work_out(list(self.fronts)[front], initial, fault))
        return self.steps[key]

    def _work_out(self, front: tuple, initial: str, fault: str | None) -> tuple[int, int, list]:
        best: list[tuple | None] = [None] * 4
        for state, known in enumerate(front):
            if known is None:
                continue
            cost, rank = known
            ways = [(cost + 2, rank, DELETE, state, state)]
            if fault not in (BLANK, DUPLICATE):
                cost += 5 if fault == TRUNCATED else 0
                for here, n in _after_inserts(state):
                    for role, price, edit in ((initial, 0, KEEP), ("u", 1, REROLE), ("a", 1, REROLE)):
                        if (here, role) in FOLLOWS:
                            ways.append((cost + 5 * n + price, rank, INSERT * n + edit, FOLLOWS[here, role], state))
            for way in ways:
                if best[way[3]] is None or way < best[way[3]]:
                    best[way[3]] = way
        letters = sorted({way[1:3] for way in best if way})
        low = min(way[0] for way in best if way)
        after = tuple(way and (way[0] - low, letters.index(way[1:3])) for way in best)
        return self._number(after), low, [way and (way[4], way[2]) for way in best]

    def end(self, front: int) -> tuple[int, int]:
        """State and number of last inserts that end the conversation at the lowest cost."""
        found = []
        for state, known in enumerate(list(self.fronts)[front]):
            if known is not None:
                found += [(known[0] + 5 * n, known[1], INSERT * n, state, n) for last, n in _after_inserts(state) if last in (START, ASSISTANT)]
        return min(found)[3:]


@functools.cache
def _search() -> Search:
    return Search()


class Repair:
    """One conversation on its way through: takes rows in order, then gives them back with their edits."""

    def __init__(self, conversation: str | None, memory: int):
        self.conversation, self.search = conversation, _search()
        self.front = self.search.first
        self.rows = tempfile.SpooledTemporaryFile(memory)
        self.notes = tempfile.SpooledTemporaryFile(memory)

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        step = self.search.step(self.front, role[:1], fault)
        self.front = self.search.taken[step][0]
        self.notes.write(step.to_bytes(4, "little"))
        pickle.dump((turn, role, text, fault), self.rows)

    def _trace(self, state: int) -> None:
        """Go back through the notes and add to each step the state that it ends in."""
        at = self.notes.tell()
        while at:
            size = min(at, 1 << 20)
            at -= size
            self.notes.seek(at)
            steps = np.frombuffer(self.notes.read(size), "<u4").tolist()
            for i in range(len(steps) - 1, -1, -1):
                before = self.search.taken[steps[i]][2][state][0]
                steps[i] = steps[i] * 4 + state
                state = before
            self.notes.seek(at)
            self.notes.write(np.array(steps, "<u4").tobytes())

    def edited(self) -> Iterator[tuple]:
        """``conversation, turn, role, text, fault, initial, edit`` of all rows, the inserted ones in their places."""
        state, last = self.search.end(self.front)
        self._trace(state)
        self.notes.seek(0)
        self.rows.seek(0)
        here = START
        while chunk := self.notes.read(1 << 20):
            for noted in np.frombuffer(chunk, "<u4").tolist():
                turn, role, text, fault = pickle.load(self.rows)
                after = noted % 4
                *inserts, edit = self.search.taken[noted // 4][2][after][1]
                for _ in inserts:
                    yield self._inserted(here)
                    here = FOLLOWS[here, _next_role(here)]
                yield self.conversation, turn, _NAMES["u" if after == USER else "a"] if edit == REROLE else role, text, fault, role[:1], edit
                here = after
        for _ in range(last):
            yield self._inserted(here)
            here = FOLLOWS[here, _next_role(here)]
        self.rows.close()
        self.notes.close()

    def _inserted(self, state: int) -> tuple:
        return self.conversation, None, _NAMES[_next_role(state)], "", None, None, INSERT


_EDITED = ["conversation", "turn", "role", "text", "fault", "initial", "edit"]


def _edits(batches: Iterator[pd.DataFrame], memory: int) -> Iterator[tuple]:
    """Rows in order of conversation and turn to the same rows with their edits; a conversation may span batches."""
    current = None
    for batch in batches:
        for conversation, *row in zip(*(batch[c] for c in ("conversation", "turn", "role", "text", "fault"))):
            if current is None or current.conversation != conversation:
                if current:
                    yield from current.edited()
                current = Repair(conversation, memory)
            current.add(*row)
    if current:
        yield from current.edited()


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of at most 10,000 rows and about ``size`` characters of text."""
    ready, held = [], 0
    for row in rows:
        ready.append(row)
        held += len(row[3])
        if len(ready) == 10_000 or held > size:
            yield pd.DataFrame(ready, columns=columns)
            ready, held = [], 0
    if ready:
        yield pd.DataFrame(ready, columns=columns)


def fault(text: Column, copy: Column) -> Column:
    """The first fault of a row: no visible character, said before in the conversation, or no full stop at the end."""
    bare = F.rtrim(text, F.lit(_WHITE))
    ends = F.substring(bare, -1, 1).isin(".", "!", "?")
    return F.when(F.length(bare) == 0, BLANK).when(copy > 1, DUPLICATE).when(~ends, TRUNCATED)


def repair(conversations: DataFrame, memory: int = MEMORY) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` with the edits that repair their conversation at the lowest cost.

    Returns ``conversation, turn, role, text, fault, initial, edit``: every row in
    order of turn, with its new role and the initial of its old one, and the inserted
    rows without a turn.  ``edit`` is K, R, D or I; leaving out the rows with D gives the
    repaired conversation.  Among equally cheap edits the alphabetically first win.
    The rows of a conversation stand together and in order within a partition.

    ``conversation`` and ``turn`` are text.  NULL roles and texts count as one space, a
    NULL turn comes first, and rows of one turn stand in order of role and text.  Rows
    with a NULL ``conv_id`` are one conversation.  Other columns are left out.
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(said)).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    rows = rows.select(F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("string").alias("turn"), "role", "text",
                       fault(F.col("text"), F.col("copy")).alias("fault"))
    return rows.mapInPandas(lambda batches: _frames(_edits(batches, memory), _EDITED), ", ".join(f"{c} string" for c in _EDITED))


class _Report:
    """Figures of one repaired conversation, gathered row by row."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn: str | None, role: str, text: str, fault: str | None, initial: str | None, edit: str) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, self.first or turn, turn
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        self.cost += {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}[edit] + (5 if fault == TRUNCATED and edit != DELETE else 0)
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self, conversation: str | None) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


_REPORTED = ["conversation", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned: its faults, and what the repair did.

    ``gaps`` counts missing turns between the first and the last, ``illegal`` the
    neighbours whose roles do not follow each other, both before the repair; ``audit`` is
    the letters of all edits in order, and ``repaired_sha256`` the digest of the lines
    ``role:text`` that remain.  ``conversation`` is text, as in ``repaired``.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, figures, ready = None, None, []
        for batch in batches:
            for conversation, *row in zip(*(batch[c] for c in _EDITED)):
                if figures is None or name != conversation:
                    if figures:
                        ready.append(figures.row(name))
                    name, figures = conversation, _Report()
                figures.add(*row)
            yield pd.DataFrame(ready, columns=_REPORTED)
            ready = []
        if figures:
            yield pd.DataFrame([figures.row(name)], columns=_REPORTED)

    counts = ", ".join(f"{c} long" for c in _REPORTED[1:7])
    return repaired.mapInPandas(summed, f"conversation string, {counts}, audit string, repaired_sha256 string")
