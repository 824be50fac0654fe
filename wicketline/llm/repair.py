"""Repair of conversation structure by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Every row is kept, given another role or deleted, and empty turns may be inserted
anywhere. Blank rows and repeated ones must go; a row that breaks off costs extra unless deleted.
Of equally cheap repairs, the one whose edit letters come first in ASCII wins.

A conversation's rows arrive sorted by turn. A dynamic program over four states (nothing yet, and
after a system, user or assistant turn) carries two things per state from row to row and from
batch to batch: its cost above the cheapest state, and its place in the order of edit letters. A
state far above the cheapest can't win any more and is dropped, so the program only ever meets a
few different situations, and each is worked out once. What led to each state is noted in four
bytes a row. At the end of the conversation these notes are followed backwards and the edits
applied. Notes and rows of giant conversations go to temporary files of the task.

Defined results for odd input: null texts are blank; a null or unknown role can't be kept; null
turns come first, and equal turns are ordered by role and text; null keys are one conversation;
an empty table gives an empty one. Other columns are left out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketline.llm.ordered import digests, in_order

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\v\f\r"
LEGAL_PAIRS = ("su", "ua", "au")

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that comes next in each state, but for a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"u": USER, "a": ASSISTANT}
# Getting from any state to where any other stands costs at most an insertion and a deletion.
HOPELESS = COSTS[INSERT] + COSTS[DELETE]
NOTE_BYTES = 4
IN_MEMORY = 16 << 20
BLOCK = 1 << 16
ROWS_OUT = 5000

Situation = tuple[tuple[int, int, int], ...]  # (state, cost above the cheapest, rank of its letters)
OPENING: Situation = ((START, 0, 0),)


def _inserted(state: int) -> Iterator[tuple[int, int]]:
    """(insertions, state) that insertions can lead to without coming back to a state."""
    seen = []
    while state not in seen:
        yield len(seen), state
        seen.append(state)
        state = NEXT[state]


@lru_cache(maxsize=100_000)
def advance(before: Situation, initial: str, fault: str | None) -> tuple[Situation, bytes]:
    """The situation after one more row, and a note per state on how it was reached.

    A note holds the state before in its lowest two bits, then the number of insertions in front
    of the row, then the place of the row's edit in "KRD".
    """
    best: dict[int, tuple] = {}
    late = BROKEN_OFF if fault == TRUNCATED else 0
    for state, cost, rank in before:
        for inserts, at in _inserted(state):
            options = [(DELETE, at, 0)]
            if fault not in (BLANK, DUPLICATE):
                options.append((REROLE, NEXT[at], late))
                if initial == "s" and at == START:
                    options.append((KEEP, SYSTEM, late))
                elif INITIALS.get(initial) == NEXT[at]:
                    options.append((KEEP, NEXT[at], late))
            for edit, after, extra in options:
                total = cost + inserts * COSTS[INSERT] + COSTS[edit] + extra
                note = state | inserts << 2 | "KRD".index(edit) << 4
                found = (total, rank, INSERT * inserts + edit, note)
                if after not in best or found < best[after]:
                    best[after] = found
    least = min(b[0] for b in best.values())
    alive = sorted((s for s in best if best[s][0] <= least + HOPELESS), key=lambda s: best[s][1:3])
    notes = bytearray(NOTE_BYTES)
    for state in alive:
        notes[state] = best[state][3]
    return tuple((s, best[s][0] - least, rank) for rank, s in enumerate(alive)), bytes(notes)


def ending(situation: Situation) -> tuple[int, int]:
    """The state to end in, and the insertions behind the last row."""
    options = []
    for state, cost, rank in situation:
        for inserts, at in _inserted(state):
            if at in (START, ASSISTANT):
                options.append((cost + inserts * COSTS[INSERT], rank, INSERT * inserts, state))
    _, _, letters, state = min(options)
    return state, len(letters)


class Conversation:
    """The rows of one conversation so far, the notes on them, and where the program stands."""

    def __init__(self, key) -> None:
        self.key, self.situation, self.length = key, OPENING, 0
        self.rows, self.notes, self.edits = (SpooledTemporaryFile(IN_MEMORY) for _ in range(3))
        self.last = self.turn = None

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        self.situation, notes = advance(self.situation, role[:1], fault)
        illegal = self.last is not None and self.last[:1] + role[:1] not in LEGAL_PAIRS
        skipped = 0 if turn is None or self.turn is None else max(0, turn - self.turn - 1)
        self.notes.write(notes)
        pickle.dump((turn, role, text, fault, illegal, skipped), self.rows)
        self.length += 1
        self.last, self.turn = role, turn

    def repaired(self) -> Iterator[tuple]:
        """The edits in order, as rows of OUTPUT. Closes the conversation."""
        state, behind = self._choose()
        step = position = 0

        def edited(edit: str, role: str, text: str, turn=None, fault=None, illegal=False, skipped=0) -> tuple:
            nonlocal step, position
            late = BROKEN_OFF if fault == TRUNCATED and edit != DELETE else 0
            at = None if edit == DELETE else position
            row = self.key, step, at, turn, edit, role, text, fault, illegal, skipped, COSTS[edit] + late
            step, position = step + 1, position + (edit != DELETE)
            return row

        self.rows.seek(0)
        self.edits.seek(0)
        for _ in range(self.length):
            note = self.edits.read(1)[0]
            for _ in range(note >> 2 & 3):
                state = NEXT[state]
                yield edited(INSERT, ROLES[state], "")
            turn, role, text, fault, illegal, skipped = pickle.load(self.rows)
            edit = "KRD"[note >> 4]
            if edit == REROLE:
                role = ROLES[NEXT[state]]
            if edit != DELETE:
                state = SYSTEM if role[:1] == "s" else NEXT[state]
            yield edited(edit, role, text, turn, fault, illegal, skipped)
        for _ in range(behind):
            state = NEXT[state]
            yield edited(INSERT, ROLES[state], "")
        for file in (self.rows, self.notes, self.edits):
            file.close()

    def _choose(self) -> tuple[int, int]:
        """Follow the notes back from the best end, a block at a time, and write down one per row.

        Returns the state at the start and the insertions behind the last row.
        """
        state, behind = ending(self.situation)
        for start in range((self.length - 1) // BLOCK * BLOCK, -1, -BLOCK):
            self.notes.seek(start * NOTE_BYTES)
            notes = self.notes.read(BLOCK * NOTE_BYTES)
            chosen = bytearray(len(notes) // NOTE_BYTES)
            for i in range(len(chosen) - 1, -1, -1):
                chosen[i] = notes[i * NOTE_BYTES + state]
                state = chosen[i] & 3
            self.edits.seek(start)
            self.edits.write(chosen)
        return state, behind


OUTPUT = (
    "key string, step long, position long, turn long, edit string, role string, text string, fault string, "
    "illegal boolean, skipped long, cost long"
)


def _repeats(rows: DataFrame) -> DataFrame:
    """Number the rows of equal role and text in a conversation from 1."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")))


def _fault() -> Column:
    """A row's first fault: it is blank, repeats an earlier row, or breaks off."""
    told = F.rtrim(F.col("text"), F.lit(WHITE))
    return (
        F.when(told == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
        .when(~F.right(told, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )


def _edits(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """All edits of conversations whose rows arrive in order."""
    current = None
    for frame in frames:
        for owner, turn, role, text, fault in frame.itertuples(index=False, name=None):
            if current is None or current.key != owner:
                if current is not None:
                    yield from current.repaired()
                current = Conversation(owner)
            current.add(None if turn is None else int(turn), role, text, fault)
    if current is not None:
        yield from current.repaired()


def _run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edits = _edits(frames)
    while block := list(islice(edits, ROWS_OUT)):
        yield pd.DataFrame(block, dtype=object, columns=[c.split()[0] for c in OUTPUT.split(", ")])


def repair(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per edit, in the order of ``step``: the repaired turns, and deleted rows as they were.

    ``position`` counts the repaired turns from 0 and is null for deleted rows. ``illegal`` marks a
    row that may not follow the one before it, ``skipped`` the turn numbers missing in front of it;
    both are about the rows given, not the repaired ones.
    """
    rows = conversations.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))],
    )
    ordered = in_order(_repeats(rows), "key", "turn", "role", "text", "nth")
    # Numbers go to pandas as text: it would turn a column with nulls into inexact ones.
    told = ordered.select(F.col("key").cast("string"), F.col("turn").cast("string"), "role", "text", _fault().alias("fault"))
    return told.mapInPandas(_run, OUTPUT).withColumn("key", F.col("key").cast(conversations.schema[key].dataType))


def summary(edits: DataFrame) -> DataFrame:
    """Per conversation: its faults, what its repair cost, its edit letters, and a digest of the result."""
    line = F.concat(F.when(F.col("position") > 0, "\n").otherwise(""), "role", F.lit(":"), "text")
    told = edits.withColumns(
        {f: F.col("fault").eqNullSafe(f).cast("long") for f in (BLANK, DUPLICATE, TRUNCATED)}
        | {"illegal": F.col("illegal").cast("long"), "repaired": F.when(F.col("position").isNotNull(), line)}
    )
    sums = (BLANK, DUPLICATE, TRUNCATED, "illegal", "skipped", "cost")
    return digests(told, "key", "step", hashed=["repaired"], whole=["edit"], summed=sums)
