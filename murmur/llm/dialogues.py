"""Repair of conversations: the cheapest edits that make their turns alternate.

A good conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Faulty turns are kept, given another role or deleted, and missing ones are inserted, at the least
total cost.

Spark brings each conversation into one task, sorted by turn, and a task reads it as a stream: the state
of a dynamic program goes on from one Arrow batch to the next. Its costs and the order of its ties, both
relative, take few values, so a step is looked up in a small table of steps made so far. What remains of
a turn is the number of its step. Those numbers and the texts go to spool files, which leave memory for disk
when a conversation is long; at its end the edits are read back from the numbers and applied to the texts.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ["blank", "duplicate", "truncated"]
PAIRS = {"su", "ua", "au"}

# States: what the repaired turns so far end with. A conversation may end in EMPTY or ASSISTANT.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
INSERTED = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

SPOOL_BYTES = 8 << 20
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20


class Steps:
    """Transitions of the dynamic program, numbered as they are first met.

    A position is a tuple with (cost, rank) or None for each state. Costs count from the cheapest state.
    Ranks order the edits so far as strings. They never end in an insertion, so as no string of edits of
    equally many turns begins another one, ranks and the letters added decide every later comparison.
    """

    START = ((0, 0), None, None, None)

    def __init__(self):
        self.known = {}
        self.moves = []

    def take(self, position, initial: str, fault: str):
        """(next position, cost added to all, number of the step) for one turn."""
        key = position, initial if initial in "sua" else "", fault
        if key not in self.known:
            after, added, moves = self._work_out(*key)
            self.known[key] = after, added, len(self.moves)
            self.moves.append(moves)
        return self.known[key]

    def _work_out(self, position, initial, fault):
        best = {}

        def offer(state, cost, rank, letters, origin):
            best[state] = min(best.get(state, (cost, rank, letters, origin)), (cost, rank, letters, origin))

        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, held in enumerate(position):
            if held is None:
                continue
            cost, rank = held
            offer(state, cost + DELETE_COST, rank, DELETE, state)
            if fault in ("blank", "duplicate"):
                continue
            # A second insertion before the same turn never pays: the state before both takes the turn as well.
            for before, at, more in (("", state, 0), (INSERT, NEXT[state, INSERTED[state]], INSERT_COST)):
                if initial and (at, initial) in NEXT:
                    offer(NEXT[at, initial], cost + more + extra, rank, before + KEEP, state)
                for role in "ua":
                    if (at, role) in NEXT:
                        offer(NEXT[at, role], cost + more + extra + REROLE_COST, rank, before + REROLE, state)
        least = min(b[0] for b in best.values())
        order = sorted({b[1:3] for b in best.values()})
        after = tuple((best[s][0] - least, order.index(best[s][1:3])) if s in best else None for s in range(4))
        return after, least, {s: (b[3], b[2]) for s, b in best.items()}

    @staticmethod
    def finish(position):
        """(cost, last state before closing insertions, those insertions) of the cheapest good end."""
        ends = []
        for state, held in enumerate(position):
            if held is not None:
                closing = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
                ends.append((held[0] + closing * INSERT_COST, held[1], INSERT * closing, state))
        cost, _, closing, state = min(ends)
        return cost, state, closing


class Conversation:
    """One conversation on its way through a task."""

    def __init__(self, key, steps: Steps):
        self.key, self.steps = key, steps
        self.position, self.cost, self.turns = Steps.START, 0, 0
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.distinct = 0
        self.numbers = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
        self.texts = tempfile.SpooledTemporaryFile(SPOOL_BYTES)

    def add(self, turn, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        self.position, added, number = self.steps.take(self.position, initial, fault)
        self.cost += added
        self.turns += 1
        self.numbers.write(number.to_bytes(4, "little"))
        pickle.dump((role, text), self.texts)
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in PAIRS:
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1

    def audit(self) -> str:
        """The edits in order; fixes `cost`."""
        more, state, closing = Steps.finish(self.position)
        self.cost += more
        edits, end = [closing], self.turns
        while end:
            start = max(0, end - (1 << 18))
            self.numbers.seek(4 * start)
            block = array("I", self.numbers.read(4 * (end - start)))
            for number in reversed(block):
                state, letters = self.steps.moves[number][state]
                edits.append(letters[::-1])
            edits = ["".join(edits)]
            end = start
        return edits[0][::-1]

    def repaired(self, audit: str) -> Iterator[tuple[str, str, str]]:
        """(role, text, edit) of every turn of the repaired conversation."""
        self.texts.seek(0)
        state = EMPTY
        for edit in audit:
            role, text = ("", "") if edit == INSERT else pickle.load(self.texts)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = {"u": "user", "a": "assistant"}[INSERTED[state]]
            state = NEXT[state, role[:1]]
            yield role, text, edit

    def summary(self, audit: str) -> tuple:
        digest, between = hashlib.sha256(), b""
        for role, text, _ in self.repaired(audit):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.key, gaps, *self.counts.values(), self.illegal, self.cost, audit, digest.hexdigest())

    def close(self) -> None:
        self.numbers.close()
        self.texts.close()


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Every conversation of a task once its last turn has been read, whatever batches it spans."""
    steps, current = Steps(), None
    for frame in frames:
        columns = [frame[c].tolist() for c in ("key", "turn", "numbered", "role", "text", "fault")]
        for key, turn, numbered, role, text, fault in zip(*columns):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                    current.close()
                current = Conversation(key, steps)
            current.add(turn if numbered else None, role, text, fault)
    if current is not None:
        yield current
        current.close()


def _in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns of a conversation in one task, in order, each with its first fault ('' for none)."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("string").alias("key"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                        F.col("turn").isNotNull().alias("numbered"), role.alias("role"), text.alias("text"))
    order = ["numbered", "turn"]
    # Both sorts use the partitions made here; the first one numbers equal turns.
    alike = Window.partitionBy("key", "role", "text").orderBy(*order)
    rows = rows.repartition("key").withColumn("copy", F.row_number().over(alike))
    solid = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    fault = (F.when(solid == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.withColumn("fault", fault).sortWithinPartitions("key", *order, "role", "text", "copy").drop("copy")


def _back(frame: DataFrame, turns: DataFrame) -> DataFrame:
    kind = turns.schema["conv_id"].dataType
    return frame.select(F.col("key").cast(kind).alias("conv_id"), *[c for c in frame.columns if c != "key"])


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, edit) of every turn after the repair of `turns` (conv_id, turn, role, text).

    `edit` tells how the turn got there: K kept, R given another role, I inserted with an empty text.
    Turns are taken by `turn` (nulls first), then role and text. Blank turns and those whose role and text
    came before are deleted. Null roles and texts are read as one space, so such a text is blank and
    such a role fits nowhere. Rows with a null conv_id form a conversation of their own; one of which
    nothing remains has no rows. Other columns are not read.
    """
    columns = ["key", "position", "role", "text", "edit"]

    def run(frames):
        rows = ((talk.key, at, *turn) for talk in _conversations(frames)
                for at, turn in enumerate(talk.repaired(talk.audit()), 1))
        yield from _in_batches(rows, columns)

    return _back(_sorted_turns(turns).mapInPandas(run, "key string, position long, role string, text string, edit string"), turns)


def audit(turns: DataFrame) -> DataFrame:
    """What `repair` finds and does, one row per conversation of `turns`.

    gaps: missing turn numbers; blank, duplicate, truncated: turns by their first fault; illegal: neighbours
    whose roles may not follow each other; cost and audit: the cheapest edits (K, R, D and I, in order;
    of equally cheap ones the first as text); repaired_sha256: digest of the repaired turns, as
    `role:text` lines.
    """
    columns = ["key", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def run(frames):
        yield from _in_batches((talk.summary(talk.audit()) for talk in _conversations(frames)), columns)

    numbers = ", ".join(f"{c} long" for c in columns[1:7])
    return _back(_sorted_turns(turns).mapInPandas(run, f"key string, {numbers}, audit string, repaired_sha256 string"), turns)
