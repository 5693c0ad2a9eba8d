"""Conversations whose turns lack, repeat or mix up their roles, put right at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. A generalised LR parser reads the turns. Besides taking a turn as it is, it may
delete it, give it another role or insert an empty one, each at a price. All ways of reading
share one graph-structured stack, in which equal stack tops merge and the cheapest way stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacehouse.llm.common import slices, stored

ROLES = {"u": "user", "a": "assistant"}
LEGAL_STEPS = ("su", "ua", "au")
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# The parser's states, named by the top of the stack: nothing yet, a system turn, a user's turn,
# or complete pairs. An assistant's turn on a user's one completes a pair, which is reduced at
# once with the pairs below it. What may follow depends on the top alone.
EMPTY, SYSTEM, USER, PAIRS = "", "s", "u", "p"
STATES = (EMPTY, SYSTEM, USER, PAIRS)
GOTO = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER,
        (USER, "a"): PAIRS}
# Turns that must still be inserted before a conversation may end.
CLOSING = {EMPTY: 0, SYSTEM: 2, USER: 1, PAIRS: 0}

# Turns are read in pieces of at most 2 to the power of so many, which bounds a task's work on
# one conversation.
PIECE_BITS = 10
# Edits that a task hands over at a time.
BATCH_ROWS = 10_000
BLANKS = " \t\n\v\f\r"


@dataclass(frozen=True, order=True)
class Reading:
    """One way to reach a stack top: its price, and the initials of its edits in order."""

    cost: int = 0
    audit: str = ""

    def then(self, cost: int, letters: str) -> "Reading":
        return Reading(self.cost + cost, self.audit + letters)


Stack = dict[str, Reading]


def _merge(tops: Stack, state: str | None, reading: Reading) -> bool:
    """Add a stack top; of equal tops the cheaper reading stays, then the one first in order."""
    if state is None or (state in tops and tops[state] <= reading):
        return False
    tops[state] = reading
    return True


def inserted(tops: Stack) -> Stack:
    """The stack tops that can also be reached by inserting turns."""
    tops = dict(tops)
    waiting = list(tops)
    while waiting:
        state = waiting.pop()
        for initial in ROLES:
            further = GOTO.get((state, initial))
            if _merge(tops, further, tops[state].then(INSERT, "I")):
                waiting.append(further)
    return tops


def read_turn(tops: Stack, initial: str, fault: str | None, times: int) -> Stack:
    """The stack tops after one more turn, which may stand there several `times`.

    Blank and duplicate turns must go, and so must every repetition.
    """
    deleted = times if fault in ("blank", "duplicate") else times - 1
    after: Stack = {}
    for state, reading in inserted(tops).items():
        _merge(after, state, reading.then(DELETE * times, "D" * times))
        if deleted < times:
            extra, rest = UNFINISHED * (fault == "truncated"), "D" * deleted
            _merge(after, GOTO.get((state, initial)),
                   reading.then(extra + DELETE * deleted, "K" + rest))
            for role in ROLES:
                _merge(after, GOTO.get((state, role)),
                       reading.then(REROLE + extra + DELETE * deleted, "R" + rest))
    return after


def read_piece(turns: list[dict], entries: Iterable[str]) -> list[dict]:
    """The cheapest way from each entry state to each state in which the piece may end."""
    ways = []
    for entry in entries:
        tops: Stack = {entry: Reading()}
        for turn in turns:
            tops = read_turn(tops, turn["initial"], turn["fault"], turn["times"])
        ways += [{"entry": entry, "exit": end, "cost": found.cost, "audit": found.audit}
                 for end, found in tops.items()]
    return ways


def cheapest_path(pieces: list[list[dict]]) -> tuple[int, list[str]]:
    """The price of a whole conversation's repair, and the audit of each of its pieces.

    `pieces` holds the ways through each piece. Closing insertions belong to the last one.
    """
    tops: Stack = {EMPTY: Reading()}
    steps: list[dict[str, dict]] = []
    for ways in pieces:
        after: Stack = {}
        chosen = {}
        for way in ways:
            if way["entry"] in tops and _merge(after, way["exit"], tops[way["entry"]].then(
                    way["cost"], way["audit"])):
                chosen[way["exit"]] = way
        tops = after
        steps.append(chosen)
    best, state = min((found.then(INSERT * CLOSING[end], "I" * CLOSING[end]), end)
                      for end, found in tops.items())
    audits = []
    closing = "I" * CLOSING[state]
    for chosen in reversed(steps):
        audits.append(chosen[state]["audit"] + closing)
        state, closing = chosen[state]["entry"], ""
    return best.cost, audits[::-1]


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with how often they occur and their first fault, if any."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # Repeated rows are counted before they are dealt out.
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(
        F.count(F.lit(1)).alias("times"))
    keyed = counted.select("*", F.struct(F.col("turn").isNotNull(), "turn").alias("place"),
                           F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
                           .alias("said"))
    first = keyed.groupBy(F.col("conv_id").alias("first_conv_id"), F.col("said").alias(
        "first_said")).agg(F.min("place").alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("first_conv_id")) & (
        F.col("said") == F.col("first_said"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return keyed.join(first, same).select(
        "conv_id", "turn", "role", "text", "times",
        F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated").alias("fault"))


def read_pieces(ordered: DataFrame) -> DataFrame:
    """Each conversation's share of each piece, with all ways to read it."""
    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, at long, illegal long, roles array<string>, times array<long>, "
              "ways array<struct<entry: string, exit: string, cost: long, audit: string>>")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read(piece: pa.Table) -> pa.Table:
        found: list[dict] = []
        for conv_id, own in groupby(piece.sort_by("at").to_pylist(), lambda t: t["conv_id"]):
            turns = list(own)
            roles = [turn["initial"] for turn in turns]
            times = [turn["times"] for turn in turns]
            # Only the first conversation of a piece can have begun before it.
            ways = read_piece(turns, (EMPTY,) if found else STATES)
            found.append({"conv_id": conv_id, "at": turns[0]["at"], "roles": roles,
                          "illegal": illegal_steps(roles) + sum(times) - len(times),
                          "times": times, "ways": ways})
        return pa.Table.from_pylist(found, arrow_schema)

    return ordered.select(
        "conv_id", "at", F.left("role", F.lit(1)).alias("initial"), "fault", "times",
        F.shiftright("at", PIECE_BITS).alias("piece")).groupBy("piece").applyInArrow(read, schema)


def illegal_steps(roles: list[str]) -> int:
    return sum(one + other not in LEGAL_STEPS for one, other in zip(roles, roles[1:]))


def edits(audit: str, state: str, piece: dict) -> Iterator[tuple[str, int | None, str | None, str]]:
    """(letter, number of its turn, new role, state after it) for each edit of a piece."""
    turns = ((piece["at"] + n, role) for n, role in enumerate(piece["roles"])
             for _ in range(piece["times"][n]))
    for letter in audit:
        at, initial = (None, None) if letter == "I" else next(turns)
        if letter in "IR":
            initial = next(role for role in ROLES if (state, role) in GOTO)
        if letter != "D":
            state = GOTO[state, initial]
        yield letter, at, ROLES[initial] if letter in "IR" else None, state


def link_pieces(pieces: DataFrame) -> DataFrame:
    """The edits of each conversation in order of `step`, after a row 0 that sums them up."""
    kind = pieces.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, step long, edit string, at long, role string, "
              "illegal long, cost long")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def repaired(parts: list[dict]) -> Iterator[tuple]:
        conv_id, state, step = parts[0]["conv_id"], EMPTY, 0
        cost, audits = cheapest_path([part["ways"] for part in parts])
        illegal = sum(part["illegal"] for part in parts) + sum(
            illegal_steps([one["roles"][-1], other["roles"][0]])
            for one, other in zip(parts, parts[1:]))
        yield conv_id, step, "".join(audits), None, None, illegal, cost
        for part, audit in zip(parts, audits):
            for letter, at, role, state in edits(audit, state, part):
                step += 1
                yield conv_id, step, letter, at, role, None, None

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = (row for _, parts in groupby(rows, lambda part: part["conv_id"])
                 for row in repaired(list(parts)))
        while some := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*some), arrow_schema)],
                schema=arrow_schema)

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        link, schema)


@dataclass
class Repair:
    """What `repair_conversations` returns.

    `conversations`: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of each
    conversation. `turns`: the turns of the repaired conversations (conv_id, step, edit, role,
    text), which are in order of `step`.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Count the faults of conversations and repair them at the least cost.

    `turns` has conv_id, turn, role and text; other columns are not read. A conversation's turns
    are taken by `turn`, NULL first, and equal numbers by role and text. NULL roles and texts
    count as one blank; rows without a conv_id are one conversation. A turn's first fault counts:
    `blank`, `duplicate` (role and text stood there earlier) or `truncated` (it doesn't end in
    `.`, `!` or `?`). `gaps` counts the turn numbers left out, `illegal` the neighbours whose
    roles don't follow each other. An empty table gives empty ones.

    Edits: K keeps a turn at no cost, R makes it the user's or the assistant's (3), D deletes it
    (4), which blank and duplicate turns require, and I inserts an empty turn (3). A truncated
    turn that stays adds 3. `audit` holds the letters of the cheapest edits in order; of equally
    cheap ones it is the first in ASCII order.

    Turns are read in pieces of bounded length, for each state in which a piece may start, and
    then linked. So many tasks share a very long conversation; only its edits, whose letters are
    one value, come together in one place.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = faulty_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    # Range partitions are in order, and so are the rows in each; hence these numbers are, too.
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")
    found = stored(link_pieces(read_pieces(ordered)), "repairs")

    several = F.col("times") - 1
    faults = ordered.groupBy("conv_id", "turn").agg(
        F.sum(F.when(F.col("fault") == "blank", F.col("times")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col(
            "times")).otherwise(several)).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    sums = found.where("step = 0").select(
        F.col("conv_id").alias("repaired"), "illegal", "cost", F.col("edit").alias("audit"))
    conversations = faults.join(sums, F.col("conv_id").eqNullSafe(F.col("repaired"))).drop(
        "repaired")

    texts = ordered.select("at", F.col("role").alias("own_role"), "text")
    kept = found.where("step > 0 and edit != 'D'").join(texts, "at", "left").select(
        "conv_id", "step", "edit", F.coalesce("role", "own_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(conversations, kept)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, as (conv_id, sha256).

    A digest has to be taken from start to end, so one task reads a conversation, a few turns at a
    time. Conversations without a turn give no row.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, sha256 string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch, 2)
                for row in zip(part.column(0).to_pylist(), part.column(2).to_pylist()))
        found = []
        for conv_id, lines in groupby(rows, lambda row: row[0]):
            whole = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                whole.update(b"\n" + line)
            found.append({"conv_id": conv_id, "sha256": whole.hexdigest()})
        yield pa.RecordBatch.from_pylist(found, arrow_schema)

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").cast("binary"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digest, schema)
