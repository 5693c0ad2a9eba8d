"""Repair of conversations against a plain search through all edits. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from pacehouse.llm import conversation_repair
from pacehouse.llm.conversation_repair import repair_conversations, transcript_digests

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("ua", "u"): "u", ("u", "a"): "ua"}
SCHEMA = "conv_id long, turn long, role string, text string, at string, fault int, times int"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        core = text.strip(" \t\n\v\f\r")
        found.append("blank" if not core else "duplicate" if (role, text) in seen
                     else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and lines of the cheapest repair, by Dijkstra over (cost, audit)."""
    faults, done, heap = faults_of(turns), set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "ua"):
            return cost, audit, lines

        def push(price, letter, role, text, further):
            if (state, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + price, audit + letter, further, NEXT[state, role[:1]],
                                      lines + (f"{role}:{text}",)))

        for role in ("user", "assistant"):
            push(3, "I", role, "", at)
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))
            if faults[at] in (None, "truncated"):
                _, own, text = turns[at]
                extra = 3 if faults[at] else 0
                push(extra, "K", own, text, at + 1)
                for role in ("user", "assistant"):
                    push(3 + extra, "R", role, text, at + 1)


def expected(turns):
    turns = sorted(((turn, role or " ", text if text is not None else " ")
                    for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults = faults_of(turns)
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            digest)


@pytest.mark.parametrize("piece_bits", [1, 10])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    rng = random.Random(piece_bits)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", None, " \t\n", "Done. \n", "Fine.", "So what?"]
    conversations = {n: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
                         for _ in range(rng.randint(1, 9))] for n in range(60)}
    conversations[60] = [(1, "user", "The same again.")] * 5
    conversations[61] = [(n, "user", "Hello.") for n in range(40)]
    rows = [(key, *turn, "x", 1, 2) for key, turns in conversations.items() for turn in turns]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repair.turns).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = {r["conv_id"]: (*(r[n] for n in names), digests.get(r["conv_id"]))
             for r in repair.conversations.collect()}
    assert found == {key: expected(turns) for key, turns in conversations.items()}


def test_no_turns_and_very_long_ones(spark):
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.conversations.isEmpty() and transcript_digests(empty.turns).isEmpty()
    text = "long " * 400_000 + "end."
    rows = [(1, 0, "user", text, None, None, None), (None, 0, "user", "Hi.", None, None, None)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {(r["conv_id"], r["audit"]) for r in repair.conversations.collect()} == {
        (1, "KI"), (None, "KI")}
    assert repair.turns.where("conv_id = 1").orderBy("step").first()["text"] == text
