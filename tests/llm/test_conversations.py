"""Conversation repairs against a search over all edits. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from postlens.llm import conversations
from postlens.llm.conversations import conversation_edits, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, digest int"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
STRUCTURE = re.compile(r"(s?(ua)+)?")


def could_grow(initials):
    return any(STRUCTURE.fullmatch(initials + rest) for rest in ("", "a", "ua"))


def in_order(rows):
    """Messages of one conversation; equal turns follow role and digest."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    return sorted(rows, key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).hexdigest()))


def expected_row(conv_id, rows):
    """The report by trying edits in order of cost, then of initials."""
    messages, seen, faults = in_order(rows), set(), []
    for _, role, text in messages:
        words = text.split()
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1][-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, kept = heappop(heap)
        if at == len(messages) and STRUCTURE.fullmatch(initials):
            break
        state = at, initials[-1:]
        if state in done:
            continue
        done.add(state)
        steps = [("I", 0, r, "") for r in ("user", "assistant")]
        if at < len(messages):
            _, role, text = messages[at]
            steps.append(("D", 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                steps += [("K", 1, role, text), ("R", 1, "user", text), ("R", 1, "assistant", text)]
        for edit, used, role, text in steps:
            more = COSTS[edit] + (used and edit != "D" and faults[at] == "truncated")
            grown = initials + (role[:1] if role else "")
            if (role is None or role) and could_grow(grown):
                heappush(heap, (cost + more, audit + edit, at + used, grown, kept if role is None else (*kept, f"{role}:{text}")))
    turns = {t for t, _, _ in messages if t is not None}
    starts = [role[:1] for _, role, _ in messages]
    return (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:], strict=False)), cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up(count, longest=9):
    rnd = random.Random(11)
    texts = ["Hello there.", "Why?", "cut off in the", " \n", "", None, "Yes!\t", "No.", "Etwas "]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "System"]
    return [(conv, rnd.choice([None, *range(7)]), rnd.choice(roles), rnd.choice(texts), 1)
            for conv in range(count) for _ in range(rnd.randrange(1, longest))]


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_repairs_are_cheapest_and_first(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = made_up(250)
    chats = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r) for r in repair_report(chats, chats).collect()}
    assert len(found) == 250
    for conv in range(250):
        assert found[conv] == expected_row(conv, [r for r in rows if r[0] == conv])


def test_conversations_longer_than_a_batch(spark):
    """State must go on from one Arrow batch and one block to the next."""
    count, size = 3000, "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.", 0) for i in range(count) if i not in (100, 2000)]
    rows += [(None, 0, "user", "Hi.", 0)]
    before = spark.conf.get(size)
    spark.conf.set(size, "128")
    try:
        edits = conversation_edits(spark.createDataFrame(rows, SCHEMA)).where("conv_id = '1'").collect()
        missing = [i for i, e in enumerate(edits) if e.edit == "I"]
        assert [e.edit for e in edits].count("K") == count - 2
        assert missing == [100, 2000]
    finally:
        spark.conf.set(size, before)


def test_conversations_without_messages(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    nothing = hashlib.sha256(b"").hexdigest()
    found = repair_report(spark.createDataFrame([], SCHEMA), ids).collect()
    assert {tuple(r) for r in found} == {(i, 0, 0, 0, 0, 0, 0, "", nothing) for i in (1, None)}
    assert len(found) == 2
