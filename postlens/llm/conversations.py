"""Repair the structure of chat conversations at the least cost.

A conversation should be an optional system message and then user and assistant messages in turn. Faulty messages are
deleted, roles corrected and missing messages inserted so that the whole costs least. Two passes over sorted rows do it,
and neither ever holds a conversation:

1. Short facts about the messages arrive sorted by conversation, last turn first. For each structural state, a dynamic
   program carries the least cost of all that follows from one Arrow batch to the next. Its choices go out as compact
   back-pointers, two bytes a message, in blocks that become rows of their own.
2. Messages and blocks are sorted together, first turn first. Following the pointers gives every edit in order.

Blocks travel through Spark's shuffle instead of local files, so they survive lost executors like any other row.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import WHITE_SPACE

#: Messages of a block of back-pointers, and rows of a frame that goes back to Spark.
BLOCK, AT_ONCE = 1 << 16, 4096
#: Structural states: nothing yet, or the role of the last message. NEXT: where a message's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: State after the user or assistant message that can always follow, and the least cost of ending in a state.
TURN, ENDING = (USER, USER, ASSISTANT, USER), (0, 4, 2, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Delete, insert, keep, change the role: in the order of their initials, so that the least initial wins a tie.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS, COSTS = "DIKR", (3, 2, 0, 2)
FAULTS = ("", "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3


@lru_cache(maxsize=4096)
def choices(after: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Least cost from each state on, given the costs after this message, and each state's first edit (2 bits each)."""
    best, late = [], fault == TRUNCATED
    for state in range(4):
        options = [(COSTS[DELETE] + after[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            options.append((COSTS[REROLE] + late + after[TURN[state]], REROLE))
            if initial in NEXT[state]:
                options.append((COSTS[KEEP] + late + after[NEXT[state][initial]], KEEP))
        best.append(min(options))
    for _ in range(3):  # an inserted message leads to another state before the same message
        best = [min(own, (COSTS[INSERT] + best[TURN[state]][0], INSERT)) for state, own in enumerate(best)]
    return tuple(cost for cost, _ in best), sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].tolist() for c in batch), strict=True)


def _frames(rows: Iterator[tuple], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, AT_ONCE)):
        yield pd.DataFrame(part, columns=list(columns), dtype=object)


def _pointers(facts: Iterator[tuple]) -> Iterator[tuple]:
    """Blocks of back-pointers for one conversation, from facts that begin with its last message."""
    costs, codes, number = ENDING, [], 0
    for conv_id, turn, role, digest, fault, copies, is_first in facts:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        for copy in range(copies, 0, -1):
            own = fault if fault == BLANK or (is_first and copy == 1) else DUPLICATE
            costs, edits = choices(tuple(c - min(costs) for c in costs), initial, own)
            codes.append(edits | own << 8)
        if len(codes) >= BLOCK:
            yield conv_id, turn, role, digest, number, np.array(codes[::-1], dtype="<u2").tobytes()
            codes, number = [], number - 1
    if codes:
        yield conv_id, turn, role, digest, number, np.array(codes[::-1], dtype="<u2").tobytes()


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, from its messages and blocks in order. Blocks come no later than their messages."""
    state, blocks, codes = START, deque(), iter(())
    for conv_id, turn, role, text, block in rows:
        if block is not None:
            blocks.append(block)
            continue
        if (code := next(codes, None)) is None:
            codes = iter(np.frombuffer(blocks.popleft(), dtype="<u2").tolist())
            code = next(codes)
        while (edit := code >> 2 * state & 3) == INSERT:
            state = TURN[state]
            yield conv_id, None, "I", "", None, ROLES[state], ""
        if edit != DELETE:
            state = NEXT[state][role[0]] if edit == KEEP else TURN[state]
        new = {DELETE: None, KEEP: role}.get(edit, ROLES.get(state))
        yield conv_id, turn, INITIALS[edit], FAULTS[code >> 8], role, new, None if edit == DELETE else text
    while ENDING[state]:
        state = TURN[state]
        yield conv_id, None, "I", "", None, ROLES[state], ""


def _with_digests(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role, text).withColumn(
        "digest", F.sha2("text", 256))


def _own_fault(text: Column) -> Column:
    """Blank or truncated, as a number of FAULTS. Whether a message is a duplicate depends on the others."""
    words = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(words == "", BLANK).when(~F.substring(words, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)


def _facts(messages: DataFrame) -> DataFrame:
    """Equal messages of a turn with their number, their own fault, and whether none like them came before.

    The first turn of each message is found by a count with partial sums and added as a row of its own, so a message that
    fills a conversation never fills a task, and nothing is joined.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    first = messages.groupBy("conv_id", "role", "digest").agg(F.min(turn).alias("first")).select(
        "conv_id", "first.turn", "role", "digest", F.lit(0).alias("fault"), F.lit(0).alias("copies"), F.lit(True).alias("is_first"))
    each = messages.select("conv_id", "turn", "role", "digest", _own_fault(F.col("text")).alias("fault"),
                           F.lit(1).alias("copies"), F.lit(False).alias("is_first"))
    return each.union(first).groupBy("conv_id", "turn", "role", "digest").agg(
        F.max("fault").alias("fault"), F.sum("copies").alias("copies"), F.max("is_first").alias("is_first"))


def conversation_edits(conversations: DataFrame) -> DataFrame:
    """All edits that repair each conversation at the least cost, in order and conversation by conversation.

    Returns conv_id (as text), turn, edit, fault, old_role, role and text. Keeping a message costs 0, making it a user's
    or an assistant's 2, deleting it 3, inserting an empty one 2; each truncated message that stays adds 1. Blank
    messages, and those that repeat the role and text of an earlier one, must go. Of equally cheap repairs, the one whose
    initials sort first is taken.

    Messages are ordered by turn, NULL first, then by role and by a digest of the text. A NULL role or text counts as one
    space. A NULL conv_id is a conversation of its own. Roles count by their first letter, and an unknown one can't stay.
    Repeated rows are duplicates. An empty table gives an empty result.
    """
    messages = _with_digests(conversations)
    place = ("turn", "role", "digest")
    backwards = _facts(messages).repartition("conv_id").sortWithinPartitions("conv_id", *[F.desc(c) for c in place])
    names = ("conv_id", "turn", "role", "digest", "block", "codes")
    blocks = backwards.withColumn("turn", F.col("turn").cast("string")).mapInPandas(
        lambda batches: _frames((b for _, rows in groupby(_rows(batches), itemgetter(0)) for b in _pointers(rows)), names),
        "conv_id string, turn string, role string, digest string, block long, codes binary")
    both = messages.withColumns({"block": F.lit(None).cast("long"), "codes": F.lit(None).cast("binary")}).unionByName(
        blocks.withColumns({"turn": F.col("turn").cast("long"), "text": F.lit(None).cast("string")}))
    forwards = both.repartition("conv_id").sortWithinPartitions("conv_id", *place, F.asc_nulls_last("block"))
    names = ("conv_id", "turn", "edit", "fault", "old_role", "role", "text")
    edits = forwards.select("conv_id", F.col("turn").cast("string"), "role", "text", "codes").mapInPandas(
        lambda batches: _frames((e for _, rows in groupby(_rows(batches), itemgetter(0)) for e in _edits(rows)), names),
        ", ".join(f"{n} string" for n in names))
    return edits.withColumn("turn", F.col("turn").cast("long"))


def _summary(conv_id: str | None, edits: Iterator[tuple]) -> tuple:
    """One conversation's row of the report."""
    faults, audit, digest = dict.fromkeys(FAULTS, 0), bytearray(), hashlib.sha256()
    turns, first, last, before, illegal, cost, kept = 0, None, None, None, 0, 0, 0
    for _, turn, edit, fault, old_role, role, text in edits:
        audit += edit.encode()
        cost += COSTS[INITIALS.index(edit)] + (fault == "truncated" and edit != "D")
        faults[fault] += 1
        if edit != "I":
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != "D":
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
            kept += 1
    gaps = int(last) - int(first) + 1 - turns if turns else 0
    return (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit.decode(),
            digest.hexdigest())


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair: one row for every distinct conv_id of `conv_ids`.

    gaps counts turns that are missing between the first and the last one; blank, duplicate and truncated count messages
    by their first fault; illegal counts neighbours whose roles can't follow each other. audit holds the initials of the
    edits, repaired_sha256 the digest of the repaired `role:text` lines. A conversation without messages has zeros.
    """
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    # No shuffle lies between the edits and this pass, so they are still in order.
    edits = conversation_edits(conversations).withColumn("turn", F.col("turn").cast("string"))
    found = edits.mapInPandas(
        lambda batches: _frames((_summary(key, rows) for key, rows in groupby(_rows(batches), itemgetter(0))), names),
        f"conv_id string, {', '.join(f'{n} long' for n in names[1:7])}, audit string, repaired_sha256 string")
    wanted = conv_ids.select("conv_id").distinct()
    joined = wanted.join(found.withColumnRenamed("conv_id", "_id"), F.col("conv_id").cast("string").eqNullSafe(F.col("_id")), "left")
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in names[1:7]],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
