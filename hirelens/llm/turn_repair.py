"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A dynamic programme walks over the turns and keeps the cheapest audit (a string of edits) for each role
that may come next. Audits share their beginnings as linked nodes. Each node knows its ancestors at powers
of two and a rolling hash of all edits up to it, so two audits of equal cost are compared by a search for
their longest common beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
STOPS = ".!?"
#: Prices of the edits, and of leaving a cut-off turn in place.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: What has been said so far: nothing, the system's turn, the user's, or the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A repaired conversation ends empty or with the assistant.
ENDS = (START, ASSISTANT)
#: Who may speak next, by what has been said.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Audit:
    """The last edit of an audit, linked to the edits before it."""

    __slots__ = ("above", "depth", "edit", "hash")

    def __init__(self, before: Audit | None, edit: str) -> None:
        self.edit = edit
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS if before else 0
        self.above = [before] if before else []
        while self.above and len(self.above[-1].above) >= len(self.above):
            self.above.append(self.above[-1].above[len(self.above) - 1])

    def at(self, depth: int) -> Audit:
        """The ancestor that ends the first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.above[(node.depth - depth).bit_length() - 1]
        return node

    def edits(self) -> str:
        found, node = [], self
        while node.above:
            found.append(node.edit)
            node = node.above[0]
        return "".join(reversed(found))


def same(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length are equal, read back to the node that they share."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.above[0], b.above[0]
    return True


def less(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` comes before ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash:
        return a.depth < b.depth if same(x, y) else a.edits() < b.edits()
    for j in range(len(x.above) - 1, -1, -1):
        if j < len(x.above) and x.above[j].hash != y.above[j].hash:
            x, y = x.above[j], y.above[j]
    if not same(x.above[0], y.above[0]):  # equal hashes of different edits
        return a.edits() < b.edits()
    return x.edit < y.edit


def speak(said: int, role: str) -> int | None:
    """What has been said after a turn of ``role``; None if it may not speak."""
    initial = role[:1]
    if initial == "s":
        return SYSTEM if said == START else None
    return NEXT[said] if initial and initial == ROLES[NEXT[said]][0] else None


def cheapest_edits(roles: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; the audit is the first in ASCII order among equal costs.

    Edits are K(eep), R(erole), D(elete) and I(nsert). Blank and duplicate turns must go.
    """
    best: dict[int, tuple[int, Audit]] = {START: (0, Audit(None, ""))}

    def offer(table: dict[int, tuple[int, Audit]], said: int, cost: int, before: Audit, edit: str) -> None:
        held = table.get(said)
        if held is None or cost < held[0]:
            table[said] = cost, Audit(before, edit)
        elif cost == held[0]:
            audit = Audit(before, edit)
            if less(audit, held[1]):
                table[said] = cost, audit

    def insert(table: dict[int, tuple[int, Audit]]) -> None:
        for _ in range(2):
            for said, (cost, audit) in list(table.items()):
                offer(table, NEXT[said], cost + INSERT, audit, "I")

    insert(best)
    for role, fault in zip(roles, faults, strict=True):
        after: dict[int, tuple[int, Audit]] = {}
        extra = CUT_OFF if fault == "truncated" else 0
        for said, (cost, audit) in best.items():
            offer(after, said, cost + DELETE, audit, "D")
            if fault in (None, "truncated"):
                kept = speak(said, role)
                if kept is not None:
                    offer(after, kept, cost + KEEP + extra, audit, "K")
                offer(after, NEXT[said], cost + REROLE + extra, audit, "R")
        insert(after)
        best = after
    found = [best[said] for said in ENDS if said in best]
    cost, audit = found[0]
    for other in found[1:]:
        if other[0] < cost or (other[0] == cost and less(other[1], audit)):
            cost, audit = other
    return cost, audit.edits()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that an audit leaves, moves to the other role or adds."""
    found, said, rows = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            said = speak(said, role)
        else:
            said = NEXT[said]
            role = ROLES[said]
        found.append((role, text))
    return found


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate (of an earlier turn), truncated, or None."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for turn in turns:
        last = next((c for c in reversed(turn[1]) if WORD_CHARACTER.match(c)), None)
        faults.append("blank" if last is None else "duplicate" if turn in seen else None if last in STOPS else "truncated")
        seen.add(turn)
    return faults


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The faults of one conversation, its cheapest repair and the repaired turns."""
    faults = find_faults(turns)
    cost, audit = cheapest_edits([role for role, _ in turns], faults)
    known = {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)],
    }


#: Conversations that a task hands on together.
BATCH = 500


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair every conversation of (conv_id, turn, role, text) at the least cost.

    A repaired conversation is empty, or pairs of user and assistant after at most one system turn. Its turns
    are taken in order of ``turn`` (missing numbers first), then role and text. A null role or text counts as
    one blank, and rows without a conv_id form one conversation. Other columns are ignored.
    Returns a row per conv_id: gaps in the numbers, turns that are blank, duplicate or truncated, illegal
    changes of speaker, the cost, the audit and the repaired turns. Each task reads its conversations one
    after the other and holds one at a time.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list, list]]:
        key, numbers, held = None, [], []
        for rows in batches:
            for conv, turn, role, text in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                if held and conv != key:
                    yield key, numbers, held
                    numbers, held = [], []
                key = conv
                numbers.append(turn)
                held.append((role, text))
        if held:
            yield key, numbers, held

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64() if kind == "bigint" else None, *[pa.int64()] * len(counts), pa.string(), turns]
            names = ["conv_id", *counts, "audit", "turns"]
            return pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], k) for n, k in zip(names, kinds, strict=True)], names=names)

        for key, numbers, held in each(batches):
            found.append({"conv_id": key, **repair(numbers, held)})
            if len(found) == BATCH:
                yield batch()
                found = []
        if found:
            yield batch()

    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(mend, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in counts)
                              + ", audit string, turns array<struct<role: string, text: string>>")
