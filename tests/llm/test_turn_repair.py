import random
import re
from itertools import product

from hirelens.llm import turn_repair as T

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(roles, faults):
    """Cost, audit and initials of all legal repairs with at most one new turn in each gap."""
    options = []
    for role, fault in zip(roles, faults, strict=True):
        extra = 5 * (fault == "truncated")
        edits = [(2, "D", "")]
        if fault in (None, "truncated"):
            edits += [(1 + extra, "R", "u"), (1 + extra, "R", "a")]
            edits += [(extra, "K", role[0])] if role else []
        options += [[(0, "", ""), (5, "I", "u"), (5, "I", "a")], edits]
    options.append([(0, "", ""), (5, "I", "u"), (5, "I", "a")])
    for choice in product(*options):
        initials = "".join(c[2] for c in choice)
        if LEGAL.fullmatch(initials):
            yield sum(c[0] for c in choice), "".join(c[1] for c in choice)


def test_repair_is_the_cheapest_and_the_first_in_order():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(0, 4)
        roles = [rng.choice(["user", "assistant", "system", " ", "tool", ""]) for _ in range(n)]
        faults = [rng.choice([None, None, None, "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert T.cheapest_edits(roles, faults) == min(every_repair(roles, faults))


def test_new_turns_are_used_where_other_edits_are_dear(monkeypatch):
    monkeypatch.setattr(T, "DELETE", 50)
    monkeypatch.setattr(T, "REROLE", 50)
    cost, audit = T.cheapest_edits(["system", "assistant", "user"], [None] * 3)
    assert (cost, audit) == (10, "KIKKI")
    assert T.apply_edits([("system", "x"), ("assistant", "y"), ("user", "z")], audit) == [
        ("system", "x"), ("user", ""), ("assistant", "y"), ("user", "z"), ("assistant", "")]


def test_long_audits_compare_like_strings():
    rng = random.Random(5)
    for _ in range(300):
        shared = T.Audit(None, "")
        for c in rng.choices("DIKR", k=rng.randint(0, 40)):
            shared = T.Audit(shared, c)
        a = b = shared
        for c in rng.choices("DK", k=rng.randint(0, 5)):
            a = T.Audit(a, c)
        for c in rng.choices("DK", k=rng.randint(0, 5)):
            b = T.Audit(b, c)
        assert T.less(a, b) == (a.edits() < b.edits())


def test_equal_hashes_of_different_edits_do_not_mislead(monkeypatch):
    monkeypatch.setattr(T, "MODULUS", 3)
    test_long_audits_compare_like_strings()


def test_table_of_conversations(spark):
    # Made-up conversations with missing values, repeated rows, and a column with a clashing name.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 5, "assistant", "Yes."), (1, 6, "user", "So"),
            (2, None, None, None), (None, 3, "user", "A?"), (None, 4, "assistant", "B!"), (3, 0, "user", "x" * 100_000 + ".")]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in T.repair_conversations(table).collect()}
    fields = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
    assert fields(got[1]) == (3, 0, 1, 1, 1, 4, "KKDD", [("user", "Hi."), ("assistant", "Yes.")])
    assert fields(got[2]) == (0, 1, 0, 0, 0, 2, "D", [])
    assert fields(got[None]) == (0, 0, 0, 0, 0, 0, "KK", [("user", "A?"), ("assistant", "B!")])
    assert got[3].audit == "D" and len(got) == 4
    assert T.repair_conversations(table.limit(0)).count() == 0
