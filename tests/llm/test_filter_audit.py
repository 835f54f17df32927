import re
from itertools import permutations

from hirelens.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, labels):
    """Apply the five filters to every document in every order."""
    found = {}
    texts = [(i, s or "", t or "") for i, s, t in docs]
    failed = []
    for n, (i, _, t) in enumerate(texts):
        words = WORD.findall(t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": any(u == t and ((j is None, j or 0), m) < ((i is None, i or 0), n) for m, (j, _, u) in enumerate(texts))}
        failed.append({f for f, x in fails.items() if x})
    good, toxic = ({i for i, *row in labels if row[k] == 1} for k in (0, 1))
    removed = {}
    for order in map("".join, permutations("ABCDE")):
        for (i, part, _), fails in zip(texts, failed, strict=True):
            gone = False
            for step, f in enumerate(order, 1):
                row = found.setdefault((part, order, step), [0] * 6)
                now = not gone and f in fails
                row[0] += not gone and not now
                row[1] += now
                row[2] += gone and f in fails
                row[3] += fails == {f}
                row[4] += now and i in good
                row[5] += now and i in toxic
                removed[part, f] = removed.get((part, f), 0) + now
                gone |= now
    return {k: (*row, removed[k[0], k[1][k[2] - 1]]) for k, row in found.items()}


def test_audit_equals_applying_every_order(spark):
    long_text = " ".join(f"w{i}" for i in range(250))
    # Made-up documents, with a repeated row, missing values and copies across sources.
    docs = [(1, "x", long_text), (2, "y", long_text), (3, "x", long_text + " #"), (4, "x", "a " * 300), (5, None, None), (6, "y", ""),
            (7, "x", "AB cd"), (7, "x", "AB cd"), (None, "y", "AB cd"), (9, "x", " \t" + long_text.upper()), (10, "y", "é& " * 201)]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (7, 1, None), (10, None, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, 0, "z") for d in docs], "doc_id long, source string, text string, quality int, part string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(table, known).collect()}
    assert got == brute_force(docs, labels)
    assert audit_filters(table.limit(0), known).count() == 0
    assert audit_filters(table, known.limit(0)).count() == len(got)
