import random
from pathlib import Path

from hirelens.llm import near_duplicates as operator
from hirelens.llm.near_duplicates import near_duplicates, shingle_set
from hirelens.operators.components import connected_components
from hirelens.session import shared_dir


def test_groups_match_all_pairs(spark, odd_docs):
    draw = random.Random(1)
    base = [[f"w{draw.randrange(4000)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 3, 4):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(120)] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(r.doc_id, r.text) for r in odd_docs.where("doc_id IS NOT NULL").distinct().collect()]
    sets = {i: set(shingle_set(t, 5).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_odd_rows_and_empty_tables(spark, odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.component_id == r.doc_id for r in found if not r.n_shingles)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 52: 50}


def test_every_pair_among_pages_with_common_boilerplate_is_found(spark):
    # Made-up pages: all share 170 words, and each of the last 100 also shares half of the other words of an earlier one.
    draw = random.Random(2)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    boilerplate, own = fresh(170), [fresh(40) for _ in range(1500)]
    own += [words[:20] + fresh(20) for words in own[::15]]
    texts = [" ".join(boilerplate + words) for words in own]
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    pairs = {1500 + k: 15 * k for k in range(100)}
    assert all(alike(i, j) >= 0.8 for i, j in pairs.items()) and alike(1, 2) < 0.8
    found = near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: pairs.get(i, i) for i in range(len(texts))}


def test_rare_shingles_are_deleted_before_the_last_pairs_are_confirmed(spark, monkeypatch):
    tables = lambda: set(Path(shared_dir(spark).removeprefix("file:"), "hirelens").glob("rare-*"))
    confirm, before, left = operator._confirmed, tables(), []
    monkeypatch.setattr(operator, "_confirmed", lambda *args: left.append(tables() - before) or confirm(*args))
    near_duplicates(spark.createDataFrame([(1, "a b c d e f g"), (2, "h i j k l m n")], "doc_id long, text string"))
    assert left == [set(), set()]
