import numpy as np

from hirelens.llm.neighbours import search


def test_recall_and_scores(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64)], "vec_id long, embedding array<float>")
    table = vectors.union(odd)
    own = {r.vec_id: np.array(r.embedding, np.float64) for r in vectors.collect()}
    found = {}
    for r in search(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in own if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert all(abs(r.score - own[query] @ own[r.vec_id]) < 1e-12 for r in rows)
        true = sorted((-(own[query] @ v), i) for i, v in own.items() if i != query)[:20]
        hits += len({i for _, i in true} & {r.vec_id for r in rows})
    assert hits >= 0.9 * 20 * len(found)


def test_few_equal_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], "vec_id long, embedding array<float>")
    found = search(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))
    assert search(table.limit(0), table).count() == 0
