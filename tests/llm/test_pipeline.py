import base64
import random

import corpus_pipeline
from hirelens.session import materialize


def test_stages_keep_one_of_repeated_rows_and_rows_without_id(spark, tmp_path, monkeypatch):
    # Made-up documents and a vocabulary of single bytes.
    draw = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in (80, 90, 100, 110, 120))
    rows = [(2, a), (2, a), (4, a + " end"), (None, a), (None, b), (None, b), (None, c), (5, d), (5, e), (5, "short"), (None, None)]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))

    docs, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        size = "doc_tokens - 1" if name == "packing" else "length(text)"
        found[name] = sorted((r.doc_id or 0, r.size) for r in docs.selectExpr("doc_id", f"{size} AS size").collect())
    long = sorted((i or 0, len(t)) for i, t in rows if t and t != "short")
    single = sorted([(2, len(a)), (0, len(b)), (0, len(c)), (5, len(d)), (5, len(e))])
    assert found == {"quality rules": long, "near-duplicates": single, "repeated passages": single, "packing": single}
