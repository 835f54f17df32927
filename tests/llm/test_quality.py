import os
import re
from collections import Counter

from hirelens.llm.quality import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen, lines = Counter(windows), [x for x in (text or "").split("\n") if WORD.search(x)]
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark, odd_docs, sf_dir):
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    texts = docs.collect()
    got = judge_documents(docs, docs.select("doc_id").where("doc_id < 4")).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in got) == Counter((r.doc_id, *counted(r.text)) for r in texts)
    assert judge_documents(odd_docs.limit(0), odd_docs.select("doc_id")).count() == 0


def test_ratio_tells_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trusted = labels.where("quality = 1 AND doc_id % 2 = 0").select("doc_id")
    verdicts = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"), trusted).where("NOT base_failed")
    for quality in (0, 1):
        held_out = verdicts.join(labels.where(f"doc_id % 2 = 1 AND quality = {quality}"), "doc_id").collect()
        assert sum(r.kept == bool(quality) for r in held_out) >= 0.98 * len(held_out) > 0
