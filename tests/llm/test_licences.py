from hirelens.llm.licences import TEMPLATES, scan_licences


def test_templates_are_found_and_prose_is_not(spark, odd_docs):
    # Made-up documents around the templates.
    texts = ["Some words.\n" + text.replace("\n", " ").upper() + "\nMore words." for _, text in TEMPLATES]
    texts += [TEMPLATES[2][1], "Released under a licence to kill.", None, "", "A license. " * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    found = {(r.doc_id, r.line): r for r in scan_licences(docs).collect()}
    for i, (name, _) in enumerate(TEMPLATES):
        assert found[i, 2].licence == name and found[i, 2].template_id == i
    assert found[len(TEMPLATES), 0].licence == "MIT"
    assert {i for i, _ in found} == set(range(len(TEMPLATES) + 1))
    assert scan_licences(odd_docs).count() == 0
