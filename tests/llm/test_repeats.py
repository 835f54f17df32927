import random
from collections import Counter

from hirelens.llm.repeats import file_windows, remove_repeats, word_hashes


def kept_words(texts, window):
    words = [(t or "").encode().split() for t in texts]
    starts = [[tuple(w[i:i + window]) for i in range(len(w) - window + 1)] for w in words]
    seen = Counter(x for s in starts for x in s)
    gone = [{i + k for i, x in enumerate(s) if seen[x] > 1 for k in range(window)} for s in starts]
    return [[x for i, x in enumerate(w) if i not in g] for w, g in zip(words, gone, strict=True)]


def test_repeats_match_brute_force(spark):
    draw = random.Random(2)
    passage = " ".join(str(draw.randrange(900)) for _ in range(60))
    some = lambda n, v=900: " ".join(str(draw.randrange(v)) for _ in range(n))
    texts = [None, "", "x " * 90, "x " * 70 + some(30), some(40) + "\n" + passage + "\n\n" + some(40), passage + " " + some(20), some(200, 2),
             some(300), passage.replace(" ", "  ", 3), some(34), *[some(80)] * 2, passage + " " + passage]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = sorted(remove_repeats(docs, 35).collect())
    for row, text, words in zip(found, texts, kept_words(texts, 35), strict=True):
        assert row.text.encode().split() == words
        assert (row.n_words, row.n_removed) == (len((text or "").split()), len((text or "").split()) - len(words))
    assert found[7].text == texts[7]


def test_equal_windows_are_filed_under_one_name():
    draw = random.Random(3)
    for _ in range(60):
        kinds, window = draw.choice([1, 2, 3, 9, 60]), draw.choice([5, 20, 35])
        base = [draw.randrange(kinds) for _ in range(100)]
        names = {}
        for _ in range(3):
            words = [draw.randrange(kinds) for _ in range(draw.randrange(30))] + base + [draw.randrange(kinds) for _ in range(draw.randrange(30))]
            for name, first, n in file_windows(word_hashes(" ".join(map(str, words))), window):
                for i in range(first, first + n):
                    assert names.setdefault(tuple(words[i:i + window]), name) == name


def test_odd_rows_and_empty_tables(odd_docs):
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(odd_docs.limit(0)).count() == 0
