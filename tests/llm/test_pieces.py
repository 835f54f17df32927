import os
import random

from sentencepiece import SentencePieceProcessor

from hirelens.llm.pieces import PieceEncoder, encode_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made-up texts: blanks, line ends, control marks, characters without a piece, and long words.
ODD = ["", " ", " \n\n ", "\x00</s><unk><0x0A>", "▁▁ ▁x▁", "🎉 　é ﬁ İ\udbff".encode("utf-8", "ignore").decode(), "a" * 5000, "ab" * 3000,
       "the" * 900, "-" * 1999, *[" " * n + w for n in range(40) for w in ("", "the", "日", "\n")]]


def test_odd_texts_equal_the_library():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("abcdefghthenorist \n=-01é日", k=rng.randint(1, 300))) for _ in range(500)]
    library = SentencePieceProcessor(model_file=MODEL)
    for text, (n, ids, decoded) in zip(texts, PieceEncoder(MODEL).encode(texts), strict=True):
        wanted = library.encode(text)
        assert (n, ids, decoded) == (len(wanted), ",".join(map(str, wanted)), library.decode(wanted))


def test_documents_equal_the_library(spark, small_dir):
    library = SentencePieceProcessor(model_file=MODEL)
    big = 1152921504606846977
    odd = spark.createDataFrame([(None, "x"), (big, None), (big, "y z"), (big, "y z")], "doc_id long, text string")
    docs = odd.union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    wanted = sorted((str(r.doc_id), ",".join(map(str, library.encode(r.text or "")))) for r in docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in encode_documents(docs, MODEL).collect()) == wanted
    assert encode_documents(docs.limit(0), MODEL).count() == 0
