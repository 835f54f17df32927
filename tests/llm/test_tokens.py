import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from hirelens.llm.bpe import encode_documents
from hirelens.llm.packing import first_fit_decreasing, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made-up texts with special tokens, odd white space, case pairs and long words.
TEXTS = [None, "", " \n\n ", "It's ΟΔΟΣ İstanbul ẞ", "a<|endoftext|>b <|startoftext|> <|x|>", "e\u0301 \u0301x ﬁ", "ab" * 5000, "x\x1cy\x85z 123", "日本語 🎉", "a" + " " * 1_200_000 + "b<|endoftext|>"]


def documents(spark, sf_dir):
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    return odd.union(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def test_encoding_equals_the_library(spark, small_dir):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, small_dir)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encode_documents(docs, path).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once(spark, small_dir):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = documents(spark, small_dir)
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs.collect()}
    pieces = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).toPandas()
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= 2048
    assert pieces["length"].sum() > 0.98 * 2048 * pieces["sequence_id"].nunique()
    assert pack_documents(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    bins, offsets = first_fit_decreasing(np.array([3, 7, 5, 2, 3]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 1] and offsets.tolist() == [7, 0, 0, 8, 5]
