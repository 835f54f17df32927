"""Packing: documents become token sequences of one length with little padding.

Documents are tokenised where they lie and cut into pieces of at most one sequence. Only the
pieces' lengths are shuffled, in random groups of bounded size. Each group is packed on its own by
first-fit decreasing, with a tournament tree over the free room of its sequences.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 1
#: Bytes of text whose pieces are packed together. Larger groups pad less, smaller ones need less memory.
GROUP_BYTES = 32 << 20
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, built once per Python worker."""
    if path not in _encodings:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                             special_tokens={"<|endoftext|>": len(ranks)})
    return _encodings[path]


def token_ids(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. Where a run of white space is too long for the library's pattern, parts are encoded one by one."""
    try:
        return vocabulary.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids: list[int] = []
        for part in regex.split("(" + "|".join(map(regex.escape, vocabulary.special_tokens_set)) + ")", text):
            if part in vocabulary.special_tokens_set:
                ids.append(vocabulary.encode_single_token(part))
            else:
                for piece in regex.findall(SPLIT, part):
                    ids += vocabulary._encode_single_piece(piece)
        return np.array(ids, np.uint32)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: items by falling length go to the first bin with enough room.

    The bins' free room are the leaves of a tournament tree. Every node holds the larger of its
    children, so the first bin with enough room is found by one walk from the root.
    """
    size = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - size, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise (doc_id, text), end each document with ``END_ID`` and cut it into pieces.

    Every piece but a document's last fills a whole sequence. Returns doc_id, start, length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and doc_tokens.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            pieces = []
            for doc, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = np.append(token_ids(encoding(vocabulary), text or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    part = ids[start:start + sequence_tokens]
                    pieces.append((doc, start, len(part), zlib.crc32(part.tobytes()), len(ids)))
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents of (doc_id, text) into sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: the columns of ``cut_documents`` plus sequence_id and offset. The
    pieces of a sequence follow each other without gaps from offset 0. A null text counts as empty
    and takes one token, its end. Repeated rows are packed like others; other columns are ignored.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(n_bytes / GROUP_BYTES) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), sequence_tokens)
        return rows.assign(sequence_id=bins * groups + rows["pack"], offset=offsets).drop(columns="pack")

    pieces = cut_documents(docs, vocabulary, sequence_tokens)
    grouped = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return grouped.groupBy("pack").applyInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences.

    ``vocabulary`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{data}/documents.parquet"), path)
