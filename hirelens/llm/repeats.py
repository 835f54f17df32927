"""Repeated passages, found by recompression.

Runs of one word and then, in rounds, pairs of neighbouring symbols get a new name. A name is a hash
of what it stands for, so every task names equal runs and pairs alike without asking others. Whether two
symbols pair up depends on these two alone. Equal passages therefore hold equal symbols, except near
their ends, and each symbol knows the stretch of words that it depends on.

Every window of words is filed under one symbol that depends on the window's own words only. Windows
filed under a name that occurs once can't be repeated. The others are compared on all their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import materialize, scratch_tables

from .expressions import split_words

#: Words of a passage that counts when it is repeated.
WINDOW_WORDS = 50
#: Rounds in which pairs of symbols are named.
PAIR_ROUNDS = 3
#: Words from a symbol's start on that are filed with it. They make chance matches rare.
FILED_WORDS = 12
WORD_WITH_BREAK = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
FAR = 1 << 40


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of two numbers."""
    x = (a ^ a >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) + np.asarray(b, np.uint64)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(h: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` words: of its first and last stretch whose length is a power of two."""
    size = 1
    while 2 * size <= words:
        h = mix(h[:len(h) - size], h[size:])
        size *= 2
    return mix(h[:max(0, len(h) - words + size)], h[words - size:]) if len(h) > words - size else h[:0]


def recompress(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name runs, then pairs. Returns per symbol: its name, first word, and the words it depends on (from, to).

    A symbol at an edge of the text depends on the edge, which lies outside of all windows.
    """
    n = len(h)
    first = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
    length = np.diff(np.append(first, n))
    name = np.where(length > 1, mix(h[first], length), h[first])
    # The words on both sides of a run show that it ends there.
    low, high = first - 1, first + length + 1
    low[0], high[-1] = -FAR, FAR
    for k in range(PAIR_ROUNDS):
        left = mix(name, k) & np.uint64(1) == 0
        joins = np.append(left[:-1] & ~left[1:], False)
        joined = np.append(False, joins[:-1])
        after, before = np.append(high[1:], FAR), np.append(-FAR, low[:-1])
        new_high = np.where(left, after, high)
        new_low = np.where(left | joined, low, before)
        name = np.where(joins, mix(name, np.append(name[1:], np.uint64(0))), name)
        keep = ~joined
        name, first, low, high = name[keep], first[keep], new_low[keep], new_high[keep]
    return name, first, low, high


def file_windows(h: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """File every window of ``words`` words: rows of (name, first window, number of windows).

    Of the symbols that depend on the window alone and leave room for the words filed with them, the one
    with the least name counts. Where there is none, inside of long runs, it is the least single word.
    """
    n = len(h) - words + 1
    if n <= 0:
        return []
    filed = min(FILED_WORDS, words)
    at, place = np.arange(n), np.full(n, -1)
    single = np.arange(len(h))
    for name, first, low, high in (recompress(h), (h, single, single, single + 1)):
        open_ = np.flatnonzero(place < 0)
        if not len(open_):
            break
        j = np.searchsorted(low, at[open_])
        last = np.searchsorted(np.maximum(high, first + filed), at[open_] + words, "right") - 1
        best = np.where(j <= last, j, -1)
        code = mix(name)
        for step in range(1, int((last - j).max(initial=0)) + 1):
            other = np.minimum(j + step, last)
            better = (best >= 0) & (code[other] < code[best])
            best[better] = other[better]
        place[open_] = np.where(best >= 0, first[best], -1)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    names = window_hashes(h, filed)[place[starts]].view(np.int64)
    return list(zip(names.tolist(), starts.tolist(), np.diff(np.append(starts, n)).tolist(), strict=True))


def _parsed(docs: DataFrame, words: int) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 500):
                part = rows[start:start + 500]
                hashes = [word_hashes(t) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n_words": [len(h) for h in hashes],
                    "digest": [xxhash.xxh3_128_digest(h.tobytes()) for h in hashes],
                    "filed": [[{"name": a, "start": b, "n": c} for a, b, c in file_windows(h, words)] for h in hashes]})

    return docs.select("doc_id", "text").mapInPandas(
        parse, "doc_id long, n_words long, digest binary, filed array<struct<name long, start int, n int>>")


def _windows(docs: DataFrame, ranges: DataFrame, words: int) -> DataFrame:
    """The hashes of all windows in the given ranges of each document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc, text, found in zip(rows["doc_id"], rows["text"], rows["ranges"], strict=True):
                h = window_hashes(word_hashes(text), words)
                at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in found]))
                at = at[at < len(h)]
                yield pd.DataFrame({"window": h[at].view(np.int64), "doc_id": doc, "start": at})

    return docs.select("doc_id", "text").join(ranges, "doc_id").mapInPandas(cut, "window long, doc_id long, start int")


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut every passage of ``window_words`` words or more out of (doc_id, text) that occurs more than once.

    A word goes if it lies in a window whose words also occur, in order, at another place in any document, the
    same one included. All occurrences go; windows are judged on the input. Returns one row per
    input row: doc_id, n_words, n_removed and text, which keeps the white space after its words and is
    unchanged where nothing was cut. Null texts count as empty. doc_id must be unique; of rows that repeat one,
    the windows of all are looked at together. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession):
        found = materialize(_repeats(docs, window_words), "repeats", keep=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            left = []
            for text, starts, copied in zip(rows["text"], rows["starts"], rows["copied"], strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                n = len(data.split())
                change = np.zeros(n + 1, np.int64)
                if copied is True:
                    change[0] = 1
                elif starts is not None:
                    at = np.unique(np.asarray(starts, np.int64))
                    at = at[at + window_words <= n]
                    change[at] += 1
                    np.add.at(change, at + window_words, -1)
                gone = np.cumsum(change[:n]) > 0
                if gone.any():
                    parts = WORD_WITH_BREAK.findall(data)
                    text = b"".join([parts[i] for i in np.flatnonzero(~gone)]).decode("utf-8", "surrogatepass")
                left.append((n, int(gone.sum()), text or ""))
            yield pd.DataFrame(left, columns=["n_words", "n_removed", "text"]).assign(doc_id=rows["doc_id"])

    marked = docs.select("doc_id", "text").join(found, "doc_id", "left")
    return marked.mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string")


def _repeats(docs: DataFrame, window_words: int) -> DataFrame:
    """Per document with repeats: the starts of its repeated windows, or that all of it is repeated."""
    parsed = materialize(_parsed(docs, window_words), "parsed")
    copies = parsed.where(F.col("n_words") >= window_words).groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    filed = parsed.join(copies.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.inline("filed"))
    again = filed.groupBy("name").agg(F.count("*").alias("places")).where("places > 1").select("name")
    ranges = filed.join(again, "name", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    windows = materialize(_windows(docs, ranges, window_words), "windows")
    repeated = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    starts = windows.join(repeated, "window", "left_semi").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    whole = parsed.join(copies.where("n > 1").select("digest"), "digest", "left_semi").select("doc_id", F.lit(True).alias("copied")).distinct()
    return starts.join(whole, "doc_id", "full")


def document_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    left = remove_repeats(spark.read.parquet(f"{data}/documents.parquet"), window_words=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias("kept_sha256"))
