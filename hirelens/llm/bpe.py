"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

Every word is a row of symbols. A segment tree above the row holds the lowest key (merge rank,
then position) of each stretch, so its root names the leftmost pair of the lowest rank. Merging
that pair changes three leaves, and only their ancestors are computed anew. The trees of many
words lie side by side in one array and take their steps together.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose encoding a worker keeps for later texts, at most.
KEPT_WORDS = 400_000
#: Characters of text whose new words are encoded together.
BATCH_CHARACTERS = 4_000_000
#: Leaves of the trees that are built at once, at most (a longer word gets a batch of its own).
BATCH_LEAVES = 1 << 21
NONE = np.iinfo(np.int64).max

#: Texts are cut at white space first, which no token of this kind of vocabulary spans.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merge_words(symbols: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, ranks: np.ndarray,
                merged: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words until no pair is left that has a rank.

    ``symbols`` has a row per word, padded to a power of two. ``pairs`` are the sorted codes
    ``left * vocabulary + right`` of all merges, with their ``ranks`` and ``merged`` symbols.
    Returns the symbols and a mask of those that are left.
    """
    n, width = symbols.shape
    symbols = symbols.copy()
    at = np.arange(width)
    alive = at[None, :] < lengths[:, None]
    after = np.broadcast_to(at + 1, (n, width)).copy()
    before = np.broadcast_to(at - 1, (n, width)).copy()

    def found(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = left * vocabulary + right
        k = np.minimum(np.searchsorted(pairs, code), len(pairs) - 1)
        return k, pairs[k] == code

    tree = np.full((n, 2 * width), NONE)
    if width > 1 and len(pairs):
        k, known = found(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:-1] = np.where(known & alive[:, 1:], ranks[k] * width + at[:-1], NONE)
    level = width
    while level > 1:
        level //= 2
        tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(n, level, 2).min(axis=2)

    def update(rows: np.ndarray, leaf: np.ndarray, key: np.ndarray) -> None:
        node = leaf + width
        tree[rows, node] = key
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def pair_key(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The key of the pair that begins at ``left``; none at either end of a word."""
        right = after[rows, np.maximum(left, 0)]
        inside = (left >= 0) & (right < lengths[rows])
        k, known = found(symbols[rows, np.maximum(left, 0)], symbols[rows, np.minimum(right, width - 1)])
        return np.where(inside & known, ranks[k] * width + left, NONE)

    rows = np.flatnonzero(tree[:, 1] != NONE)
    while len(rows):
        left = tree[rows, 1] % width
        right = after[rows, left]
        k, _ = found(symbols[rows, left], symbols[rows, right])
        symbols[rows, left] = merged[k]
        alive[rows, right] = False
        beyond = after[rows, right]
        after[rows, left] = beyond
        inner = beyond < lengths[rows]
        before[rows[inner], beyond[inner]] = left[inner]
        update(rows, right, np.full(len(rows), NONE))
        update(rows, left, pair_key(rows, left))
        previous = before[rows, left]
        has = previous >= 0
        if has.any():
            update(rows[has], previous[has], pair_key(rows[has], previous[has]))
        rows = rows[tree[rows, 1] != NONE]
    return symbols, alive


class WordEncoder:
    """Encodes words with a lower-casing, byte-level vocabulary whose last symbol marks word ends.

    Encodings of words are kept for later texts, because most words come again.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.size = max(self.names) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        codes = np.array([self.ids[a] * self.size + self.ids[b] for a, b in merges], np.int64)
        order = np.argsort(codes, kind="stable")
        self.pairs, self.ranks = codes[order], order.astype(np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in merges], np.int64)[order]
        self.inner = np.array([self.ids[c] for c in byte_characters()], np.int64)
        self.last = np.array([self.ids[c + self.end] for c in byte_characters()], np.int64)
        split = next(p["pattern"]["Regex"] for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(split)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.kept: dict[str, tuple[int, str, str]] = {}

    def pieces(self, word: str) -> list[str | int]:
        """The parts of a word that are encoded on their own; special tokens as their ids."""
        found: list[str | int] = []
        for part in self.special_split.split(word) if "<|" in word else (word,):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                # One character at a time: lower() of a whole word would write a final sigma.
                lower = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                found += self.piece.findall(lower)
        return found

    def _merge(self, pieces: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct pieces, encoded in batches of like length."""
        data = {p: p.encode("utf-8", "surrogatepass") for p in pieces}
        found: dict[str, list[int]] = {}
        by_width: dict[int, list[str]] = {}
        for p, b in data.items():
            by_width.setdefault(1 << max(1, (len(b) - 1).bit_length()), []).append(p)
        for width, group in by_width.items():
            step = max(1, BATCH_LEAVES // width)
            for start in range(0, len(group), step):
                batch = group[start:start + step]
                lengths = np.array([len(data[p]) for p in batch])
                flat = np.frombuffer(b"".join(data[p].ljust(width, b"\0") for p in batch), np.uint8).reshape(-1, width)
                symbols = self.inner[flat]
                ends = np.arange(len(batch)), lengths - 1
                symbols[ends] = self.last[flat[ends]]
                symbols, alive = merge_words(symbols, lengths, self.pairs, self.ranks, self.merged, self.size)
                left = symbols[alive].tolist()
                at = 0
                for p, n in zip(batch, alive.sum(axis=1).tolist(), strict=True):
                    found[p] = left[at:at + n]
                    at += n
        return found

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't kept yet."""
        if len(self.kept) > KEPT_WORDS:
            self.kept = {}
        split = {w: self.pieces(w) for w in words if w not in self.kept}
        merged = self._merge(list({p for pieces in split.values() for p in pieces if isinstance(p, str)}))
        for word, pieces in split.items():
            ids = [i for p in pieces for i in (merged[p] if isinstance(p, str) else (p,))]
            self.kept[word] = len(ids), " ".join(map(str, ids)), " ".join([self.names[i] for i in ids])

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text its number of tokens, its ids and its decoded tokens, both joined by blanks."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= BATCH_CHARACTERS):
                size += len(texts[end])
                end += 1
            split = [WORD.findall(t) for t in texts[start:end]]
            self._learn(set().union(*split))
            for words in split:
                rows = [r for r in map(self.kept.__getitem__, words) if r[0]]
                yield sum([r[0] for r in rows]), " ".join([r[1] for r in rows]), " ".join([r[2] for r in rows])
            start = end


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text of (doc_id, text).

    Returns one row per input row: doc_id, n_tokens, ids (decimal, joined by blanks) and decoded
    (the tokens joined by blanks, as this vocabulary has no decoder). Null texts count as empty and
    have no tokens; other columns are ignored. ``vocabulary`` is a file that every executor has.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = encoder(vocabulary).encode([t or "" for t in rows["text"]])
            yield pd.DataFrame(found, columns=["n_tokens", "ids", "decoded"]).assign(doc_id=rows["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids string, decoded string")


def document_tokens(spark: SparkSession, data: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and decoded texts.

    ``vocabulary`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{data}/documents.parquet"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
