"""Sentence-piece encoding in vectorised merge rounds.

A text is cut where no piece of the vocabulary can reach across: before blanks and around line ends.
The symbols of many such words lie one after the other in a flat array. Each round finds the lowest
rank among the pairs of each word, merges the leftmost pairs that have it in all words at once, and
closes the gaps. Words without a mergeable pair leave the array.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Words whose encoding a worker keeps for later texts, at most.
KEPT_WORDS = 1_000_000
#: Characters of text whose new words are encoded together.
BATCH_CHARACTERS = 4_000_000
#: Symbols from which a word is merged on its own with a heap: one merge a round would take too long.
LONG_WORD = 2_000
BLANK = "▁"
NONE = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes texts with a sentence-piece model of the BPE kind with byte fallback.

    Encodings of words are kept for later texts, because most words come again.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = np.array([i for i in range(self.size) if model.is_byte(i)], np.int32)
        self.names = [n.replace(BLANK, " ") for n in names]
        for value, i in enumerate(self.bytes.tolist()):
            self.names[i] = chr(0xDC00 + value)  # a lone surrogate stands for a byte until the word is decoded
        plain = {n: i for i, n in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        # Equal scores share a rank; the leftmost pair goes first among them.
        ranks = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        rank = {i: ranks[model.get_score(i)] for i in plain.values()}
        pairs = sorted((plain[n[:k]] * self.size + plain[n[k:]], i) for n, i in plain.items() for k in range(1, len(n))
                       if n[:k] in plain and n[k:] in plain)
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int32)
        self.ranks = np.array([rank[i] for i in self.merged.tolist()], np.int32)
        # A merged piece that can merge on at no later rank may take a symbol from the next pair of the same
        # rank, so such pairs are merged one at a time.
        self.alone = np.zeros(self.size, bool)
        for half in (self.pairs // self.size, self.pairs % self.size):
            self.alone[half[[rank[h] >= r for h, r in zip(half.tolist(), self.ranks.tolist(), strict=True)]]] = True
        self.symbols = np.full(0x110000, -1, np.int32)
        for n, i in plain.items():
            if len(n) == 1:
                self.symbols[ord(n)] = i
        self.symbols[ord(" ")] = self.symbols[ord(BLANK)]
        # Of a long run of blanks, the leftmost make up the longest piece of blanks.
        run = max((len(n) for n in plain if not n.strip(BLANK)), default=1)
        self.word = re.compile(rf" {{{run}}}(?= )|\n| *[^ \n]+| +")
        self.kept: dict[str, tuple[str, str]] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NONE and any piece for those that don't merge."""
        code = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.ranks[at], NONE), self.merged[at]

    def _start(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all words in a row, and the number of each one's word.

        A character without a piece becomes its bytes.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbols[points]
        unknown = symbols < 0
        if unknown.any():
            data = [chr(c).encode() for c in points[unknown].tolist()]
            times = np.ones(len(points), np.int64)
            times[unknown] = [len(b) for b in data]
            symbols, owner, unknown = (np.repeat(a, times) for a in (symbols, owner, unknown))
            symbols[unknown] = self.bytes[np.frombuffer(b"".join(data), np.uint8)]
        return symbols, owner

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word pair by pair, the lowest rank and then the leftmost first."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pairs(left: list[int]) -> list[tuple[int, int, int, int, int]]:
            left = [i for i in left if i >= 0 and after[i] < n]
            a, b = [symbols[i] for i in left], [symbols[after[i]] for i in left]
            ranks, merged = self._find(np.array(a, np.int64), np.array(b, np.int64))
            return [x for x in zip(ranks.tolist(), left, a, b, merged.tolist(), strict=True) if x[0] != NONE]

        heap = pairs(list(range(n)))
        heapq.heapify(heap)
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for pair in pairs([before[i], i]):
                heapq.heappush(heap, pair)
        return [s for s in symbols if s >= 0]

    def _merge(self, words: list[str]) -> list[list[int]]:
        """The piece ids of each word."""
        symbols, owner = self._start(words)
        found: list[list[int]] = [[] for _ in words]
        sizes = np.bincount(owner, minlength=len(words))
        ends = np.cumsum(sizes)
        for w in np.flatnonzero(sizes > LONG_WORD).tolist():
            found[w] = self._merge_long(symbols[ends[w] - sizes[w]:ends[w]].tolist())
        short = sizes[owner] <= LONG_WORD
        symbols, owner = symbols[short], owner[short]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks, merged = self._find(symbols, np.append(symbols[1:], 0))
            ranks[np.append(owner[1:] != owner[:-1], True)] = NONE
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, first)
            counts = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(lowest, counts)
            ended = lowest == NONE
            if ended.any():
                done.append((symbols[ended], owner[ended]))
                symbols, owner, ranks, merged, lowest = (a[~ended] for a in (symbols, owner, ranks, merged, lowest))
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                continue
            order = np.arange(len(at))
            # Of pairs that overlap, every second one merges, from the left.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), order, 0))
            new_word = np.append(True, owner[at[1:]] != owner[at[:-1]])
            take = np.where(self.alone[merged[at]], new_word, (order - run) % 2 == 0)
            # Pieces of one rank can differ; where any of them merges alone, only the word's first pair does.
            word = np.cumsum(new_word) - 1
            single = np.bincount(word, self.alone[merged[at]]) > 0
            at = at[np.where(single[word], new_word, take)]
            symbols = symbols.copy()
            symbols[at] = merged[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, owner = symbols[left], owner[left]
        if done:
            ids, owners = (np.concatenate([d[i] for d in done]) for i in (0, 1))
            order = np.argsort(owners, kind="stable")
            ids, counts = ids[order].tolist(), np.bincount(owners, minlength=len(words)).tolist()
            start = 0
            for w, n in enumerate(counts):
                if n:
                    found[w] = ids[start:start + n]
                    start += n
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of some pieces, the blank before the first word included."""
        text = "".join([self.names[i] for i in ids])
        try:
            text.encode()
            return text
        except UnicodeEncodeError:  # bytes of characters without a piece
            parts = re.split("([\udc00-\udcff]+)", text)
            return "".join(bytes(ord(c) - 0xDC00 for c in p).decode("utf-8", "replace") if i % 2 else p for i, p in enumerate(parts))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text its number of pieces, their ids joined by commas, and the text decoded from them."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= BATCH_CHARACTERS):
                size += len(texts[end])
                end += 1
            split = [self.word.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts[start:end]]
            if len(self.kept) > KEPT_WORDS:
                self.kept = {}
            new = list(set().union(*split).difference(self.kept))
            for word, ids in zip(new, self._merge(new) if new else [], strict=True):
                self.kept[word] = ",".join(map(str, ids)), self.decode(ids)
            for words in split:
                rows = list(map(self.kept.__getitem__, words))
                ids = ",".join([r[0] for r in rows])
                yield ids.count(",") + 1 if ids else 0, ids, "".join([r[1] for r in rows])[1:]
            start = end


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per Python worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every whole text of (doc_id, text) with a sentence-piece model.

    Returns one row per input row, repeated rows included: doc_id (null where it is null), n_tokens,
    ids (decimal, joined by commas) and decoded. Null texts count as empty and have no pieces; other
    columns are ignored. ``model`` is a file that every executor has.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = list(encoder(model).encode([t or "" for t in rows.column("text").to_pylist()]))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.large_string(), pa.large_string()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns[:1], *[c.cast(pa.string()) for c in columns[1:]]],
                                             names=["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids string, decoded string")


def document_pieces(spark: SparkSession, data: str, model: str | None = None) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and decoded texts.

    ``model`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{data}/documents.parquet"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
