"""Near-duplicate documents: MinHash trees join the bulk, an exact join on rare shingles finds all other links.

Each tree sorts the documents into regions by a signature of its own, and all documents of a region are compared
with its first. That joins most members of large groups at little cost. What isn't joined yet is found exactly.
With all shingles in one order, rare ones first, two similar documents share one near the start of both
lists. Documents of different components that share such a shingle are compared, however many they are. Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.components import connected_components
from hirelens.session import materialize, scratch_tables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Signatures per document. Two documents of similarity 0.8 agree in one with probability 0.41.
TREES = 20
#: MinHash values of a signature, a byte each.
LEVELS = 4
#: Shingles are counted in so many buckets to tell rare ones from common ones.
BUCKET_BITS = 20
#: Buckets whose counts travel in one row.
BUCKETS_PER_PART = 4096
#: Shingles whose signature values are computed at once.
BLOCK = 4096


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, upper-case ASCII letters lowered.

    A shorter text is one run; a text without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = min(words, len(h))
    if not n:
        return h
    run = h[:len(h) - n + 1].copy()
    for k in range(1, n):
        run = (run ^ run >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - n + 1 + k]
    return np.unique((run ^ run >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93))


def tree_keys(shingles: np.ndarray) -> np.ndarray:
    """The document's region in each tree: a byte of ``LEVELS`` MinHash values each."""
    draw = np.random.default_rng(7)
    factor = draw.integers(1, 1 << 63, TREES * LEVELS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(TREES * LEVELS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), BLOCK):
        part = shingles[start:start + BLOCK, None]
        np.minimum(least, ((part ^ part >> np.uint64(31)) * factor).min(axis=0), out=least)
    mixed = (least ^ least >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(56)
    return mixed.astype(np.uint8).reshape(TREES, LEVELS).view(">i4").astype(np.int64).ravel()


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows["text"]:
                s = shingle_set(text, words)
                found.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), tree_keys(s)))
            yield pd.DataFrame(found, columns=["n_shingles", "digest", "keys"]).assign(doc_id=rows["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _sets_of(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (doc_id, shingles) of the documents in ``pairs``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "shingles": [shingle_set(t, words).view(np.int64) for t in rows["text"]]})

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi")
    return materialize(wanted.mapInPandas(sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    with scratch_tables(docs.sparkSession):
        return materialize(_similar(pairs, _sets_of(pairs, docs, words), percent), "links", keep=True)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = both.select("a", "b", F.size("left").alias("n"), F.size("right").alias("m"),
                         F.size(F.array_intersect("left", "right")).alias("common"))
    return common.where(100 * F.col("common") >= percent * (F.col("n") + F.col("m") - F.col("common"))).select("a", "b")


def _commonness(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each bucket are, on a logarithmic scale from 0 to 255."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(1 << BUCKET_BITS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(n, (shingle_set(text, words) >> np.uint64(64 - BUCKET_BITS)).view(np.int64), 1)
        parts = n.reshape(-1, BUCKETS_PER_PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pd.DataFrame({"part": used, "counts": [parts[i].tobytes() for i in used]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        n = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "scale": [(4 * np.log2(np.maximum(n, 1))).astype(np.uint8).tobytes()]})

    scale = np.zeros(1 << BUCKET_BITS, np.uint8).reshape(-1, BUCKETS_PER_PART)
    counts = docs.select("text").mapInPandas(count, "part int, counts binary")
    for part, row in counts.groupBy("part").applyInPandas(add_up, "part int, scale binary").collect():
        scale[part] = np.frombuffer(row, np.uint8)
    return scale.ravel()


def _rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's rarest shingles in order, as many as it can lack in a similar document and one more."""
    scale = _commonness(docs, words)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows["text"]:
                s = shingle_set(text, words)
                ranked = np.sort(s >> np.uint64(8) | scale[s >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(56))
                found.append(ranked[:len(s) * (100 - percent) // 100 + 1].view(np.int64))
            yield pd.DataFrame({"a": rows["doc_id"], "rare": found})

    return docs.select("doc_id", "text").mapInPandas(pick, "a long, rare array<long>")


def _open_pairs(rare: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can be similar, from (a, n, rare).

    The shingles before the first common one are missing in the other document. With that many missing on each
    side, the rest must still be enough. For the shorter document this leaves about half of its rare shingles.
    """
    placed = rare.join(linked.withColumnRenamed("id", "a"), "a", "left").select(
        "a", "n", F.coalesce("component", "a").alias("component"), F.posexplode("rare").alias("place", "shingle"))
    placed = materialize(placed.select("a", "n", "component", "shingle", (F.col("n") - F.col("place")).alias("rest"),
                                       ((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")).alias("early")), "rare")
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max("early").alias("early"))
    shared = materialize(placed.join(open_.where("least < most AND early").select("shingle", "least"), "shingle"), "shared")
    # Members of the least component meet the others only, so a large group isn't compared with itself.
    inside = F.col("component") == F.col("least")
    short = shared.where("early").select("shingle", inside.alias("inside"), "a", "n", "component", "rest")
    long = shared.select("shingle", F.explode(F.when(inside, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("inside"),
                         F.col("a").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"), F.col("rest").alias("other_rest"))
    fits = (F.col("n") <= F.col("m")) & (F.col("component") != F.col("other")) & (
        (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("m")))
    return short.join(long, ["shingle", "inside"]).where(fits).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group the documents of (doc_id, text) whose shingle sets are ``percent`` similar (Jaccard) or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that can be reached
    over such links) and kept, true for one document of each group. Documents without words, null
    texts included, are linked with nothing. Rows that repeat a doc_id get the same group; other columns are
    ignored. Equal sets are joined first and only one of them is compared with others.
    """
    with scratch_tables(docs.sparkSession):
        return materialize(_groups(docs, shingle_words, percent), "groups", keep=True)


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    signed = materialize(_signatures(docs, shingle_words), "signatures")
    distinct = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")), "distinct")
    places = distinct.select("a", F.posexplode("keys").alias("tree", "region"))
    first = places.groupBy("tree", "region").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = materialize(places.join(first, ["tree", "region"]).where("a != b").select("a", "b").distinct(), "pairs")
    links = _confirmed(near, docs, shingle_words, percent)

    # The rare shingles and their shuffles go before the sets of the remaining pairs are written.
    with scratch_tables(docs.sparkSession):
        rare = _rare_shingles(docs, shingle_words, percent).join(distinct.select("a", "n"), "a")
        rest = _open_pairs(rare, connected_components(links), percent).join(near, ["a", "b"], "left_anti")
        rest = materialize(rest, "pairs", keep=True)
        del rare
    links = links.union(_confirmed(rest, docs, shingle_words, percent))
    linked = connected_components(links)

    group = distinct.join(linked, F.col("a") == F.col("id"), "left").select("digest", F.coalesce("component", "a").alias("component_id"))
    found = signed.drop("keys").join(group, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Groups of near-duplicate documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data}/documents.parquet"), shingle_words=4)
