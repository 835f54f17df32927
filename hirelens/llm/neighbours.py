"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size that break few of its
links. A small classifier learns from the sample in which partitions a vector's neighbours lie. It files every
vector in its most probable partition and sends each query to several; there all vectors are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NEIGHBOURS = 20
#: Vectors that the partitions are learned from, about; fewer only where the table has fewer.
SAMPLE = 8192
PARTITIONS = 32
#: Partitions that a query is sent to. Vectors without clear clusters need most of them: on random-like
#: vectors of 64 numbers 24 of 32 find 93% of the true neighbours, while 12 would do for clustered ones.
PROBES = 25
#: Neighbours per vector in the graph of the sample.
GRAPH_DEGREE = 12
#: Vectors or queries of a partition that one task compares at a time.
BLOCK = 20_000


class Router(NamedTuple):
    """A linear classifier over partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable partitions of each vector, the best first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :n]


def usable(vector: np.ndarray | None) -> bool:
    """Whether a vector can take part: it exists, isn't zero and holds finite numbers only."""
    if vector is None or not len(vector):
        return False
    v = np.asarray(vector, np.float64)
    return bool(np.isfinite(v).all() and v.any())


def graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Per vector the rows of those with the largest inner products."""
    found = []
    for start in range(0, len(vectors), 1024):
        scores = vectors[start:start + 1024] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, degree, axis=1)[:, :degree])
    return np.concatenate(found)


def cut_graph(links: np.ndarray, partitions: int, seed: int = 1) -> np.ndarray:
    """Halve the graph again and again where few links cross.

    Averaging random values over the links of a part leaves its slowest mode, which differs most between
    loosely linked halves. Its median cuts the part into equal halves.
    """
    part = np.zeros(len(links), np.int64)
    values = np.random.default_rng(seed)
    for _ in range(int(math.log2(partitions))):
        inside = part[links] == part[:, None]
        weight = inside.sum(axis=1) + 1.0
        count = np.maximum(np.bincount(part), 1)
        x = values.standard_normal(len(links))
        for _ in range(60):
            x = (x + (x[links] * inside).sum(axis=1)) / weight
            x -= (np.bincount(part, x) / count)[part]
            x /= np.sqrt(np.bincount(part, x * x) / count)[part] + 1e-12
        order = np.lexsort((x, part))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        start = np.cumsum(count) - count
        part = 2 * part + (place - start[part] >= (count[part] + 1) // 2)
    return part


def learn_partitions(vectors: np.ndarray, partitions: int = PARTITIONS, rounds: int = 300) -> Router:
    """Fit the classifier: softmax regression on where the neighbours of each sampled vector lie."""
    vectors = vectors / np.linalg.norm(vectors, axis=1).mean()
    if len(vectors) <= 2 * partitions:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    links = graph(vectors, min(GRAPH_DEGREE, len(vectors) - 1))
    part = cut_graph(links, partitions)
    target = np.zeros((len(vectors), partitions))
    for column in (part, *part[links].T):
        np.add.at(target, (np.arange(len(vectors)), column), 1 / (1 + links.shape[1]))
    weights, bias = np.zeros((vectors.shape[1], partitions)), np.zeros(partitions)
    speed = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(rounds):
        odds = vectors @ weights + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(vectors)
        speed = [0.9 * speed[0] - 20 * vectors.T @ error, 0.9 * speed[1] - 20 * error.sum(axis=0)]
        weights, bias = weights + speed[0], bias + speed[1]
    return Router(weights, bias)


def fit_router(sample: DataFrame, partitions: int) -> Router:
    """Learn the partitions from a bounded sample in one task; only the classifier reaches the driver."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        router = learn_partitions(np.stack(rows.sort_values("vec_id")["embedding"]), partitions)
        return pd.DataFrame({"weights": [router.weights.tobytes()], "bias": [router.bias.tobytes()]})

    found = sample.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "weights binary, bias binary").first()
    if found is None:
        return Router(np.zeros((1, 1)), np.zeros(1))
    bias = np.frombuffer(found["bias"])
    return Router(np.frombuffer(found["weights"]).reshape(-1, len(bias)), bias)


def nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of ``rows`` for each query, itself left out, ties to the smaller id."""
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        wanted = np.stack(part["vector"]).astype(np.float64)
        scores = wanted @ vectors.T
        for query, vector, row in zip(part["vec_id"], wanted, scores, strict=True):
            row[ids == query] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf) if np.isfinite(least) else row > -np.inf)
            # Equal vectors must get equal scores, so each product is summed anew in the same order.
            exact = (vectors[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]})


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, partitions: int = PARTITIONS, probes: int = PROBES) -> DataFrame:
    """Find the ``k`` nearest vectors (largest inner product) of each query.

    Both tables hold (vec_id, embedding) with vectors of one length. Returns query_id, rank (from 1),
    vec_id and score, in double precision. A query's own id is left out, and ties go to the smaller id. Vectors that are null,
    zero or hold null or non-finite numbers take no part. Repeated ids count once; other columns are ignored.
    """
    def route(router: Router, n: int):
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                rows = rows[[usable(v) for v in rows["embedding"]]]
                if len(rows):
                    found = router.ranked(np.stack(rows["embedding"]).astype(np.float64), n)
                    yield pd.DataFrame({"vec_id": rows["vec_id"], "vector": rows["embedding"], "part": list(found)})
        return send

    complete = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows, asked = (t.where(complete & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                   for t in (vectors, queries))
    share = min(1.0, SAMPLE / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    router = fit_router(sample, partitions)
    schema = "vec_id long, vector array<double>, part array<long>"
    filed = rows.dropDuplicates(["vec_id"]).mapInPandas(route(router, 1), schema).withColumn("part", F.explode("part"))
    sent = asked.dropDuplicates(["vec_id"]).mapInPandas(route(router, probes), schema).withColumn("part", F.explode("part"))

    # Large partitions are dealt out to several tasks, queries and vectors alike.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias(name))

    sizes = F.broadcast(blocks(filed, "row_blocks").join(blocks(sent, "query_blocks"), "part"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).alias(n[:-1])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n[:-1])
    key = ["part", "row_block", "query_block"]
    left = sent.join(sizes, "part").select("vec_id", "vector", "part", own("query_blocks"), every("row_blocks"))
    right = filed.join(sizes, "part").select("vec_id", "vector", "part", own("row_blocks"), every("query_blocks"))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = list(nearest(queries, rows, k)) if len(queries) and len(rows) else []
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
