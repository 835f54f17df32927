"""Density clusters of any number of rows, by way of a grid.

Cells are so small that any two rows of one cell are neighbours. All core rows of a cell therefore belong to one
cluster, and links run between cells, whose number depends on the space that the rows fill. Most questions are
settled by the cells' bounding boxes and sizes. Only what the boxes leave open is looked up in the rows, which are
packed into blocks of bounded size, so that no cell has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.components import connected_components
from hirelens.operators.ranks import global_rank
from hirelens.session import materialize, scratch_tables

#: Rows of one cell that are packed together, about.
BLOCK_ROWS = 2_000
#: Distances computed at once in a task, at most.
CHUNK = 1_000_000
#: Share by which boxes must clear the radius, so that rounding can't settle a question wrongly.
SLACK = 1e-9


def _boxes(rows: DataFrame, dims: int, by: str, *more: Column) -> DataFrame:
    """Per group the smallest and largest coordinates of the points ``x``."""
    return rows.groupBy(by).agg(F.array(*[F.min(F.col("x")[j]) for j in range(dims)]).alias("lo"),
                                F.array(*[F.max(F.col("x")[j]) for j in range(dims)]).alias("hi"), *more)


def _gap(a: str, b: str, dims: int) -> Column:
    """Least squared distance between the points of two boxes."""
    return sum((F.pow(F.greatest(F.col(f"{a}.lo")[j] - F.col(f"{b}.hi")[j], F.col(f"{b}.lo")[j] - F.col(f"{a}.hi")[j], F.lit(0.0)), 2)
                for j in range(dims)), F.lit(0.0))


def _reach(a: str, b: str, dims: int) -> Column:
    """Largest squared distance between the points of two boxes."""
    return sum((F.pow(F.greatest(F.col(f"{a}.hi")[j] - F.col(f"{b}.lo")[j], F.col(f"{b}.hi")[j] - F.col(f"{a}.lo")[j]), 2)
                for j in range(dims)), F.lit(0.0))


def _near_cells(cells: DataFrame, dims: int, eps: float) -> DataFrame:
    """Ordered pairs of cells whose boxes come within ``eps``: (a, b, rows of b, whether all their points are neighbours).

    Cells are looked up through larger ones of three cells a side, which only have neighbours next to them.
    """
    limit = eps * eps
    placed = cells.withColumn("place", F.transform("cell", lambda c: F.floor(c / 3)))
    steps = placed.select("place").distinct().withColumn("other", F.array().cast("array<bigint>"))
    for j in range(dims):
        steps = steps.withColumn("step", F.explode(F.array(*[F.lit(s) for s in (-1, 0, 1)]))) \
            .withColumn("other", F.concat("other", F.array(F.col("place")[j] + F.col("step"))))
    packed = placed.groupBy("place").agg(F.collect_list("id").alias("ids"), F.collect_list("n").alias("sizes"),
                                         F.flatten(F.collect_list(F.concat("lo", "hi"))).alias("boxes"))
    pairs = steps.drop("step").join(packed.toDF("other", "b", "n", "q"), "other").join(packed.toDF("place", "a", "_n", "p"), "place")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for pair in batch.itertuples(index=False):
                p, q = pair.p.reshape(-1, 2, dims), pair.q.reshape(-1, 2, dims)
                gap, reach = np.zeros((len(p), len(q))), np.zeros((len(p), len(q)))
                for j in range(dims):
                    below, above = p[:, None, 0, j] - q[None, :, 1, j], q[None, :, 0, j] - p[:, None, 1, j]
                    gap += np.maximum(np.maximum(below, above), 0) ** 2
                    reach += np.minimum(below, above) ** 2
                i, k = np.nonzero(gap <= limit * (1 + SLACK))
                a, b = pair.a[i], pair.b[k]
                found.append((a, b, pair.n[k], (a == b) | (reach[i, k] <= limit * (1 - SLACK))))
            if found:
                yield _columns(found, ["a", "b", "n", "whole"])

    return pairs.select("a", "b", "n", "p", "q").mapInPandas(compare, "a long, b long, n long, whole boolean")


def _blocks(rows: DataFrame, *more: str) -> DataFrame:
    """Rows of each cell in blocks: (cell, points one after another)."""
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / BLOCK_ROWS))
    return rows.groupBy("id", *more, part.alias("part")).agg(F.flatten(F.collect_list("x")).alias("points"))


def _neighbours(asked: DataFrame, blocks: DataFrame, dims: int, eps: float, *more: str) -> DataFrame:
    """How many points of a block are within ``eps`` of each asked point: (row, found) and the block's ``more``.

    ``asked`` holds (row, x, id of a cell to look in). A cell is only asked about rows of thinly filled cells around it.
    """
    questions = asked.groupBy("id").agg(F.collect_list("row").alias("rows"), F.flatten(F.collect_list("x")).alias("xs"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for block in batch.itertuples(index=False):
                points, x = block.points.reshape(-1, dims), block.xs.reshape(-1, dims)
                step = max(1, CHUNK // len(points))
                found = np.concatenate([(_distances(x[i:i + step], points) <= eps).sum(axis=1) for i in range(0, len(x), step)])
                held = found > 0
                near.append((block.rows[held], found[held], *[np.full(held.sum(), getattr(block, m)) for m in more]))
            if near:
                yield _columns(near, ["row", "found", *more])

    return blocks.join(questions, "id").select("points", "rows", "xs", *more).mapInPandas(
        count, "row long, found long" + "".join(f", {m} long" for m in more))


def _columns(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, zip(*parts, strict=True), strict=True)})


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        squares += (a[:, j, None] - b[None, :, j]) ** 2
    return np.sqrt(squares)


def _touching(pairs: DataFrame, blocks: DataFrame, dims: int, eps: float) -> DataFrame:
    """Those pairs (a, b) of cells that hold points within ``eps`` of each other."""
    def touch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = []
            for one, other in zip(batch["p"], batch["q"], strict=True):
                x, points = one.reshape(-1, dims), other.reshape(-1, dims)
                step = max(1, CHUNK // len(points))
                held.append(any((_distances(x[i:i + step], points) <= eps).any() for i in range(0, len(x), step)))
            yield batch.loc[held, ["a", "b"]]

    return pairs.join(blocks.select(F.col("id").alias("a"), F.col("points").alias("p")), "a") \
        .join(blocks.select(F.col("id").alias("b"), F.col("points").alias("q")), "b") \
        .select("a", "b", "p", "q").mapInPandas(touch, "a long, b long").distinct()


def density_clusters(points: DataFrame, cols: Sequence[str], order: str, eps: float, min_rows: int) -> DataFrame:
    """Add ``cluster`` and ``is_core`` to ``points``, whose columns ``cols`` hold no nulls.

    Rows within ``eps`` of each other are neighbours, and a row is its own neighbour. Rows with at least ``min_rows``
    neighbours are core rows; neighbouring core rows share a cluster. Other rows join the first cluster that has a core
    row among their neighbours, or get -1. Clusters are numbered from 0 by their first core row in ``order``, a unique long.
    """
    with scratch_tables(points.sparkSession):
        labels = _labels(points, list(cols), order, eps, min_rows)
        return materialize(points.join(labels.withColumnRenamed("row", order), order), "density-clusters", keep=True)


def _labels(points: DataFrame, cols: list[str], order: str, eps: float, min_rows: int) -> DataFrame:
    dims, limit = len(cols), eps * eps
    side = eps / dims ** 0.5 * (1 - SLACK)
    x = F.array(*[F.col(c).cast("double") for c in cols])
    placed = points.select(F.col(order).alias("row"), x.alias("x")).withColumn("cell", F.transform("x", lambda v: F.floor(v / side)))
    # A cell is named by its first row.
    cells = materialize(_boxes(placed, dims, "cell", F.min("row").alias("id"), F.count(F.lit(1)).alias("n")), "cells")
    near = materialize(_near_cells(cells, dims, eps), "near-cells")

    # Cells with enough rows around them that are all neighbours hold core rows only. The others have few rows.
    sure = near.where("whole").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("sure"))
    rows = materialize(placed.join(cells.select("cell", "id", "n").join(sure, "id"), "cell").drop("cell"), "rows")
    thin = rows.where(F.col("sure") < min_rows)
    asked = thin.select("row", "x", F.col("id").alias("a")).join(near.where(~F.col("whole")).select("a", F.col("b").alias("id")), "a").drop("a")
    more = _neighbours(asked, _blocks(rows), dims, eps).groupBy("row").agg(F.sum("found").alias("more"))
    is_core = F.col("sure") + F.coalesce("more", F.lit(0)) >= min_rows
    rows = materialize(rows.join(more, "row", "left").select("row", "x", "id", "n", is_core.alias("is_core")), "core-rows")

    # Cells with core rows are linked where two of these are neighbours.
    cores = rows.where("is_core")
    held = materialize(_boxes(cores, dims, "id", F.min("row").alias("first"), F.min_by("x", "row").alias("x")), "core-cells")
    side_of = lambda end, box: held.select(F.col("id").alias(end), F.struct("lo", "hi", "x", "first").alias(box))
    pairs = near.where("a < b").select("a", "b").join(side_of("a", "p"), "a").join(side_of("b", "q"), "b")
    apart = sum((F.pow(F.col("p.x")[j] - F.col("q.x")[j], 2) for j in range(dims)), F.lit(0.0))
    linked = F.least(_reach("p", "q", dims), apart) <= limit * (1 - SLACK)
    pairs = materialize(pairs.where(_gap("p", "q", dims) <= limit * (1 + SLACK)).select(
        "a", "b", F.col("p.first").alias("u"), F.col("q.first").alias("v"), linked.alias("linked")), "core-pairs")
    links = pairs.where("linked").select("u", "v")
    known = connected_components(links)
    # Rows are only compared for cells that no chain of links joins yet.
    name = lambda end: known.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
    open_pairs = pairs.where("not linked").join(name("u"), "u", "left").join(name("v"), "v", "left") \
        .where(F.coalesce("of_u", "u") != F.coalesce("of_v", "v"))
    touching = _touching(open_pairs.select("a", "b"), _blocks(cores), dims, eps)
    links = links.union(open_pairs.join(touching, ["a", "b"]).select("u", "v"))
    clusters = held.select("id", "first").join(connected_components(links).withColumnRenamed("id", "first"), "first", "left") \
        .select("id", F.coalesce("component", "first").alias("cluster"))
    cores = materialize(cores.join(clusters, "id"), "clustered-cores")

    rest = rows.where("not is_core")
    asked = rest.select("row", "x", F.col("id").alias("a")).join(near.select("a", F.col("b").alias("id")), "a").drop("a")
    joined = _neighbours(asked, _blocks(cores, "cluster"), dims, eps, "cluster").groupBy("row").agg(F.min("cluster").alias("cluster"))
    numbers = global_rank(clusters.select("cluster").distinct(), "cluster", name="number")
    found = cores.select("row", "cluster", "is_core").union(rest.join(joined, "row", "left").select("row", "cluster", "is_core"))
    return found.join(numbers, "cluster", "left").select(
        "row", F.coalesce(F.col("number") - 1, F.lit(-1)).cast("int").alias("cluster"), "is_core")
