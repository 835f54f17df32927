"""Feature rows packed into blocks of binned numbers, the common input of the tree and perceptron trainers.

A block is one row of a written table: arrays of up to ``BLOCK_ROWS`` rows, column by column, as bytes.
Iterative trainers read a block without looking at single rows. Several fits share the blocks: the
column ``held`` names, for each fit, the rows that it must not train on, so a holdout split and all
folds of a cross-validation are trained side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.features import categories
from hirelens.session import materialize, shared_dir

#: Small enough that a few thousand rows already keep several tasks busy.
BLOCK_ROWS = 5_000
#: Blocks that an iterative trainer reads as one, at most.
JOINED_BLOCKS = 20
#: Values between which a numeric feature can be split, at most.
NUMERIC_BINS = 64
#: Relative error of the bins' quantiles is one in this many ranks.
ACCURACY = 10_000


class Block(NamedTuple):
    """Rows of a block. ``cells`` has a column per feature, ``held`` one per fit."""

    row: np.ndarray
    y: np.ndarray
    x: np.ndarray
    cells: np.ndarray
    held: np.ndarray


@dataclass(frozen=True)
class Layout:
    """How features are laid out in cells.

    Every bin of a numeric feature and every category of a categorical one has a cell of its own. ``starts``
    holds each feature's first cell and the end of the last. Numeric features come first.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    values: tuple[tuple[str, ...], ...]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *(len(e) + 1 for e in self.edges), *(len(v) + 1 for v in self.values)])

    @property
    def feature(self) -> np.ndarray:
        """Each cell's feature."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @property
    def encoded(self) -> np.ndarray:
        """Each cell's column in a design of numbers and indicators, one per category."""
        f, n = self.feature, len(self.numeric)
        return np.where(f < n, f, n + np.cumsum(f >= n) - 1)

    @property
    def names(self) -> list[str]:
        """Names of the encoded columns; a category unseen when the layout was made has none of its own."""
        return [*self.numeric, *(f"{c}_{v}" for c, vs in zip(self.categorical, self.values, strict=True) for v in (*vs, ""))]


def make_layout(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Layout:
    """Bins at the features' approximate quantiles, categories in sorted order."""
    shares = [i / NUMERIC_BINS for i in range(1, NUMERIC_BINS)]
    cuts = rows.agg(*[F.percentile_approx(c, shares, ACCURACY).alias(c) for c in numeric]).first() if numeric else []
    vocabulary = categories(rows, categorical) if categorical else {}
    return Layout(tuple(numeric), tuple(categorical), tuple(np.unique(c or []).astype(float) for c in cuts),
                  tuple(tuple(vocabulary[c] or ()) for c in categorical))


def pack_blocks(rows: DataFrame, layout: Layout, row: str, label: str, held: Sequence[str], name: str = "blocks") -> DataFrame:
    """Write ``rows`` as blocks: the long id ``row``, the label, the features, and a boolean column per fit in ``held``."""
    numeric, categorical, starts = layout.numeric, layout.categorical, layout.starts
    codes = [{v: i for i, v in enumerate(vs)} for vs in layout.values]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            take = lambda c, kind: rows.column(c).to_numpy(zero_copy_only=False).astype(kind)
            n = rows.num_rows
            x = np.empty((n, len(numeric)), np.float32)
            cells = np.empty((n, len(starts) - 1), np.int32)
            for j, c in enumerate(numeric):
                value = take(c, float)
                x[:, j], cells[:, j] = value, np.searchsorted(layout.edges[j], value)
            for j, c in enumerate(categorical):
                cells[:, len(numeric) + j] = [codes[j].get(v, len(codes[j])) for v in rows.column(c).to_pylist()]
            cells += starts[:-1].astype(np.int32)
            out = np.stack([take(c, bool) for c in held], axis=1)
            parts = (take(row, np.int64), take(label, float), x, cells, out)
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                                             names=["n", *Block._fields])

    schema = "n long, " + ", ".join(f"{f} binary" for f in Block._fields)
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    return materialize(rows.select(row, label, *numeric, *categorical, *held).repartition(parts, row).mapInArrow(pack, schema), name)


def read_block(record) -> Block:
    """A block from its written row."""
    n = record["n"]
    kinds = (np.int64, np.float64, np.float32, np.int32, np.bool_)
    found = [np.frombuffer(bytes(record[f]), k) for f, k in zip(Block._fields, kinds, strict=True)]
    return Block(*found[:2], *(a.reshape(n, -1) for a in found[2:]))


def join_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """One block for all that a task holds."""
    held = list(blocks)
    if held:
        yield Block(*(np.concatenate(parts) for parts in zip(*held, strict=True)))


def block_rdd(blocks: DataFrame) -> RDD:
    """The blocks as arrays for iterative training, one per task, with a place for checkpoints."""
    shared_dir(blocks.sparkSession)
    n, cores = blocks.count(), blocks.sparkSession.sparkContext.defaultParallelism
    # As few tasks as keep all cores busy, because each pass waits for every task.
    tasks = max(min(n, cores), -(-n // JOINED_BLOCKS), 1)
    return blocks.repartition(tasks).rdd.map(read_block).mapPartitions(join_blocks)


def score_blocks(blocks: DataFrame, predict) -> DataFrame:
    """(row, fit, prediction) of the rows that each fit held out; ``predict(block, fit)`` scores rows of a block."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                block = read_block(record)
                for fit in range(block.held.shape[1]):
                    part = Block(*(a[block.held[:, fit]] for a in block))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part.row), pa.array(np.full(len(part.row), fit, np.int32)), pa.array(predict(part, fit).astype(float))],
                        names=["row", "fit", "prediction"])

    return blocks.mapInArrow(score, "row long, fit int, prediction double")
