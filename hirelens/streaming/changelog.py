"""Exactly-once results of streaming aggregates as a change log.

An update-mode aggregate emits, per micro-batch, the groups whose running
values changed. Each batch is written to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
never adds to it; the aggregate state itself lives in the checkpoint. The
current result is the latest row of every group, found with one grouped
aggregation over the log. Only changed groups are written per batch.

Counts that merely add up need no state: each batch writes its own totals the same way, and the
result is their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.streaming.feeds import run_available

BATCH = "batch_id"


def run_changelog(aggregate: DataFrame, log_dir: str, checkpoint: str, name: str | None = None) -> None:
    """Run an update-mode streaming aggregate over the available input into ``log_dir``."""
    spark = aggregate.sparkSession
    # An empty seed batch gives the log its schema before any data arrives.
    spark.createDataFrame([], aggregate.schema).write.mode("overwrite").parquet(f"{log_dir}/{BATCH}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/{BATCH}={batch_id}")

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
    run_available(writer, checkpoint, name)


def run_batch_totals(lines: DataFrame, totals: Callable[[DataFrame], DataFrame], log_dir: str, checkpoint: str) -> None:
    """Write ``totals(batch)`` of every micro-batch of the available input into ``log_dir``."""
    lines.sparkSession.createDataFrame([], totals(lines).schema).write.mode("overwrite").parquet(f"{log_dir}/{BATCH}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("overwrite").parquet(f"{log_dir}/{BATCH}={batch_id}")

    run_available(lines.writeStream.foreachBatch(write_batch), checkpoint)


def summed_rows(spark: SparkSession, log_dir: str, keys: Sequence[str]) -> DataFrame:
    """The totals of all batches added up per group."""
    log = spark.read.parquet(log_dir)
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns if c not in keys and c != BATCH])


def latest_rows(spark: SparkSession, log_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged row of every group: the streaming aggregate's current result."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
