"""The posting feeds read as streams, and runs that drive a stream over its input.

A feed path may be a landing folder or a table's path; the reader globs it,
so files that land later are picked up by the next run. Files are taken in
arrival (modification) order, ``files_per_trigger`` at a time, and every run
stops when the input that exists at its start has been processed, leaving
its position and state in the checkpoint for the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hirelens.sources.feeds import FEED_SCHEMAS, FEED_TABLES, table_path


def feed_stream(spark: SparkSession, path: str, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """One feed as a stream with its explicit schema and a ``source_file`` tag."""
    reader = spark.readStream.schema(FEED_SCHEMAS[source])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path.rstrip("/") + "*").withColumn("source_file", F.lit(source))


def feeds_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds of a data folder as one stream, stacked by column name."""
    a = feed_stream(spark, table_path(data_dir, FEED_TABLES["a"]), "a", files_per_trigger)
    b = feed_stream(spark, table_path(data_dir, FEED_TABLES["b"]), "b", files_per_trigger)
    return a.unionByName(b, allowMissingColumns=True)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Run a stream over all input available now, then stop; raise when it failed."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
