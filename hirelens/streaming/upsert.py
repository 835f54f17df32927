"""Incremental upsert of landed feed files into a table keyed by (source, job id).

Files are applied in arrival order (``ingested_at``, then ``file_name``).
Each applied file has one commit: its per-key change (least ``row_ord``
line and line count) is written under ``changes/file_key=...`` and its row in the
``log`` table records the commit. Readers only see changes whose file is in
the log, so a run that stops part-way loses nothing and counts nothing
twice: folders are named after their file, so whatever order the next run applies
files in, it overwrites the uncommitted changes before it logs them.

Runs take up to ``files_per_run`` pending files at a time and compute all of
their changes in one distributed aggregation, so the cost per run is one
scan of the landed lines plus one shuffle, not one job per file. Because the
stored line is a minimum and ``versions`` a sum, the table after any prefix
of commits equals applying those files one by one; a late file with a
smaller ``row_ord`` replaces the stored line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirelens.operators.ranks import global_rank

KEYS = ["source_file", "job_id"]
#: Landed lines that one task turns into changes, about, at most.
TASK_LINES = 1_000_000
LOG_SCHEMA = "seq bigint, file_name string, source_file string, ingested_at timestamp_ntz, lines bigint"


def file_key() -> Column:
    """The name of a file's folder of changes."""
    return F.md5(F.concat_ws(":", "source_file", "file_name")).alias("file_key")


def read_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """The applied-files log: one row per committed file with its commit number."""
    try:
        return spark.read.parquet(f"{store_dir}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its source, arrival time and line count."""
    return lines.groupBy("file_name", "source_file").agg(F.min("ingested_at").alias("ingested_at"),
                                                         F.count(F.lit(1)).alias("lines"))


def apply_pending(spark: SparkSession, lines: DataFrame, store_dir: str, files_per_run: int = 512) -> int:
    """Commit the next ``files_per_run`` unapplied files in arrival order; return how many."""
    log = read_log(spark, store_dir)
    last = log.agg(F.max("seq")).first()[0] or 0
    pending = landed_files(lines).join(log.select("file_name", "source_file"), ["file_name", "source_file"], "left_anti")
    ordered = global_rank(pending.withColumn("_t", F.unix_micros(F.col("ingested_at").cast("timestamp"))),
                          "_t", name="_pos", tiebreak=["file_name"])
    batch = ordered.where(F.col("_pos") <= files_per_run) \
        .select((F.col("_pos") + F.lit(last)).alias("seq"), "file_name", "source_file", "ingested_at", "lines")
    # The run's file list is written once, so a lost executor cannot reorder it.
    batch.write.mode("overwrite").parquet(f"{store_dir}/staged")
    batch = spark.read.parquet(f"{store_dir}/staged")
    count = batch.count()
    if count == 0:
        return 0
    # At most files_per_run rows: a bounded list of files joined to the landed lines.
    parts = F.ceil(F.col("lines") / TASK_LINES).alias("_parts")
    landed = lines.select(*KEYS, "row_ord", "file_name", "ingested_at").where(F.col("job_id").isNotNull()) \
        .join(F.broadcast(batch.select("file_name", "source_file", parts)), ["file_name", "source_file"])
    # All changes of a file come from one task, or a few for a large file. Otherwise every task would add a small file to
    # every folder, and their number would grow with both.
    own = landed.select("*", file_key(), F.pmod(F.hash("job_id"), F.col("_parts")).alias("_part")).repartition("file_key", "_part")
    changes = own.groupBy("file_key", "_part", *KEYS).agg(
        F.min_by(F.struct("row_ord", "file_name", "ingested_at"), "row_ord").alias("line"),
        F.count(F.lit(1)).alias("lines")).drop("_part")
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("file_key").parquet(f"{store_dir}/changes")
    batch.write.mode("append").parquet(f"{store_dir}/log")
    return count


def apply_all(spark: SparkSession, lines: DataFrame, store_dir: str, files_per_run: int = 512) -> int:
    """Apply every landed file not yet in the log; return the number applied."""
    total = 0
    while True:
        applied = apply_pending(spark, lines, store_dir, files_per_run)
        total += applied
        if applied < files_per_run:
            return total


def current_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The upserted table over all committed files: stored line and versions per key."""
    log = read_log(spark, store_dir).select(file_key())
    try:
        changes = spark.read.parquet(f"{store_dir}/changes")
    except AnalysisException:
        return spark.createDataFrame([], "source_file string, job_id string, row_ord bigint, file_name string, "
                                         "ingested_at timestamp_ntz, versions bigint")
    committed = changes.join(log, "file_key", "left_semi")
    table = committed.groupBy(*KEYS).agg(F.min_by("line", "line.row_ord").alias("line"),
                                         F.sum("lines").alias("versions"))
    return table.select(*KEYS, "line.row_ord", "line.file_name", "line.ingested_at",
                        F.col("versions").cast("bigint"))
