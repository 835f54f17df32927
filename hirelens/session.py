"""Session helpers: a tuned local session for command-line runs and the shared work folder."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Tables written since the innermost scratch_tables() block began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)

# Settings a job of this library expects; cluster deployments override sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "hirelens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and streaming checkpoints live here so that a
    lost executor never loses them. The setting must come from the deployment.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one written table."""
    return f"{shared_dir(spark)}/hirelens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, keep: bool = False):
    """Write a DataFrame as Parquet under the shared folder and read it back.

    This cuts the lineage in one pass (unlike an RDD checkpoint, which
    computes its input twice) and later reads prune columns at the scan.
    Inside of ``scratch_tables`` the table goes when the block ends, unless it is to ``keep``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    written = _WRITTEN.get()
    if written is not None and not keep:
        written.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block, at its end.

    Results that are read later must be written with ``keep``. The shuffles behind the tables go as
    well: Spark drops them once the driver's objects for them are collected.
    """
    token = _WRITTEN.set([])
    try:
        yield
    finally:
        for path in _WRITTEN.get():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _WRITTEN.reset(token)
        gc.collect()
        spark._jvm.System.gc()
