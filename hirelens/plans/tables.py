"""Profiles of the warehouse's other tables, which the posting jobs don't know."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.column_profile import profile_columns
from hirelens.session import scratch_path
from hirelens.sources.sinks import write_table

TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def profile_any_table(spark: SparkSession, data_dir: str, tables: Sequence[str] = TABLES, out: str | None = None) -> DataFrame:
    """One row per table and column, written to ``out`` or below the shared folder: a first look at unknown data."""
    parts = [profile_columns(spark.read.parquet(f"{data_dir}/{t}.parquet")).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return spark.read.parquet(write_table(reduce(DataFrame.unionByName, parts), out or scratch_path(spark, "table-profiles")))
