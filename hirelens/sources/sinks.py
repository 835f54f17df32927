"""Writers for result tables: Parquet tables, CSV reports and a JSON summary document."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.columns import MISSING_TOKENS


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as Parquet and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a header CSV that keeps outer blanks; every value is quoted, with quotes inside doubled."""
    df.write.mode(mode).options(header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False).csv(path)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV as text, its column names stripped and missing-value tokens as null.

    Values may hold line breaks, so a file is read by one task; large inputs should come as many files.
    """
    raw = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n").csv(path)
    named = raw.toDF(*[c.strip() for c in raw.columns])
    return named.select(*[F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) for c in named.columns])


def write_json_document(spark: SparkSession, document: dict, path: str) -> str:
    """Write one small JSON document (a report, never row data) as a one-line JSON table."""
    spark.createDataFrame([(json.dumps(document, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    return path
