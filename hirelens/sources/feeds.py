"""Readers for the landed posting feeds and the ordinal code table.

Every read uses an explicit schema, so no job infers types from data and a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RAW_TEXT = ["job_id", "job_title", "salary_usd", "salary_currency", "experience_level",
             "employment_type", "company_location", "employee_residence", "company_size",
             "remote_ratio", "required_skills", "education_required", "years_experience",
             "industry", "posting_date", "application_deadline", "job_description_length",
             "benefits_score", "company_name"]


def _feed_schema(with_local: bool) -> T.StructType:
    fields = [T.StructField("row_ord", T.LongType(), False),
              T.StructField("file_name", T.StringType(), False),
              T.StructField("ingested_at", T.TimestampNTZType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in _RAW_TEXT]
    if with_local:
        fields.append(T.StructField("salary_local", T.StringType(), True))
    return T.StructType(fields)


FEED_A_SCHEMA = _feed_schema(with_local=False)
FEED_B_SCHEMA = _feed_schema(with_local=True)
FEED_SCHEMAS = {"a": FEED_A_SCHEMA, "b": FEED_B_SCHEMA}
FEED_TABLES = {"a": "posting_feed_a", "b": "posting_feed_b"}

ORDINAL_CODES_SCHEMA = T.StructType([
    T.StructField("code_id", T.LongType(), False),
    T.StructField("code_set", T.StringType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("ordinal", T.LongType(), False),
    T.StructField("label", T.StringType(), False),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One raw feed with its own explicit schema and a ``source_file`` tag."""
    schema = FEED_SCHEMAS[source]
    df = spark.read.schema(schema).parquet(table_path(data_dir, FEED_TABLES[source]))
    return df.withColumn("source_file", F.lit(source))


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds stacked by column name; feed a gets a null ``salary_local``."""
    a = read_feed(spark, data_dir, "a")
    b = read_feed(spark, data_dir, "b")
    return a.unionByName(b, allowMissingColumns=True)


def read_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ORDINAL_CODES_SCHEMA).parquet(table_path(data_dir, "ordinal_codes"))
