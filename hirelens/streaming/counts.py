"""Streaming aggregates and filters over the posting feeds.

Each function takes a feed stream (or any DataFrame with the raw feed
columns) and returns the stream to run; batch DataFrames work too, which is
how the same logic is checked against a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import columns as C


def daily_job_lines(lines: DataFrame) -> DataFrame:
    """Lines per (source, posting day, level, job id); lines without a valid date are skipped.

    With the job id in the key, the sums over all batches give both the line count and the
    distinct job count of each day.
    """
    days = lines.select(
        "source_file",
        F.to_date(C.parse_timestamp("posting_date")).alias("posting_day"),
        C.normalize_code("experience_level").alias("experience_level"),
        "job_id")
    return days.where(F.col("posting_day").isNotNull()) \
        .groupBy("source_file", "posting_day", "experience_level", "job_id") \
        .agg(F.count(F.lit(1)).alias("lines"))


def daily_counts(job_lines: DataFrame) -> DataFrame:
    """Roll the per-job running lines up to postings and distinct jobs per day."""
    return job_lines.groupBy("source_file", "posting_day", "experience_level").agg(
        F.sum("lines").cast("bigint").alias("postings"),
        F.count("job_id").cast("bigint").alias("distinct_jobs"))


def employer_job_lines(lines: DataFrame) -> DataFrame:
    """Lines per (source, employer, job id); a missing employer is a group of its own."""
    return lines.select("source_file", C.strip_text("company_name").alias("company_name"), "job_id") \
        .groupBy("source_file", "company_name", "job_id").agg(F.count(F.lit(1)).alias("lines"))


def employer_counts(job_lines: DataFrame) -> DataFrame:
    """Roll the per-job lines up to postings and distinct jobs per source and employer."""
    return job_lines.groupBy("source_file", "company_name").agg(
        F.sum("lines").cast("bigint").alias("postings"),
        F.count("job_id").cast("bigint").alias("distinct_jobs"))


def skill_counts(lines: DataFrame) -> DataFrame:
    """Running postings and mentions per skill; each line adds one posting per distinct skill."""
    items = lines.select(C.list_items("required_skills").alias("_items"))
    per_line = items.select(F.explode(F.array_distinct("_items")).alias("skill"), "_items") \
        .select("skill", F.size(F.filter("_items", lambda x: x == F.col("skill"))).alias("_n"))
    return per_line.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"),
                                         F.sum("_n").cast("bigint").alias("mentions"))


def late_lines(lines: DataFrame, days: int = 30) -> DataFrame:
    """Lines that arrived more than ``days`` whole days after their posting date."""
    dated = lines.select("source_file", "row_ord", "job_id",
                         C.parse_timestamp("posting_date").alias("posting_date"), "ingested_at")
    delay = C.days_between("posting_date", "ingested_at").cast("bigint")
    return dated.withColumn("delay_days", delay).where(F.col("delay_days") > days)
