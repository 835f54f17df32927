"""The streaming and incremental jobs over the landed feeds.

Every job keeps its position and state in a checkpoint folder, so a stopped
run resumes where it left off. The query functions run each job over a data
folder in a fresh work folder below the shared checkpoint folder and return
its current result; the ``run_*`` functions take a fixed work folder so that
repeated runs continue one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans import sqltext as S
from hirelens.session import scratch_path
from hirelens.sources.feeds import read_feeds
from hirelens.streaming import upsert
from hirelens.streaming.changelog import latest_rows, run_batch_totals, run_changelog, summed_rows
from hirelens.streaming.counts import (daily_counts, daily_job_lines, employer_counts, employer_job_lines, late_lines,
                                       skill_counts)
from hirelens.streaming.feeds import feeds_stream, run_available

LATE_DAYS = 30
DAY_KEYS = ["source_file", "posting_day", "experience_level", "job_id"]
EMPLOYER_KEYS = ["source_file", "company_name", "job_id"]


def run_daily_posting_counts(spark: SparkSession, data_dir: str, work: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    run_batch_totals(feeds_stream(spark, data_dir, files_per_trigger), daily_job_lines,
                     f"{work}/totals", f"{work}/checkpoint")
    return daily_counts(summed_rows(spark, f"{work}/totals", DAY_KEYS))


def stream_daily_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and distinct jobs per posting day, source and level, counted by a stream."""
    return run_daily_posting_counts(spark, data_dir, scratch_path(spark, "daily-posting-counts"))


def run_employer_counts(spark: SparkSession, data_dir: str, work: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    run_batch_totals(feeds_stream(spark, data_dir, files_per_trigger), employer_job_lines,
                     f"{work}/totals", f"{work}/checkpoint")
    return employer_counts(summed_rows(spark, f"{work}/totals", EMPLOYER_KEYS))


def stream_employer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and distinct jobs per source and employer, counted by a stream, to spot a feed flooding one employer."""
    return run_employer_counts(spark, data_dir, scratch_path(spark, "employer-counts"))


def run_skill_counts(spark: SparkSession, data_dir: str, work: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    run_changelog(skill_counts(feeds_stream(spark, data_dir, files_per_trigger)),
                  f"{work}/changes", f"{work}/checkpoint")
    return latest_rows(spark, f"{work}/changes", ["skill"])


def stream_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings naming each skill and its total mentions, counted by a stream over both feeds."""
    return run_skill_counts(spark, data_dir, scratch_path(spark, "skill-counts"))


def run_late_postings(spark: SparkSession, data_dir: str, work: str, days: int = LATE_DAYS,
                      files_per_trigger: int | None = None) -> DataFrame:
    # The file sink commits each micro-batch once; reading its folder sees committed files only.
    late = late_lines(feeds_stream(spark, data_dir, files_per_trigger), days)
    run_available(late.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that landed more than 30 days after their posting date, flagged by a stream."""
    return run_late_postings(spark, data_dir, scratch_path(spark, "late-postings"))


def run_feed_merge(spark: SparkSession, data_dir: str, store: str, files_per_run: int = 512) -> DataFrame:
    upsert.apply_all(spark, read_feeds(spark, data_dir), store, files_per_run)
    return upsert.current_table(spark, store)


def incremental_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed file, in arrival order, into the (source, job id) table."""
    return run_feed_merge(spark, data_dir, scratch_path(spark, "feed-merge"))


_LINES = """lines AS (
  SELECT 'a' AS source_file, row_ord, file_name, ingested_at, job_id, experience_level, posting_date, required_skills,
    company_name
  FROM posting_feed_a
  UNION ALL
  SELECT 'b', row_ord, file_name, ingested_at, job_id, experience_level, posting_date, required_skills,
    company_name
  FROM posting_feed_b)"""

STREAM_DAILY_POSTING_COUNTS_SQL = f"""WITH {_LINES},
d AS (SELECT source_file, CAST({S.timestamp('posting_date')} AS DATE) AS posting_day,
        upper({S.strip('experience_level')}) AS experience_level, job_id FROM lines)
SELECT source_file, posting_day, experience_level, count(*)::BIGINT AS postings,
  count(DISTINCT job_id)::BIGINT AS distinct_jobs
FROM d WHERE posting_day IS NOT NULL GROUP BY ALL"""

STREAM_EMPLOYER_COUNTS_SQL = f"""WITH {_LINES}
SELECT source_file, {S.strip('company_name')} AS company_name, count(*)::BIGINT AS postings,
  count(DISTINCT job_id)::BIGINT AS distinct_jobs
FROM lines GROUP BY ALL"""

STREAM_SKILL_COUNTS_SQL = f"""WITH {_LINES},
numbered AS (SELECT row_number() OVER () AS line, required_skills FROM lines),
items AS (SELECT line, unnest({S.list_items('required_skills')}) AS skill FROM numbered)
SELECT skill, count(DISTINCT line)::BIGINT AS postings, count(*)::BIGINT AS mentions FROM items GROUP BY skill"""

STREAM_LATE_POSTINGS_SQL = f"""WITH {_LINES},
d AS (SELECT source_file, row_ord, job_id, CAST({S.timestamp('posting_date')} AS TIMESTAMP) AS posting_date,
        ingested_at FROM lines)
SELECT *, CAST({S.days_between('posting_date', 'ingested_at')} AS BIGINT) AS delay_days FROM d
WHERE {S.days_between('posting_date', 'ingested_at')} > {LATE_DAYS}"""

INCREMENTAL_FEED_MERGE_SQL = f"""WITH {_LINES}
SELECT source_file, job_id, arg_min(row_ord, row_ord) AS row_ord, arg_min(file_name, row_ord) AS file_name,
  arg_min(ingested_at, row_ord) AS ingested_at, count(*)::BIGINT AS versions
FROM lines WHERE job_id IS NOT NULL GROUP BY source_file, job_id"""

