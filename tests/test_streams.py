import datetime
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelens.plans import streams
from hirelens.sources.feeds import FEED_A_SCHEMA, FEED_B_SCHEMA
from hirelens.streaming import upsert
from tests.compare import assert_frames_match, duck

KEYS = {
    "stream_daily_posting_counts": ["source_file", "posting_day", "experience_level"],
    "stream_employer_counts": ["source_file", "company_name"],
    "stream_skill_counts": ["skill"],
    "stream_late_postings": ["source_file", "row_ord"],
    "incremental_feed_merge": ["source_file", "job_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_streams_match_duckdb_sql(spark, small_dir, name):
    expected = duck(small_dir).sql(getattr(streams, name.upper() + "_SQL")).df()
    assert_frames_match(getattr(streams, name)(spark, small_dir), expected, KEYS[name])


def _line(row_ord, day, job_id, level, date, skills, hour=9):
    ts = datetime.datetime(2024, 3, day, hour, 0, 0)
    return {"row_ord": row_ord, "file_name": f"landing/2024-03-{day:02d}/drop-000.csv", "ingested_at": ts,
            "job_id": job_id, "experience_level": level, "posting_date": date, "required_skills": skills}


# Made-up feed lines for the tests: repeated job ids, a null job id, a bad
# date, padded and lower-case levels, repeated and empty skill items.
DROPS = [
    [_line(1, 1, "J1", "se", "2024-02-01", "Python, SQL"),
     _line(2, 1, "J2", " MI ", "2024-02-28", "python,,Python"),
     _line(3, 1, None, "EN", "not a date", " SQL ")],
    [_line(4, 2, "J1", "SE", "2024-02-01 08:00:00", "SQL"),
     _line(5, 2, "J3", None, "2024-01-15", None)],
    [_line(6, 3, "J2", "MI", "2024-02-28", "Spark, Python, Spark"),
     _line(0, 3, "J4", "EX", "2023-12-31", "Go")],
]


def _write_drop(spark, root, rows, n):
    for source, schema in (("a", FEED_A_SCHEMA), ("b", FEED_B_SCHEMA)):
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        for r in full:
            r["row_ord"] = r["row_ord"] + (100 if source == "b" else 0)
            r["file_name"] = f"{source}/" + r["file_name"]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append") \
            .parquet(f"{root}/posting_feed_{source}.parquet")


def _landing(spark, upto):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, rows in enumerate(DROPS[:upto]):
        _write_drop(spark, root, rows, n)
    return root


def _duck_folder(root):
    con = duckdb.connect()
    for t in ("posting_feed_a", "posting_feed_b"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("run,name", [(streams.run_daily_posting_counts, "stream_daily_posting_counts"),
                                      (streams.run_employer_counts, "stream_employer_counts"),
                                      (streams.run_skill_counts, "stream_skill_counts"),
                                      (streams.run_late_postings, "stream_late_postings")])
def test_stream_restart_neither_loses_nor_repeats(spark, run, name):
    root = _landing(spark, 1)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run(spark, root, work, files_per_trigger=1)
    for n in (1, 2):
        _write_drop(spark, root, DROPS[n], n)
        run(spark, root, work, files_per_trigger=1)
    got = run(spark, root, work, files_per_trigger=1)
    expected = _duck_folder(root).sql(getattr(streams, name.upper() + "_SQL")).df()
    assert len(expected) > 0
    assert_frames_match(got, expected, KEYS[name])


def test_daily_counts_keep_null_levels_and_skip_bad_dates(spark):
    root = _landing(spark, 3)
    got = streams.run_daily_posting_counts(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = {(r.source_file, str(r.posting_day), r.experience_level): (r.postings, r.distinct_jobs)
            for r in got.collect()}
    assert rows[("a", "2024-02-01", "SE")] == (2, 1)
    assert rows[("a", "2024-02-28", "MI")] == (2, 1)
    assert rows[("a", "2024-01-15", None)] == (1, 1)
    assert all(day != "None" for _, day, _ in rows)


def test_skill_counts_keep_case_and_count_repeats(spark):
    root = _landing(spark, 3)
    got = {r.skill: (r.postings, r.mentions)
           for r in streams.run_skill_counts(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    # Two feeds carry the same lines, so every count is doubled.
    assert got["Python"] == (6, 6)
    assert got["python"] == (2, 2)
    assert got["Spark"] == (2, 4)
    assert "" not in got


def test_upsert_commits_files_in_arrival_order_and_resumes(spark):
    root = _landing(spark, 3)
    lines = _duck_folder(root)
    expected = lines.sql(streams.INCREMENTAL_FEED_MERGE_SQL).df()
    feeds = spark.read.schema(FEED_B_SCHEMA).parquet(f"{root}/posting_feed_b.parquet") \
        .withColumn("source_file", F.lit("b")) \
        .unionByName(spark.read.schema(FEED_A_SCHEMA).parquet(f"{root}/posting_feed_a.parquet")
                     .withColumn("source_file", F.lit("a")), allowMissingColumns=True)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert upsert.apply_pending(spark, feeds, store, files_per_run=2) == 2
    log = upsert.read_log(spark, store).orderBy("seq").collect()
    assert [r.seq for r in log] == [1, 2]
    assert [r.file_name for r in log] == ["a/landing/2024-03-01/drop-000.csv", "b/landing/2024-03-01/drop-000.csv"]
    # Changes written by a run that stopped before logging them stay invisible.
    spark.createDataFrame([(99, "a", "J9", (1, "x", datetime.datetime(2024, 1, 1)), 5)],
                          "seq int, source_file string, job_id string, "
                          "line struct<row_ord:bigint, file_name:string, ingested_at:timestamp_ntz>, lines bigint") \
        .drop("seq").write.mode("overwrite").parquet(f"{store}/changes/file_key=unfinished")
    partial = {(r.source_file, r.job_id): r.versions for r in upsert.current_table(spark, store).collect()}
    assert ("a", "J9") not in partial
    assert partial[("a", "J1")] == 1
    assert upsert.apply_all(spark, feeds, store, files_per_run=2) == 4
    assert upsert.apply_all(spark, feeds, store, files_per_run=2) == 0
    got = upsert.current_table(spark, store)
    assert_frames_match(got, expected, KEYS["incremental_feed_merge"])
    # The late file's smaller row_ord replaced the stored line of J4.
    j4 = [r for r in got.collect() if r.job_id == "J4" and r.source_file == "a"][0]
    assert j4.row_ord == 0 and j4.file_name.endswith("2024-03-03/drop-000.csv")


def test_upsert_writes_one_file_of_changes_per_landed_file(spark):
    # Made-up lines of three files, spread over many tasks.
    rows = spark.range(60_000, numPartitions=8).select(
        F.lit("a").alias("source_file"), F.concat(F.lit("J"), "id").alias("job_id"), F.col("id").alias("row_ord"),
        F.concat(F.lit("drop-"), F.col("id") % 3).alias("file_name"), F.lit(datetime.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("ingested_at"))
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert upsert.apply_all(spark, rows, store) == 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(spark.read.parquet(f"{store}/changes").inputFiles()) == 3
    assert upsert.current_table(spark, store).count() == 60_000


def test_upsert_counts_once_when_an_earlier_file_lands_after_a_stop(spark):
    day = lambda d: datetime.datetime(2024, 1, d)
    # Made-up lines. The earlier file has no job ids.
    schema = "source_file string, job_id string, row_ord bigint, file_name string, ingested_at timestamp_ntz"
    late = spark.createDataFrame([("a", "J1", 5, "late.csv", day(2))], schema)
    early = spark.createDataFrame([("a", None, 1, "early.csv", day(1))], schema)
    done, stopped = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    upsert.apply_all(spark, late, done)
    shutil.copytree(f"{done}/changes", f"{stopped}/changes")  # stopped before the log was written
    assert upsert.apply_all(spark, early.union(late), stopped) == 2
    assert [(r.job_id, r.versions) for r in upsert.current_table(spark, stopped).collect()] == [("J1", 1)]
