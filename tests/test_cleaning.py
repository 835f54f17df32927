from hirelens.plans import cleaning
from tests.compare import assert_frames_match, duck


def test_validate_matches_duckdb_sql(spark, sf_dir):
    expected = duck(sf_dir).sql(cleaning.VALIDATE_FEED_ROWS_SQL).df()
    assert_frames_match(cleaning.validate_feed_rows(spark, sf_dir), expected, ["source_file", "row_ord"])


def test_cleaned_sources_match_duckdb_sql(spark, sf_dir):
    expected = duck(sf_dir).sql(cleaning.CLEAN_SOURCE_FEED_SQL).df()
    assert_frames_match(cleaning.clean_source_feed(spark, sf_dir), expected, ["source_file", "row_ord"])


def test_merged_matches_duckdb_sql(spark, sf_dir):
    expected = duck(sf_dir).sql(cleaning.MERGE_CLEANED_SOURCES_SQL).df()
    assert_frames_match(cleaning.merge_cleaned_sources(spark, sf_dir), expected, ["source_file", "row_ord"])


def test_dates_ignore_the_session_time_zone(spark):
    from hirelens.functions.columns import date_fails, parse_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 doesn't exist in New York on this day.
        texts = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10",), ("2025-02-30",)], "t string")
        rows = texts.select(parse_timestamp("t").cast("string").alias("t"), date_fails("t").alias("bad")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("2024-03-10 02:30:00", False), ("2024-03-10 00:00:00", False), (None, True)]


def test_each_raw_field_is_parsed_once(spark, small_dir, capsys):
    from hirelens.functions.columns import DATE_PATTERN, NUMBER_PATTERN
    from hirelens.sources.feeds import read_feed
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        cleaning.parse_feed_lines(read_feed(spark, small_dir, "b"), "b").explain()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    plan = capsys.readouterr().out
    assert (plan.count(NUMBER_PATTERN), plan.count(DATE_PATTERN)) == (6, 2)


def test_fields_are_stripped_parsed_and_checked(spark):
    from hirelens.functions.columns import parse_fails, parse_number, strip_text
    # Texts made up for the test: padding of several kinds, missing tokens, and numbers that a plain cast would take.
    texts = ["\u00a0 12\t", "1e3\n", " n/a ", "", None, "1d", "Infinity", "NaN", "a b ", "\u3000x\u2003", " \n "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("s", strip_text("t"))
    rows = rows.withColumn("n", parse_number("s", stripped=True)).withColumn("bad", parse_fails("s", "n")).orderBy("i").collect()
    assert [r.s for r in rows] == ["12", "1e3", "n/a", "", None, "1d", "Infinity", "NaN", "a b", "x", ""]
    assert [r.n for r in rows] == [12.0, 1000.0] + [None] * 9
    assert [r.t for r in rows if r.bad] == ["1d", "Infinity", "a b ", "\u3000x\u2003"]


def test_keep_first_keeps_every_row_without_a_key(spark):
    from hirelens.operators.clean import keep_first
    rows = spark.createDataFrame([("x", 3), ("x", 1), (None, 2), (None, 4), ("y", 5)], "k string, o long")
    assert sorted(r.o for r in keep_first(rows, ["k"], ["o"]).collect()) == [1, 2, 4, 5]


def test_csv_without_ids_is_cleaned_by_hand_worked_rules(spark):
    import tempfile

    from hirelens.sources.sinks import write_csv
    # Postings made up for the test; the first two differ only in a gap that the median fills.
    base = {"job_title": 'Lead, "Data"\nTeam ', "salary_usd": "100", "salary_currency": "USD", "experience_level": " se",
            "employment_type": "FT", "company_location": "Chile", "employee_residence": "chile ", "company_size": "M",
            "remote_ratio": "50", "required_skills": "SQL, Python", "education_required": "PhD", "years_experience": "5",
            "industry": "Retail", "posting_date": "2024-02-28", "application_deadline": "2024-03-01",
            "job_description_length": "900", "benefits_score": "7.5", "company_name": "Ace"}
    rows = [base, base | {"salary_usd": "N/A"}, base | {"salary_usd": "90", "company_name": "null"},
            base | {"salary_usd": "110", "company_name": " null"}]
    names = list(base)
    table = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], ", ".join(f"{c} string" for c in names))
    codes = spark.createDataFrame([("experience_level", "SE", 3), ("education_required", "PhD", 5)],
                                  "code_set string, code string, ordinal long")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(table.toDF(*[f" {c} " for c in names]), f"{work}/in")
    got = cleaning.clean_csv(spark, f"{work}/in", codes, f"{work}/out").orderBy("salary_usd").collect()
    assert [(r.salary_usd, r.salary_local, r.company_name) for r in got] == [
        (90.0, 90.0, "Ace"), (100.0, 100.0, "Ace"), (110.0, 110.0, "null")]
    first = got[0]
    assert (first.job_title, first.experience_level, first.experience_level_ord) == ('Lead, "Data"\nTeam', "SE", 3.0)
    assert (first.home_country_match, first.skills_count, first.days_to_deadline) == (1, 2, 2.0)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{work}/out").count() == 3
