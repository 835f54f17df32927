"""The cleaning job: validate raw feed lines, clean each source, merge the sources.

``run_cleaning`` writes the cleaned table of each source, the merged table
every analysis reads, the quarantined lines and a JSON summary document. The
merged table is written once per session and data folder and read back by
all later queries, which cuts the lineage of the cleaning plan.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.functions import columns as C
from hirelens.operators.clean import cap_outliers_iqr, impute, keep_first, union_by_name
from hirelens.operators.quantiles import exact_quantiles, quantiles_of_columns
from hirelens.session import materialize, scratch_path
from hirelens.sources.feeds import FEED_SCHEMAS, FEED_TABLES, read_feed, read_ordinal_codes
from hirelens.sources.sinks import read_csv, write_csv, write_json_document, write_table

VALIDATED_COLUMNS = ["salary_usd", "salary_local", "years_experience", "remote_ratio",
                     "job_description_length", "benefits_score", "posting_date", "application_deadline"]


def parse_feed_lines(raw: DataFrame, source: str) -> DataFrame:
    """Parse numbers and dates of raw lines and list the columns whose text fails.

    Keeps every raw column and adds ``<col>_parsed`` values plus
    ``invalid_columns`` (sorted names) and ``quarantined``.
    """
    inputs = [c for c in VALIDATED_COLUMNS if c in raw.columns]
    # Each raw field is stripped once and parsed once; what fails follows from the parsed value.
    stripped = raw.select("*", *[C.strip_text(c).alias(f"_s_{c}") for c in inputs])
    parse = {c: C.parse_timestamp if c in P.DATE_RAW else C.parse_number for c in inputs}
    parsed = stripped.select("*", *[(parse[c](f"_s_{c}", stripped=True) if c in inputs else F.lit(None).cast("double")).alias(f"{c}_parsed")
                                    for c in VALIDATED_COLUMNS])
    invalid = F.array_remove(F.array(*[F.when(C.parse_fails(f"_s_{c}", f"{c}_parsed"), c).otherwise("") for c in sorted(inputs)]), "")
    out = parsed.withColumn("invalid_columns", invalid).drop(*[f"_s_{c}" for c in inputs])
    return out.withColumn("quarantined", (F.size("invalid_columns") > 0) | F.col("job_id").isNull())


def checked_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its failing columns; writes the quarantined lines and the failures per column beside them."""
    out = scratch_path(spark, "checked-lines")
    lines = spark.read.parquet(write_table(validate_feed_rows(spark, data_dir), f"{out}/lines"))
    write_table(lines.where("quarantined").select("source_file", "row_ord", "invalid_columns"), f"{out}/quarantine")
    write_table(failure_counts(lines), f"{out}/failures")
    return lines


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of both feeds with parsed numbers and dates and its failing columns."""
    parts = []
    for source in P.SOURCES:
        lines = parse_feed_lines(read_feed(spark, data_dir, source), source)
        parts.append(lines.select(
            "source_file", "row_ord",
            *[F.col(f"{c}_parsed").alias(c) for c in VALIDATED_COLUMNS],
            "invalid_columns", "quarantined"))
    return parts[0].unionByName(parts[1])


def failure_counts(validated: DataFrame) -> DataFrame:
    """Failing lines per (source, column)."""
    return (validated.select("source_file", F.explode("invalid_columns").alias("column"))
                     .groupBy("source_file", "column").agg(F.count(F.lit(1)).alias("failures")))


def add_ordinal(rows: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_ord``, the ordinal of the column's code in its code set; null for unknown codes."""
    known = codes.where(F.col("code_set") == column).groupBy(F.col("code").alias("_code")).agg(
        F.min("ordinal").cast("double").alias(f"{column}_ord"))
    return rows.join(known, F.col(column) == F.col("_code"), "left").drop("_code")


def derive_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Parsed, derived and stripped rows of one source, before imputation.

    ``invalid_columns`` and ``quarantined`` come along, and quarantined lines keep their raw fields
    as one JSON text in ``raw_line``.
    """
    lines = parse_feed_lines(read_feed(spark, data_dir, source), source)
    raw_line = F.when(F.col("quarantined"), F.to_json(F.struct(*FEED_SCHEMAS[source].names)))
    return derive_columns(lines, read_ordinal_codes(spark, data_dir), "source_file", "row_ord", "job_id",
                          "invalid_columns", "quarantined", raw_line.alias("raw_line"))


def derive_columns(lines: DataFrame, codes: DataFrame, *keep) -> DataFrame:
    """The ``keep`` columns of parsed lines with stripped texts, typed numbers and dates, and derived features.

    Lines without a local salary column get their salary in USD there.
    """
    salary = F.col("salary_usd_parsed")
    local = F.col("salary_local_parsed") if "salary_local" in lines.columns else salary
    level = C.normalize_code("experience_level")
    texts = {c: C.strip_text(c) for c in P.TEXT_COLUMNS}
    texts["experience_level"] = level
    derived = lines.select(
        *keep,
        texts["job_title"].alias("job_title"),
        salary.alias("salary_usd"),
        local.alias("salary_local"),
        texts["salary_currency"].alias("salary_currency"),
        texts["experience_level"].alias("experience_level"),
        texts["employment_type"].alias("employment_type"),
        texts["company_location"].alias("company_location"),
        texts["employee_residence"].alias("employee_residence"),
        texts["company_size"].alias("company_size"),
        F.col("remote_ratio_parsed").alias("remote_ratio"),
        texts["required_skills"].alias("required_skills"),
        texts["education_required"].alias("education_required"),
        F.col("years_experience_parsed").alias("years_experience"),
        texts["industry"].alias("industry"),
        F.col("posting_date_parsed").alias("posting_ts"),
        F.col("application_deadline_parsed").alias("deadline_ts"),
        F.col("job_description_length_parsed").alias("job_description_length"),
        F.col("benefits_score_parsed").alias("benefits_score"),
        texts["company_name"].alias("company_name"),
        C.days_between("posting_date_parsed", "application_deadline_parsed").alias("days_to_deadline"),
        C.list_count("required_skills").alias("skills_count"),
        C.normalized_equals(texts["company_location"], texts["employee_residence"]).alias("home_country_match"),
    )
    return add_ordinal(add_ordinal(derived, codes, "experience_level"), codes, "education_required")


def clean_source(derived: DataFrame) -> DataFrame:
    """Clean the derived rows of one source: impute, keep first, cap, format dates.

    Statistics (medians, modes, quartiles) are computed over this source only, in several passes, so
    ``derived`` should be a written table.
    """
    filled = impute(derived.drop("invalid_columns", "quarantined", "raw_line"),
                    medians=P.IMPUTED_NUMBERS, modes=list(P.TEXT_COLUMNS))
    first = materialize(keep_first(filled, ["job_id"], ["row_ord"]), "deduplicated")
    return _cap_and_format(first).select(*P.CLEAN_COLUMNS)


def _cap_and_format(rows: DataFrame) -> DataFrame:
    return cap_outliers_iqr(rows, P.CAPPED_COLUMNS).withColumns({
        "posting_date": C.format_date("posting_ts"), "application_deadline": C.format_date("deadline_ts")})


def clean_csv(spark: SparkSession, path: str, codes: DataFrame, out_path: str) -> DataFrame:
    """Clean a CSV file of postings without job ids, write the result as CSV and return it.

    The rules are those of a feed, but without ids rows count as repeated when they are equal in
    every column once gaps are filled. Medians and most frequent values count all rows, fences
    only the rows left.
    """
    lines = parse_feed_lines(read_csv(spark, path).withColumn("job_id", F.lit(None).cast("string")), "a")
    derived = materialize(derive_columns(lines, codes), "parsed_csv")
    filled = impute(derived, medians=P.IMPUTED_NUMBERS, modes=list(P.TEXT_COLUMNS))
    distinct = materialize(filled.dropDuplicates(), "deduplicated")
    cleaned = materialize(_cap_and_format(distinct).select(*P.CLEAN_COLUMNS[3:]), "cleaned_csv")
    write_csv(cleaned, out_path)
    return cleaned


def merge_sources(cleaned: list[DataFrame]) -> DataFrame:
    """Union cleaned sources by name.

    Each source holds one row per job_id already and names itself in source_file, so no row of the
    union repeats a (job_id, source_file).
    """
    return union_by_name(cleaned).select(*P.CLEAN_COLUMNS)


# ---------------------------------------------------------------------------
# Written tables, once per session and set of landed files.

_LOCK = threading.RLock()
_WRITTEN: dict[tuple[str, str, int], dict[str, str]] = {}


def _landed_files(spark: SparkSession, data_dir: str) -> int:
    """A number that stands for the feeds' present files, so that newly landed ones are noticed."""
    return hash(frozenset(f for s in P.SOURCES for f in read_feed(spark, data_dir, s).inputFiles()))


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Run the cleaning job and write its tables; returns their paths.

    Tables: ``cleaned_a``, ``cleaned_b``, ``merged``, ``quarantine`` (failing lines with their raw
    fields) and ``failures`` (Parquet) and ``summary`` (one JSON document). Later queries of the
    session read these tables until more files land in the data folder.
    """
    with _LOCK:
        key = (spark.sparkContext.applicationId, data_dir, _landed_files(spark, data_dir))
        if out_dir is None and key in _WRITTEN:
            return _WRITTEN[key]
        base = out_dir or scratch_path(spark, "cleaning")
        paths = {}
        # Parsing is the expensive, regex-heavy step. It is done once, and all passes below read its result.
        derived = {s: materialize(derive_source(spark, data_dir, s), f"parsed_{s}") for s in P.SOURCES}
        for source in P.SOURCES:
            paths[f"cleaned_{source}"] = write_table(clean_source(derived[source]), f"{base}/cleaned_{source}")
        cleaned = [spark.read.parquet(paths[f"cleaned_{s}"]) for s in P.SOURCES]
        paths["merged"] = write_table(merge_sources(cleaned), f"{base}/merged")
        lines = union_by_name(list(derived.values()))
        paths["quarantine"] = write_table(lines.where("quarantined").select(
            "source_file", "row_ord", "job_id", "invalid_columns", "raw_line"), f"{base}/quarantine")
        paths["failures"] = write_table(failure_counts(lines), f"{base}/failures")
        summary_rows = [r.asDict() for r in _summary(spark, paths).collect()]
        document = {
            "inputs": {s: f"{data_dir.rstrip('/')}/{FEED_TABLES[s]}.parquet" for s in P.SOURCES},
            "outputs": {k: v for k, v in paths.items()},
            "datasets": summary_rows,
        }
        paths["summary"] = write_json_document(spark, document, f"{base}/summary")
        _WRITTEN[key] = paths
        return paths


def cleaned_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return spark.read.parquet(run_cleaning(spark, data_dir)[f"cleaned_{source}"])


def merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """M: the merged, cleaned postings every analysis reads."""
    return spark.read.parquet(run_cleaning(spark, data_dir)["merged"])


def clean_source_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cleaned sources, each cleaned on its own, stacked."""
    a, b = (cleaned_table(spark, data_dir, s) for s in P.SOURCES)
    return a.unionByName(b).select(*P.CLEAN_COLUMNS)


def merge_cleaned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_table(spark, data_dir)


# ---------------------------------------------------------------------------
# Summary of the cleaned tables.

def summarize(df: DataFrame, name: str) -> DataFrame:
    """One summary row: size, missing cells, duplicate keys and four column statistics."""
    cols = [c for c in P.CLEAN_COLUMNS if c != "row_ord"]
    missing = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    head = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing).alias("missing_values"),
        F.count_distinct(F.struct("job_id")).alias("_d1"),
        F.count_distinct(F.struct("job_id", "source_file")).alias("_d2"),
        *[F.min(c).alias(f"{c}_min") for c in P.SUMMARY_COLUMNS],
        *[F.max(c).alias(f"{c}_max") for c in P.SUMMARY_COLUMNS],
        *[F.avg(c).alias(f"{c}_mean") for c in P.SUMMARY_COLUMNS],
    ).withColumn("_k", F.lit(0))
    med = quantiles_of_columns(df, P.SUMMARY_COLUMNS, {"median": 0.5})
    med = med.agg(*[F.max(F.when(F.col("feature") == c, F.col("median"))).alias(f"{c}_median")
                    for c in P.SUMMARY_COLUMNS]).withColumn("_k", F.lit(0))
    out = head.join(med, "_k", "left")
    stats = []
    for c in P.SUMMARY_COLUMNS:
        stats += [F.col(f"{c}_min").cast("double").alias(f"{c}_min"), F.col(f"{c}_max").cast("double").alias(f"{c}_max"),
                  F.col(f"{c}_mean").alias(f"{c}_mean"), F.col(f"{c}_median").alias(f"{c}_median")]
    return out.select(
        F.lit(name).alias("dataset"), F.col("rows").cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("bigint").alias("columns"),
        F.coalesce(F.col("missing_values"), F.lit(0)).cast("bigint").alias("missing_values"),
        (F.col("rows") - F.col("_d1")).cast("bigint").alias("duplicate_job_id"),
        (F.col("rows") - F.col("_d2")).cast("bigint").alias("duplicate_job_id_with_source"),
        *stats)


def _summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [summarize(spark.read.parquet(paths[f"cleaned_{s}"]), s) for s in P.SOURCES]
    parts.append(summarize(spark.read.parquet(paths["merged"]), "merged"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preprocessing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality summary of each cleaned source and of the merged table."""
    return _summary(spark, run_cleaning(spark, data_dir))


def raw_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and numeric raw field: distribution of parsed values before any cleaning."""
    v = validate_feed_rows(spark, data_dir)
    feats = ["salary_usd", "salary_local", "years_experience", "remote_ratio",
             "job_description_length", "benefits_score"]
    long = v.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in feats])).alias("kv")) \
        .select("source_file", "kv.feature", "kv.value") \
        .where((F.col("feature") != "salary_local") | (F.col("source_file") == "b"))
    moments = long.groupBy("source_file", "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", {"p25": 0.25, "median": 0.5, "p75": 0.75}, by=["source_file", "feature"], bounded_groups=True)
    out = moments.join(q, ["source_file", "feature"], "left")
    return out.select("source_file", "feature", F.col("count").cast("bigint").alias("count"),
                      "mean", "median", "std", "p25", "p75", "min", "max")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, registered under their names.

def _cleaned_sql() -> str:
    from hirelens.plans import sqltext as S
    raw_cols = ["job_id", "job_title", "salary_usd", "salary_currency", "experience_level", "employment_type",
                "company_location", "employee_residence", "company_size", "remote_ratio", "required_skills",
                "education_required", "years_experience", "industry", "posting_date", "application_deadline",
                "job_description_length", "benefits_score", "company_name"]
    sel = ", ".join(raw_cols)
    texts = {c: S.strip(c) for c in P.TEXT_COLUMNS}
    texts["experience_level"] = f"upper({S.strip('experience_level')})"
    parsed_cols = ",\n    ".join(
        [f"{texts[c]} AS {c}" for c in P.TEXT_COLUMNS]
        + [f"{S.number(c)} AS {c}" for c in P.NUMERIC_RAW]
        + [f"{S.timestamp('posting_date')} AS posting_ts", f"{S.timestamp('application_deadline')} AS deadline_ts",
           f"len({S.list_items('required_skills')}) AS skills_count",
           f"CASE WHEN lower({S.strip('company_location')}) IS NOT DISTINCT FROM lower({S.strip('employee_residence')}) "
           f"THEN 1 ELSE 0 END AS home_country_match"])
    medians = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in P.IMPUTED_NUMBERS)
    mode_counts = "\n  UNION ALL ".join(
        f"SELECT source_file, '{c}' AS col, {c} AS v, count(*) AS c FROM derived WHERE {c} IS NOT NULL GROUP BY ALL"
        for c in P.TEXT_COLUMNS)
    mode_pivot = ", ".join(f"max(CASE WHEN col = '{c}' THEN v END) AS f_{c}" for c in P.TEXT_COLUMNS)
    filled = ",\n    ".join(
        [f"coalesce(d.{c}, md.m_{c}) AS {c}" for c in P.IMPUTED_NUMBERS]
        + [f"coalesce(d.{c}, mo.f_{c}, 'Unknown') AS {c}" for c in P.TEXT_COLUMNS])
    fences = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in P.CAPPED_COLUMNS)
    capped = {c: (f"CASE WHEN f.{c} < q.q1_{c} - 1.5 * (q.q3_{c} - q.q1_{c}) THEN q.q1_{c} - 1.5 * (q.q3_{c} - q.q1_{c}) "
                  f"WHEN f.{c} > q.q3_{c} + 1.5 * (q.q3_{c} - q.q1_{c}) THEN q.q3_{c} + 1.5 * (q.q3_{c} - q.q1_{c}) "
                  f"ELSE f.{c} END") for c in P.CAPPED_COLUMNS}
    out_cols = []
    for c in P.CLEAN_COLUMNS:
        if c in capped:
            out_cols.append(f"{capped[c]} AS {c}")
        elif c == "posting_date":
            out_cols.append("strftime(f.posting_ts, '%Y-%m-%d') AS posting_date")
        elif c == "application_deadline":
            out_cols.append("strftime(f.deadline_ts, '%Y-%m-%d') AS application_deadline")
        elif c in ("skills_count", "home_country_match"):
            out_cols.append(f"CAST(f.{c} AS BIGINT) AS {c}")
        else:
            out_cols.append(f"f.{c}")
    return f"""
raw AS (
  SELECT 'a' AS source_file, row_ord, {sel}, salary_usd AS salary_local FROM posting_feed_a
  UNION ALL
  SELECT 'b' AS source_file, row_ord, {sel}, salary_local FROM posting_feed_b
),
parsed AS (
  SELECT source_file, row_ord, job_id,
    {parsed_cols}
  FROM raw
),
derived AS (
  SELECT p.* EXCLUDE (years_experience, remote_ratio, job_description_length, benefits_score, salary_usd, salary_local),
    p.salary_usd, p.salary_local, p.remote_ratio, p.years_experience, p.job_description_length, p.benefits_score,
    {S.days_between('p.posting_ts', 'p.deadline_ts')} AS days_to_deadline,
    CAST(le.ordinal AS DOUBLE) AS experience_level_ord,
    CAST(ed.ordinal AS DOUBLE) AS education_required_ord
  FROM parsed p
  LEFT JOIN (SELECT code, ordinal FROM ordinal_codes WHERE code_set = 'experience_level') le
    ON le.code = p.experience_level
  LEFT JOIN (SELECT code, ordinal FROM ordinal_codes WHERE code_set = 'education_required') ed
    ON ed.code = p.education_required
),
med AS (SELECT source_file, {medians} FROM derived GROUP BY source_file),
mode_counts AS ({mode_counts}),
mode_best AS (
  SELECT source_file, col, v FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, col ORDER BY c DESC, v ASC) AS rn FROM mode_counts)
  WHERE rn = 1
),
modes AS (SELECT source_file, {mode_pivot} FROM mode_best GROUP BY source_file),
filled AS (
  SELECT d.source_file, d.row_ord, d.job_id, d.posting_ts, d.deadline_ts, d.skills_count, d.home_country_match,
    {filled}
  FROM derived d LEFT JOIN med md ON md.source_file = d.source_file
  LEFT JOIN modes mo ON mo.source_file = d.source_file
),
firsts AS (
  SELECT * FROM filled
  QUALIFY job_id IS NULL OR row_number() OVER (PARTITION BY source_file, job_id ORDER BY row_ord) = 1
),
fence AS (SELECT source_file, {fences} FROM firsts GROUP BY source_file),
cleaned AS (
  SELECT {", ".join(out_cols)}
  FROM firsts f JOIN fence q ON q.source_file = f.source_file
),
merged AS (
  SELECT * FROM cleaned
  QUALIFY job_id IS NULL OR row_number() OVER (PARTITION BY job_id, source_file ORDER BY source_file, row_ord) = 1
)"""


# CTEs ``cleaned`` (both sources, cleaned separately) and ``merged`` (M) over the raw tables.
MERGED_POSTINGS_CTE = _cleaned_sql()

CLEAN_SOURCE_FEED_SQL = f"WITH {MERGED_POSTINGS_CTE}\nSELECT * FROM cleaned"
MERGE_CLEANED_SOURCES_SQL = f"WITH {MERGED_POSTINGS_CTE}\nSELECT * FROM merged"


def _validate_sql() -> str:
    from hirelens.plans import sqltext as S
    cols = []
    fails = []
    for c in VALIDATED_COLUMNS:
        if c in P.DATE_RAW:
            cols.append(f"CAST({S.timestamp(c)} AS TIMESTAMP) AS {c}")
            fails.append(f"CASE WHEN {S.date_fails(c)} THEN '{c}' END")
        else:
            cols.append(f"{S.number(c)} AS {c}")
            fails.append(f"CASE WHEN {S.number_fails(c)} THEN '{c}' END")
    inv = f"list_sort(list_filter([{', '.join(fails)}], lambda x: x IS NOT NULL))"
    return f"""WITH raw AS (
  SELECT 'a' AS source_file, * EXCLUDE (file_name, ingested_at), CAST(NULL AS VARCHAR) AS salary_local
  FROM posting_feed_a
  UNION ALL BY NAME
  SELECT 'b' AS source_file, * EXCLUDE (file_name, ingested_at) FROM posting_feed_b
), v AS (
  SELECT source_file, row_ord, job_id, {', '.join(cols)}, {inv} AS invalid_columns FROM raw
)
SELECT source_file, row_ord, salary_usd, salary_local, years_experience, remote_ratio, job_description_length,
  benefits_score, posting_date, application_deadline, invalid_columns,
  (len(invalid_columns) > 0 OR job_id IS NULL) AS quarantined
FROM v"""


VALIDATE_FEED_ROWS_SQL = _validate_sql()
