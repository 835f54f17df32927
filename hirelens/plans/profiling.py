"""The profiling job: report tables and chart data over the merged postings (M).

Each public function takes ``(spark, data_dir)`` and returns one result
DataFrame; ``run_profiling`` computes them all and writes them. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import presets as P
from hirelens.functions import columns as C
from hirelens.operators import profile as prof
from hirelens.operators.quantiles import exact_quantiles
from hirelens.plans.cleaning import MERGED_POSTINGS_CTE, merged_table, validate_feed_rows
from hirelens.plans.sqltext import list_items, round2
from hirelens.session import scratch_path
from hirelens.sources.feeds import read_feeds
from hirelens.sources.sinks import write_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_table(spark, data_dir)


def salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary count, mean, median, min and max per experience level (null level kept)."""
    g = prof.group_stats(_m(spark, data_dir), ["experience_level"], "salary_usd", bounded_groups=True)
    return g.select("experience_level", F.col("count").cast("bigint"), "mean", "median", "min", "max") \
            .orderBy(F.desc_nulls_last("mean"), F.asc_nulls_last("experience_level"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return prof.missing_profile(m, [c for c in m.columns if c != "row_ord"])


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return prof.duplicate_profile(m, {
        "row": [c for c in m.columns if c != "row_ord"],
        "job_id": ["job_id"],
        "job_id,source_file": ["job_id", "source_file"],
    })


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_numeric(_m(spark, data_dir), P.MERGED_NUMERIC)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_share(_m(spark, data_dir), "employment_type")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_m(spark, data_dir), P.MERGED_NUMERIC)


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(_m(spark, data_dir), "salary_usd", 40)


def salary_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kde_curve(_m(spark, data_dir), "salary_usd", 200, 40)


def salary_box_stats_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(_m(spark, data_dir), "experience_level", "salary_usd", P.LEVEL_ORDER)


def salary_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = prof.box_outliers(_m(spark, data_dir), "experience_level", "salary_usd", P.LEVEL_ORDER,
                            ["source_file", "row_ord"])
    return out.select("source_file", "row_ord", "experience_level", "salary_usd", "side")


def salary_years_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.trend_line(_m(spark, data_dir), "years_experience", "salary_usd", 100)


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(_m(spark, data_dir), "job_title", 15)


def category_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_profile(_m(spark, data_dir), P.CATEGORY_PROFILE_COLUMNS, 10)


def top_locations_by_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = prof.top_groups_by_mean(_m(spark, data_dir), "company_location", "salary_usd", 50, 10)
    return t.withColumnRenamed("mean_value", "mean_salary")


def level_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.ordered_counts(_m(spark, data_dir), "experience_level", P.LEVEL_ORDER)


def salary_top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_correlations(correlation_matrix(spark, data_dir), "salary_usd", 5)


def scatter_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = P.SEED) -> DataFrame:
    s = prof.sample_n(_m(spark, data_dir), n, seed, ["source_file", "row_ord"])
    return s.select("source_file", "row_ord", "years_experience", "remote_ratio", "salary_usd")


def skill_items(col: str = "required_skills"):
    """Distinct skills of one posting, split on commas and stripped; case is kept."""
    return F.array_distinct(C.list_items(col))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    overall = m.agg(F.avg("salary_usd").alias("_overall"))
    items = m.select(F.explode(skill_items()).alias("skill"), "salary_usd")
    g = prof.group_stats(items, ["skill"], "salary_usd")
    g = prof._null_safe_join(g, overall, [])
    return g.select("skill", F.col("count").cast("bigint").alias("postings"), F.col("mean").alias("mean_salary"),
                    F.col("median").alias("median_salary"), (F.col("mean") - F.col("_overall")).alias("premium"))


def salary_by_location_level(spark: SparkSession, data_dir: str) -> DataFrame:
    g = prof.group_stats(_m(spark, data_dir), ["company_location", "experience_level"], "salary_usd")
    return g.select("company_location", "experience_level", F.col("count").cast("bigint"),
                    F.col("mean").alias("mean_salary"), F.col("median").alias("median_salary"))


def employer_posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    total = m.agg(F.count(F.lit(1)).alias("_rows"))
    g = m.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("job_id").alias("distinct_jobs"),
        F.count_distinct("source_file").alias("sources"))
    med = exact_quantiles(m, "salary_usd", {"median_salary": 0.5}, by=["company_name"]).drop("_n")
    g = prof._null_safe_join(prof._null_safe_join(g, med, ["company_name"]), total, [])
    return g.select("company_name", F.col("postings").cast("bigint"), F.col("distinct_jobs").cast("bigint"),
                    (F.col("postings") / F.col("_rows")).alias("share"), "median_salary",
                    F.col("sources").cast("int"))


def monthly_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir).withColumn("month", F.trunc(F.to_date("posting_date", "yyyy-MM-dd"), "month"))
    g = m.groupBy("month", "experience_level").agg(
        F.count(F.lit(1)).alias("postings"),
        (F.count_if(F.col("remote_ratio") == 100) / F.count(F.lit(1))).alias("remote_share"))
    med = exact_quantiles(m, "salary_usd", {"median_salary": 0.5}, by=["month", "experience_level"]).drop("_n")
    g = prof._null_safe_join(g, med, ["month", "experience_level"])
    return g.select("month", "experience_level", F.col("postings").cast("bigint"), "median_salary", "remote_share")


def cross_source_job_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir).where(F.col("job_id").isNotNull())
    a = m.where(F.col("source_file") == "a").select("job_id", F.col("salary_usd").alias("salary_a"),
                                                    F.col("experience_level").alias("la"), F.col("company_name").alias("ca"))
    b = m.where(F.col("source_file") == "b").select("job_id", F.col("salary_usd").alias("salary_b"),
                                                    F.col("experience_level").alias("lb"), F.col("company_name").alias("cb"))
    j = a.join(b, "job_id")
    return j.select("job_id", "salary_a", "salary_b", (F.col("salary_b") - F.col("salary_a")).alias("salary_gap"),
                    (F.col("la") == F.col("lb")).alias("same_level"), (F.col("ca") == F.col("cb")).alias("same_company"))


def residence_mismatch_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    g = m.groupBy("company_location").agg(
        F.count(F.lit(1)).alias("postings"),
        (F.count_if(F.col("home_country_match") == 0) / F.count(F.lit(1))).alias("foreign_share"))
    med = exact_quantiles(m.where(F.col("home_country_match").isin(0, 1)), "salary_usd", {"med": 0.5},
                          by=["company_location", "home_country_match"])
    wide = med.groupBy("company_location").agg(
        F.max(F.when(F.col("home_country_match") == 1, F.col("med"))).alias("median_salary_home"),
        F.max(F.when(F.col("home_country_match") == 0, F.col("med"))).alias("median_salary_foreign"))
    g = prof._null_safe_join(g, wide, ["company_location"])
    return g.select("company_location", F.col("postings").cast("bigint"), "foreign_share",
                    "median_salary_home", "median_salary_foreign")


def deadline_window_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    g = m.groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("days_to_deadline").alias("mean_days"),
        F.count_if(F.col("days_to_deadline") < 0).alias("negative"))
    q = exact_quantiles(m, "days_to_deadline", {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75},
                        by=["employment_type"]).drop("_n")
    g = prof._null_safe_join(g, q, ["employment_type"])
    return g.select("employment_type", F.col("rows").cast("bigint"), "mean_days", "p25_days", "p50_days",
                    "p75_days", F.col("negative").cast("bigint"))


def currency_salary_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir).where((F.col("source_file") == "b") & (F.col("salary_usd") > 0))
    m = m.withColumn("ratio", F.col("salary_local") / F.col("salary_usd"))
    g = m.groupBy("salary_currency").agg(F.count(F.lit(1)).alias("rows"), F.min("ratio").alias("min_ratio"),
                                         F.max("ratio").alias("max_ratio"))
    med = exact_quantiles(m, "ratio", {"median_ratio": 0.5}, by=["salary_currency"]).drop("_n")
    g = prof._null_safe_join(g, med, ["salary_currency"])
    return g.select("salary_currency", F.col("rows").cast("bigint"), "median_ratio", "min_ratio", "max_ratio")


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, first and last arrival, and hours after the file's day."""
    f = read_feeds(spark, data_dir)
    g = f.groupBy("source_file", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"))
    day = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    g = g.withColumn("file_day", day)
    lag = F.timestamp_diff("MICROSECOND", F.col("file_day").cast("timestamp_ntz"), F.col("first_arrival")) / F.lit(3.6e9)
    return g.select("source_file", "file_name", "file_day", F.col("lines").cast("bigint"), "first_arrival",
                    "last_arrival", lag.alias("lag_hours"), (lag > 24).alias("late"))


def approx_salary_quantiles_by_country(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles and 90th percentile per location, one sketch pass."""
    m = _m(spark, data_dir)
    g = m.groupBy("company_location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("salary_usd", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return g.select("company_location", F.col("rows").cast("bigint"),
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_distinct_jobs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate (HyperLogLog++) distinct job ids per source and posting month."""
    f = read_feeds(spark, data_dir)
    f = f.withColumn("month", F.trunc(F.to_date(C.parse_timestamp("posting_date")), "month")) \
         .where(F.col("month").isNotNull())
    g = f.groupBy("source_file", "month").agg(F.count(F.lit(1)).alias("lines"),
                                               F.approx_count_distinct("job_id", 0.01).alias("distinct_jobs"))
    return g.select("source_file", "month", F.col("lines").cast("bigint"), F.col("distinct_jobs").cast("bigint"))


def approx_heavy_employers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Employers holding at least ``min_share`` of all feed lines.

    One aggregation pass with map-side combining: each task pre-counts its
    names, so the hot employer never gathers its rows in one place, and the
    counts it reports are exact (well within the allowed error).
    """
    f = read_feeds(spark, data_dir).select(C.strip_text("company_name").alias("company_name"))
    counts = f.groupBy("company_name").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("_n"))
    out = prof._null_safe_join(counts, total, [])
    out = out.where(F.col("company_name").isNotNull() & (F.col("lines") >= F.lit(min_share) * F.col("_n")))
    return out.select("company_name", F.col("lines").cast("bigint"), (F.col("lines") / F.col("_n")).alias("share"))


def raw_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from hirelens.plans.cleaning import raw_distribution_summary as raw_summary
    return raw_summary(spark, data_dir)


PROFILE_QUERIES = {
    "salary_by_level": salary_by_level, "missing_profile": missing_profile,
    "duplicate_profile": duplicate_profile, "describe_numeric": describe_numeric,
    "category_share": category_share, "correlation_matrix": correlation_matrix,
    "salary_histogram": salary_histogram, "salary_density_curve": salary_density_curve,
    "salary_box_stats_by_level": salary_box_stats_by_level, "salary_box_outliers": salary_box_outliers,
    "salary_years_trend_line": salary_years_trend_line, "top_job_titles": top_job_titles,
    "category_top_values": category_top_values, "top_locations_by_mean_salary": top_locations_by_mean_salary,
    "level_counts_ordered": level_counts_ordered, "salary_top_correlations": salary_top_correlations,
    "scatter_sample": scatter_sample, "skill_salary_premium": skill_salary_premium,
    "salary_by_location_level": salary_by_location_level, "employer_posting_volume": employer_posting_volume,
    "monthly_posting_trend": monthly_posting_trend, "cross_source_job_overlap": cross_source_job_overlap,
    "residence_mismatch_by_country": residence_mismatch_by_country,
    "deadline_window_by_employment": deadline_window_by_employment,
    "currency_salary_ratio": currency_salary_ratio,
}


def posting_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole profiling job: every report table and chart's data, written as Parquet.

    Returns an index of the written tables: ``table``, ``path`` and ``rows``.
    """
    base = out_dir or scratch_path(spark, "profile")
    index = []
    for name, fn in PROFILE_QUERIES.items():
        path = write_table(fn(spark, data_dir), f"{base}/{name}")
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "table string, path string, rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

def _with(tail: str) -> str:
    return f"WITH {MERGED_POSTINGS_CTE},\n{tail}"


SALARY_BY_LEVEL_SQL = _with("""r AS (
  SELECT experience_level, count(*)::BIGINT AS count, avg(salary_usd) AS mean,
    quantile_cont(salary_usd, 0.5) AS median, min(salary_usd) AS min, max(salary_usd) AS max
  FROM merged GROUP BY experience_level)
SELECT * FROM r ORDER BY mean DESC NULLS LAST, experience_level NULLS LAST""")

_MISSING_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS dtype, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS n FROM merged"
    for c, t in [(part.strip().split(" ")[0], part.strip().split(" ")[1]) for part in P.CLEAN_SCHEMA_DDL.split(",")]
    if c != "row_ord")
MISSING_PROFILE_SQL = _with(f"""p AS ({_MISSING_PARTS})
SELECT "column", dtype, missing::BIGINT AS missing, {round2('100.0 * missing / n')} AS missing_pct
FROM p ORDER BY missing DESC, "column"
""")

_ROW_COLS = ", ".join(c for c in P.CLEAN_COLUMNS if c != "row_ord")
DUPLICATE_PROFILE_SQL = _with(f"""d AS (
  SELECT 'row' AS key_set, (SELECT count(*) FROM (SELECT DISTINCT {_ROW_COLS} FROM merged)) AS distinct_n,
         (SELECT count(*) FROM merged) AS n
  UNION ALL SELECT 'job_id', (SELECT count(*) FROM (SELECT DISTINCT job_id FROM merged)), (SELECT count(*) FROM merged)
  UNION ALL SELECT 'job_id,source_file', (SELECT count(*) FROM (SELECT DISTINCT job_id, source_file FROM merged)),
    (SELECT count(*) FROM merged))
SELECT key_set, distinct_n::BIGINT AS "distinct", (n - distinct_n)::BIGINT AS surplus FROM d""")

_LONG_NUMERIC = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM merged"
                                   for c in P.MERGED_NUMERIC)
DESCRIBE_NUMERIC_SQL = _with(f"""l AS ({_LONG_NUMERIC})
SELECT feature, count(value)::BIGINT AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM l GROUP BY feature""")

CATEGORY_SHARE_SQL = _with("""c AS (SELECT employment_type, count(*) AS n FROM merged
  WHERE employment_type IS NOT NULL GROUP BY employment_type)
SELECT employment_type, n::BIGINT AS count, n / sum(n) OVER () AS share FROM c""")

_CORR_PAIRS = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_count(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS n, "
    f"regr_sxy(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS sxy, regr_sxx(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS sxx, "
    f"regr_syy(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS syy FROM merged"
    for x in P.MERGED_NUMERIC for y in P.MERGED_NUMERIC)
CORRELATION_MATRIX_SQL = _with(f"""p AS ({_CORR_PAIRS})
SELECT x, y, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN (CASE WHEN x = y THEN 1.0 ELSE sxy / sqrt(sxx * syy) END)
  END AS corr FROM p""")

SALARY_HISTOGRAM_SQL = _with("""v AS (SELECT salary_usd AS v FROM merged WHERE salary_usd IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40.0 AS w FROM v),
b AS (SELECT CAST(CASE WHEN r.w > 0 THEN least(floor((v.v - r.lo) / r.w), 39) ELSE 0 END AS INTEGER) AS bin,
  count(*) AS n FROM v, r GROUP BY ALL),
g AS (SELECT CAST(i AS INTEGER) AS bin, r.* FROM range(40) t(i), r WHERE r.lo IS NOT NULL)
SELECT g.bin, CASE WHEN w > 0 THEN lo + g.bin * w ELSE lo END AS lower,
  CASE WHEN w > 0 THEN lo + (g.bin + 1) * w ELSE lo END AS upper, coalesce(b.n, 0)::BIGINT AS rows
FROM g LEFT JOIN b ON b.bin = g.bin""")

SALARY_DENSITY_CURVE_SQL = _with("""v AS (SELECT salary_usd AS v FROM merged WHERE salary_usd IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
d AS (SELECT v, count(*) AS c FROM v GROUP BY v),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS x FROM range(200) t(i), s),
k AS (SELECT g.point, g.x, sum(d.c * exp(-pow(g.x - d.v, 2) / (2 * s.h * s.h))) AS k FROM g, d, s GROUP BY ALL)
SELECT k.point, k.x, k.k / (s.n * s.h * sqrt(2 * pi())) AS density,
  k.k / (s.n * s.h * sqrt(2 * pi())) * s.n * ((s.hi - s.lo) / 40.0) AS scaled FROM k, s""")

SALARY_BOX_STATS_BY_LEVEL_SQL = _with("""v AS (SELECT experience_level, salary_usd AS v FROM merged
  WHERE salary_usd IS NOT NULL AND experience_level IN ('EN', 'MI', 'SE', 'EX')),
q AS (SELECT experience_level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q3 FROM v GROUP BY experience_level)
SELECT q.experience_level,
  CAST(CASE q.experience_level WHEN 'EN' THEN 1 WHEN 'MI' THEN 2 WHEN 'SE' THEN 3 ELSE 4 END AS INTEGER) AS level_order,
  q.n::BIGINT AS count, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN v USING (experience_level) GROUP BY ALL""")

SALARY_BOX_OUTLIERS_SQL = _with("""q AS (SELECT experience_level, quantile_cont(salary_usd, 0.25) AS q1,
  quantile_cont(salary_usd, 0.75) AS q3 FROM merged
  WHERE salary_usd IS NOT NULL AND experience_level IN ('EN', 'MI', 'SE', 'EX') GROUP BY experience_level),
o AS (SELECT m.source_file, m.row_ord, m.experience_level, m.salary_usd,
  CASE WHEN m.salary_usd < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN m.salary_usd > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
  FROM merged m JOIN q USING (experience_level) WHERE m.salary_usd IS NOT NULL)
SELECT * FROM o WHERE side IS NOT NULL""")

SALARY_YEARS_TREND_LINE_SQL = _with("""s AS (SELECT regr_sxy(salary_usd, years_experience) AS sxy,
  regr_sxx(salary_usd, years_experience) AS sxx, regr_avgx(salary_usd, years_experience) AS ax,
  regr_avgy(salary_usd, years_experience) AS ay, min(years_experience) AS lo, max(years_experience) AS hi
  FROM merged WHERE salary_usd IS NOT NULL AND years_experience IS NOT NULL),
l AS (SELECT lo, hi, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope, ay, ax FROM s),
m AS (SELECT lo, hi, slope, ay - slope * ax AS intercept FROM l)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99.0 AS years_experience,
  intercept + slope * (lo + i * (hi - lo) / 99.0) AS salary_usd, slope, intercept
FROM range(100) t(i), m WHERE lo IS NOT NULL""")

TOP_JOB_TITLES_SQL = _with("""c AS (SELECT job_title, count(*) AS n FROM merged WHERE job_title IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, job_title) AS INTEGER) AS rank, job_title, n::BIGINT AS count
FROM c QUALIFY rank <= 15""")

_CAT_LONG = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", coalesce(CAST({c} AS VARCHAR), 'Unknown') AS value FROM merged"
                               for c in P.CATEGORY_PROFILE_COLUMNS)
CATEGORY_TOP_VALUES_SQL = _with(f"""l AS ({_CAT_LONG}),
c AS (SELECT "column", value, count(*) AS n FROM l GROUP BY ALL),
r AS (SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank,
  value, n FROM c)
SELECT "column", rank, value, n::BIGINT AS count, {round2('n * 100.0 / (SELECT count(*) FROM merged)')} AS pct
FROM r WHERE rank <= 10""")

TOP_LOCATIONS_BY_MEAN_SALARY_SQL = _with("""g AS (SELECT company_location, count(salary_usd) AS n,
  avg(salary_usd) AS mean_salary FROM merged WHERE company_location IS NOT NULL GROUP BY ALL HAVING count(salary_usd) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC, company_location) AS INTEGER) AS rank, company_location,
  n::BIGINT AS count, mean_salary FROM g QUALIFY rank <= 10""")

LEVEL_COUNTS_ORDERED_SQL = _with("""c AS (SELECT experience_level, count(*) AS n FROM merged GROUP BY ALL),
k AS (SELECT *, CASE WHEN experience_level IS NULL THEN 2 WHEN experience_level IN ('EN','MI','SE','EX') THEN 0 ELSE 1 END AS g,
  CASE experience_level WHEN 'EN' THEN 1 WHEN 'MI' THEN 2 WHEN 'SE' THEN 3 WHEN 'EX' THEN 4 ELSE 0 END AS p FROM c)
SELECT CAST(row_number() OVER (ORDER BY g, p, experience_level NULLS LAST) AS INTEGER) AS position,
  experience_level, n::BIGINT AS count FROM k""")

SALARY_TOP_CORRELATIONS_SQL = _with(f"""p AS ({_CORR_PAIRS}),
c AS (SELECT y AS feature, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
  FROM p WHERE x = 'salary_usd' AND y <> 'salary_usd'),
t AS (SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY corr DESC, feature) AS INTEGER) AS rank, feature, corr
  FROM c WHERE corr IS NOT NULL),
b AS (SELECT 'bottom' AS "end", CAST(row_number() OVER (ORDER BY corr ASC, feature) AS INTEGER) AS rank, feature, corr
  FROM c WHERE corr IS NOT NULL)
SELECT * FROM t WHERE rank <= 5 UNION ALL SELECT * FROM b WHERE rank <= 5""")

SKILL_SALARY_PREMIUM_SQL = _with(f"""i AS (SELECT unnest(list_distinct({list_items('required_skills')})) AS skill,
  salary_usd FROM merged)
SELECT skill, count(*)::BIGINT AS postings, avg(salary_usd) AS mean_salary,
  quantile_cont(salary_usd, 0.5) AS median_salary, avg(salary_usd) - (SELECT avg(salary_usd) FROM merged) AS premium
FROM i GROUP BY skill""")

SALARY_BY_LOCATION_LEVEL_SQL = _with("""r AS (SELECT company_location, experience_level, count(*)::BIGINT AS count,
  avg(salary_usd) AS mean_salary, quantile_cont(salary_usd, 0.5) AS median_salary FROM merged GROUP BY ALL)
SELECT * FROM r""")

EMPLOYER_POSTING_VOLUME_SQL = _with("""r AS (SELECT company_name, count(*)::BIGINT AS postings,
  count(DISTINCT job_id)::BIGINT AS distinct_jobs, count(*) / (SELECT count(*) FROM merged) AS share,
  quantile_cont(salary_usd, 0.5) AS median_salary, CAST(count(DISTINCT source_file) AS INTEGER) AS sources
  FROM merged GROUP BY company_name)
SELECT * FROM r""")

MONTHLY_POSTING_TREND_SQL = _with("""r AS (SELECT CAST(date_trunc('month', CAST(posting_date AS DATE)) AS DATE) AS month,
  experience_level, count(*)::BIGINT AS postings, quantile_cont(salary_usd, 0.5) AS median_salary,
  count(*) FILTER (WHERE remote_ratio = 100) / count(*) AS remote_share FROM merged GROUP BY ALL)
SELECT * FROM r""")

CROSS_SOURCE_JOB_OVERLAP_SQL = _with("""a AS (SELECT * FROM merged WHERE source_file = 'a' AND job_id IS NOT NULL),
b AS (SELECT * FROM merged WHERE source_file = 'b' AND job_id IS NOT NULL)
SELECT a.job_id, a.salary_usd AS salary_a, b.salary_usd AS salary_b, b.salary_usd - a.salary_usd AS salary_gap,
  a.experience_level = b.experience_level AS same_level, a.company_name = b.company_name AS same_company
FROM a JOIN b USING (job_id)""")

RESIDENCE_MISMATCH_BY_COUNTRY_SQL = _with("""r AS (SELECT company_location, count(*)::BIGINT AS postings,
  count(*) FILTER (WHERE home_country_match = 0) / count(*) AS foreign_share,
  quantile_cont(salary_usd, 0.5) FILTER (WHERE home_country_match = 1) AS median_salary_home,
  quantile_cont(salary_usd, 0.5) FILTER (WHERE home_country_match = 0) AS median_salary_foreign
  FROM merged GROUP BY company_location)
SELECT * FROM r""")

DEADLINE_WINDOW_BY_EMPLOYMENT_SQL = _with("""r AS (SELECT employment_type, count(*)::BIGINT AS rows,
  avg(days_to_deadline) AS mean_days, quantile_cont(days_to_deadline, 0.25) AS p25_days,
  quantile_cont(days_to_deadline, 0.5) AS p50_days, quantile_cont(days_to_deadline, 0.75) AS p75_days,
  count(*) FILTER (WHERE days_to_deadline < 0)::BIGINT AS negative FROM merged GROUP BY employment_type)
SELECT * FROM r""")

CURRENCY_SALARY_RATIO_SQL = _with("""v AS (SELECT salary_currency, salary_local / salary_usd AS ratio FROM merged
  WHERE source_file = 'b' AND salary_usd > 0)
SELECT salary_currency, count(*)::BIGINT AS rows, quantile_cont(ratio, 0.5) AS median_ratio,
  min(ratio) AS min_ratio, max(ratio) AS max_ratio FROM v GROUP BY salary_currency""")

FILE_ARRIVAL_LAG_SQL = """WITH f AS (
  SELECT 'a' AS source_file, file_name, ingested_at FROM posting_feed_a
  UNION ALL SELECT 'b', file_name, ingested_at FROM posting_feed_b),
g AS (SELECT source_file, file_name, CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
  count(*)::BIGINT AS lines, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival FROM f GROUP BY ALL)
SELECT source_file, file_name, file_day, lines, first_arrival, last_arrival,
  date_diff('microsecond', CAST(file_day AS TIMESTAMP), first_arrival) / 3.6e9 AS lag_hours,
  date_diff('microsecond', CAST(file_day AS TIMESTAMP), first_arrival) / 3.6e9 > 24 AS late FROM g"""


def _raw_summary_sql() -> str:
    from hirelens.plans.cleaning import VALIDATE_FEED_ROWS_SQL
    feats = ["salary_usd", "salary_local", "years_experience", "remote_ratio", "job_description_length", "benefits_score"]
    long = " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS feature, {c} AS value FROM v" + (" WHERE source_file = 'b'" if c == "salary_local" else "")
        for c in feats)
    return f"""WITH v AS ({VALIDATE_FEED_ROWS_SQL}), l AS ({long})
SELECT source_file, feature, count(value)::BIGINT AS count, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
  stddev_samp(value) AS std, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
  min(value) AS min, max(value) AS max FROM l GROUP BY ALL"""


RAW_DISTRIBUTION_SUMMARY_SQL = _raw_summary_sql()
