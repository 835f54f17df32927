"""Pay benchmarks and skill demand over the merged postings.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.clean import _attach
from hirelens.operators.quantiles import exact_quantiles
from hirelens.operators.ranks import global_running_sum
from hirelens.plans.cleaning import MERGED_POSTINGS_CTE, merged_table
from hirelens.plans.profiling import skill_items
from hirelens.plans.sqltext import list_items

PEER_KEYS = ["experience_level", "company_location"]


def salary_band_by_skill_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles per number of required skills, to see whether longer skill lists pay more."""
    m = merged_table(spark, data_dir)
    postings = m.groupBy("skills_count").agg(F.count(F.lit(1)).alias("postings"))
    bands = exact_quantiles(m, "salary_usd", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["skills_count"])
    return _attach(postings, bands.drop("_n"), ["skills_count"]).select("skills_count", "postings", "p25", "p50", "p75")


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's postings that name a skill, and its change from the calendar month before.

    A month before without postings gives no change; one whose postings don't name the skill counts as share 0.
    """
    dated = merged_table(spark, data_dir).where(F.col("posting_date").isNotNull()).select(
        F.trunc(F.to_date("posting_date"), "month").alias("month"), skill_items().alias("skills"))
    rows = dated.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    named = dated.select("month", F.explode("skills").alias("skill")).groupBy("month", "skill").agg(
        F.count(F.lit(1)).alias("postings"))
    shares = named.join(rows, "month").select("month", "skill", "postings", (F.col("postings") / F.col("rows")).alias("share"))
    following = F.add_months("month", 1).alias("month")
    earlier = shares.select(following, "skill", F.col("share").alias("earlier"))
    counted = rows.select(following, F.lit(0.0).alias("none"))
    change = F.col("share") - F.coalesce("earlier", "none")
    return shares.join(earlier, ["month", "skill"], "left").join(counted, "month", "left").select(
        "month", "skill", "postings", "share", change.alias("share_change"))


def next_skill_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each skill, how often every other skill is asked for with it, and how much more such postings pay.

    Pay is taken over the median of the posting's level and country, so that a skill that seniors name doesn't seem to pay.
    """
    m = merged_table(spark, data_dir).select(*PEER_KEYS, "salary_usd", skill_items().alias("skills"))
    medians = exact_quantiles(m, "salary_usd", {"peer_median": 0.5}, by=PEER_KEYS).drop("_n")
    named = _attach(m, medians, PEER_KEYS).select("skills", (F.col("salary_usd") - F.col("peer_median")).alias("pay"))
    sums = lambda n, pay, rows: [F.count(F.lit(1)).alias(n), F.sum("pay").alias(pay), F.count("pay").alias(rows)]
    single = named.select(F.explode("skills").alias("skill"), "pay").groupBy("skill").agg(*sums("named", "all_pay", "all_paid"))
    pairs = named.select(F.explode("skills").alias("skill"), "skills", "pay").select("skill", F.explode("skills").alias("next_skill"), "pay") \
        .where("skill <> next_skill").groupBy("skill", "next_skill").agg(*sums("postings", "both_pay", "both_paid"))
    without = F.try_divide(F.col("all_pay") - F.coalesce("both_pay", F.lit(0.0)), F.col("all_paid") - F.col("both_paid"))
    return pairs.join(single, "skill").select(
        "skill", "next_skill", "postings", (F.col("postings") / F.col("named")).alias("share"),
        (F.try_divide("both_pay", "both_paid") - without).alias("pay_gain"))


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings open for applications on each day, with those that open and close on it.

    A posting is open from its posting date to its deadline, both included. Days without an open posting are left out.
    """
    dates = merged_table(spark, data_dir).select(F.to_date("posting_date").alias("first"), F.to_date("application_deadline").alias("last"))
    marks = dates.where("first <= last").select(F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))))
    counts = marks.groupBy("day").agg(F.sum("opens").alias("opened"), F.sum("closes").alias("closing"))
    # From here on the table is as long as the calendar.
    calendar = counts.agg(F.min("day").alias("a"), F.max("day").alias("z")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "z")).alias("day"))
    days = calendar.join(counts, "day", "left").fillna(0)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still = F.sum("opened").over(until) - F.sum("closing").over(until) + F.col("closing")
    return days.select("day", still.alias("open_postings"), "opened", "closing").where("open_postings > 0")


def salary_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's pay against all postings of its experience level and company location.

    Postings are counted per distinct salary first, and running totals over the salaries give the
    percentiles, so no peer group has to be sorted in one task.
    """
    m = merged_table(spark, data_dir).select("source_file", "row_ord", *PEER_KEYS, "salary_usd")
    counts = m.where(F.col("salary_usd").isNotNull()).groupBy(*PEER_KEYS, "salary_usd").agg(F.count(F.lit(1)).alias("n"))
    at_most = global_running_sum(counts, "salary_usd", {"at_most": "n"}, PEER_KEYS).drop("n")
    medians = exact_quantiles(m, "salary_usd", {"peer_median": 0.5}, by=PEER_KEYS)
    ranked = _attach(_attach(m, medians, PEER_KEYS), at_most, [*PEER_KEYS, "salary_usd"])
    return ranked.select("source_file", "row_ord", F.coalesce("_n", F.lit(0)).cast("bigint").alias("peers"), "peer_median",
                         (F.col("at_most") / F.col("_n")).alias("percentile"))


SALARY_BAND_BY_SKILL_COUNT_SQL = f"""WITH {MERGED_POSTINGS_CTE}
SELECT skills_count, count(*)::BIGINT AS postings, quantile_cont(salary_usd, 0.25) AS p25,
  quantile_cont(salary_usd, 0.5) AS p50, quantile_cont(salary_usd, 0.75) AS p75
FROM merged GROUP BY skills_count"""

SKILL_DEMAND_TREND_SQL = f"""WITH {MERGED_POSTINGS_CTE},
dated AS (SELECT CAST(date_trunc('month', CAST(posting_date AS DATE)) AS DATE) AS month,
  list_distinct({list_items('required_skills')}) AS skills FROM merged WHERE posting_date IS NOT NULL),
months AS (SELECT month, count(*) AS rows FROM dated GROUP BY month),
items AS (SELECT month, unnest(skills) AS skill FROM dated),
named AS (SELECT month, skill, count(*)::BIGINT AS postings FROM items GROUP BY month, skill)
SELECT n.month, n.skill, n.postings, n.postings / m.rows AS share,
  n.postings / m.rows - CASE WHEN b.rows IS NOT NULL THEN coalesce(e.postings, 0) / b.rows END AS share_change
FROM named n JOIN months m ON m.month = n.month
LEFT JOIN months b ON b.month = n.month - INTERVAL 1 MONTH
LEFT JOIN named e ON e.month = n.month - INTERVAL 1 MONTH AND e.skill = n.skill"""

SALARY_PEER_RANK_SQL = f"""WITH {MERGED_POSTINGS_CTE}
SELECT source_file, row_ord, count(salary_usd) OVER peers AS peers,
  quantile_cont(salary_usd, 0.5) OVER peers AS peer_median,
  CASE WHEN salary_usd IS NOT NULL THEN
    count(salary_usd) OVER (PARTITION BY experience_level, company_location ORDER BY salary_usd
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / count(salary_usd) OVER peers END AS percentile
FROM merged WINDOW peers AS (PARTITION BY experience_level, company_location)"""

OPEN_POSTINGS_BY_DAY_SQL = f"""WITH {MERGED_POSTINGS_CTE},
p AS (SELECT posting_date::DATE AS a, application_deadline::DATE AS z FROM merged WHERE posting_date::DATE <= application_deadline::DATE),
days AS (SELECT unnest(generate_series((SELECT min(a) FROM p), (SELECT max(z) FROM p), INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(*) AS open_postings, count(*) FILTER (a = day) AS opened, count(*) FILTER (z = day) AS closing
FROM days JOIN p ON day BETWEEN a AND z GROUP BY day"""


NEXT_SKILL_GAINS_SQL = f"""WITH {MERGED_POSTINGS_CTE},
p AS (SELECT list_distinct({list_items('required_skills')}) AS skills,
  salary_usd - quantile_cont(salary_usd, 0.5) OVER (PARTITION BY experience_level, company_location) AS pay FROM merged),
named AS (SELECT unnest(skills) AS skill, skills, pay FROM p),
pairs AS (SELECT DISTINCT skill, unnest(skills) AS next_skill FROM named)
SELECT pairs.skill, next_skill, count(*) FILTER (list_contains(skills, next_skill)) AS postings,
  count(*) FILTER (list_contains(skills, next_skill)) / count(*) AS share,
  avg(pay) FILTER (list_contains(skills, next_skill)) - avg(pay) FILTER (NOT list_contains(skills, next_skill)) AS pay_gain
FROM pairs JOIN named ON named.skill = pairs.skill WHERE pairs.skill <> next_skill GROUP BY pairs.skill, next_skill"""
