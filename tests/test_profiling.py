import pytest

from hirelens.plans import cleaning, profiling
from tests.compare import assert_frames_match, duck

CASES = [
    ("salary_by_level", ["experience_level"]),
    ("missing_profile", ["column"]),
    ("duplicate_profile", ["key_set"]),
    ("describe_numeric", ["feature"]),
    ("category_share", ["employment_type"]),
    ("correlation_matrix", ["x", "y"]),
    ("salary_histogram", ["bin"]),
    ("salary_density_curve", ["point"]),
    ("salary_box_stats_by_level", ["experience_level"]),
    ("salary_box_outliers", ["source_file", "row_ord"]),
    ("salary_years_trend_line", ["point"]),
    ("top_job_titles", ["rank"]),
    ("category_top_values", ["column", "rank"]),
    ("top_locations_by_mean_salary", ["rank"]),
    ("level_counts_ordered", ["position"]),
    ("salary_top_correlations", ["end", "rank"]),
    ("skill_salary_premium", ["skill"]),
    ("salary_by_location_level", ["company_location", "experience_level"]),
    ("employer_posting_volume", ["company_name"]),
    ("monthly_posting_trend", ["month", "experience_level"]),
    ("cross_source_job_overlap", ["job_id"]),
    ("residence_mismatch_by_country", ["company_location"]),
    ("deadline_window_by_employment", ["employment_type"]),
    ("currency_salary_ratio", ["salary_currency"]),
    ("file_arrival_lag", ["source_file", "file_name"]),
    ("raw_distribution_summary", ["source_file", "feature"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_profile_matches_duckdb_sql(spark, sf_dir, name, keys):
    sql = getattr(profiling, name.upper() + "_SQL")
    expected = duck(sf_dir).sql(sql).df()
    got = getattr(profiling, name)(spark, sf_dir)
    assert_frames_match(got, expected, keys, rel=1e-7, abs_=1e-6)


def test_salary_by_level_is_ordered(spark, sf_dir):
    rows = profiling.salary_by_level(spark, sf_dir).collect()
    means = [r["mean"] for r in rows if r["mean"] is not None]
    assert means == sorted(means, reverse=True)


def test_scatter_sample_is_exact_and_repeatable(spark, sf_dir):
    a = profiling.scatter_sample(spark, sf_dir)
    b = profiling.scatter_sample(spark, sf_dir)
    ka = sorted((r.source_file, r.row_ord) for r in a.select("source_file", "row_ord").collect())
    kb = sorted((r.source_file, r.row_ord) for r in b.select("source_file", "row_ord").collect())
    n = cleaning.merged_table(spark, sf_dir).count()
    assert len(ka) == min(5000, n) == len(set(ka))
    assert ka == kb
    other = profiling.scatter_sample(spark, sf_dir, seed=7).select("source_file", "row_ord").collect()
    assert sorted((r.source_file, r.row_ord) for r in other) != ka


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    import numpy as np
    m = cleaning.merged_table(spark, sf_dir).select("company_location", "salary_usd").toPandas()
    got = profiling.approx_salary_quantiles_by_country(spark, sf_dir).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(m[m.company_location.eq(r.company_location) if r.company_location is not None
                         else m.company_location.isna()].salary_usd.dropna().to_numpy())
        assert r["rows"] == len(vals)
        for name, q in [("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)]:
            exact_rank = int(np.ceil(q * len(vals)))
            ranks = np.nonzero(vals == r[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact_rank)) <= max(1, 0.01 * len(vals))


def test_heavy_employers_and_distinct_jobs(spark, sf_dir):
    con = duck(sf_dir)
    heavy = {r.company_name: r.lines for r in profiling.approx_heavy_employers(spark, sf_dir).collect()}
    assert "Quillmarsh Talent Exchange" in heavy
    n = con.sql("SELECT (SELECT count(*) FROM posting_feed_a) + (SELECT count(*) FROM posting_feed_b)").fetchall()[0][0]
    assert all(v >= 0.005 * n for v in heavy.values())
    got = {(r.source_file, r.month): r.distinct_jobs for r in profiling.approx_distinct_jobs_by_month(spark, sf_dir).collect()}
    exact = cleaning.validate_feed_rows(spark, sf_dir)
    assert got and all(v > 0 for v in got.values())
