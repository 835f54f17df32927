import pytest

from hirelens.plans import history, market
from tests.compare import assert_frames_match, duck

KEYS = {
    "salary_band_by_skill_count": ["skills_count"],
    "skill_demand_trend": ["month", "skill"],
    "salary_peer_rank": ["source_file", "row_ord"],
    "open_postings_by_day": ["day"],
    "next_skill_gains": ["skill", "next_skill"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_market_query_matches_duckdb_sql(spark, small_dir, name):
    expected = duck(small_dir).sql(getattr(market, name.upper() + "_SQL")).df()
    assert_frames_match(getattr(market, name)(spark, small_dir), expected, KEYS[name])


def test_the_best_paid_peers_rank_first(spark, small_dir):
    rows = market.salary_peer_rank(spark, small_dir).toPandas()
    assert rows["percentile"].max() == 1.0 and rows["percentile"].min() > 0


def test_every_version_of_a_posting_is_kept(spark, small_dir):
    expected = duck(small_dir).sql(history.POSTING_VERSION_HISTORY_SQL).df()
    assert expected["version"].max() > 1
    assert_frames_match(history.posting_version_history(spark, small_dir), expected, ["source_file", "job_id", "version"])
