"""Analytics jobs with an exact answer against their SQL twins."""

from __future__ import annotations

import pytest

from mention_signals.plans import analytics, analytics_sql
from tests.compare import assert_matches_sql

NAMES = [
    "ticker_extraction_mismatch",
    "unpriced_mentions",
    "coverage_overlap",
    "missing_trading_days",
    "late_arriving_posts",
    "post_dump_reconciliation",
    "monthly_ticker_mentions",
    "daily_market_activity",
    "ticker_comentions",
    "ticker_first_seen",
    "mention_streaks",
    "spike_episodes",
    "divergence_outcomes",
    "top_posts_per_ticker",
    "repeated_titles",
    "author_activity",
    "hourly_mention_velocity",
    "weekend_mentions_next_session",
    "calendar_rolling_anomaly",
    "close_to_close_returns",
    "mention_return_correlation",
    "mention_return_lead_lag",
    "return_correlation_matrix",
    "mention_share_of_day",
    "dynamic_spike_thresholds",
    "dynamic_threshold_accuracy",
    "mention_ar1_fit",
    "ticker_comention_components",
    "title_sentiment_scores",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, duck_mid, name):
    job = getattr(analytics, name)
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_matches_sql(job(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(analytics, name)
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)
