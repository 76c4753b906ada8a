"""The staging, intermediate and mart models against their SQL twins."""

from __future__ import annotations

import pytest

from mention_signals.plans import core, core_sql
from tests.compare import assert_matches_sql

CASES = [
    (core.staged_posts, core_sql.STAGED_POSTS_SQL),
    (core.staged_prices, core_sql.STAGED_PRICES_SQL),
    (core.daily_mentions, core_sql.DAILY_TICKER_MENTIONS_SQL),
    (core.price_moves, core_sql.PRICE_MOVEMENTS_SQL),
    (core.mention_days, core_sql.MENTION_PRICE_DAYS_SQL),
    (core.lag_days, core_sql.LAG_ANALYSIS_SQL),
    (core.scorecard_by_ticker, core_sql.TICKER_SCORECARD_SQL),
    (core.anomaly_days, core_sql.ANOMALY_DETECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_core_model_matches_sql(spark, sf_mid, duck_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_core_model_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)
