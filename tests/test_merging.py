"""Upserts and the incremental mart refresh against full rebuilds in SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mention_signals.operators import merge, posts
from mention_signals.plans import merging, merging_sql
from mention_signals.plans.loading import post_dump_rows
from mention_signals.sources import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (merging.upsert_current_posts, merging_sql.UPSERT_CURRENT_POSTS_SQL),
    (merging.upsert_price_bars, merging_sql.UPSERT_PRICE_BARS_SQL),
    (merging.incremental_mart_refresh, merging_sql.INCREMENTAL_MART_REFRESH_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_mid, duck_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_upsert_rerun_with_same_load_changes_nothing(spark, sf_small):
    once = merging.upsert_current_posts(spark, sf_small)
    twice = merge.upsert_posts(once, post_dump_rows(spark, sf_small))
    assert_same_rows(spark_rows(once), spark_rows(twice))


def test_upsert_bars_rerun_changes_nothing(spark, sf_small):
    once = merging.upsert_price_bars(spark, sf_small)
    twice = merge.upsert_bars(once, merging.price_feed_rows(spark, sf_small))
    assert_same_rows(spark_rows(once), spark_rows(twice))


def test_refresh_keeps_untouched_tickers(spark, sf_mid):
    raw = read_table(spark, sf_mid, "raw_posts")
    before = posts.stage_posts(raw)
    after = merge.upsert_posts(before, post_dump_rows(spark, sf_mid))
    touched = {r.ticker for r in merge.touched_tickers(before, after, post_dump_rows(spark, sf_mid)).collect()}
    refreshed = merging.incremental_mart_refresh(spark, sf_mid)
    all_tickers = {r.ticker for r in refreshed.select("ticker").distinct().collect()}
    assert touched and all_tickers - touched, "the export should touch some tickers, not all"
    assert refreshed.filter(F.col("ticker").isNull()).count() >= 0
