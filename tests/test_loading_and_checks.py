"""Loading, audit, data-test and quarantine jobs against their SQL twins."""

from __future__ import annotations

import json

import pytest

from mention_signals.plans import checks, checks_sql, loading, loading_sql, pipeline
from tests.compare import assert_matches_sql, assert_same_rows, duck_rows, spark_rows

CASES = [
    (loading.price_feed_rows, loading_sql.LOAD_PRICE_FEED_SQL),
    (loading.post_load_audit, loading_sql.POST_LOAD_AUDIT_SQL),
    (loading.price_load_audit, loading_sql.PRICE_LOAD_AUDIT_SQL),
    (loading.ingest_profile, loading_sql.INGEST_PROFILE_SQL),
    (loading.preview_tickers, loading_sql.PREVIEW_TICKERS_SQL),
    (checks.not_null_failures, checks_sql.CHECK_NOT_NULL_SQL),
    (checks.repeated_post_ids, checks_sql.CHECK_UNIQUE_POST_ID_SQL),
    (checks.unaccepted_communities, checks_sql.CHECK_ACCEPTED_COMMUNITIES_SQL),
    (checks.repeated_price_bars, checks_sql.CHECK_UNIQUE_PRICE_BARS_SQL),
    (checks.quarantine_posts, checks_sql.QUARANTINE_POSTS_SQL),
    (checks.quarantine_prices, checks_sql.QUARANTINE_PRICES_SQL),
    (checks.load_metrics, checks_sql.LOAD_METRICS_SQL),
    (pipeline.build_marts_job, checks_sql.BUILD_MARTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_mid, duck_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def _parsed(rows, json_cols):
    out = []
    for r in rows:
        r = list(r)
        for i in json_cols:
            r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_post_dump_rows_match_sql_as_parsed_json(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_mid" if folder == "sf_mid" else "duck_odd")
    df = loading.post_dump_rows(spark, base)
    left = _parsed(spark_rows(df), [8, 9])
    right = _parsed(duck_rows(con, loading_sql.LOAD_POST_DUMP_SQL), [8, 9])
    assert_same_rows(left, right, df.columns)
