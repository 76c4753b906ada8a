"""Independent SQL statements of the upsert and refresh jobs (DuckDB): full rebuilds."""

from __future__ import annotations

from mention_signals.plans.core_sql import FULL_CHAIN, STAGED_POSTS_CTE
from mention_signals.plans.loading_sql import LOAD_PRICE_FEED_SQL, LOAD_POST_DUMP_SQL

_ALL_POSTS = (
    "all_posts AS (SELECT post_id, community, title, body, author, score, num_comments, "
    "created_utc, tickers_mentioned, raw_json, ingested_at FROM raw_posts UNION ALL "
    "SELECT * FROM (" + LOAD_POST_DUMP_SQL + ")),"
)

UPSERT_CURRENT_POSTS_SQL = (
    "WITH " + _ALL_POSTS + STAGED_POSTS_CTE.replace("FROM raw_posts", "FROM all_posts")
    + "\nSELECT * FROM staged_posts"
)

UPSERT_PRICE_BARS_SQL = """
WITH all_bars AS (
    SELECT ticker, price_date, open, high, low, close, adj_close, volume, ingested_at
    FROM raw_prices
    UNION ALL SELECT * FROM (""" + LOAD_PRICE_FEED_SQL + """)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, price_date
        ORDER BY ingested_at DESC NULLS LAST,
                 CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                 CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                 volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS pick
    FROM all_bars WHERE ticker IS NOT NULL AND price_date IS NOT NULL
)
SELECT ticker, price_date, open, high, low, close, adj_close, volume, ingested_at
FROM ranked WHERE pick = 1
"""

INCREMENTAL_MART_REFRESH_SQL = (
    FULL_CHAIN.replace("FROM raw_posts", "FROM all_posts").replace(
        "WITH ", "WITH " + _ALL_POSTS, 1
    )
    + "\nSELECT * FROM lag_analysis"
)
