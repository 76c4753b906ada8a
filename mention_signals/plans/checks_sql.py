"""Independent SQL statements of the data-test and quarantine jobs (DuckDB)."""

from __future__ import annotations

from mention_signals.plans.core_sql import (
    MENTIONS_CTE,
    STAGED_POSTS_CTE,
    STAGED_PRICES_CTE,
)

_STAGED = "WITH " + STAGED_POSTS_CTE + "," + STAGED_PRICES_CTE

CHECK_NOT_NULL_SQL = _STAGED + """
SELECT 'stage_posts' AS model, c.column_name, p.post_id, CAST(NULL AS VARCHAR) AS ticker,
       CAST(NULL AS DATE) AS price_date
FROM staged_posts p
JOIN (VALUES ('post_id'), ('title'), ('community')) c(column_name)
  ON (c.column_name = 'post_id' AND p.post_id IS NULL)
  OR (c.column_name = 'title' AND p.title IS NULL)
  OR (c.column_name = 'community' AND p.community IS NULL)
UNION ALL
SELECT 'stage_prices', c.column_name, NULL, s.ticker, s.price_date
FROM staged_prices s
JOIN (VALUES ('ticker'), ('price_date'), ('close')) c(column_name)
  ON (c.column_name = 'ticker' AND s.ticker IS NULL)
  OR (c.column_name = 'price_date' AND s.price_date IS NULL)
  OR (c.column_name = 'close' AND s.close IS NULL)
"""

CHECK_UNIQUE_POST_ID_SQL = """
WITH rows_per_id AS (
    SELECT post_id, count(*) AS occurrences, count(DISTINCT ingested_at) AS distinct_loads
    FROM raw_posts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) > 1
),
distinct_rows AS (
    SELECT post_id, count(*) AS n FROM (
        SELECT DISTINCT post_id, community, title, body, author, score, num_comments,
               created_utc, tickers_mentioned, raw_json, ingested_at
        FROM raw_posts WHERE post_id IS NOT NULL)
    GROUP BY post_id
)
SELECT r.post_id, r.occurrences, r.distinct_loads, r.occurrences - d.n AS exact_repeats
FROM rows_per_id r JOIN distinct_rows d USING (post_id)
"""

CHECK_ACCEPTED_COMMUNITIES_SQL = "WITH " + STAGED_POSTS_CTE + """
SELECT post_id, community FROM staged_posts
WHERE community IS NOT NULL
  AND community NOT IN ('wallstreetbets', 'investing', 'stocks', 'options')
"""

CHECK_UNIQUE_PRICE_BARS_SQL = "WITH " + STAGED_PRICES_CTE + """
SELECT ticker, price_date, count(*) AS occurrences,
       count(DISTINCT close) AS distinct_closes,
       count(DISTINCT ingested_at) AS distinct_loads
FROM staged_prices
GROUP BY ticker, price_date
HAVING count(*) > 1
"""

QUARANTINE_POSTS_SQL = """
WITH flagged AS (
    SELECT post_id, ingested_at, title, tickers_mentioned,
           list_sort(list_filter([
               CASE WHEN post_id IS NULL THEN 'null_post_id' END,
               CASE WHEN title IS NULL THEN 'null_title' END,
               CASE WHEN created_utc IS NULL THEN 'null_created_utc' END,
               CASE WHEN tickers_mentioned IS NULL OR NOT json_valid(tickers_mentioned)
                         OR json_type(tickers_mentioned) <> 'ARRAY' THEN 'bad_tickers' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM raw_posts
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

QUARANTINE_PRICES_SQL = """
WITH flagged AS (
    SELECT ticker, price_date, open, high, low, close, adj_close, volume, ingested_at,
           list_sort(list_filter([
               CASE WHEN ticker IS NULL THEN 'null_ticker' END,
               CASE WHEN price_date IS NULL THEN 'null_price_date' END,
               CASE WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN 'bad_close' END,
               CASE WHEN open IS NULL OR isnan(open) OR open = 0 THEN 'bad_open' END,
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN ticker <> upper(ticker) THEN 'lowercase_ticker' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM raw_prices
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

LOAD_METRICS_SQL = _STAGED + "," + MENTIONS_CTE + """
SELECT (SELECT count(*) FROM raw_posts) AS posts_loaded,
       (SELECT count(*) FROM raw_posts WHERE post_id IS NOT NULL AND title IS NOT NULL)
         - (SELECT count(*) FROM staged_posts) AS duplicates_removed,
       (SELECT count(*) FROM staged_posts) AS posts_staged,
       (SELECT CAST(coalesce(sum(mention_count), 0) AS BIGINT) FROM daily_ticker_mentions)
           AS mention_events,
       (SELECT count(DISTINCT ticker) FROM daily_ticker_mentions) AS tickers_mentioned,
       (SELECT count(*) FROM raw_prices) AS price_rows,
       (SELECT count(*) FROM staged_prices) AS price_rows_staged,
       (SELECT count(DISTINCT ticker) FROM staged_prices) AS tickers_priced
"""

BUILD_MARTS_SQL = _STAGED + """,
results AS (
    SELECT 'stage_posts' AS model, 'post_id' AS column_name, 'not_null' AS test,
           (SELECT count(*) FROM staged_posts WHERE post_id IS NULL) AS failures
    UNION ALL SELECT 'stage_posts', 'title', 'not_null',
           (SELECT count(*) FROM staged_posts WHERE title IS NULL)
    UNION ALL SELECT 'stage_posts', 'community', 'not_null',
           (SELECT count(*) FROM staged_posts WHERE community IS NULL)
    UNION ALL SELECT 'stage_posts', 'post_id', 'unique',
           (SELECT count(*) FROM (SELECT post_id FROM staged_posts WHERE post_id IS NOT NULL
                                  GROUP BY post_id HAVING count(*) > 1))
    UNION ALL SELECT 'stage_posts', 'community', 'accepted_values',
           (SELECT count(DISTINCT community) FROM staged_posts
            WHERE community NOT IN ('wallstreetbets', 'investing', 'stocks', 'options'))
    UNION ALL SELECT 'stage_prices', 'ticker', 'not_null',
           (SELECT count(*) FROM staged_prices WHERE ticker IS NULL)
    UNION ALL SELECT 'stage_prices', 'price_date', 'not_null',
           (SELECT count(*) FROM staged_prices WHERE price_date IS NULL)
    UNION ALL SELECT 'stage_prices', 'close', 'not_null',
           (SELECT count(*) FROM staged_prices WHERE close IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
"""
