"""Independent SQL statements of the core models, for checking the Spark jobs.

They run in DuckDB over views named after the stored tables (raw_posts,
raw_prices, ...). Each statement is written from the model's definition, not from
the Spark plan, and repeats the same tie-breaking so results compare row for row.
"""

from __future__ import annotations

STAGED_POSTS_CTE = """
ranked_posts AS (
    SELECT post_id, community, title, body, author, score, num_comments, created_utc,
           tickers_mentioned, ingested_at,
           row_number() OVER (
               PARTITION BY post_id
               ORDER BY ingested_at DESC NULLS FIRST, score DESC NULLS LAST,
                        num_comments DESC NULLS LAST, tickers_mentioned DESC NULLS LAST,
                        created_utc DESC NULLS LAST, author DESC NULLS LAST,
                        community DESC NULLS LAST, title DESC NULLS LAST,
                        body DESC NULLS LAST) AS version_rank
    FROM raw_posts
    WHERE post_id IS NOT NULL AND title IS NOT NULL
),
staged_posts AS (
    SELECT post_id, community, title, body, author, score, num_comments, created_utc,
           tickers_mentioned, ingested_at,
           CASE WHEN author IN ('[deleted]', 'AutoModerator') THEN NULL ELSE author END
               AS clean_author,
           CAST(created_utc AT TIME ZONE 'UTC' AS DATE) AS post_date,
           CAST(date_trunc('month', CAST(created_utc AT TIME ZONE 'UTC' AS DATE)) AS DATE)
               AS post_month,
           CAST(year(CAST(created_utc AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS post_year,
           tickers_mentioned IS DISTINCT FROM '[]' AS has_ticker,
           CAST(length(title) AS BIGINT) AS title_length,
           coalesce(score >= 1000, false) AS is_high_engagement
    FROM ranked_posts
    WHERE version_rank = 1
)"""

MENTIONS_CTE = """
parsed_posts AS (
    SELECT *,
           CASE WHEN json_valid(tickers_mentioned) AND json_type(tickers_mentioned) = 'ARRAY'
                THEN from_json(tickers_mentioned, '["VARCHAR"]') END AS ticker_list
    FROM staged_posts
    WHERE has_ticker
),
mention_events AS (
    SELECT post_id, post_date, post_month, post_year, created_utc, score, num_comments,
           is_high_engagement, clean_author, unnest(ticker_list) AS ticker
    FROM parsed_posts
),
daily_ticker_mentions AS (
    SELECT ticker, post_date, post_month, post_year,
           CAST(count(*) AS BIGINT) AS mention_count,
           CAST(sum(score) AS BIGINT) AS total_score,
           avg(score) AS avg_score,
           CAST(sum(num_comments) AS BIGINT) AS total_comments,
           CAST(count(*) FILTER (WHERE is_high_engagement) AS BIGINT) AS high_engagement_posts,
           CAST(count(*) AS DOUBLE) / 24 AS mentions_per_hour
    FROM mention_events
    GROUP BY ticker, post_date, post_month, post_year
)"""

STAGED_PRICES_CTE = """
staged_prices AS (
    SELECT ticker, price_date, open, high, low, close, adj_close, volume, ingested_at,
           close - open AS daily_change,
           CASE WHEN open <> 0 THEN round((close - open) / open * 100 * 10000) / 10000 END
               AS daily_return_pct,
           high - low AS daily_range,
           volume AS raw_volume,
           price_date AS trade_date,
           CAST(date_trunc('month', price_date) AS DATE) AS trade_month,
           CAST(year(price_date) AS BIGINT) AS trade_year
    FROM raw_prices
    WHERE ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(close) AND close > 0
)"""

PRICE_MOVEMENTS_CTE = """
forward_closes AS (
    SELECT *,
           lead(close, 1) OVER w AS close_1d, lead(close, 3) OVER w AS close_3d,
           lead(close, 5) OVER w AS close_5d, lead(close, 10) OVER w AS close_10d
    FROM staged_prices
    WINDOW w AS (PARTITION BY ticker
                 ORDER BY price_date, ingested_at NULLS FIRST, close NULLS FIRST,
                          open NULLS FIRST, volume NULLS FIRST, high NULLS FIRST,
                          low NULLS FIRST)
),
price_movements AS (
    SELECT ticker, price_date, trade_date, trade_month, trade_year, open, close, volume,
           daily_return_pct, daily_range,
           round((close_1d - close) / close * 100 * 10000) / 10000 AS return_1d_pct,
           round((close_3d - close) / close * 100 * 10000) / 10000 AS return_3d_pct,
           round((close_5d - close) / close * 100 * 10000) / 10000 AS return_5d_pct,
           round((close_10d - close) / close * 100 * 10000) / 10000 AS return_10d_pct,
           coalesce(abs(daily_return_pct) >= 5, false) AS is_big_move,
           coalesce(abs(daily_return_pct) >= 10, false) AS is_huge_move
    FROM forward_closes
)"""

MENTION_PRICE_DAYS_CTE = """
mention_price_days AS (
    SELECT m.ticker, m.post_date, m.post_month, m.post_year, m.mention_count, m.total_score,
           m.avg_score, m.total_comments, m.high_engagement_posts, m.mentions_per_hour,
           p.open, p.close, p.volume, p.daily_return_pct, p.daily_range,
           p.return_1d_pct, p.return_3d_pct, p.return_5d_pct, p.return_10d_pct,
           p.is_big_move, p.is_huge_move,
           m.mention_count >= 10 AS is_mention_spike,
           CASE WHEN m.mention_count >= 10 AND p.daily_return_pct < -2 THEN 'BULLISH_DIVERGENCE'
                WHEN m.mention_count < 5 AND p.daily_return_pct > 5 THEN 'BEARISH_DIVERGENCE'
                ELSE 'NORMAL' END AS divergence_signal
    FROM daily_ticker_mentions m
    LEFT JOIN price_movements p ON m.ticker = p.ticker AND m.post_date = p.price_date
)"""

LAG_ANALYSIS_CTE = """
lag_analysis AS (
    SELECT ticker, post_date, post_month, post_year, mention_count, total_score, avg_score,
           total_comments, high_engagement_posts, mentions_per_hour, is_mention_spike,
           open, close, volume, daily_return_pct,
           return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct,
           is_big_move, is_huge_move, divergence_signal,
           CASE WHEN return_1d_pct IS NULL OR return_3d_pct IS NULL OR return_5d_pct IS NULL
                     OR return_10d_pct IS NULL THEN '10 days'
                WHEN abs(return_1d_pct) >= abs(return_3d_pct)
                     AND abs(return_1d_pct) >= abs(return_5d_pct)
                     AND abs(return_1d_pct) >= abs(return_10d_pct) THEN '1 day'
                WHEN abs(return_3d_pct) >= abs(return_5d_pct)
                     AND abs(return_3d_pct) >= abs(return_10d_pct) THEN '3 days'
                WHEN abs(return_5d_pct) >= abs(return_10d_pct) THEN '5 days'
                ELSE '10 days' END AS strongest_return_horizon,
           CASE WHEN is_mention_spike AND abs(return_3d_pct) >= 5 THEN 'PREDICTIVE'
                WHEN is_mention_spike AND abs(return_3d_pct) < 5 THEN 'NOT_PREDICTIVE'
                ELSE 'NO_SPIKE' END AS spike_prediction_result
    FROM mention_price_days
)"""

TICKER_SCORECARD_CTE = """
ticker_scorecard AS (
    SELECT ticker,
           CAST(sum(mention_count) AS BIGINT) AS total_mentions,
           avg(mention_count) AS avg_daily_mentions,
           max(mention_count) AS peak_daily_mentions,
           CAST(count(*) FILTER (WHERE is_mention_spike) AS BIGINT) AS total_spikes,
           avg(avg_score) AS avg_post_score,
           CAST(sum(total_comments) AS BIGINT) AS total_comments,
           CAST(sum(high_engagement_posts) AS BIGINT) AS total_high_engagement_posts,
           avg(daily_return_pct) AS avg_daily_return_pct,
           max(daily_return_pct) AS best_day_return_pct,
           min(daily_return_pct) AS worst_day_return_pct,
           CAST(count(*) FILTER (WHERE is_big_move) AS BIGINT) AS total_big_moves,
           CAST(count(*) FILTER (WHERE is_huge_move) AS BIGINT) AS total_huge_moves,
           avg(return_1d_pct) AS avg_return_1d_after_mention,
           avg(return_3d_pct) AS avg_return_3d_after_mention,
           avg(return_5d_pct) AS avg_return_5d_after_mention,
           avg(return_10d_pct) AS avg_return_10d_after_mention,
           CAST(count(*) FILTER (WHERE spike_prediction_result = 'PREDICTIVE') AS BIGINT) AS predictive_spikes,
           CAST(count(*) FILTER (WHERE spike_prediction_result = 'NOT_PREDICTIVE') AS BIGINT)
               AS non_predictive_spikes,
           CASE WHEN count(*) FILTER (WHERE is_mention_spike) > 0
                THEN CAST((20000 * count(*) FILTER (WHERE spike_prediction_result = 'PREDICTIVE')
                           + count(*) FILTER (WHERE is_mention_spike)) // (2 * count(*) FILTER (WHERE is_mention_spike))
                          AS DOUBLE) / 100 END AS spike_accuracy_pct,
           CAST(count(*) FILTER (WHERE divergence_signal = 'BULLISH_DIVERGENCE') AS BIGINT)
               AS bullish_divergences,
           CAST(count(*) FILTER (WHERE divergence_signal = 'BEARISH_DIVERGENCE') AS BIGINT)
               AS bearish_divergences
    FROM lag_analysis
    GROUP BY ticker
)"""

ANOMALY_DETECTION_CTE = """
anomaly_frames AS (
    SELECT ticker, post_date, mention_count, total_score, volume, daily_return_pct,
           return_3d_pct, divergence_signal, is_mention_spike,
           avg(mention_count) OVER w AS avg_mentions_7d,
           avg(total_score) OVER w AS avg_score_7d,
           avg(volume) OVER w AS avg_volume_7d,
           count(mention_count) OVER w AS m_n, sum(mention_count) OVER w AS m_sum,
           count(volume) OVER w AS v_n, sum(volume) OVER w AS v_sum
    FROM mention_price_days
    WHERE ticker IS NOT NULL
    WINDOW w AS (PARTITION BY ticker
                 ORDER BY post_date ASC NULLS LAST, volume ASC NULLS LAST,
                          daily_return_pct ASC NULLS LAST, return_3d_pct ASC NULLS LAST
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
anomaly_detection AS (
    SELECT ticker, post_date, mention_count, total_score, volume, daily_return_pct,
           return_3d_pct, divergence_signal, is_mention_spike,
           avg_mentions_7d, avg_score_7d, avg_volume_7d,
           CASE WHEN m_sum > 0 THEN CAST((200 * mention_count * m_n + m_sum) // (2 * m_sum)
                                         AS DOUBLE) / 100 END AS mention_anomaly_score,
           CASE WHEN v_sum > 0 AND volume IS NOT NULL
                THEN CAST((200 * volume * v_n + v_sum) // (2 * v_sum) AS DOUBLE) / 100 END
               AS volume_anomaly_score,
           CASE WHEN m_sum > 0 AND mention_count * m_n >= 3 * m_sum
                     AND v_sum > 0 AND volume * v_n >= 2 * v_sum THEN 'HIGH_ANOMALY'
                WHEN m_sum > 0 AND mention_count * m_n >= 2 * m_sum THEN 'MEDIUM_ANOMALY'
                ELSE 'NORMAL' END AS anomaly_level,
           coalesce(m_sum > 0 AND mention_count * m_n >= 3 * m_sum
                    AND abs(return_3d_pct) >= 5, false) AS anomaly_was_predictive
    FROM anomaly_frames
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


POSTS_CHAIN = _with(STAGED_POSTS_CTE, MENTIONS_CTE)
FULL_CHAIN = _with(
    STAGED_POSTS_CTE,
    MENTIONS_CTE,
    STAGED_PRICES_CTE,
    PRICE_MOVEMENTS_CTE,
    MENTION_PRICE_DAYS_CTE,
    LAG_ANALYSIS_CTE,
)

STAGED_POSTS_SQL = _with(STAGED_POSTS_CTE) + "\nSELECT * FROM staged_posts"
STAGED_PRICES_SQL = _with(STAGED_PRICES_CTE) + "\nSELECT * FROM staged_prices"
DAILY_TICKER_MENTIONS_SQL = POSTS_CHAIN + "\nSELECT * FROM daily_ticker_mentions"
PRICE_MOVEMENTS_SQL = (
    _with(STAGED_PRICES_CTE, PRICE_MOVEMENTS_CTE) + "\nSELECT * FROM price_movements"
)
MENTION_PRICE_DAYS_SQL = FULL_CHAIN + "\nSELECT * FROM mention_price_days"
LAG_ANALYSIS_SQL = FULL_CHAIN + "\nSELECT * FROM lag_analysis"
TICKER_SCORECARD_SQL = FULL_CHAIN + "," + TICKER_SCORECARD_CTE + "\nSELECT * FROM ticker_scorecard"
ANOMALY_DETECTION_SQL = (
    FULL_CHAIN + "," + ANOMALY_DETECTION_CTE + "\nSELECT * FROM anomaly_detection"
)
