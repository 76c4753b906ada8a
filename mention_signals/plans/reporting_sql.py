"""Independent SQL statements of the report jobs (DuckDB)."""

from __future__ import annotations

from mention_signals.plans.core_sql import (
    ANOMALY_DETECTION_CTE,
    FULL_CHAIN,
    POSTS_CHAIN,
    TICKER_SCORECARD_CTE,
)

TOP_MENTIONED_TICKERS_SQL = FULL_CHAIN + "," + TICKER_SCORECARD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_mentions DESC, ticker) AS BIGINT) AS rank,
       ticker, total_mentions, peak_daily_mentions, total_spikes
FROM ticker_scorecard WHERE ticker IS NOT NULL
ORDER BY total_mentions DESC, ticker LIMIT 10
"""

POST_SPIKE_RETURNS_SQL = FULL_CHAIN + """
, per_ticker AS (
    SELECT ticker, count(*) AS spike_days, avg(return_1d_pct) AS avg_return_1d,
           avg(return_3d_pct) AS avg_return_3d, avg(return_5d_pct) AS avg_return_5d,
           avg(return_10d_pct) AS avg_return_10d
    FROM lag_analysis WHERE is_mention_spike AND ticker IS NOT NULL GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY avg_return_3d DESC NULLS LAST, ticker) AS BIGINT) AS rank,
       ticker, spike_days, avg_return_1d, avg_return_3d, avg_return_5d, avg_return_10d
FROM per_ticker
"""

OVERALL_SPIKE_ACCURACY_SQL = FULL_CHAIN + """
, pooled AS (
    SELECT count(*) FILTER (WHERE is_mention_spike) AS total_spikes,
           count(*) FILTER (WHERE is_mention_spike AND return_3d_pct IS NOT NULL) AS priced_spikes,
           count(*) FILTER (WHERE spike_prediction_result = 'PREDICTIVE') AS predictive,
           count(*) FILTER (WHERE spike_prediction_result = 'NOT_PREDICTIVE') AS non_predictive
    FROM lag_analysis
)
SELECT *,
       CASE WHEN total_spikes > 0 THEN CAST((20000 * predictive + total_spikes)
            // (2 * total_spikes) AS DOUBLE) / 100 END AS accuracy_all_pct,
       CASE WHEN priced_spikes > 0 THEN CAST((20000 * predictive + priced_spikes)
            // (2 * priced_spikes) AS DOUBLE) / 100 END AS accuracy_priced_pct
FROM pooled
"""

_ANOMALY = FULL_CHAIN + "," + ANOMALY_DETECTION_CTE

ANOMALY_LEADERS_SQL = _ANOMALY + """
, per_ticker AS (
    SELECT ticker, max(mention_anomaly_score) AS peak_score,
           avg(mention_anomaly_score) AS mean_score,
           count(*) FILTER (WHERE anomaly_level = 'HIGH_ANOMALY') AS high_days
    FROM anomaly_detection GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY peak_score DESC NULLS LAST, mean_score DESC NULLS LAST,
                                        ticker) AS BIGINT) AS rank,
       ticker, peak_score, mean_score, high_days
FROM per_ticker
ORDER BY peak_score DESC NULLS LAST, mean_score DESC NULLS LAST, ticker LIMIT 10
"""

ANOMALY_LEVEL_BREAKDOWN_SQL = _ANOMALY + """
SELECT anomaly_level, count(*) AS days,
       count(*) FILTER (WHERE anomaly_was_predictive) AS predictive_days,
       count(DISTINCT ticker) AS tickers
FROM anomaly_detection GROUP BY anomaly_level
"""

DIVERGENCE_RATE_SQL = FULL_CHAIN + """
SELECT divergence_signal, count(*) AS days,
       count(*) * 100.0 / (SELECT count(*) FROM lag_analysis) AS share_pct
FROM lag_analysis GROUP BY divergence_signal
"""

MENTION_TIMELINE_SQL = POSTS_CHAIN + """
SELECT ticker, post_date, mention_count, mention_count >= 10 AS is_spike,
       CAST(sum(mention_count) OVER (PARTITION BY ticker ORDER BY post_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_mentions
FROM daily_ticker_mentions
WHERE ticker IN (SELECT ticker FROM watchlist) AND post_date IS NOT NULL
"""
