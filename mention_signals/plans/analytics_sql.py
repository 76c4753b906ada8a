"""Independent SQL statements of the analytics jobs that have an exact answer (DuckDB)."""

from __future__ import annotations

from mention_signals.plans.core_sql import (
    FULL_CHAIN,
    MENTIONS_CTE,
    POSTS_CHAIN,
    STAGED_POSTS_CTE,
    STAGED_PRICES_CTE,
)
from mention_signals.plans.loading_sql import _number

_PRICES = "WITH " + STAGED_PRICES_CTE
_POSTS_AND_PRICES = "WITH " + STAGED_POSTS_CTE + "," + MENTIONS_CTE + "," + STAGED_PRICES_CTE
_JSON_ARRAY_SIZE = (
    "(CASE WHEN json_valid(tickers_mentioned) AND json_type(tickers_mentioned) = 'ARRAY' "
    "THEN json_array_length(tickers_mentioned) END)"
)
_DEDUP_BARS = """
dedup_bars AS (
    SELECT ticker, price_date, close FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, price_date
            ORDER BY ingested_at DESC NULLS LAST,
                     CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                     CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                     volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS pick
        FROM staged_prices)
    WHERE pick = 1
),
close_to_close AS (
    SELECT ticker, price_date, close,
           lag(price_date) OVER w AS prev_date,
           round((close - lag(close) OVER w) / lag(close) OVER w * 100 * 10000) / 10000
               AS return_pct,
           CAST(price_date - lag(price_date) OVER w AS BIGINT) AS gap_days
    FROM dedup_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
)"""

TICKER_EXTRACTION_MISMATCH_SQL = "WITH " + STAGED_POSTS_CTE + """
, compared AS (
    SELECT post_id,
           CASE WHEN json_valid(tickers_mentioned) AND json_type(tickers_mentioned) = 'ARRAY'
                THEN list_sort(list_distinct(list_filter(
                         from_json(tickers_mentioned, '["VARCHAR"]'), lambda x: x IS NOT NULL)))
           END AS stored,
           list_sort(list_distinct(coalesce(regexp_extract_all(title, '\\$([A-Z]{1,5})', 1),
                                            []::VARCHAR[]))) AS extracted
    FROM staged_posts
)
SELECT * FROM compared WHERE stored IS NULL OR stored <> extracted
"""

UNPRICED_MENTIONS_SQL = _POSTS_AND_PRICES + """
SELECT ticker, count(*) AS mention_days, CAST(sum(mention_count) AS BIGINT) AS total_mentions,
       min(post_date) AS first_date, max(post_date) AS last_date,
       ticker IN (SELECT ticker FROM watchlist) AS on_watchlist
FROM daily_ticker_mentions
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM staged_prices)
GROUP BY ticker
"""

COVERAGE_OVERLAP_SQL = _POSTS_AND_PRICES + """
, spans AS (SELECT ticker, min(price_date) AS first_price, max(price_date) AS last_price
            FROM staged_prices GROUP BY ticker)
, listed AS (SELECT DISTINCT ticker FROM watchlist)
, mention_spans AS (
    SELECT d.ticker, min(d.post_date) AS first_mention, max(d.post_date) AS last_mention,
           count(d.post_date) AS mention_days,
           count(*) FILTER (WHERE d.post_date BETWEEN s.first_price AND s.last_price)
               AS in_price_span,
           count(*) FILTER (WHERE d.post_date IS NOT NULL AND EXISTS (
               SELECT 1 FROM staged_prices p WHERE p.ticker = d.ticker
                                               AND p.price_date = d.post_date)) AS priced_days
    FROM daily_ticker_mentions d LEFT JOIN spans s ON s.ticker = d.ticker
    WHERE d.ticker IN (SELECT ticker FROM listed)
    GROUP BY d.ticker
)
SELECT l.ticker, m.first_mention, m.last_mention, s.first_price, s.last_price,
       coalesce(m.mention_days, 0) AS mention_days,
       coalesce(m.in_price_span, 0) AS in_price_span,
       coalesce(m.priced_days, 0) AS priced_days
FROM listed l LEFT JOIN mention_spans m ON m.ticker = l.ticker
LEFT JOIN spans s ON s.ticker = l.ticker
"""

MISSING_TRADING_DAYS_SQL = _PRICES + """
, bars AS (SELECT DISTINCT ticker, price_date FROM staged_prices)
, calendar AS (SELECT DISTINCT price_date AS day FROM bars)
, spans AS (SELECT ticker, min(price_date) AS f, max(price_date) AS l FROM bars GROUP BY ticker)
SELECT s.ticker, c.day AS missing_date,
       (SELECT max(b.price_date) FROM bars b WHERE b.ticker = s.ticker AND b.price_date < c.day)
           AS prior_bar_date
FROM spans s JOIN calendar c ON c.day BETWEEN s.f AND s.l
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.price_date = c.day)
"""

LATE_ARRIVING_POSTS_SQL = "WITH " + STAGED_POSTS_CTE + """
, lagged AS (
    SELECT ingested_at, post_date,
           CAST(floor((epoch(ingested_at) - epoch(created_utc)) / 86400) AS BIGINT) AS lag_days
    FROM staged_posts WHERE created_utc IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT ingested_at AS load_time, count(*) AS posts,
       count(*) FILTER (WHERE lag_days > 14) AS late_posts,
       max(lag_days) AS max_lag_days, min(post_date) AS oldest_post_date
FROM lagged GROUP BY ingested_at
"""

POST_DUMP_RECONCILIATION_SQL = "WITH " + STAGED_POSTS_CTE + f"""
, export_rows AS (
    SELECT id AS post_id, title AS export_title,
           coalesce({_number('score')}, 0) AS export_score
    FROM post_dump WHERE id IS NOT NULL AND id <> ''
)
SELECT e.post_id,
       CASE WHEN max(s.post_id) IS NULL THEN 'new'
            WHEN bool_or(coalesce(e.export_title = s.title AND e.export_score = s.score, false))
                THEN 'same'
            ELSE 'changed' END AS status,
       CASE WHEN max(s.post_id) IS NOT NULL THEN max(e.export_score) - max(s.score) END
           AS score_delta
FROM export_rows e LEFT JOIN staged_posts s ON s.post_id = e.post_id
GROUP BY e.post_id
"""

MONTHLY_TICKER_MENTIONS_SQL = POSTS_CHAIN + """
, rows AS (
    SELECT *, max(mention_count) OVER (PARTITION BY ticker, post_month) AS peak
    FROM daily_ticker_mentions WHERE ticker IS NOT NULL AND post_month IS NOT NULL
)
SELECT ticker, post_month, CAST(sum(mention_count) AS BIGINT) AS mentions,
       count(*) AS active_days, max(mention_count) AS peak_day_mentions,
       min(post_date) FILTER (WHERE mention_count = peak) AS peak_day,
       count(*) FILTER (WHERE mention_count >= 10) AS spike_days
FROM rows GROUP BY ticker, post_month
"""

DAILY_MARKET_ACTIVITY_SQL = POSTS_CHAIN + f"""
, per_day_posts AS (
    SELECT post_date, count(*) AS posts,
           count(*) FILTER (WHERE has_ticker AND coalesce({_JSON_ARRAY_SIZE} > 0, false))
               AS ticker_posts
    FROM staged_posts WHERE post_date IS NOT NULL GROUP BY post_date
)
, per_day_mentions AS (
    SELECT post_date, sum(mention_count) AS mentions, count(ticker) AS tickers,
           count(*) FILTER (WHERE ticker IS NOT NULL AND mention_count >= 10) AS spike_tickers
    FROM daily_ticker_mentions WHERE post_date IS NOT NULL GROUP BY post_date
)
, top_of_day AS (
    SELECT post_date, ticker AS top_ticker FROM (
        SELECT post_date, ticker, row_number() OVER (
            PARTITION BY post_date ORDER BY mention_count DESC, ticker) AS rn
        FROM daily_ticker_mentions WHERE ticker IS NOT NULL AND post_date IS NOT NULL)
    WHERE rn = 1
)
SELECT p.post_date, p.posts, p.ticker_posts,
       CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions,
       coalesce(m.tickers, 0) AS tickers, coalesce(m.spike_tickers, 0) AS spike_tickers,
       t.top_ticker
FROM per_day_posts p LEFT JOIN per_day_mentions m ON m.post_date = p.post_date
LEFT JOIN top_of_day t ON t.post_date = p.post_date
"""

TICKER_COMENTIONS_SQL = POSTS_CHAIN + """
, post_tickers AS (
    SELECT post_id, post_date,
           list_sort(list_distinct(list_filter(ticker_list, lambda x: x IS NOT NULL))) AS tk
    FROM parsed_posts
)
, pairs AS (
    SELECT p.post_id, p.post_date, a.x AS ticker_a, b.y AS ticker_b
    FROM post_tickers p, unnest(p.tk) AS a(x), unnest(p.tk) AS b(y)
    WHERE a.x < b.y
)
SELECT ticker_a, ticker_b, count(*) AS posts, min(post_date) AS first_date,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM daily_ticker_mentions d
           WHERE d.ticker = pairs.ticker_a AND d.post_date = pairs.post_date
             AND d.mention_count >= 10)) AS spike_posts
FROM pairs GROUP BY ticker_a, ticker_b
"""

TICKER_FIRST_SEEN_SQL = POSTS_CHAIN + """
, events AS (SELECT * FROM mention_events WHERE ticker IS NOT NULL AND created_utc IS NOT NULL)
, firsts AS (
    SELECT ticker, post_id AS first_post_id, created_utc AS first_seen,
           clean_author AS first_author
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY created_utc, post_id) AS rn
          FROM events)
    WHERE rn = 1
)
SELECT f.ticker, f.first_post_id, f.first_seen, f.first_author,
       (SELECT count(DISTINCT e.post_id) FROM events e
        WHERE e.ticker = f.ticker
          AND epoch(e.created_utc) < epoch(f.first_seen) + 30 * 86400) AS mentions_first_30d
FROM firsts f
"""

MENTION_STREAKS_SQL = POSTS_CHAIN + """
, days AS (
    SELECT ticker, post_date, mention_count,
           post_date - CAST(row_number() OVER (PARTITION BY ticker ORDER BY post_date) AS INTEGER)
               AS run_key
    FROM daily_ticker_mentions WHERE ticker IS NOT NULL AND post_date IS NOT NULL
)
, runs AS (
    SELECT ticker, run_key, count(*) AS len, min(post_date) AS s, max(post_date) AS e,
           sum(mention_count) AS m
    FROM days GROUP BY ticker, run_key
)
SELECT ticker, len AS longest_streak, s AS streak_start, e AS streak_end,
       CAST(m AS BIGINT) AS streak_mentions, streaks
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY len DESC, s) AS rn,
             count(*) OVER (PARTITION BY ticker) AS streaks
      FROM runs)
WHERE rn = 1
"""

SPIKE_EPISODES_SQL = POSTS_CHAIN + """
, days AS (SELECT ticker, post_date, mention_count FROM daily_ticker_mentions
           WHERE ticker IS NOT NULL AND post_date IS NOT NULL)
, spikes AS (
    SELECT *, post_date - CAST(row_number() OVER (PARTITION BY ticker ORDER BY post_date)
                               AS INTEGER) AS run_key
    FROM days WHERE mention_count >= 10
)
, episodes AS (
    SELECT ticker, run_key, min(post_date) AS episode_start, max(post_date) AS episode_end,
           count(*) AS days, CAST(sum(mention_count) AS BIGINT) AS mentions,
           max(mention_count) AS peak_mentions
    FROM spikes GROUP BY ticker, run_key
)
SELECT e.ticker, e.episode_start, e.episode_end, e.days, e.mentions, e.peak_mentions,
       (SELECT min(s.post_date) FROM spikes s WHERE s.ticker = e.ticker
          AND s.run_key = e.run_key AND s.mention_count = e.peak_mentions) AS peak_date,
       coalesce((SELECT d.mention_count FROM days d WHERE d.ticker = e.ticker
                   AND d.post_date = e.episode_start - 1), 0) AS mentions_before
FROM episodes e
"""

DIVERGENCE_OUTCOMES_SQL = FULL_CHAIN + """
SELECT divergence_signal, count(*) AS days, count(daily_return_pct) AS priced_days,
       avg(return_1d_pct) AS avg_return_1d, avg(return_3d_pct) AS avg_return_3d,
       avg(return_5d_pct) AS avg_return_5d, avg(return_10d_pct) AS avg_return_10d,
       avg(CASE WHEN daily_return_pct IS NOT NULL AND return_5d_pct IS NOT NULL
                THEN CASE WHEN sign(daily_return_pct) * sign(return_5d_pct) < 0 THEN 1.0
                          ELSE 0.0 END END) AS reversal_share
FROM lag_analysis GROUP BY divergence_signal
"""

TOP_POSTS_PER_TICKER_SQL = POSTS_CHAIN + """
, pairs AS (
    SELECT DISTINCT p.post_id, p.score, p.title, p.clean_author, t.x AS ticker
    FROM parsed_posts p, unnest(p.ticker_list) AS t(x)
    WHERE t.x IS NOT NULL
)
SELECT ticker, rank, post_id, score, title, clean_author
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ticker
                                        ORDER BY score DESC NULLS LAST, post_id) AS BIGINT) AS rank
      FROM pairs)
WHERE rank <= 3
"""

REPEATED_TITLES_SQL = "WITH " + STAGED_POSTS_CTE + """
, trimmed AS (
    SELECT regexp_replace(title, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS title,
           post_id, clean_author, post_date, score
    FROM staged_posts
)
SELECT title, count(*) AS posts, count(DISTINCT clean_author) AS authors,
       min(post_date) AS first_date, max(post_date) AS last_date,
       CAST(sum(score) AS BIGINT) AS total_score
FROM trimmed GROUP BY title HAVING count(*) >= 3
"""

AUTHOR_ACTIVITY_SQL = POSTS_CHAIN + f"""
, per_post AS (
    SELECT clean_author AS author, count(*) AS posts,
           count(*) FILTER (WHERE has_ticker AND coalesce({_JSON_ARRAY_SIZE} > 0, false))
               AS ticker_posts,
           CAST(sum(score) AS BIGINT) AS total_score,
           min(post_date) AS first_date, max(post_date) AS last_date
    FROM staged_posts WHERE clean_author IS NOT NULL GROUP BY clean_author
)
, per_ticker AS (
    SELECT clean_author AS author, ticker, count(*) AS n FROM mention_events
    WHERE clean_author IS NOT NULL AND ticker IS NOT NULL GROUP BY clean_author, ticker
)
, focus AS (
    SELECT author, count(*) OVER (PARTITION BY author) AS tickers, ticker,
           row_number() OVER (PARTITION BY author ORDER BY n DESC, ticker) AS rn
    FROM per_ticker
)
SELECT p.author, p.posts, p.ticker_posts, coalesce(f.tickers, 0) AS tickers,
       f.ticker AS top_ticker, p.total_score, p.first_date, p.last_date
FROM per_post p LEFT JOIN (SELECT * FROM focus WHERE rn = 1) f ON f.author = p.author
"""

HOURLY_MENTION_VELOCITY_SQL = POSTS_CHAIN + """
, hours AS (
    SELECT ticker, CAST(floor(epoch(created_utc) / 3600) AS BIGINT) AS h, count(*) AS mentions
    FROM mention_events WHERE ticker IS NOT NULL AND created_utc IS NOT NULL
    GROUP BY ticker, CAST(floor(epoch(created_utc) / 3600) AS BIGINT)
)
SELECT ticker, to_timestamp(h * 3600) AS hour_start, mentions,
       CAST(sum(mentions) OVER (PARTITION BY ticker ORDER BY h
                                RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS trailing_6h,
       mentions / sum(mentions) OVER (PARTITION BY ticker, floor(h / 24)) AS share_of_day
FROM hours
"""

WEEKEND_MENTIONS_NEXT_SESSION_SQL = _POSTS_AND_PRICES + """
, bars AS (SELECT DISTINCT ticker, price_date FROM staged_prices)
, mapped AS (
    SELECT d.ticker, d.post_date, d.mention_count,
           (SELECT min(b.price_date) FROM bars b
            WHERE b.ticker = d.ticker AND b.price_date >= d.post_date) AS session_date
    FROM daily_ticker_mentions d WHERE d.ticker IS NOT NULL AND d.post_date IS NOT NULL
)
SELECT ticker, session_date, CAST(sum(mention_count) AS BIGINT) AS mentions,
       count(*) AS days_folded,
       CAST(coalesce(sum(mention_count) FILTER (WHERE post_date = session_date), 0) AS BIGINT)
           AS same_day_mentions
FROM mapped WHERE session_date IS NOT NULL GROUP BY ticker, session_date
"""

CALENDAR_ROLLING_ANOMALY_SQL = POSTS_CHAIN + """
, framed AS (
    SELECT ticker, post_date, mention_count,
           CAST(sum(mention_count) OVER (PARTITION BY ticker ORDER BY post_date
                RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS window_sum
    FROM daily_ticker_mentions WHERE ticker IS NOT NULL AND post_date IS NOT NULL
)
SELECT ticker, post_date, mention_count, window_sum, window_sum / 7.0 AS avg_7d,
       CAST((200 * mention_count * 7 + window_sum) // (2 * window_sum) AS DOUBLE) / 100 AS score,
       7 * mention_count >= 3 * window_sum AS is_anomaly
FROM framed
"""

CLOSE_TO_CLOSE_RETURNS_SQL = _PRICES + "," + _DEDUP_BARS + "\nSELECT * FROM close_to_close"

MENTION_RETURN_CORRELATION_SQL = FULL_CHAIN + """
SELECT ticker, count(return_1d_pct) AS n_1d,
       CASE WHEN count(return_1d_pct) >= 3 AND NOT isnan(corr(mention_count, return_1d_pct))
            THEN corr(mention_count, return_1d_pct) END AS corr_1d,
       count(return_3d_pct) AS n_3d,
       CASE WHEN count(return_3d_pct) >= 3
                 AND NOT isnan(corr(mention_count, abs(return_3d_pct)))
            THEN corr(mention_count, abs(return_3d_pct)) END AS corr_abs_3d
FROM lag_analysis WHERE ticker IS NOT NULL GROUP BY ticker
"""

MENTION_RETURN_LEAD_LAG_SQL = _POSTS_AND_PRICES + "," + _DEDUP_BARS + """
, numbered AS (
    SELECT r.ticker, r.return_pct, CAST(coalesce(d.mention_count, 0) AS DOUBLE) AS m,
           row_number() OVER (PARTITION BY r.ticker ORDER BY r.price_date) AS i
    FROM close_to_close r
    LEFT JOIN daily_ticker_mentions d ON d.ticker = r.ticker AND d.post_date = r.price_date
)
, shifts AS (SELECT unnest(range(-5, 6)) AS k)
SELECT a.ticker, CAST(s.k AS BIGINT) AS k, count(b.return_pct) AS pairs,
       CASE WHEN count(b.return_pct) >= 3 AND NOT isnan(corr(a.m, b.return_pct))
            THEN corr(a.m, b.return_pct) END AS corr
FROM numbered a CROSS JOIN shifts s
LEFT JOIN numbered b ON b.ticker = a.ticker AND b.i = a.i + s.k
GROUP BY a.ticker, s.k
"""

RETURN_CORRELATION_MATRIX_SQL = _PRICES + "," + _DEDUP_BARS + """
, listed AS (SELECT * FROM close_to_close
             WHERE ticker IN (SELECT ticker FROM watchlist) AND return_pct IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
       CASE WHEN count(*) >= 3 AND NOT isnan(corr(a.return_pct, b.return_pct))
            THEN corr(a.return_pct, b.return_pct) END AS corr
FROM listed a JOIN listed b ON a.price_date = b.price_date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
"""

MENTION_SHARE_OF_DAY_SQL = POSTS_CHAIN + """
, totals AS (
    SELECT post_date, ticker, mention_count,
           sum(mention_count) OVER (PARTITION BY post_date) AS day_total
    FROM daily_ticker_mentions WHERE post_date IS NOT NULL
)
SELECT post_date, ticker, mention_count, mention_count / day_total AS share,
       CAST(rank() OVER (PARTITION BY post_date ORDER BY mention_count DESC) AS BIGINT) AS day_rank
FROM totals WHERE ticker IS NOT NULL
"""

_THRESHOLDS = """
, thresholds AS (
    SELECT ticker, count(*) AS days, quantile_cont(mention_count, 0.9) AS p90
    FROM daily_ticker_mentions WHERE ticker IS NOT NULL AND post_date IS NOT NULL
    GROUP BY ticker
)"""

DYNAMIC_SPIKE_THRESHOLDS_SQL = POSTS_CHAIN + _THRESHOLDS + """
SELECT t.ticker, t.days, t.p90,
       count(*) FILTER (WHERE d.mention_count >= 10) AS fixed_spikes,
       count(*) FILTER (WHERE d.mention_count >= t.p90) AS dynamic_spikes
FROM thresholds t JOIN daily_ticker_mentions d
  ON d.ticker = t.ticker AND d.post_date IS NOT NULL
GROUP BY t.ticker, t.days, t.p90
"""

DYNAMIC_THRESHOLD_ACCURACY_SQL = FULL_CHAIN + _THRESHOLDS + """
, flagged AS (
    SELECT l.ticker, l.mention_count >= 10 AS fixed,
           coalesce(l.mention_count >= t.p90, false) AS dynamic,
           coalesce(abs(l.return_3d_pct) >= 5, false) AS hit
    FROM lag_analysis l LEFT JOIN thresholds t ON t.ticker = l.ticker
    WHERE l.ticker IS NOT NULL
)
, counts AS (
    SELECT ticker, count(*) FILTER (WHERE fixed) AS fixed_spikes,
           count(*) FILTER (WHERE fixed AND hit) AS fixed_hits,
           count(*) FILTER (WHERE dynamic) AS dynamic_spikes,
           count(*) FILTER (WHERE dynamic AND hit) AS dynamic_hits
    FROM flagged GROUP BY ticker
)
SELECT ticker, fixed_spikes, fixed_hits,
       CASE WHEN fixed_spikes > 0 THEN CAST((20000 * fixed_hits + fixed_spikes)
            // (2 * fixed_spikes) AS DOUBLE) / 100 END AS fixed_accuracy_pct,
       dynamic_spikes, dynamic_hits,
       CASE WHEN dynamic_spikes > 0 THEN CAST((20000 * dynamic_hits + dynamic_spikes)
            // (2 * dynamic_spikes) AS DOUBLE) / 100 END AS dynamic_accuracy_pct
FROM counts
"""

MENTION_AR1_FIT_SQL = POSTS_CHAIN + """
, days AS (SELECT ticker, post_date, mention_count FROM daily_ticker_mentions
           WHERE ticker IS NOT NULL AND post_date IS NOT NULL)
, pairs AS (
    SELECT a.ticker, CAST(a.mention_count AS DOUBLE) AS x, CAST(b.mention_count AS DOUBLE) AS y
    FROM days a JOIN days b ON b.ticker = a.ticker AND b.post_date = a.post_date + 1
)
, fits AS (
    SELECT ticker, count(*) AS pairs, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
           var_pop(x) AS vx, var_pop(y) AS vy
    FROM pairs GROUP BY ticker
)
, last_day AS (
    SELECT ticker, max(post_date) AS last_date, arg_max(mention_count, post_date) AS last_x
    FROM days GROUP BY ticker
)
SELECT l.ticker, coalesce(f.pairs, 0) AS pairs,
       CASE WHEN f.pairs >= 3 AND f.vx > 0 THEN f.slope END AS slope,
       CASE WHEN f.pairs >= 3 AND f.vx > 0 THEN f.intercept END AS intercept,
       CASE WHEN f.pairs >= 3 AND f.vx > 0 AND f.vy > 0 THEN f.r2 END AS r2,
       l.last_date,
       CASE WHEN f.pairs >= 3 AND f.vx > 0 THEN f.intercept + f.slope * l.last_x END AS forecast
FROM last_day l LEFT JOIN fits f ON f.ticker = l.ticker
"""

TICKER_COMENTION_COMPONENTS_SQL = POSTS_CHAIN.replace("WITH ", "WITH RECURSIVE ", 1) + """
, post_tickers AS (
    SELECT post_id, list_sort(list_distinct(list_filter(ticker_list, lambda x: x IS NOT NULL)))
               AS tk
    FROM parsed_posts
)
, pair_posts AS (
    SELECT a.x AS ticker_a, b.y AS ticker_b, count(*) AS posts
    FROM post_tickers p, unnest(p.tk) AS a(x), unnest(p.tk) AS b(y)
    WHERE a.x < b.y GROUP BY a.x, b.y
)
, edges AS (
    SELECT ticker_a AS src, ticker_b AS dst FROM pair_posts WHERE posts >= 2
    UNION SELECT ticker_b, ticker_a FROM pair_posts WHERE posts >= 2
)
, reach AS (
    SELECT src AS node, src AS other FROM edges
    UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
, components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
, degrees AS (SELECT src AS node, count(*) AS degree FROM edges GROUP BY src)
SELECT c.node AS ticker, c.component,
       count(*) OVER (PARTITION BY c.component) AS component_size, d.degree
FROM components c JOIN degrees d ON d.node = c.node
"""


def _sql_list(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def _title_sentiment_sql() -> str:
    from mention_signals.operators.text_signals import (
        BEARISH_EMOJI,
        BEARISH_WORDS,
        BULLISH_EMOJI,
        BULLISH_WORDS,
    )

    return "WITH " + STAGED_POSTS_CTE + f"""
, tokens AS (
    SELECT post_id, post_date, coalesce(title, '') AS text,
           list_filter(regexp_split_to_array(lower(coalesce(title, '')), '[^\\p{{L}}\\p{{N}}]+'),
                       lambda t: t <> '') AS words
    FROM staged_posts
)
, scored AS (
    SELECT post_id, post_date,
           CAST(len(list_filter(words, lambda t: list_contains({_sql_list(BULLISH_WORDS)}, t)))
                + len(regexp_extract_all(text, '{"|".join(BULLISH_EMOJI)}')) AS BIGINT)
               AS bullish_terms,
           CAST(len(list_filter(words, lambda t: list_contains({_sql_list(BEARISH_WORDS)}, t)))
                + len(regexp_extract_all(text, '{"|".join(BEARISH_EMOJI)}')) AS BIGINT)
               AS bearish_terms
    FROM tokens
)
SELECT post_id, post_date, bullish_terms, bearish_terms,
       bullish_terms - bearish_terms AS sentiment_score,
       CASE WHEN bullish_terms > bearish_terms THEN 'bullish'
            WHEN bullish_terms < bearish_terms THEN 'bearish'
            ELSE 'neutral' END AS sentiment
FROM scored
"""


TITLE_SENTIMENT_SCORES_SQL = _title_sentiment_sql()
