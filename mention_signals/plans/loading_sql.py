"""Independent SQL statements of the loading jobs (DuckDB, over views named after the tables)."""

from __future__ import annotations

from mention_signals.config import DEFAULT_COMMUNITY, DEFAULT_LOAD_TIME


def _number(col: str) -> str:
    """Integer value of a number text truncated toward zero, else NULL."""
    x = f"try_cast(trim({col}) AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') "
        f"THEN try_cast(trim({col}) AS BIGINT) "
        f"WHEN isfinite({x}) THEN try_cast(trunc({x}) AS BIGINT) END)"
    )


def _value(col: str) -> str:
    """Finite double value of a number text, else NULL."""
    x = f"try_cast(trim({col}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _epoch(col: str) -> str:
    x = f"try_cast(trim({col}) AS DOUBLE)"
    return (
        f"(CASE WHEN isfinite({x}) AND {x} >= -62135596800 AND {x} < 253402300800 "
        f"THEN to_timestamp(floor({x})) END)"
    )


CASHTAGS = "list_sort(list_distinct(coalesce(regexp_extract_all(title, '\\$([A-Z]{1,5})', 1), []::VARCHAR[])))"

LOAD_POST_DUMP_SQL = f"""
SELECT coalesce(id, '') AS post_id,
       '{DEFAULT_COMMUNITY}' AS community,
       coalesce(title, '') AS title,
       '' AS body,
       coalesce(author, '') AS author,
       coalesce({_number('score')}, 0) AS score,
       coalesce({_number('num_comments')}, 0) AS num_comments,
       {_epoch('created_utc')} AS created_utc,
       to_json(list_sort(list_distinct(
           regexp_extract_all(coalesce(title, ''), '\\$([A-Z]{{1,5}})', 1))))::VARCHAR
           AS tickers_mentioned,
       to_json({{'id': coalesce(id, ''), 'title': coalesce(title, ''),
                 'score': coalesce(score, ''), 'link': coalesce(full_link, '')}})::VARCHAR AS raw_json,
       TIMESTAMPTZ '{DEFAULT_LOAD_TIME}+00' AS ingested_at
FROM post_dump
"""

LOAD_PRICE_FEED_SQL = f"""
SELECT f.ticker, f.bar_date AS price_date, f.open, f.high, f.low, f.close,
       f.close AS adj_close, f.volume, TIMESTAMPTZ '{DEFAULT_LOAD_TIME}+00' AS ingested_at
FROM price_feed f
JOIN watchlist w ON f.ticker = w.ticker AND f.bar_date >= w.start_date AND f.bar_date < w.end_date
"""

POST_LOAD_AUDIT_SQL = f"""
SELECT count(*) AS rows_read,
       count(*) AS rows_loaded,
       count(*) FILTER (WHERE id IS NULL OR id = '') AS missing_id,
       count(*) FILTER (WHERE title IS NULL OR title = '') AS missing_title,
       count(*) FILTER (WHERE {_epoch('created_utc')} IS NULL) AS bad_created_utc,
       count(*) FILTER (WHERE score IS NOT NULL AND {_value('score')} IS NULL) AS bad_score,
       count(*) FILTER (WHERE num_comments IS NOT NULL AND {_value('num_comments')} IS NULL)
           AS bad_num_comments,
       count(*) FILTER (WHERE {_value('score')} <> floor({_value('score')})
                           OR {_value('num_comments')} <> floor({_value('num_comments')}))
           AS fractional_numbers,
       CASE WHEN count(*) > 0
            THEN CAST((2000 * count(*) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END
           AS success_pct
FROM post_dump
"""

PRICE_LOAD_AUDIT_SQL = """
WITH bars AS (
    SELECT w.ticker,
           count(f.bar_date) AS rows_read,
           count(f.bar_date) FILTER (WHERE NOT (isfinite(f.open) AND isfinite(f.high)
                                                AND isfinite(f.low) AND isfinite(f.close))
                                        OR f.open IS NULL OR f.high IS NULL
                                        OR f.low IS NULL OR f.close IS NULL) AS rows_failed
    FROM watchlist w
    LEFT JOIN price_feed f
      ON f.ticker = w.ticker AND f.bar_date >= w.start_date AND f.bar_date < w.end_date
    GROUP BY w.ticker
)
SELECT ticker, rows_read, rows_read - rows_failed AS rows_loaded, rows_failed,
       CASE WHEN rows_read > 0
            THEN CAST((2000 * (rows_read - rows_failed) + rows_read) // (2 * rows_read) AS DOUBLE)
                 / 10 END AS success_pct,
       rows_read > 0 AS has_data
FROM bars
"""

INGEST_PROFILE_SQL = f"""
SELECT count(*) AS row_count,
       CAST(coalesce(sum(len({CASHTAGS})), 0) AS BIGINT) AS total_mentions,
       count(*) FILTER (WHERE len({CASHTAGS}) > 0) AS posts_with_ticker
FROM post_dump
"""

PREVIEW_TICKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(id, ''), title NULLS FIRST) AS BIGINT) AS rank,
       coalesce(id, '') AS post_id,
       {CASHTAGS} AS tickers
FROM post_dump
ORDER BY coalesce(id, ''), title NULLS FIRST
LIMIT 10
"""
