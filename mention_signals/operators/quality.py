"""Data tests on staged tables and quarantine of unusable raw rows.

Each check returns the offending rows, so an empty result passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.config import ACCEPTED_COMMUNITIES
from mention_signals.functions import is_finite, parse_ticker_array
from mention_signals.operators.posts import RAW_POST_COLUMNS
from mention_signals.operators.prices import RAW_PRICE_COLUMNS

POST_NOT_NULL = ("post_id", "title", "community")
PRICE_NOT_NULL = ("ticker", "price_date", "close")


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the checks that hold for a row ([] when none)."""
    named = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(named, lambda x: x.isNotNull())))


def null_rows(staged_posts: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """One row per (staged row, tested column) where that column is NULL.

    Each table is scanned once; the failing column names of a row are collected in
    an array and exploded. A tested column may be left out of the staged posts where staging
    already makes sure of it, as it does of titles.
    """
    tested = [c for c in POST_NOT_NULL if c in staged_posts.columns]
    posts = staged_posts.select(
        F.explode(_reasons([(c, F.col(c).isNull()) for c in tested])).alias("column_name"),
        F.col("post_id"),
    ).select(
        F.lit("stage_posts").alias("model"),
        "column_name",
        "post_id",
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("date").alias("price_date"),
    )
    prices = staged_prices.select(
        F.explode(_reasons([(c, F.col(c).isNull()) for c in PRICE_NOT_NULL])).alias("column_name"),
        "ticker",
        "price_date",
    ).select(
        F.lit("stage_prices").alias("model"),
        "column_name",
        F.lit(None).cast("string").alias("post_id"),
        "ticker",
        "price_date",
    )
    return posts.unionByName(prices)


def repeated_post_ids(raw: DataFrame) -> DataFrame:
    """Post ids with more than one raw row: rows, distinct load times, exact repeats.

    Rows are first counted per distinct row, told apart by a hash so that no text crosses
    the shuffle, then per post_id. Both counts are combined inside tasks first; a post
    loaded a huge number of times never lands in a single task as raw rows.
    """
    cols = list(RAW_POST_COLUMNS) + ["raw_json"]
    rows = (
        raw.filter(F.col("post_id").isNotNull())
        .groupBy("post_id", "ingested_at", F.sha2(F.to_json(F.struct(*cols)), 256).alias("_row"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = rows.groupBy("post_id").agg(
        F.sum("_copies").alias("occurrences"),
        F.count_distinct("ingested_at").alias("distinct_loads"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_id.filter(F.col("occurrences") > 1).select(
        "post_id",
        F.col("occurrences").cast("long"),
        F.col("distinct_loads").cast("long"),
        (F.col("occurrences") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
    )


def unaccepted_communities(staged_posts: DataFrame,
                           accepted: tuple[str, ...] = ACCEPTED_COMMUNITIES) -> DataFrame:
    """Staged posts whose community is set and not in the accepted list (exact match)."""
    return staged_posts.filter(
        F.col("community").isNotNull() & ~F.col("community").isin(*accepted)
    ).select("post_id", "community")


def repeated_price_bars(staged_prices: DataFrame) -> DataFrame:
    """Ticker-days with more than one staged bar, with distinct closes and load times.

    Distinct counts are planned as partial aggregates over (key, value) pairs, so a
    ticker-day repeated very many times never collects its values in one place.
    """
    return (
        staged_prices.groupBy("ticker", "price_date")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("close").alias("distinct_closes"),
            F.count_distinct("ingested_at").alias("distinct_loads"),
        )
        .filter(F.col("occurrences") > 1)
    )


def quarantined_posts(raw: DataFrame) -> DataFrame:
    """Raw post rows that staging drops or cannot use, each with its reasons."""
    reasons = _reasons(
        [
            ("null_post_id", F.col("post_id").isNull()),
            ("null_title", F.col("title").isNull()),
            ("null_created_utc", F.col("created_utc").isNull()),
            ("bad_tickers", parse_ticker_array(F.col("tickers_mentioned")).isNull()),
        ]
    )
    return (
        raw.select("post_id", "ingested_at", "title", "tickers_mentioned", reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def quarantined_prices(raw: DataFrame) -> DataFrame:
    """Raw bars that staging rejects or that break bar integrity, each with its reasons.

    Only null_ticker, null_price_date and bad_close remove a bar from staging.
    """
    close, open_ = F.col("close"), F.col("open")
    reasons = _reasons(
        [
            ("null_ticker", F.col("ticker").isNull()),
            ("null_price_date", F.col("price_date").isNull()),
            ("bad_close", ~F.coalesce(is_finite(close) & (close > 0), F.lit(False))),
            ("bad_open", open_.isNull() | F.isnan(open_) | (open_ == 0)),
            ("high_below_low", F.coalesce(F.col("high") < F.col("low"), F.lit(False))),
            ("lowercase_ticker", F.coalesce(F.col("ticker") != F.upper("ticker"), F.lit(False))),
        ]
    )
    return raw.select(*RAW_PRICE_COLUMNS, reasons.alias("reasons")).filter(F.size("reasons") > 0)


def staging_test_results(staged_posts: DataFrame, staged_prices: DataFrame,
                         accepted: tuple[str, ...] = ACCEPTED_COMMUNITIES) -> list[tuple]:
    """Failure counts of the eight staging tests, as (model, column, test, failures).

    Three small aggregations; only their counts reach the driver.
    """
    posts = staged_posts.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in POST_NOT_NULL],
        F.count_distinct(
            F.when(F.col("community").isNotNull() & ~F.col("community").isin(*accepted),
                   F.col("community"))
        ).alias("accepted"),
    ).first()
    dup_ids = (
        staged_posts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .count()
        .filter(F.col("count") > 1)
        .count()
    )
    prices = staged_prices.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PRICE_NOT_NULL]
    ).first()
    return [
        ("stage_posts", "post_id", "not_null", posts["post_id"]),
        ("stage_posts", "title", "not_null", posts["title"]),
        ("stage_posts", "community", "not_null", posts["community"]),
        ("stage_posts", "post_id", "unique", dup_ids),
        ("stage_posts", "community", "accepted_values", posts["accepted"]),
        ("stage_prices", "ticker", "not_null", prices["ticker"]),
        ("stage_prices", "price_date", "not_null", prices["price_date"]),
        ("stage_prices", "close", "not_null", prices["close"]),
    ]
