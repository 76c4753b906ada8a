"""Data-test and quarantine jobs over the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.operators import quality
from mention_signals.operators.posts import daily_ticker_mentions, stage_posts_for_mentions
from mention_signals.plans.core import authored_posts, staged_prices
from mention_signals.sources import read_table


def not_null_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows breaking a not-null test, one row per row and column."""
    return quality.null_rows(authored_posts(spark, base_dir), staged_prices(spark, base_dir))


def repeated_post_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post ids loaded more than once into the raw post table."""
    return quality.repeated_post_ids(read_table(spark, base_dir, "raw_posts"))


def unaccepted_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged posts from a community outside the accepted list."""
    return quality.unaccepted_communities(authored_posts(spark, base_dir))


def repeated_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker-days with more than one staged bar."""
    return quality.repeated_price_bars(staged_prices(spark, base_dir))


def quarantine_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw post rows set aside, with reasons."""
    return quality.quarantined_posts(read_table(spark, base_dir, "raw_posts"))


def quarantine_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw price bars set aside, with reasons."""
    return quality.quarantined_prices(read_table(spark, base_dir, "raw_prices"))


def _one_row_join(*rows: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side (broadcast joins on a constant key)."""
    out = rows[0].withColumn("_one", F.lit(1))
    for row in rows[1:]:
        out = out.join(F.broadcast(row.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def load_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts of a run, one row; each input is aggregated once."""
    raw_posts = read_table(spark, base_dir, "raw_posts")
    raw_prices = read_table(spark, base_dir, "raw_prices")
    posts = raw_posts.agg(
        F.count(F.lit(1)).alias("posts_loaded"),
        F.count_if(F.col("post_id").isNotNull() & F.col("title").isNotNull()).alias("_valid"),
    )
    latest = stage_posts_for_mentions(raw_posts)
    staged = latest.agg(F.count(F.lit(1)).alias("posts_staged"))
    mentions = daily_ticker_mentions(latest).agg(
        F.coalesce(F.sum("mention_count"), F.lit(0)).cast("long").alias("mention_events"),
        F.count_distinct("ticker").alias("tickers_mentioned"),
    )
    prices = raw_prices.agg(F.count(F.lit(1)).alias("price_rows"))
    bars = staged_prices(spark, base_dir).agg(
        F.count(F.lit(1)).alias("price_rows_staged"),
        F.count_distinct("ticker").alias("tickers_priced"),
    )
    return _one_row_join(posts, staged, mentions, prices, bars).select(
        "posts_loaded",
        (F.col("_valid") - F.col("posts_staged")).alias("duplicates_removed"),
        "posts_staged",
        "mention_events",
        "tickers_mentioned",
        "price_rows",
        "price_rows_staged",
        "tickers_priced",
    )
