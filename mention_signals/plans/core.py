"""The staging, intermediate and mart models as jobs over stored tables.

Each job reads the tables it needs from `base_dir` and returns a lazy DataFrame;
Catalyst sees the whole chain as one plan, pruning columns and pushing filters
into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mention_signals.operators import anomalies, posts, prices, scorecard, signals
from mention_signals.sources import read_table


def staged_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts cleaned and deduplicated to the latest valid load of each post."""
    return posts.stage_posts(read_table(spark, base_dir, "raw_posts"))


def authored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged posts with their author and community, without title and body."""
    return posts.stage_posts_for_authors(read_table(spark, base_dir, "raw_posts"))


def staged_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bars with a usable close, with daily change, return, range and calendar."""
    return prices.stage_prices(read_table(spark, base_dir, "raw_prices"))


def daily_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per ticker and UTC day (deduplicated on the columns mentions need)."""
    raw = read_table(spark, base_dir, "raw_posts")
    return posts.daily_ticker_mentions(posts.stage_posts_for_mentions(raw))


def price_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bars with forward returns over 1, 3, 5 and 10 trading rows."""
    return prices.price_movements(staged_prices(spark, base_dir))


def mention_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mentions joined to the same day's price movement, with spike and divergence flags."""
    return signals.mention_price_days(daily_mentions(spark, base_dir), price_moves(spark, base_dir))


def lag_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mention days with their strongest horizon and spike outcome."""
    return signals.lag_analysis(mention_days(spark, base_dir))


def scorecard_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker summary of all mention days."""
    return scorecard.ticker_scorecard(lag_days(spark, base_dir))


def anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mention days of known tickers scored against trailing seven-row baselines."""
    return anomalies.anomaly_detection(mention_days(spark, base_dir))
