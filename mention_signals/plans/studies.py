"""Jobs that study forum hype over the stored raw tables, and the history of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mention_signals.operators import authors, forecasts, history, hype, levels, stats
from mention_signals.operators.market import weekend_mentions_next_session
from mention_signals.operators.prices import close_to_close_returns, latest_bar_per_day
from mention_signals.plans.core import anomaly_days, authored_posts, daily_mentions, staged_prices
from mention_signals.sources import read_table


def post_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each post with the time span in which it was current."""
    return history.post_version_history(read_table(spark, base_dir, "raw_posts"))


def bare_symbol_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions of watched tickers written without a dollar sign, per ticker and day."""
    return hype.bare_symbol_mentions(
        hype.titled_posts(read_table(spark, base_dir, "raw_posts")), read_table(spark, base_dir, "watchlist"))


def return_word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title words that come before rises and before falls."""
    return hype.return_word_weights(
        hype.titled_posts(read_table(spark, base_dir, "raw_posts")),
        latest_bar_per_day(staged_prices(spark, base_dir)))


def spike_effect_by_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves after spike days and ordinary days, per dollar-volume tier."""
    return hype.spike_effect_by_liquidity(staged_prices(spark, base_dir), daily_mentions(spark, base_dir))


def weekly_hype_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly returns of the tickers with the sharpest rise in mentions."""
    return hype.weekly_hype_portfolio(
        latest_bar_per_day(staged_prices(spark, base_dir)), daily_mentions(spark, base_dir))


def coordinated_author_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of authors who named the same ticker within ten minutes on three days or more."""
    return authors.coordinated_author_pairs(authored_posts(spark, base_dir))


def walk_forward_move_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quarter's forecasts by the move model refitted on earlier days."""
    return forecasts.walk_forward_move_model(stats.move_features(anomaly_days(spark, base_dir)))


def spike_accuracy_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike accuracy with a 95% range, per anomaly level and for all spikes."""
    return forecasts.spike_accuracy_range(anomaly_days(spark, base_dir))


def mention_forecast_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, how much past mentions add to a forecast of returns."""
    bars = staged_prices(spark, base_dir)
    return forecasts.mention_forecast_test(
        close_to_close_returns(bars), weekend_mentions_next_session(daily_mentions(spark, base_dir), bars))


def mention_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days with a steady level of mentions, per ticker."""
    return levels.mention_level_shifts(daily_mentions(spark, base_dir))


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors ranked by who takes up their ticker posts within a day."""
    return authors.author_influence(authored_posts(spark, base_dir))


def ticker_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of three or more tickers that authors keep naming together within a week."""
    return authors.ticker_baskets(authored_posts(spark, base_dir))
