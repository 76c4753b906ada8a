"""Analytics jobs over the stored raw tables: forum activity, market coverage,
correlations, thresholds, sketches, models and text signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mention_signals.operators import (
    activity,
    graph,
    market,
    merge,
    profiles,
    stats,
    text_signals,
)
from mention_signals.operators.posts import daily_ticker_mentions, stage_posts_for_mentions
from mention_signals.operators.prices import close_to_close_returns as c2c
from mention_signals.plans.core import (
    anomaly_days,
    authored_posts,
    daily_mentions,
    lag_days,
    scorecard_by_ticker,
    staged_posts,
    staged_prices,
)
from mention_signals.sources import read_table


def _mention_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged posts narrowed to what mention counting needs (no titles or authors)."""
    return stage_posts_for_mentions(read_table(spark, base_dir, "raw_posts"))


def ticker_extraction_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged posts whose stored tickers disagree with their title's cashtags."""
    return activity.ticker_extraction_mismatch(staged_posts(spark, base_dir))


def unpriced_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentioned tickers with no staged bar."""
    return market.unpriced_mentions(
        daily_mentions(spark, base_dir), staged_prices(spark, base_dir),
        read_table(spark, base_dir, "watchlist"),
    )


def coverage_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mention span against price span per watchlist ticker."""
    return market.coverage_overlap(
        daily_mentions(spark, base_dir), staged_prices(spark, base_dir),
        read_table(spark, base_dir, "watchlist"),
    )


def missing_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market days without a bar inside each ticker's price span."""
    return market.missing_trading_days(staged_prices(spark, base_dir))


def late_arriving_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late posts per weekly load."""
    return activity.late_arriving_posts(_mention_posts(spark, base_dir))


def post_dump_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, same or changed status of each export id against staged posts."""
    return merge.reconcile_export(
        read_table(spark, base_dir, "post_dump"), staged_posts(spark, base_dir)
    )


def monthly_ticker_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker-month mention totals."""
    return activity.monthly_ticker_mentions(daily_mentions(spark, base_dir))


def daily_market_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forum-wide activity per UTC day."""
    staged = _mention_posts(spark, base_dir)
    return activity.daily_market_activity(staged, daily_ticker_mentions(staged))


def ticker_comentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker pairs named in the same posts."""
    staged = _mention_posts(spark, base_dir)
    return activity.ticker_comentions(staged, daily_ticker_mentions(staged))


def ticker_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First mention of each ticker."""
    return activity.ticker_first_seen(authored_posts(spark, base_dir))


def mention_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive mention days per ticker."""
    return activity.mention_streaks(daily_mentions(spark, base_dir))


def spike_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive spike days."""
    return activity.spike_episodes(daily_mentions(spark, base_dir))


def divergence_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward returns and reversals after each divergence signal."""
    return market.divergence_outcomes(lag_days(spark, base_dir))


def top_posts_per_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three highest-scoring posts per ticker."""
    return activity.top_posts_per_ticker(staged_posts(spark, base_dir))


def repeated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles reposted under many post ids."""
    return activity.repeated_titles(staged_posts(spark, base_dir))


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting volume, focus and reach per author."""
    return activity.author_activity(authored_posts(spark, base_dir))


def hourly_mention_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per ticker-hour with trailing six-hour totals."""
    return activity.hourly_mention_velocity(_mention_posts(spark, base_dir))


def weekend_mentions_next_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions rolled forward to the next trading session."""
    return market.weekend_mentions_next_session(
        daily_mentions(spark, base_dir), staged_prices(spark, base_dir)
    )


def calendar_rolling_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mention score against a seven-calendar-day baseline."""
    return activity.calendar_rolling_anomaly(daily_mentions(spark, base_dir))


def close_to_close_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close daily returns on deduplicated bars."""
    return c2c(staged_prices(spark, base_dir))


def mention_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of daily mentions with forward returns per ticker."""
    return market.mention_return_correlation(lag_days(spark, base_dir))


def mention_return_lead_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-correlation of mentions and returns at leads and lags up to five sessions."""
    return market.mention_return_lead_lag(
        c2c(staged_prices(spark, base_dir)), daily_mentions(spark, base_dir)
    )


def return_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise return correlation among watchlist tickers."""
    return market.return_correlation_matrix(
        c2c(staged_prices(spark, base_dir)), read_table(spark, base_dir, "watchlist")
    )


def mention_share_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's share of the day's mentions."""
    return activity.mention_share_of_day(daily_mentions(spark, base_dir))


def spike_strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy-on-spike, sell-three-sessions-later backtest per ticker."""
    return market.spike_strategy_backtest(
        daily_mentions(spark, base_dir), staged_prices(spark, base_dir)
    )


def ticker_comention_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of tickers connected by repeated co-mentions."""
    return graph.comention_components(ticker_comentions(spark, base_dir))


def dynamic_spike_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker 90th-percentile spike thresholds."""
    return stats.dynamic_spike_thresholds(daily_mentions(spark, base_dir))


def dynamic_threshold_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike accuracy under fixed and per-ticker thresholds."""
    return stats.dynamic_threshold_accuracy(
        lag_days(spark, base_dir), stats.dynamic_spike_thresholds(daily_mentions(spark, base_dir))
    )


def approx_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per ticker."""
    return stats.approx_distinct_authors(authored_posts(spark, base_dir))


def approx_heavy_hitter_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers with at least one percent of all mentions."""
    return stats.heavy_hitter_tickers(_mention_posts(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate return percentiles per ticker."""
    return stats.approx_return_quantiles(c2c(staged_prices(spark, base_dir)))


def approx_mention_p90(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 90th percentile of daily mentions per ticker."""
    return stats.approx_mention_p90(daily_mentions(spark, base_dir))


def move_logit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted weights of the 5% three-day move model."""
    return stats.fit_move_model(spark, stats.move_features(anomaly_days(spark, base_dir)))


def move_probability_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move probability of every eligible mention day."""
    features = stats.move_features(anomaly_days(spark, base_dir))
    return stats.score_moves(features, stats.fit_move_model(spark, features))


def mention_ar1_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-day autoregression of mention counts per ticker."""
    return stats.mention_ar1_fit(daily_mentions(spark, base_dir))


def title_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment of each staged post title."""
    return text_signals.title_sentiment(staged_posts(spark, base_dir))


def ticker_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers grouped by scorecard profile."""
    return profiles.ticker_profile_clusters(scorecard_by_ticker(spark, base_dir))


def sentiment_divergence_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often divergence days carry title sentiment pointing the same way."""
    return text_signals.sentiment_divergence_agreement(
        staged_posts(spark, base_dir), lag_days(spark, base_dir)
    )


def spike_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price path from five sessions before to ten after each mention spike."""
    return market.spike_event_study(daily_mentions(spark, base_dir), staged_prices(spark, base_dir))
