"""Report jobs over the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mention_signals.operators import reports
from mention_signals.plans.core import anomaly_days, daily_mentions, lag_days, scorecard_by_ticker
from mention_signals.sources import read_table


def top_mentioned_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most mentioned tickers."""
    return reports.top_mentioned(scorecard_by_ticker(spark, base_dir))


def post_spike_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean forward returns after spike days, per ticker, ranked."""
    return reports.post_spike_returns(lag_days(spark, base_dir))


def overall_spike_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled spike hit rate."""
    return reports.overall_spike_accuracy(lag_days(spark, base_dir))


def anomaly_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tickers with the highest peak anomaly score."""
    return reports.anomaly_leaders(anomaly_days(spark, base_dir))


def anomaly_level_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and predictive days per anomaly level."""
    return reports.anomaly_level_breakdown(anomaly_days(spark, base_dir))


def divergence_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of mention days per divergence signal."""
    return reports.divergence_rate(lag_days(spark, base_dir))


def mention_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mention series of the watchlist tickers."""
    return reports.mention_timeline(
        daily_mentions(spark, base_dir), read_table(spark, base_dir, "watchlist")
    )
