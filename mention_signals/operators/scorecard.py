"""Per-ticker scorecard over all mention days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.config import HORIZONS
from mention_signals.functions import ratio_round_half_up


def ticker_scorecard(lag: DataFrame) -> DataFrame:
    """Mentions, engagement, price moves, forward returns, spike accuracy, divergences.

    One aggregation grouped by ticker (NULL ticker included). Means skip NULLs.
    Spike accuracy keeps unpriced spikes in the denominator and is NULL with none.
    """
    result = F.col("spike_prediction_result")
    signal = F.col("divergence_signal")
    agg = lag.groupBy("ticker").agg(
        F.sum("mention_count").alias("total_mentions"),
        F.avg("mention_count").alias("avg_daily_mentions"),
        F.max("mention_count").alias("peak_daily_mentions"),
        F.count_if(F.col("is_mention_spike")).alias("total_spikes"),
        F.avg("avg_score").alias("avg_post_score"),
        F.sum("total_comments").alias("total_comments"),
        F.sum("high_engagement_posts").alias("total_high_engagement_posts"),
        F.avg("daily_return_pct").alias("avg_daily_return_pct"),
        F.max("daily_return_pct").alias("best_day_return_pct"),
        F.min("daily_return_pct").alias("worst_day_return_pct"),
        F.count_if(F.col("is_big_move")).alias("total_big_moves"),
        F.count_if(F.col("is_huge_move")).alias("total_huge_moves"),
        *[
            F.avg(f"return_{n}d_pct").alias(f"avg_return_{n}d_after_mention")
            for n in HORIZONS
        ],
        F.count_if(result == "PREDICTIVE").alias("predictive_spikes"),
        F.count_if(result == "NOT_PREDICTIVE").alias("non_predictive_spikes"),
        F.count_if(signal == "BULLISH_DIVERGENCE").alias("bullish_divergences"),
        F.count_if(signal == "BEARISH_DIVERGENCE").alias("bearish_divergences"),
    )
    return agg.select(
        "ticker",
        "total_mentions",
        "avg_daily_mentions",
        "peak_daily_mentions",
        "total_spikes",
        "avg_post_score",
        "total_comments",
        "total_high_engagement_posts",
        "avg_daily_return_pct",
        "best_day_return_pct",
        "worst_day_return_pct",
        "total_big_moves",
        "total_huge_moves",
        *[f"avg_return_{n}d_after_mention" for n in HORIZONS],
        "predictive_spikes",
        "non_predictive_spikes",
        ratio_round_half_up(
            F.col("predictive_spikes") * F.lit(100), F.col("total_spikes"), 2
        ).alias("spike_accuracy_pct"),
        "bullish_divergences",
        "bearish_divergences",
    )
