"""Mention-day signals: the mention/price join, spikes, divergences, horizons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.config import (
    DIVERGENCE_BUSY,
    DIVERGENCE_DROP_PCT,
    DIVERGENCE_QUIET,
    DIVERGENCE_RISE_PCT,
    HORIZONS,
    PREDICTIVE_MOVE_PCT,
    SPIKE_MENTIONS,
)

MENTION_COLUMNS = (
    "ticker",
    "post_date",
    "post_month",
    "post_year",
    "mention_count",
    "total_score",
    "avg_score",
    "total_comments",
    "high_engagement_posts",
    "mentions_per_hour",
)

RETURN_COLUMNS = tuple(f"return_{n}d_pct" for n in HORIZONS)


def is_spike(count: Column, min_mentions: int = SPIKE_MENTIONS) -> Column:
    """A mention spike: at least `min_mentions` mentions in the day."""
    return count >= min_mentions


def divergence_signal(count: Column, daily_return: Column) -> Column:
    """BULLISH_DIVERGENCE for a busy falling day, BEARISH_DIVERGENCE for a quiet rising day."""
    return (
        F.when(
            (count >= DIVERGENCE_BUSY) & (daily_return < DIVERGENCE_DROP_PCT),
            F.lit("BULLISH_DIVERGENCE"),
        )
        .when(
            (count < DIVERGENCE_QUIET) & (daily_return > DIVERGENCE_RISE_PCT),
            F.lit("BEARISH_DIVERGENCE"),
        )
        .otherwise(F.lit("NORMAL"))
    )


def mention_price_days(mentions: DataFrame, movements: DataFrame) -> DataFrame:
    """Left join of daily mentions to the same day's bar of the same ticker.

    Weekend, unpriced and out-of-range days keep NULL price fields. Both sides are
    already one row per ticker and day (or a few, for repeated bars), so the hot
    ticker carries no skew here; adaptive execution broadcasts the price side when
    it is small and sort-merge joins it otherwise.
    """
    m = mentions.alias("m")
    p = movements.alias("p")
    joined = m.join(
        p,
        (F.col("m.ticker") == F.col("p.ticker")) & (F.col("m.post_date") == F.col("p.price_date")),
        "left",
    )
    return joined.select(
        *[F.col(f"m.{c}").alias(c) for c in MENTION_COLUMNS],
        F.col("p.open").alias("open"),
        F.col("p.close").alias("close"),
        F.col("p.volume").alias("volume"),
        F.col("p.daily_return_pct").alias("daily_return_pct"),
        F.col("p.daily_range").alias("daily_range"),
        *[F.col(f"p.{c}").alias(c) for c in RETURN_COLUMNS],
        F.col("p.is_big_move").alias("is_big_move"),
        F.col("p.is_huge_move").alias("is_huge_move"),
        is_spike(F.col("m.mention_count")).alias("is_mention_spike"),
        divergence_signal(F.col("m.mention_count"), F.col("p.daily_return_pct")).alias(
            "divergence_signal"
        ),
    )


def strongest_horizon(skip_missing: bool = False) -> Column:
    """Label of the horizon with the largest absolute forward return; shorter wins ties.

    By default a row missing any horizon is labelled '10 days', as the pipeline has
    always done; `skip_missing=True` ranks only the horizons that are present.
    """
    labels = {1: "1 day", 3: "3 days", 5: "5 days", 10: "10 days"}
    absolute = {n: F.abs(F.col(f"return_{n}d_pct")) for n in HORIZONS}
    best = F.greatest(*absolute.values())
    choice = F.when(absolute[HORIZONS[0]] == best, F.lit(labels[HORIZONS[0]]))
    for n in HORIZONS[1:]:
        choice = choice.when(absolute[n] == best, F.lit(labels[n]))
    choice = choice.otherwise(F.lit(labels[HORIZONS[-1]]))
    if skip_missing:
        return choice
    any_missing = F.lit(False)
    for n in HORIZONS:
        any_missing = any_missing | F.col(f"return_{n}d_pct").isNull()
    return F.when(any_missing, F.lit(labels[HORIZONS[-1]])).otherwise(choice)


def spike_outcome(move_pct: float = PREDICTIVE_MOVE_PCT) -> Column:
    """PREDICTIVE / NOT_PREDICTIVE on spikes with a 3-day return, else NO_SPIKE."""
    ret3 = F.abs(F.col("return_3d_pct"))
    spike = F.col("is_mention_spike")
    return (
        F.when(spike & (ret3 >= move_pct), F.lit("PREDICTIVE"))
        .when(spike & (ret3 < move_pct), F.lit("NOT_PREDICTIVE"))
        .otherwise(F.lit("NO_SPIKE"))
    )


LAG_ANALYSIS_COLUMNS = MENTION_COLUMNS + (
    "is_mention_spike",
    "open",
    "close",
    "volume",
    "daily_return_pct",
) + RETURN_COLUMNS + (
    "is_big_move",
    "is_huge_move",
    "divergence_signal",
    "strongest_return_horizon",
    "spike_prediction_result",
)


def lag_analysis(days: DataFrame) -> DataFrame:
    """Each mention day with its strongest horizon and the spike's outcome."""
    return days.select(
        *MENTION_COLUMNS,
        "is_mention_spike",
        "open",
        "close",
        "volume",
        "daily_return_pct",
        *RETURN_COLUMNS,
        "is_big_move",
        "is_huge_move",
        "divergence_signal",
        strongest_horizon().alias("strongest_return_horizon"),
        spike_outcome().alias("spike_prediction_result"),
    )
