"""Mention anomalies against trailing baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import (
    BASELINE_ROWS,
    HIGH_MENTION_RATIO,
    HIGH_VOLUME_RATIO,
    MEDIUM_MENTION_RATIO,
    PREDICTIVE_MOVE_PCT,
)
from mention_signals.functions import ratio_round_half_up


def anomaly_detection(days: DataFrame, rows: int = BASELINE_ROWS) -> DataFrame:
    """Score each known ticker's mention day against its trailing `rows`-row baselines.

    The frame is this row and up to rows-1 earlier mention days of the ticker (rows,
    not calendar days). Ratios are kept as exact fractions: the rounded scores use
    integer arithmetic and the grades compare cross-multiplied integers, so no
    floating-point rounding can move a day across a threshold.
    """
    w = (
        Window.partitionBy("ticker")
        .orderBy(
            F.col("post_date").asc_nulls_last(),
            F.col("volume").asc_nulls_last(),
            F.col("daily_return_pct").asc_nulls_last(),
            F.col("return_3d_pct").asc_nulls_last(),
        )
        .rowsBetween(-(rows - 1), 0)
    )
    known = days.filter(F.col("ticker").isNotNull()).select(
        "ticker",
        "post_date",
        "mention_count",
        "total_score",
        "volume",
        "daily_return_pct",
        "return_3d_pct",
        "divergence_signal",
        "is_mention_spike",
    )
    framed = known.select(
        "*",
        F.count("mention_count").over(w).alias("_m_n"),
        F.sum("mention_count").over(w).alias("_m_sum"),
        F.avg("mention_count").over(w).alias("avg_mentions_7d"),
        F.avg("total_score").over(w).alias("avg_score_7d"),
        F.count("volume").over(w).alias("_v_n"),
        F.sum("volume").over(w).alias("_v_sum"),
        F.avg("volume").over(w).alias("avg_volume_7d"),
    )
    # mention ratio = mention_count / (m_sum / m_n) = (mention_count * m_n) / m_sum
    m_num = F.col("mention_count") * F.col("_m_n")
    m_den = F.col("_m_sum")
    v_num = F.col("volume") * F.col("_v_n")
    v_den = F.col("_v_sum")
    m_ok = m_den.isNotNull() & (m_den != 0)
    v_ok = v_den.isNotNull() & (v_den != 0) & F.col("volume").isNotNull()

    def mention_at_least(k: int) -> F.Column:
        return m_ok & (m_num >= F.lit(k) * m_den)

    def volume_at_least(k: int) -> F.Column:
        return v_ok & (v_num >= F.lit(k) * v_den)

    level = (
        F.when(
            mention_at_least(HIGH_MENTION_RATIO) & volume_at_least(HIGH_VOLUME_RATIO),
            F.lit("HIGH_ANOMALY"),
        )
        .when(mention_at_least(MEDIUM_MENTION_RATIO), F.lit("MEDIUM_ANOMALY"))
        .otherwise(F.lit("NORMAL"))
    )
    predictive = F.coalesce(
        mention_at_least(HIGH_MENTION_RATIO)
        & (F.abs(F.col("return_3d_pct")) >= PREDICTIVE_MOVE_PCT),
        F.lit(False),
    )
    return framed.select(
        "ticker",
        "post_date",
        "mention_count",
        "total_score",
        "volume",
        "daily_return_pct",
        "return_3d_pct",
        "divergence_signal",
        "is_mention_spike",
        "avg_mentions_7d",
        "avg_score_7d",
        "avg_volume_7d",
        F.when(m_ok, ratio_round_half_up(m_num, m_den, 2)).alias("mention_anomaly_score"),
        F.when(v_ok, ratio_round_half_up(v_num, v_den, 2)).alias("volume_anomaly_score"),
        level.alias("anomaly_level"),
        predictive.alias("anomaly_was_predictive"),
    )
