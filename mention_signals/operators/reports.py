"""Report queries over the marts: rankings, pooled accuracy, breakdowns, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import HORIZONS, SPIKE_MENTIONS
from mention_signals.functions import ratio_round_half_up
from mention_signals.sources.sinks import work_dir


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in `order`, numbered 1..k.

    orderBy + limit runs as a per-partition top-k followed by one merge of at most
    k rows per partition; only those k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def numbered_in_order(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... in `order` without moving them to one task.

    A range-partitioned sort spreads the rows; each row's id carries its partition
    index and its position inside the partition; per-partition row counts (one row
    per partition) give each partition's starting offset. The sorted rows are
    checkpointed so both passes see the same partitioning.
    """
    work_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_id"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    position = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + position + 1).cast("long"))
        .drop("_id", "_part", "_offset")
    )


def top_mentioned(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the most mentions (ties by ticker)."""
    known = scorecard.filter(F.col("ticker").isNotNull())
    order = [F.col("total_mentions").desc(), F.col("ticker").asc()]
    return _ranked_top(known, order, k).select(
        "rank", "ticker", "total_mentions", "peak_daily_mentions", "total_spikes"
    )


def post_spike_returns(lag: DataFrame) -> DataFrame:
    """Per ticker, mean forward returns over spike days only, ranked by the 3-day mean.

    The ranking is numbered in a distributed sort, so no task holds all tickers.
    """
    per_ticker = (
        lag.filter(F.col("is_mention_spike") & F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("spike_days"),
            *[F.avg(f"return_{n}d_pct").alias(f"avg_return_{n}d") for n in HORIZONS],
        )
    )
    order = [F.col("avg_return_3d").desc_nulls_last(), F.col("ticker").asc()]
    return numbered_in_order(per_ticker, order).select(
        "rank",
        "ticker",
        "spike_days",
        *[f"avg_return_{n}d" for n in HORIZONS],
    )


def overall_spike_accuracy(lag: DataFrame) -> DataFrame:
    """All spikes pooled: hit rate over all spikes and over priced spikes."""
    spike = F.col("is_mention_spike")
    agg = lag.agg(
        F.count_if(spike).alias("total_spikes"),
        F.count_if(spike & F.col("return_3d_pct").isNotNull()).alias("priced_spikes"),
        F.count_if(F.col("spike_prediction_result") == "PREDICTIVE").alias("predictive"),
        F.count_if(F.col("spike_prediction_result") == "NOT_PREDICTIVE").alias("non_predictive"),
    )
    return agg.select(
        "*",
        ratio_round_half_up(F.col("predictive") * 100, F.col("total_spikes"), 2).alias(
            "accuracy_all_pct"
        ),
        ratio_round_half_up(F.col("predictive") * 100, F.col("priced_spikes"), 2).alias(
            "accuracy_priced_pct"
        ),
    )


def anomaly_leaders(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the highest peak mention anomaly score, with mean score."""
    per_ticker = anomalies.groupBy("ticker").agg(
        F.max("mention_anomaly_score").alias("peak_score"),
        F.avg("mention_anomaly_score").alias("mean_score"),
        F.count_if(F.col("anomaly_level") == "HIGH_ANOMALY").alias("high_days"),
    )
    order = [
        F.col("peak_score").desc_nulls_last(),
        F.col("mean_score").desc_nulls_last(),
        F.col("ticker").asc_nulls_last(),
    ]
    return _ranked_top(per_ticker, order, k).select(
        "rank", "ticker", "peak_score", "mean_score", "high_days"
    )


def anomaly_level_breakdown(anomalies: DataFrame) -> DataFrame:
    """Days, predictive days and tickers per anomaly level."""
    return anomalies.groupBy("anomaly_level").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("anomaly_was_predictive")).alias("predictive_days"),
        F.count_distinct("ticker").alias("tickers"),
    )


def divergence_rate(lag: DataFrame) -> DataFrame:
    """Ticker-days per divergence signal and each signal's share of all mention days.

    The total is summed from the grouped rows and attached through a one-row join,
    so the mention chain is computed once (Spark reuses the grouping's exchange).
    """
    per_signal = lag.groupBy("divergence_signal").agg(F.count(F.lit(1)).alias("days"))
    total = per_signal.agg(F.sum("days").alias("_total")).withColumn("_one", F.lit(1))
    return (
        per_signal.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            "divergence_signal",
            "days",
            (F.col("days") * F.lit(100.0) / F.col("_total")).alias("share_pct"),
        )
    )


def mention_timeline(mentions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Daily mention series of the chosen tickers with a running total per ticker.

    `tickers` is a one-column DataFrame of symbols (exact match), applied as a
    semi-join so the list may be of any length.
    """
    chosen = mentions.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    dated = chosen.filter(F.col("post_date").isNotNull())
    w = Window.partitionBy("ticker").orderBy("post_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return dated.select(
        "ticker",
        "post_date",
        "mention_count",
        (F.col("mention_count") >= SPIKE_MENTIONS).alias("is_spike"),
        F.sum("mention_count").over(w).alias("cumulative_mentions"),
    )
