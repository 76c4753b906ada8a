"""Grouping tickers by their scorecard profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.sources.sinks import work_dir

PROFILE_FEATURES = (
    "log_mentions",
    "log_peak",
    "spike_share",
    "avg_return_3d",
    "spike_accuracy",
    "volatility",
)


def ticker_profile_clusters(scorecard: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means over standardized scorecard features, clusters named by hype level.

    Features: log of total and peak daily mentions, share of spike days, mean
    3-day return after mentions, spike accuracy and the spread between best and
    worst day. The clusters are ordered by mean log mentions and labelled
    high_hype / moderate_hype / low_hype (or hype_<n> beyond three).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = scorecard.filter(F.col("ticker").isNotNull()).select(
        "ticker",
        "total_mentions",
        F.log1p(F.col("total_mentions").cast("double")).alias("log_mentions"),
        F.log1p(F.col("peak_daily_mentions").cast("double")).alias("log_peak"),
        (F.col("total_spikes") / (F.col("total_mentions") / F.col("avg_daily_mentions")))
        .alias("spike_share"),
        F.coalesce(F.col("avg_return_3d_after_mention"), F.lit(0.0)).alias("avg_return_3d"),
        F.coalesce(F.col("spike_accuracy_pct"), F.lit(0.0)).alias("spike_accuracy"),
        F.coalesce(F.col("best_day_return_pct") - F.col("worst_day_return_pct"), F.lit(0.0))
        .alias("volatility"),
    ).na.fill(0.0, subset=list(PROFILE_FEATURES))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    # k-means passes over the rows many times; write the (one row per ticker) input once.
    work_dir(scorecard.sparkSession)
    rows = rows.checkpoint()
    assigned = pipeline.fit(rows).transform(rows).drop("_raw", "_features")
    order = assigned.groupBy("cluster").agg(F.avg("log_mentions").alias("_hype"))
    ranked = order.withColumn(
        "_level", F.row_number().over(Window.orderBy(F.col("_hype").desc(), F.col("cluster")))
    )
    names = {1: "high_hype", 2: "moderate_hype", 3: "low_hype"} if k == 3 else {}
    label = F.concat(F.lit("hype_"), F.col("_level").cast("string"))
    for level, name in names.items():
        label = F.when(F.col("_level") == level, F.lit(name)).otherwise(label)
    return assigned.join(ranked.select("cluster", label.alias("profile")), "cluster").select(
        "ticker", F.col("cluster").cast("long"), "profile", "total_mentions",
        *PROFILE_FEATURES,
    )
