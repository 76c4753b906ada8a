"""Statistics over mention days: thresholds, quantiles, sketches and fitted models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_signals.config import PREDICTIVE_MOVE_PCT, SPIKE_MENTIONS
from mention_signals.functions import ratio_round_half_up
from mention_signals.functions.numeric import ols_intercept, ols_slope, pearson
from mention_signals.operators.posts import mention_events


def _known_days(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull())


def dynamic_spike_thresholds(daily: DataFrame, q: float = 0.9) -> DataFrame:
    """Per ticker, the exact interpolated q-quantile of daily mention counts.

    `percentile` keeps a value->count map per group, so its memory follows the
    number of distinct daily counts, not the number of days.
    """
    days = _known_days(daily).select("ticker", "mention_count")
    w = Window.partitionBy("ticker")
    with_p = days.withColumn("p90", F.percentile("mention_count", q).over(w))
    return with_p.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.first("p90").alias("p90"),
        F.count_if(F.col("mention_count") >= SPIKE_MENTIONS).alias("fixed_spikes"),
        F.count_if(F.col("mention_count") >= F.col("p90")).alias("dynamic_spikes"),
    )


def dynamic_threshold_accuracy(lag: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Spike accuracy per ticker under the fixed cutoff and the ticker's own p90."""
    rows = lag.filter(F.col("ticker").isNotNull()).join(
        thresholds.select("ticker", "p90"), "ticker", "left"
    )
    hit = F.coalesce(F.abs(F.col("return_3d_pct")) >= PREDICTIVE_MOVE_PCT, F.lit(False))
    fixed = F.col("mention_count") >= SPIKE_MENTIONS
    dynamic = F.coalesce(F.col("mention_count") >= F.col("p90"), F.lit(False))
    agg = rows.groupBy("ticker").agg(
        F.count_if(fixed).alias("fixed_spikes"),
        F.count_if(fixed & hit).alias("fixed_hits"),
        F.count_if(dynamic).alias("dynamic_spikes"),
        F.count_if(dynamic & hit).alias("dynamic_hits"),
    )
    return agg.select(
        "ticker",
        "fixed_spikes",
        "fixed_hits",
        ratio_round_half_up(F.col("fixed_hits") * 100, F.col("fixed_spikes"), 2).alias(
            "fixed_accuracy_pct"
        ),
        "dynamic_spikes",
        "dynamic_hits",
        ratio_round_half_up(F.col("dynamic_hits") * 100, F.col("dynamic_spikes"), 2).alias(
            "dynamic_accuracy_pct"
        ),
    )


def approx_distinct_authors(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per ticker, with exact mention counts.

    Each task keeps one fixed-size sketch per ticker, so a very popular ticker costs
    no more memory than a rare one.
    """
    events = mention_events(staged).filter(
        F.col("ticker").isNotNull() & F.col("clean_author").isNotNull()
    )
    return events.groupBy("ticker").agg(
        F.approx_count_distinct("clean_author", rsd).cast("double").alias("approx_authors"),
        F.count(F.lit(1)).alias("mentions"),
    )


def heavy_hitter_tickers(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least `share` of all mentions, with their counts.

    Counting is a hash aggregate with map-side combining: each task keeps one
    counter per distinct ticker it sees and spills when memory runs short, and only
    those partial counts are shuffled. The counts are therefore exact, which meets
    every error bound a sketch would promise.
    """
    events = mention_events(staged).filter(F.col("ticker").isNotNull())
    counts = events.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_mentions"))
    # The total is summed from the same per-ticker counts and attached through a
    # one-row join, so Spark reuses the counting exchange instead of reading the
    # posts a second time.
    total = counts.agg(F.sum("est_mentions").cast("long").alias("total")).withColumn(
        "_one", F.lit(1)
    )
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .filter(F.col("est_mentions") >= F.col("total") * F.lit(share))
        .select("ticker", "est_mentions", "total")
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each ticker's daily returns."""
    rows = returns.filter(F.col("return_pct").isNotNull())
    agg = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_pct", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "ticker", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_mention_p90(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-ticker 90th percentile of daily mention counts."""
    return _known_days(daily).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("mention_count", 0.9, accuracy).cast("long").alias("approx_p90"),
    )


def mention_ar1_fit(daily: DataFrame) -> DataFrame:
    """Per ticker OLS of next-day mentions on today's, and a one-day-ahead forecast.

    Next-day pairs come from a lead over each ticker's days, kept only when the
    next row is exactly the next calendar day.
    """
    days = _known_days(daily).select("ticker", "post_date", "mention_count")
    w = Window.partitionBy("ticker").orderBy("post_date")
    paired = days.select(
        "ticker",
        "post_date",
        F.col("mention_count").cast("double").alias("x"),
        F.when(
            F.lead("post_date").over(w) == F.date_add("post_date", 1),
            F.lead("mention_count").over(w).cast("double"),
        ).alias("y"),
    )
    pair = F.col("y").isNotNull()
    x = F.when(pair, F.col("x"))
    agg = paired.groupBy("ticker").agg(
        F.count_if(pair).alias("pairs"),
        ols_slope(F.col("y"), x).alias("_slope"),
        ols_intercept(F.col("y"), x).alias("_intercept"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(F.col("y")).alias("_vy"),
        F.pow(pearson(x, F.col("y")), 2).alias("_r2"),
        F.max_by("x", "post_date").alias("_last_x"),
        F.max("post_date").alias("last_date"),
    )
    fitted = (F.col("pairs") >= 3) & (F.col("_vx") > 0)
    slope = F.when(fitted, F.col("_slope"))
    intercept = F.when(fitted, F.col("_intercept"))
    return agg.select(
        "ticker",
        "pairs",
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.when(fitted & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
        "last_date",
        (intercept + slope * F.col("_last_x")).alias("forecast"),
    )


MODEL_TERMS = ("intercept", "log_mentions", "mention_ratio", "volume_ratio", "daily_return")


def move_features(anomalies: DataFrame) -> DataFrame:
    """Eligible anomaly days with the model's features and label (label may be NULL)."""
    rows = anomalies.filter(
        F.col("daily_return_pct").isNotNull()
        & (F.col("avg_mentions_7d") > 0)
        & F.col("volume").isNotNull()
        & (F.col("avg_volume_7d") > 0)
    )
    return rows.select(
        "ticker",
        "post_date",
        F.log1p(F.col("mention_count").cast("double")).alias("log_mentions"),
        (F.col("mention_count") / F.col("avg_mentions_7d")).alias("mention_ratio"),
        (F.col("volume") / F.col("avg_volume_7d")).alias("volume_ratio"),
        (F.col("daily_return_pct") / F.lit(100.0)).alias("daily_return"),
        F.when(F.col("return_3d_pct").isNotNull(),
               (F.abs(F.col("return_3d_pct")) >= PREDICTIVE_MOVE_PCT)).alias("outcome"),
    )


#: Steps after which a fit that still moves counts as failed.
MAX_STEPS = 500


def fit_move_model(spark: SparkSession, features: DataFrame, reg: float = 0.01) -> DataFrame:
    """L2-regularised logistic regression of a 5% three-day move on the features.

    Spark ML minimises (1/n) * log-loss + reg/2 * |w|^2 with an unpenalised
    intercept when standardization is off, which is exactly the stated objective.
    Training is distributed; only the five fitted numbers reach the driver.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = features.filter(F.col("outcome").isNotNull()).select(
        *MODEL_TERMS[1:], F.col("outcome").cast("double").alias("label")
    )
    # The optimiser passes over the training rows many times: materialise them once
    # (one row per eligible ticker-day) instead of rerunning the mention pipeline.
    assembled = (
        VectorAssembler(inputCols=list(MODEL_TERMS[1:]), outputCol="features")
        .transform(train)
        .select("features", "label")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        model = LogisticRegression(
            regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=MAX_STEPS, tol=1e-12, family="binomial",
        ).fit(assembled)
        if model.hasSummary and model.summary.totalIterations >= MAX_STEPS:
            raise RuntimeError(f"the move model did not settle within {MAX_STEPS} steps")
        summary = assembled.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("positives")
        ).first()
    finally:
        assembled.unpersist()
    weights = [float(model.intercept)] + [float(w) for w in model.coefficients]
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("positives", T.LongType()),
        ]
    )
    rows = [(t, w, int(summary["n"]), int(summary["positives"])) for t, w in zip(MODEL_TERMS, weights)]
    return spark.createDataFrame(rows, schema)


def score_moves(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Probability of a 5% three-day move for every eligible day, from fitted weights.

    Each weight enters the plan as a scalar subquery over the weights table.
    """

    def weight(term: str) -> F.Column:
        return weights.filter(F.col("term") == term).select(F.first("weight")).scalar()

    z = weight(MODEL_TERMS[0])
    for term in MODEL_TERMS[1:]:
        z = z + weight(term) * F.col(term)
    return features.select(
        "ticker",
        "post_date",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"),
        "outcome",
    )
