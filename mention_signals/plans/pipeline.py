"""The mart build: stage, test, then rebuild the three marts only if every test passes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mention_signals.operators import anomalies, posts, prices, quality, scorecard, signals
from mention_signals.sources import read_table, replace_table
from mention_signals.sources.sinks import new_run_dir

TEST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

MART_NAMES = ("lag_analysis", "ticker_scorecard", "anomaly_detection")


def publish_views(models: dict[str, DataFrame]) -> None:
    """Expose staged and intermediate results to SQL under their model names."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def build_marts(spark: SparkSession, raw_posts: DataFrame, raw_prices: DataFrame,
                mart_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Run the eight staging tests, then write the marts under `mart_dir` if all pass.

    The staged tables are written once (under `staging_dir`, by default a new folder
    in the session's checkpoint folder) and read back, so the tests and the marts
    share one deduplication shuffle and a lost executor never recomputes it. The lag
    mart is written next; the scorecard and the anomaly mart read it back, so the
    mention/price join runs once. Returns one row per test. A rerun overwrites each
    mart in full.
    """
    staging = staging_dir or new_run_dir(spark, "staging")
    replace_table(posts.stage_posts(raw_posts), os.path.join(staging, "stage_posts"))
    replace_table(prices.stage_prices(raw_prices), os.path.join(staging, "stage_prices"))
    staged_p = spark.read.parquet(os.path.join(staging, "stage_posts"))
    staged_b = spark.read.parquet(os.path.join(staging, "stage_prices"))
    mentions = posts.daily_ticker_mentions(staged_p)
    movements = prices.price_movements(staged_b)
    days = signals.mention_price_days(mentions, movements)
    publish_views(
        {
            "stage_posts": staged_p,
            "stage_prices": staged_b,
            "daily_ticker_mentions": mentions,
            "price_movements": movements,
            "mention_price_days": days,
        }
    )
    results = [
        (model, column, test, int(failures), "pass" if failures == 0 else "fail")
        for model, column, test, failures in quality.staging_test_results(staged_p, staged_b)
    ]
    if all(status == "pass" for *_, status in results):
        lag_path = os.path.join(mart_dir, "lag_analysis")
        replace_table(signals.lag_analysis(days), lag_path)
        lag = spark.read.parquet(lag_path)
        replace_table(scorecard.ticker_scorecard(lag), os.path.join(mart_dir, "ticker_scorecard"))
        replace_table(anomalies.anomaly_detection(lag),
                      os.path.join(mart_dir, "anomaly_detection"))
    return spark.createDataFrame(results, TEST_RESULT_SCHEMA)


def build_marts_job(spark: SparkSession, base_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build the marts from the stored raw tables into `mart_dir` (default: a new run
    folder under the session's checkpoint folder) and return the test results."""
    target = mart_dir or new_run_dir(spark, "marts")
    return build_marts(
        spark,
        read_table(spark, base_dir, "raw_posts"),
        read_table(spark, base_dir, "raw_prices"),
        target,
    )
