"""Upsert and incremental-refresh jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.config import DEFAULT_LOAD_TIME
from mention_signals.operators import merge, posts, prices, signals
from mention_signals.plans.loading import post_dump_rows, price_feed_rows
from mention_signals.sources import read_table


def upsert_current_posts(spark: SparkSession, base_dir: str,
                         load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Current posts after merging the stored export loaded at `load_time`."""
    current = posts.stage_posts(read_table(spark, base_dir, "raw_posts"))
    return merge.upsert_posts(current, post_dump_rows(spark, base_dir, load_time))


def upsert_price_bars(spark: SparkSession, base_dir: str,
                      load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Price history with one bar per ticker and day after merging the landed feed."""
    return merge.upsert_bars(
        read_table(spark, base_dir, "raw_prices"), price_feed_rows(spark, base_dir, load_time)
    )


def incremental_mart_refresh(spark: SparkSession, base_dir: str,
                             load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Lag mart after loading the stored export, refreshed for the touched tickers only."""
    staged_before = posts.stage_posts(read_table(spark, base_dir, "raw_posts"))
    staged_bars = prices.stage_prices(read_table(spark, base_dir, "raw_prices"))
    previous = signals.lag_analysis(
        signals.mention_price_days(
            posts.daily_ticker_mentions(staged_before), prices.price_movements(staged_bars)
        )
    )
    return merge.refresh_lag_mart(
        previous, staged_before, post_dump_rows(spark, base_dir, load_time), staged_bars
    )


def write_lag_mart(lag: DataFrame, path: str) -> None:
    """Store the lag mart in ticker buckets, so a refresh can rewrite single buckets."""
    lag.withColumn(merge.BUCKET, merge.ticker_bucket()).write.mode("overwrite").partitionBy(
        merge.BUCKET
    ).parquet(path)


def refresh_stored_lag_mart(spark: SparkSession, mart_path: str, raw_posts_path: str,
                            export: DataFrame, staged_prices: DataFrame, load_time: str,
                            work_path: str) -> DataFrame:
    """Append an export to the raw posts and rewrite only the lag-mart buckets it touches.

    The posts of all other loads are staged once; the export is conformed and appended; the
    refreshed rows of the touched tickers, plus the untouched rows sharing their buckets, are
    written to `work_path` first and then overwrite just those buckets. A bucket that ends
    up without rows is emptied. Returns the touched tickers.

    A rerun after a stop at any point starts from the same posts, appends only the rows that
    are missing, and gives the same mart.
    """
    from mention_signals.operators import ingest
    from mention_signals.sources.sinks import append_table, overwrite_partitions
    from mention_signals.schemas import RAW_POSTS

    in_load = F.col("ingested_at").eqNullSafe(ingest.load_time_literal(load_time))
    raw = spark.read.schema(RAW_POSTS).parquet(raw_posts_path)
    before_path = f"{work_path.rstrip('/')}/staged_before"
    staged_before = posts.stage_posts(raw.filter(~in_load))
    staged_before.write.mode("overwrite").parquet(before_path)
    staged_before = spark.read.parquet(before_path)
    new_rows = ingest.conform_post_export(export, load_time)
    append_table(new_rows.exceptAll(raw.filter(in_load).select(*new_rows.columns)), raw_posts_path)
    new_rows = spark.read.schema(RAW_POSTS).parquet(raw_posts_path).filter(in_load)
    previous = spark.read.parquet(mart_path)
    staged_after = merge.upsert_posts(staged_before, new_rows)
    touched = merge.touched_tickers(staged_before, staged_after, new_rows)
    touched.write.mode("overwrite").parquet(f"{work_path.rstrip('/')}/touched")
    touched = spark.read.parquet(f"{work_path.rstrip('/')}/touched")
    buckets = touched.select(merge.ticker_bucket().alias(merge.BUCKET)).distinct()
    in_buckets = previous.join(buckets, merge.BUCKET, "left_semi").drop(merge.BUCKET)
    refreshed = merge.refresh_lag_mart(in_buckets, staged_before, new_rows, staged_prices)
    staged_out = f"{work_path.rstrip('/')}/buckets"
    refreshed.withColumn(merge.BUCKET, merge.ticker_bucket()).write.mode("overwrite").parquet(
        staged_out
    )
    rewritten = spark.read.parquet(staged_out)
    overwrite_partitions(rewritten, mart_path, merge.BUCKET)
    # Overwriting leaves buckets alone that have no new rows; there are few buckets.
    for row in buckets.join(rewritten.select(merge.BUCKET).distinct(), merge.BUCKET, "left_anti").collect():
        rewritten.drop(merge.BUCKET).limit(0).write.mode("overwrite").parquet(
            f"{mart_path.rstrip('/')}/{merge.BUCKET}={row[0]}")
    return touched


def upsert_current_posts_table(spark: SparkSession, current_path: str, export: DataFrame,
                               load_time: str) -> str:
    """Merge an export into the stored current-posts table, as its next version.

    Readers (`sources.sinks.read_version`) see either the old or the new table. A rerun with
    the same load time yields the same table. Returns where the new version lies.
    """
    from mention_signals.operators import ingest
    from mention_signals.sources.sinks import read_version, write_version

    current = read_version(spark, current_path)
    merged = merge.upsert_posts(current, ingest.conform_post_export(export, load_time))
    return write_version(merged, current_path)


def upsert_price_table(spark: SparkSession, prices_path: str, feed: DataFrame,
                       watchlist: DataFrame, load_time: str) -> str:
    """Merge landed watchlist bars into the stored price table, one bar per ticker-day."""
    from mention_signals.operators import ingest
    from mention_signals.sources.sinks import read_version, write_version

    current = read_version(spark, prices_path)
    merged = merge.upsert_bars(current, ingest.conform_price_feed(feed, watchlist, load_time))
    return write_version(merged, prices_path)
