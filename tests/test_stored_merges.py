"""Merges into stored tables: atomic replacement and bucket-wise mart refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from mention_signals.operators import ingest, posts, prices, signals
from mention_signals.plans import merging
from mention_signals.schemas import RAW_POSTS, TABLES
from mention_signals.sources import read_table
from mention_signals.sources.sinks import append_table, read_version, write_version
from tests.compare import assert_same_rows, spark_rows

LOAD = "2024-01-01 00:00:00"


def test_current_posts_table_upsert_is_atomic_and_repeatable(spark, sf_small):
    root = tempfile.mkdtemp(prefix="current-")
    path = os.path.join(root, "current_posts")
    posts.stage_posts(read_table(spark, sf_small, "raw_posts")).write.parquet(path)
    dump = read_table(spark, sf_small, "post_dump")
    merging.upsert_current_posts_table(spark, path, dump, LOAD)
    once = spark_rows(read_version(spark, path))
    assert_same_rows(once, spark_rows(merging.upsert_current_posts(spark, sf_small)))
    merging.upsert_current_posts_table(spark, path, dump, LOAD)
    assert_same_rows(spark_rows(read_version(spark, path)), once)


def test_price_table_upsert_is_repeatable(spark, sf_small):
    root = tempfile.mkdtemp(prefix="bars-")
    path = os.path.join(root, "prices")
    read_table(spark, sf_small, "raw_prices").write.parquet(path)
    feed = read_table(spark, sf_small, "price_feed")
    watch = read_table(spark, sf_small, "watchlist")
    merging.upsert_price_table(spark, path, feed, watch, LOAD)
    once = spark_rows(read_version(spark, path))
    assert_same_rows(once, spark_rows(merging.upsert_price_bars(spark, sf_small)))
    merging.upsert_price_table(spark, path, feed, watch, LOAD)
    assert_same_rows(spark_rows(read_version(spark, path)), once)


def test_stored_lag_mart_refresh_rewrites_touched_buckets_only(spark, sf_small):
    root = tempfile.mkdtemp(prefix="refresh-")
    raw_path = os.path.join(root, "raw_posts")
    read_table(spark, sf_small, "raw_posts").write.parquet(raw_path)
    staged_bars = prices.stage_prices(read_table(spark, sf_small, "raw_prices"))
    mart = os.path.join(root, "lag")
    lag = signals.lag_analysis(signals.mention_price_days(
        posts.daily_ticker_mentions(posts.stage_posts(spark.read.parquet(raw_path))),
        prices.price_movements(staged_bars)))
    merging.write_lag_mart(lag, mart)
    buckets_before = {d: os.path.getmtime(os.path.join(mart, d))
                      for d in os.listdir(mart) if d.startswith("ticker_bucket=")}
    touched = merging.refresh_stored_lag_mart(
        spark, mart, raw_path, read_table(spark, sf_small, "post_dump"), staged_bars, LOAD,
        os.path.join(root, "work"))
    refreshed = spark.read.parquet(mart).drop("ticker_bucket")
    full = merging.incremental_mart_refresh(spark, sf_small)
    assert_same_rows(spark_rows(refreshed.select(*full.columns)), spark_rows(full))
    assert touched.count() > 0
    after = {d: os.path.getmtime(os.path.join(mart, d))
             for d in os.listdir(mart) if d.startswith("ticker_bucket=")}
    kept = [d for d in buckets_before if d in after and after[d] == buckets_before[d]]
    assert kept, "buckets of untouched tickers should not be rewritten"


def test_a_stop_while_writing_leaves_the_table_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    spark.range(3).write.parquet(path)
    assert read_version(spark, path).count() == 3
    write_version(spark.range(5), path)
    unfinished = write_version(spark.range(9), path)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert read_version(spark, path).count() == 5
    write_version(read_version(spark, path).limit(4), path)
    assert read_version(spark, path).count() == 4


def _small_mart(spark, root):
    """One post that names OLD, whose reload names NEW instead; rows made up for the test."""
    raw_path, mart = os.path.join(root, "raw"), os.path.join(root, "lag")
    row = {"post_id": "p1", "community": "stocks", "title": "$OLD", "body": "", "author": "a", "score": 1,
           "num_comments": 1, "created_utc": dt.datetime(2021, 1, 4), "tickers_mentioned": '["OLD"]',
           "raw_json": "{}", "ingested_at": dt.datetime(2021, 2, 1)}
    spark.createDataFrame([tuple(row[f.name] for f in RAW_POSTS)], RAW_POSTS).write.parquet(raw_path)
    bars = prices.stage_prices(spark.createDataFrame([], TABLES["raw_prices"]))
    build = lambda: signals.lag_analysis(signals.mention_price_days(
        posts.daily_ticker_mentions(posts.stage_posts(spark.read.schema(RAW_POSTS).parquet(raw_path))),
        prices.price_movements(bars)))
    merging.write_lag_mart(build(), mart)
    export = spark.createDataFrame(
        [("p1", "$NEW", "a", "1609718400", "5", "1", "link", "False", None)], TABLES["post_dump"])
    refresh = lambda work: merging.refresh_stored_lag_mart(
        spark, mart, raw_path, export, bars, LOAD, os.path.join(root, work))
    return raw_path, mart, build, export, refresh


def test_refreshed_mart_loses_a_ticker_that_vanished(spark):
    _, mart, build, _, refresh = _small_mart(spark, tempfile.mkdtemp(prefix="vanish-"))
    refresh("work")
    assert [r.ticker for r in spark.read.parquet(mart).collect()] == ["NEW"]
    assert [r.ticker for r in build().collect()] == ["NEW"]


def test_refresh_after_a_stop_between_append_and_rewrite(spark):
    raw_path, mart, _, export, refresh = _small_mart(spark, tempfile.mkdtemp(prefix="restart-"))
    append_table(ingest.conform_post_export(export, LOAD), raw_path)
    for work in ("first", "again"):
        refresh(work)
        assert [r.ticker for r in spark.read.parquet(mart).collect()] == ["NEW"]
        assert spark.read.parquet(raw_path).count() == 2
