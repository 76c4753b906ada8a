"""The regular run: its tables, failing tests, unreadable files, and a stop after every write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from mention_signals.operators import posts, prices, scorecard, signals
from mention_signals.plans import loading, regular
from mention_signals.schemas import POST_DUMP, PRICE_FEED, WATCHLIST
from mention_signals.sources import read_table
from tests.compare import assert_same_rows, spark_rows

FIRST, SECOND = "2024-01-01 00:00:00", "2024-01-08 00:00:00"
RESULTS = ("raw_posts", "raw_prices", "quarantine_posts", "quarantine_prices", "report_posts", "report_prices",
           "report_tests", "marts/lag_analysis", "marts/ticker_scorecard", "marts/anomaly_detection")


class Stopped(Exception):
    pass


def _inputs(spark):
    """A small export, bars and watchlist, made up for the test; some rows are unusable."""
    epoch = lambda day: str(int(dt.datetime(2021, 1, day, 12, tzinfo=dt.timezone.utc).timestamp()))
    rows = [(f"p{i}", f"$AAA {i}", "u", epoch(4 + i % 5), "5", "1", None, None, None) for i in range(60)]
    rows += [("late", "$BBB", None, "abc", "NA", None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    bar = lambda ticker, day, close: (ticker, dt.date(2021, 1, day), 10.0, 12.0, 9.0, close, 1000)
    bars = [bar("AAA", 4 + i, 10.0 + i) for i in range(5)] + [bar("BBB", 4, float("nan")), bar("ELSE", 4, 1.0)]
    watch = [(t, dt.date(2020, 1, 1), dt.date(2022, 1, 1)) for t in ("AAA", "BBB")]
    return (spark.createDataFrame(rows, POST_DUMP), spark.createDataFrame(watch, WATCHLIST),
            spark.createDataFrame(bars, PRICE_FEED))


def _tables(spark, store):
    return {name: sorted(map(repr, spark.read.parquet(os.path.join(store, name)).collect())) for name in RESULTS}


def test_scorecard_equals_one_over_old_and_new_rows(spark, sf_small):
    raw_posts = read_table(spark, sf_small, "raw_posts").unionByName(loading.post_dump_rows(spark, sf_small))
    raw_prices = read_table(spark, sf_small, "raw_prices").unionByName(loading.price_feed_rows(spark, sf_small))
    want = scorecard.ticker_scorecard(signals.lag_analysis(signals.mention_price_days(
        posts.daily_ticker_mentions(posts.stage_posts(raw_posts)), prices.price_movements(prices.stage_prices(raw_prices)))))
    got = regular.scorecard_after_load(spark, sf_small)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_a_stop_at_any_write_is_mended_by_a_rerun(spark, monkeypatch):
    inputs = _inputs(spark)
    whole = tempfile.mkdtemp(prefix="store-")
    write, writes = DataFrameWriter.parquet, []

    def counted(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        writes.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    assert regular.load_to_marts(spark, whole, FIRST, *inputs)
    want = _tables(spark, whole)
    assert len(want["raw_posts"]) == 62 and len(want["quarantine_posts"]) == 2 and len(want["quarantine_prices"]) == 1
    for stop in range(1, len(writes)):
        store, done = tempfile.mkdtemp(prefix="store-"), []

        def stopping(self, path, *args, **kwargs):
            if len(done) == stop:
                raise Stopped
            write(self, path, *args, **kwargs)
            done.append(path)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Stopped):
            regular.load_to_marts(spark, store, FIRST, *inputs)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert regular.load_to_marts(spark, store, FIRST, *inputs)
        assert _tables(spark, store) == want, f"after {stop} writes"


def test_failing_tests_leave_the_marts_alone(spark, sf_small):
    export, watchlist, bars = _inputs(spark)
    store = tempfile.mkdtemp(prefix="store-")
    assert regular.load_to_marts(spark, store, FIRST, export, watchlist, bars)
    before = _tables(spark, store)
    assert not regular.load_to_marts(spark, store, SECOND, export, watchlist, bars, community="elsewhere")
    after = _tables(spark, store)
    assert all(after[name] == before[name] for name in RESULTS if name.startswith("marts"))
    assert len(after["raw_posts"]) == 2 * len(before["raw_posts"])
    assert regular.scorecard_after_load(spark, sf_small, community="elsewhere").collect() == []


def test_unreadable_bars_stop_no_other_ticker(spark):
    export, watchlist, bars = _inputs(spark)
    landed, store = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="store-")
    bars.where("ticker = 'AAA'").coalesce(1).write.parquet(os.path.join(landed, "AAA"))
    os.mkdir(os.path.join(landed, "BBB"))
    with open(os.path.join(landed, "BBB", "part.parquet"), "wb") as f:
        f.write(b"not a table")  # deliberately corrupted for the test
    assert regular.load_to_marts(spark, store, FIRST, export, watchlist, landed_path=landed)
    report = {r.ticker: (r.rows_read, r.rows_loaded, r.unreadable_files)
              for r in spark.read.parquet(os.path.join(store, "report_prices")).collect()}
    assert report == {"AAA": (5, 5, 0), "BBB": (0, 0, 1)}
