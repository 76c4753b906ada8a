"""The mart build's stop-on-failure rule, loads that append, and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mention_signals.operators import ingest
from mention_signals.plans import analytics, checks, core, loading, pipeline
from mention_signals.schemas import RAW_POSTS
from mention_signals.sources import read_table
from tests.compare import assert_same_rows, spark_rows


def test_marts_written_when_tests_pass(spark, sf_small):
    out = tempfile.mkdtemp(prefix="marts-")
    results = pipeline.build_marts_job(spark, sf_small, out)
    assert results.count() == 8 and {r.status for r in results.collect()} == {"pass"}
    lag = spark.read.parquet(os.path.join(out, "lag_analysis"))
    assert_same_rows(spark_rows(lag), spark_rows(core.lag_days(spark, sf_small)))
    card = spark.read.parquet(os.path.join(out, "ticker_scorecard"))
    assert_same_rows(spark_rows(card), spark_rows(core.scorecard_by_ticker(spark, sf_small)))
    rows_before = lag.count()
    again = pipeline.build_marts_job(spark, sf_small, out)
    assert again.count() == 8
    assert spark.read.parquet(os.path.join(out, "lag_analysis")).count() == rows_before


def test_no_mart_when_a_test_fails(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_posts")
    # a made-up community outside the accepted list, to make the data test fail
    odd = spark.createDataFrame(
        [("zz1", "WallStreetBets", "$ZORB up", "", "u", 1, 0,
          dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc), '["ZORB"]', "{}",
          dt.datetime(2021, 1, 5, tzinfo=dt.timezone.utc))],
        RAW_POSTS,
    )
    out = tempfile.mkdtemp(prefix="marts-")
    results = pipeline.build_marts(spark, raw.unionByName(odd),
                                   read_table(spark, sf_small, "raw_prices"), out)
    failed = [r for r in results.collect() if r.status == "fail"]
    assert [(r.column_name, r.test, r.failures) for r in failed] == [
        ("community", "accepted_values", 1)]
    assert not os.path.exists(os.path.join(out, "lag_analysis"))


def test_post_export_load_appends(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw_posts")
    dump = read_table(spark, sf_small, "post_dump")
    first = loading.load_post_export(dump, target, "2024-01-01 00:00:00")
    loading.load_post_export(dump, target, "2024-01-01 00:00:00")
    assert first["rows_read"] == dump.count() == first["rows_loaded"]
    assert spark.read.parquet(target).count() == 2 * dump.count()


def test_post_export_csv_keeps_quoted_newlines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,title,author,created_utc,score,num_comments,full_link,extra\n")
        # made-up export rows: a title with a comma, doubled quotes and a newline
        fh.write('x1,"Buy $AAA, ""now""\nor never",u1,1611748800.9,12.7,3,http://l/x1,z\n')
        fh.write("x2,,u2,abc,NA,,http://l/x2,z\n")
    from mention_signals.sources import read_post_export_csv

    rows = ingest.conform_post_export(read_post_export_csv(spark, path), "2024-01-01 00:00:00")
    got = {r.post_id: r for r in rows.collect()}
    assert got["x1"].title == 'Buy $AAA, "now"\nor never'
    assert got["x1"].score == 12 and got["x1"].tickers_mentioned == '["AAA"]'
    assert got["x2"].title == "" and got["x2"].score == 0 and got["x2"].created_utc is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_on_the_jvm_and_prune_columns(spark, sf_mid):
    for job in (core.staged_posts, core.lag_days, core.scorecard_by_ticker, core.anomaly_days):
        plan = _plan(job(spark, sf_mid))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    mentions = _plan(core.daily_mentions(spark, sf_mid))
    assert "raw_json" not in mentions.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("job", [
    checks.not_null_failures, checks.unaccepted_communities, checks.load_metrics, analytics.author_activity,
    analytics.ticker_first_seen, analytics.approx_distinct_authors])
def test_long_texts_stay_out_of_jobs_that_do_not_use_them(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "body" not in plan
    assert not any("title" in line for line in plan.split("\n") if "Exchange" in line or "Sort [" in line or "Window" in line)


def test_filters_reach_the_scan(spark, sf_mid):
    plan = _plan(core.staged_prices(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(price_date), IsNotNull(close)" in plan


def test_windows_are_partitioned(spark, sf_mid):
    for job in (core.staged_posts, core.price_moves, core.anomaly_days):
        plan = _plan(job(spark, sf_mid))
        assert "SinglePartition" not in plan


def test_landed_bars_read_from_ticker_folders(spark, sf_small):
    from mention_signals.sources import read_landed_bars

    feed = read_table(spark, sf_small, "price_feed")
    root = tempfile.mkdtemp(prefix="landed-")
    for ticker in [r.ticker for r in feed.select("ticker").distinct().limit(3).collect()]:
        feed.filter(F.col("ticker") == ticker).write.parquet(os.path.join(root, ticker))
    back = read_landed_bars(spark, root)
    assert back.columns == feed.columns
    assert back.select("ticker").distinct().count() == 3
