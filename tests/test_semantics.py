"""Hand-computed cases on small rows built here, including deliberately odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mention_signals.functions import epoch_text_to_timestamp, extract_cashtags, number_text_to_long
from mention_signals.operators import anomalies, posts, prices, scorecard, signals
from mention_signals.schemas import RAW_POSTS, RAW_PRICES

UTC = dt.timezone.utc
LOAD = dt.datetime(2021, 2, 1, tzinfo=UTC)


# All posts and bars below are made up for the tests.
def _post(pid, day, title="$AAA to the moon", tickers='["AAA"]', score=1, author="u1",
          load=LOAD, comments=0):
    created = None if day is None else dt.datetime(2021, 1, day, 12, tzinfo=UTC)
    return (pid, "wallstreetbets", title, "", author, score, comments, created, tickers,
            "{}", load)


def _bar(day, open_, close, volume=1000, ticker="AAA", load=LOAD):
    d = dt.date(2021, 1, day)
    return (ticker, d, float(open_), max(open_, close) + 1.0, min(open_, close) - 1.0,
            float(close), float(close), volume, load)


BARS = [
    (4, 100, 100, 1000), (5, 100, 106, 1000), (6, 100, 100, 1000), (7, 125, 100, 5000),
    (8, 100, 102, 1000), (11, 100, 100, 1000), (12, 100, 110, 1000), (13, 100, 100, 1000),
    (14, 100, 80, 1000), (15, 100, 100, 1000), (19, 100, 101, 1000), (20, 100, 106, 1000),
]
MENTIONS = {4: 1, 5: 1, 6: 1, 7: 10, 9: 13, 13: 10}


@pytest.fixture(scope="module")
def squeeze(spark):
    """One ticker in January 2021: twelve bars and six mention days (day 9 a Saturday)."""
    raw_posts = spark.createDataFrame(
        [_post(f"p{day}-{i}", day) for day, n in MENTIONS.items() for i in range(n)], RAW_POSTS
    )
    raw_prices = spark.createDataFrame([_bar(d, o, c, v) for d, o, c, v in BARS], RAW_PRICES)
    days = signals.mention_price_days(
        posts.daily_ticker_mentions(posts.stage_posts(raw_posts)),
        prices.price_movements(prices.stage_prices(raw_prices)),
    )
    lag = signals.lag_analysis(days)
    return lag, anomalies.anomaly_detection(days), scorecard.ticker_scorecard(lag)


def test_lag_analysis_by_hand(squeeze):
    lag, _, _ = squeeze
    got = {
        r.post_date.day: (r.mention_count, r.daily_return_pct, r.return_1d_pct, r.return_3d_pct,
                          r.return_5d_pct, r.return_10d_pct, r.strongest_return_horizon,
                          r.divergence_signal, r.spike_prediction_result)
        for r in lag.collect()
    }
    assert got == {
        4: (1, 0.0, 6.0, 0.0, 0.0, 1.0, "1 day", "NORMAL", "NO_SPIKE"),
        5: (1, 6.0, -5.6604, -3.7736, 3.7736, 0.0, "1 day", "BEARISH_DIVERGENCE", "NO_SPIKE"),
        6: (1, 0.0, 0.0, 0.0, 0.0, None, "10 days", "NORMAL", "NO_SPIKE"),
        7: (10, -20.0, 2.0, 10.0, -20.0, None, "10 days", "BULLISH_DIVERGENCE", "PREDICTIVE"),
        9: (13, None, None, None, None, None, "10 days", "NORMAL", "NO_SPIKE"),
        13: (10, 0.0, -20.0, 1.0, None, None, "10 days", "NORMAL", "NOT_PREDICTIVE"),
    }


def test_anomalies_by_hand(squeeze):
    _, anomaly, _ = squeeze
    got = {
        r.post_date.day: (r.mention_anomaly_score, r.volume_anomaly_score, r.anomaly_level,
                          r.anomaly_was_predictive)
        for r in anomaly.collect()
    }
    assert got == {
        4: (1.0, 1.0, "NORMAL", False),
        5: (1.0, 1.0, "NORMAL", False),
        6: (1.0, 1.0, "NORMAL", False),
        7: (3.08, 2.5, "HIGH_ANOMALY", True),
        9: (2.5, None, "MEDIUM_ANOMALY", False),
        13: (1.67, 0.56, "NORMAL", False),
    }


def test_scorecard_by_hand(squeeze):
    _, _, card = squeeze
    (r,) = card.collect()
    assert (r.total_mentions, r.avg_daily_mentions, r.peak_daily_mentions, r.total_spikes) == (
        36, 6.0, 13, 3)
    assert (r.predictive_spikes, r.non_predictive_spikes, r.spike_accuracy_pct) == (1, 1, 33.33)
    assert r.avg_daily_return_pct == pytest.approx(-2.8)
    assert (r.best_day_return_pct, r.worst_day_return_pct) == (6.0, -20.0)
    assert (r.total_big_moves, r.total_huge_moves) == (2, 1)
    assert r.avg_return_3d_after_mention == pytest.approx(1.44528)
    assert (r.bullish_divergences, r.bearish_divergences) == (1, 1)


def test_cashtag_extraction_edges(spark):
    texts = ["$GME $GME $AMC", "$amc and GME at $100", "", None, "$GOOGLE", "$BRK.B", "$Tsla",
             "US$A"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(extract_cashtags(F.col("t")).alias("x")).collect()]
    assert got == [["AMC", "GME"], [], [], [], ["GOOGL"], ["BRK"], ["T"], ["A"]]


def test_epoch_and_number_text(spark):
    df = spark.createDataFrame(
        [("1611748800.9", ""), ("", "12.0"), ("abc", "12.7"), ("1e18", "NA"), (None, None),
         ("1.610054e+09", "-3.9")],
        "e string, n string",
    )
    rows = df.select(epoch_text_to_timestamp(F.col("e")).alias("ts"),
                     number_text_to_long(F.col("n")).alias("n")).collect()
    assert [r.ts.astimezone(UTC) if r.ts else None for r in rows] == [
        dt.datetime(2021, 1, 27, 12, 0, tzinfo=UTC), None, None, None, None,
        dt.datetime(2021, 1, 7, 21, 13, 20, tzinfo=UTC),
    ]
    assert [r.n for r in rows] == [0, 12, 12, 0, 0, -3]


def test_staging_rules_on_odd_posts(spark):
    later = LOAD + dt.timedelta(days=7)
    raw = spark.createDataFrame(
        [
            _post("a", 4, author="[deleted]"),
            _post("a", 4, author="[deleted]", load=later, score=5),
            _post("b", 4, author="AutoModerator"),
            _post("b", 4, title=None, load=later),
            _post("c", 4, author="automoderator", tickers="[]"),
            _post("d", 4, tickers=None, score=None),
            _post("e", 4, tickers='["A"', score=999),
            _post("f", 4, tickers='["A",null,"A"]', score=1000),
            _post(None, 4),
        ],
        RAW_POSTS,
    )
    staged = {r.post_id: r for r in posts.stage_posts(raw).collect()}
    assert sorted(staged) == ["a", "b", "c", "d", "e", "f"]
    assert staged["a"].score == 5 and staged["a"].clean_author is None
    assert staged["b"].title is not None and staged["b"].clean_author is None
    assert staged["c"].clean_author == "automoderator" and staged["c"].has_ticker is False
    assert staged["d"].has_ticker is True and staged["d"].is_high_engagement is False
    assert staged["e"].has_ticker is True and staged["e"].is_high_engagement is False
    assert staged["f"].is_high_engagement is True
    mentions = posts.mention_events(posts.stage_posts(raw)).collect()
    by_post: dict = {}
    for m in mentions:
        by_post.setdefault(m.post_id, []).append(m.ticker)
    assert sorted(by_post["f"], key=str) == ["A", "A", None]
    assert "c" not in by_post and "d" not in by_post and "e" not in by_post


def test_price_staging_and_repeated_bars(spark):
    raw = spark.createDataFrame(
        [
            _bar(4, 100, 100), _bar(5, 0, 100), _bar(6, 100, 0), _bar(7, 100, -1),
            ("AAA", dt.date(2021, 1, 8), 100.0, 101.0, 99.0, None, None, 1000, LOAD),
            ("AAA", dt.date(2021, 1, 11), 100.0, 101.0, 99.0, float("nan"), None, 1000, LOAD),
            _bar(12, 100, 105), _bar(13, 100, 110), _bar(13, 100, 110, load=LOAD + dt.timedelta(1)),
        ],
        RAW_PRICES,
    )
    staged = prices.stage_prices(raw)
    days = sorted(r.price_date.day for r in staged.collect())
    assert days == [4, 5, 12, 13, 13]
    moves = {(r.price_date.day, r.daily_return_pct, r.is_big_move, r.is_huge_move)
             for r in prices.price_movements(staged).collect()}
    assert (5, None, False, False) in moves
    assert (12, 5.0, True, False) in moves and (13, 10.0, True, True) in moves
    mentions = spark.createDataFrame(
        [("AAA", dt.date(2021, 1, 13), 3)], "ticker string, post_date date, mention_count long"
    ).select("*", F.lit(None).cast("date").alias("post_month"),
             F.lit(None).cast("long").alias("post_year"), F.lit(0).cast("long").alias("total_score"),
             F.lit(None).cast("double").alias("avg_score"),
             F.lit(0).cast("long").alias("total_comments"),
             F.lit(0).cast("long").alias("high_engagement_posts"),
             F.lit(0.125).alias("mentions_per_hour"))
    joined = signals.mention_price_days(mentions, prices.price_movements(staged))
    assert joined.count() == 2


def test_divergence_and_horizon_edges(spark):
    df = spark.createDataFrame(
        [(10, -2.0), (4, 5.0), (5, 6.0), (10, None), (10, -2.5), (4, 5.5)],
        "mention_count long, daily_return_pct double",
    )
    got = [r.s for r in df.select(signals.divergence_signal(F.col("mention_count"),
                                                            F.col("daily_return_pct")).alias("s"))
           .collect()]
    assert got == ["NORMAL", "NORMAL", "NORMAL", "NORMAL", "BULLISH_DIVERGENCE",
                   "BEARISH_DIVERGENCE"]
    h = spark.createDataFrame(
        [(4.0, -4.0, 1.0, 2.0), (9.0, 1.0, 1.0, None), (1.0, 2.0, -3.0, 3.0)],
        "return_1d_pct double, return_3d_pct double, return_5d_pct double, return_10d_pct double",
    )
    got = [r.h for r in h.select(signals.strongest_horizon().alias("h")).collect()]
    assert got == ["1 day", "10 days", "5 days"]


def test_engagement_mean_is_unweighted_and_accuracy_edges(spark):
    raw = spark.createDataFrame(
        [_post("x1", 4, score=100)] + [_post(f"y{i}", 5, score=0) for i in range(3)]
        + [_post(f"z{i}", 6, title="$BBB", tickers='["BBB"]') for i in range(10)],
        RAW_POSTS,
    )
    lag = signals.lag_analysis(signals.mention_price_days(
        posts.daily_ticker_mentions(posts.stage_posts(raw)),
        prices.price_movements(prices.stage_prices(
            spark.createDataFrame([], RAW_PRICES)))))
    card = {r.ticker: r for r in scorecard.ticker_scorecard(lag).collect()}
    assert card["AAA"].avg_post_score == 50.0
    assert card["AAA"].spike_accuracy_pct is None
    assert card["BBB"].total_spikes == 1 and card["BBB"].spike_accuracy_pct == 0.0
