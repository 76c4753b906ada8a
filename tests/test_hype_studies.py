"""Hype studies and post history on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from mention_signals.operators import history, hype
from mention_signals.schemas import RAW_POSTS

UTC = dt.timezone.utc
BARS = "ticker string, price_date date, close double"
DAILY = "ticker string, post_date date, mention_count long"


# All posts and bars below are made up for the tests.
def _post(pid, title, tickers="[]", score=1, load=1, comments=0, day=4):
    created = day and dt.datetime(2021, 1, day, 12, tzinfo=UTC)
    return (pid, "stocks", title, "", "u1", score, comments, created, tickers, "{}",
            load and dt.datetime(2021, 2, load, tzinfo=UTC))


def _posts(spark, rows):
    return hype.titled_posts(spark.createDataFrame(rows, RAW_POSTS))


def test_history_merges_equal_loads_and_keeps_returning_states(spark):
    raw = spark.createDataFrame([
        _post("a", "t", score=1, load=1), _post("a", "t", score=1, load=1), _post("a", "t", score=1, load=2),
        _post("a", "t", score=5, load=3), _post("a", "t", score=3, load=3), _post("a", None, score=9, load=4),
        _post("a", "t", score=1, load=5), _post("b", "T", score=None, load=1), _post("b", "t", score=2, load=2),
        _post("c", "t", load=None), _post(None, "t"),
    ], RAW_POSTS)
    rows = sorted((r.post_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.score,
                   r.score_change) for r in history.post_version_history(raw).collect())
    assert rows == [
        ("a", 1, 1, 3, False, 1, None), ("a", 2, 3, 5, False, 5, 4), ("a", 3, 5, None, True, 1, -4),
        ("b", 1, 1, 2, False, None, None), ("b", 2, 2, None, True, 2, None),
    ]


def test_plain_names_need_a_whole_run_without_a_dollar_sign(spark):
    titles = ["ZORB up", "ZORB, ZORB!", "zorb up", "$ZORB up", "ZORBX up", "éZORB", "(ZORB)", "US$ZORB"]
    posts = _posts(spark, [_post(f"p{i}", t) for i, t in enumerate(titles)]
                   + [_post(f"q{i}", "ZORB and $ZORB", '["ZORB","ZORB"]') for i in range(7)]
                   + [_post("no day", "ZORB", day=None), _post("other", "ABC", '["ABC"]')])
    watch = spark.createDataFrame([("ZORB",), ("ZORB",), ("NONE",)], "ticker string")
    (row,) = hype.bare_symbol_mentions(posts, watch).collect()
    assert tuple(row) == ("ZORB", dt.date(2021, 1, 4), 7, 3, 10, True)


def test_words_are_weighed_by_the_moves_that_follow(spark):
    bars = spark.createDataFrame(
        [(t, dt.date(2021, 1, 4 + i), c) for t, closes in
         {"UP": (100, 1, 1, 105), "DN": (100, 1, 1, 95), "FLAT": (100, 1, 1, 104), "NEW": (100, 1, 1)}.items()
         for i, c in enumerate(map(float, closes))], BARS)
    posts = _posts(spark, [
        _post("1", "Moon MOON $moon up2x", '["UP","UP"]'), _post("2", "moon", '["UP","DN",null]'),
        _post("3", "", '["DN"]'), _post("4", "moon", '["FLAT","NEW"]'), _post("5", "$cash", '["DN"]')])
    got = {r.word: (r.up, r.down, r.weight) for r in hype.return_word_weights(posts, bars, min_events=1).collect()}
    weight = lambda up, down: pytest.approx(math.log((up + 1) / 4) - math.log((down + 1) / 5))
    assert got == {"moon": (2, 1, weight(2, 1)), "up": (1, 0, weight(1, 0)), "x": (1, 0, weight(1, 0))}


def test_tiers_compare_spike_days_with_ordinary_days(spark):
    load = dt.datetime(2021, 2, 1)
    rows = [("LOW", dt.date(2021, 1, 4 + i), load, c, 1) for i, c in enumerate((100.0, 100.0, 100.0, 110.0, 100.0))]
    rows += [("LOW", dt.date(2021, 1, 4), None, 1.0, 10**9), ("BIG", dt.date(2021, 1, 4), load, 5.0, 10**6),
             ("NOVOL", dt.date(2021, 1, 4), load, 5.0, None)]
    prices = spark.createDataFrame(
        rows, "ticker string, price_date date, ingested_at timestamp, close double, volume long")
    daily = spark.createDataFrame(
        [("LOW", dt.date(2021, 1, 4), 10), ("LOW", dt.date(2021, 1, 5), 9), ("LOW", dt.date(2021, 1, 9), 50)], DAILY)
    got = sorted(tuple(r) for r in hype.spike_effect_by_liquidity(prices, daily).collect())
    assert got == [(1, 1, 1, 1, 100.0, 0.0, None, 10.0, 0.0), (3, 1, 0, 0, None, None, None, None, None)]


def test_portfolio_holds_the_sharpest_rise_of_the_week_before(spark):
    monday = dt.date(2021, 1, 4)
    day = lambda week, n=0: monday + dt.timedelta(7 * week + n)
    bars = spark.createDataFrame(
        [(t, day(w, n), c) for w in (0, 1) for t, last in {"A": 110.0, "B": 90.0, "C": 130.0}.items()
         for n, c in ((0, 100.0), (4, last))] + [("A", day(2), 1.0)], BARS)
    daily = spark.createDataFrame(
        [("A", day(0, 6), 10), ("B", day(0), 30), ("B", day(-3), 30), ("B", day(-4), 99), ("C", day(0), 9),
         ("NOBARS", day(0), 50), (None, day(0), 50), ("A", None, 50)], DAILY)
    first, second = hype.weekly_hype_portfolio(bars, daily).orderBy("week_start").collect()
    assert tuple(first)[:4] == (monday, [], 0.0, 0.0) and first.net_index == 100.0
    assert second.tickers == ["A", "B"] and second.market_pct == pytest.approx(10.0)
    assert second.net_pct == pytest.approx(-0.2) and second.net_index == pytest.approx(99.8)
    (_, one) = hype.weekly_hype_portfolio(bars, daily, held=1).orderBy("week_start").collect()
    assert one.tickers == ["A"] and one.gross_pct == pytest.approx(10.0)
