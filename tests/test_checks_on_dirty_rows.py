"""Data tests and quarantines on deliberately dirty rows, so each is seen to fail."""

from __future__ import annotations

import datetime as dt

from mention_signals.operators import posts, prices, quality
from mention_signals.schemas import RAW_POSTS, RAW_PRICES

UTC = dt.timezone.utc
LOAD = dt.datetime(2021, 2, 1, tzinfo=UTC)
LATER = dt.datetime(2021, 2, 8, tzinfo=UTC)
DAY = dt.datetime(2021, 1, 4, 12, tzinfo=UTC)


def _post(pid, community="wallstreetbets", title="$AAA up", tickers='["AAA"]', load=LOAD,
          created=DAY):
    return (pid, community, title, "", "u1", 5, 1, created, tickers, "{}", load)


def _bar(ticker, day, open_=10.0, close=11.0, high=12.0, low=9.0, load=LOAD):
    return (ticker, dt.date(2021, 1, day), open_, high, low, close, close, 100, load)


def test_post_checks_flag_dirty_rows(spark):
    # made-up posts with a missing community, an unaccepted one and repeated loads
    raw = spark.createDataFrame(
        [
            _post("a", community=None),
            _post("b", community="WallStreetBets"),
            _post("c"), _post("c"), _post("c", load=LATER),
            _post(None), _post("d", title=None, tickers=None, created=None),
            _post("e", tickers='["A"'),
        ],
        RAW_POSTS,
    )
    staged = posts.stage_posts(raw)
    bars = prices.stage_prices(spark.createDataFrame([_bar("AAA", 4)], RAW_PRICES))
    nulls = {(r.model, r.column_name, r.post_id) for r in quality.null_rows(staged, bars).collect()}
    assert nulls == {("stage_posts", "community", "a")}
    results = {(m, c, t): f for m, c, t, f in quality.staging_test_results(staged, bars)}
    assert results[("stage_posts", "community", "not_null")] == 1
    assert results[("stage_posts", "community", "accepted_values")] == 1
    assert results[("stage_posts", "post_id", "unique")] == 0
    assert [(r.post_id, r.community) for r in quality.unaccepted_communities(staged).collect()] == [
        ("b", "WallStreetBets")]
    repeats = {r.post_id: (r.occurrences, r.distinct_loads, r.exact_repeats)
               for r in quality.repeated_post_ids(raw).collect()}
    assert repeats == {"c": (3, 2, 1)}
    reasons = {(r.post_id, tuple(r.reasons)) for r in quality.quarantined_posts(raw).collect()}
    assert reasons == {(None, ("null_post_id",)),
                       ("d", ("bad_tickers", "null_created_utc", "null_title")),
                       ("e", ("bad_tickers",))}


def test_price_checks_flag_dirty_rows(spark):
    # made-up bars: a repeated bar, unusable closes and opens, swapped high and low
    raw = spark.createDataFrame(
        [
            _bar("AAA", 4), _bar("AAA", 4, close=11.5, load=LATER),
            _bar("AAA", 5, close=0.0), _bar("AAA", 6, close=float("nan")),
            _bar("AAA", 7, open_=0.0), _bar("aaa", 8), _bar("AAA", 11, high=8.0, low=9.0),
            (None, dt.date(2021, 1, 12), 1.0, 1.0, 1.0, 1.0, 1.0, 1, LOAD),
        ],
        RAW_PRICES,
    )
    staged = prices.stage_prices(raw)
    repeated = [(r.price_date.day, r.occurrences, r.distinct_closes, r.distinct_loads)
                for r in quality.repeated_price_bars(staged).collect()]
    assert repeated == [(4, 2, 2, 2)]
    reasons = sorted((r.ticker or "", r.price_date.day, tuple(r.reasons))
                     for r in quality.quarantined_prices(raw).collect())
    assert reasons == [
        ("", 12, ("null_ticker",)),
        ("AAA", 5, ("bad_close",)),
        ("AAA", 6, ("bad_close",)),
        ("AAA", 7, ("bad_open",)),
        ("AAA", 11, ("high_below_low",)),
        ("aaa", 8, ("lowercase_ticker",)),
    ]
