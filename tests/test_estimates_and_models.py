"""Queries without an exact SQL twin: checked against brute force, bounds or a direct solve."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
import pytest

from mention_signals.operators import stats
from mention_signals.plans import analytics, analytics_sql, core_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _exact(con, sql):
    return {r[0]: r for r in duck_rows(con, sql)}


def test_backtest_matches_brute_force(spark, sf_mid, duck_mid):
    bars_sql = (
        "WITH " + core_sql.STAGED_PRICES_CTE + "," + analytics_sql._DEDUP_BARS
        + "\nSELECT ticker, price_date, close FROM dedup_bars ORDER BY ticker, price_date"
    )
    spikes_sql = core_sql.POSTS_CHAIN + """
        SELECT ticker, post_date FROM daily_ticker_mentions
        WHERE ticker IS NOT NULL AND post_date IS NOT NULL AND mention_count >= 10"""
    bars: dict[str, list] = {}
    for ticker, day, close in duck_rows(duck_mid, bars_sql):
        bars.setdefault(ticker, []).append((day, close))
    spikes = {(t, d) for t, d in duck_rows(duck_mid, spikes_sql)}
    expected = []
    for ticker, series in bars.items():
        index = {day: i for i, (day, _) in enumerate(series)}
        signal_days = sorted(d for t, d in spikes if t == ticker and d in index)
        if not signal_days:
            continue
        last_exit, rets = None, []
        for day in signal_days:
            i = index[day]
            if i + 3 >= len(series) or (last_exit is not None and day <= last_exit):
                continue
            rets.append((series[i + 3][1] - series[i][1]) / series[i][1] * 100.0)
            last_exit = series[i + 3][0]
        growth = math.prod(1 + r / 100.0 for r in rets)
        expected.append((ticker, len(signal_days), len(rets), sum(r > 0 for r in rets),
                         sum(rets) / len(rets) if rets else None, (growth - 1) * 100.0))
    got = spark_rows(analytics.spike_strategy_backtest(spark, sf_mid))
    assert expected, "the data should hold spike signals"
    assert_same_rows(got, expected)


def _mentions_per_ticker_sql(select: str) -> str:
    return core_sql.POSTS_CHAIN + "\n" + select


def test_distinct_authors_within_bounds(spark, sf_mid, duck_mid):
    exact = _exact(duck_mid, _mentions_per_ticker_sql(
        "SELECT ticker, count(DISTINCT clean_author), count(*) FROM mention_events "
        "WHERE ticker IS NOT NULL AND clean_author IS NOT NULL GROUP BY ticker"))
    got = spark_rows(analytics.approx_distinct_authors(spark, sf_mid))
    assert {r[0] for r in got} == set(exact)
    for ticker, approx, mentions in got:
        true = exact[ticker][1]
        assert mentions == exact[ticker][2]
        assert abs(approx - true) <= (2 if true < 40 else 0.05 * true)


def test_heavy_hitters_meet_guarantees(spark, sf_mid, duck_mid):
    exact = _exact(duck_mid, _mentions_per_ticker_sql(
        "SELECT ticker, count(*) FROM mention_events WHERE ticker IS NOT NULL GROUP BY ticker"))
    n = sum(r[1] for r in exact.values())
    got = {r[0]: r for r in spark_rows(analytics.approx_heavy_hitter_tickers(spark, sf_mid))}
    for ticker, (_, count) in exact.items():
        if count >= 0.01 * n:
            assert ticker in got
        if count < 0.009 * n:
            assert ticker not in got
    for ticker, (_, est, total) in got.items():
        assert total == n and abs(est - exact[ticker][1]) <= 0.001 * n


def _rank_ok(values, v, q, tol_share=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= tol_share * n + 1 for r in ranks)


def test_return_quantiles_within_rank_bounds(spark, sf_mid, duck_mid):
    sql = ("WITH " + core_sql.STAGED_PRICES_CTE + "," + analytics_sql._DEDUP_BARS
           + "\nSELECT ticker, return_pct FROM close_to_close WHERE return_pct IS NOT NULL")
    per: dict[str, list] = {}
    for t, r in duck_rows(duck_mid, sql):
        per.setdefault(t, []).append(r)
    got = spark_rows(analytics.approx_return_quantiles(spark, sf_mid))
    assert {r[0] for r in got} == set(per)
    for ticker, n, p10, p50, p90 in got:
        assert n == len(per[ticker])
        for q, v in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert _rank_ok(per[ticker], v, q)


def test_mention_p90_within_rank_bounds(spark, sf_mid, duck_mid):
    sql = core_sql.POSTS_CHAIN + """
        SELECT ticker, mention_count FROM daily_ticker_mentions
        WHERE ticker IS NOT NULL AND post_date IS NOT NULL"""
    per: dict[str, list] = {}
    for t, c in duck_rows(duck_mid, sql):
        per.setdefault(t, []).append(c)
    for ticker, days, p90 in spark_rows(analytics.approx_mention_p90(spark, sf_mid)):
        assert days == len(per[ticker]) and _rank_ok(per[ticker], p90, 0.9)


def _features_sql():
    return (core_sql.FULL_CHAIN + "," + core_sql.ANOMALY_DETECTION_CTE + """
        SELECT ln(1 + mention_count), mention_count / avg_mentions_7d, volume / avg_volume_7d,
               daily_return_pct / 100, CASE WHEN abs(return_3d_pct) >= 5 THEN 1.0 ELSE 0.0 END
        FROM anomaly_detection
        WHERE return_3d_pct IS NOT NULL AND daily_return_pct IS NOT NULL AND avg_mentions_7d > 0
          AND volume IS NOT NULL AND avg_volume_7d > 0""")


def _newton_logit(x, y, reg=0.01, iters=100):
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(d + 1)
    pen = np.full(d + 1, reg)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / n + pen * w
        hess = (a.T * (p * (1 - p))) @ a / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def test_logit_weights_solve_the_objective(spark, sf_mid, duck_mid):
    data = np.array(duck_rows(duck_mid, _features_sql()), dtype=float)
    expected = _newton_logit(data[:, :4], data[:, 4])
    got = {r[0]: r for r in spark_rows(analytics.move_logit_model(spark, sf_mid))}
    terms = ["intercept", "log_mentions", "mention_ratio", "volume_ratio", "daily_return"]
    assert list(sorted(got)) == sorted(terms)
    for i, term in enumerate(terms):
        _, weight, n, positives = got[term]
        assert n == len(data) and positives == int(data[:, 4].sum())
        assert weight == pytest.approx(expected[i], rel=1e-4, abs=1e-4)


def test_a_fit_that_does_not_settle_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(stats, "MAX_STEPS", 1)
    rows = [tuple(float((i * k) % 7) for k in (1, 2, 3, 5)[:len(stats.MODEL_TERMS) - 1]) + (i % 2,) for i in range(20)]
    features = spark.createDataFrame(rows, [*stats.MODEL_TERMS[1:], "outcome"])
    with pytest.raises(RuntimeError, match="did not settle"):
        stats.fit_move_model(spark, features)


def test_move_scores_use_the_fitted_weights(spark, sf_mid):
    weights = {r[0]: r[1] for r in spark_rows(analytics.move_logit_model(spark, sf_mid))}
    from mention_signals.operators import stats
    from mention_signals.plans.core import anomaly_days

    feats = stats.move_features(anomaly_days(spark, sf_mid)).collect()
    terms = ["log_mentions", "mention_ratio", "volume_ratio", "daily_return"]
    expected = [
        (f.ticker, f.post_date,
         1 / (1 + math.exp(-(weights["intercept"] + sum(weights[t] * f[t] for t in terms)))),
         f.outcome)
        for f in feats
    ]
    got = spark_rows(analytics.move_probability_scores(spark, sf_mid))
    assert_same_rows(got, expected)


def test_profile_clusters_cover_every_ticker(spark, sf_mid):
    out = analytics.ticker_profile_clusters(spark, sf_mid).collect()
    from mention_signals.plans.core import scorecard_by_ticker

    tickers = {r.ticker for r in scorecard_by_ticker(spark, sf_mid).collect() if r.ticker is not None}
    assert sorted(r.ticker for r in out) == sorted(tickers)
    assert {r.profile for r in out} <= {"high_hype", "moderate_hype", "low_hype"}
    hype = {}
    for r in out:
        hype.setdefault(r.profile, []).append(r.log_mentions)
    if "high_hype" in hype and "low_hype" in hype:
        assert np.mean(hype["high_hype"]) > np.mean(hype["low_hype"])


def test_sentiment_agreement_matches_brute_force(spark, sf_mid):
    import json

    from mention_signals.operators.text_signals import title_sentiment
    from mention_signals.plans.core import lag_days, staged_posts

    staged = staged_posts(spark, sf_mid)
    score = {r.post_id: r.sentiment_score for r in title_sentiment(staged).collect()}
    per_day: dict = {}
    for r in staged.select("post_id", "post_date", "has_ticker", "tickers_mentioned").collect():
        if not r.has_ticker or r.tickers_mentioned is None:
            continue
        try:
            tickers = json.loads(r.tickers_mentioned)
        except ValueError:
            continue
        if not isinstance(tickers, list):
            continue
        for t in {x for x in tickers if x is not None}:
            per_day.setdefault((str(t), r.post_date), []).append(score[r.post_id])
    stats: dict = {}
    for r in lag_days(spark, sf_mid).select("ticker", "post_date", "divergence_signal").collect():
        vals = per_day.get((r.ticker, r.post_date))
        text = sum(vals) / len(vals) if vals else None
        stats.setdefault(r.divergence_signal, []).append(text)
    expected = []
    for signal, texts in stats.items():
        have = [t for t in texts if t is not None]
        if signal == "BULLISH_DIVERGENCE":
            agree = [1.0 if t > 0 else 0.0 for t in have]
        elif signal == "BEARISH_DIVERGENCE":
            agree = [1.0 if t < 0 else 0.0 for t in have]
        else:
            agree = []
        expected.append((
            signal, len(texts), len(have), sum(have) / len(have) if have else None,
            sum(t > 0 for t in have), sum(t < 0 for t in have),
            100.0 * sum(agree) / len(agree) if agree else None,
        ))
    got = spark_rows(analytics.sentiment_divergence_agreement(spark, sf_mid))
    assert_same_rows(got, expected)


def test_title_sentiment_on_made_up_titles(spark):
    from mention_signals.operators.text_signals import title_sentiment

    # made-up titles for the test
    rows = [("a", "Buy calls, $AAA to the moon 🚀🚀"), ("b", "Sell everything, crash incoming 📉"),
            ("c", "Weekly discussion thread"), ("d", None), ("e", "MOON moon puts")]
    df = spark.createDataFrame(rows, "post_id string, title string").withColumn(
        "post_date", F.lit(None).cast("date"))
    got = {r.post_id: (r.bullish_terms, r.bearish_terms, r.sentiment)
           for r in title_sentiment(df).collect()}
    assert got == {"a": (5, 0, "bullish"), "b": (0, 3, "bearish"), "c": (0, 0, "neutral"),
                   "d": (0, 0, "neutral"), "e": (2, 1, "bullish")}


def test_spike_event_study_matches_brute_force(spark, sf_mid, duck_mid):
    bars_sql = (
        "WITH " + core_sql.STAGED_PRICES_CTE + "," + analytics_sql._DEDUP_BARS
        + "\nSELECT ticker, price_date, close FROM dedup_bars ORDER BY ticker, price_date"
    )
    spikes_sql = core_sql.POSTS_CHAIN + """
        SELECT ticker, post_date FROM daily_ticker_mentions
        WHERE ticker IS NOT NULL AND post_date IS NOT NULL AND mention_count >= 10"""
    series: dict = {}
    for ticker, day, close in duck_rows(duck_mid, bars_sql):
        series.setdefault(ticker, []).append((day, close))
    spikes = set(duck_rows(duck_mid, spikes_sql))
    paths: dict = {k: [] for k in range(-5, 11)}
    for ticker, rows in series.items():
        for i, (day, close) in enumerate(rows):
            if (ticker, day) not in spikes:
                continue
            for k in paths:
                if 0 <= i + k < len(rows):
                    paths[k].append((rows[i + k][1] - close) / close * 100.0)
    got = {r.offset: r for r in analytics.spike_event_study(spark, sf_mid).collect()}
    assert sorted(got) == [k for k in paths if paths[k]]
    for k, values in paths.items():
        if not values:
            continue
        r = got[k]
        assert r.events == len(values)
        assert r.mean_return_pct == pytest.approx(sum(values) / len(values), rel=1e-9, abs=1e-9)
        assert r.rising_share == pytest.approx(sum(v > 0 for v in values) / len(values))
        assert _rank_ok(values, r.approx_median_return_pct, 0.5)
