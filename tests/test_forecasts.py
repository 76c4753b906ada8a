"""Refitted models, accuracy ranges and forecast tests against direct solutions on small rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from mention_signals.operators import forecasts

DAY = dt.date(2021, 1, 1)


@pytest.fixture(scope="module")
def moves():
    random = np.random.default_rng(6)
    n = 700
    x = np.column_stack([random.gamma(2, 1, n), random.gamma(1, 1, n), random.gamma(1, 2, n), random.normal(0, 0.03, n)]).round(2)
    rows = pd.DataFrame(x, columns=forecasts.FEATURES)
    rows["post_date"] = [DAY + dt.timedelta(int(d)) for d in random.integers(0, 500, n)]
    rows["outcome"] = random.random(n) < 1 / (1 + np.exp(1 - 0.6 * x[:, 1]))
    return pd.concat([rows, rows.head(60)])  # equal rows tie


def direct_fit(x, y, reg=0.01):
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), reg * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 0.5 * np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def by_quarter(rows):
    out = {}
    for start in pd.date_range("2021-01-01", "2022-07-01", freq="QS").date:
        end = (pd.Timestamp(start) + pd.offsets.QuarterBegin(startingMonth=1)).date()
        past, own = rows[rows.post_date < start - dt.timedelta(7)], rows[(rows.post_date >= start) & (rows.post_date < end)]
        if len(own) and past.outcome.nunique() == 2:
            w = direct_fit(past[list(forecasts.FEATURES)].to_numpy(), past.outcome.to_numpy(float))
            p = 1 / (1 + np.exp(-(w[0] + own[list(forecasts.FEATURES)].to_numpy() @ w[1:]))).round(12)
            y = own.outcome.to_numpy(float)
            hit, miss = p[y == 1][:, None], p[y == 0][None, :]
            auc = ((hit > miss) + 0.5 * (hit == miss)).mean() if hit.size and miss.size else None
            out[start] = (len(past), len(own), int(y.sum()), auc, ((p - y) ** 2).mean(), ((past.outcome.mean() - y) ** 2).mean())
    return out


def results(spark, rows):
    found = forecasts.walk_forward_move_model(spark.createDataFrame(rows).repartition(3)).collect()
    return {r.quarter_start: tuple(r)[1:] for r in found}


def test_each_quarter_learns_from_earlier_days_only(spark, moves):
    got, want = results(spark, moves), by_quarter(moves)
    assert got.keys() == want.keys() and len(got) == 5
    for start, values in want.items():
        assert got[start] == pytest.approx(values, abs=1e-7)
    early = results(spark, moves[moves.post_date < dt.date(2021, 10, 1)])
    assert len(early) == 2 and all(got[start] == pytest.approx(values, abs=1e-9) for start, values in early.items())


def test_quarters_without_pairs_or_training_labels(spark, moves):
    one = moves.assign(outcome=True)
    assert results(spark, one) == {}
    later = moves.assign(outcome=moves.outcome | (moves.post_date >= dt.date(2021, 4, 1)))
    assert all(values[3] is None for values in results(spark, later).values())


def test_accuracy_range_equals_drawing_whole_blocks(spark):
    random = np.random.default_rng(7)
    rows = []
    for block in range(14):
        hits = random.random() < 0.6
        rows += [(f"T{block % 7}", dt.date(2021, 1 + block // 7, 1 + i), True, 9.0 if hits ^ (random.random() < 0.2) else -1.0, "NORMAL")
                 for i in range(int(random.integers(3, 12)))]
    rows += [("X", DAY, True, 5.0, "HIGH"), ("X", DAY, True, None, "HIGH"), ("X", DAY, False, 9.0, "HIGH")]
    df = spark.createDataFrame(rows, "ticker string, post_date date, is_mention_spike boolean, return_3d_pct double, anomaly_level string")
    got = {r.anomaly_level: r for r in forecasts.spike_accuracy_range(df.repartition(5)).collect()}
    assert got == {r.anomaly_level: r for r in forecasts.spike_accuracy_range(df.coalesce(1)).collect()}
    assert tuple(got["HIGH"]) == ("HIGH", 1, 1, 100.0, 1, None, None)
    blocks = pd.DataFrame([(t, d.month, abs(r) >= 5) for t, d, s, r, _ in rows if s and r is not None],
                          columns=["t", "m", "hit"]).groupby(["t", "m"]).hit.agg(["size", "sum"]).to_numpy()
    drawn = blocks[random.integers(0, len(blocks), (200_000, len(blocks)))].sum(1)
    low, high = np.quantile(100 * drawn[:, 1] / drawn[:, 0], [0.025, 0.975])
    allowed = max((high - low) / 10, 100 / got["ALL"].spikes)
    assert got["ALL"].blocks == len(blocks) and abs(got["ALL"].low_pct - low) <= allowed and abs(got["ALL"].high_pct - high) <= allowed


def test_mentions_that_lead_returns_are_found(spark):
    random = np.random.default_rng(8)
    n = 60
    mentions = random.integers(0, 50, n)
    returns = random.normal(0, 1, n)
    returns[1:] += 2 * np.log1p(mentions[:-1])
    date = lambda i: DAY + dt.timedelta(int(i))
    rows = [("A", date(i), float(returns[i]) if i else None) for i in range(n)] + [("NONE", date(i), float(returns[i])) for i in range(n)]
    rows += [("NEW", date(i), 1.0) for i in range(8)] + [("TINY", date(0), None)]
    got = {r.ticker: r for r in forecasts.mention_forecast_test(
        spark.createDataFrame(rows, "ticker string, price_date date, return_pct double"),
        spark.createDataFrame([("A", date(i), int(m)) for i, m in enumerate(mentions) if m],
                              "ticker string, session_date date, mentions long")).collect()}
    assert got.keys() == {"A", "NONE", "NEW"} and tuple(got["NEW"])[1:] == (2, None, None, None, None)
    assert tuple(got["NONE"])[1:] == (54, None, None, None, None)
    at, m = np.arange(6, n), np.log1p(mentions)
    lagged = lambda x: np.column_stack([x[at - k] for k in range(1, 6)])
    base = np.column_stack([np.ones(len(at)), lagged(returns)])
    full = np.column_stack([base, lagged(m)])
    solve = lambda x: np.linalg.solve(x.T @ x, x.T @ returns[at])
    left = lambda x: ((returns[at] - x @ solve(x)) ** 2).sum()
    spread = ((returns[at] - returns[at].mean()) ** 2).sum()
    assert got["A"].mention_coefs == pytest.approx(solve(full)[6:]) and got["A"].mention_coefs[0] == pytest.approx(2, abs=0.5)
    assert (got["A"].r2_base, got["A"].r2_full) == pytest.approx((1 - left(base) / spread, 1 - left(full) / spread))
    assert got["A"].f_stat == pytest.approx((left(base) - left(full)) / 5 / (left(full) / (len(at) - 11)))
