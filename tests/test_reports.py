"""Report jobs against their SQL twins, and reports on small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mention_signals.config import HORIZONS
from mention_signals.operators import reports
from mention_signals.plans import reporting, reporting_sql
from tests.compare import assert_matches_sql

CASES = [
    (reporting.top_mentioned_tickers, reporting_sql.TOP_MENTIONED_TICKERS_SQL),
    (reporting.post_spike_returns, reporting_sql.POST_SPIKE_RETURNS_SQL),
    (reporting.overall_spike_accuracy, reporting_sql.OVERALL_SPIKE_ACCURACY_SQL),
    (reporting.anomaly_leaders, reporting_sql.ANOMALY_LEADERS_SQL),
    (reporting.anomaly_level_breakdown, reporting_sql.ANOMALY_LEVEL_BREAKDOWN_SQL),
    (reporting.divergence_rate, reporting_sql.DIVERGENCE_RATE_SQL),
    (reporting.mention_timeline, reporting_sql.MENTION_TIMELINE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_mid, duck_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), duck_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


# The rows below are made up, and their results are worked out by hand.


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def lag(spark):
    """Ticker-days with one return for every horizon, which is scaled by the horizon."""
    days = [("AAA", True, 2.0, "PREDICTIVE", "NO_SIGNAL"), ("AAA", True, -1.0, "NOT_PREDICTIVE", "NO_SIGNAL"),
            ("AAA", False, 50.0, None, "NO_SIGNAL"), ("BBB", True, 3.0, "PREDICTIVE", "BEARISH_SIGNAL"),
            ("CCC", True, None, None, "NO_SIGNAL"), (None, True, 9.0, "NOT_PREDICTIVE", "BULLISH_SIGNAL"),
            ("DDD", False, 1.0, None, "BULLISH_SIGNAL"), ("DDD", False, 1.0, None, "BULLISH_SIGNAL")]
    base = spark.createDataFrame(days, "ticker string, is_mention_spike boolean, r double, "
                                       "spike_prediction_result string, divergence_signal string")
    return base.withColumns({f"return_{n}d_pct": F.col("r") * n for n in HORIZONS})


def test_most_mentioned_tickers_by_hand(spark):
    card = spark.createDataFrame([("B", 7, 4, 0), ("A", 7, 5, 1), (None, 99, 9, 9), ("C", 8, 2, 0), ("D", 1, 1, 0)],
                                 "ticker string, total_mentions long, peak_daily_mentions long, total_spikes long")
    assert rows(reports.top_mentioned(card, 3)) == [(1, "C", 8, 2, 0), (2, "A", 7, 5, 1), (3, "B", 7, 4, 0)]


def test_returns_after_spikes_by_hand(lag):
    mean = lambda r: tuple(None if r is None else r * n for n in HORIZONS)
    assert sorted(rows(reports.post_spike_returns(lag))) == [
        (1, "BBB", 1, *mean(3.0)), (2, "AAA", 2, *mean(0.5)), (3, "CCC", 1, *mean(None))]


def test_pooled_accuracy_by_hand(lag):
    # Two of five spikes came true; four of the five have a price three days on.
    assert [tuple(map(float, row)) for row in rows(reports.overall_spike_accuracy(lag))] == [(5, 4, 2, 2, 40, 50)]


def test_signal_shares_by_hand(lag):
    assert sorted(rows(reports.divergence_rate(lag))) == [
        ("BEARISH_SIGNAL", 1, 12.5), ("BULLISH_SIGNAL", 3, 37.5), ("NO_SIGNAL", 4, 50.0)]


def test_anomaly_reports_by_hand(spark):
    days = spark.createDataFrame(
        [("A", 4.0, "HIGH_ANOMALY", True), ("A", 1.0, "NORMAL", False), ("B", 4.0, "HIGH_ANOMALY", None),
         ("C", 3.0, "HIGH_ANOMALY", False), ("D", None, "NORMAL", False)],
        "ticker string, mention_anomaly_score double, anomaly_level string, anomaly_was_predictive boolean")
    assert rows(reports.anomaly_leaders(days, 3)) == [(1, "B", 4.0, 4.0, 1), (2, "A", 4.0, 2.5, 1), (3, "C", 3.0, 3.0, 1)]
    assert sorted(rows(reports.anomaly_level_breakdown(days))) == [("HIGH_ANOMALY", 3, 1, 3), ("NORMAL", 2, 0, 2)]


def test_timeline_by_hand(spark):
    first, second = dt.date(2021, 3, 1), dt.date(2021, 3, 4)
    mentions = spark.createDataFrame([("A", second, 10), ("A", first, 9), ("A", None, 5), ("B", first, 3)],
                                     "ticker string, post_date date, mention_count long")
    wanted = spark.createDataFrame([("A",), ("A",), ("Z",)], "ticker string")
    assert sorted(rows(reports.mention_timeline(mentions, wanted))) == [
        ("A", first, 9, False, 9), ("A", second, 10, True, 19)]
