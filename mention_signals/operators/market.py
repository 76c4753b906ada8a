"""Market-side analytics: price coverage, sessions, correlations and a spike backtest."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_signals.config import HORIZONS, SPIKE_MENTIONS
from mention_signals.functions.numeric import pearson
from mention_signals.operators.prices import latest_bar_per_day

LEAD_LAG_RANGE = 5


def _known_days(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull())


def unpriced_mentions(daily: DataFrame, staged_prices: DataFrame,
                      watchlist: DataFrame) -> DataFrame:
    """Mentioned tickers with no staged bar at all, with volume and watchlist flag."""
    priced = staged_prices.select("ticker").distinct()
    listed = watchlist.select("ticker").distinct().withColumn("on_watchlist", F.lit(True))
    unpriced = daily.filter(F.col("ticker").isNotNull()).join(priced, "ticker", "left_anti")
    per_ticker = unpriced.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("mention_days"),
        F.sum("mention_count").alias("total_mentions"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
    )
    return per_ticker.join(listed, "ticker", "left").select(
        "ticker",
        "mention_days",
        "total_mentions",
        "first_date",
        "last_date",
        F.coalesce(F.col("on_watchlist"), F.lit(False)).alias("on_watchlist"),
    )


def coverage_overlap(daily: DataFrame, staged_prices: DataFrame,
                     watchlist: DataFrame) -> DataFrame:
    """Per watchlist ticker: span of mentions, span of prices, mention days with a bar."""
    tickers = watchlist.select("ticker").distinct()
    bar_days = staged_prices.select("ticker", F.col("price_date").alias("post_date")).distinct()
    spans = staged_prices.groupBy("ticker").agg(
        F.min("price_date").alias("first_price"), F.max("price_date").alias("last_price")
    )
    mention_days = daily.join(tickers, "ticker", "left_semi").select(
        "ticker", "post_date"
    )
    flagged = (
        mention_days.join(spans, "ticker", "left")
        .join(bar_days.withColumn("_bar", F.lit(True)), ["ticker", "post_date"], "left")
    )
    dated = F.col("post_date").isNotNull()
    per_ticker = flagged.groupBy("ticker").agg(
        F.min("post_date").alias("first_mention"),
        F.max("post_date").alias("last_mention"),
        F.count_if(dated).alias("mention_days"),
        F.count_if(dated & F.col("post_date").between(F.col("first_price"), F.col("last_price")))
        .alias("in_price_span"),
        F.count_if(dated & F.coalesce(F.col("_bar"), F.lit(False))).alias("priced_days"),
    )
    return (
        tickers.join(per_ticker, "ticker", "left")
        .join(spans, "ticker", "left")
        .select(
            "ticker",
            "first_mention",
            "last_mention",
            "first_price",
            "last_price",
            F.coalesce(F.col("mention_days"), F.lit(0)).cast("long").alias("mention_days"),
            F.coalesce(F.col("in_price_span"), F.lit(0)).cast("long").alias("in_price_span"),
            F.coalesce(F.col("priced_days"), F.lit(0)).cast("long").alias("priced_days"),
        )
    )


def missing_trading_days(staged_prices: DataFrame) -> DataFrame:
    """Market days inside a ticker's own price span on which it has no bar.

    The market calendar is the set of distinct bar dates (one row per trading day).
    Each ticker's span is expanded to calendar days with `sequence`, kept where the
    market traded, and anti-joined with the ticker's own bars; all joins are
    equi-joins on dates.
    """
    bars = staged_prices.select("ticker", "price_date").distinct()
    calendar = bars.select(F.col("price_date").alias("day")).distinct()
    spans = bars.groupBy("ticker").agg(
        F.min("price_date").alias("first"), F.max("price_date").alias("last")
    )
    days = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("day"))
    missing = (
        days.join(calendar, "day", "left_semi")
        .join(bars.withColumnRenamed("price_date", "day"), ["ticker", "day"], "left_anti")
        .select("ticker", F.col("day").alias("missing_date"), F.lit(None).cast("date").alias("_bar"))
    )
    known = bars.select(
        "ticker",
        F.col("price_date").alias("missing_date"),
        F.col("price_date").alias("_bar"),
    )
    w = Window.partitionBy("ticker").orderBy("missing_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    both = missing.unionByName(known).withColumn(
        "prior_bar_date", F.last("_bar", ignorenulls=True).over(w)
    )
    return both.filter(F.col("_bar").isNull()).select("ticker", "missing_date", "prior_bar_date")


def divergence_outcomes(lag: DataFrame) -> DataFrame:
    """Forward returns and the share of 5-day reversals after each divergence signal."""
    d = F.col("daily_return_pct")
    r5 = F.col("return_5d_pct")
    eligible = d.isNotNull() & r5.isNotNull()
    reversal = F.when(eligible, (F.signum(d) * F.signum(r5) < 0).cast("double"))
    return lag.groupBy("divergence_signal").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(d.isNotNull()).alias("priced_days"),
        *[F.avg(f"return_{n}d_pct").alias(f"avg_return_{n}d") for n in HORIZONS],
        F.avg(reversal).alias("reversal_share"),
    )


def weekend_mentions_next_session(daily: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Mentions rolled forward to the ticker's next trading session (same day included).

    An as-of join written as a union and a running window per ticker: each
    mention day takes the first bar date at or after it.
    """
    mentions = _known_days(daily).select(
        "ticker",
        F.col("post_date").alias("day"),
        F.lit(0).alias("_kind"),
        "mention_count",
        F.lit(None).cast("date").alias("_bar"),
    )
    bars = staged_prices.select("ticker", F.col("price_date").alias("day")).distinct().select(
        "ticker",
        "day",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("mention_count"),
        F.col("day").alias("_bar"),
    )
    # From the latest day back, the last bar seen is the next session. A frame that starts at
    # the first row grows row by row; one that ends at the last would be recomputed for each.
    w = Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rolled = (
        mentions.unionByName(bars)
        .withColumn("session_date", F.last("_bar", ignorenulls=True).over(w))
        .filter((F.col("_kind") == 0) & F.col("session_date").isNotNull())
    )
    return rolled.groupBy("ticker", "session_date").agg(
        F.sum("mention_count").alias("mentions"),
        F.count(F.lit(1)).alias("days_folded"),
        F.coalesce(
            F.sum(F.when(F.col("day") == F.col("session_date"), F.col("mention_count"))),
            F.lit(0),
        ).cast("long").alias("same_day_mentions"),
    )


def mention_return_correlation(lag: DataFrame) -> DataFrame:
    """Per ticker, correlation of daily mentions with next-day and |3-day| returns."""
    rows = lag.filter(F.col("ticker").isNotNull())
    m = F.col("mention_count").cast("double")
    r1 = F.col("return_1d_pct")
    r3 = F.abs(F.col("return_3d_pct"))
    n1 = F.count_if(r1.isNotNull())
    n3 = F.count_if(r3.isNotNull())
    agg = rows.groupBy("ticker").agg(
        n1.alias("n_1d"),
        pearson(m, r1).alias("_c1"),
        n3.alias("n_3d"),
        pearson(m, r3).alias("_c3"),
    )
    return agg.select(
        "ticker",
        "n_1d",
        F.when((F.col("n_1d") >= 3) & ~F.isnan("_c1"), F.col("_c1")).alias("corr_1d"),
        "n_3d",
        F.when((F.col("n_3d") >= 3) & ~F.isnan("_c3"), F.col("_c3")).alias("corr_abs_3d"),
    )


def mention_return_lead_lag(returns: DataFrame, daily: DataFrame,
                            max_shift: int = LEAD_LAG_RANGE) -> DataFrame:
    """Cross-correlation of daily mentions with returns `k` sessions apart, k in ±max_shift.

    Shifted returns come from lead/lag over one window per ticker (one shuffle);
    the shifts are then stacked into rows and correlated per (ticker, k).
    """
    counts = _known_days(daily).select(
        "ticker", F.col("post_date").alias("price_date"), "mention_count"
    )
    rows = returns.join(counts, ["ticker", "price_date"], "left").withColumn(
        "m", F.coalesce(F.col("mention_count"), F.lit(0)).cast("double")
    )
    w = Window.partitionBy("ticker").orderBy("price_date")
    shifts = range(-max_shift, max_shift + 1)

    def shifted(k: int) -> F.Column:
        return F.lead("return_pct", k).over(w) if k >= 0 else F.lag("return_pct", -k).over(w)

    wide = rows.select("ticker", "m", *[shifted(k).alias(f"_r{i}") for i, k in enumerate(shifts)])
    pairs = F.array(
        *[F.struct(F.lit(k).cast("long").alias("k"), F.col(f"_r{i}").alias("r"))
          for i, k in enumerate(shifts)]
    )
    stacked = wide.select("ticker", "m", F.explode(pairs).alias("s")).select(
        "ticker", "m", F.col("s.k").alias("k"), F.col("s.r").alias("r")
    )
    agg = stacked.groupBy("ticker", "k").agg(
        F.count("r").alias("pairs"), pearson(F.col("m"), F.col("r")).alias("_c")
    )
    return agg.select(
        "ticker",
        "k",
        "pairs",
        F.when((F.col("pairs") >= 3) & ~F.isnan("_c"), F.col("_c")).alias("corr"),
    )


def return_correlation_matrix(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairwise correlation of daily returns among watchlist tickers over shared dates.

    The output has one row per ticker pair, so it is quadratic in the watchlist by
    definition; the work is an equi-join on date restricted to watchlist tickers.
    """
    listed = returns.join(watchlist.select("ticker").distinct(), "ticker", "left_semi").filter(
        F.col("return_pct").isNotNull()
    ).select("ticker", "price_date", "return_pct")
    a = listed.select(
        F.col("ticker").alias("ticker_a"), "price_date", F.col("return_pct").alias("ra")
    )
    b = listed.select(
        F.col("ticker").alias("ticker_b"), "price_date", F.col("return_pct").alias("rb")
    )
    pairs = a.join(b, "price_date").filter(F.col("ticker_a") < F.col("ticker_b"))
    agg = pairs.groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("days"), pearson(F.col("ra"), F.col("rb")).alias("_c")
    )
    return agg.select(
        "ticker_a",
        "ticker_b",
        "days",
        F.when((F.col("days") >= 3) & ~F.isnan("_c"), F.col("_c")).alias("corr"),
    )


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("signals", T.LongType()),
        T.StructField("trades", T.LongType()),
        T.StructField("wins", T.LongType()),
        T.StructField("mean_return", T.DoubleType()),
        T.StructField("compounded_pct", T.DoubleType()),
    ]
)


def spike_strategy_backtest(daily: DataFrame, staged_prices: DataFrame, hold: int = 3,
                            min_mentions: int = SPIKE_MENTIONS) -> DataFrame:
    """Buy at the close of each spike day, sell `hold` bars later, one trade at a time.

    Exit bars come from a lead over each ticker's deduplicated bars (one shuffle by
    ticker). The greedy walk over a ticker's signals is sequential, so it runs per
    ticker in pandas; a group holds at most one row per trading day of that ticker.
    """
    bars = latest_bar_per_day(staged_prices).select("ticker", "price_date", "close")
    w = Window.partitionBy("ticker").orderBy("price_date")
    with_exit = bars.select(
        "ticker",
        "price_date",
        F.col("close").alias("entry"),
        F.lead("price_date", hold).over(w).alias("exit_date"),
        F.lead("close", hold).over(w).alias("exit_close"),
    )
    spikes = _known_days(daily).filter(F.col("mention_count") >= min_mentions).select(
        "ticker", F.col("post_date").alias("price_date")
    )
    signals = with_exit.join(spikes, ["ticker", "price_date"], "left_semi")

    def _walk_signals(frame: pd.DataFrame) -> pd.DataFrame:
        """Take signals in date order, one open position at a time (one ticker's signals)."""
        frame = frame.sort_values("price_date")
        last_exit = None
        returns = []
        for day, exit_day, entry, exit_close in zip(
            frame["price_date"], frame["exit_date"], frame["entry"], frame["exit_close"]
        ):
            if exit_day is None or pd.isna(exit_day):
                continue
            if last_exit is not None and not day > last_exit:
                continue
            returns.append((exit_close - entry) / entry * 100.0)
            last_exit = exit_day
        growth = 1.0
        for r in returns:
            growth *= 1.0 + r / 100.0
        return pd.DataFrame(
            {
                "ticker": [frame["ticker"].iloc[0]],
                "signals": [len(frame)],
                "trades": [len(returns)],
                "wins": [sum(1 for r in returns if r > 0)],
                "mean_return": [sum(returns) / len(returns) if returns else None],
                "compounded_pct": [(growth - 1.0) * 100.0],
            }
        )

    return signals.groupBy("ticker").applyInPandas(_walk_signals, BACKTEST_SCHEMA)


EVENT_WINDOW = (-5, 10)


def spike_event_study(daily: DataFrame, staged_prices: DataFrame,
                      window: tuple[int, int] = EVENT_WINDOW,
                      min_mentions: int = SPIKE_MENTIONS) -> DataFrame:
    """Average price path around mention spikes, in trading sessions from the spike day.

    For every spike day that has a bar, the close k sessions away (k from window[0]
    to window[1]) is compared with the spike day's close: return_pct = (close_k -
    close_0) / close_0 * 100. One row per k, pooled over all tickers: events with a
    bar k sessions away, mean return, approximate median (a fixed-size sketch per
    offset) and the share of rising paths. Offsets come from lead/lag over each
    ticker's deduplicated bars (one window shuffle by ticker); the pooled aggregation
    is partial, so no event set is held by one task.
    """
    bars = latest_bar_per_day(staged_prices).select("ticker", "price_date", "close")
    w = Window.partitionBy("ticker").orderBy("price_date")
    offsets = range(window[0], window[1] + 1)

    def close_at(k: int) -> F.Column:
        if k == 0:
            return F.col("close")
        return F.lead("close", k).over(w) if k > 0 else F.lag("close", -k).over(w)

    wide = bars.select("ticker", "price_date", "close",
                       *[close_at(k).alias(f"_c{i}") for i, k in enumerate(offsets)])
    spikes = _known_days(daily).filter(F.col("mention_count") >= min_mentions).select(
        "ticker", F.col("post_date").alias("price_date")
    )
    events = wide.join(spikes, ["ticker", "price_date"], "left_semi")
    path = F.array(*[
        F.struct(F.lit(k).cast("long").alias("k"),
                 (F.try_divide(F.col(f"_c{i}") - F.col("close"), F.col("close"))
                  * F.lit(100.0)).alias("r"))
        for i, k in enumerate(offsets)
    ])
    points = events.select(F.explode(path).alias("p")).select(
        F.col("p.k").alias("offset"), F.col("p.r").alias("return_pct")
    ).filter(F.col("return_pct").isNotNull())
    return points.groupBy("offset").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.percentile_approx("return_pct", 0.5, 10000).alias("approx_median_return_pct"),
        F.avg((F.col("return_pct") > 0).cast("double")).alias("rising_share"),
    )
