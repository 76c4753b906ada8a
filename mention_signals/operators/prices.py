"""Price staging, forward returns and bar deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import BIG_MOVE_PCT, HORIZONS, HUGE_MOVE_PCT
from mention_signals.functions import is_finite, round_half_away

RAW_PRICE_COLUMNS = (
    "ticker",
    "price_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "ingested_at",
)


def valid_bar() -> F.Column:
    """A bar staging keeps: ticker and date present, close positive and finite."""
    return (
        F.col("ticker").isNotNull()
        & F.col("price_date").isNotNull()
        & is_finite(F.col("close"))
        & (F.col("close") > 0)
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Clean raw bars and add daily change, open-to-close return, range and calendar.

    Repeated bars are kept. The return is NULL when open is 0 or NULL.
    """
    ret = F.try_divide(F.col("close") - F.col("open"), F.col("open")) * F.lit(100.0)
    return raw.filter(valid_bar()).select(
        *RAW_PRICE_COLUMNS,
        (F.col("close") - F.col("open")).alias("daily_change"),
        F.when(F.col("open") != 0, round_half_away(ret, 4)).alias("daily_return_pct"),
        (F.col("high") - F.col("low")).alias("daily_range"),
        F.col("volume").alias("raw_volume"),
        F.col("price_date").alias("trade_date"),
        F.trunc("price_date", "month").alias("trade_month"),
        F.year("price_date").cast("long").alias("trade_year"),
    )


def trading_row_order() -> list[F.Column]:
    """Row order of a ticker's bars; repeated bars of a day are ordered repeatably."""
    return [
        F.col("price_date").asc(),
        F.col("ingested_at").asc_nulls_first(),
        F.col("close").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
    ]


def price_movements(staged: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Forward closes and returns N trading rows ahead, with big and huge move flags.

    All leads share one window specification, so Spark plans a single shuffle by
    ticker and one sort for all of them. A ticker's partition holds one row per
    trading day, so partitions stay small however much history there is.
    """
    w = Window.partitionBy("ticker").orderBy(*trading_row_order())
    leads = [F.lead("close", n).over(w).alias(f"_close_{n}d") for n in horizons]
    base = staged.select(
        "ticker",
        "price_date",
        "trade_date",
        "trade_month",
        "trade_year",
        "open",
        "close",
        "volume",
        "daily_return_pct",
        "daily_range",
        "ingested_at",
        "high",
        "low",
        *leads,
    )
    abs_ret = F.abs(F.col("daily_return_pct"))
    returns = [
        round_half_away(
            F.try_divide(F.col(f"_close_{n}d") - F.col("close"), F.col("close")) * F.lit(100.0), 4
        ).alias(f"return_{n}d_pct")
        for n in horizons
    ]
    return base.select(
        "ticker",
        "price_date",
        "trade_date",
        "trade_month",
        "trade_year",
        "open",
        "close",
        "volume",
        "daily_return_pct",
        "daily_range",
        *returns,
        F.coalesce(abs_ret >= BIG_MOVE_PCT, F.lit(False)).alias("is_big_move"),
        F.coalesce(abs_ret >= HUGE_MOVE_PCT, F.lit(False)).alias("is_huge_move"),
    )


def latest_bar_per_day(staged: DataFrame) -> DataFrame:
    """One staged bar per (ticker, price_date): latest load, then greater close, then open.

    NULL load times and NaN closes rank lowest.
    """
    close_key = F.when(~F.isnan("close"), F.col("close"))
    open_key = F.when(~F.isnan("open"), F.col("open"))
    w = Window.partitionBy("ticker", "price_date").orderBy(
        F.col("ingested_at").desc_nulls_last(),
        close_key.desc_nulls_last(),
        open_key.desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
        F.col("high").desc_nulls_last(),
        F.col("low").desc_nulls_last(),
    )
    return (
        staged.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def close_to_close_returns(staged: DataFrame) -> DataFrame:
    """Close-to-close daily returns on deduplicated bars, with the gap in calendar days."""
    bars = latest_bar_per_day(staged).select("ticker", "price_date", "close")
    w = Window.partitionBy("ticker").orderBy("price_date")
    prev_close = F.lag("close").over(w)
    prev_date = F.lag("price_date").over(w)
    return bars.select(
        "ticker",
        "price_date",
        "close",
        prev_date.alias("prev_date"),
        round_half_away(
            F.try_divide(F.col("close") - prev_close, prev_close) * F.lit(100.0), 4
        ).alias("return_pct"),
        F.datediff(F.col("price_date"), prev_date).cast("long").alias("gap_days"),
    )
