"""Loading forum exports and landed price bars into the raw tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import DEFAULT_COMMUNITY
from mention_signals.functions import (
    extract_cashtags,
    epoch_text_to_timestamp,
    is_finite,
    number_text_to_long,
    number_text_value,
    ratio_round_half_up,
)
from mention_signals.operators.prices import RAW_PRICE_COLUMNS


def load_time_literal(load_time: str) -> Column:
    """A UTC load time given as 'YYYY-MM-DD HH:MM:SS' text, as a timestamp literal."""
    stamp = datetime.strptime(load_time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(stamp.timestamp())))


def conform_post_export(dump: DataFrame, load_time: str,
                        community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """Raw post rows from an all-text export: gaps filled, cashtags, epoch times, JSON.

    One row per export row, repeats included; nothing is refused. Missing id, title
    and author become ''; unreadable counts become 0; unreadable times stay NULL.
    """
    blank = F.lit("")
    title = F.coalesce(F.col("title"), blank)
    return dump.select(
        F.coalesce(F.col("id"), blank).alias("post_id"),
        F.lit(community).alias("community"),
        title.alias("title"),
        blank.alias("body"),
        F.coalesce(F.col("author"), blank).alias("author"),
        number_text_to_long(F.col("score")).alias("score"),
        number_text_to_long(F.col("num_comments")).alias("num_comments"),
        epoch_text_to_timestamp(F.col("created_utc")).alias("created_utc"),
        F.to_json(extract_cashtags(title)).alias("tickers_mentioned"),
        F.to_json(
            F.struct(
                F.coalesce(F.col("id"), blank).alias("id"),
                title.alias("title"),
                F.coalesce(F.col("score"), blank).alias("score"),
                F.coalesce(F.col("full_link"), blank).alias("link"),
            )
        ).alias("raw_json"),
        load_time_literal(load_time).alias("ingested_at"),
    )


def post_export_audit(dump: DataFrame) -> DataFrame:
    """One row: rows read and loaded, and rows coerced because a field was unusable."""

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    score = number_text_value(F.col("score"))
    comments = number_text_value(F.col("num_comments"))
    fractional = (score.isNotNull() & (score != F.floor(score))) | (
        comments.isNotNull() & (comments != F.floor(comments))
    )
    agg = dump.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(missing("id")).alias("missing_id"),
        F.count_if(missing("title")).alias("missing_title"),
        F.count_if(epoch_text_to_timestamp(F.col("created_utc")).isNull()).alias(
            "bad_created_utc"
        ),
        F.count_if(F.col("score").isNotNull() & score.isNull()).alias("bad_score"),
        F.count_if(F.col("num_comments").isNotNull() & comments.isNull()).alias(
            "bad_num_comments"
        ),
        F.count_if(fractional).alias("fractional_numbers"),
    )
    return agg.withColumn(
        "success_pct",
        ratio_round_half_up(F.col("rows_loaded") * F.lit(100), F.col("rows_read"), 1),
    )


def cashtag_profile(dump: DataFrame) -> DataFrame:
    """One row: export rows, distinct cashtags summed over rows, rows naming a ticker."""
    n = F.size(extract_cashtags(F.col("title")))
    return dump.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_mentions"),
        F.count_if(n > 0).alias("posts_with_ticker"),
    )


def preview_cashtags(dump: DataFrame, n: int = 10) -> DataFrame:
    """Ticker lists of the first `n` export rows in id order, as a load sanity check.

    A top-k: each partition keeps its first n rows, so only n rows per partition
    reach the final ordering, and only the n kept rows are numbered.
    """
    keyed = dump.select(
        F.coalesce(F.col("id"), F.lit("")).alias("post_id"),
        F.col("title"),
    )
    top = keyed.orderBy(F.col("post_id").asc(), F.col("title").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("post_id").asc(), F.col("title").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "post_id",
        extract_cashtags(F.col("title")).alias("tickers"),
    )


def watchlisted_bars(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Feed bars of watchlist tickers (exact match) inside [start_date, end_date)."""
    f = feed.alias("f")
    w = watchlist.alias("w")
    return f.join(
        w,
        (F.col("f.ticker") == F.col("w.ticker"))
        & (F.col("f.bar_date") >= F.col("w.start_date"))
        & (F.col("f.bar_date") < F.col("w.end_date")),
        "inner",
    ).select("f.*")


def conform_price_feed(feed: DataFrame, watchlist: DataFrame, load_time: str) -> DataFrame:
    """Raw price rows from landed bars of watchlist tickers; adj_close copies close.

    Values are kept as given, NaN included; staging rejects unusable bars later.
    """
    bars = watchlisted_bars(feed, watchlist)
    return bars.select(
        "ticker",
        F.col("bar_date").alias("price_date"),
        "open",
        "high",
        "low",
        "close",
        F.col("close").alias("adj_close"),
        "volume",
        load_time_literal(load_time).alias("ingested_at"),
    ).select(*RAW_PRICE_COLUMNS)


def price_feed_audit(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist ticker: landed bars read, loaded and failed, and the success rate.

    A bar fails when any price is NULL, NaN or infinite. Tickers with no bars are
    reported with zero counts; one ticker's failures never affect another's.
    """
    f = feed.alias("f")
    w = watchlist.select("ticker", "start_date", "end_date").alias("w")
    joined = w.join(
        f,
        (F.col("f.ticker") == F.col("w.ticker"))
        & (F.col("f.bar_date") >= F.col("w.start_date"))
        & (F.col("f.bar_date") < F.col("w.end_date")),
        "left",
    )
    present = F.col("f.bar_date").isNotNull()
    failed = present & ~(
        is_finite(F.col("f.open"))
        & is_finite(F.col("f.high"))
        & is_finite(F.col("f.low"))
        & is_finite(F.col("f.close"))
    )
    agg = joined.groupBy(F.col("w.ticker").alias("ticker")).agg(
        F.count_if(present).alias("rows_read"),
        F.count_if(failed).alias("rows_failed"),
    )
    return agg.select(
        "ticker",
        "rows_read",
        (F.col("rows_read") - F.col("rows_failed")).alias("rows_loaded"),
        "rows_failed",
        ratio_round_half_up(
            (F.col("rows_read") - F.col("rows_failed")) * F.lit(100), F.col("rows_read"), 1
        ).alias("success_pct"),
        (F.col("rows_read") > 0).alias("has_data"),
    )
