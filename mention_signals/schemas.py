"""Explicit schemas of the stored tables; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("tickers_mentioned", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# A headed forum export: every column is text exactly as read from the CSV.
POST_DUMP = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("num_comments", T.StringType()),
        T.StructField("full_link", T.StringType()),
        T.StructField("over_18", T.StringType()),
        T.StructField("removed_by", T.StringType()),
    ]
)

RAW_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRICE_FEED = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

TABLES = {
    "raw_posts": RAW_POSTS,
    "post_dump": POST_DUMP,
    "raw_prices": RAW_PRICES,
    "price_feed": PRICE_FEED,
    "watchlist": WATCHLIST,
}
