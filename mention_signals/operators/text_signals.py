"""Lexicon sentiment of post titles, to check divergence signals against the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.functions import parse_ticker_array

# Forum words read as bullish (lower case, whole words).
BULLISH_WORDS = (
    "bull", "bullish", "buy", "buying", "calls", "call", "moon", "mooning", "rocket",
    "squeeze", "squeezing", "tendies", "long", "yolo", "rally", "breakout", "undervalued",
    "hold", "hodl", "holding", "gains", "green", "up", "rip", "soar", "soaring", "pump",
    "diamond", "lambo", "print", "printing", "beat", "upgrade",
)
# Forum words read as bearish (lower case, whole words).
BEARISH_WORDS = (
    "bear", "bearish", "sell", "selling", "sold", "puts", "put", "short", "shorting",
    "crash", "crashing", "dump", "dumping", "red", "down", "drop", "dropping", "tank",
    "tanking", "overvalued", "bagholder", "bagholding", "loss", "losses", "fall", "falling",
    "rugpull", "bankrupt", "miss", "downgrade", "dead",
)
# Emoji that carry the same reading.
BULLISH_EMOJI = ("🚀", "📈", "💎", "🌙")
BEARISH_EMOJI = ("📉", "🩸", "💀")


def _count_in(tokens: Column, words: tuple[str, ...]) -> Column:
    lexicon = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tokens, lambda t: F.array_contains(lexicon, t)))


def _count_emoji(text: Column, emoji: tuple[str, ...]) -> Column:
    pattern = "|".join(emoji)
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0))


def title_sentiment(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bullish and bearish term counts per staged post, a net score and a label.

    Columns named in `keep` are carried along.
    Tokens are lower-cased runs of letters and digits; every term occurrence counts.
    All work is built-in array and regex expressions, so it stays in generated code.
    """
    tokens = F.filter(
        F.split(F.lower(F.coalesce(F.col("title"), F.lit(""))), r"[^\p{L}\p{N}]+"),
        lambda t: t != "",
    )
    scored = staged.select(
        "post_id",
        "post_date",
        *keep,
        (_count_in(tokens, BULLISH_WORDS) + _count_emoji(F.col("title"), BULLISH_EMOJI))
        .cast("long").alias("bullish_terms"),
        (_count_in(tokens, BEARISH_WORDS) + _count_emoji(F.col("title"), BEARISH_EMOJI))
        .cast("long").alias("bearish_terms"),
    )
    net = F.col("bullish_terms") - F.col("bearish_terms")
    return scored.select(
        "*",
        net.alias("sentiment_score"),
        F.when(net > 0, F.lit("bullish")).when(net < 0, F.lit("bearish")).otherwise(
            F.lit("neutral")
        ).alias("sentiment"),
    )


def sentiment_divergence_agreement(staged: DataFrame, lag: DataFrame) -> DataFrame:
    """Does the text agree with the divergence signal? One row per divergence signal.

    Each ticker-day gets the mean title sentiment of the posts naming that ticker
    (each post once per ticker). Per signal: mention days, days with scored text,
    mean text sentiment, days whose text leans bullish and bearish, and the share of
    days whose text agrees with the signal (bullish text on a bullish divergence,
    bearish text on a bearish one; NULL for NORMAL days).
    """
    parsed = parse_ticker_array(F.col("tickers_mentioned"))
    pairs = title_sentiment(staged.filter(F.col("has_ticker")), keep=("tickers_mentioned",)).select(
        "post_date",
        "sentiment_score",
        F.explode(F.array_distinct(F.filter(parsed, lambda x: x.isNotNull()))).alias("ticker"),
    )
    text_days = (
        pairs.groupBy("ticker", "post_date")
        .agg(F.avg("sentiment_score").alias("text_sentiment"))
    )
    l = lag.select("ticker", "post_date", "divergence_signal").alias("l")
    t = text_days.alias("t")
    # Null-safe on the date: posts without a time form their own mention group.
    days = l.join(
        t,
        (F.col("l.ticker") == F.col("t.ticker"))
        & F.col("l.post_date").eqNullSafe(F.col("t.post_date")),
        "left",
    ).select("l.divergence_signal", "t.text_sentiment")
    text = F.col("text_sentiment")
    signal = F.col("divergence_signal")
    agrees = (
        F.when(signal == "BULLISH_DIVERGENCE", text > 0)
        .when(signal == "BEARISH_DIVERGENCE", text < 0)
    )
    return days.groupBy("divergence_signal").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(text).alias("days_with_text"),
        F.avg(text).alias("mean_text_sentiment"),
        F.count_if(text > 0).alias("bullish_text_days"),
        F.count_if(text < 0).alias("bearish_text_days"),
        (F.avg(F.when(text.isNotNull() & agrees.isNotNull(), agrees.cast("double")))
         * F.lit(100.0)).alias("agreement_pct"),
    )
