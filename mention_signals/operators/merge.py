"""Merging new loads into current tables, and refreshing marts for touched tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_signals.operators import posts, prices, signals
from mention_signals.operators.posts import RAW_POST_COLUMNS
from mention_signals.operators.prices import RAW_PRICE_COLUMNS


def upsert_posts(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge newly loaded raw post rows into the current (staged) posts.

    Keeping the latest version is associative, so merging into the current table
    gives the same rows as restaging the whole raw history: only the current rows
    and the new load are shuffled, not every load ever made. Rerunning with the
    same load leaves the table unchanged.
    """
    merged = current.select(*RAW_POST_COLUMNS).unionByName(new_rows.select(*RAW_POST_COLUMNS))
    return posts.stage_posts(merged)


def upsert_bars(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One bar per (ticker, price_date) over the stored bars and a new load.

    Rows without ticker or date are dropped; the latest load wins, then the greater
    close, then the greater open (NULL and NaN lowest).
    """
    merged = current.select(*RAW_PRICE_COLUMNS).unionByName(new_rows.select(*RAW_PRICE_COLUMNS))
    keyed = merged.filter(F.col("ticker").isNotNull() & F.col("price_date").isNotNull())
    return prices.latest_bar_per_day(keyed).select(*RAW_PRICE_COLUMNS)


def touched_tickers(staged_before: DataFrame, staged_after: DataFrame,
                    new_rows: DataFrame) -> DataFrame:
    """Tickers named by the new versions of loaded posts or by the versions they replace.

    Includes a NULL ticker when a touched post holds a JSON null element.
    """
    ids = new_rows.filter(F.col("post_id").isNotNull() & F.col("title").isNotNull()).select(
        "post_id"
    ).distinct()
    before = posts.mention_events(staged_before.join(ids, "post_id", "left_semi"))
    after = posts.mention_events(staged_after.join(ids, "post_id", "left_semi"))
    return before.select("ticker").unionByName(after.select("ticker")).distinct()


def _null_safe_ticker_join(df: DataFrame, tickers: DataFrame, how: str) -> DataFrame:
    t = tickers.select(F.col("ticker").alias("_t"))
    return df.join(t, df["ticker"].eqNullSafe(t["_t"]), how)


def refresh_lag_mart(previous_lag: DataFrame, staged_before: DataFrame, new_rows: DataFrame,
                     staged_prices: DataFrame) -> DataFrame:
    """The lag mart after merging `new_rows`, recomputing only the touched tickers.

    Rows of untouched tickers are taken from `previous_lag` unchanged; touched
    tickers are recomputed from the merged posts and their own bars. The result
    equals a full rebuild over all loads.
    """
    staged_after = upsert_posts(staged_before, new_rows)
    touched = touched_tickers(staged_before, staged_after, new_rows)
    events = _null_safe_ticker_join(posts.mention_events(staged_after), touched, "left_semi")
    mentions = (
        events.groupBy("ticker", "post_date", "post_month", "post_year")
        .agg(
            F.count(F.lit(1)).alias("mention_count"),
            F.sum("score").alias("total_score"),
            F.avg("score").alias("avg_score"),
            F.sum("num_comments").alias("total_comments"),
            F.count_if(F.col("is_high_engagement")).alias("high_engagement_posts"),
        )
        .withColumn("mentions_per_hour", F.col("mention_count") / F.lit(24.0))
    )
    bars = staged_prices.join(touched.filter(F.col("ticker").isNotNull()), "ticker", "left_semi")
    recomputed = signals.lag_analysis(
        signals.mention_price_days(mentions, prices.price_movements(bars))
    )
    kept = _null_safe_ticker_join(previous_lag, touched, "left_anti")
    return kept.select(*signals.LAG_ANALYSIS_COLUMNS).unionByName(
        recomputed.select(*signals.LAG_ANALYSIS_COLUMNS)
    )


def reconcile_export(dump: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each export id as new, same or changed against the staged posts.

    'same' needs one export row with exactly the staged title and the staged score
    equal to its converted score; score_delta uses the largest converted score.
    """
    from mention_signals.functions import number_text_to_long

    # Distinct (id, title, score) first: repeated export rows collapse map-side
    # before the join, so a heavily repeated id cannot skew it.
    rows = (
        dump.filter(F.col("id").isNotNull() & (F.col("id") != ""))
        .select(
            F.col("id").alias("post_id"),
            F.col("title").alias("export_title"),
            number_text_to_long(F.col("score")).alias("export_score"),
        )
        .distinct()
    )
    current = staged.select(
        "post_id", F.col("title").alias("staged_title"), F.col("score").alias("staged_score"),
        F.lit(True).alias("_staged"),
    )
    joined = rows.join(current, "post_id", "left")
    same_row = F.coalesce(
        (F.col("export_title") == F.col("staged_title"))
        & (F.col("export_score") == F.col("staged_score")),
        F.lit(False),
    )
    per_id = joined.groupBy("post_id").agg(
        F.max(F.coalesce(F.col("_staged"), F.lit(False))).alias("_known"),
        F.max(same_row).alias("_same"),
        F.max("export_score").alias("_export_score"),
        F.first("staged_score", ignorenulls=True).alias("_staged_score"),
    )
    return per_id.select(
        "post_id",
        F.when(~F.col("_known"), F.lit("new"))
        .when(F.col("_same"), F.lit("same"))
        .otherwise(F.lit("changed"))
        .alias("status"),
        F.when(F.col("_known"), F.col("_export_score") - F.col("_staged_score")).alias(
            "score_delta"
        ),
    )


TICKER_BUCKETS = 64
BUCKET = "ticker_bucket"


def ticker_bucket(col: str = "ticker", buckets: int = TICKER_BUCKETS) -> Column:
    """Storage bucket of a ticker: a stable hash, so one ticker's rows share a folder."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")
