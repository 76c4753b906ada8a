"""Post staging and daily ticker mention counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import (
    BLOCKED_AUTHORS,
    HIGH_ENGAGEMENT_SCORE,
    HOURS_PER_DAY,
)
from mention_signals.functions import parse_ticker_array, utc_date

RAW_POST_COLUMNS = (
    "post_id",
    "community",
    "title",
    "body",
    "author",
    "score",
    "num_comments",
    "created_utc",
    "tickers_mentioned",
    "ingested_at",
)

STAGED_POST_COLUMNS = RAW_POST_COLUMNS + (
    "clean_author",
    "post_date",
    "post_month",
    "post_year",
    "has_ticker",
    "title_length",
    "is_high_engagement",
)


# Columns the mention counts depend on. Two versions of a post that agree on these
# give the same mentions, whatever their title or author.
MENTION_SOURCE_COLUMNS = (
    "post_id",
    "score",
    "num_comments",
    "created_utc",
    "tickers_mentioned",
    "ingested_at",
)

# The same with who wrote a post and where.
AUTHOR_SOURCE_COLUMNS = MENTION_SOURCE_COLUMNS + ("author", "community")


# Columns compared, in order, to pick the version of a post to keep. Long texts come last, so
# a job that does without them need not carry them through the shuffle.
VERSION_ORDER = (
    "ingested_at",
    "score",
    "num_comments",
    "tickers_mentioned",
    "created_utc",
    "author",
    "community",
    "title",
    "body",
)


def version_key(columns: tuple[str, ...] = RAW_POST_COLUMNS) -> Column:
    """Struct whose maximum is the version to keep among rows with a load time.

    Struct comparison treats NULL fields as smallest, which matches the order of
    `latest_version_order` once the load time is present.
    """
    return F.struct(*[F.col(c) for c in VERSION_ORDER if c in columns])


def latest_version_order(columns: tuple[str, ...] = RAW_POST_COLUMNS) -> list[Column]:
    """Order that puts the version of a post to keep first.

    The latest load wins (a NULL load time counts as latest), then the higher
    score (NULL lowest). Remaining ties are broken by the other columns, largest
    first and NULL lowest, those the mention counts depend on first, then author and
    community. So a choice made on `MENTION_SOURCE_COLUMNS` or `AUTHOR_SOURCE_COLUMNS`
    alone always agrees with the full order on these columns. Among rows with a load time the winner is simply the maximum of
    `version_key()`, which is how streams keep it in their state.
    """
    first = [F.col("ingested_at").desc_nulls_first()]
    rest = [F.col(c).desc_nulls_last() for c in VERSION_ORDER[1:] if c in columns]
    return first + rest


def latest_per_post(raw: DataFrame, columns: tuple[str, ...] = RAW_POST_COLUMNS) -> DataFrame:
    """One row per post_id: its latest valid load, keeping `columns`.

    Rows without post_id or title are dropped before choosing, so a later load
    with a NULL title leaves the earlier one in place. The shuffle is on post_id,
    which is spread evenly; Spark keeps only the top row per post on both sides of
    it, and only `columns` cross it.
    """
    valid = raw.filter(F.col("post_id").isNotNull() & F.col("title").isNotNull())
    w = Window.partitionBy("post_id").orderBy(*latest_version_order(columns))
    return (
        valid.select(*columns)
        .withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def add_post_fields(posts: DataFrame) -> DataFrame:
    """Author, UTC calendar, ticker and engagement fields of a staged post."""
    post_date = utc_date(F.col("created_utc"))
    return posts.select(
        *RAW_POST_COLUMNS,
        F.when(~F.col("author").isin(*BLOCKED_AUTHORS), F.col("author")).alias("clean_author"),
        post_date.alias("post_date"),
        F.trunc(post_date, "month").alias("post_month"),
        F.year(post_date).cast("long").alias("post_year"),
        (~F.col("tickers_mentioned").eqNullSafe(F.lit("[]"))).alias("has_ticker"),
        F.length("title").cast("long").alias("title_length"),
        F.coalesce(F.col("score") >= HIGH_ENGAGEMENT_SCORE, F.lit(False)).alias(
            "is_high_engagement"
        ),
    )


def stage_posts(raw: DataFrame) -> DataFrame:
    """Clean raw posts: valid rows, latest load per post, derived fields."""
    return add_post_fields(latest_per_post(raw))


def _mention_fields(latest: DataFrame) -> DataFrame:
    post_date = utc_date(F.col("created_utc"))
    return latest.select(
        *latest.columns,
        post_date.alias("post_date"),
        F.trunc(post_date, "month").alias("post_month"),
        F.year(post_date).cast("long").alias("post_year"),
        (~F.col("tickers_mentioned").eqNullSafe(F.lit("[]"))).alias("has_ticker"),
        F.coalesce(F.col("score") >= HIGH_ENGAGEMENT_SCORE, F.lit(False)).alias(
            "is_high_engagement"
        ),
    )


def stage_posts_for_mentions(raw: DataFrame) -> DataFrame:
    """The staged fields mention counting needs, deduplicated on narrow columns only.

    Gives exactly the mentions of `stage_posts`, while titles, authors and bodies
    never cross the post_id shuffle.
    """
    return _mention_fields(latest_per_post(raw, MENTION_SOURCE_COLUMNS))


def stage_posts_for_authors(raw: DataFrame) -> DataFrame:
    """`stage_posts_for_mentions` with community, author and `clean_author`.

    Bodies are not read, and titles only to leave out posts without one.
    """
    return _mention_fields(latest_per_post(raw, AUTHOR_SOURCE_COLUMNS)).withColumn(
        "clean_author", F.when(~F.col("author").isin(*BLOCKED_AUTHORS), F.col("author")))


def mention_events(staged: DataFrame) -> DataFrame:
    """One row per element of each post's stored ticker array.

    Only posts flagged has_ticker take part. Malformed text, objects and empty
    arrays give no rows; a JSON null element gives a NULL ticker; repeats stay.
    """
    carried = [
        c
        for c in (
            "post_id",
            "post_date",
            "post_month",
            "post_year",
            "created_utc",
            "score",
            "num_comments",
            "is_high_engagement",
            "clean_author",
        )
        if c in staged.columns
    ]
    return staged.filter(F.col("has_ticker")).select(
        *carried, F.explode(parse_ticker_array(F.col("tickers_mentioned"))).alias("ticker")
    )


def daily_ticker_mentions(staged: DataFrame) -> DataFrame:
    """Mentions per ticker and UTC day with score, comment and engagement totals.

    Aggregated with a map-side partial aggregate, so a ticker named in a large share
    of posts still reaches the shuffle as one row per partition and day.
    """
    return (
        mention_events(staged)
        .groupBy("ticker", "post_date", "post_month", "post_year")
        .agg(
            F.count(F.lit(1)).alias("mention_count"),
            F.sum("score").alias("total_score"),
            F.avg("score").alias("avg_score"),
            F.sum("num_comments").alias("total_comments"),
            F.count_if(F.col("is_high_engagement")).alias("high_engagement_posts"),
        )
        .withColumn("mentions_per_hour", F.col("mention_count") / F.lit(float(HOURS_PER_DAY)))
    )
