"""Forum-side analytics: who posts what, when, and how mentions cluster in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import LATE_POST_DAYS, SPIKE_MENTIONS
from mention_signals.functions import extract_cashtags, parse_ticker_array, ratio_round_half_up
from mention_signals.functions.times import utc_date, utc_hour_start
from mention_signals.operators.posts import mention_events

# White space of any script, removed from both ends of a title before comparing titles.
TITLE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _gives_mentions() -> Column:
    """A staged post that yields at least one mention row."""
    return F.col("has_ticker") & F.coalesce(
        F.size(parse_ticker_array(F.col("tickers_mentioned"))) > 0, F.lit(False)
    )


def _top_by_count(key: Column, count: Column) -> Column:
    """The non-NULL key with the largest count, smallest key on ties (an aggregate)."""
    order = F.when(key.isNotNull() & count.isNotNull(), F.struct((-count).alias("n"), key.alias("k")))
    return F.min_by(key, order)


def ticker_extraction_mismatch(staged: DataFrame) -> DataFrame:
    """Staged posts whose stored ticker list differs from the cashtags in the title."""
    parsed = parse_ticker_array(F.col("tickers_mentioned"))
    stored = F.when(
        parsed.isNotNull(),
        F.array_sort(F.array_distinct(F.filter(parsed, lambda x: x.isNotNull()))),
    )
    out = staged.select(
        "post_id", stored.alias("stored"), extract_cashtags(F.col("title")).alias("extracted")
    )
    return out.filter(F.col("stored").isNull() | (F.col("stored") != F.col("extracted")))


def late_arriving_posts(staged: DataFrame, late_days: int = LATE_POST_DAYS) -> DataFrame:
    """Per load time: staged posts, late posts, the worst delay and the oldest post date."""
    lag_days = F.floor(
        (F.unix_seconds("ingested_at") - F.unix_seconds("created_utc")) / F.lit(86400)
    ).cast("long")
    dated = staged.filter(F.col("created_utc").isNotNull() & F.col("ingested_at").isNotNull())
    return (
        dated.select("ingested_at", "post_date", lag_days.alias("lag_days"))
        .groupBy(F.col("ingested_at").alias("load_time"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("lag_days") > late_days).alias("late_posts"),
            F.max("lag_days").alias("max_lag_days"),
            F.min("post_date").alias("oldest_post_date"),
        )
    )


def monthly_ticker_mentions(daily: DataFrame) -> DataFrame:
    """Daily mentions rolled up to ticker-months with the busiest day."""
    rows = daily.filter(F.col("ticker").isNotNull() & F.col("post_month").isNotNull())
    return rows.groupBy("ticker", "post_month").agg(
        F.sum("mention_count").alias("mentions"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("mention_count").alias("peak_day_mentions"),
        F.min_by("post_date", F.struct((-F.col("mention_count")).alias("n"),
                                       F.col("post_date").alias("d"))).alias("peak_day"),
        F.count_if(F.col("mention_count") >= SPIKE_MENTIONS).alias("spike_days"),
    )


def daily_market_activity(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Forum-wide activity per UTC day: posts, ticker posts, mentions, tickers, spikes."""
    per_day_posts = (
        staged.filter(F.col("post_date").isNotNull())
        .groupBy("post_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(_gives_mentions()).alias("ticker_posts"),
        )
    )
    known = F.col("ticker").isNotNull()
    per_day_mentions = (
        daily.filter(F.col("post_date").isNotNull())
        .groupBy("post_date")
        .agg(
            F.sum("mention_count").alias("mentions"),
            F.count_if(known).alias("tickers"),
            F.count_if(known & (F.col("mention_count") >= SPIKE_MENTIONS)).alias("spike_tickers"),
            _top_by_count(F.col("ticker"), F.when(known, F.col("mention_count"))).alias(
                "_top"
            ),
        )
    )
    joined = per_day_posts.join(per_day_mentions, "post_date", "left")
    return joined.select(
        "post_date",
        "posts",
        "ticker_posts",
        F.coalesce(F.col("mentions"), F.lit(0)).cast("long").alias("mentions"),
        F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        F.coalesce(F.col("spike_tickers"), F.lit(0)).cast("long").alias("spike_tickers"),
        F.col("_top").alias("top_ticker"),
    )


def _post_tickers(staged: DataFrame) -> DataFrame:
    """Each post's sorted distinct non-NULL mentioned tickers."""
    parsed = parse_ticker_array(F.col("tickers_mentioned"))
    return staged.filter(F.col("has_ticker")).select(
        "post_id",
        "post_date",
        F.array_sort(F.array_distinct(F.filter(parsed, lambda x: x.isNotNull()))).alias("tickers"),
    ).filter(F.size("tickers") > 1)


def ticker_comentions(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Unordered ticker pairs named together in posts, with first date and spike posts.

    Pairs are formed inside each post's own (short) ticker array with array
    functions, so no join is needed to pair them. Pairs are counted per day before the
    spike days are joined, so a ticker in very many posts brings only its days to the join.
    """
    pairs = F.flatten(
        F.transform(
            F.col("tickers"),
            lambda x, i: F.transform(
                F.slice(F.col("tickers"), i + 2, F.size(F.col("tickers"))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
    per_day = (
        _post_tickers(staged).select("post_date", F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("ticker_a"), F.col("p.b").alias("ticker_b"), "post_date")
        .agg(F.count(F.lit(1)).alias("_posts"))
    )
    spikes = daily.filter(
        F.col("ticker").isNotNull()
        & F.col("post_date").isNotNull()
        & (F.col("mention_count") >= SPIKE_MENTIONS)
    ).select(F.col("ticker").alias("ticker_a"), "post_date", F.lit(True).alias("_spike"))
    flagged = per_day.join(spikes, ["ticker_a", "post_date"], "left")
    return flagged.groupBy("ticker_a", "ticker_b").agg(
        F.sum("_posts").alias("posts"),
        F.min("post_date").alias("first_date"),
        F.sum(F.when(F.col("_spike"), F.col("_posts")).otherwise(0)).alias("spike_posts"),
    )


def ticker_first_seen(staged: DataFrame) -> DataFrame:
    """When and by whom each ticker was first mentioned, and posts in its first 30 days.

    Posts are counted per ticker and second before the first mentions are joined; a staged
    post has one time, so it is counted once.
    """
    events = mention_events(staged).filter(
        F.col("ticker").isNotNull() & F.col("created_utc").isNotNull()
    )
    first = events.groupBy("ticker").agg(
        F.min_by(
            F.struct("post_id", "created_utc", "clean_author"),
            F.struct("created_utc", "post_id"),
        ).alias("f")
    ).select(
        "ticker",
        F.col("f.post_id").alias("first_post_id"),
        F.col("f.created_utc").alias("first_seen"),
        F.col("f.clean_author").alias("first_author"),
    )
    window_end = F.timestamp_seconds(F.unix_seconds("first_seen") + F.lit(30 * 86400))
    early = (
        events.groupBy("ticker", "created_utc")
        .agg(F.count_distinct("post_id").alias("_posts"))
        .join(first.select("ticker", "first_seen"), "ticker")
        .filter(F.col("created_utc") < window_end)
        .groupBy("ticker")
        .agg(F.sum("_posts").alias("mentions_first_30d"))
    )
    return first.join(early, "ticker", "left").select(
        "ticker",
        "first_post_id",
        "first_seen",
        "first_author",
        F.coalesce(F.col("mentions_first_30d"), F.lit(0)).cast("long").alias("mentions_first_30d"),
    )


def _runs(days: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days per ticker (gaps and islands)."""
    w = Window.partitionBy("ticker").orderBy("post_date")
    return days.withColumn(
        "_run", F.date_sub(F.col("post_date"), F.row_number().over(w).cast("int"))
    )


def mention_streaks(daily: DataFrame) -> DataFrame:
    """Per ticker, the longest run of consecutive mention days and the number of runs."""
    days = daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull()).select(
        "ticker", "post_date", "mention_count"
    )
    runs = _runs(days).groupBy("ticker", "_run").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("post_date").alias("start"),
        F.max("post_date").alias("end"),
        F.sum("mention_count").alias("mentions"),
    )
    best = runs.groupBy("ticker").agg(
        F.min_by(
            F.struct("length", "start", "end", "mentions"),
            F.struct((-F.col("length")).alias("l"), F.col("start").alias("s")),
        ).alias("b"),
        F.count(F.lit(1)).alias("streaks"),
    )
    return best.select(
        "ticker",
        F.col("b.length").cast("long").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
        F.col("b.mentions").cast("long").alias("streak_mentions"),
        F.col("streaks").cast("long"),
    )


def spike_episodes(daily: DataFrame, min_mentions: int = SPIKE_MENTIONS) -> DataFrame:
    """Consecutive spike days of a ticker grouped into episodes."""
    days = daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull()).select(
        "ticker", "post_date", "mention_count"
    )
    spikes = days.filter(F.col("mention_count") >= min_mentions)
    episodes = _runs(spikes).groupBy("ticker", "_run").agg(
        F.min("post_date").alias("episode_start"),
        F.max("post_date").alias("episode_end"),
        F.count(F.lit(1)).alias("days"),
        F.sum("mention_count").alias("mentions"),
        F.max("mention_count").alias("peak_mentions"),
        F.min_by("post_date", F.struct((-F.col("mention_count")).alias("n"),
                                       F.col("post_date").alias("d"))).alias("peak_date"),
    )
    before = days.select(
        "ticker",
        F.date_add("post_date", 1).alias("episode_start"),
        F.col("mention_count").alias("_before"),
    )
    return episodes.join(before, ["ticker", "episode_start"], "left").select(
        "ticker",
        "episode_start",
        "episode_end",
        F.col("days").cast("long"),
        F.col("mentions").cast("long"),
        F.col("peak_mentions").cast("long"),
        "peak_date",
        F.coalesce(F.col("_before"), F.lit(0)).cast("long").alias("mentions_before"),
    )


def top_posts_per_ticker(staged: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-scoring posts of each mentioned ticker.

    Each post is paired with its distinct tickers by an explode, with no join. The
    row_number filter lets Spark keep only k rows per ticker in each partition
    before the shuffle, so a ticker named in a large share of posts does not skew it.
    """
    parsed = parse_ticker_array(F.col("tickers_mentioned"))
    pairs = staged.filter(F.col("has_ticker")).select(
        "post_id",
        "score",
        "title",
        "clean_author",
        F.explode(F.array_distinct(F.filter(parsed, lambda x: x.isNotNull()))).alias("ticker"),
    )
    w = Window.partitionBy("ticker").orderBy(F.col("score").desc_nulls_last(), F.col("post_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("long")).filter(
        F.col("rank") <= k
    )
    return ranked.select("ticker", "rank", "post_id", "score", "title", "clean_author")


def repeated_titles(staged: DataFrame, min_posts: int = 3) -> DataFrame:
    """Titles (edge spaces removed) carried by at least `min_posts` distinct posts.

    Staged posts are unique by post_id, so counting rows counts distinct posts.
    """
    titled = staged.select(
        F.regexp_replace("title", TITLE_EDGE_SPACE, "").alias("title"),
        "post_id",
        "clean_author",
        "post_date",
        "score",
    )
    return (
        titled.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("clean_author").alias("authors"),
            F.min("post_date").alias("first_date"),
            F.max("post_date").alias("last_date"),
            F.sum("score").alias("total_score"),
        )
        .filter(F.col("posts") >= min_posts)
    )


def author_activity(staged: DataFrame) -> DataFrame:
    """Per author: posts, ticker posts, distinct tickers, favourite ticker, reach, span."""
    authored = staged.filter(F.col("clean_author").isNotNull())
    per_post = authored.groupBy(F.col("clean_author").alias("author")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(_gives_mentions()).alias("ticker_posts"),
        F.sum("score").alias("total_score"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
    )
    per_ticker = (
        mention_events(authored)
        .filter(F.col("ticker").isNotNull())
        .groupBy(F.col("clean_author").alias("author"), "ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            _top_by_count(F.col("ticker"), F.col("n")).alias("top_ticker"),
        )
    )
    return per_post.join(per_ticker, "author", "left").select(
        "author",
        "posts",
        "ticker_posts",
        F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        "top_ticker",
        "total_score",
        "first_date",
        "last_date",
    )


def hourly_mention_velocity(staged: DataFrame) -> DataFrame:
    """Mentions per ticker and UTC hour, trailing six-hour totals and share of the day."""
    events = mention_events(staged).filter(
        F.col("ticker").isNotNull() & F.col("created_utc").isNotNull()
    )
    hourly = events.groupBy("ticker", utc_hour_start(F.col("created_utc")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("mentions")
    )
    hour_no = F.floor(F.unix_seconds("hour_start") / F.lit(3600))
    trailing = Window.partitionBy("ticker").orderBy(hour_no).rangeBetween(-5, 0)
    day = Window.partitionBy("ticker", utc_date(F.col("hour_start")))
    return hourly.select(
        "ticker",
        "hour_start",
        "mentions",
        F.sum("mentions").over(trailing).alias("trailing_6h"),
        (F.col("mentions") / F.sum("mentions").over(day)).alias("share_of_day"),
    )


def calendar_rolling_anomaly(daily: DataFrame) -> DataFrame:
    """Mention score against a seven-calendar-day baseline where missing days count 0."""
    days = daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull())
    w = Window.partitionBy("ticker").orderBy(F.unix_date("post_date")).rangeBetween(-6, 0)
    framed = days.select("ticker", "post_date", "mention_count",
                         F.sum("mention_count").over(w).alias("window_sum"))
    return framed.select(
        "ticker",
        "post_date",
        "mention_count",
        "window_sum",
        (F.col("window_sum") / F.lit(7.0)).alias("avg_7d"),
        ratio_round_half_up(F.col("mention_count") * 7, F.col("window_sum"), 2).alias("score"),
        (F.col("mention_count") * 7 >= F.col("window_sum") * 3).alias("is_anomaly"),
    )


def mention_share_of_day(daily: DataFrame) -> DataFrame:
    """Each ticker's share of the day's mentions and its rank that day."""
    dated = daily.filter(F.col("post_date").isNotNull())
    day = Window.partitionBy("post_date")
    with_total = dated.select("post_date", "ticker", "mention_count",
                              F.sum("mention_count").over(day).alias("_total"))
    known = with_total.filter(F.col("ticker").isNotNull())
    rank_w = Window.partitionBy("post_date").orderBy(F.col("mention_count").desc())
    return known.select(
        "post_date",
        "ticker",
        "mention_count",
        (F.col("mention_count") / F.col("_total")).alias("share"),
        F.rank().over(rank_w).cast("long").alias("day_rank"),
    )
