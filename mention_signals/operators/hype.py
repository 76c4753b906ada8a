"""Studies of forum hype: symbols named without a dollar sign, words before moves,
spikes by liquidity, and a weekly portfolio of the fastest-rising tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.config import SPIKE_MENTIONS
from mention_signals.functions import parse_ticker_array, round_half_away, utc_date
from mention_signals.operators.posts import AUTHOR_SOURCE_COLUMNS, latest_per_post
from mention_signals.operators.reports import numbered_in_order

MOVE_PCT = 5.0
MOVE_SESSIONS = 3
# Whole runs of letters and digits, and of letters, that do not follow a dollar sign.
PLAIN_SYMBOL = r"(?<![\p{L}\p{Nd}$])[\p{L}\p{Nd}]+"
PLAIN_WORD = r"(?<![\p{L}$])\p{L}+"


def titled_posts(raw: DataFrame) -> DataFrame:
    """Staged posts with their title, UTC date and distinct stored tickers."""
    tickers = F.filter(parse_ticker_array(F.col("tickers_mentioned")), lambda t: t.isNotNull())
    return latest_per_post(raw, (*AUTHOR_SOURCE_COLUMNS, "title")).select(
        "post_id",
        "title",
        utc_date(F.col("created_utc")).alias("post_date"),
        F.coalesce(F.array_distinct(tickers), F.array().cast("array<string>")).alias("tickers"),
    )


def bare_symbol_mentions(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched ticker and day, posts naming it by cashtag and posts naming it plainly only.

    `new_spike` marks days that are spikes only when plain names count. Posts are counted per
    word and day before the watchlist is joined, so a ticker in many posts moves few rows.
    """
    plain = F.array_except(F.regexp_extract_all("title", F.lit(PLAIN_SYMBOL), 0), "tickers")
    tagged = lambda names, by_tag: F.transform(
        names, lambda t: F.struct(t.alias("ticker"), F.lit(by_tag).alias("by_tag")))
    names = posts.filter(F.col("post_date").isNotNull()).select(
        "post_date", F.inline(F.concat(tagged(F.col("tickers"), True), tagged(plain, False))))
    counts = names.groupBy("ticker", "post_date").agg(
        F.count_if("by_tag").alias("cashtag_posts"), F.count_if(~F.col("by_tag")).alias("plain_posts"))
    both = F.col("cashtag_posts") + F.col("plain_posts")
    return counts.join(watchlist.select("ticker").distinct(), "ticker", "left_semi").select(
        "*",
        both.alias("all_posts"),
        ((both >= SPIKE_MENTIONS) & (F.col("cashtag_posts") < SPIKE_MENTIONS)).alias("new_spike"),
    )


def returns_ahead(bars: DataFrame, sessions: int = MOVE_SESSIONS) -> DataFrame:
    """Each bar's return in percent to the close `sessions` bars later; last bars have none."""
    ahead = F.lead("close", sessions).over(Window.partitionBy("ticker").orderBy("price_date"))
    change = F.try_divide(F.col("_ahead") - F.col("close"), F.col("close")) * F.lit(100.0)
    return bars.withColumn("_ahead", ahead).filter(F.col("_ahead").isNotNull()).select(
        "ticker", F.col("price_date").alias("post_date"), round_half_away(change, 4).alias("ahead_pct"))


def return_word_weights(posts: DataFrame, bars: DataFrame, min_events: int = 20) -> DataFrame:
    """How much likelier a title word is before a 5% rise than before a 5% fall.

    An event is one post naming one ticker that then moved by 5% or more in three sessions.
    Every event also counts under the empty word, which yields the totals in the same pass.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(PLAIN_WORD), 0), F.lower))
    moves = returns_ahead(bars).filter(F.abs("ahead_pct") >= MOVE_PCT)
    events = posts.select(
        "post_date", F.concat(words, F.array(F.lit(""))).alias("words"), F.explode("tickers").alias("ticker"))
    counts = (
        events.join(moves, ["ticker", "post_date"])
        .select(F.explode("words").alias("word"), (F.col("ahead_pct") > 0).alias("rose"))
        .groupBy("word").agg(F.count_if("rose").alias("up"), F.count_if(~F.col("rose")).alias("down"))
    )
    totals = counts.filter(F.col("word") == "").select(F.col("up").alias("_up"), F.col("down").alias("_down"))
    share = lambda n, total: F.log((F.col(n) + 1) / (F.col(total) + 2))
    return (
        counts.filter((F.col("word") != "") & (F.col("up") + F.col("down") >= min_events))
        .crossJoin(F.broadcast(totals))
        .select("word", "up", "down", (share("up", "_up") - share("down", "_down")).alias("weight"))
    )


def spike_effect_by_liquidity(staged_prices: DataFrame, daily: DataFrame, tiers: int = 5) -> DataFrame:
    """Three-session moves after spike days and ordinary days, per dollar-volume tier.

    Tier 1 holds the least traded tickers. Days are summed per ticker before tiers are joined.
    """
    bars = staged_prices.groupBy("ticker", "price_date").agg(
        F.max(F.struct("ingested_at", "close", "volume")).alias("bar")).select("ticker", "price_date", "bar.*")
    volumes = bars.groupBy("ticker").agg(F.avg(F.col("close") * F.col("volume")).alias("dollars")).filter(
        F.col("dollars").isNotNull())
    ranked = numbered_in_order(volumes, [F.col("dollars").asc(), F.col("ticker").asc()], "place")
    size = volumes.agg(F.count(F.lit(1)).alias("n"))
    tier = F.floor((F.col("place") - 1) * tiers / F.col("n")) + 1
    ranked = ranked.crossJoin(F.broadcast(size)).select("ticker", tier.cast("long").alias("tier"))

    spikes = daily.filter(F.col("mention_count") >= SPIKE_MENTIONS).select(
        "ticker", "post_date", F.lit(True).alias("spike"))
    days = returns_ahead(bars).join(spikes, ["ticker", "post_date"], "left").withColumn(
        "spike", F.coalesce("spike", F.lit(False)))
    moved = F.abs("ahead_pct") >= MOVE_PCT
    kinds = {"spike": F.col("spike"), "ordinary": ~F.col("spike")}
    sums = [column for kind, here in kinds.items() for column in (
        F.count_if(here).alias(f"{kind}_days"),
        F.count_if(here & moved).alias(f"{kind}_moves"),
        F.sum(F.when(here, F.col("ahead_pct"))).alias(f"{kind}_sum"))]
    per_ticker = days.groupBy("ticker").agg(*sums)
    names = [f"{kind}_{part}" for kind in kinds for part in ("days", "moves", "sum")]
    per_tier = ranked.join(per_ticker, "ticker", "left").groupBy("tier").agg(
        F.count(F.lit(1)).alias("tickers"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])

    def per_day(kind: str, part: str) -> Column:
        return F.try_divide(F.col(f"{kind}_{part}").cast("double"), F.col(f"{kind}_days"))

    return per_tier.select(
        "tier", "tickers", "spike_days", "ordinary_days",
        (per_day("spike", "moves") * 100).alias("spike_move_pct"),
        (per_day("ordinary", "moves") * 100).alias("ordinary_move_pct"),
        F.try_divide(per_day("spike", "moves"), per_day("ordinary", "moves")).alias("lift"),
        per_day("spike", "sum").alias("avg_spike_return"),
        per_day("ordinary", "sum").alias("avg_ordinary_return"),
    )


def weekly_hype_portfolio(bars: DataFrame, daily: DataFrame, held: int = 5, cost_pct: float = 0.2) -> DataFrame:
    """Each week, hold the tickers whose mentions rose most last week, after trading costs.

    The rise is last week's share of the last four weeks' mentions, for tickers with at least
    ten last week. The market return is the mean over all tickers with two bars in the week.
    """
    week = lambda day: F.trunc(day, "week").alias("week_start")
    returns = (
        bars.groupBy("ticker", week("price_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.min_by("close", "price_date").alias("first"),
             F.max_by("close", "price_date").alias("last"))
        .filter(F.col("n") >= 2)
        .select("ticker", "week_start", ((F.col("last") / F.col("first") - 1) * 100).alias("r"))
    )
    four_weeks = Window.partitionBy("ticker").orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    rises = (
        daily.filter(F.col("ticker").isNotNull() & F.col("post_date").isNotNull())
        .groupBy("ticker", week("post_date")).agg(F.sum("mention_count").alias("m"))
        .withColumn("rise", F.col("m") / F.sum("m").over(four_weeks))
        .filter(F.col("m") >= SPIKE_MENTIONS)
        .select("ticker", F.date_add("week_start", 7).alias("week_start"), "m", "rise")
    )
    best_first = Window.partitionBy("week_start").orderBy(F.desc("rise"), F.desc("m"), "ticker")
    picks = (
        returns.join(rises, ["ticker", "week_start"])
        .withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= held)
        .groupBy("week_start")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ticker")))["ticker"].alias("tickers"),
             F.avg("r").alias("gross_pct"))
    )
    market = returns.groupBy("week_start").agg(F.avg("r").alias("market_pct"))
    net = F.when(F.col("gross_pct").isNotNull(), F.col("gross_pct") - cost_pct).otherwise(0.0)
    # One row per calendar week is left, so the running product needs no partitions.
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return market.join(picks, "week_start", "left").withColumn("net_pct", net).select(
        "week_start",
        F.coalesce("tickers", F.array().cast("array<string>")).alias("tickers"),
        F.coalesce("gross_pct", F.lit(0.0)).alias("gross_pct"),
        "net_pct",
        "market_pct",
        (F.product(1 + F.col("net_pct") / 100).over(so_far) * 100).alias("net_index"),
    )
