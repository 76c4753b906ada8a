"""Who posts with whom: coordinated authors, influence, and tickers held together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_signals.operators.posts import mention_events
from mention_signals.sources.sinks import work_dir

DAY_MICROS = 86_400_000_000


def authored_mentions(staged: DataFrame) -> DataFrame:
    """Mentions of a ticker at a known time by a named author."""
    return mention_events(staged).where(
        F.col("ticker").isNotNull() & F.col("created_utc").isNotNull() & (F.col("clean_author") != "")
    ).withColumnRenamed("clean_author", "author")


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place from low[k] up to high[k], with its k."""
    n = high - low
    k = np.repeat(np.arange(len(n)), n)
    return k, np.arange(len(k)) - np.repeat(np.cumsum(n) - n - low, n)


def _pairs_that_met(span: int, min_meetings: int, block_rows: int):
    """A function from the posts of two blocks of authors to the pairs between these blocks."""

    def pairs(blocks: tuple, posts: pd.DataFrame) -> pd.DataFrame:
        n = posts["first"].map(len)
        author, names = pd.factorize(posts["author"], sort=True)
        author, ticker, block = (np.repeat(v, n) for v in (author, pd.factorize(posts["ticker"])[0], posts["block"].to_numpy()))
        first = np.concatenate(posts["first"].to_list())
        last = first + np.concatenate(posts["lasted"].to_list())
        # A day is one of a ticker's days, a slot one of its stretches as long as the allowed distance.
        date = first // DAY_MICROS
        start, width = date.min(), date.max() - date.min() + 1
        days, day = np.unique(ticker * width + date - start, return_inverse=True)
        slot = first // span
        slot = day * (slot.max() - slot.min() + 2) + slot - slot.min()
        order = np.argsort(slot)
        author, block, first, last, day, slot = (v[order] for v in (author, block, first, last, day, slot))

        left, right = (np.flatnonzero(block == b) for b in blocks)
        right_slot = slot[right]
        met = [np.empty(0, "int64")]
        for at in range(0, len(left), block_rows):
            some = left[at:at + block_rows]
            for near in (-1, 0, 1):
                k, place = _spread(*(np.searchsorted(right_slot, slot[some] + near, side) for side in ("left", "right")))
                x, y = some[k], right[place]
                close = (author[x] != author[y]) & (np.maximum(first[x] - last[y], first[y] - last[x]) <= span)
                x, y = x[close], y[close]
                pair = np.minimum(author[x], author[y]) * len(names) + np.maximum(author[x], author[y])
                met.append(np.unique(pair * len(days) + day[x]))
        pair, on = np.divmod(np.unique(np.concatenate(met)), len(days))
        _, n = np.unique(pair, return_counts=True)
        often = np.repeat(n >= min_meetings, n)
        pair, (ticker, date) = pair[often], np.divmod(days[on[often]], width)
        pair, begin, n = np.unique(pair, return_index=True, return_counts=True)
        a, b = np.divmod(pair, len(names))
        # Meetings are in order of pair, ticker and date.
        another = np.append(True, ticker[1:] != ticker[:-1])[:len(ticker)]
        another[begin] = True

        # Days that both were active on are found from the author with fewer of them.
        active = np.unique(author * len(days) + day)
        ends = np.searchsorted(active, np.arange(len(names) + 1) * len(days))
        own = np.diff(ends)
        fewer, more = np.where(own[a] <= own[b], (a, b), (b, a))
        both = np.zeros(len(pair), "int64")
        for at in range(0, len(pair), block_rows):
            some = slice(at, at + block_rows)
            k, place = _spread(ends[fewer[some]], ends[fewer[some] + 1])
            wanted = more[some][k] * len(days) + active[place] % len(days)
            found = active[np.minimum(np.searchsorted(active, wanted), len(active) - 1)] == wanted
            both[some] = np.bincount(k[found], minlength=len(both[some]))
        return pd.DataFrame({
            "author_a": names[a], "author_b": names[b], "meetings": n,
            "tickers": np.add.reduceat(another, begin, dtype="int64"),
            "first_day": np.minimum.reduceat(date, begin) + start, "last_day": np.maximum.reduceat(date, begin) + start,
            "overlap": n / (own[a] + own[b] - both)})

    return pairs


def coordinated_author_pairs(staged: DataFrame, within_seconds: int = 600, min_meetings: int = 3,
                             block_rows: int = 1000, author_blocks: int = 16) -> DataFrame:
    """Pairs of authors who named the same ticker within minutes of each other on several days.

    Time is cut into slots as long as the allowed distance. An author's posts on a ticker in one
    slot become one entry with the first and the last time. Authors in one slot have met; authors in
    neighbouring slots are compared by time.

    Authors are dealt into `author_blocks` blocks, and every two blocks are compared in one group. So
    posts are sent once per block, and single meetings, which can be far more than posts, never
    leave their group. Within it, `block_rows` entries at a time are compared with the others.
    """
    span = within_seconds * 1_000_000
    time = F.unix_micros("created_utc")
    block = F.pmod(F.xxhash64("author"), F.lit(author_blocks)).cast("int")
    # Names travel as bytes, whose order is the order of the pairs.
    posts = (
        authored_mentions(staged).groupBy("author", "ticker", "post_date", F.floor(time / span).alias("slot"))
        .agg(F.min(time).alias("first"), (F.max(time) - F.min(time)).alias("lasted"))
        .groupBy("author", "ticker").agg(F.collect_list(F.struct("first", "lasted")).alias("times"))
        .select(F.col("author").cast("binary"), F.col("ticker").cast("binary"), block.alias("block"),
                F.col("times.first").alias("first"), F.col("times.lasted").alias("lasted"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(author_blocks - 1))))
    )
    return posts.groupBy(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).applyInPandas(
        _pairs_that_met(span, min_meetings, block_rows),
        "author_a binary, author_b binary, meetings long, tickers long, first_day long, last_day long, overlap double",
    ).select(
        F.col("author_a").cast("string"), F.col("author_b").cast("string"), "meetings", "tickers",
        F.date_from_unix_date(F.col("first_day").cast("int")).alias("first_date"),
        F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_date"), "overlap")


def following_posts(staged: DataFrame, within_seconds: int = 86_400) -> DataFrame:
    """`follower`, `followed` and `times`: how often an author's post comes right after another's.

    Posts are ordered per ticker. A busy ticker is ordered hour by hour, and each hour starts with
    the last post of the ticker's hour before it.
    """
    posts = authored_mentions(staged).select(
        "ticker", F.struct("created_utc", "post_id", "author").alias("post")).distinct().withColumn(
        "hour", F.date_trunc("hour", "post.created_utc"))
    earlier = Window.partitionBy("ticker").orderBy("hour")
    carried = posts.groupBy("ticker", "hour").agg(F.max("post").alias("last")).select(
        "ticker", F.lag("last").over(earlier).alias("post"), "hour").where(F.col("post").isNotNull())
    in_order = Window.partitionBy("ticker", "hour").orderBy("post")
    pairs = posts.withColumn("own", F.lit(True)).unionByName(carried.withColumn("own", F.lit(False))).withColumn(
        "before", F.lag("post").over(in_order))
    gap = F.unix_micros("post.created_utc") - F.unix_micros("before.created_utc")
    return pairs.where(F.col("own") & (gap <= within_seconds * 1_000_000)).select(
        F.col("post.author").alias("follower"), F.col("before.author").alias("followed")).where(
        "follower != followed").groupBy("follower", "followed").agg(F.count(F.lit(1)).alias("times"))


def author_influence(staged: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-9,
                     rounds_at_once: int = 5, most_rounds: int = 300) -> DataFrame:
    """Authors ranked by whom others follow, influential followers counting for more.

    Each author passes `passed_on` of their influence to the authors they follow, in proportion to
    how often; the rest, and that of authors who follow nobody, is shared by all.

    What is shared by all only scales the result. So every author starts with 1 and, in each round,
    gets 1 and what followers pass on, until that hardly changes any more; the sum is scaled to 1 at
    the end. Every few rounds the table is written, so a lost executor costs no more than those, and
    scaled so that all authors together gain as much as they pass on or lose. What is left to even
    out then fades as fast as influence spreads among authors, which takes far fewer rounds.

    Rounds join by sorting: a broadcast would bring all authors to the driver each time.
    """
    work_dir(staged.sparkSession)
    links = following_posts(staged).checkpoint()
    given = links.groupBy("follower").agg(F.sum("times").alias("given"))
    shares = links.join(given.hint("merge"), "follower").select(
        F.col("follower").alias("author"), "followed", (passed_on * F.col("times") / F.col("given")).alias("share")).checkpoint()
    follows = shares.select("author").distinct().withColumn("passes", F.lit(passed_on))
    own = authored_mentions(staged).select("author").distinct().join(follows.hint("merge"), "author", "left").select(
        "author", F.lit(1.0).alias("influence"), F.coalesce("passes", F.lit(0.0)).alias("passes")).checkpoint()
    ranks = own
    for _ in range(0, most_rounds, rounds_at_once):
        before = ranks.select("author", F.col("influence").alias("old"))
        for _ in range(rounds_at_once):
            passed = shares.join(ranks.hint("merge"), "author").select(
                F.col("followed").alias("author"), (F.col("share") * F.col("influence")).alias("influence"),
                F.lit(0.0).alias("passes"))
            ranks = own.unionByName(passed).groupBy("author").agg(
                F.sum("influence").alias("influence"), F.sum("passes").alias("passes"))
        ranks = ranks.checkpoint()
        n, total, kept, change = ranks.join(before.hint("merge"), "author").agg(
            F.count(F.lit(1)), F.sum("influence"), F.sum(F.col("influence") * (1 - F.col("passes"))),
            F.sum(F.abs(F.col("influence") - F.col("old")))).first()
        if not n or change < tolerance * total:
            break
        ranks = ranks.withColumn("influence", F.col("influence") * (n / kept))
    else:
        raise RuntimeError(f"influence did not settle within {most_rounds} rounds")
    followers = links.groupBy(F.col("followed").alias("author")).agg(
        F.sum("times").alias("times_followed"), F.count(F.lit(1)).alias("followers"))
    return ranks.join(followers.hint("merge"), "author", "left").select(
        "author", (F.col("influence") / F.lit(total)).alias("influence"),
        F.coalesce("times_followed", F.lit(0)).cast("long").alias("times_followed"),
        F.coalesce("followers", F.lit(0)).cast("long").alias("followers"))


def ticker_baskets(staged: DataFrame, min_pct: int = 2) -> DataFrame:
    """Sets of three or more tickers that authors name together within a week.

    A basket holds the tickers of one author and week, Monday to Sunday. Sets found in at least
    `min_pct` percent of all baskets are kept. `lift` tells how much more often a set occurs than if
    its tickers were named independently.
    """
    spark = staged.sparkSession
    work_dir(spark)
    named = authored_mentions(staged).select("author", F.trunc("post_date", "week").alias("week"), "ticker").distinct().checkpoint()
    n = named.select("author", "week").distinct().count()
    alone = named.groupBy("ticker").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") * 100 >= min_pct * n)
    # There are at most 100 / min_pct times as many common tickers as a basket holds on average.
    baskets = named.join(alone.select("ticker"), "ticker", "left_semi").groupBy("author", "week").agg(
        F.collect_list("ticker").alias("items")).where(F.size("items") >= 3).checkpoint()
    left = baskets.count()
    schema = "tickers array<string>, size long, baskets long, authors long, lift double"
    if not left:
        return spark.createDataFrame([], schema)
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, min_pct / 100 * n / left) * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = found.where((F.size("items") >= 3) & (F.col("freq") * 100 >= min_pct * n)).select(
        F.array_sort("items").alias("tickers"), F.col("freq").alias("baskets")).checkpoint()
    parts = sets.select("tickers", F.explode("tickers").alias("ticker")).join(alone, "ticker").groupBy("tickers").agg(
        F.min(F.struct("held", "ticker")).getField("ticker").alias("ticker"),
        F.sum(F.log(F.col("held") / n)).alias("chance"))
    # A set's baskets are looked up under its rarest ticker; equal baskets of an author count once.
    held = baskets.select("author", F.array_sort("items").alias("items")).distinct()
    authors = held.withColumn("ticker", F.explode("items")).join(parts, "ticker").where(
        F.size(F.array_except("tickers", "items")) == 0).select("tickers", "author").distinct().groupBy("tickers").agg(
        F.count(F.lit(1)).alias("authors"))
    return sets.join(authors, "tickers").join(parts, "tickers").select(
        "tickers", F.size("tickers").cast("long").alias("size"), "baskets", "authors",
        (F.col("baskets") / n / F.exp("chance")).alias("lift"))
