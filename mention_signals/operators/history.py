"""Version history of posts: what each post looked like, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ("title", "score", "num_comments", "tickers_mentioned")


def post_version_history(raw: DataFrame) -> DataFrame:
    """One row per version of a post, with the span of load times in which it was current.

    Loads that leave title, score, comments and tickers as they were extend a version. Of
    several rows of one load, the one with the greatest score counts, then comments, title
    and tickers. Rows without an id, a title or a load time are no versions.
    """
    state = F.struct("score", "num_comments", "title", "tickers_mentioned")
    loads = (
        raw.filter(F.col("post_id").isNotNull() & F.col("title").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy("post_id", F.col("ingested_at").alias("valid_from")).agg(F.max(state).alias("state"))
    )
    w = Window.partitionBy("post_id").orderBy("valid_from")
    versions = loads.withColumn("_before", F.lag("state").over(w)).filter(
        ~F.col("state").eqNullSafe(F.col("_before")))
    valid_to = F.lead("valid_from").over(w)
    return versions.select(
        "post_id",
        F.row_number().over(w).cast("long").alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *[F.col("state")[c].alias(c) for c in STATE_COLUMNS],
        (F.col("state.score") - F.col("_before.score")).alias("score_change"),
    )
