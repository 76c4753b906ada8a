"""Loading jobs: forum exports and landed price bars into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.config import DEFAULT_COMMUNITY, DEFAULT_LOAD_TIME
from mention_signals.operators import ingest, quality
from mention_signals.sources import append_table, read_table
from mention_signals.sources.sinks import new_run_dir
from mention_signals.sources.tables import read_sound_bars, unreadable_bar_files


def post_dump_rows(spark: SparkSession, base_dir: str, load_time: str = DEFAULT_LOAD_TIME,
                   community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """Raw post rows the stored export `post_dump` gives when loaded at `load_time`."""
    return ingest.conform_post_export(read_table(spark, base_dir, "post_dump"), load_time,
                                      community)


def load_post_export(export: DataFrame, raw_posts_path: str, load_time: str,
                     community: str = DEFAULT_COMMUNITY, quarantine_path: str | None = None) -> dict:
    """Append an export to the raw post table and report rows read, loaded and failed.

    With a `quarantine_path`, rows that staging cannot use are also appended there, each with
    its reasons.

    Never overwrites: a rerun appends the rows again and staging removes the repeats.
    No row is refused (unusable fields are coerced), so rows_failed is 0; the audit's
    coercion counts come with the report.
    """
    audit = ingest.post_export_audit(export).first().asDict()
    rows = ingest.conform_post_export(export, load_time, community)
    append_table(rows, raw_posts_path)
    if quarantine_path:
        append_table(quality.quarantined_posts(rows), quarantine_path)
    return {**audit, "rows_failed": audit["rows_read"] - audit["rows_loaded"]}


def price_feed_rows(spark: SparkSession, base_dir: str,
                    load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Raw price rows that the landed feed gives for watchlist tickers at `load_time`."""
    return ingest.conform_price_feed(
        read_table(spark, base_dir, "price_feed"), read_table(spark, base_dir, "watchlist"),
        load_time,
    )


def load_price_feed(feed: DataFrame, watchlist: DataFrame, raw_prices_path: str,
                    load_time: str, quarantine_path: str | None = None) -> DataFrame:
    """Append watchlist bars to the raw price table; returns the per-ticker load report.

    With a `quarantine_path`, unusable bars are also appended there, each with its reasons.
    """
    bars = ingest.conform_price_feed(feed, watchlist, load_time)
    append_table(bars, raw_prices_path)
    if quarantine_path:
        append_table(quality.quarantined_prices(bars), quarantine_path)
    return ingest.price_feed_audit(feed, watchlist)


def load_landed_bars(spark: SparkSession, landed_path: str, watchlist: DataFrame, raw_prices_path: str,
                     load_time: str, quarantine_path: str | None = None) -> DataFrame:
    """Load landed Parquet bars, one folder per ticker; unreadable files stop no other ticker.

    Returns the per-ticker load report with `unreadable_files`. Nothing of such a file is
    loaded, so it can be landed again once mended. Tickers outside the watchlist are reported
    only if they have unreadable files.
    """
    found = new_run_dir(spark, "unreadable-bars")
    unreadable_bar_files(spark, landed_path).write.parquet(found)
    unreadable = spark.read.parquet(found)
    report = load_price_feed(read_sound_bars(spark, landed_path, unreadable), watchlist,
                             raw_prices_path, load_time, quarantine_path)
    return with_unreadable_files(report, unreadable)


def with_unreadable_files(report: DataFrame, unreadable: DataFrame) -> DataFrame:
    """The per-ticker load report with each ticker's number of files that could not be read."""
    return report.join(
        unreadable.groupBy("ticker").agg(F.count(F.lit(1)).alias("unreadable_files")), "ticker", "full"
    ).na.fill(0, ["unreadable_files", "rows_read", "rows_loaded", "rows_failed"])


def post_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, loaded and coerced when the stored export is loaded."""
    return ingest.post_export_audit(read_table(spark, base_dir, "post_dump"))


def price_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watchlist ticker: landed bars read, loaded and failed."""
    return ingest.price_feed_audit(
        read_table(spark, base_dir, "price_feed"), read_table(spark, base_dir, "watchlist")
    )


def ingest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, cashtag mentions and rows naming a ticker in the stored export."""
    return ingest.cashtag_profile(read_table(spark, base_dir, "post_dump"))


def preview_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker lists of the first ten export rows in id order."""
    return ingest.preview_cashtags(read_table(spark, base_dir, "post_dump"))
