"""The regular run: load what has landed, test the staged data, and renew the marts.

Everything lies under one store folder:

    raw_posts/load=...            the posts of each load
    raw_prices/load=...           the bars of each load
    quarantine_posts/load=...     rows of a load that staging cannot use, with their reasons
    quarantine_prices/load=...
    report_posts/load=...         rows read, loaded and coerced
    report_prices/load=...        the same per ticker, with files that could not be read
    report_tests/load=...         results of the eight data tests
    marts/...                     the lag, scorecard and anomaly marts
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mention_signals.config import DEFAULT_COMMUNITY, DEFAULT_LOAD_TIME
from mention_signals.operators import ingest, quality
from mention_signals.plans.core import scorecard_by_ticker
from mention_signals.plans.loading import with_unreadable_files
from mention_signals.plans.pipeline import build_marts
from mention_signals.schemas import TABLES
from mention_signals.sources import read_table
from mention_signals.sources.sinks import new_run_dir, replace_load
from mention_signals.sources.tables import read_sound_bars, unreadable_bar_files

NO_UNREADABLE_FILES = T.StructType([T.StructField(c, T.StringType()) for c in ("ticker", "file", "error")])


def all_loads(spark: SparkSession, store: str, table: str, earlier: DataFrame | None = None) -> DataFrame:
    """Every load of a raw table in the store, after the `earlier` rows kept elsewhere."""
    columns = TABLES[table].fieldNames()
    loads = spark.read.schema(TABLES[table]).parquet(os.path.join(store, table)).select(*columns)
    return loads if earlier is None else earlier.select(*columns).unionAll(loads)


def load_to_marts(spark: SparkSession, store: str, load_time: str, export: DataFrame, watchlist: DataFrame,
                  bars: DataFrame | None = None, landed_path: str | None = None,
                  earlier_posts: DataFrame | None = None, earlier_prices: DataFrame | None = None,
                  community: str = DEFAULT_COMMUNITY) -> bool:
    """Load a forum export and landed bars at `load_time`, and renew the marts if all tests pass.

    Bars come as a DataFrame, or from `landed_path` with a folder of Parquet files per ticker; a
    file that cannot be read is reported under its ticker and stops no other. `earlier_posts` and
    `earlier_prices` are raw rows from before the store was set up.

    Each load has folders of its own, which a rerun writes anew. So a run that stopped anywhere can
    be repeated with the same load time and leaves what one complete run does. Bad rows stay in the
    raw tables, where staging passes over them. Returns whether the marts were renewed: if a data
    test fails they stay as they were.
    """
    at = lambda name: os.path.join(store, name)
    posts = replace_load(ingest.conform_post_export(export, load_time, community), at("raw_posts"), load_time)
    replace_load(quality.quarantined_posts(posts), at("quarantine_posts"), load_time)
    replace_load(ingest.post_export_audit(export), at("report_posts"), load_time)

    if landed_path:
        found = new_run_dir(spark, "unreadable-bars")
        unreadable_bar_files(spark, landed_path).write.parquet(found)
        unreadable = spark.read.parquet(found)
        bars = read_sound_bars(spark, landed_path, unreadable)
    else:
        unreadable = spark.createDataFrame([], NO_UNREADABLE_FILES)
    prices = replace_load(ingest.conform_price_feed(bars, watchlist, load_time), at("raw_prices"), load_time)
    replace_load(quality.quarantined_prices(prices), at("quarantine_prices"), load_time)
    replace_load(with_unreadable_files(ingest.price_feed_audit(bars, watchlist), unreadable),
                 at("report_prices"), load_time)

    tests = replace_load(
        build_marts(spark, all_loads(spark, store, "raw_posts", earlier_posts),
                    all_loads(spark, store, "raw_prices", earlier_prices), at("marts")),
        at("report_tests"), load_time)
    return tests.where("status != 'pass'").isEmpty()


def scorecard_after_load(spark: SparkSession, base_dir: str, load_time: str = DEFAULT_LOAD_TIME,
                         store: str | None = None, community: str = DEFAULT_COMMUNITY) -> DataFrame:
    """The scorecard after loading the stored export and price feed; no rows if a data test fails.

    Loads go to `store` (default: a new folder in the session's checkpoint folder), so the stored
    tables under `base_dir` stay as they are.
    """
    store = store or new_run_dir(spark, "store")
    table = lambda name: read_table(spark, base_dir, name)
    renewed = load_to_marts(
        spark, store, load_time, table("post_dump"), table("watchlist"), table("price_feed"),
        earlier_posts=table("raw_posts"), earlier_prices=table("raw_prices"), community=community)
    if not renewed:
        return scorecard_by_ticker(spark, base_dir).limit(0)
    return spark.read.parquet(os.path.join(store, "marts", "ticker_scorecard"))
