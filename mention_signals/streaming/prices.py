"""A stream of landed price bars merged into the price table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mention_signals.operators import ingest
from mention_signals.operators.prices import RAW_PRICE_COLUMNS
from mention_signals.schemas import PRICE_FEED, RAW_PRICES
from mention_signals.streaming.runner import read_landed, run_available
from mention_signals.streaming.tables import newest, read_batches, write_batch


def bar_version_key() -> F.Column:
    """Struct whose maximum is the bar to keep for a ticker-day.

    Latest load first, then the greater close, then the greater open; NULL and NaN
    prices rank lowest (NaN is mapped to NULL, which struct comparison puts first).
    """
    def no_nan(c: str) -> F.Column:
        return F.when(~F.isnan(c), F.col(c))

    return F.struct(
        F.col("ingested_at"), no_nan("close"), no_nan("open"), F.col("volume"),
        no_nan("high"), no_nan("low"),
    )


class PriceBarUpsertStream:
    """One bar per (ticker, price_date) over stored bars and arriving feed bars.

    Stored history and the watchlist-filtered feed form one streaming union; a
    streaming aggregation keeps the best bar of each ticker-day in the state store,
    and each batch writes the ticker-days whose bar changed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, watchlist: DataFrame,
                 load_time: str):
        self.spark = spark
        self.path = os.path.join(state_dir, "bars")
        self.watchlist = watchlist
        self.load_time = load_time

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("b.*").select(*RAW_PRICE_COLUMNS), self.path, batch_id)

    def run(self, history_dir: str, landing_dir: str, checkpoint_dir: str) -> None:
        """Merge what has landed in both folders; call again after new files land."""
        history = read_landed(self.spark, history_dir, RAW_PRICES)
        feed = ingest.conform_price_feed(
            read_landed(self.spark, landing_dir, PRICE_FEED), self.watchlist, self.load_time
        )
        bars = history.select(*RAW_PRICE_COLUMNS).unionByName(feed).filter(
            F.col("ticker").isNotNull() & F.col("price_date").isNotNull()
        )
        best = bars.groupBy("ticker", "price_date").agg(
            F.max(F.struct(bar_version_key().alias("_key"),
                           *[F.col(c) for c in RAW_PRICE_COLUMNS])).alias("b")
        )
        run_available(best, self.handle, checkpoint_dir, output_mode="update")

    def result(self) -> DataFrame:
        return newest(read_batches(self.spark, self.path, RAW_PRICES), ["ticker", "price_date"])
