"""When a ticker's usual level of mentions shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lower_median(values: np.ndarray) -> int:
    return int(np.sort(values)[(len(values) - 1) // 2])


def cheapest_cuts(x: np.ndarray, price: int) -> list[int]:
    """Where the segments of the cheapest division of a series start.

    A segment costs `price` and the distance of its values from the best single level. For every
    level that occurs, the best place to start a segment at that level is carried along, so the
    work grows with days times levels. Of equally cheap divisions the one with fewest segments is
    taken, then the one whose last segment starts earliest, then the segment before it, and so on.
    """
    levels = np.unique(x)
    days = len(x) + 1
    # One number orders divisions by cost, then segments, then start of the last segment.
    cost, segment = days * days, days
    away = np.zeros(len(levels), np.int64)  # distance of all days so far from each level
    open_ = np.full(len(levels), np.iinfo(np.int64).max)
    best, starts = 0, []
    for day, value in enumerate(x):
        # `best` holds cost and segments of the days before; a new segment may start here.
        open_ = np.minimum(open_, best + price * cost + segment + day - away * cost)
        away = away + np.abs(levels - value)
        total = int((open_ + away * cost).min())
        starts.append(total % segment)
        best = total - starts[-1]
    cuts, day = [], len(x)
    while day:
        day = starts[day - 1]
        cuts.append(day)
    return cuts[::-1]


def _segments(unit: int):
    def divide(days: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(days["post_date"])
        x = days.groupby(day)["mention_count"].sum().asfreq("D", fill_value=0)
        values = x.to_numpy(np.int64)
        price = unit * (1 + lower_median(np.abs(np.diff(values)))) if len(values) > 1 else unit
        cuts = cheapest_cuts(values, price)
        rows = [(days["ticker"].iloc[0], x.index[a].date(), x.index[b - 1].date(), b - a, lower_median(values[a:b]),
                 int(values[a:b].sum())) for a, b in zip(cuts, [*cuts[1:], len(values)])]
        found = pd.DataFrame(rows, columns=["ticker", "segment_start", "segment_end", "days", "level", "mentions"])
        return found.assign(change=found["level"].diff().astype("Int64"))
    return divide


def mention_level_shifts(daily: DataFrame, unit: int = 20) -> DataFrame:
    """Each ticker's calendar cut into stretches with a steady level of daily mentions.

    Days without mentions count as zero. A new stretch has to pay for itself: its price is `unit`
    times one more than the ticker's usual change from day to day. One ticker has one row per day,
    so each is divided in one piece.
    """
    return daily.where(F.col("ticker").isNotNull() & F.col("post_date").isNotNull()).select(
        "ticker", "post_date", "mention_count").groupBy("ticker").applyInPandas(
        _segments(unit), "ticker string, segment_start date, segment_end date, days long, level long, "
                         "mentions long, change long")
