"""Level shifts against trying every way to cut short series."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from mention_signals.operators import levels


def every_cut(x: np.ndarray, price: int) -> list[int]:
    def rating(cuts):
        ends = [*cuts[1:], len(x)]
        cost = sum(price + int(np.abs(x[a:b] - levels.lower_median(x[a:b])).sum()) for a, b in zip(cuts, ends))
        return cost, len(cuts), cuts[::-1]
    return min(([0, *inner] for k in range(len(x)) for inner in combinations(range(1, len(x)), k)), key=rating)


def test_cuts_equal_trying_all_of_them():
    random = np.random.default_rng(11)
    for _ in range(250):
        x = random.integers(0, 5, random.integers(1, 10)) * random.integers(1, 4)
        for price in (1, 2, 5):
            assert levels.cheapest_cuts(x, price) == every_cut(x, price), (x, price)


def test_shifts_of_a_ticker(spark):
    date = lambda i: dt.date(2021, 1, 1) + dt.timedelta(i)
    rows = [("A", date(i), 100) for i in range(10, 14)] + [("A", date(0), 1), ("A", date(20), 2), ("B", date(3), 7),
                                                           (None, date(1), 9), ("A", None, 9)]
    got = levels.mention_level_shifts(spark.createDataFrame(rows, "ticker string, post_date date, mention_count long"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", date(0), date(9), 10, 0, 1, None), ("A", date(10), date(13), 4, 100, 400, 100),
        ("A", date(14), date(20), 7, 0, 2, -100), ("B", date(3), date(3), 1, 7, 7, None)]
