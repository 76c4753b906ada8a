"""Distributed numbering of sorted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from mention_signals.operators.reports import numbered_in_order


def test_numbering_is_dense_and_follows_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g")
    )
    out = numbered_in_order(df, [F.col("g").desc(), F.col("v").asc()]).collect()
    got = sorted(((r.rank, r.g, r.v) for r in out))
    assert [r for r, _, _ in got] == list(range(1, 5001))
    keys = [(-g, v) for _, g, v in got]
    assert keys == sorted(keys)
