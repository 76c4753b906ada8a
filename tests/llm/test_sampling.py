"""The first rows of each group, ranked in sections."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from mention_signals.llm.sampling import first_rows


def test_ranking_in_sections_chooses_the_same_rows(spark):
    # One group holds most rows, and every value occurs twice.
    rows = [("big" if i % 9 else "small", i * 7919 % 1000) for i in range(2000)]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    want = sorted((g, n, v) for g, own in groups.items() for n, v in enumerate(sorted(own)[:150], 1))
    table = spark.createDataFrame(rows, "kind string, value long").repartition(5)
    got = first_rows(table, "kind", [F.col("value")], 150).select("kind", "rank", "value").collect()
    assert sorted(map(tuple, got)) == want
