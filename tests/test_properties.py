"""Properties on generated odd rows: deduplication, mention totals, partition counts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mention_signals.operators import posts
from mention_signals.plans import core
from mention_signals.schemas import RAW_POSTS
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc
LOADS = [None, dt.datetime(2021, 2, 1, tzinfo=UTC), dt.datetime(2021, 2, 8, tzinfo=UTC)]
TICKERS = ['["AAA"]', '["AAA","BBB"]', "[]", None, '["A"', '["AAA",null,"AAA"]', '{"t": 1}']

# made-up raw post rows: few ids so that reloads, ties and NULLs collide often
raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3", None]),
        st.sampled_from(["$AAA up", None, "  $BBB  "]),
        st.sampled_from(["u1", "[deleted]", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=2000)),
        st.sampled_from([None, dt.datetime(2021, 1, 4, 12, tzinfo=UTC),
                         dt.datetime(2021, 1, 5, 23, 59, tzinfo=UTC)]),
        st.sampled_from(TICKERS),
        st.sampled_from(LOADS),
    ),
    min_size=0,
    max_size=12,
)


def _frame(spark, rows):
    full = [(pid, "wallstreetbets", title, "", author, score, 1, created, tickers, "{}", load)
            for pid, title, author, score, created, tickers, load in rows]
    return spark.createDataFrame(full, RAW_POSTS)


def _expected_latest(rows):
    """Brute-force latest valid version per post: load time (NULL latest), then score."""
    best = {}
    for pid, title, author, score, created, tickers, load in rows:
        if pid is None or title is None:
            continue
        key = (load is None, load or dt.datetime.min.replace(tzinfo=UTC),
               -1 if score is None else score)
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, score, load)
    return {pid: (v[1], _naive(v[2])) for pid, v in best.items()}


def _naive(t):
    """A timestamp as naive UTC, however it was returned."""
    if t is None or t.tzinfo is None:
        return t
    return t.astimezone(UTC).replace(tzinfo=None)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_staging_keeps_the_latest_valid_version(spark, rows):
    staged = posts.stage_posts(_frame(spark, rows)).collect()
    ids = [r.post_id for r in staged]
    assert len(ids) == len(set(ids))
    expected = _expected_latest(rows)
    assert {r.post_id: (r.score, _naive(r.ingested_at)) for r in staged} == expected
    once = posts.stage_posts(_frame(spark, rows))
    twice = posts.stage_posts(once.select(*posts.RAW_POST_COLUMNS))
    assert_same_rows(spark_rows(once), spark_rows(twice))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_mention_totals_and_narrow_staging_agree(spark, rows):
    raw = _frame(spark, rows)
    full = posts.daily_ticker_mentions(posts.stage_posts(raw))
    narrow = posts.daily_ticker_mentions(posts.stage_posts_for_mentions(raw))
    assert_same_rows(spark_rows(full), spark_rows(narrow))
    events = posts.mention_events(posts.stage_posts(raw)).count()
    total = sum(r.mention_count for r in full.collect())
    assert total == events


def test_partition_count_changes_nothing(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(core.anomaly_days(spark, sf_small))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(core.anomaly_days(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)
