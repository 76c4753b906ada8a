"""Author pairs, influence and baskets against plain solutions over all posts."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from mention_signals.operators import authors, posts
from mention_signals.schemas import RAW_POSTS

UTC = dt.timezone.utc
START = dt.datetime(2021, 1, 4, tzinfo=UTC)


# All posts below are made up for the tests.
def staged(spark, rows):
    return posts.stage_posts_for_authors(spark.createDataFrame(
        [(f"p{i}", "stocks", "t", "", author, 1, 0, at, tickers, "{}", START) for i, (author, at, tickers) in enumerate(rows)],
        RAW_POSTS))


def every_pair(rows):
    times = defaultdict(list)
    for author, at, tickers in rows:
        if author not in (None, "", "[deleted]", "AutoModerator") and at:
            for ticker in {t for t in ("A", "B") if f'"{t}"' in tickers}:
                times[author, ticker, at.date()].append(at)
    days = defaultdict(set)
    for author, ticker, day in times:
        days[author].add((ticker, day))
    found = set()
    for a, b in combinations(sorted(days), 2):
        met = [(t, d) for t, d in days[a] & days[b] if any(
            abs((x - y).total_seconds()) <= 600 for x in times[a, t, d] for y in times[b, t, d])]
        if len(met) >= 3:
            found.add((a, b, len(met), len({t for t, _ in met}), min(d for _, d in met), max(d for _, d in met),
                       round(len(met) / len(days[a] | days[b]), 12)))
    return found


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_pairs_equal_comparing_all_posts(spark, block_rows):
    choose = random.Random(5)
    names = ["ann", "Ann", "bob", "eve", "zoë", "[deleted]", "", None] + [f"u{i}" for i in range(12)]
    rows = []
    for _ in range(500):
        # Ticker A is busy around midnight, where days and slots end.
        at = START + dt.timedelta(days=choose.randrange(6), seconds=choose.choice([0, 300, 599, 600, 601, 1200, 86399, 85800, 40000]))
        rows.append((choose.choice(names), choose.choice([at] * 20 + [None]), choose.choice(['["A"]', '["A","A"]', '["A","B",null]', "[]"])))
    got = authors.coordinated_author_pairs(staged(spark, rows), block_rows=block_rows).collect()
    want = every_pair(rows)
    assert want and {(*tuple(r)[:6], round(r.overlap, 12)) for r in got} == want and len(got) == len(want)


def shuffled_rows(spark, job):
    """Rows written to shuffles by the last plan of a job, counted by Spark."""
    job.collect()
    todo, rows = [job._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            todo.append(node.plan())
        if node.metrics().contains("shuffleRecordsWritten"):
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_meetings_of_a_crowd_are_not_shuffled_one_by_one(spark):
    # 60 authors post together on 12 days: 1,770 pairs with 21,240 meetings from 720 posts.
    rows = [(f"u{i}", START + dt.timedelta(days=day, seconds=i), '["A"]') for day in range(12) for i in range(60)]
    pairs = authors.coordinated_author_pairs(staged(spark, rows))
    assert 720 <= shuffled_rows(spark, pairs) < 5_000
    assert {(r.meetings, r.overlap) for r in pairs.collect()} == {(12, 1.0)} and pairs.count() == 1_770


def test_no_posts_give_no_pairs(spark):
    assert authors.coordinated_author_pairs(staged(spark, [])).collect() == []


def test_influence_solves_its_equation(spark):
    choose = random.Random(9)
    # Gaps of exactly a day and a second more, ties in time, and an author who only follows themselves.
    at, rows = START, []
    for _ in range(300):
        at += dt.timedelta(seconds=choose.choice([0, 1, 1800, 3600, 40_000, 86_400, 86_401]))
        rows.append((choose.choice(["a", "A", "b", "c", "d", None, "[deleted]"]), at, choose.choice(['["A"]', '["A","B","A"]', '["B"]'])))
    rows.append(("alone", START, '["C"]'))
    order = [(author, at, f"p{i}", tickers) for i, (author, at, tickers) in enumerate(rows) if author not in (None, "[deleted]")]
    names = sorted({author for author, *_ in order})
    w = np.zeros((len(names), len(names)))
    for ticker in "ABC":
        own = sorted((at, pid, author) for author, at, pid, tickers in order if f'"{ticker}"' in tickers)
        for (t0, _, a), (t1, _, b) in zip(own, own[1:]):
            if a != b and (t1 - t0).total_seconds() <= 86_400:
                w[names.index(b), names.index(a)] += 1
    given = w.sum(1, keepdims=True)
    passed = np.where(given > 0, w / np.maximum(given, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * passed.T, np.full(len(names), 0.15 / len(names)))
    got = {r.author: r for r in authors.author_influence(staged(spark, rows)).collect()}
    assert sorted(got) == names
    for i, name in enumerate(names):
        assert got[name].influence == pytest.approx(want[i], abs=1e-9)
        assert (got[name].times_followed, got[name].followers) == (w[:, i].sum(), (w[:, i] > 0).sum())
    assert authors.author_influence(staged(spark, [])).collect() == []


def test_influence_settles_in_few_rounds_without_broadcasts(spark):
    choose = random.Random(11)
    rows = [(f"u{choose.randrange(12)}", START + dt.timedelta(minutes=i), '["A"]') for i in range(400)]
    ranks = authors.author_influence(staged(spark, rows), most_rounds=60)
    assert sum(r.influence for r in ranks.collect()) == pytest.approx(1)
    assert "Broadcast" not in ranks._jdf.queryExecution().executedPlan().toString()


def test_baskets_equal_counting_every_set(spark):
    choose = random.Random(10)
    rows = []
    for _ in range(260):
        tickers = choose.choice([["A", "B", "C", "D"], ["A", "B", "C"], ["A", "E"], ["B", "C", "E", "F"], [choose.choice("GHIJK")]])
        rows.append((choose.choice(["a", "b", "c", "d", "e", None]), START + dt.timedelta(days=choose.randrange(200)), json.dumps([*tickers, None])))
    baskets = defaultdict(set)
    for author, at, tickers in rows:
        if author:
            baskets[author, at.date() - dt.timedelta(at.weekday())] |= set(json.loads(tickers)) - {None}
    want, n = {}, len(baskets)
    names = sorted(set().union(*baskets.values()))
    share = {t: sum(t in b for b in baskets.values()) / n for t in names}
    for size in range(3, len(names) + 1):
        for group in combinations(names, size):
            held = [author for (author, _), b in baskets.items() if set(group) <= b]
            if held and 50 * len(held) >= n:
                want[group] = (size, len(held), len(set(held)), len(held) / n / math.prod(share[t] for t in group))
    got = {tuple(r.tickers): tuple(r)[1:] for r in authors.ticker_baskets(staged(spark, rows)).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for group, values in want.items():
        assert got[group] == pytest.approx(values)
    assert authors.ticker_baskets(staged(spark, [])).collect() == []
